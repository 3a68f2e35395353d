"""The ingestion pipeline for delivered sheets: extract, match, validate, filter, write.

Jobs use whichever stages they need. Nothing is written to a target until every delivery in the run
has been fully validated. All shuffles happen while a sample's results are still in one wide row;
they are unpivoted to one row per result only in the write stage.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.operators import blocks, gates, measurements, merging, samples
from loamline.operators.joins import (
    filter_by_keys,
    delivery_id_range_filter,
    anti_join,
    materialize_unless_small,
)
from loamline.operators.measurements import NonDetectMode
from loamline.profiles import Profile, profile_in, profile_satisfies
from loamline.schemas import (
    PROVENANCE,
    SAMPLE_OVERRIDES,
    TRACED_MASTER,
    create_empty_df,
)
from loamline.session import run_concurrently
from loamline.sinks.master import MasterRun
from loamline.sinks.outputs import VIOLATIONS, LoadOutputs
from loamline.sizing import is_small, repartition_small_scan
from loamline.sources.tables import Tables
from loamline.storage import materialize

log = logging.getLogger(__name__)

# Keep adjacent rows in the same partition when repartitioning a sheet; they compress far better.
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Validation output: block lines, sample metadata and violations, each materialized once."""

    lines: DataFrame
    samples: DataFrame
    violations: DataFrame
    crosswalk: DataFrame


def restrict_to_profiles(tables: Tables, profiles: Sequence[Profile]) -> Tables:
    """Filter deliveries to the given profiles, and drop the overrides if none of them uses any."""
    filtered_tables = {"deliveries": tables.deliveries.filter(profile_in(profiles))}
    if not any(profile.completed_by_hand for profile in profiles):
        filtered_tables["sample_overrides"] = create_empty_df(
            tables.spark, SAMPLE_OVERRIDES
        )
    return tables.replace(**filtered_tables)


def restrict_to_deliveries(
    tables: Tables,
    deliveries: DataFrame,
    table_names: Sequence[str] = ("block_layouts", "sheet_rows", "sample_overrides"),
) -> Tables:
    """Filter the input tables to the given deliveries, for jobs that work in batches.

    Each large table in ``table_names`` is filtered in a single scan and materialized, so the cost
    of later steps scales with the batch rather than the full history.
    """
    large_tables = {
        name: table for name in table_names if not is_small(table := tables.read(name))
    }
    id_range_filter = delivery_id_range_filter(deliveries) if large_tables else None
    filtered_tables = {
        name: materialize(
            filter_by_keys(
                table.filter(id_range_filter), deliveries.select("delivery_id")
            )
        )
        for name, table in large_tables.items()
    }
    return tables.replace(deliveries=deliveries, **filtered_tables)


def restrict_to_files(tables: Tables, files: DataFrame) -> Tables:
    """Filter the input tables to the given stored ``workbooks`` rows and their deliveries."""
    deliveries = materialize(tables.deliveries.join(files, "delivery_id", "left_semi"))
    table_names = ["block_layouts", "sample_overrides"]
    return restrict_to_deliveries(tables, deliveries, table_names).replace(
        workbooks=files
    )


def prefer_stored_rows(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Union the stored sheet rows with the decoded rows of other deliveries, adding ``source``."""
    stored_ids = stored.select("delivery_id").distinct()
    new_rows = materialize(decoded.join(stored_ids, "delivery_id", "left_anti"))
    return stored.withColumn("source", F.lit("rows")).unionByName(
        new_rows.withColumn("source", F.lit("workbook"))
    )


def repartition_sheet_rows(rows: DataFrame) -> DataFrame:
    """Repartition sheet rows across the cores ahead of per-cell processing."""
    return repartition_small_scan(
        rows, "delivery_id", F.expr(f"row_no div {ROWS_PER_CHUNK}")
    )


def read_id_rows(tables: Tables) -> DataFrame:
    """Return sheet rows for steps that only read IDs, dropping result cells from a large table."""
    rows = tables.sheet_rows
    return rows if is_small(rows) else blocks.drop_result_cells(rows, tables.deliveries)


def get_located_sheets(tables: Tables) -> DataFrame:
    """Return every delivery with the positions of its blocks."""
    return blocks.locate_blocks(
        tables.deliveries, tables.block_layouts, read_id_rows(tables)
    )


def block_lines(tables: Tables) -> DataFrame:
    """Extract the lines of all blocks."""
    return blocks.extract_block_lines(
        get_located_sheets(tables), repartition_sheet_rows(tables.sheet_rows)
    )


def get_block_ids(tables: Tables) -> DataFrame:
    """Extract the lines of all blocks, without the result columns."""
    lines = blocks.extract_block_lines(get_located_sheets(tables), read_id_rows(tables))
    return lines.drop("parameter_names", "results")


def get_matched_samples(tables: Tables, lines: DataFrame) -> DataFrame:
    """Look up metadata for the samples in ``lines`` in the field catalogs."""
    return samples.resolve_events(
        samples.build_roster(lines),
        tables.upland_events,
        tables.wetland_events,
        tables.wetland_soil,
    )


def completed_samples(tables: Tables, matched: DataFrame) -> DataFrame:
    """Apply manual overrides to the sample metadata of profiles that allow them."""
    allows_overrides = profile_satisfies(lambda profile: profile.completed_by_hand)
    return samples.override_metadata(matched, tables.sample_overrides, allows_overrides)


def validate_deliveries(
    tables: Tables,
    complete_metadata: Callable[[Tables, DataFrame], DataFrame] = completed_samples,
) -> ValidatedDeliveries:
    """Extract and match every delivery with a sheet, apply ``complete_metadata``, and validate."""
    sheets = get_located_sheets(tables)
    lines = materialize(
        blocks.extract_block_lines(sheets, repartition_sheet_rows(tables.sheet_rows))
    )
    received_times = tables.deliveries.select("delivery_id", "received_at")
    metadata = complete_metadata(tables, get_matched_samples(tables, lines)).join(
        received_times, "delivery_id"
    )
    layout_errors = gates.find_layout_errors(sheets, tables.sheet_rows)
    return run_gates(layout_errors, lines, metadata, tables.crosswalk)


def run_gates(
    layout_errors: DataFrame,
    lines: DataFrame,
    metadata: DataFrame,
    crosswalk: DataFrame,
) -> ValidatedDeliveries:
    """Run the validation checks on deliveries that are already extracted and matched."""
    required_columns = (
        *samples.SAMPLE_KEY,
        "profile",
        "lab_id",
        *samples.METADATA_COLUMNS,
        *PROVENANCE,
    )
    metadata = materialize(metadata.select(*required_columns))
    violations = materialize(
        gates.find_violations(layout_errors, lines, metadata, crosswalk)
    )
    return ValidatedDeliveries(lines, metadata, violations, crosswalk)


def admit(
    checked: ValidatedDeliveries, non_detects: NonDetectMode = NonDetectMode.OFF
) -> DataFrame:
    """Build the insert attempts for the deliveries that pass validation.

    Blocked deliveries are filtered out of the narrow metadata table; the join with it then drops
    their lines.
    """
    blocked_deliveries = gates.get_blocked_deliveries(checked.violations)
    valid_samples = anti_join(checked.samples, blocked_deliveries, ["delivery_id"])
    lines = materialize_unless_small(
        measurements.attach_metadata(checked.lines, valid_samples)
    )
    return measurements.build_attempts(lines, checked.crosswalk, non_detects)


def stage_attempts(
    checked: ValidatedDeliveries,
    outputs: LoadOutputs,
    modes: Sequence[NonDetectMode] = (NonDetectMode.OFF,),
) -> DataFrame:
    """Write the violations, and return the insert attempts from one pass per non-detect mode.

    Cells are parsed once into a staging table that feeds the master rows, rejects and audit.
    """
    attempts, _ = run_concurrently(
        outputs.spark,
        lambda: _materialize_attempts(
            reduce(DataFrame.union, map(partial(admit, checked), modes))
        ),
        partial(report_violations, checked, outputs),
    )
    return attempts


def write_load(
    checked: ValidatedDeliveries,
    run: MasterRun,
    non_detects: NonDetectMode = NonDetectMode.OFF,
    once: bool = False,
) -> DataFrame:
    """Append the deliveries that pass validation; return the attempts from ``MasterRun.load``."""
    return run.load(stage_attempts(checked, run, [non_detects]), once)


def _materialize_attempts(attempts: DataFrame) -> DataFrame:
    """Materialize the attempts without constant or duplicate columns, then restore those."""
    defaults = measurements.QC_DEFAULTS
    derived_columns = {
        name: F.lit(defaults[name]) for name in defaults.keys() - {"data_flag"}
    }
    derived_columns["max_value"] = F.col("min_value")
    return (
        materialize(attempts.drop(*derived_columns))
        .withColumns(derived_columns)
        .select(*attempts.columns)
    )


def report_violations(checked: ValidatedDeliveries, outputs: LoadOutputs) -> None:
    """Write the violations, and log a warning if they block any delivery."""
    outputs.append(VIOLATIONS, checked.violations)
    if not gates.get_blocked_deliveries(checked.violations).isEmpty():
        log.warning(
            "the gates stopped deliveries; see the violations of run %s", outputs.run_id
        )


def get_appended_rows(attempts: DataFrame) -> DataFrame:
    """Return the attempts that become master rows, with their source positions in the sheets.

    If a run has already assigned a ``status``, the attempts it skipped are excluded.
    """
    with_status = (
        attempts
        if "status" in attempts.columns
        else merging.assign_initial_status(attempts)
    )
    return merging.filter_by_status(with_status, merging.APPENDED).selectExpr(
        *TRACED_MASTER
    )
