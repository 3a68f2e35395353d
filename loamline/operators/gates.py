"""Data quality gates that a whole delivery must pass before any of its rows are written.

Each gate returns its violations as rows, so a single run reports all problems in all deliveries.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.codes import UNRESOLVED
from loamline.functions.sheet import N_ID_CELLS, last_non_null_position
from loamline.operators.cells import unpivot
from loamline.operators.joins import (
    select_join_keys,
    might_match_keys,
    anti_join,
    materialize_unless_small,
)
from loamline.operators.samples import SAMPLE_KEY
from loamline.profiles import per_profile, profile_satisfies
from loamline.schemas import pad_to_schema
from loamline.sizing import is_small
from loamline.storage import materialize

LAYOUT = "layout"
UNRESOLVED_SAMPLE = "unresolved_sample"
UNMAPPED_PARAMETER = "unmapped_parameter"
ORPHAN_MEASUREMENT = "orphan_measurement"
DUPLICATE_KEY = "duplicate_key"

VIOLATIONS_SCHEMA = {
    "delivery_id": "bigint",
    "gate": "string",
    "stops_load": "boolean",
    "block_no": "int",
    "row_no": "int",
    "column_no": "int",
    "lab_id": "string",
    "sample_id": "string",
    "parameter_raw": "string",
    "raw_value": "string",
    "reason": "string",
    "n_cells": "bigint",
}

_SUMMARY_COUNTS = {
    "n_layout": LAYOUT,
    "n_unresolved": UNRESOLVED_SAMPLE,
    "n_unmapped": UNMAPPED_PARAMETER,
    "n_orphans": ORPHAN_MEASUREMENT,
}

# Maps each error reason to the affected block numbers.
_BLOCK_ERRORS_SQL = """
    CASE WHEN first_col >= 1 AND blocks.block_no = sequence(1, n_blocks) THEN map(
        'missing_anchor', slice(filter(blocks, block -> block.first_row IS NULL).block_no, 1, 1),
        'too_narrow', filter(blocks, block -> size(block.parameter_names) > room).block_no
    ) ELSE map('bad_layout', array(0)) END
"""


def find_layout_errors(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Validate sheets against their layouts and return each error's ``block_no`` and ``reason``.

    ``bad_layout`` (block 0) means the registered layout is invalid and suppresses other errors.
    ``missing_anchor`` is reported for the first block that could not be located, and
    ``too_narrow`` for each block whose last column exceeds the sheet's width.
    """
    widths = rows.groupBy("delivery_id").agg(
        F.max(last_non_null_position()).alias("width")
    )
    return (
        sheets.join(widths, "delivery_id")
        .withColumns(
            {
                "n_blocks": per_profile(lambda profile: profile.n_blocks),
                "room": F.expr(f"bigint(width) - first_col + 1 - {N_ID_CELLS}"),
            }
        )
        .selectExpr(
            "delivery_id", f"explode({_BLOCK_ERRORS_SQL}) AS (reason, block_nos)"
        )
        .selectExpr("delivery_id", "explode(block_nos) AS block_no", "reason")
    )


def find_unresolved_samples(samples: DataFrame) -> DataFrame:
    """Return samples with a metadata row that resolves to no visit, with a ``stops_load`` flag."""
    stops_load = ~profile_satisfies(lambda profile: profile.completed_by_hand)
    return (
        samples.filter(F.col("event_name") == UNRESOLVED)
        .select("delivery_id", "lab_id", "sample_id", stops_load.alias("stops_load"))
        .distinct()
    )


def count_parameters(cells: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count cells per delivery and raw parameter name."""
    grouped = cells.groupBy("delivery_id", "parameter_raw", *extra_group_cols)
    return grouped.agg(F.count("*").alias("n_cells"))


def find_unmapped_parameters(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return raw parameter names missing from the crosswalk. Empty columns need no mapping."""
    mapped_names = crosswalk.selectExpr("parameter_native AS parameter_raw")
    return count_parameters(anti_join(cells, mapped_names, ["parameter_raw"]))


def find_orphan_cells(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Return cells whose sample has no event, not even the ``UNRESOLVED`` placeholder."""
    keys_with_event = select_join_keys(
        samples.filter("event_name IS NOT NULL"), SAMPLE_KEY
    )
    if not is_small(lines):
        orphan_keys = lines.select(*SAMPLE_KEY).join(
            keys_with_event, SAMPLE_KEY, "left_anti"
        )
        lines = lines.filter(might_match_keys(materialize(orphan_keys)))
    return unpivot(lines.join(keys_with_event, SAMPLE_KEY, "left_anti")).select(
        "delivery_id",
        "block_no",
        "row_no",
        "column_no",
        "sample_id",
        "parameter_raw",
        "raw_value",
    )


def find_violations(
    layout_errors: DataFrame, lines: DataFrame, samples: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Union the violations of all gates into one DataFrame with ``VIOLATIONS_SCHEMA``.

    ``stops_load`` is false for warnings. Samples and parameters whose lookup joins would fan out
    get a ``duplicate_key`` warning.
    """
    duplicate_samples = samples.groupBy(*SAMPLE_KEY).count().filter("count > 1")
    violation_dfs = (
        layout_errors.withColumns({"gate": F.lit(LAYOUT), "stops_load": F.lit(True)}),
        find_unresolved_samples(samples).withColumn("gate", F.lit(UNRESOLVED_SAMPLE)),
        find_orphan_cells(lines, samples).withColumns(
            {"gate": F.lit(ORPHAN_MEASUREMENT), "stops_load": F.lit(True)}
        ),
        duplicate_samples.withColumns(
            {"gate": F.lit(DUPLICATE_KEY), "stops_load": F.lit(False)}
        ),
        _find_parameter_violations(unpivot(lines), crosswalk),
    )
    return reduce(
        DataFrame.union, (pad_to_schema(df, VIOLATIONS_SCHEMA) for df in violation_dfs)
    )


def get_blocked_deliveries(violations: DataFrame) -> DataFrame:
    """Return the IDs of deliveries blocked from loading, one row per blocking violation."""
    return violations.filter("stops_load").select("delivery_id")


def summarize_violations(deliveries: DataFrame, violations: DataFrame) -> DataFrame:
    """Add per-gate violation counts and a ``passes`` flag to each delivery."""
    counts = violations.groupBy("delivery_id").agg(
        *(
            F.expr(f"count_if(gate = '{gate}') AS {name}")
            for name, gate in _SUMMARY_COUNTS.items()
        ),
        F.bool_or("stops_load").alias("stopped"),
    )
    return deliveries.join(counts, "delivery_id", "left").selectExpr(
        *deliveries.columns,
        *(f"coalesce({name}, 0) AS {name}" for name in _SUMMARY_COUNTS),
        "stopped IS NOT TRUE AS passes",
    )


def list_blocking_gates(deliveries: DataFrame, violations: DataFrame) -> DataFrame:
    """List each delivery's blocking gates in ``stopped_by``, e.g. ``layout,orphans``."""
    gate_names = (
        F.when(F.bool_or(F.col("gate") == gate), count_col.removeprefix("n_"))
        for count_col, gate in _SUMMARY_COUNTS.items()
    )
    grouped = violations.filter("stops_load").groupBy("delivery_id")
    blocking_gates = grouped.agg(F.concat_ws(",", *gate_names).alias("stopped_by"))
    return (
        deliveries.select("delivery_id")
        .join(blocking_gates, "delivery_id", "left")
        .fillna("")
    )


def _find_parameter_violations(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find raw parameter names with zero or multiple mappings, in one pass over the cells."""
    mapping_counts = crosswalk.groupBy(
        F.col("parameter_native").alias("parameter_raw")
    ).count()
    violating_cells = (
        cells.join(materialize_unless_small(mapping_counts), "parameter_raw", "left")
        .filter("count IS DISTINCT FROM 1")
        .withColumn("stops_load", F.isnull("count"))
    )
    gate = F.when(F.col("stops_load"), UNMAPPED_PARAMETER).otherwise(DUPLICATE_KEY)
    return count_parameters(violating_cells, "stops_load").withColumn("gate", gate)
