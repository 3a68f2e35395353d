"""Jobs that run the validation checks without loading any data."""

from pyspark.sql import DataFrame, SparkSession

from loamline.operators import blocks, cells, gates, measurements, samples
from loamline.operators.measurements import NonDetectMode
from loamline.plans import intake
from loamline.sinks.outputs import VIOLATIONS, LoadOutputs
from loamline.sources.tables import Tables
from loamline.storage import materialize, resolve_output_dir


def layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sheets with an invalid layout, a missing anchor or a layout wider than the sheet."""
    tables = Tables(spark, data_dir)
    return gates.find_layout_errors(
        intake.get_located_sheets(tables), tables.sheet_rows
    )


def unresolved_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the samples that match no dated event, and whether each blocks its delivery."""
    tables = Tables(spark, data_dir)
    matched = intake.get_matched_samples(tables, intake.get_block_ids(tables))
    return gates.find_unresolved_samples(intake.completed_samples(tables, matched))


def unmapped_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered parameter names missing from the crosswalk, with their value counts."""
    tables = Tables(spark, data_dir)
    return gates.find_unmapped_parameters(
        cells.unpivot(intake.block_lines(tables)), tables.crosswalk
    )


def orphan_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values whose sample is blank, off the roster or typed in without an event.

    An unresolved sample is no orphan, so the field catalogs play no part.
    """
    tables = Tables(spark, data_dir)
    lines = materialize(intake.block_lines(tables))
    default_metadata = samples.with_default_metadata(samples.build_roster(lines))
    metadata = intake.completed_samples(tables, default_metadata)
    return gates.find_orphan_cells(
        lines, materialize(metadata.select(*samples.SAMPLE_KEY, "event_name"))
    )


def gate_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry run: write all violations, and report each sheet's count and whether it can be loaded."""
    tables = Tables(spark, data_dir)
    outputs = LoadOutputs(spark, resolve_output_dir(spark, "gate_summary", output_dir))
    violations = intake.validate_deliveries(tables).violations
    outputs.append(VIOLATIONS, violations)
    deliveries = tables.deliveries.select("delivery_id", "profile")
    return gates.summarize_violations(
        blocks.filter_deliveries_with_rows(deliveries, tables.sheet_rows), violations
    )


def preview_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: return the master rows that the decoded sheets would add, including non-detects."""
    validated = intake.validate_deliveries(Tables(spark, data_dir))
    return intake.get_appended_rows(intake.admit(validated, NonDetectMode.INLINE))


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values a load would reject, by file and cell, for follow-up with the laboratory."""
    tables = Tables(spark, data_dir)
    _, rejected = measurements.split_rejects(
        intake.admit(intake.validate_deliveries(tables), NonDetectMode.INLINE)
    )
    return (
        rejected.select(*cells.CELL_COLUMNS, "reason")
        .distinct()
        .join(tables.deliveries, "delivery_id")
        .selectExpr(
            "delivery_id",
            "lab_name",
            "file_name",
            "row_no",
            "first_col + 1 + column_no AS col_no",
            "lab_id",
            "parameter_raw",
            "raw_value",
            "reason",
        )
    )
