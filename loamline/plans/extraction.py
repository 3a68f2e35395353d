"""Jobs that expose each extraction stage, from delivered file to cleaned values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators import blocks, cells, gates
from loamline.plans import intake
from loamline.profiles import COUNTED_PROFILES, ID_RANGE
from loamline.sinks.outputs import UNUSABLE_FILES, LoadOutputs
from loamline.sources.drop_folders import DropFolder, Naming
from loamline.sources.tables import Tables
from loamline.sources.workbooks import (
    DecodedWorkbooks,
    decode_drop_folder,
    decode_workbooks,
)
from loamline.storage import materialize, resolve_output_dir, table_path


def decode_files(
    tables: Tables, drop_dir: str | None = None, naming: Naming = Naming.EITHER
) -> DecodedWorkbooks:
    """Decode the files in ``drop_dir`` if given, otherwise those in the ``workbooks`` table."""
    if drop_dir:
        return decode_drop_folder(
            DropFolder(tables.spark, drop_dir, naming), tables.deliveries
        )
    return decode_workbooks(tables.workbooks, tables.deliveries)


def decode_and_quarantine(
    tables: Tables,
    outputs: LoadOutputs,
    drop_dir: str | None = None,
    naming: Naming = Naming.EITHER,
) -> DecodedWorkbooks:
    """Like ``decode_files``, but also quarantine unusable files."""
    decoded = decode_files(tables, drop_dir, naming)
    outputs.append(UNUSABLE_FILES, decoded.unusable)
    return decoded


def decode_new_sheets(
    tables: Tables, outputs: LoadOutputs, drop_dir: str | None = None
) -> DataFrame:
    """Decode and materialize the sheet rows of deliveries not yet in ``sheet_rows``."""
    existing_ids = tables.sheet_rows.select("delivery_id").distinct()
    if drop_dir:
        rows = decode_and_quarantine(tables, outputs, drop_dir).rows
        return materialize(rows.join(existing_ids, "delivery_id", "left_anti"))
    new_workbooks = tables.workbooks.join(existing_ids, "delivery_id", "left_anti")
    return decode_and_quarantine(tables.replace(workbooks=new_workbooks), outputs).rows


def store_workbook_sheets(
    spark: SparkSession, data_dir: str, drop_dir: str | None = None
) -> DataFrame:
    """Append the sheets of new workbooks to ``sheet_rows`` for validation and repair jobs to read.

    Also records unusable files in ``data_dir``. Returns the number of rows added per delivery.
    """
    tables = Tables(spark, data_dir)
    rows = decode_new_sheets(tables, LoadOutputs(spark, data_dir), drop_dir)
    rows.write.mode("append").parquet(table_path(data_dir, "sheet_rows"))
    return rows.groupBy("delivery_id").agg(F.count("*").alias("n_rows"))


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each delivery's xlsx sheet into one row per non-empty cell, with its position."""
    outputs = LoadOutputs(
        spark, resolve_output_dir(spark, "scan_workbooks", output_dir)
    )
    rows = decode_and_quarantine(Tables(spark, data_dir), outputs).rows
    return (
        rows.select("*", F.posexplode("cells").alias("position", "cell_text"))
        .filter("cell_text IS NOT NULL")
        .select(
            "delivery_id",
            "row_no",
            (F.col("position") + 1).alias("col_no"),
            "cell_text",
        )
    )


def check_workbook_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each file can be loaded, and quarantine those that cannot."""
    outputs = LoadOutputs(
        spark, resolve_output_dir(spark, "check_workbook_files", output_dir)
    )
    files = decode_and_quarantine(Tables(spark, data_dir), outputs).files
    return files.select("delivery_id", "status", "sheet_names", "n_bytes")


def locate_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last row of every counted block, or null if it cannot be located."""
    tables = intake.restrict_to_profiles(Tables(spark, data_dir), COUNTED_PROFILES)
    sheets = blocks.filter_deliveries_with_rows(
        intake.get_located_sheets(tables), tables.sheet_rows
    )
    return blocks.explode_blocks(sheets).select(
        "delivery_id", "block_no", "first_row", "last_row"
    )


def cut_counted_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the blocks defined by anchor and row count, with one cell per registered column."""
    return _build_wide_lines(
        intake.restrict_to_profiles(Tables(spark, data_dir), COUNTED_PROFILES)
    )


def cut_id_range_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the two blocks defined by a lab ID range, with one cell per registered column."""
    return _build_wide_lines(
        intake.restrict_to_profiles(Tables(spark, data_dir), [ID_RANGE])
    )


def unpivot_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every delivered value with its sample and parameter name, before validation."""
    return cells.unpivot(intake.block_lines(Tables(spark, data_dir))).select(
        *cells.CELL_COLUMNS
    )


def parameter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported values per delivery and parameter name."""
    return gates.count_parameters(unpivot_parameters(spark, data_dir))


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every delivered value and classify it as accepted, no data or rejected."""
    cleaned = cells.clean_cells(
        cells.unpivot(intake.block_lines(Tables(spark, data_dir)))
    )
    result_columns = ("value_text", "outcome", "numeric_value", "non_detect")
    return cleaned.select(*cells.CELL_COLUMNS, *result_columns)


def reconcile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells of each block column by outcome, to detect silently dropped cells."""
    return cells.count_outcomes(intake.block_lines(Tables(spark, data_dir)))


def _build_wide_lines(tables: Tables) -> DataFrame:
    lines = blocks.align_results(intake.block_lines(tables))
    return lines.select(
        "delivery_id", "block_no", "row_no", "lab_id", "sample_id", "result_cells"
    )
