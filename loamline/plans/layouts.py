"""Jobs that detect incorrect layouts, which pass validation but drop or mislabel results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.identifiers import harmonize_sample_id
from loamline.operators import cells, discovery
from loamline.operators.headers import parse_by_headers
from loamline.plans import intake
from loamline.plans.extraction import decode_and_quarantine
from loamline.profiles import TWO_BLOCKS
from loamline.schemas import SHEET_ROWS
from loamline.sinks.outputs import LoadOutputs
from loamline.sinks.publishing import publish
from loamline.sources.tables import Tables
from loamline.storage import resolve_output_dir


def rows_outside_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sample rows that a load would miss because a row count or ID range is too short."""
    tables = Tables(spark, data_dir)
    return discovery.lines_left_out(
        intake.get_located_sheets(tables), tables.sheet_rows
    )


def header_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns whose sheet header differs from the name in the registered layout."""
    tables = Tables(spark, data_dir)
    return discovery.compare_headers(
        intake.get_located_sheets(tables), tables.sheet_rows
    )


def propose_layout_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an anchor and row count for each count-based block with a wrong or missing layout."""
    tables = Tables(spark, data_dir)
    detected_blocks = discovery.find_blocks(
        tables.deliveries, intake.read_id_rows(tables)
    )
    join_keys = ["delivery_id", "block_no", "anchor", "n_rows"]
    return detected_blocks.join(tables.block_layouts, join_keys, "left_anti").select(
        *detected_blocks.columns
    )


def read_unknown_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract results from every sheet and workbook using its headers instead of a layout.

    Returns one row per reported value, cleaned as in a regular load. ``parameter_dataset`` is null
    where the header is missing, unknown or ambiguous, so those values can still be mapped manually.
    Inputs that produced no results are written to ``unread_rows`` and ``unusable_files``.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_dir(spark, "read_unknown_layouts", output_dir)
    decoded = decode_and_quarantine(tables, LoadOutputs(spark, output_path))
    sheet_rows = intake.repartition_sheet_rows(
        intake.prefer_stored_rows(tables.sheet_rows, decoded.rows)
    )
    formats = tables.deliveries.select(
        "delivery_id", "profile", "first_col", "no_data_marker"
    )
    return _extract_results_by_headers(
        sheet_rows.join(formats, "delivery_id", "left"), tables.crosswalk, output_path
    )


def read_foreign_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract results from unregistered sheets in other laboratories' formats.

    Like ``read_unknown_layouts``, but for ``foreign_sheet_rows``, whose blocks can start in any
    column.
    """
    tables = Tables(spark, data_dir)
    sheet_rows = intake.repartition_sheet_rows(tables.foreign_sheet_rows).selectExpr(
        "*",
        "string(NULL) AS profile",
        "int(NULL) AS first_col",
        "string(NULL) AS no_data_marker",
    )
    output_path = resolve_output_dir(spark, "read_foreign_sheets", output_dir)
    return _extract_results_by_headers(sheet_rows, tables.crosswalk, output_path)


def _extract_results_by_headers(
    sheet_rows: DataFrame, crosswalk: DataFrame, output_path: str
) -> DataFrame:
    """Parse sheets by header and clean their values. A null profile defaults to ``TWO_BLOCKS``."""
    parsed = parse_by_headers(
        sheet_rows.fillna({"profile": TWO_BLOCKS.name}), crosswalk
    )
    publish(parsed.unread_rows, output_path, "unread_rows", SHEET_ROWS)
    return cells.clean_cells(parsed.cells).select(
        "delivery_id",
        "block_no",
        "row_no",
        "column_no",
        "lab_id",
        harmonize_sample_id(F.col("sample_id")).alias("sample_id"),
        "header_text",
        "parameter_dataset",
        "unit_dataset",
        "raw_value",
        "value_text",
        "outcome",
        "numeric_value",
        "non_detect",
    )
