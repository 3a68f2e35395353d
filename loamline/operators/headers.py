"""Parse sheets using their header rows instead of a registered layout."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.functions.headers import normalize_header
from loamline.functions.sheet import lab_id_cell, result_cells, sample_id_cell
from loamline.functions.text import fold_case_and_spaces
from loamline.functions.values import is_reported, null_if_missing
from loamline.operators.cells import unpivot
from loamline.operators.discovery import count_down_sheet
from loamline.storage import materialize

_LINE, _HEADER = "line", "header"

_NUMBER_PATTERN = r"(?U)\A[\s<>=≤≥+-]*+[.,]?\d[\d.,\s]*+(?:[eE][+-]?\d+)?\z"
_IDENTIFIER_PATTERN = r"(?U)\A(?=\D*+\d)\S++\z"
_LETTER_PATTERN = r"\p{L}"

_RUN_KEY = ["delivery_id", "run_no"]


@dataclass(frozen=True)
class HeaderParseResult:
    """Parsed ``cells`` from all sample lines, plus ``unread_rows`` containing any other text."""

    cells: DataFrame
    unread_rows: DataFrame


def parse_by_headers(rows: DataFrame, crosswalk: DataFrame) -> HeaderParseResult:
    """Detect each sheet's blocks from its structure and take column names from the headers.

    ``rows`` are sheet rows with a ``first_col`` column, which is inferred where null. A row is a
    *line* if it has an identifier followed by results, or any numeric result. Any other row with
    letters in its result columns is a *header*, recognized or not, and the lines below it form its
    block. Lines have no header if they precede the first one, or once the block's first lab ID
    repeats with different results.

    Each cell gets its ``block_no``, its ``header_text`` and, if the header matches unambiguously,
    the crosswalk's labels.
    """
    classified = materialize(_classify_rows(rows))
    headers_and_lines = classified.filter("kind IS NOT NULL")
    runs = materialize(
        count_down_sheet(
            headers_and_lines, "row_no", "run_no", F.col("kind") == _HEADER
        )
    )
    blocks = materialize(_detect_blocks(runs))

    lines = runs.filter(F.col("kind") == _LINE).drop("first_col").join(blocks, _RUN_KEY)
    has_header = ~(F.col("row_no") >= F.col("restart")).eqNullSafe(True)
    wide_lines = lines.select(
        *(name for name in rows.columns if name not in ("cells", "first_col")),
        F.col("block_no").cast("int"),
        null_if_missing(lab_id_cell()).alias("lab_id"),
        null_if_missing(sample_id_cell()).alias("sample_id"),
        result_cells().alias("results"),
        F.when(has_header, F.col("headers")).alias("parameter_names"),
    )
    header_texts = blocks.select(F.explode("headers").alias("header_text")).distinct()
    cells = (
        unpivot(wide_lines)
        .withColumnRenamed("parameter_raw", "header_text")
        .join(
            materialize(match_headers(header_texts, crosswalk)), "header_text", "left"
        )
        .withColumn("parameter_raw", F.coalesce("parameter_native", "header_text"))
    )
    unread_cols = ("delivery_id", "row_no", "cells")
    headers_without_lines = runs.join(blocks, _RUN_KEY, "left_anti").select(
        *unread_cols
    )
    unclassified = classified.filter(
        F.isnull("kind") & F.exists("cells", is_reported)
    ).select(*unread_cols)
    return HeaderParseResult(cells, headers_without_lines.unionByName(unclassified))


def match_headers(header_texts: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Match each ``header_text`` to its native name and labels in the crosswalk.

    Matches are ranked in this order: normalized native name, normalized standard name, same subject
    and unit, and (for headers without a unit) same subject. If the best-ranked match maps to
    multiple standard parameters, the labels are null.
    """
    definition = F.struct("parameter_native", "parameter_dataset", "unit_dataset")
    names = crosswalk.select(
        definition.alias("definition"),
        F.expr(
            "stack(2, 0, parameter_native, unit_native, 1, parameter_dataset, unit_dataset)"
        ).alias("is_standard", "name", "unit_name"),
    ).filter("name IS NOT NULL")
    subject = normalize_header(F.col("name")).subject
    unit = normalize_header(F.col("unit_name")).unit
    candidate_keys = F.array(
        _normalize_header("name"),
        _semantic_key(subject, unit),
        _semantic_key(subject, F.lit(None)),
    )
    candidates = names.select(
        "definition", "is_standard", F.posexplode(candidate_keys).alias("kind", "key")
    )

    parsed_header = normalize_header(F.col("header_text"))
    header_keys = F.array(
        _normalize_header("header_text"),
        _semantic_key(parsed_header.subject, parsed_header.unit),
    )
    parameter = F.col("definition.parameter_dataset")
    is_unambiguous = F.min(parameter).eqNullSafe(F.max(parameter))
    return (
        header_texts.select("header_text", F.explode(header_keys).alias("key"))
        .join(candidates, "key")
        .groupBy("header_text", "kind", "is_standard")
        .agg(F.when(is_unambiguous, F.min("definition")).alias("definition"))
        .groupBy("header_text")
        .agg(F.expr("min_by(definition, struct(kind, is_standard)) AS definition"))
        .select("header_text", "definition.*")
    )


def _normalize_header(header_col: str) -> Column:
    """Build a join key ignoring case, spacing and brackets, so ``P (ppm)`` matches ``P_PPM``."""
    normalized = fold_case_and_spaces(
        F.regexp_replace(header_col, r"(?U)[\s_()\[\]]+", "")
    )
    return F.concat(F.lit("spelled "), F.nullif(normalized, F.lit("")))


def _semantic_key(subject: Column, unit: Column) -> Column:
    return F.when(subject != "", F.concat_ws("|", F.lit("meaning"), subject, unit))


def _classify_rows(rows: DataFrame) -> DataFrame:
    """Add ``kind`` (line, header or null) and default ``first_col`` to the first non-empty cell."""
    non_empty_mask = F.transform("cells", lambda cell: (cell != "").eqNullSafe(True))
    with_first_col = rows.withColumn(
        "first_col",
        F.coalesce("first_col", F.array_position(non_empty_mask, True).cast("int")),
    )
    lab_id = lab_id_cell()
    sample_id = sample_id_cell()
    results = F.filter(result_cells(), is_reported)
    has_id = lab_id.rlike(_IDENTIFIER_PATTERN) | (
        sample_id.rlike(_IDENTIFIER_PATTERN) & sample_id.rlike(_LETTER_PATTERN)
    )
    has_number = F.exists(results, lambda cell: cell.rlike(_NUMBER_PATTERN))
    has_letter = F.exists(results, lambda cell: cell.rlike(_LETTER_PATTERN))
    is_line = (has_id & (F.size(results) > 0)) | has_number
    return with_first_col.withColumn(
        "kind", F.when(is_line, _LINE).when(has_letter, _HEADER)
    )


def _detect_blocks(runs: DataFrame) -> DataFrame:
    """Return ``block_no``, ``first_col``, ``headers`` and any ``restart`` row per run of lines."""
    is_line = F.col("kind") == _LINE
    line = F.struct("row_no", lab_id_cell().alias("lab_id"), "cells")
    blocks = materialize(
        runs.groupBy(*_RUN_KEY)
        .agg(
            F.min(F.when(is_line, line)).alias("first"),
            F.min("first_col").alias("first_col"),
            F.any_value(F.when(~is_line, F.col("cells")), True).alias("cells"),
        )
        .filter("first IS NOT NULL")
        .select(*_RUN_KEY, "first", "first_col", result_cells().alias("headers"))
    )
    restarts = (
        runs.filter(is_line)
        .join(blocks.select(*_RUN_KEY, "first"), _RUN_KEY)
        .filter(lab_id_cell() == F.col("first.lab_id"))
        .filter("row_no > first.row_no + 1 AND cells != first.cells")
        .groupBy(*_RUN_KEY)
        .agg(F.min("row_no").alias("restart"))
    )
    numbered_blocks = count_down_sheet(
        blocks.drop("first"), "run_no", "block_no", F.lit(True)
    )
    return numbered_blocks.join(restarts, _RUN_KEY, "left")
