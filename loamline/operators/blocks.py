"""Locate the vertically stacked tables on each sheet and extract their data rows.

A *block* is one such table, a *line* is one of its data rows, and its *anchor* is the lab ID on its
first line. Layouts are joined to the sheet rows as data, so the query plan is the same for any
number of sheets and formats.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.functions.identifiers import harmonize_sample_id, in_id_range, is_id_range
from loamline.functions.sheet import lab_id_cell, result_cells, sample_id_cell
from loamline.functions.values import null_if_missing
from loamline.profiles import profile_satisfies
from loamline.storage import materialize

# A sheet's first row is its title and never starts a block.
TITLE_ROW = 1
MAX_ROW_NO = 2**31 - 1

# Maximum matches collected per anchor and sheet in one pass. Sheets that need more are processed
# in additional passes, so this bounds memory without affecting the result.
HITS_PER_PASS = 1000

_DELIVERY_COLUMNS = ("delivery_id", "profile", "first_col", "no_data_marker")

# Appends each pending search's last row to ``ends``, stopping at the first search that has no
# match below the previous end row.
_EXTENDED_ENDS_SQL = """
    array_compact(aggregate(
        slice(searches, size(ends), size(searches)),
        ends,
        (found, search) -> array_append(found, CASE WHEN search.n_rows >= 1 THEN
            array_min(filter(
                hits, hit -> hit.anchor = search.anchor AND hit.row_no > element_at(found, -1)
            ).row_no) + bigint(search.n_rows) - 1
        END)
    ))
"""

# Adds ``first_row`` and ``last_row`` to each layout entry, based on the completed searches.
_LOCATED_BLOCKS_SQL = f"""
    transform(layout, (block, i) -> named_struct(
        'block_no', block.block_no,
        'n_rows', block.n_rows,
        'parameter_names', block.parameter_names,
        'first_row', CASE
            WHEN first_id IS NULL THEN get(ends, i + 1) - block.n_rows + 1
            WHEN size(ends) = 3 AND block.block_no IN (1, 2) THEN ends[block.block_no]
        END,
        'last_row', CASE
            WHEN first_id IS NULL THEN get(ends, i + 1)
            WHEN size(ends) = 3 AND block.block_no = 1 THEN ends[2] - 1
            WHEN size(ends) = 3 AND block.block_no = 2 THEN {MAX_ROW_NO}
        END
    ))
"""


def locate_blocks(
    deliveries: DataFrame, layouts: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one row per delivery, with the row bounds of its registered ``blocks``.

    ``blocks`` holds ``block_no``, ``n_rows``, ``parameter_names``, ``first_row`` and ``last_row``
    in block order. A fixed-length block starts at the first occurrence of its anchor below the
    previous block, so blocks may share an anchor. An ID range is split at the second occurrence of
    its first ID. If a block cannot be located, it and all later blocks have null bounds.
    """
    pending = deliveries.selectExpr(
        *_DELIVERY_COLUMNS, f"array(bigint({TITLE_ROW})) AS ends"
    )
    completed = []
    while True:
        searched = materialize(
            _advance_anchor_searches(
                pending, layouts, _find_next_anchor_matches(pending, layouts, rows)
            )
        )
        completed.append(searched.filter("NOT needs_pass"))
        pending = searched.filter("needs_pass").select(*_DELIVERY_COLUMNS, "ends")
        if pending.isEmpty():
            located = reduce(DataFrame.unionByName, completed)
            return located.select(*_DELIVERY_COLUMNS, "first_id", "last_id", "blocks")


def explode_blocks(sheets: DataFrame) -> DataFrame:
    """Explode ``locate_blocks`` output into one row per registered block, located or not."""
    return sheets.selectExpr("* EXCEPT (blocks)", "inline(blocks)")


def is_row_in_block(first_row: Column, last_row: Column) -> Column:
    """Check whether a sheet row, joined to ``locate_blocks`` output, belongs to the given block."""
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    return F.col("row_no").between(first_row, last_row) & (
        first_id.isNull() | in_id_range(lab_id_cell(), first_id, last_id)
    )


def extract_block_lines(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Extract the lines of all located blocks: both IDs, ``results`` and ``parameter_names``.

    ``results`` holds raw values and may be shorter than ``parameter_names``. The first fixed-length
    block can contain bulk-density samples, so its sample IDs are converted to those of the
    matching chemistry samples.
    """
    sample_id = null_if_missing(sample_id_cell())
    is_bulk_density_block = F.expr("block_no = 1 AND first_id IS NULL")
    return (
        rows.join(explode_blocks(sheets), "delivery_id")
        .filter(is_row_in_block(F.col("first_row"), F.col("last_row")))
        .select(
            "delivery_id",
            "profile",
            "no_data_marker",
            "block_no",
            "row_no",
            null_if_missing(lab_id_cell()).alias("lab_id"),
            F.when(is_bulk_density_block, harmonize_sample_id(sample_id))
            .otherwise(sample_id)
            .alias("sample_id"),
            "parameter_names",
            result_cells(F.size("parameter_names")).alias("results"),
        )
    )


def align_results(lines: DataFrame) -> DataFrame:
    """Add ``result_cells``: one element per parameter name, null where nothing was reported."""
    aligned = F.transform(
        "parameter_names", lambda _, index: null_if_missing(F.get("results", index))
    )
    return lines.withColumn("result_cells", aligned)


def filter_deliveries_with_rows(deliveries: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the deliveries whose sheet has at least one row."""
    return deliveries.join(
        rows.select("delivery_id").distinct(), "delivery_id", "left_semi"
    )


def drop_result_cells(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Truncate ``cells`` after the rightmost ID column in use, to avoid shuffling results."""
    last_id_col = deliveries.selectExpr("greatest(max(first_col), 0) + 1L").scalar()
    slice_length = F.least(last_id_col, F.size("cells")).cast("int")
    return rows.withColumn("cells", F.slice("cells", 1, slice_length))


def _find_next_anchor_matches(
    sheets: DataFrame, layouts: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the first ``HITS_PER_PASS`` rows matching each anchor below the last located row.

    The window is partitioned by a struct to force a separate shuffle. Spark then applies the limit
    in every task before that shuffle, so no task has to sort all occurrences of an anchor.
    """
    cursors = sheets.selectExpr(
        "delivery_id", "first_col", "element_at(ends, -1) AS below"
    )
    anchor_window = Window.partitionBy(F.struct("delivery_id", "anchor")).orderBy(
        "row_no"
    )
    return (
        rows.join(cursors, "delivery_id")
        .filter("row_no > below")
        .select("delivery_id", lab_id_cell().alias("anchor"), "row_no")
        .join(layouts, ["delivery_id", "anchor"], "left_semi")
        .withColumn("nth", F.row_number().over(anchor_window))
        .filter(f"nth <= {HITS_PER_PASS}")
    )


def _advance_anchor_searches(
    sheets: DataFrame, layouts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Run each sheet's pending searches against its anchor matches, from top to bottom.

    A search consists of an anchor and a row count, and ``ends`` accumulates the last row of each
    successful search. An ID range is expressed as two single-row searches for its first ID.
    """
    inputs = (
        sheets.selectExpr("delivery_id", "struct(*) AS sheet"),
        layouts.selectExpr(
            "delivery_id",
            "struct(block_no, anchor, n_rows, last_id, parameter_names) AS block",
        ),
        matches.selectExpr("delivery_id", "struct(anchor, row_no) AS hit", "nth"),
    )
    by_delivery = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .groupBy("delivery_id")
        .agg(
            F.expr("any_value(sheet) IGNORE NULLS AS sheet"),
            F.expr("sort_array(collect_list(block)) AS layout"),
            F.expr("max(block.anchor) FILTER (WHERE block.block_no = 1) AS first_id"),
            F.expr("max(block.last_id) FILTER (WHERE block.block_no = 1) AS last_id"),
            F.expr("collect_list(hit) AS hits"),
            F.expr(f"max(nth) = {HITS_PER_PASS} AS has_more_hits"),
        )
        .filter("sheet IS NOT NULL")
        .selectExpr("sheet.*", "* EXCEPT (delivery_id, sheet)")
    )

    first_id = F.col("first_id")
    has_id_range = (
        profile_satisfies(lambda profile: profile.by_id_range)
        & F.array_contains("layout.block_no", 2)
        & is_id_range(first_id, F.col("last_id"))
    )
    range_searches = F.expr("array_repeat(struct(first_id AS anchor, 1 AS n_rows), 2)")
    block_searches = F.expr("arrays_zip(layout.anchor, layout.n_rows)")
    searches = F.when(first_id.isNotNull(), range_searches).when(
        profile_satisfies(lambda profile: not profile.by_id_range), block_searches
    )
    # The first pending search always finds its match if one exists, so stop after a pass that
    # makes no progress.
    needs_pass = (
        "has_more_hits AND size(ends) > n_before AND size(ends) <= size(searches)"
    )
    return (
        by_delivery.withColumn("first_id", F.when(has_id_range, first_id))
        .withColumns({"searches": searches, "n_before": F.size("ends")})
        .withColumn("ends", F.expr(f"coalesce({_EXTENDED_ENDS_SQL}, ends)"))
        .selectExpr(
            "* EXCEPT (layout, hits, has_more_hits, searches, n_before)",
            f"{_LOCATED_BLOCKS_SQL} AS blocks",
            f"({needs_pass}) IS TRUE AS needs_pass",
        )
    )
