"""Line-level deduplication: remove runs of lines that occur earlier in the corpus.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each window of lines
as a fingerprint. Identical windows select the same line, so any repeated run of at least one window
shares a fingerprint with its first occurrence, although windows of w lines select only about
2 / (w + 1) of all lines. Shorter runs may contain no fingerprint, so they are compared directly.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    store,
    materialize_with_cleanup,
)
from loamline.sizing import repartition_small_scan

# Allow only one or two lines totalling a few words, such as a heading, to repeat in two documents.
MIN_RUN_LINES = 3
MIN_WORDS = 5
MIN_DOCUMENTS = 3

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove runs of one or more lines that also start earlier, except coincidental repeats.

    A repeated run is removed if it meets any one of three thresholds: it has ``min_run_lines``
    lines, has ``min_words`` words, or appears in ``min_documents`` documents.

    Occurrences are ordered by ``doc_id`` and then by position in the document, so the first copy of
    every line is kept. Lines are trimmed and compared by 64-bit hash. Blank lines neither count
    toward a run nor break it, and are removed along with a run that encloses them.

    Returns one row per document with ``doc_id``, the remaining ``text``, the input's ``n_lines``
    and the ``removed`` runs, using zero-based line numbers. A null text stays null and has no
    lines; an empty text has one. Processing a text is linear in its length. See the package
    docstring for null and duplicate IDs, extra columns and empty tables.
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    runs = _find_repeated_runs(docs, min_run_lines, min_words, min_documents)
    joined = docs.join(runs, "doc_id", "left")
    return joined.select(
        "doc_id",
        _remove_runs(F.col("text"), F.col("removed")).alias("text"),
        F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0))
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def deduplicate_lines(
    docs: DataFrame,
    min_run_lines: int = MIN_RUN_LINES,
    min_words: int = MIN_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove repeated lines as in ``remove_repeated_lines``, preserving all input columns.

    ``n_chars`` is recomputed for modified texts. A document that loses all its words is a full
    duplicate and is dropped; one that had no words to begin with is kept.
    """
    docs = deduplicate_by_id(docs)
    is_modified = F.col("removed").isNotNull()
    cleaned = (
        docs.select("doc_id", F.struct("*").alias("row"))
        .join(
            _find_repeated_runs(docs, min_run_lines, min_words, min_documents),
            "doc_id",
            "left",
        )
        .withColumn("text", _remove_runs(F.col("row.text"), F.col("removed")))
        .filter(~is_modified | F.col("text").rlike(r"\S"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def _find_repeated_runs(
    docs: DataFrame, window: int, min_words: int, min_documents: int
) -> DataFrame:
    """Return ``doc_id`` and the maximal ``removed`` runs for each document that has any."""
    if min(window, min_words, min_documents) < 1:
        raise ValueError(
            "a run holds at least one line and one word, in at least one document"
        )
    find_duplicates = partial(
        _find_duplicate_occurrences, docs, window, min_words, min_documents
    )
    return broadcast_if_small(
        materialize_with_cleanup(docs.sparkSession, find_duplicates)
    )


def _find_duplicate_occurrences(
    docs: DataFrame, window: int, min_words: int, min_documents: int
) -> DataFrame:
    hashed_docs = store(
        _hash_lines(
            repartition_small_scan(docs.select("doc_id", "text"), "doc_id"), min_words
        )
    )
    windows = _extend_fingerprints(
        _filter_shared_fingerprints(store(_winnow(hashed_docs, window))), window
    )
    short_runs = _filter_shared_fingerprints(
        store(_fingerprint_short_runs(hashed_docs, window, min_words))
    ).drop("fingerprint")
    matches = store(windows.withColumn("is_long", F.lit(True)).unionByName(short_runs))

    # Compare each match only with its first occurrence to avoid a pairwise join of all copies.
    position = F.struct("doc_id", "start")
    run_stats = matches.groupBy("lines", "is_long").agg(
        F.min(position).alias("first"),
        F.count("*").alias("n"),
        F.count_distinct(F.when(~F.col("is_long"), F.col("doc_id"))).alias("n_docs"),
    )
    first_occurrences = run_stats.filter("n > 1").filter(
        F.col("is_long") | (F.col("n_docs") >= min_documents)
    )
    duplicate_lines = (
        matches.join(store(first_occurrences.select("lines", "first")), "lines")
        .filter(position > F.col("first"))
        .select("doc_id", "start", F.posexplode("numbers").alias("shift", "no"))
    )
    line = F.struct((F.col("start") + F.col("shift")).alias("place"), "no")
    duplicates_by_doc = duplicate_lines.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(line)).alias("deleted")
    )
    return duplicates_by_doc.select(
        "doc_id", _evaluate_once(F.col("deleted"), _merge_into_runs).alias("removed")
    )


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return non-blank ``lines`` as ``hash``, ``no`` and ``n_words`` (capped at ``min_words``)."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE))
        n_words = F.size(F.split(trimmed, f"[{_WHITESPACE}]+", min_words)).alias(
            "n_words"
        )
        line_struct = F.struct(
            F.xxhash64(trimmed).alias("hash"), line_number.alias("no"), n_words
        )
        return F.when(trimmed != "", line_struct)

    lines = F.array_compact(F.transform(F.split("text", "\n"), hash_line))
    return docs.select("doc_id", lines.alias("lines"))


def _filter_shared_fingerprints(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``fingerprint`` occurs more than once."""
    shared_fingerprints = store(
        df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    return df.join(shared_fingerprints, "fingerprint", "left_semi")


def _fingerprint_short_runs(
    hashed_docs: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Fingerprint every single line and selected runs shorter than ``window``.

    A multi-line run can remove more than its individual lines only if it reaches ``min_words`` and
    contains a line that does not. Frequent runs need no row of their own, since each of their lines
    is at least as frequent.
    """

    def build_runs(_: Column, start: Column) -> Column:
        def slice_run(width: Column) -> Column:
            return F.struct(
                start.alias("start"), F.slice("lines", start + 1, width).alias("run")
            )

        max_width = F.least(F.lit(max(window - 1, 1)), F.size("lines") - start)
        return F.transform(F.sequence(F.lit(1), max_width), slice_run)

    n_words = F.aggregate("run.n_words", F.lit(0), lambda acc, x: acc + x)
    has_short_line = F.array_min("run.n_words") < min_words
    return (
        hashed_docs.select(
            "doc_id", F.inline(F.flatten(F.transform("lines", build_runs)))
        )
        .withColumn("is_long", n_words >= min_words)
        .filter((F.size("run") == 1) | (has_short_line & F.col("is_long")))
        .select(
            "doc_id",
            "start",
            F.xxhash64("run.hash").alias("fingerprint"),
            F.col("run.hash").alias("lines"),
            F.col("run.no").alias("numbers"),
            "is_long",
        )
    )


def _winnow(hashed_docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window minimum, with its ``fingerprint`` and the lines ``around`` it.

    Ties go to the first minimum in a window. ``start`` is the index at which ``around`` begins,
    counting only non-blank lines.
    """

    def select_fingerprints(lines: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            hashes = F.slice(lines, start + 1, window)["hash"]
            return start + F.array_position(hashes, F.array_min(hashes)).cast("int") - 1

        def with_context(index: Column) -> Column:
            start = F.greatest(index - window + 1, F.lit(0))
            return F.struct(
                lines[index]["hash"].alias("fingerprint"),
                start.alias("start"),
                F.slice(lines, start + 1, index + window - start).alias("around"),
            )

        starts = F.when(
            F.size(lines) >= window, F.sequence(F.lit(0), F.size(lines) - window)
        )
        return F.transform(
            F.array_distinct(F.transform(starts, window_argmin)), with_context
        )

    return hashed_docs.select("doc_id", F.inline(select_fingerprints(F.col("lines"))))


def _extend_fingerprints(fingerprints: DataFrame, window: int) -> DataFrame:
    """Expand each shared fingerprint into all surrounding windows in which it is the minimum.

    Two locations match wherever one of these windows is identical. A longer match contains further
    fingerprints whose windows overlap these, so together they cover the whole match.
    """
    lines = F.slice("around", F.col("shift") + 1, window)
    return (
        fingerprints.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("around") - window))
        )
        .filter(F.array_min(lines["hash"]) == F.col("fingerprint"))
        .select(
            "doc_id",
            (F.col("start") + F.col("shift")).alias("start"),
            lines["hash"].alias("lines"),
            lines["no"].alias("numbers"),
        )
    )


def _merge_into_runs(lines: Column) -> Column:
    """Merge sorted ``lines`` into maximal runs by ``place``, their index among non-blank lines."""

    def is_run_boundary(line: Column, neighbour_index: Column) -> Column:
        distance = F.abs(F.get(lines, neighbour_index)["place"] - line["place"])
        return F.coalesce(distance > 1, F.lit(True))

    return F.zip_with(
        F.filter(lines, lambda line, i: is_run_boundary(line, i - 1)),
        F.filter(lines, lambda line, i: is_run_boundary(line, i + 1)),
        lambda first, last: F.struct(
            first["no"].alias("first_line"),
            (last["no"] - first["no"] + 1).alias("n_lines"),
        ),
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        def slice_before_run(run_index: Column) -> Column:
            previous_run = F.get(runs, run_index - 1)
            start = F.coalesce(
                previous_run["first_line"] + previous_run["n_lines"], F.lit(0)
            )
            end = F.coalesce(F.get(runs, run_index)["first_line"], F.size(lines))
            return F.slice(lines, start + 1, end - start)

        segments = F.transform(F.sequence(F.lit(0), F.size(runs)), slice_before_run)
        return F.concat_ws("\n", F.flatten(segments))

    return F.when(runs.isNull(), text).otherwise(
        _evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` on every lambda call."""
    return F.transform(F.array(value), func)[0]
