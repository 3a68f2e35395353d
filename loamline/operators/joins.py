"""Skew-resistant joins that stay parallel when a hot key dominates either side.

Spark splits a skewed partition on both sides of an inner join, but only on the left side of an
outer, semi or anti join, so a placeholder such as ``no bag`` in a catalog would end up in one task.
Spark also skips skew handling when a side comes directly from an aggregation on the join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.sizing import is_small
from loamline.storage import materialize

# Maximum Bloom filter size in 64-bit words. More keys only increase the false positive rate.
BLOOM_FILTER_WORDS = 2**20

# Broadcasting this many keys takes about as much space as a full-size Bloom filter.
MAX_BROADCAST_KEYS = 250_000


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for joins or repeated reads, unless it is cheap to recompute."""
    return df if is_small(df) else materialize(df)


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``lookup_df``."""
    return df.join(select_join_keys(lookup_df, keys), list(keys), "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``lookup_df`` or contains a null."""
    return df.join(select_join_keys(lookup_df, keys), list(keys), "left_anti")


def left_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer join: return each row once per match in ``lookup_df``, or once with nulls."""
    if is_small(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    df = materialize(df)
    matched_df = materialize(df.join(lookup_df, list(keys)))
    return matched_df.unionByName(
        anti_join(df, matched_df, keys), allowMissingColumns=True
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join on all columns of ``keys_df`` without shuffling non-matching rows.

    ``keys_df`` should be materialized. A small key set is broadcast so that ``df`` is scanned only
    once; a larger one falls back to ``bloom_join``.
    """
    if not is_small(df) and keys_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(keys_df), keys_df.columns, how)
    return bloom_join(df, keys_df, keys_df.columns, how)


def bloom_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join, shuffling only rows that may match.

    Intended for wide rows with few matches in ``lookup_df``. Both sides are scanned twice.
    """
    if is_small(df):
        return df.join(lookup_df, list(keys), how)
    candidate_df, unmatched_df = bloom_split(df, lookup_df, keys)
    joined_df = candidate_df.join(lookup_df.hint("merge"), list(keys), how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def bloom_split(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key is definitely not.

    Key comparison is null-safe.
    """
    target_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    cast_keys = (
        (
            F.col(key)
            if lookup_types[key] == target_types[key]
            else F.col(key).try_cast(target_types[key])
        )
        for key in keys
    )
    return bloom_split_by_hash(
        df, F.xxhash64(*keys), lookup_df.select(F.xxhash64(*cast_keys))
    )


def bloom_split_by_hash(
    df: DataFrame, row_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like ``bloom_split``, but on a single hash column. Broadcasts only a bounded-size filter."""
    word_index = F.expr(f"shiftright(sieve_hash, 12) & {BLOOM_FILTER_WORDS - 1}")
    bitmask = F.expr(
        "shiftleft(1L, int(sieve_hash & 63)) | shiftleft(1L, int(sieve_hash >> 6 & 63))"
    )
    by_word = hashes_df.toDF("sieve_hash").groupBy(word_index.alias("sieve_word"))
    bloom_df = materialize(by_word.agg(F.bit_or(bitmask).alias("sieve_bits")))
    probed_df = df.withColumn("sieve_hash", row_hash).join(
        F.broadcast(bloom_df), word_index == F.col("sieve_word"), "left"
    )
    might_match = F.col("sieve_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def might_match_keys(keys_df: DataFrame) -> Column:
    """Build a predicate matching rows whose key is in ``keys_df``, with some false positives.

    ``keys_df`` should be materialized, and key types must match. No join is needed: like Spark's
    runtime filters, the predicate reads a bounded-size Bloom filter from a scalar subquery.
    """
    n_words = min(keys_df.count() + 1, BLOOM_FILTER_WORDS)
    hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = F.expr(f"int(pmod({hash_sql} >> 12, {n_words}))")
    bitmask = F.expr(
        f"shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int({hash_sql} >> 6 & 63))"
    )
    zeros_df = keys_df.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words_df = (
        zeros_df.union(keys_df.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    bloom_df = words_df.selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    return F.get(bloom_df.scalar(), word_index).bitwiseAND(bitmask) == bitmask


def delivery_id_range_filter(df: DataFrame) -> Column:
    """Build a predicate on the range of delivery IDs in ``df``, so that scans can skip files."""
    min_id, max_id = df.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return F.col("delivery_id").between(F.lit(min_id), F.lit(max_id))


def select_join_keys(lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the join keys for a semi or anti join.

    A large key set is deduplicated, starting map-side within each task, and materialized.
    """
    keys_df = lookup_df.select(*keys)
    return keys_df if is_small(keys_df) else materialize(keys_df.distinct())
