"""Deterministically shuffle documents into shards using a Feistel permutation of row numbers.

The Feistel network's domain size is the smallest perfect square that covers all rows. Out-of-range
values are permuted again until they are back in range (cycle walking; Black and Rogaway, 2002).
Dividing the permuted value by the shard count gives the slot and shard, and the inverse network
gives the row in any slot, so the shuffle order never has to be stored or sorted on.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm.corpus import broadcast_if_small, deduplicate_by_id, store

ROUNDS = 8

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SeededPermutation:
    """A permutation of 0 to ``n_rows - 1`` determined by ``seed``, built as column expressions."""

    n_rows: int
    seed: int = 0

    def position(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        return self._walk(row_number, self._forward)

    def row_at(self, position: Column) -> Column:
        """Return the row number at a shuffled position (the inverse permutation)."""
        return self._walk(position, self._backward)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.n_rows - 1, 0)) + 1

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        """Apply ``permute`` repeatedly until the value is in range (cycle walking).

        No out-of-range value is visited twice, which bounds the number of iterations. There are at
        most ``2 * sqrt(n_rows)`` such values, so at most that many rows need extra iterations.
        """

        def step(value: Column, _: Column) -> Column:
            return F.when(value < self.n_rows, value).otherwise(permute(value))

        def cycle_walk(value: Column) -> Column:
            steps = F.array_repeat(F.lit(0), self._side**2 - self.n_rows)
            return F.when(value < self.n_rows, value).otherwise(
                F.aggregate(steps, value, step)
            )

        return F.transform(F.array(permute(start.cast("bigint"))), cycle_walk)[0]

    def _forward(self, value: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            left, right = self._halves(state)
            return (
                right * self._side
                + (left + self._key(right, round_number)) % self._side
            )

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), value, apply_round)

    def _backward(self, value: Column) -> Column:
        def invert_round(state: Column, round_number: Column) -> Column:
            right, mixed = self._halves(state)
            return (
                F.pmod(mixed - self._key(right, round_number), self._side) * self._side
                + right
            )

        return F.aggregate(F.sequence(F.lit(ROUNDS), F.lit(1)), value, invert_round)

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return F.call_function("div", value, F.lit(self._side)), value % self._side

    def _key(self, half: Column, round_number: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), round_number, half), self._side
        )


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign shuffled documents round-robin to shards whose row counts differ by at most one.

    Returns one row per document with ``doc_id``, ``row_no`` (by ascending ID), ``shard`` and
    ``slot``; the last three are zero-based and contiguous. A document's position in the
    ``SeededPermutation`` is ``slot * n_shards + shard``. The shuffle depends only on the set of IDs
    and the seed, not on input order or partitioning. Texts are not read, so null, empty, very long
    and duplicate texts get no special handling. With fewer documents than shards, the last shards
    are empty. See the package docstring for null and duplicate IDs, extra columns and empty tables.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_ids, n_rows = _assign_row_numbers(docs)
    position = SeededPermutation(n_rows, seed).position(F.col("row_no"))
    return numbered_ids.withColumn("position", position).selectExpr(
        "doc_id",
        "row_no",
        f"int(position % {n_shards}) AS shard",
        f"position div {n_shards} AS slot",
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, seed: int = 0
) -> None:
    """Write documents as Parquet to a new directory, partitioned by their ``assign_shards`` shard.

    A large shard is written by multiple tasks; reading its files in name order yields ascending
    slots. All columns are preserved, except that existing ``shard`` and ``slot`` columns are
    replaced.
    """
    assignments = store(assign_shards(docs, n_shards, seed).drop("row_no"))
    unique_docs = deduplicate_by_id(docs).drop("shard", "slot")
    (
        unique_docs.join(broadcast_if_small(assignments), "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(str(output_dir))
    )


def _assign_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct IDs with their ``row_no``, and the total number of IDs.

    Each partition numbers its own range of IDs, so the global running sum that computes the offsets
    processes only one row per partition.
    """
    ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    indexed_ids = store(
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select(
            "doc_id",
            F.spark_partition_id().alias("task"),
            (F.monotonically_increasing_id() % 2**_ROW_BITS).alias("no"),
        )
    )
    offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    partition_offsets = store(
        indexed_ids.groupBy("task").count().select("task", offset.alias("start"))
    )
    ids_with_offsets = indexed_ids.join(broadcast_if_small(partition_offsets), "task")
    return (
        ids_with_offsets.selectExpr("doc_id", "start + no AS row_no"),
        indexed_ids.count(),
    )
