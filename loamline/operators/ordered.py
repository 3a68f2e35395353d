"""Exact, skew-resistant order-dependent operations for groups of any size.

A window function or an exact percentile shuffles an entire group to one task. These operators
produce the same results while distributing large groups across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loamline.storage import materialize

# Maximum number of rows in a group that is sorted by a single task.
ORDINARY_GROUP_SIZE = 50_000


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by ``keys``, with groups too large for one task handled separately.

    The ``ordinary`` groups are shuffled once, and all windows over them reuse that shuffle. The
    ``large`` groups, if any, are range-partitioned evenly. Keys must not be null.
    """

    keys: list[str]
    ordinary: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], sizes_df: DataFrame | None = None
    ) -> SkewAwareGroups:
        """Split groups into ordinary and large by row count, materializing the large ones once.

        Pass a materialized ``sizes_df`` with the keys and their ``count`` to skip the counting.
        """
        # Hash collisions are harmless: colliding groups are just counted and routed together.
        key_hash = F.xxhash64(*keys)
        is_large = F.col("count") > ORDINARY_GROUP_SIZE
        if sizes_df is None:
            counts_df = rows.groupBy(key_hash.alias("key_hash")).count()
            skewed_keys_df = materialize(counts_df.filter(is_large).drop("count"))
        else:
            skewed_keys_df = sizes_df.filter(is_large).select(
                key_hash.alias("key_hash")
            )
        if skewed_keys_df.isEmpty():
            return cls(list(keys), rows.repartition(*keys), None)
        ordinary_df, large_df = (
            rows.join(skewed_keys_df, key_hash == F.col("key_hash"), how)
            for how in ("left_anti", "left_semi")
        )
        return cls(list(keys), ordinary_df.repartition(*keys), materialize(large_df))

    @property
    def rows(self) -> DataFrame:
        """The union of the ordinary and large groups."""
        return (
            self.ordinary
            if self.large is None
            else self.ordinary.unionByName(self.large)
        )

    def medians(
        self, value: str, within: Sequence[str] = (), **extra_aggs: Column
    ) -> SkewAwareGroups:
        """Compute medians per group, or per subgroup defined by the ``within`` columns.

        Each output row has ``n_values``, the ``lower_median`` and ``median`` of the finite numbers
        in ``value``, and the aggregates in ``extra_aggs``.
        """
        group_keys = [*self.keys, *within]
        ordered_window = Window.partitionBy(*group_keys).orderBy(value)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ordinary_df = (
            self.ordinary.select(
                *group_keys,
                F.col(value).alias("lower_median"),
                F.lead(value).over(ordered_window).alias("following"),
                F.row_number().over(ordered_window).alias("rank"),
                F.count("*").over(full_window).alias("n_values"),
                *(
                    aggregate.over(full_window).alias(name)
                    for name, aggregate in extra_aggs.items()
                ),
            )
            .filter("rank = (n_values + 1) div 2")
            .withColumn(
                "median", _midpoint("if(n_values % 2 = 0, following, lower_median)")
            )
            .drop("following", "rank")
        )
        return self._becoming(
            ordinary_df,
            lambda large_df: _medians_by_rank(large_df, group_keys, value, extra_aggs),
        )

    def with_median(self, name: str, value: Column) -> SkewAwareGroups:
        """Add the group's ``n_values`` and its median of ``value``, as ``name``, to each row."""

        def join_medians(large_df: DataFrame) -> DataFrame:
            medians_df = _medians_by_rank(
                large_df.withColumn(name, value), self.keys, name, {}
            )
            lookup_df = medians_df.select(
                *self.keys, "n_values", F.col("median").alias(name)
            )
            return large_df.drop("n_values").join(materialize(lookup_df), self.keys)

        group_window = Window.partitionBy(*self.keys)
        new_columns = {
            name: F.median(value).over(group_window),
            "n_values": F.count("*").over(group_window),
        }
        return self._becoming(self.ordinary.withColumns(new_columns), join_medians)

    def with_previous(
        self, order_by: Sequence[str], carried: Sequence[str]
    ) -> SkewAwareGroups:
        """Add a ``previous`` struct of the preceding row's ``order_by`` and ``carried`` columns.

        ``order_by`` must be unique within a group. In a large group, the first row of each range
        partition gets its value from the last row of the preceding range.
        """
        current_row = F.struct(*order_by, *carried)

        def lag_across_ranges(large_df: DataFrame) -> DataFrame:
            bucketed_df = _assign_range_buckets(large_df, [*self.keys, *order_by])
            bucket_keys = [*self.keys, "range_no"]
            group_window = Window.partitionBy(*self.keys).orderBy("range_no")
            boundaries_df = (
                bucketed_df.groupBy(*bucket_keys)
                .agg(F.max(current_row).alias("last"))
                .select(*bucket_keys, F.lag("last").over(group_window).alias("handed"))
            )
            previous_in_bucket = F.lag(current_row).over(
                Window.partitionBy(*bucket_keys).orderBy(*order_by)
            )
            return (
                bucketed_df.join(boundaries_df, bucket_keys)
                .withColumn("previous", F.coalesce(previous_in_bucket, "handed"))
                .drop("range_no", "handed")
            )

        previous_row = F.lag(current_row).over(
            Window.partitionBy(*self.keys).orderBy(*order_by)
        )
        return self._becoming(
            self.ordinary.withColumn("previous", previous_row), lag_across_ranges
        )

    def _becoming(
        self, ordinary_df: DataFrame, transform_large: Callable[[DataFrame], DataFrame]
    ) -> SkewAwareGroups:
        return SkewAwareGroups(
            self.keys,
            ordinary_df,
            None if self.large is None else transform_large(self.large),
        )


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute ``n_values`` and each named percentile per group, at rank ceil(n * percent / 100).

    Intended for low-cardinality values such as days: only a group's value counts go to one task.
    """
    group_window = Window.partitionBy(*keys)
    count_columns = {
        "reached": F.sum("count").over(group_window.orderBy(value)),
        "n_values": F.sum("count").over(group_window),
    }
    percentile_exprs = (
        _min_value_where(value, f"reached * 100 >= n_values * {percent}").alias(name)
        for name, percent in percentiles.items()
    )
    counts_df = rows.groupBy(*keys, value).count().withColumns(count_columns)
    return counts_df.groupBy(*keys, "n_values").agg(*percentile_exprs)


def medians_from_counts(
    counts_df: DataFrame, totals_df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add ``lower_median`` and ``median`` to ``totals_df``, which has each group's ``n_values``.

    ``counts_df`` has the ``count`` of each distinct value per group. Values are ranked by range
    partition.
    """
    bucketed_df = _assign_range_buckets(counts_df, [*keys, value])
    return (
        running_total(
            bucketed_df, keys, value, F.col("range_no"), "reached", F.col("count")
        )
        .join(materialize(totals_df), list(keys))
        .filter("reached * 2 >= n_values AND (reached - count) * 2 <= n_values")
        .groupBy(*totals_df.columns)
        .agg(F.min(value).alias("lower_median"), F.max(value).alias("upper_median"))
        .withColumn("median", _midpoint("upper_median"))
        .drop("upper_median")
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket: Column,
    name: str,
    weight: Column,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group as column ``name``.

    ``bucket`` splits a group into bounded-size ranges and must be non-decreasing in ``order_by``.
    Each bucket is summed independently, then offset by the total of the preceding buckets.
    """
    rows = rows.withColumn("stretch", F.struct(*keys, bucket.alias("position")))
    preceding_window = (
        Window.partitionBy(*(f"stretch.{key}" for key in keys))
        .orderBy("stretch.position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        rows.groupBy("stretch")
        .agg(F.sum(weight).alias("total"))
        .select("stretch", F.sum("total").over(preceding_window).alias("offset"))
        .filter("offset IS NOT NULL")
    )
    cumulative_window = (
        Window.partitionBy("stretch")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(offsets_df, "stretch", "left")
        .withColumn(
            name, F.coalesce("offset", F.lit(0)) + F.sum(weight).over(cumulative_window)
        )
        .drop("stretch", "offset")
    )


def mode_by_group(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each group's most frequent ``value``, breaking ties by the smallest value."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), value)
    return (
        rows.groupBy(*keys, value)
        .count()
        .groupBy(*keys)
        .agg(F.min(sort_key)[value].alias(value))
    )


def _medians_by_rank(
    rows: DataFrame, keys: list[str], value: str, extra_aggs: dict[str, Column]
) -> DataFrame:
    totals_df = rows.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    return medians_from_counts(
        rows.groupBy(*keys, value).count(), totals_df, keys, value
    )


def _assign_range_buckets(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``range_no``.

    The result is materialized because recomputing it could produce different range boundaries.
    """
    partitioned_df = rows.repartitionByRange(*order_by)
    return materialize(partitioned_df.withColumn("range_no", F.spark_partition_id()))


def _midpoint(upper_median: str) -> Column:
    return F.expr(f"lower_median / 2 + {upper_median} / 2")


def _min_value_where(value: str, condition: str) -> Column:
    return F.min(F.when(F.expr(condition), F.col(value)))
