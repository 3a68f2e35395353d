"""A copy-on-write partitioned Parquet table with batched inserts, upserts and deletes.

Spark's ``partitionBy`` writes rows to ``batch=<n>/table=<name>/part=<p>/slice=<task>``, where a
*slice* is one task's output for one partition. Reads join those files with the small ``MANIFEST``
table, and dynamic partition pruning limits the scan to folders that can match. Inserts rewrite
nothing, and deletes rewrite only the slices that contain the deleted rows. Each task writes the
rows it already holds, so a skewed partition simply has many slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.operators.joins import filter_by_keys, select_join_keys
from loamline.schemas import Schema
from loamline.sinks.batches import MANIFEST_SCHEMA, Batches, OpenBatch
from loamline.sizing import estimate_input_bytes, is_small
from loamline.storage import materialize

# Column that identifies the slice a row is stored in. A ``located_df`` includes this column.
LOCATION = "location"

# Delivery IDs are assigned in arrival order, so a run's deliveries span few of these ranges.
DELIVERY_RANGE_PARTITION_EXPR = "delivery_id div 2048"

# Broadcast the manifest up to this size (on the order of a million slices). Above it, the join
# shuffles.
MAX_BROADCAST_BYTES = 8 * 2**20

_PARTITION_COLUMNS = ["part", "slice"]

# Rows are clustered by delivery and season, so other column statistics would not help data skipping.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.size.statistics.enabled": False,
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#delivery_id": True,
    "parquet.column.statistics.enabled#start_date": True,
    "parquet.column.statistics.enabled#year_sampled": True,
}


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``part``, an integer SQL expression over its key columns.

    If incoming rows are not clustered by ``part``, set ``is_scattered`` to rebalance them into
    fewer files. Key comparisons are null-safe. Each batch may modify the table only once.
    """

    batches: Batches
    name: str
    schema: Schema
    part: str = "0"
    is_scattered: bool = False

    def exists(self) -> bool:
        return self.batches.any_holds(self._entry)

    def read(self) -> DataFrame:
        """Return all rows as of the last committed batch."""
        return self.located().drop(LOCATION)

    def located(self) -> DataFrame:
        """Return the same rows as ``read``, with the ``LOCATION`` column."""
        return self._scan(self._slices())

    def near(self, df: DataFrame) -> DataFrame:
        """Return the rows, with locations, of only the partitions that the keys in ``df`` map to."""
        partitions_df = select_join_keys(df.selectExpr(self._part_column), ["part"])
        return self._scan(self._slices().join(partitions_df, "part", "left_semi"))

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows, with locations, that match a row of ``df`` on ``keys``."""
        return _filter_by_listed_keys(self.near(df), df, keys, "left_semi")

    def beside(self, located_df: DataFrame) -> DataFrame:
        """Return all rows, with locations, of the slices referenced by ``located_df``."""
        return self._scan(self._slices_by(located_df, "left_semi"))

    def slices_of(self, located_df: DataFrame) -> DataFrame:
        """Materialize the distinct locations in ``located_df``, for use in place of the full rows."""
        return materialize(located_df.select(LOCATION).distinct())

    def write(
        self, df: DataFrame, batch: OpenBatch, replaced_df: DataFrame | None = None
    ) -> None:
        """Write ``df``, replacing every slice whose location appears in ``replaced_df``."""
        path = f"{batch.folder}/{self._entry}"
        df = df.selectExpr(*self.schema, self._part_column)
        df = df.hint("rebalance", "part") if self.is_scattered else df
        sliced_df = df.withColumn("slice", F.spark_partition_id())
        sliced_df.write.options(**_FILE_OPTIONS).parquet(
            path, partitionBy=_PARTITION_COLUMNS
        )
        new_slices_df = (
            self.batches.spark.read.schema("part bigint, slice int")
            .parquet(path)
            .distinct()
            .withColumns(
                {"table": F.lit(self.name), "batch": F.lit(batch.number).cast("bigint")}
            )
        )
        retained_slices_df = (
            self._slices()
            if replaced_df is None
            else self._slices_by(replaced_df, "left_anti")
        )
        batch.in_force[self.name] = retained_slices_df.drop(LOCATION).unionByName(
            new_slices_df
        )

    def exchange(
        self,
        inserts_df: DataFrame,
        deletes_df: DataFrame,
        keys: Sequence[str],
        batch: OpenBatch,
    ) -> None:
        """Insert ``inserts_df`` and delete ``deletes_df`` in a single write.

        ``deletes_df`` must have locations and include every stored row that shares its keys.
        """
        retained_df = _filter_by_listed_keys(
            self.beside(deletes_df), deletes_df, keys, "left_anti"
        )
        self.write(
            retained_df.select(*self.schema).union(inserts_df.select(*self.schema)),
            batch,
            deletes_df,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], batch: OpenBatch) -> None:
        """Insert ``df``, replacing stored rows with the same keys. ``df`` is read twice."""
        if self.exists():
            replaced_df = self.matching(df, keys).select(*keys, LOCATION)
            self.exchange(df, materialize(replaced_df), keys, batch)
        else:
            self.write(df, batch)

    def compact(self, max_batches: int) -> None:
        """Rewrite the partitions whose rows span more than ``max_batches`` batches."""
        batch_counts_df = (
            self._slices().groupBy("part").agg(F.count_distinct("batch").alias("n"))
        )
        fragmented_df = self._slices().join(
            batch_counts_df.filter(F.col("n") > max_batches), "part", "left_semi"
        )
        if not fragmented_df.isEmpty():
            with self.batches.writing("compact") as batch:
                replace(self, is_scattered=True).write(
                    self.beside(fragmented_df), batch, fragmented_df
                )

    def superseded_folders(self) -> DataFrame:
        """Return the ``folder`` of each superseded slice, which new readers will not open."""
        folder = F.format_string(
            "%s/batch=%d/table=%s/part=%d/slice=%d",
            F.lit(self.batches.folder),
            *("batch", "table", "part", "slice"),
        )
        all_slices_df = self.batches.in_force(ever=True).filter(
            F.col("table") == self.name
        )
        return all_slices_df.subtract(self.batches.in_force()).select(
            folder.alias("folder")
        )

    @property
    def _entry(self) -> str:
        return f"table={self.name}"

    @property
    def _part_column(self) -> str:
        return f"coalesce(bigint({self.part}), 0) AS part"

    def _slices(self) -> DataFrame:
        slices_df = self.batches.in_force().filter(F.col("table") == self.name)
        return slices_df.withColumn(LOCATION, _location())

    def _slices_by(self, located_df: DataFrame, how: str) -> DataFrame:
        return self._slices().join(
            select_join_keys(located_df, [LOCATION]), LOCATION, how
        )

    def _scan(self, slices_df: DataFrame) -> DataFrame:
        locations_df = slices_df.select(LOCATION)
        if estimate_input_bytes(self.batches.in_force()) <= MAX_BROADCAST_BYTES:
            locations_df = F.broadcast(locations_df)
        scan_df = self.batches.scan(self._entry, {**self.schema, **MANIFEST_SCHEMA})
        located_df = scan_df.withColumn(LOCATION, _location())
        return located_df.join(locations_df, LOCATION, "left_semi").select(
            *self.schema, LOCATION
        )


def _location() -> Column:
    return F.concat_ws("/", "batch", "part", "slice")


def _filter_by_listed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = F.struct(*keys)
    keys_df = lookup_df.select(join_key.alias("listed_key"))
    keys_df = (
        select_join_keys(keys_df, ["listed_key"])
        if is_small(df)
        else materialize(keys_df.distinct())
    )
    return filter_by_keys(df.withColumn("listed_key", join_key), keys_df, how).drop(
        "listed_key"
    )
