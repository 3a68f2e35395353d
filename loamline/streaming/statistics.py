"""Incrementally maintained statistics over the master table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators.joins import bloom_split
from loamline.operators.master import is_reading
from loamline.schemas import MASTER
from loamline.sinks.batches import OpenBatch
from loamline.sinks.partitions import LOCATION, PartitionedTable
from loamline.sources.tables import Tables
from loamline.streaming.runner import StreamJob, run_stream

_SERIES_KEY_SCHEMA = {"site_name": "string", "parameter_dataset": "string"}
_STATISTICS_SCHEMA = {
    **_SERIES_KEY_SCHEMA,
    "n_readings": "bigint",
    "mean_value": "double",
    "low": "double",
    "high": "double",
    "latest_date": "timestamp_ntz",
    "latest_value": "double",
}

# Bucket by area because field crews visit an area's sites together.
_AREA_BUCKET_EXPR = "pmod(xxhash64(substring_index(site_name, '_', 1)), 8)"


class SiteStatistics(StreamJob):
    """Deduplicates incoming rows and merges the new ones into the per-series statistics.

    Deduplication uses an aggregation, which unlike ``dropDuplicates`` combines duplicates map-side
    before the shuffle. A row is new if its first-seen and last-seen batch timestamps are equal.
    """

    sources = ("soil_chemistry",)

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self._statistics = PartitionedTable(
            self.batches,
            "site_statistics",
            _STATISTICS_SCHEMA,
            _AREA_BUCKET_EXPR,
            is_scattered=True,
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        (master,) = streams
        return (
            master.filter(is_reading())
            .dropna(subset=list(_SERIES_KEY_SCHEMA))
            .withColumn("seen_at", F.current_timestamp())
            .groupBy(
                *_SERIES_KEY_SCHEMA,
                "start_date",
                "min_value",
                _row_hash().alias("digest"),
            )
            .agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
        )

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        row_stats = rows.filter("is_new").selectExpr(
            *_SERIES_KEY_SCHEMA,
            "1L AS n_readings",
            *(
                f"min_value AS {name}"
                for name in ("mean_value", "low", "high", "latest_value")
            ),
            "start_date AS latest_date",
        )
        batch_stats = self.hold(_merge_statistics(row_stats))
        affected_stats, _ = bloom_split(
            self._statistics.near(batch_stats), batch_stats, ["site_name"]
        )
        slices = self._statistics.slices_of(affected_stats)
        merged_stats = _merge_statistics(
            batch_stats.unionByName(self._statistics.beside(slices).drop(LOCATION))
        )
        self._statistics.write(merged_stats, batch, slices)

    def result(self) -> DataFrame:
        return self._statistics.read()


def stream_site_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the count, mean, range and latest value of distinct readings per site and parameter.

    Processes the Parquet files in ``landing_dir`` if given, or else replays the stored master table.
    The state store has one entry per distinct reading; see ``StreamJob.start`` for
    ``state_partitions``.
    """
    return run_stream(
        SiteStatistics, spark, data_dir, output_dir, landing_dir, state_partitions
    )


def _merge_statistics(partial_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates into one ``_STATISTICS_SCHEMA`` row per series."""
    dated_value = F.when(
        F.col("latest_date").isNotNull(), F.struct("latest_date", "latest_value")
    )
    weighted_mean = "sum(mean_value * n_readings) / sum(n_readings)"
    return partial_stats.groupBy(*_SERIES_KEY_SCHEMA).agg(
        F.sum("n_readings").alias("n_readings"),
        F.expr(f"if(count(*) = 1, max(mean_value), {weighted_mean}) AS mean_value"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max(dated_value).latest_date.alias("latest_date"),
        F.max(dated_value).latest_value.alias("latest_value"),
    )


def _row_hash() -> Column:
    """Return a 32-byte hash of a master row, so that long notes do not inflate the state store."""
    # Adding 0.0 normalizes -0.0 to 0.0, and casting timestamps to string preserves microseconds.
    fields = (
        (F.col(name) + 0.0 if dtype == "double" else F.col(name)).cast("string")
        for name, dtype in MASTER.items()
    )
    return F.unhex(F.sha2(F.to_json(F.array(*fields)), 256))
