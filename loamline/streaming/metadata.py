"""Streaming jobs for field catalog rows and manually entered sample metadata.

Each job processes the Parquet files in ``landing_dir`` if given, or else replays the stored tables.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline import schemas
from loamline.operators import samples
from loamline.operators.joins import semi_join, select_join_keys, bloom_join
from loamline.plans import intake
from loamline.session import run_concurrently
from loamline.sinks.batches import OpenBatch
from loamline.sinks.partitions import (
    DELIVERY_RANGE_PARTITION_EXPR,
    LOCATION,
    PartitionedTable,
)
from loamline.sources.tables import Tables
from loamline.storage import materialize, scratch_scope
from loamline.streaming.runner import StreamJob, run_stream

# Samples and catalog rows are stored once per lookup key.
_KEYED_SAMPLE_SCHEMA = {
    "key": "string",
    "delivery_id": "bigint",
    "profile": "string",
    "lab_id": "string",
    "sample_id": "string",
}
_KEYED_CATALOG_SCHEMA = {
    "key": "string",
    "event_name": "string",
    "start_date": "timestamp_ntz",
    "chem": "string",
}

# Keys arrive unordered. The tables are append-only, so bucketing only serves to prune reads.
_KEY_BUCKET_EXPR = "pmod(xxhash64(key), 32)"

# Lookup key prefixes: upland visit, wetland visit, soil bag, and soil bags by visit.
_UPLAND = "upland:"
_VISIT = "visit:"
_BAG = "bag:"
_BAGS_OF = "bags of:"

_CURRENT_OVERRIDE_SCHEMA = {
    "delivery_id": "bigint",
    "sample_id": "string",
    **schemas.SAMPLE_OVERRIDES,
    "n_entries": "bigint",
}


class LateEventResolver(StreamJob):
    """Stores incoming catalog rows and rematches the samples they affect.

    A late wetland visit retracts an upland match, which a stream-stream join cannot do. Samples and
    catalogs are partitioned by lookup key, so each batch reads only the relevant partitions.
    """

    sources = ("upland_events", "wetland_events", "wetland_soil")

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        key_partitioned_table = partial(
            PartitionedTable, self.batches, part=_KEY_BUCKET_EXPR, is_scattered=True
        )
        self._roster = key_partitioned_table("roster", _KEYED_SAMPLE_SCHEMA)
        self._catalogs = key_partitioned_table("catalog_rows", _KEYED_CATALOG_SCHEMA)
        self._metadata = PartitionedTable(
            self.batches,
            "sample_metadata",
            schemas.SAMPLE_METADATA,
            DELIVERY_RANGE_PARTITION_EXPR,
        )

    def prepare(self) -> None:
        if self._roster.exists():
            return
        with scratch_scope(self.spark), self.batches.writing("roster") as batch:
            roster = materialize(
                samples.build_roster(intake.get_block_ids(self.tables))
            )
            run_concurrently(
                self.spark,
                partial(self._roster.write, _explode_sample_join_keys(roster), batch),
                partial(
                    self._metadata.write, samples.with_default_metadata(roster), batch
                ),
            )

    def transform(self, *streams: DataFrame) -> DataFrame:
        upland, visits, bags = streams
        bag_keys = F.array(_key(_BAG, "chem"), _key(_BAGS_OF, "event_name"))
        keyed_streams = (
            samples.build_upland_lookup(upland).withColumn(
                "key", _key(_UPLAND, "upland_key")
            ),
            visits.withColumn("key", _key(_VISIT, "event_name")),
            bags.withColumn("key", F.explode(bag_keys)),
        )
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        return (
            reduce(union, keyed_streams)
            .select(*_KEYED_CATALOG_SCHEMA)
            .filter("key IS NOT NULL")
        )

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        new_rows = self.hold(rows)
        steps = (self._catalogs.write, self._match_again)
        run_concurrently(
            self.spark, *(partial(step, new_rows, batch) for step in steps)
        )

    def _match_again(self, new_rows: DataFrame, batch: OpenBatch) -> None:
        def lookup_catalog_rows(prefix: str, df: DataFrame, column: str) -> DataFrame:
            keys = df.select(_key(prefix, column).alias("key"))
            catalog_rows = (
                self._catalogs.near(keys).drop(LOCATION).unionByName(new_rows)
            )
            candidates = catalog_rows.filter(F.col("key").startswith(prefix))
            return materialize(
                bloom_join(
                    candidates, select_join_keys(keys, ["key"]), ["key"], "left_semi"
                )
            )

        new_visit_bags = lookup_catalog_rows(
            _BAGS_OF, new_rows.filter(F.col("key").startswith(_VISIT)), "event_name"
        )
        sample_keyed_rows = new_rows.filter(
            F.col("key").startswith(_UPLAND) | F.col("key").startswith(_BAG)
        )
        changed_keys = sample_keyed_rows.select("key").union(
            new_visit_bags.select(_key(_BAG, "chem"))
        )
        affected_samples = semi_join(
            self._roster.near(changed_keys), changed_keys, ["key"]
        ).drop("key", LOCATION)
        roster = samples.parse_sample_labels(materialize(affected_samples.distinct()))

        upland, bags = run_concurrently(
            self.spark,
            partial(
                lookup_catalog_rows,
                _UPLAND,
                samples.with_upland_key(roster),
                "upland_key",
            ),
            partial(lookup_catalog_rows, _BAG, roster, "sample_id"),
        )
        upland_key = F.substr("key", F.lit(len(_UPLAND) + 1)).alias("upland_key")
        upland = upland.select(upland_key, "start_date")
        bags = bags.select("event_name", "chem")
        visits = lookup_catalog_rows(_VISIT, bags, "event_name").select(
            "event_name", "start_date"
        )
        matched = samples.match_wetland(
            samples.join_upland_lookup(roster, upland),
            samples.build_wetland_catalog(visits, bags),
        )
        self._metadata.upsert(
            materialize(matched), [*samples.SAMPLE_KEY, "lab_id"], batch
        )

    def result(self) -> DataFrame:
        return self._metadata.read()


class CurrentOverrides(StreamJob):
    """Aggregates overrides per sample and upserts the samples changed by each batch."""

    sources = ("sample_overrides",)

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self._current = PartitionedTable(
            self.batches,
            "current_overrides",
            _CURRENT_OVERRIDE_SCHEMA,
            DELIVERY_RANGE_PARTITION_EXPR,
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        return samples.get_latest_overrides(*streams)

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        self._current.upsert(self.hold(rows), samples.SAMPLE_KEY, batch)

    def result(self) -> DataFrame:
        return self._current.read()


def stream_resolve_late_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Resolve pending samples as visits and soil bags arrive, and return the sample metadata."""
    return run_stream(LateEventResolver, spark, data_dir, output_dir, landing_dir)


def stream_current_overrides(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain the latest manual override per sample; late older entries only increase the count.

    The state store has one entry per sample; see ``StreamJob.start`` for ``state_partitions``.
    """
    return run_stream(
        CurrentOverrides, spark, data_dir, output_dir, landing_dir, state_partitions
    )


def _key(prefix: str, column: str) -> Column:
    return F.concat(F.lit(prefix), column)


def _explode_sample_join_keys(roster: DataFrame) -> DataFrame:
    keys = F.array(_key(_UPLAND, "upland_key"), _key(_BAG, "sample_id"))
    return samples.with_upland_key(roster).withColumn("key", F.explode(keys))
