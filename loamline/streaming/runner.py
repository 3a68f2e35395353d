"""Shared streaming infrastructure: file sources, restart recovery and replay of stored tables."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loamline.schemas import INPUT_TABLES, ddl
from loamline.session import default_settings, fixed_setting, run_concurrently
from loamline.sinks.batches import Batches, OpenBatch
from loamline.sinks.master import MasterRun, StoredMaster
from loamline.sources.tables import Tables
from loamline.storage import (
    Folder,
    materialize,
    resolve_output_dir,
    new_scratch_path,
    scratch_scope,
)

NUM_REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# There is no watermark, so state never expires and must be stored off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Incrementally updates tables in ``folder`` from Parquet files in ``<landing_dir>/<source>``.

    After a failure, Spark retries the unfinished micro-batch with the same batch ID. Each batch is
    committed atomically and labelled with that ID, so every row is applied exactly once. Labels and
    the checkpoint path include the job name, so jobs can share a directory if run one at a time.
    """

    sources: tuple[str, ...]

    def __init__(self, tables: Tables, folder: str) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.folder = str(folder)
        self.name = type(self).__name__
        self.batches = Batches(self.spark, self.folder)
        self._has_just_started = True

    def prepare(self) -> None:
        """Write any data required before the first batch. Called on every start."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream passed to ``apply_batch`` from one input stream per source."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        """Write the table changes resulting from ``rows`` to the pending batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a micro-batch in the job's own session so it can be reused and joined."""
        return materialize(rows, reader=self.spark)

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` if given or else ``availableNow``.

        ``state_partitions`` cannot change after the first start. Allow one partition per ten million
        keys the state store will ever hold. It defaults to the session's number of shuffle
        partitions if set, and otherwise to its number of cores.
        """
        self.prepare()
        self._has_just_started = True
        streams = (
            self._read_stream(landing_dir, source, max_files) for source in self.sources
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        n_cores = self.spark.sparkContext.defaultParallelism
        n_partitions = (
            state_partitions
            or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or n_cores
        )
        stream = self.transform(*streams)
        with (
            default_settings(self.spark, _STATE_STORE_CONFIG),
            fixed_setting(self.spark, _SHUFFLE_PARTITIONS_KEY, str(n_partitions)),
        ):
            return (
                stream.writeStream.outputMode("update")
                .foreachBatch(self._take_batch)
                .option("checkpointLocation", f"{self.folder}/_checkpoints/{self.name}")
                .trigger(**trigger)
                .start()
            )

    def _read_stream(
        self, landing_dir: str, source: str, max_files: int | None
    ) -> DataFrame:
        reader = self.spark.readStream.schema(ddl(INPUT_TABLES[source]))
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # By default, the file source ignores files more than a week older than the newest one.
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        Folder(self.spark, f"{landing_dir}/{source}").create()
        return reader.parquet(f"{landing_dir}/{source}")

    def _take_batch(self, rows: DataFrame, batch_id: int) -> None:
        label = f"{self.name}-{batch_id}"
        may_be_retry, self._has_just_started = self._has_just_started, False
        if may_be_retry and self.batches.has_label(label):
            # Already committed, but stateful operators must still run for Spark to save their state.
            rows.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.batches.writing(label) as batch:
            self.apply_batch(rows, batch)


class MasterStream(StreamJob):
    """A streaming job that applies each micro-batch as a run on the master table in ``folder``."""

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        self.master = StoredMaster(self.spark, self.folder)

    def prepare(self) -> None:
        self.master.prepare()

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        self.apply_run(self.hold(rows), MasterRun(self.master, batch))

    @abstractmethod
    def apply_run(self, rows: DataFrame, run: MasterRun) -> None:
        """Load or merge the data delivered by the materialized ``rows`` into the master table."""

    def result(self) -> DataFrame:
        return self.master.read_traced()


def run_stream(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    landing_dir: str | None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Instantiate ``job_class``, run it with ``process_available_input`` and return its result."""
    job = job_class(
        Tables(spark, data_dir),
        resolve_output_dir(spark, job_class.__name__, output_dir),
    )
    process_available_input(job, landing_dir, state_partitions)
    return job.result()


def process_available_input(
    job: StreamJob, landing_dir: str | None, state_partitions: int | None = None
) -> None:
    """Process the files in ``landing_dir`` if given, or else replay the stored tables."""
    if landing_dir:
        job.start(landing_dir, state_partitions=state_partitions).awaitTermination()
    else:
        replay(job, state_partitions=state_partitions)


def replay(
    job: StreamJob,
    n_waves: int = NUM_REPLAY_BATCHES,
    state_partitions: int | None = None,
) -> None:
    """Backfill a job from its stored source tables in ``n_waves`` batches, restarting it for each.

    Rows are assigned to batches by content hash, so an interrupted backfill can safely be rerun.
    """
    landing_dir = f"{job.folder}/landing/{job.name}"
    staging_dir = new_scratch_path(job.spark)
    staging_tasks = (
        partial(
            _write_waves, job.tables.read(source), n_waves, f"{staging_dir}/{source}"
        )
        for source in job.sources
    )
    run_concurrently(job.spark, *staging_tasks)
    for batch_no in range(n_waves):
        for source in job.sources:
            Folder(job.spark, f"{landing_dir}/{source}").create()
            staged_batch = Folder(job.spark, f"{staging_dir}/{source}/wave={batch_no}")
            landing_path = f"{landing_dir}/{source}/wave-{batch_no}"
            if staged_batch.exists() and not Folder(job.spark, landing_path).exists():
                staged_batch.rename(landing_path)
        job.start(landing_dir, state_partitions=state_partitions).awaitTermination()


def _write_waves(rows: DataFrame, n_waves: int, folder: str) -> None:
    batch_no = F.pmod(F.xxhash64(*rows.columns), F.lit(n_waves))
    rows.withColumn("wave", batch_no).write.partitionBy("wave").parquet(folder)
