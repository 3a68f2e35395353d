"""A checkpointed batch load that can resume after an interruption at any point."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators import blocks, gates
from loamline.plans import intake
from loamline.sinks.batches import AppendOnlyTable, OpenBatch
from loamline.sinks.master import StoredMaster
from loamline.sizing import is_small
from loamline.sources.tables import Tables
from loamline.storage import materialize, resolve_output_dir, scratch_scope

_CHECKPOINT_SCHEMA = {"delivery_id": "bigint", "passes": "boolean"}


class LoadInterrupted(Exception):
    """Raised when a load is stopped after writing a batch but before committing it."""


class ResumableLoad:
    """Loads each delivery with decoded rows exactly once into ``output_dir``.

    A batch's rows are committed atomically with its checkpoint in the ``finished`` table, so any
    uncommitted output of an interrupted run is ignored and reprocessed. The checkpoint also records
    whether each delivery ``passes`` validation. All state is persisted in storage.
    """

    def __init__(self, tables: Tables, output_dir: str) -> None:
        self._tables = tables
        self.master = StoredMaster(tables.spark, output_dir)
        self.finished = AppendOnlyTable(
            self.master.batches, "finished_deliveries", _CHECKPOINT_SCHEMA
        )

    def run(
        self,
        n_batches: int = 1,
        retry_stopped: bool = False,
        should_stop: Callable[[OpenBatch], bool] = lambda batch: False,
    ) -> None:
        """Load pending deliveries in ID order, in approximately ``n_batches`` batches.

        With ``retry_stopped``, deliveries that failed validation in earlier runs are also retried.
        ``should_stop`` is called after each batch is written and before it is checkpointed.
        """
        spark = self._tables.spark
        retry_cutoff = self.master.batches.next_number() if retry_stopped else 0
        processed_filter = f"passes OR batch >= {retry_cutoff}"
        for remaining_batches in range(n_batches, 0, -1):
            with scratch_scope(spark):
                deliveries = self._waiting(
                    processed_filter, share=1 / remaining_batches
                )
                if deliveries is None:
                    return
                validated = intake.validate_deliveries(self._inputs_of(deliveries))
                checkpoint = gates.summarize_violations(
                    deliveries, validated.violations
                )
                with self.master.run("load") as run:
                    intake.write_load(validated, run, once=True)
                    if should_stop(run.batch):
                        raise LoadInterrupted(
                            f"batch {run.batch.number} was not recorded"
                        )
                    self.finished.append(checkpoint, run.batch)

    def _inputs_of(self, deliveries: DataFrame) -> Tables:
        """Return the input tables for a batch of deliveries.

        Large inputs are not pre-filtered if the batch covers most deliveries, as that saves little.
        """
        tables = self._tables
        if (
            not is_small(tables.sheet_rows)
            and 2 * deliveries.count() > tables.deliveries.count()
        ):
            return tables.replace(deliveries=deliveries)
        return intake.restrict_to_deliveries(tables, deliveries)

    def _waiting(self, processed_filter: str, share: float) -> DataFrame | None:
        """Return about ``share`` of the pending deliveries with sheet rows, or None if none remain."""
        processed = self.finished.read_numbered().filter(processed_filter)
        unprocessed = self._tables.deliveries.join(
            processed, "delivery_id", "left_anti"
        )
        pending = materialize(
            blocks.filter_deliveries_with_rows(unprocessed, self._tables.sheet_rows)
        )
        sort_key = F.col("delivery_id").cast("double")
        (upper_bound,) = pending.agg(F.percentile_approx(sort_key, share)).first()
        return None if upper_bound is None else pending.filter(sort_key <= upper_bound)


def load_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_batches: int = 1,
    retry_stopped: bool = False,
) -> DataFrame:
    """Incrementally load decoded sheets into ``output_dir`` and return its master table.

    Deliveries that previously failed validation are retried only if ``retry_stopped`` is set.
    """
    load = ResumableLoad(Tables(spark, data_dir), output_dir)
    load.run(n_batches, retry_stopped)
    return load.master.read_traced()


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a failure between write and commit, resume the load and return the master table.

    The first run writes about a quarter of the deliveries and stops before committing them. The
    second resumes from the persisted state, and the third is a no-op because nothing is pending.
    """
    output_path = resolve_output_dir(spark, "resume_interrupted_load", output_dir)
    with suppress(LoadInterrupted):
        ResumableLoad(Tables(spark, data_dir), output_path).run(
            4, should_stop=lambda batch: True
        )
    load_in_batches(spark, data_dir, output_path)
    return load_in_batches(spark, data_dir, output_path)
