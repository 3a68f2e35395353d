"""A folder's master table, the target of every load, merge, correction and retraction.

A run commits its master rows, audit log and other side tables atomically as one batch (see
``sinks.batches``). The audit log therefore always matches the stored data, and an interrupted run
leaves either the old or the new version of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline import schemas
from loamline.operators import ledger, merging
from loamline.operators.joins import (
    filter_by_keys,
    delivery_id_range_filter,
    select_join_keys,
    anti_join,
    bloom_split,
    bloom_join,
)
from loamline.operators.master import count_duplicates, has_event
from loamline.operators.measurements import split_rejects
from loamline.operators.merging import MERGE_KEY, filter_by_status
from loamline.operators.samples import SAMPLE_KEY
from loamline.schemas import STORED_MASTER, SchemaError, pad_to_schema
from loamline.session import run_concurrently
from loamline.sinks.batches import Batches, AppendOnlyTable, OpenBatch
from loamline.sinks.outputs import (
    AUDIT,
    AUDIT_ENTRY_SCHEMA,
    MASTER,
    REJECTS,
    SIDE_TABLES,
    LoadOutputs,
)
from loamline.sinks.partitions import PartitionedTable
from loamline.sinks.publishing import finalize_table_swap
from loamline.sizing import is_small, repartition_small_scan
from loamline.storage import Folder, materialize, resolve_output_dir, table_path

# Partition by the year in the event name, if any. A run's events span few seasons, and this value
# is derived from the merge key, unlike the stored year, which may be wrong or corrected later.
SEASON_PARTITION_EXPR = (
    "try_cast(regexp_extract(event_name, '_((?:19|20)[0-9]{2})') AS int)"
)

WITHDRAWAL_SCHEMA = {
    "delivery_id": "bigint",
    "replaced_by": "bigint",
    "reason": "string",
}
CORRECTION_SCHEMA = {
    "delivery_id": "bigint",
    "sample_id": "string",
    "correction": "string",
    "old": schemas.METADATA_TYPE,
    "new": schemas.METADATA_TYPE,
}

_DISPLACED_SCHEMA = {**STORED_MASTER, "displaced_in": "bigint"}
_RESULT_KEY = ["delivery_id", "block_no", "row_no", "parameter_raw", "data_flag"]
_REJECTED_CELL_KEY = ["delivery_id", "block_no", "row_no", "column_no", "raw_value"]


class StoredMaster:
    """A folder's ``soil_chemistry`` table. Any job can read it by using the folder as ``data_dir``.

    ``rows`` holds the current rows, ``displaced`` the rows that merges replaced or skipped in favor
    of later ones, ``withdrawn`` the permanently withdrawn deliveries, and ``corrections`` the
    sample corrections. All state lives in storage.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.batches = Batches(spark, folder)
        self.rows = PartitionedTable(
            self.batches, MASTER, STORED_MASTER, SEASON_PARTITION_EXPR
        )
        self.displaced = PartitionedTable(
            self.batches, "displaced_rows", _DISPLACED_SCHEMA, SEASON_PARTITION_EXPR
        )
        self.withdrawn = AppendOnlyTable(
            self.batches, "withdrawn_deliveries", WITHDRAWAL_SCHEMA
        )
        self.corrections = AppendOnlyTable(
            self.batches, "corrections", CORRECTION_SCHEMA
        )

    def read(self, *extra_columns: str) -> DataFrame:
        """Return ``delivery_id``, the master columns and ``extra_columns``, in that order."""
        return self.rows.read().select("delivery_id", *schemas.MASTER, *extra_columns)

    def read_traced(self) -> DataFrame:
        """Return the master columns, preceded by each row's position in its source sheet."""
        return self.rows.read().select(*schemas.TRACED_MASTER)

    def side_table(self, name: str) -> DataFrame:
        """Return the rows that all committed runs have written to one of the ``SIDE_TABLES``."""
        return AppendOnlyTable(self.batches, name, SIDE_TABLES[name]).read()

    def prepare(self, load_history: Callable[[], DataFrame] | None = None) -> None:
        """Prepare the table for a run, seeding a new table from ``load_history`` if given.

        A plain ``soil_chemistry.parquet`` in the folder takes precedence as the history and is not
        modified. Raises ``SchemaError`` before any write if its schema differs, if it has changed
        since it was copied, or if the folder has master rows in another layout, which a run would
        shadow.
        """
        folder = Folder(self.spark, self.batches.folder)
        plain_name = f"{MASTER}.parquet"
        if self.batches.any_holds(plain_name):
            raise SchemaError(
                f"{self.batches.folder} holds master rows in an unknown layout"
            )
        finalize_table_swap(self.spark, self.batches.folder, MASTER)
        label = "copy"
        if (plain_df := self._plain_table()) is not None:
            label = f"copy-of-{folder.size_of(plain_name)}-bytes"
            load_history = lambda: plain_df
            if self.rows.exists() and not self.batches.has_label(label):
                raise SchemaError(
                    f"{plain_name} is not what {self.batches.folder} started from"
                )
        if load_history and not self.rows.exists():
            with self.batches.writing(label) as batch:
                self.rows.write(
                    pad_to_schema(
                        repartition_small_scan(
                            load_history(), F.expr(SEASON_PARTITION_EXPR)
                        ),
                        STORED_MASTER,
                    ),
                    batch,
                )

    @contextmanager
    def run(self, label: str) -> Iterator[MasterRun]:
        """Open a run whose writes are committed only if the ``with`` block exits normally."""
        self.prepare()
        with self.batches.writing(label) as batch:
            yield MasterRun(self, batch)

    def revise(
        self,
        label: str,
        transform: Callable[[DataFrame], DataFrame],
        columns: Sequence[str],
    ) -> None:
        """Update the table with ``transform``, which must change only ``columns`` and keep the rest.

        A column-pruned scan finds the slices to rewrite. If there are none, nothing is written.
        """
        tracked_columns = F.struct(*columns)
        comparison_df = transform(
            self.rows.located().withColumn("before", tracked_columns)
        )
        changed_slices_df = self.rows.slices_of(
            comparison_df.filter(tracked_columns != F.col("before"))
        )
        if not changed_slices_df.isEmpty():
            with self.batches.writing(label) as batch:
                self.rows.write(
                    transform(self.rows.beside(changed_slices_df)),
                    batch,
                    changed_slices_df,
                )

    def drop_copies(self) -> DataFrame:
        """Deduplicate on all stored columns and return each distinct row with its ``n_copies``.

        Every dropped duplicate gets an audit entry.
        """
        counts_df = count_duplicates(self.rows.read())
        duplicates_df = materialize(counts_df.filter("n_copies > 1"))
        if not duplicates_df.isEmpty():
            with self.batches.writing("drop-copies") as batch:
                audit_df = pad_to_schema(
                    ledger.explode_dropped_duplicates(duplicates_df), AUDIT_ENTRY_SCHEMA
                )
                run_concurrently(
                    self.spark,
                    partial(
                        self.rows.upsert, duplicates_df, list(STORED_MASTER), batch
                    ),
                    partial(
                        LoadOutputs(self.spark, batch.folder).append, AUDIT, audit_df
                    ),
                )
        return counts_df

    def _plain_table(self) -> DataFrame | None:
        path = table_path(self.batches.folder, MASTER)
        if not Folder(self.spark, path).exists():
            return None
        try:
            return schemas.require_schema(
                self.spark.read.parquet(path), schemas.MASTER, path
            )
        except AnalysisException as error:
            has_no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if has_no_files:
                return None
            raise


class MasterRun(LoadOutputs):
    """A run that writes side tables and performs a single ``load``, ``merge`` or ``retract``.

    The attempted inserts are read several times, so callers should materialize them first.
    """

    def __init__(self, master: StoredMaster, batch: OpenBatch) -> None:
        super().__init__(master.spark, batch.folder)
        self.master = master
        self.batch = batch

    def load(
        self,
        attempts_df: DataFrame,
        once: bool = False,
        withdrawing: DataFrame | None = None,
    ) -> DataFrame:
        """Append the accepted rows without replacing any, excluding withdrawn deliveries.

        With ``once``, skip results that an earlier run has already stored or displaced.
        ``withdrawing`` lists deliveries to retract in the same run. Returns the attempted inserts,
        each with its ``status``.
        """
        master = self.master
        withdrawn_df = self.master.withdrawn.read()
        if withdrawing is not None:
            new_withdrawals_df = anti_join(withdrawing, withdrawn_df, ["delivery_id"])
            withdrawing = materialize(
                pad_to_schema(new_withdrawals_df, WITHDRAWAL_SCHEMA)
            )
            master.withdrawn.append(withdrawing, self.batch)
            withdrawn_df = withdrawn_df.union(withdrawing)
        incoming_df = _mark_withdrawn_as_barred(attempts_df, withdrawn_df)
        if once and master.rows.exists():
            incoming_df = self._unless_known(incoming_df)

        inserts_df = pad_to_schema(
            filter_by_status(incoming_df, merging.APPENDED), STORED_MASTER
        )
        if withdrawing is None or withdrawing.isEmpty():
            self._store(
                incoming_df, {}, partial(master.rows.write, inserts_df, self.batch)
            )
            return incoming_df
        removed_df, restored_df = self._undo(withdrawing, withdrawn_df)
        inserts_df = inserts_df.union(restored_df)
        self._store(
            incoming_df,
            {merging.REMOVED: removed_df, merging.RESTORED: restored_df},
            partial(
                master.rows.exchange,
                inserts_df,
                removed_df,
                ["delivery_id"],
                self.batch,
            ),
        )
        return incoming_df

    def merge(self, attempts_df: DataFrame) -> None:
        """Upsert by event and parameter, keeping the rows of the latest delivery across all runs.

        Skips rows without an event, and rows of samples that were stored and then corrected,
        possibly to another event. Only the season partitions of the incoming events are read.
        """
        master = self.master
        corrected_keys_df = self.master.corrections.read().select(*SAMPLE_KEY)
        incoming_df = (
            _mark_withdrawn_as_barred(
                attempts_df.withColumn("merged", F.lit(True)), master.withdrawn.read()
            )
            .transform(merging.pass_over, ~has_event(), merging.UNRESOLVED)
            .transform(
                merging.pass_over_listed, corrected_keys_df, merging.ALREADY_STORED
            )
        )
        incoming_sets_df = materialize(
            merging.collect_parameter_sets(
                filter_by_status(incoming_df, merging.APPENDED)
            )
        )
        existing_df = candidates_df = master.rows.near(incoming_sets_df).filter(
            has_event()
        )
        if not is_small(existing_df):
            candidates_df, _ = bloom_split(
                existing_df, incoming_sets_df, ["event_name"]
            )
        conflicts_df = materialize(
            merging.find_conflicting_keys(
                incoming_sets_df, merging.collect_parameter_sets(candidates_df)
            )
        )
        superseded_keys_df = merging.get_superseded_keys(conflicts_df)
        (incoming_df, superseded_df), removed_df = run_concurrently(
            self.spark,
            partial(merging.settle_offers, incoming_df, incoming_sets_df, conflicts_df),
            lambda: materialize(
                bloom_join(existing_df, superseded_keys_df, MERGE_KEY, "left_semi")
            ),
        )
        inserts_df = pad_to_schema(
            filter_by_status(incoming_df, merging.APPENDED), STORED_MASTER
        )
        self._store(
            incoming_df,
            {merging.REMOVED: removed_df},
            partial(
                master.rows.exchange, inserts_df, removed_df, MERGE_KEY, self.batch
            ),
            partial(self._keep_displaced, removed_df, superseded_df),
        )

    def retract(self, deliveries_df: DataFrame) -> None:
        """Permanently remove all rows of these deliveries and restore the rows they replaced.

        ``deliveries_df`` needs a ``delivery_id``. Other ``WITHDRAWAL_SCHEMA`` columns are optional.
        """
        self.load(
            schemas.create_empty_df(self.spark, SIDE_TABLES[REJECTS]),
            withdrawing=deliveries_df,
        )

    def _unless_known(self, incoming_df: DataFrame) -> DataFrame:
        """Mark results that are already stored or displaced as skipped.

        Matches individual results because a merge may store only part of a delivery.
        """
        delivery_ids_df = materialize(incoming_df.select("delivery_id").distinct())
        range_filter = delivery_id_range_filter(delivery_ids_df)
        master = self.master
        tables_by_status = {
            merging.ALREADY_STORED: master.rows,
            merging.SUPERSEDED: master.displaced,
        }
        for status, table in tables_by_status.items():
            if table.exists():
                existing_df = filter_by_keys(
                    table.read().filter(range_filter), delivery_ids_df
                )
                incoming_df = merging.pass_over_listed(
                    incoming_df, materialize(existing_df[_RESULT_KEY]), status
                )
        return incoming_df

    def _undo(
        self, withdrawing: DataFrame, withdrawn_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows being withdrawn, with locations, and the rows to restore in their place."""
        table = self.master.rows
        join_keys = ["delivery_id"]
        in_range_df = table.located().filter(delivery_id_range_filter(withdrawing))
        removed_df = materialize(
            filter_by_keys(in_range_df, select_join_keys(withdrawing, join_keys))
        )
        if not self.master.displaced.exists():
            return removed_df, schemas.create_empty_df(self.spark, STORED_MASTER)
        vacated_keys_df = materialize(merging.get_vacated_keys(removed_df))
        candidates_df = anti_join(
            self.master.displaced.matching(vacated_keys_df, MERGE_KEY),
            withdrawn_df,
            join_keys,
        )
        restored_df = merging.find_rows_to_restore(
            materialize(candidates_df), table.matching(vacated_keys_df, MERGE_KEY)
        )
        return removed_df, restored_df.withColumn("restored", F.lit(True)).select(
            *STORED_MASTER
        )

    def _keep_displaced(self, removed_df: DataFrame, superseded_df: DataFrame) -> None:
        """Archive rows that a retraction may need to restore. Resubmitted rows are archived once."""
        displaced_table = self.master.displaced
        join_keys = [*MERGE_KEY, "delivery_id"]
        if displaced_table.exists():
            superseded_df = materialize(superseded_df)
            superseded_df = anti_join(
                superseded_df,
                displaced_table.matching(superseded_df, join_keys),
                join_keys,
            )
        superseded_df = anti_join(superseded_df, removed_df, join_keys)
        displaced_df = pad_to_schema(removed_df, STORED_MASTER).union(
            pad_to_schema(superseded_df, STORED_MASTER)
        )
        batch_number = F.lit(self.batch.number).cast("bigint")
        displaced_table.write(
            displaced_df.withColumn("displaced_in", batch_number), self.batch
        )

    def _store(
        self,
        incoming_df: DataFrame,
        changes_by_status: dict[str, DataFrame],
        *writes: Callable[[], None],
    ) -> None:
        """Run the writes, audit the incoming and changed rows, and quarantine new rejects."""
        entry_dfs = (
            incoming_df,
            *(
                df.withColumn("status", F.lit(status))
                for status, df in changes_by_status.items()
            ),
        )
        audit_df = reduce(
            DataFrame.union, (pad_to_schema(df, AUDIT_ENTRY_SCHEMA) for df in entry_dfs)
        )
        write_audit = partial(self.append, AUDIT, audit_df)
        write_rejects = partial(self._quarantine, incoming_df)
        run_concurrently(self.spark, *writes, write_audit, write_rejects)

    def _quarantine(self, incoming_df: DataFrame) -> None:
        _, rejected_df = split_rejects(incoming_df)
        existing_df = self.master.side_table(REJECTS)
        existing_df = (
            existing_df
            if is_small(existing_df)
            else existing_df.filter(delivery_id_range_filter(rejected_df))
        )
        self.append(REJECTS, anti_join(rejected_df, existing_df, _REJECTED_CELL_KEY))


def open_run(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> AbstractContextManager[MasterRun]:
    """Open a run on the master table in ``output_dir``, or on a new table if none is given."""
    return StoredMaster(spark, resolve_output_dir(spark, job_name, output_dir)).run(
        job_name
    )


def _mark_withdrawn_as_barred(
    attempts_df: DataFrame, withdrawn_df: DataFrame
) -> DataFrame:
    withdrawn_ids_df = withdrawn_df.select("delivery_id")
    return merging.pass_over_listed(
        merging.assign_initial_status(attempts_df), withdrawn_ids_df, merging.BARRED
    )
