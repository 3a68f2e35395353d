"""Streaming jobs for workbooks, delivery registrations and sheet rows.

Each job processes the Parquet files in ``landing_dir`` if given, or else replays the stored table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.functions.dates import week_start
from loamline.operators import blocks, gates
from loamline.operators.joins import anti_join
from loamline.plans import intake
from loamline.plans.extraction import decode_and_quarantine
from loamline.plans.loading import load_sheets
from loamline.profiles import COUNTED_PROFILES
from loamline.schemas import SHEET_ROWS
from loamline.session import run_concurrently
from loamline.sinks.batches import OpenBatch
from loamline.sinks.master import MasterRun
from loamline.sinks.partitions import DELIVERY_RANGE_PARTITION_EXPR, PartitionedTable
from loamline.sources.tables import Tables
from loamline.storage import materialize, scratch_scope
from loamline.streaming.runner import MasterStream, StreamJob, run_stream

_DELIVERY_KEY_SCHEMA = {"delivery_id": "bigint"}

_WEEK_KEY_SCHEMA = {"lab_name": "string", "week_start": "date"}
_WEEKLY_COUNTS_SCHEMA = dict.fromkeys(
    ("n_deliveries", "n_reissues", "n_checked", "n_stopped"), "bigint"
)

_BLOCK_KEY_SCHEMA = {**_DELIVERY_KEY_SCHEMA, "block_no": "int"}
_BLOCK_PROGRESS_SCHEMA = {
    **_BLOCK_KEY_SCHEMA,
    "first_row": "bigint",
    "n_arrived": "bigint",
    "complete": "boolean",
}


class WorkbookLoader(MasterStream):
    """Decodes, validates and loads each incoming workbook."""

    sources = ("workbooks",)

    def apply_run(self, rows: DataFrame, run: MasterRun) -> None:
        tables = intake.restrict_to_files(self.tables, rows)
        sheet_rows = decode_and_quarantine(tables, run).rows
        load_sheets(tables.replace(sheet_rows=sheet_rows), run, once=True)


class ReissueReplacer(MasterStream):
    """Loads incoming deliveries and retracts those superseded by a valid reissue.

    Inserts and deletes commit together. An original that arrives after its reissue is rejected.
    """

    sources = ("deliveries",)

    def apply_run(self, rows: DataFrame, run: MasterRun) -> None:
        tables = intake.restrict_to_deliveries(self.tables, rows)
        validation = intake.validate_deliveries(tables)
        reissues = blocks.filter_deliveries_with_rows(
            rows.filter("replaces_id != delivery_id"), tables.sheet_rows
        )
        valid_reissues = anti_join(
            reissues,
            gates.get_blocked_deliveries(validation.violations),
            [*_DELIVERY_KEY_SCHEMA],
        )
        superseded = valid_reissues.selectExpr(
            "replaces_id AS delivery_id",
            "delivery_id AS replaced_by",
            "'reissued' AS reason",
        )
        run.load(
            intake.stage_attempts(validation, run), once=True, withdrawing=superseded
        )


class WeeklyIntake(StreamJob):
    """Validates incoming deliveries and updates the weekly counts for each laboratory."""

    sources = ("deliveries",)

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables, folder)
        schema = _WEEK_KEY_SCHEMA | _WEEKLY_COUNTS_SCHEMA
        partition_expr = "year(week_start)"
        self._counts = PartitionedTable(
            self.batches, "weekly_intake", schema, partition_expr
        )

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        tables = intake.restrict_to_deliveries(self.tables, self.hold(rows))
        sheet_flags = tables.sheet_rows.selectExpr(
            "delivery_id", "true AS has_sheet"
        ).distinct()
        new_counts = (
            gates.summarize_violations(
                tables.deliveries, intake.validate_deliveries(tables).violations
            )
            .join(sheet_flags, "delivery_id", "left")
            .withColumn("week_start", week_start(F.col("received_at")))
            .selectExpr(
                *_WEEK_KEY_SCHEMA,
                "1L AS n_deliveries",
                "bigint(replaces_id IS NOT NULL) AS n_reissues",
                "bigint(has_sheet IS NOT NULL) AS n_checked",
                "bigint(NOT passes) AS n_stopped",
            )
        )
        new_counts = materialize(_sum_counts_by_week(new_counts))
        existing_counts = self._counts.matching(
            new_counts, list(_WEEK_KEY_SCHEMA)
        ).select(*new_counts.columns)
        self._counts.upsert(
            _sum_counts_by_week(new_counts.union(existing_counts)),
            list(_WEEK_KEY_SCHEMA),
            batch,
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class BlockAssembler(StreamJob):
    """Stores incoming sheet rows in full and recomputes block positions for the affected sheets.

    A late row can shift a block and all blocks below it, so a sheet's rows are stored in a table
    rather than in a single state entry, which would limit their number. Each batch reads only the
    partitions of its own sheets. A sheet that arrives before its delivery is registered is
    processed the first time the job starts after registration.
    """

    sources = ("sheet_rows",)

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(intake.restrict_to_profiles(tables, COUNTED_PROFILES), folder)
        range_partitioned_table = partial(
            PartitionedTable, self.batches, part=DELIVERY_RANGE_PARTITION_EXPR
        )
        self._laid_out = tables.deliveries.join(
            tables.block_layouts, "delivery_id", "left_semi"
        )
        self._arrived = range_partitioned_table("sheet_rows", SHEET_ROWS)
        self._unregistered = range_partitioned_table(
            "unregistered_sheets", _DELIVERY_KEY_SCHEMA
        )
        self._progress = range_partitioned_table(
            "block_progress", _BLOCK_PROGRESS_SCHEMA
        )

    def prepare(self) -> None:
        newly_registered = self._unregistered.located().join(
            self._laid_out, "delivery_id", "left_semi"
        )
        if newly_registered.isEmpty():
            return
        with scratch_scope(self.spark), self.batches.writing("registered") as batch:
            newly_registered = materialize(newly_registered)
            self._place(newly_registered, self._arrived.near(newly_registered), batch)
            self._unregistered.exchange(
                newly_registered.limit(0), newly_registered, ["delivery_id"], batch
            )

    def apply_batch(self, rows: DataFrame, batch: OpenBatch) -> None:
        new_rows = self.hold(rows)
        row_key = ["delivery_id", "row_no"]
        affected_ids = new_rows.select("delivery_id").distinct()
        existing_rows = (
            self._arrived.near(affected_ids)
            .join(new_rows, row_key, "left_anti")
            .select(*SHEET_ROWS)
        )
        unregistered_ids = affected_ids.join(self._laid_out, "delivery_id", "left_anti")
        run_concurrently(
            self.spark,
            partial(self._arrived.upsert, new_rows, row_key, batch),
            partial(
                self._place, affected_ids, existing_rows.unionByName(new_rows), batch
            ),
            partial(
                self._unregistered.upsert, unregistered_ids, ["delivery_id"], batch
            ),
        )

    def _place(
        self, affected_ids: DataFrame, sheet_rows: DataFrame, batch: OpenBatch
    ) -> None:
        tables = intake.restrict_to_deliveries(
            self.tables.replace(sheet_rows=sheet_rows),
            materialize(
                self.tables.deliveries.join(affected_ids, "delivery_id", "left_semi")
            ),
            ["block_layouts", "sheet_rows"],
        )
        id_rows = intake.read_id_rows(tables)
        sheets = blocks.locate_blocks(tables.deliveries, tables.block_layouts, id_rows)
        progress = (
            blocks.explode_blocks(sheets)
            .join(
                blocks.extract_block_lines(sheets, id_rows)
                .groupBy(*_BLOCK_KEY_SCHEMA)
                .count(),
                list(_BLOCK_KEY_SCHEMA),
                "left",
            )
            .withColumn("n_arrived", F.coalesce("count", F.lit(0)))
            .withColumn("complete", F.expr("(count = n_rows) IS TRUE"))
        )
        self._progress.upsert(
            materialize(progress.select(*_BLOCK_PROGRESS_SCHEMA)),
            ["delivery_id"],
            batch,
        )

    def result(self) -> DataFrame:
        return self._progress.read()


def stream_load_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load each incoming workbook exactly once and return the master table."""
    return run_stream(WorkbookLoader, spark, data_dir, output_dir, landing_dir)


def stream_replace_reissues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load deliveries as they are registered and return the rows not superseded by a reissue."""
    return run_stream(ReissueReplacer, spark, data_dir, output_dir, landing_dir)


def stream_weekly_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Count received, reissued, checked and blocked deliveries per laboratory and week."""
    return run_stream(WeeklyIntake, spark, data_dir, output_dir, landing_dir)


def stream_assemble_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Track the start row and completeness of each fixed-row-count block as its rows arrive."""
    return run_stream(BlockAssembler, spark, data_dir, output_dir, landing_dir)


def _sum_counts_by_week(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WEEK_KEY_SCHEMA).agg(
        *(F.sum(name).alias(name) for name in _WEEKLY_COUNTS_SCHEMA)
    )
