"""Tests for merges, appends, corrections and retractions on a persisted master table."""

import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loamline.operators.measurements import ATTEMPTS_SCHEMA
from loamline.schemas import MASTER, SchemaError, pad_to_schema
from loamline.sinks.master import MasterRun, StoredMaster
from loamline.storage import materialize
from tests.building import EVENT_NAME, SAMPLE_ID, Inputs, make_df, make_simple_blocks
from tests.checking import read_output_rows

PH, _ = make_simple_blocks()
ATTEMPT_SCHEMA = {
    "delivery_id": "bigint",
    "event_name": "string",
    "value_text": "string",
}


def make_attempts_df(spark, rows):
    """Build pH attempts from (delivery, event, value) rows. Deliveries 2 and 3 tie on received_at."""
    received_at_expr = "timestampadd(DAY, delivery_id div 2, TIMESTAMP_NTZ '2024-09-01') AS received_at"
    reason_expr = "if(value_text = 'bad', 'non_numeric_value', NULL) AS reason"
    cell_exprs = (
        "1 AS block_no",
        "1 AS row_no",
        "1 AS column_no",
        "value_text AS raw_value",
    )
    attempts_df = make_df(spark, rows, **ATTEMPT_SCHEMA)
    label_exprs = ("'pH' AS parameter_raw", "'Null' AS data_flag")
    attempts_df = attempts_df.selectExpr(
        "*", received_at_expr, reason_expr, *cell_exprs, *label_exprs
    )
    return materialize(pad_to_schema(attempts_df, ATTEMPTS_SCHEMA))


class MasterTableHarness:
    """Seeds a master table with (event, value) rows and uses a new StoredMaster for each run."""

    def __init__(self, spark, folder, initial_rows):
        self.spark, self.folder = spark, folder
        initial_df = make_attempts_df(
            spark, [(None, *row) for row in initial_rows]
        ).select(*MASTER)
        StoredMaster(spark, folder).prepare(lambda: initial_df)

    def run(self, action, rows, **options):
        """Apply the action and return the run's audit row counts by status."""
        count_before = len(self.rows())
        with StoredMaster(self.spark, self.folder).run("test") as run:
            action(run, make_attempts_df(self.spark, rows), **options)
        audit_rows = read_output_rows(self.folder, "audit", "run_id", "status")
        counts = Counter(
            status for run_id, status in audit_rows if run_id == run.run_id
        )
        net_change = counts["appended"] + counts["restored"] - counts["removed"]
        assert len(self.rows()) == count_before + net_change
        return counts

    def retract(self, *delivery_ids):
        return self.run(
            MasterRun.retract,
            [(delivery_id, None, None) for delivery_id in delivery_ids],
        )

    def rows(self):
        return sorted(
            read_output_rows(self.folder, "soil_chemistry", *ATTEMPT_SCHEMA), key=repr
        )


def count_written_rows(folder, batch):
    files = folder.glob(f"batch={batch}/table=soil_chemistry/**/*.parquet")
    return sum(pq.ParquetFile(file).metadata.num_rows for file in files)


def test_merge_audits_every_row_and_is_idempotent(spark, tmp_path):
    harness = MasterTableHarness(
        spark, tmp_path, [("a", "old"), ("a", "old"), ("TBD", "old"), (None, "old")]
    )
    incoming_rows = [
        (2, "a", "lost"),
        (3, "a", "won"),
        (3, "a", "won"),
        (4, "a", "bad"),
        (4, "TBD", "x"),
    ]
    skipped_counts = {"superseded": 1, "failed": 1, "unresolved": 1}
    assert harness.run(MasterRun.merge, incoming_rows) == {
        "appended": 2,
        "removed": 2,
        **skipped_counts,
    }
    assert harness.run(MasterRun.merge, incoming_rows) == {
        "already_stored": 2,
        **skipped_counts,
    }
    assert harness.rows() == [
        *[(3, "a", "won")] * 2,
        (None, "TBD", "old"),
        (None, None, "old"),
    ]
    assert count_written_rows(tmp_path, 2) == 0
    assert read_output_rows(tmp_path, "rejected_rows", "raw_value") == [("bad",)]
    assert sorted(read_output_rows(tmp_path, "displaced_rows", "value_text")) == [
        ("lost",),
        *[("old",)] * 2,
    ]


def test_retracting_deliveries_in_any_order_equals_never_merging_them(
    spark_at_scale, tmp_path
):
    rng = random.Random(1)
    events = [f"S_{2020 + i % 3}_{i}" for i in range(60)]
    initial_rows = [(event, "old") for event in rng.choices(events, k=50)]
    incoming_rows = [(i // 25, rng.choice(events), f"value {i}") for i in range(200)]
    harness, merged_ids, retracted_ids = (
        MasterTableHarness(spark_at_scale, tmp_path, initial_rows),
        set(),
        set(),
    )
    for to_merge, to_retract in [
        ({0, 3, 5, 6}, {5}),
        ({1, 2, 3, 5, 7}, {6, 7}),
        (set(), {3, 4, 5}),
    ]:
        if to_merge:
            counts = harness.run(
                MasterRun.merge, [row for row in incoming_rows if row[0] in to_merge]
            )
            assert counts["barred"] == 25 * len(to_merge & retracted_ids)
        harness.retract(*to_retract)
        merged_ids, retracted_ids = merged_ids | to_merge, retracted_ids | to_retract
        latest_ids = {
            event: delivery
            for delivery, event, _ in incoming_rows
            if delivery in merged_ids - retracted_ids
        }
        expected = [row for row in incoming_rows if latest_ids.get(row[1]) == row[0]]
        expected += [(None, *row) for row in initial_rows if row[0] not in latest_ids]
        assert harness.rows() == sorted(expected, key=repr)


def test_write_amplification_is_bounded(spark, tmp_path):
    initial_rows = [(f"S_{2000 + i % 20}_{i}", "old") for i in range(100_000)]
    harness = MasterTableHarness(spark, tmp_path, initial_rows)
    harness.run(
        MasterRun.merge, [(1, f"S_{2000 + i % 20}_new{i}", "new") for i in range(100)]
    )
    assert count_written_rows(tmp_path, 1) == 100
    harness.run(
        MasterRun.merge, [(2, "S_2007_new7", "newer"), (2, "S_2003_3", "newer")]
    )
    assert 2 <= count_written_rows(tmp_path, 2) <= 5 + 5000

    def add_qc_note(df):
        return df.withColumn(
            "qc_notes", F.when(F.col("event_name") == "S_2001_new1", "seen")
        )

    for _ in range(2):
        StoredMaster(spark, tmp_path).revise("note", add_qc_note, ["qc_notes"])
    assert (
        1 <= count_written_rows(tmp_path, 3) <= 5
        and not (tmp_path / "batch=4").exists()
    )


@pytest.mark.parametrize(
    "other", ["soil_chemistry.parquet", "batch=0/soil_chemistry.parquet"]
)
def test_run_fails_if_it_would_shadow_existing_master_rows(spark, tmp_path, other):
    harness = MasterTableHarness(spark, tmp_path, [("a", "old")])
    make_attempts_df(spark, [(1, "b", "hidden")]).select(*MASTER).write.parquet(
        str(tmp_path / other)
    )
    with pytest.raises(SchemaError):
        harness.run(MasterRun.load, [])
    assert (
        not list(tmp_path.glob("_unfinished-*")) and not (tmp_path / "batch=1").exists()
    )


@pytest.fixture
def season(tmp_path):
    """Write a workbook, a valid sheet, a sheet needing repair and a manually completed one with its edited list."""
    inputs = Inputs.with_lookups()
    inputs.deliver(4, *make_simple_blocks("8"), received_at=datetime(2024, 9, 20))
    inputs.pack_sheets()
    inputs.deliver(1, *make_simple_blocks("7"))
    parameter_names = ["Ni (ppm)", "P (ppm)"]
    inputs.deliver(
        2,
        [["Ni (ppm)"], ["R1", SAMPLE_ID]],
        [parameter_names, ["R1", SAMPLE_ID, "3", "30"]],
    )
    inputs.rows["deliveries"][-1]["received_at"] = datetime(2024, 9, 30)
    inputs.add("crosswalk_additions", ("Ni (ppm)", "ppm", "nickel", "mg/kg"))
    inputs.deliver(
        3, *make_simple_blocks("<4", sample="summit"), profile="hand_metadata"
    )
    edited_csv = b"sample_id,protocol,site_name,event_name,start_date\nsummit,S,TOP,G-1,7/9/2024\n"
    inputs.add("returned_lists", (1, 3, "list.csv", datetime(2024, 10, 1), edited_csv))
    inputs.measure(1.0)
    inputs.measure(2.0, event_name="AAAA_001_20100709")
    return inputs.write(tmp_path / "in")


COMPARED_COLUMNS = ("delivery_id", "event_name", "value_text")
ALWAYS_RETAINED_ROWS = [
    (None, "AAAA_001_20100709", "2.0"),
    (2, EVENT_NAME, "3"),
    (2, EVENT_NAME, "30"),
]
ALWAYS_RETAINED_ROWS += [(3, "G-1", "4"), (3, "G-1", "12")]
