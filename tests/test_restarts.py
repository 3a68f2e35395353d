"""Tests for restart and failure recovery of loads, merges and streaming jobs."""

from datetime import datetime

import pytest
from loamline.plans.resumable import LoadInterrupted, ResumableLoad, load_in_batches
from loamline.sinks.batches import Batches
from loamline.sinks.partitions import PartitionedTable
from loamline.sources.tables import Tables
from loamline.streaming.deliveries import BlockAssembler, ReissueReplacer
from loamline.streaming.metadata import CurrentOverrides, LateEventResolver
from loamline.streaming.statistics import SiteStatistics
from tests.building import (
    EVENT_NAME,
    SAMPLE_ID,
    VISIT_DATE,
    Inputs,
    make_simple_blocks,
    write_rows,
)
from tests.checking import fail_after, collect_rows


class StreamJobHarness:
    """Writes rows to a landing directory and starts a new streaming job instance for each run."""

    def __init__(self, spark, kind, static_inputs, folder):
        self._job = lambda: kind(Tables(spark, str(folder / "in")), str(folder / "out"))
        self._landing = folder / "landing"
        self._sources = kind.sources
        self._n_landed = 0
        static_inputs.write(folder / "in")

    def land(self, inputs):
        self._n_landed += 1
        for source in self._sources:
            file = self._landing / source / f"{self._n_landed}.parquet"
            write_rows(file, source, inputs.rows[source])
        return self

    def run(self, *columns, **options):
        job = self._job()
        job.start(str(self._landing), **options).awaitTermination()
        return sorted(collect_rows(job.result().select(*columns)), key=repr)


def make_table_inputs(table, *rows):
    inputs = Inputs()
    inputs.add(table, *rows)
    return inputs


def make_reading_inputs(*values, **columns):
    inputs = Inputs()
    for value in values:
        inputs.measure(value, value_text="same", **columns)
    return inputs


def test_restarted_load_skips_completed_deliveries_and_retries_the_rest(
    spark, tmp_path
):
    inputs = Inputs.with_lookups()
    for delivery_id in (1, 2, 3):
        inputs.deliver(delivery_id, *make_simple_blocks())
    inputs.deliver(4, *make_simple_blocks(sample="unknown"))
    input_dir = inputs.write(tmp_path / "in")
    output_dir = tmp_path / "out"

    load = ResumableLoad(Tables(spark, input_dir), output_dir)
    with pytest.raises(LoadInterrupted):
        load.run(n_batches=2, should_stop=lambda batch: batch.number == 1)
    assert list(output_dir.glob("_unfinished-*/table=soil_chemistry/**/*.parquet"))
    assert sorted(collect_rows(load.finished.read())) == [(1, True), (2, True)]
    assert sorted(collect_rows(load.master.read().select("delivery_id"))) == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]

    for _ in range(2):
        loaded_df = (
            load_in_batches(spark, input_dir, str(output_dir))
            .groupBy("delivery_id")
            .count()
        )
        assert sorted(collect_rows(loaded_df)) == [(1, 2), (2, 2), (3, 2)]
    assert Batches(spark, str(output_dir)).next_number() == 2
    assert (4, False) in collect_rows(load.finished.read())

    repair_inputs = make_table_inputs(
        "upland_events", (None, "unknown", "", VISIT_DATE)
    )
    repair_inputs.write(tmp_path / "in", part="repair")
    loaded_df = load_in_batches(
        spark, input_dir, str(output_dir), n_batches=2, retry_stopped=True
    )
    assert sorted(collect_rows(loaded_df.groupBy("delivery_id").count())) == [
        (n, 2) for n in (1, 2, 3, 4)
    ]


def test_statistics_count_rows_exactly_once_despite_duplicates_and_failures(
    spark, tmp_path, monkeypatch
):
    harness = StreamJobHarness(spark, SiteStatistics, Inputs(), tmp_path)
    columns = ("n_readings", "latest_value")
    harness.land(make_reading_inputs(6.0, 6.0, 0.0, start_date=None))
    assert harness.run(*columns, state_partitions=3) == [(2, None)]
    assert (
        len(list(tmp_path.glob("out/_checkpoints/SiteStatistics/state/0/[0-9]*"))) == 3
    )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        fail_after(patch, SiteStatistics, "apply_batch")
        harness.land(make_reading_inputs(5.0, 4.0)).run(*columns)
    assert harness.land(make_reading_inputs(6.0, -0.0, start_date=None)).run(
        *columns
    ) == [(4, 5.0)]


def test_batch_committed_before_failure_is_not_reapplied(spark, tmp_path, monkeypatch):
    def make_override_inputs(entry_id, day):
        override_values = (
            f"protocol {entry_id}",
            None,
            None,
            None,
            datetime(2024, 9, day),
        )
        return make_table_inputs(
            "sample_overrides", (entry_id, 1, SAMPLE_ID, *override_values)
        )

    harness = StreamJobHarness(spark, CurrentOverrides, Inputs(), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        fail_after(patch, CurrentOverrides, "_take_batch")
        harness.land(make_override_inputs(1, day=5)).run("protocol")
    assert Batches(spark, str(tmp_path / "out")).next_number() == 1
    with Batches(spark, str(tmp_path / "out")).writing("another-job"):
        pass
    assert harness.land(make_override_inputs(2, day=4)).run(
        "protocol", "n_entries"
    ) == [("protocol 1", 2)]


def test_reissue_supersedes_late_arriving_original(spark, tmp_path):
    static_inputs = Inputs.with_lookups()
    first_batch = Inputs()
    second_batch = Inputs()
    static_inputs.deliver(1, *make_simple_blocks(), replaces_id=3)
    static_inputs.deliver(2, *make_simple_blocks())
    static_inputs.deliver(3, *make_simple_blocks())
    static_inputs.deliver(4, *make_simple_blocks(sample="unknown"), replaces_id=1)
    static_inputs.deliver(5, *make_simple_blocks(), replaces_id=2)
    deliveries = static_inputs.rows.pop("deliveries")
    first_batch.rows["deliveries"], second_batch.rows["deliveries"] = (
        deliveries[:2],
        deliveries[2:],
    )

    harness = StreamJobHarness(spark, ReissueReplacer, static_inputs, tmp_path)
    assert harness.land(first_batch).run("delivery_id") == [(1,), (1,), (2,), (2,)]
    assert harness.land(second_batch).run("delivery_id") == [(1,), (1,), (5,), (5,)]
    assert Tables(spark, str(tmp_path / "out")).soil_chemistry.count() == 4


def test_late_row_repositions_its_block_and_subsequent_blocks(spark, tmp_path):
    static_inputs = make_table_inputs(
        "block_layouts", (1, 1, "A", 2, None, []), (1, 2, "A", 2, None, [])
    )
    static_inputs.register(1)
    harness = StreamJobHarness(spark, BlockAssembler, static_inputs, tmp_path)
    columns = ("block_no", "first_row", "complete")
    initial_inputs = make_table_inputs("sheet_rows", (1, 8, ["A"]), (1, 9, ["B"]))
    assert harness.land(initial_inputs).run(*columns) == [
        (1, 8, True),
        (2, None, False),
    ]
    late_inputs = make_table_inputs("sheet_rows", (1, 3, ["A"]))
    assert harness.land(late_inputs).run(*columns) == [(1, 3, False), (2, 8, True)]


def test_blocks_are_located_after_late_registration_with_larger_column_offset(
    spark, tmp_path
):
    static_inputs = Inputs()
    late_inputs = make_table_inputs("block_layouts", (2, 1, "A", 1, None, []))
    static_inputs.register(1)
    harness = StreamJobHarness(spark, BlockAssembler, static_inputs, tmp_path)
    assert (
        harness.land(make_table_inputs("sheet_rows", (2, 4, [None] * 6 + ["A"]))).run(
            "first_row"
        )
        == []
    )
    late_inputs.register(2, first_col=7)
    late_inputs.write(tmp_path / "in", part="late")
    assert harness.run("delivery_id", "first_row", "complete") == [(2, 4, True)]


@pytest.mark.parametrize("kind", [BlockAssembler, LateEventResolver])
def test_small_batch_avoids_full_history_scan(spark, tmp_path, monkeypatch, kind):
    def make_sheet_and_sample_inputs(ids):
        inputs = make_table_inputs(
            "sheet_rows", *((i, 2, ["R1", f"bag {i}"]) for i in ids)
        )
        inputs.add("wetland_soil", *((f"W-{i}", f"bag {i}", None, None) for i in ids))
        return inputs

    static_inputs = Inputs()
    n_history = 30_000
    scanned_counts = []
    original_scan = PartitionedTable._scan
    static_inputs.deliver(1, *make_simple_blocks(sample="bag 1"))
    harness = StreamJobHarness(spark, kind, static_inputs, tmp_path)
    harness.land(make_sheet_and_sample_inputs(range(3, n_history))).run("delivery_id")

    def count_and_scan(table, slices):
        if table.name in ("sheet_rows", "catalog_rows"):
            scanned_counts.append(original_scan(table, slices).count())
        return original_scan(table, slices)

    monkeypatch.setattr(PartitionedTable, "_scan", count_and_scan)
    assert (1,) in harness.land(make_sheet_and_sample_inputs([1])).run("delivery_id")
    assert 0 < sum(scanned_counts) < n_history / 4


def test_late_wetland_event_replaces_upland_match(spark, tmp_path):
    static_inputs = Inputs()
    static_inputs.deliver(1, *make_simple_blocks())
    harness = StreamJobHarness(spark, LateEventResolver, static_inputs, tmp_path)
    wetland_sample = make_table_inputs("wetland_soil", ("W-1", SAMPLE_ID, None, None))
    assert harness.land(wetland_sample).run("event_name") == [("TBD",)]
    assert harness.land(Inputs.with_lookups()).run("event_name") == [(EVENT_NAME,)]
    duplicate_events = make_table_inputs(
        "wetland_events", ("W-1", VISIT_DATE), ("W-1", None)
    )
    assert harness.land(duplicate_events).run("event_name") == [("W-1",), ("W-1",)]
