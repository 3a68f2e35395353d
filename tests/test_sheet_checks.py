"""Tests for data quality checks on delivered sheets, using hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from loamline.jobs import JOBS
from tests.building import EVENT_NAME, SAMPLE_ID, VISIT_DATE, Inputs, make_simple_blocks
from tests.checking import assert_same_rows

OTHER_SAMPLE_ID = "AAAA_002_20240709_CM"


@pytest.fixture
def inputs():
    return Inputs.with_lookups()


@pytest.fixture
def expect(spark, inputs, tmp_path):
    return lambda job_name, *expected_rows: assert_same_rows(
        JOBS[job_name](spark, inputs.write(tmp_path)), expected_rows
    )


def test_duplicate_lookup_key_counts_match_join_fanout(inputs, expect):
    inputs.add("upland_events", (EVENT_NAME, "AAAA_001", "20240709", None))
    inputs.add("upland_events", *[(None, "B", None, None)] * 2)
    inputs.add("wetland_events", ("W-1", None), ("W-1", None), ("W-2", None))
    bags = [("W-1", "bag"), ("W-2", "bag"), ("unknown", "lost"), ("unknown", "lost")]
    inputs.add("wetland_soil", *((*bag, None, None) for bag in bags))
    inputs.add("crosswalk", *((name, None, "x", None) for name in ("", "", "ph 1:1")))
    inputs.deliver(
        1,
        make_simple_blocks()[0],
        [["P (ppm)"], *[["R1", SAMPLE_ID]] * 2, ["R2", SAMPLE_ID]],
    )
    expect(
        "duplicate_lookup_keys",
        ("upland_event", None, EVENT_NAME, None, 2),
        ("upland_site_date", None, "AAAA_001", "20240709", 2),
        ("wetland_chem", None, "bag", None, 3),
        ("crosswalk", None, "", None, 2),
        ("roster", 1, SAMPLE_ID, None, 2),
    )


def test_reconciliation_counts_every_cell_by_outcome(inputs, expect):
    rows = [
        [f"R{i}", SAMPLE_ID, value]
        for i, value in enumerate(["6", "NA", "*", "<2", "6,5"])
    ]
    inputs.deliver(
        1, [["pH 1:1", "Empty"], *rows], [["Texture Class"], ["R0", SAMPLE_ID, "<Loam"]]
    )
    expect(
        "reconcile_cells",
        (1, 1, 1, "pH 1:1", 5, 1, 1, 2, 1, 1),
        (1, 1, 2, "Empty", 5, 5, 0, 0, 0, 0),
        (1, 2, 1, "Texture Class", 1, 0, 0, 0, 1, 1),
    )
    expect("parameter_counts", (1, "pH 1:1", 4), (1, "Texture Class", 1))


def test_reports_rows_beyond_declared_block_row_count(inputs, expect):
    extra_rows = [
        ["r2", "", "NA", None, ""],
        ["2024s7"],
        ["Control", "x", "1"],
        ["R3 ", "x", "1"],
    ]
    inputs.deliver(1, [["pH 1:1"], ["R1", SAMPLE_ID, "6"], *extra_rows])
    inputs.rows["block_layouts"][0]["n_rows"] = 1
    inputs.deliver(2, *make_simple_blocks())
    inputs.rows["block_layouts"][1]["anchor"] = "absent"
    expect("rows_outside_blocks", (1, 4, "r2", "", 2), (1, 5, "2024s7", None, 0))


def test_distinguishes_swapped_renamed_and_missing_headers(inputs, expect):
    inputs.deliver(1, [["P(PPM)", "pH 1:1", "k (ppm)", "Zinc"], ["R1", SAMPLE_ID, "1"]])
    inputs.rows["block_layouts"][0]["parameter_names"] = [
        "pH 1:1",
        "P (ppm)",
        "K(ppm)",
        "Zn",
        "Fe",
    ]
    expect(
        "header_mismatches",
        (1, 1, 1, "pH 1:1", "P(PPM)", 2),
        (1, 1, 2, "P (ppm)", "pH 1:1", 1),
        (1, 1, 4, "Zn", "Zinc", None),
        (1, 1, 5, "Fe", None, None),
    )


def test_diffs_reissued_deliveries_cell_by_cell(inputs, expect):
    original_rows = [
        ["R1", "S", "1.2", "5"],
        ["R1", "S", "9", "9"],
        ["R2", "S", "3"],
        ["R3", "S", "4"],
    ]
    reissued_rows = [["R1", "S", "1.20", "5"], ["R2", "T", "3"], ["R4", "S", "7"]]
    inputs.deliver(1, [["a", "b"], *original_rows])
    inputs.deliver(2, [["a", "b"], *reissued_rows], replaces_id=1)
    inputs.deliver(3, [["a", "b"], *reissued_rows], replaces_id=99)
    expect(
        "diff_reissued_deliveries",
        (2, 1, "R1", "a", "changed", "S", "S", "1.2", "1.20"),
        (2, 1, "R2", "a", "changed", "S", "T", "3", "3"),
        (2, 1, "R3", "a", "removed", "S", None, "4", None),
        (2, 1, "R4", "a", "added", None, "S", None, "7"),
    )


def test_reruns_require_distinct_lab_ids(inputs, expect):
    rows = [
        ["R1", "S", "9", "0", "Loam"],
        ["R1", "S", "50", "0"],
        ["R2", "S", "11", "0", "Clay"],
    ]
    inputs.deliver(
        1, [["a", "b", "Texture Class"], *rows, ["R3", "T", "1"], ["R3", "T", "2"]]
    )
    expect(
        "rerun_precision",
        (1, "S", "a", 2, 9.0, 11.0, 20.0),
        (1, "S", "b", 2, 0.0, 0.0, 0.0),
    )


def test_turnaround_counts_calendar_days_to_the_first_report(inputs, expect):
    inputs.add(
        "upland_events", (EVENT_NAME, "AAAA_001", "20240709", datetime(2024, 7, 20))
    )
    for delivery_id, days in enumerate([-1, 10, 20, 40]):
        inputs.deliver(
            delivery_id,
            *make_simple_blocks(),
            received_at=VISIT_DATE + timedelta(days, hours=23),
        )
    inputs.deliver(
        5, *make_simple_blocks(), received_at=datetime(2024, 12, 1), replaces_id=1
    )
    inputs.deliver(6, *make_simple_blocks(sample="unknown"))
    inputs.deliver(
        7, *make_simple_blocks(), received_at=datetime(2025, 7, 9), lab_name=None
    )
    expect(
        "lab_turnaround",
        ("North Lab", 2024, 4, 10, 40, 40),
        (None, 2025, 1, 365, 365, 365),
    )


def test_reports_visits_without_results_for_their_protocol(inputs, expect):
    inputs.add(
        "upland_events", ("done", None, None, None), (None, None, None, VISIT_DATE)
    )
    inputs.add(
        "wetland_events",
        ("W-1", None),
        ("W-1", VISIT_DATE),
        ("W-1", datetime(2025, 1, 1)),
    )
    inputs.measure(1.0, event_name="done")
    inputs.measure(1.0, event_name="W-1")
    inputs.deliver(1, *make_simple_blocks())
    inputs.deliver(
        2,
        make_simple_blocks()[0],
        [["unmapped"], ["R1", SAMPLE_ID, "1"], ["R2", SAMPLE_ID, "1"]],
    )
    expect(
        "visits_without_results",
        ("VCSS", EVENT_NAME, VISIT_DATE, 2),
        ("WEI", "W-1", VISIT_DATE, 0),
    )


def test_frequent_rejected_texts_exclude_rare_values_and_non_detects(inputs, expect):
    values = ["n.a."] * 200 + ["n.a. "] * 49 + ["rare"] + ["<1"] * 50 + ["5", "*"]
    inputs.deliver(1, [["pH 1:1"], *(["R1", SAMPLE_ID, value] for value in values)])
    expect("frequent_rejected_texts", ("n.a.", 200, 250), ("n.a. ", 49, 250))


def test_weekly_intake_starts_on_monday_and_counts_all_registered_deliveries(
    inputs, expect
):
    inputs.deliver(1, *make_simple_blocks(), received_at=datetime(2024, 9, 2))
    inputs.deliver(
        2, *make_simple_blocks(sample="?"), received_at=datetime(2024, 9, 8, 23, 59)
    )
    inputs.register(3, received_at=datetime(2024, 9, 4), replaces_id=1)
    inputs.register(4, received_at=datetime(2024, 9, 1, 23, 59))
    inputs.deliver(5, *make_simple_blocks(), lab_name=None)
    expect(
        "stream_weekly_intake",
        ("North Lab", date(2024, 9, 2), 3, 1, 2, 1),
        ("North Lab", date(2024, 8, 26), 1, 0, 0, 0),
        (None, date(2024, 9, 2), 1, 0, 1, 0),
    )


def test_upland_match_requires_date_and_ignores_wetland_samples(inputs, expect):
    inputs.add("upland_events", ("undated", "AAAA_002", "20240709", None))
    inputs.add("wetland_events", ("W-1", VISIT_DATE))
    inputs.add("wetland_soil", ("W-1", SAMPLE_ID, None, None))
    inputs.deliver(
        1,
        make_simple_blocks()[0],
        [["P (ppm)"], ["R1", SAMPLE_ID, "1"], ["R2", OTHER_SAMPLE_ID, "1"]],
    )
    expect(
        "match_upland_events",
        (1, "R1", SAMPLE_ID, "VCSS", "AAAA_001", EVENT_NAME, VISIT_DATE),
        (1, "R2", OTHER_SAMPLE_ID, "TBD", "AAAA_002", "TBD", None),
    )


def test_rejected_values_include_lab_name_and_cell_location(spark, inputs, tmp_path):
    inputs.deliver(1, *make_simple_blocks("6,5"))
    inputs.deliver(2, *make_simple_blocks("*"))
    rejected_df = JOBS["rejected_values"](spark, inputs.write(tmp_path))
    assert_same_rows(
        rejected_df.select(
            "lab_name", "file_name", "row_no", "parameter_raw", "raw_value"
        ),
        [("North Lab", "report 1.xlsx", 3, "pH 1:1", "6,5")],
    )
