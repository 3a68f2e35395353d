"""Tests for exporting sample lists for manual editing and importing the edits."""

from datetime import datetime

import pytest

from loamline.plans import completion, matching
from tests.building import EVENT_NAME, SAMPLE_ID, Inputs, make_simple_blocks
from tests.checking import assert_same_rows, read_output_rows


def test_workbook_load_applies_overrides_only_from_edited_lists(spark, tmp_path):
    inputs = Inputs.with_lookups()
    lists_dir = tmp_path / "lists"
    edits = {1: "G-1,TOP,7/9/2024 14:30", 2: "G-1,TOP,mid July", 3: "NA,TOP,"}
    for delivery_id in edits:
        inputs.deliver(delivery_id, *make_simple_blocks(sample="summit"))
    inputs.deliver(4, *make_simple_blocks(), profile="hand_metadata")
    inputs.add(
        "sample_overrides", (1, 4, SAMPLE_ID, "X", "X", "X", None, datetime(2024, 9, 9))
    )
    inputs.pack_sheets()
    input_dir = inputs.write(tmp_path / "in")
    completion.export_workbook_samples(spark, input_dir, str(lists_dir))
    for delivery_id, edit in edits.items():
        (file,) = lists_dir.glob(f"delivery={delivery_id}/*.csv")
        file.write_text(
            file.read_text().replace("summit,TBD,summit,", f"summit,{edit}")
        )

    loaded_df = completion.load_completed_workbooks(
        spark, input_dir, str(lists_dir), str(tmp_path)
    )
    expected = [
        (1, "G-1", datetime(2024, 7, 9, 14, 30), True),
        (4, EVENT_NAME, datetime(2024, 7, 9), False),
    ]
    assert_same_rows(
        loaded_df["delivery_id", "event_name", "start_date", "edited"], expected * 2
    )
    assert read_output_rows(tmp_path, "untaken_edits", "delivery_id", "outcome") == [
        (2, "bad_date")
    ]
    violations = set(read_output_rows(tmp_path, "violations", "delivery_id", "gate"))
    assert violations == {(2, "unresolved_sample"), (3, "orphan_measurement")}


def make_sample_list_row(
    event=EVENT_NAME, date="2024-07-09T00:00:00", sample=SAMPLE_ID
):
    return ["1", "VCSS", "R1", sample, event, "AAAA_001", date]
