"""Tests for diagnosing and repairing a blocked delivery so it loads exactly once."""

from loamline.plans import extraction, gating
from tests.building import SAMPLE_ID, Inputs, make_simple_blocks
from tests.checking import collect_rows

PH, _ = make_simple_blocks()


def test_stored_workbook_sheets_support_standard_diagnostics(spark, tmp_path):
    inputs = Inputs.with_lookups()
    inputs.deliver(1, PH, [["Ni (ppm)"], ["R1", SAMPLE_ID, "3"]])
    inputs.pack_sheets()
    folder = inputs.write(tmp_path)
    assert collect_rows(extraction.store_workbook_sheets(spark, folder)) == [(1, 5)]
    assert collect_rows(extraction.store_workbook_sheets(spark, folder)) == []
    assert collect_rows(gating.unmapped_parameters(spark, folder)) == [
        (1, "Ni (ppm)", 1)
    ]
