"""Tests for registering deliveries from manifests and validating input tables."""

import json

import pytest

from loamline.plans import preflight, registration
from loamline.schemas import SchemaError
from tests.building import Inputs, build_xlsx
from tests.checking import collect_rows

MANIFEST = {
    "delivery_id": 7,
    "file_name": "July.xlsx",
    "sheet_name": "Data",
    "profile": "two_blocks",
    "first_col": 1,
    "received_at": "2024-09-02",
    "blocks": [
        {"anchor": "R1", "n_rows": 1, "parameter_names": ["pH 1:1"]},
        {"anchor": "R1", "n_rows": 1, "parameter_names": ["P (ppm)"]},
    ],
}


@pytest.mark.parametrize(
    ("listed", "complaint"),
    [
        ([MANIFEST, MANIFEST], "1 repeated"),
        ({**MANIFEST, "blocks": [{}]}, "1 incomplete"),
    ],
)
def test_invalid_manifest_registers_nothing(spark, tmp_path, listed, complaint):
    (tmp_path / "7.json").write_text(json.dumps(listed))
    with pytest.raises(SchemaError, match=complaint):
        registration.register_deliveries(
            spark, str(tmp_path / "soils"), tmp_path / "7.json"
        )
    assert not (tmp_path / "soils").exists()


def test_validation_counts_duplicate_keys_and_missing_values(spark, tmp_path):
    inputs = Inputs()
    inputs.add("sheet_rows", (1, 1, []), (1, 1, ["again"]), (1, 1, None), (1, None, []))
    counts = collect_rows(preflight.validate_inputs(spark, inputs.write(tmp_path)))
    assert {("sheet_rows", 4, 2, 2), ("deliveries", 0, 0, 0)} <= set(counts)
