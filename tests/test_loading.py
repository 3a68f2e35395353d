"""End-to-end load tests using deliveries with hand-computed expected results."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from loamline.plans import gating
from loamline.schemas import MASTER
from tests.building import SAMPLE_ID, VISIT_DATE, Inputs, make_simple_blocks
from tests.checking import query

EXAMPLE_SHEET = [
    [
        ["Bulk Density (g/cm)"],
        ["L1", "AAAA_001_20240709_BD", "1.12"],
        ["L2", "AAAA_002_2_BD", "*"],
    ],
    [
        ["pH 1:1", "P (ppm)", "Texture Class"],
        ["L5", SAMPLE_ID, "6.5", "< 0.5", "Sandy Loam"],
        ["L6", "AAAA_002_2_CM", "7", None, "Clay"],
        ["L7", "BBBB_W01_A", "NA", "12.25", "ND"],
    ],
]
FIRST_WET_DAY = datetime(2024, 8, 1, 9, 30)
SECOND_WET_DAY = datetime(2024, 8, 2)

PH, PHOSPHORUS = make_simple_blocks()
CASES = {
    "worked": (EXAMPLE_SHEET, {"profile": "hand_metadata", "first_col": 3}),
    "undated upland": (make_simple_blocks(sample="AAAA_003_3_CM"), {}),
    "undated wetland": (make_simple_blocks(sample="AAAA_001_20240709_W"), {}),
    "two lab IDs": ([PH, [*PHOSPHORUS, ["R2", SAMPLE_ID, "1 200"]]], {}),
    "non-detect": (make_simple_blocks("<=1"), {}),
    "unresolved": (
        make_simple_blocks(sample="ZZZZ_S01_N1"),
        {"profile": "hand_metadata"},
    ),
    "typed in": (
        make_simple_blocks(sample="ZZZZ_S01_N1"),
        {"profile": "hand_metadata"},
    ),
    "typed in, other profile": (make_simple_blocks(sample="ZZZZ_S01_N1"), {}),
    "off the roster": ([[*PH, ["R2", "other", "*"], ["R3", None]], PHOSPHORUS], {}),
    "unmapped, empty": (
        [[["pH 1:1", "Mo"], ["R1", SAMPLE_ID, "6", "NA"]], PHOSPHORUS],
        {},
    ),
    "unmapped, last block": ([PH, [["Mo"], ["R1", SAMPLE_ID, "*"]]], {}),
    "one block": ([PH], {}),
    "id range": (
        [
            [["Texture_Categorical"], ["R1", SAMPLE_ID, "Sandy Loam"]],
            make_simple_blocks("*")[0],
        ],
        {"profile": "id_range"},
    ),
}
CASE_DELIVERY_IDS = {case: delivery_id for delivery_id, case in enumerate(CASES, 1)}


@pytest.fixture(scope="module")
def case_dir(tmp_path_factory):
    inputs = Inputs.with_lookups()
    for case, (blocks, columns) in CASES.items():
        inputs.deliver(CASE_DELIVERY_IDS[case], *blocks, **columns)
    inputs.register(99)
    inputs.add(
        "upland_events",
        ("U-2", "AAAA_002", "2", VISIT_DATE),
        ("U-3", "AAAA_003", "3", None),
    )
    inputs.add(
        "wetland_events", ("W-1", FIRST_WET_DAY), ("W-2", SECOND_WET_DAY), ("W-3", None)
    )
    bag_labels_by_event = {
        "W-1": "BBBB_W01_A",
        "W-2": "AAAA_002_2_CM",
        "W-3": "AAAA_001_20240709_W",
    }
    inputs.add(
        "wetland_soil",
        *(
            (event, bag_label, None, None)
            for event, bag_label in bag_labels_by_event.items()
        )
    )
    for entry_id, (case, event) in enumerate(
        [("typed in", "G-0"), ("typed in", "G-1"), ("typed in, other profile", "G-2")]
    ):
        override_fields = (
            "ZZZZ_S01_N1",
            "SUMMIT",
            "PEAK",
            event,
            "7/9/2024",
            VISIT_DATE,
        )
        inputs.add(
            "sample_overrides", (entry_id, CASE_DELIVERY_IDS[case], *override_fields)
        )
    inputs.add(
        "crosswalk_additions", ("Mo", "ppm", "mo", "mg/kg"), ("pH 1:1", "x", "x", "x")
    )
    return inputs.write(tmp_path_factory.mktemp("cases"))


def test_dry_run_writes_only_violations(spark, case_dir, tmp_path):
    gating.gate_summary(spark, case_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["violations.parquet"]
