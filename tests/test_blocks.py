"""Test locating and extracting blocks, using worked examples and a row-by-row reference search."""

import random

import pytest

from loamline.operators import blocks
from loamline.plans import extraction
from tests.building import Inputs
from tests.checking import assert_same_rows, collect_rows


def add_sheet(inputs, delivery_id, lab_ids, layout, profile="two_blocks"):
    """Add a sheet from lab IDs keyed by row number and a layout of (anchor, row count, last ID) tuples."""
    inputs.register(delivery_id, profile)
    inputs.add(
        "sheet_rows",
        *(
            (delivery_id, row_no, [lab_id, "S_BD"])
            for row_no, lab_id in lab_ids.items()
        ),
    )
    inputs.add(
        "block_layouts",
        *(
            (delivery_id, block_no, *entry, ["pH 1:1"])
            for block_no, entry in enumerate(layout, 1)
        ),
    )


def reference_block_bounds(lab_ids, layout):
    """Yield the first and last row number of each block using a linear scan."""
    last_row = 1
    for anchor, n_rows, _ in layout:
        matches = [
            row_no
            for row_no in sorted(lab_ids)
            if last_row and row_no > last_row and lab_ids[row_no] == anchor
        ]
        last_row = (
            matches[0] + n_rows - 1 if matches and n_rows and n_rows > 0 else None
        )
        yield (matches[0], last_row) if last_row else (None, None)


def test_anchor_search_starts_after_previous_block(spark, tmp_path):
    inputs = Inputs()
    add_sheet(
        inputs, 1, {1: "A", 4: "A", 5: "A", 9: "A"}, [("A", 2, None), ("A", 2, None)]
    )
    add_sheet(inputs, 2, {2: "a", 3: "A ", 4: "B"}, [("A", 1, None), ("B", 1, None)])
    add_sheet(inputs, 3, {7: "A", 8: "B"}, [("A", 2**31 - 1, None), ("B", 1, None)])
    add_sheet(inputs, 4, {}, [("A", 1, None)])
    assert_same_rows(
        extraction.locate_anchors(spark, inputs.write(tmp_path)),
        [
            (1, 1, 4, 5),
            (1, 2, 9, 10),
            (2, 1, None, None),
            (2, 2, None, None),
            (3, 1, 7, 2**31 + 5),
            (3, 2, None, None),
        ],
    )


@pytest.mark.parametrize("hits_per_pass", [1, 3, blocks.HITS_PER_PASS])
def test_block_bounds_match_reference_with_many_repeated_anchors(
    spark, tmp_path, monkeypatch, hits_per_pass
):
    monkeypatch.setattr(blocks, "HITS_PER_PASS", hits_per_pass)
    rng = random.Random(2)
    inputs = Inputs()
    expected = []
    for delivery_id in range(60):
        row_nos = rng.sample(range(-2, 500), rng.choice([5, 30, 400]))
        lab_ids = {row_no: rng.choice("AAABBC") for row_no in row_nos}
        layout = [
            (rng.choice("ABC"), rng.choice([1, 1, 2, 3, 9, 9, 150, 150, 0, None]), None)
            for _ in range(rng.randrange(1, 6))
        ]
        add_sheet(inputs, delivery_id, lab_ids, layout)
        spans = enumerate(reference_block_bounds(lab_ids, layout), 1)
        expected += [(delivery_id, block_no, *span) for block_no, span in spans]
    assert_same_rows(extraction.locate_anchors(spark, inputs.write(tmp_path)), expected)


def test_id_range_splits_where_first_id_repeats(spark, tmp_path):
    inputs = Inputs()
    layout = [("R62", None, "R136"), ("ignored", None, None)]
    lab_ids = ["R62", "R70", "R62", "R61", "R062", "R100", "R137", "R62", "R136", "R62"]
    add_sheet(inputs, 1, dict(enumerate(lab_ids, 1)), layout, "id_range")
    add_sheet(inputs, 2, {2: "R62", 3: "R63"}, layout, "id_range")
    add_sheet(
        inputs, 3, {2: "R62", 3: "R62"}, [("R62", None, "R9"), layout[1]], "id_range"
    )
    block_lines_df = extraction.cut_id_range_blocks(spark, inputs.write(tmp_path))
    assert_same_rows(
        block_lines_df.select("delivery_id", "block_no", "row_no", "sample_id"),
        [
            (1, block_no, row_no, "S_BD")
            for block_no, row_no in [(1, 3), (1, 6), (2, 8), (2, 9), (2, 10)]
        ],
    )


def test_lines_are_padded_or_truncated_to_layout_width(spark, tmp_path):
    inputs = Inputs()
    first_block = [
        ["a", "b"],
        ["L1", "S_BD", "1"],
        ["NA", "", "n/a", "na", "surplus"],
        [],
    ]
    inputs.deliver(1, first_block, [["c"], ["L1", "S_BD", "2"]], first_col=3)
    assert sorted(
        collect_rows(extraction.cut_counted_blocks(spark, inputs.write(tmp_path)))
    ) == [
        (1, 1, 3, "L1", "S_CM", ["1", None]),
        (1, 1, 4, None, None, [None, "na"]),
        (1, 1, 5, None, None, [None, None]),
        (1, 2, 7, "L1", "S_BD", ["2"]),
    ]
