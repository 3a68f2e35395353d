"""Test header parsing and header-based sheet layout inference."""

import pytest

from loamline.definitions import build_query
from loamline.functions.headers import parse_header
from loamline.plans import layouts
from tests.building import SAMPLE_ID, Inputs
from tests.checking import assert_same_rows, query, collect_rows, read_output_rows


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("Sulphur, mg/kg", "S (ppm)"),
        ("NO₃-N\nmg/kg", "N as nitrate [ppm]"),
        ("Org. matter (%)", "O.M. % "),
        ("C.E.C. meq/100g", "Cation exchange capacity, cmol/kg"),
        ("POTASIUM, PPM", "K_ppm"),
        ("pH (water)", "pH 1:1"),
        ("DTPA zinc [ppm]", "Zn_ppm"),
        ("Magnesium (Mg) (mg/kg)", "Mg mg/kg"),
    ],
)
def test_equivalent_headers_parse_identically(one, other):
    assert parse_header(one) == parse_header(other)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("K (%)", "K (ppm)"),
        ("Nitrite-N", "Nitrate-N"),
        ("Particle density", "Bulk density"),
        ("Zn (g/kg)", "Zn"),
        ("Total P", "P"),
        ("Water extractable P (ppm)", "P (ppm)"),
        ("DTPA potassium", "K"),
    ],
)
def test_non_equivalent_headers_parse_differently(one, other):
    assert parse_header(one) != parse_header(other)


def test_missing_layouts_are_inferred_from_headers(spark, tmp_path):
    inputs = Inputs.with_lookups()
    first_block = [
        ["PH 1:1", "p_ppm", "Colour"],
        ["R1", SAMPLE_ID, "6.5", "<2", "red"],
        ["Control", "", "7"],
        ["R2", "X_BD", "NA", "*"],
    ]
    inputs.deliver(1, first_block, [["texture"], ["R1", SAMPLE_ID, "Silt Loam"]])
    inputs.rows["block_layouts"] = []
    inputs.pack_sheets()
    results_df = layouts.read_unknown_layouts(spark, inputs.write(tmp_path))
    assert_same_rows(
        results_df.select(
            "block_no", "sample_id", "parameter_dataset", "value_text", "outcome"
        ),
        [
            (1, SAMPLE_ID, "ph", "6.5", "accepted"),
            (1, SAMPLE_ID, "phosphorus", "<2", "rejected"),
            (1, SAMPLE_ID, None, "red", "rejected"),
            (1, None, "ph", "7", "accepted"),
            (1, "X_CM", "phosphorus", "ND", "no_data"),
            (2, SAMPLE_ID, "texture", "SiltLoam", "accepted"),
        ],
    )


def test_values_are_not_dropped_or_mapped_to_another_blocks_header(
    spark_at_scale, tmp_path
):
    inputs = Inputs.with_lookups()
    ph_block = [["pH 1:1"], ["L1", SAMPLE_ID, "6.5"]]
    lead_block = [["Lead (ppm)"], ["L1", SAMPLE_ID, "412"]]
    inputs.deliver(1, ph_block, lead_block)
    inputs.deliver(2, lead_block, ph_block)
    inputs.deliver(3, ph_block)
    inputs.add(
        "sheet_rows", (3, 0, ["L0", SAMPLE_ID, "9"]), (3, 7, ["L1", SAMPLE_ID, "412"])
    )
    results_df = layouts.read_unknown_layouts(
        spark_at_scale, inputs.write(tmp_path), str(tmp_path)
    )
    assert_same_rows(
        results_df.select(
            "delivery_id", "header_text", "parameter_dataset", "raw_value"
        ),
        [
            *((delivery_id, "pH 1:1", "ph", "6.5") for delivery_id in (1, 2, 3)),
            *((delivery_id, "Lead (ppm)", None, "412") for delivery_id in (1, 2)),
            (3, None, None, "9"),
            (3, None, None, "412"),
        ],
    )
    assert sorted(read_output_rows(tmp_path, "unread_rows")) == [
        (delivery_id, 1, ["Soil report"]) for delivery_id in (1, 2, 3)
    ]


def test_foreign_sheets_support_column_offsets_and_header_synonyms(spark, tmp_path):
    sheet = [
        ["Order", "17231"],
        [None, None, "No.", "Sample", "Extractable P, mg/kg", None, "Soil pH"],
        [None, None, "S/88a", SAMPLE_ID, "12", "3", "6.5"],
        [None, None, "24-0317", None, "13"],
        ["Lab ref.", "Client sample", "Textural class", "P (%)"],
        ["100231", SAMPLE_ID, "Loam", "1"],
    ]
    inputs = Inputs.with_lookups()
    inputs.add(
        "foreign_sheet_rows",
        *((5, row_no, cells) for row_no, cells in enumerate(sheet, 1)),
    )
    results_df = layouts.read_foreign_sheets(spark, inputs.write(tmp_path))
    assert_same_rows(
        results_df.select("block_no", "lab_id", "parameter_dataset", "raw_value"),
        [
            (1, "S/88a", "phosphorus", "12"),
            (1, "S/88a", None, "3"),
            (1, "S/88a", "ph", "6.5"),
            (1, "24-0317", "phosphorus", "13"),
            (2, "100231", "texture", "Loam"),
            (2, "100231", None, "1"),
        ],
    )


def test_inferred_layouts_return_all_declared_cells_with_correct_headers(
    spark, small_dir
):
    results_df = layouts.read_unknown_layouts(spark, small_dir)
    key_columns = ("delivery_id", "row_no", "column_no")
    actual_rows = collect_rows(
        results_df.select(*key_columns, "raw_value", "header_text", "parameter_dataset")
    )
    actual_by_key = {row[:3]: row[3:] for row in actual_rows}
    assert len(actual_by_key) == len(actual_rows)
    unambiguous_parameter_expr = (
        "if(count(DISTINCT parameter_dataset) = 1, min(parameter_dataset), NULL)"
    )
    crosswalk_sql = f"SELECT parameter_native, {unambiguous_parameter_expr} FROM crosswalk GROUP BY 1"
    parameter_by_header = {
        name: parameter for name, parameter in query(small_dir, crosswalk_sql) if name
    }

    expected_rows = query(
        small_dir,
        f"""
        WITH headers AS (
            SELECT delivery_id, block_no, min(row_no) - 1 AS row_no
            FROM ({build_query("block_lines")}) GROUP BY ALL
        )
        SELECT delivery_id, cell.row_no, column_no, raw_value, cells[first_col + 1 + column_no]
        FROM headers JOIN sheet_rows USING (delivery_id, row_no) JOIN deliveries USING (delivery_id)
        JOIN ({build_query("unpivot_parameters")}) cell USING (delivery_id, block_no)
        """,
    )
    assert len(expected_rows) > 10_000
    for *key, value, header in expected_rows:
        actual_value, actual_header, parameter = actual_by_key[tuple(key)]
        assert (actual_value, actual_header) == (value, header)
        assert (
            header not in parameter_by_header
            or parameter == parameter_by_header[header]
        )
