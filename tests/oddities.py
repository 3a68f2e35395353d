"""Generate seeded fuzz input tables that exercise the edge cases of every rule.

All data is synthetic, and much of it is deliberately malformed.
"""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from loamline.analytics.quality import BASE_CATIONS, PARTICLE_SIZES
from loamline.analytics.readings import ROUTINE_CHEMISTRY
from tests.building import CROSSWALK, Inputs

N_DELIVERIES = 240
MAX_INT32 = 2**31 - 1

SITES = ("AAAA_001", "AAAA_002", "BBBB_001", "ÄÖ𝔸Ü_001", "CCCC_W01")
VISIT_DATES = ("20210611", "20220709", "20240709")
PROFILES = ("id_range", "three_blocks", "two_blocks", "hand_metadata")
PARAMETER_NAMES = (
    *(row[0] for row in CROSSWALK),
    "Al (ppm)",
    "Gravel (%)",
    "Lime_estimate",
    "Peat depth",
)

# The second timestamp falls in a daylight saving time gap in the session time zone.
TIMESTAMPS = (
    datetime(2022, 8, 1, 14, 5, 6, 7),
    datetime(2024, 3, 10, 2, 30),
    datetime(1969, 12, 31),
)

EDGE_CASE_VALUES = (
    *(
        None,
        "",
        " ",
        "NA",
        "NA ",
        "na",
        "#N/A N/A",
        "*",
        "**",
        "5.2*",
        "ND",
        "N D",
        "***NA",
    ),
    *(
        "<0.5",
        "< 0.5",
        "<=1",
        "<\t2 ",
        "<",
        "1<2<",
        ">50",
        "1 200",
        "6,5",
        "1d",
        "2f",
        "1_0",
    ),
    *(
        "inf",
        "Infinity",
        "1e999",
        "1e-3",
        "1E+2",
        "4.",
        ".5",
        ".",
        "+7",
        "-0",
        "-999",
        "٣",
        "7\n",
    ),
    *("Sandy Loam", "0x10"),
)
EDGE_CASE_LABELS = (
    None,
    "",
    "NA",
    "W17",
    "TBD",
    " padded ",
    'a,"b"\nc\\',
    "X_BD_BD",
    "no bag",
    "___",
)
DATE_STRINGS = (
    "7/9/2024",
    "07/09/2024",
    "2/29/2024",
    "2/29/2023",
    "13/1/2024",
    "7/9/24",
    None,
)


class _FuzzRandom(random.Random):
    def usually(
        self,
        default: object,
        alternatives: Sequence,
        alternative_probability: float = 0.05,
    ) -> object:
        return (
            self.choice(alternatives)
            if self.random() < alternative_probability
            else default
        )


def generate_fuzz_inputs(seed: int) -> Inputs:
    rng, inputs = _FuzzRandom(seed), Inputs()
    labels = _add_lookups(rng, inputs)
    for delivery_id in range(N_DELIVERIES):
        _add_delivery(rng, inputs, delivery_id, labels)
    for original_id in range(0, N_DELIVERIES, 12):
        for copy_index in range(3):
            _add_reissue(
                rng, inputs, original_id, N_DELIVERIES + original_id + copy_index
            )
    inputs.add("sheet_rows", (-5, 2, ["R1", "unregistered", "1"]))
    inputs.add("block_layouts", (-5, 1, "R1", 1, None, ["pH 1:1"]))
    _add_master(rng, inputs)
    for rows in inputs.rows.values():
        rng.shuffle(rows)
    return inputs


def _add_lookups(rng: _FuzzRandom, inputs: Inputs) -> list[str]:
    """Populate the catalogs and crosswalks, and return the sample labels they cover."""
    labels = []
    for site, day in ((site, day) for site in SITES for day in VISIT_DATES):
        event, date = f"{site}_{day}", datetime.strptime(day, "%Y%m%d")
        inputs.add("upland_events", (event, site, day, date))
        if rng.random() < 0.3:
            near_duplicate = (
                rng.usually(value, [None], 0.3)
                for value in (event, site, day, TIMESTAMPS[0])
            )
            inputs.add("upland_events", tuple(near_duplicate))
        labels += [f"{event}_CM", f"{event}_R2_CM"]
    for n in range(12):
        visit = (
            rng.usually(f"W-{n}", [None, "TBD", ""], 0.2),
            rng.choice([*TIMESTAMPS, None]),
        )
        inputs.add("wetland_events", *[visit] * rng.usually(1, [2], 0.2))
        bag_label = rng.usually(
            f"CCCC_W01_T{n}_CM", [*labels[:3], None, "", "no bag"], 0.3
        )
        notes = rng.choice([None, "", 'a "wet"\r\nspot ', "Ü" * 40_000])
        inputs.add(
            "wetland_soil",
            *[(visit[0], bag_label, notes, "Null")] * rng.usually(1, [2], 0.2),
        )
        labels.append(bag_label)
    inputs.add(
        "crosswalk",
        *CROSSWALK,
        ("Al (ppm)", "ppm", "aluminum", "mg/kg"),
        ("Al (ppm)", "ppm", "aluminum_extractable", "mg/kg"),
        *[("Gravel (%)", "%", None, None)] * 2,
        ("Lime_estimate", None, "lime", "class"),
        ("Peat depth", "cm", "peat_thickness", "cm"),
        ("Mo (ppm) ", "ppm", "molybdenum", "mg/kg"),
        (None, "ppm", "nickel", "mg/kg"),
    )
    additions = ("Mo (ppm)", "Mo (ppm)", "pH 1:1", None)
    inputs.add(
        "crosswalk_additions", *((name, "ppm", "added", None) for name in additions)
    )
    return labels


def _add_delivery(
    rng: _FuzzRandom, inputs: Inputs, delivery_id: int, labels: list[str]
) -> None:
    profile = rng.choice(PROFILES)
    first_col = rng.choice([1, 1, 3])
    inputs.register(
        delivery_id,
        rng.usually(profile, ["other", "ID_RANGE"], 0.03),
        lab_name=rng.choice(["North Lab", "north lab", "", None]),
        first_col=rng.usually(first_col, [0, -1, 2, MAX_INT32, -MAX_INT32 - 1]),
        no_data_marker=rng.choice(["*", "*", "***NA", "|NA|***NA", "", " ", "<", None]),
        received_at=datetime(2022, 1, 2, 23, 59)
        + timedelta(days=rng.randrange(8) * 190),
        replaces_id=rng.usually(
            None, [delivery_id, delivery_id ^ 1, delivery_id - 1, -9], 0.4
        ),
    )
    prefix = "R" if profile == "id_range" else rng.choice(["2024S", "2024s"])
    first_lab_no = rng.choice([8, 98, rng.randrange(900)])
    samples = [
        (f"{prefix}{first_lab_no + n}", _random_label(rng, labels))
        for n in range(rng.randrange(1, 5))
    ]
    for _, label in samples:
        for _ in range(rng.choice([0, 0, 1, 2]) if label is not None else 0):
            manual_fields = (
                rng.usually(text, [None, "TBD", ""], 0.1)
                for text in ("SUMMIT", "S", "E-1")
            )
            override = (
                delivery_id,
                label,
                *manual_fields,
                rng.choice(DATE_STRINGS),
                rng.choice(TIMESTAMPS[:2]),
            )
            inputs.add(
                "sample_overrides", (len(inputs.rows["sample_overrides"]), *override)
            )

    sheet = [rng.usually(["Soil report"], [list(samples[0])], 0.1)]
    for block_no in range(
        1, rng.usually(3 if profile == "three_blocks" else 2, [0, 1, 5]) + 1
    ):
        names = [
            rng.usually(rng.choice(PARAMETER_NAMES), ["Mo (ppm)", None], 0.02)
            for _ in range(4)
        ]
        names = names[: rng.usually(rng.randrange(2, 5), [0], 0.02)]
        suffix = "_BD" if block_no == 1 and profile != "id_range" else "_CM"
        lines = _random_block_lines(rng, samples, len(names), suffix)
        n_rows = rng.usually(
            len(lines), [None, 0, -1, 1, len(lines) + 2, MAX_INT32], 0.06
        )
        anchor = rng.usually(samples[0][0], ["R0", "R08", "Lab"], 0.03)
        last_id = rng.usually(samples[-1][0], [None, "R1", "R099", "R" + "9" * 25], 0.1)
        inputs.add(
            "block_layouts", (delivery_id, block_no, anchor, n_rows, last_id, names)
        )
        header = [rng.usually(name, [None, "PH1:1", *names], 0.1) for name in names]
        sheet += [rng.usually(["Lab", "Sample", *header], [None, []]), *lines]

    if rng.random() < 0.97:
        left_padding = [None] * (first_col - 1)
        rows = (
            (delivery_id, row_no, cells and left_padding + cells)
            for row_no, cells in enumerate(sheet, 1)
        )
        inputs.add("sheet_rows", *(row for row in rows if row[2] is not None))


def _random_label(rng: _FuzzRandom, labels: list[str]) -> str | None:
    label = rng.choice(labels)
    if label and rng.random() < 0.06:
        pos = rng.randrange(len(label))
        typo = rng.choice(["", " ", "x", "𝔸"])
        return label[:pos] + typo + label[pos + rng.randrange(2) :].lower()
    return rng.usually(label, EDGE_CASE_LABELS)


def _random_block_lines(
    rng: _FuzzRandom, samples: list[tuple], n_parameters: int, suffix: str
) -> list[list | None]:
    """Generate the lines of a block. ``None`` represents a blank row that is not stored."""
    lines = []
    for lab_id, label in samples:
        n_cells = rng.usually(
            n_parameters, [max(n_parameters - 1, 0), n_parameters + 1], 0.1
        )
        numbers = (f"{rng.random() * 9:.1f}" for _ in range(n_cells))
        values = [rng.usually(number, EDGE_CASE_VALUES, 0.35) for number in numbers]
        lab_id = rng.usually(lab_id, [None, "NA", lab_id.lower(), "R099"], 0.02)
        lines.append([lab_id, label and label.replace("_CM", suffix), *values])
        lines += rng.usually([], [[None], [[]], [lines[-1]], [lines[0]]], 0.1)
    return lines


def _add_reissue(
    rng: _FuzzRandom, inputs: Inputs, original_id: int, reissue_id: int
) -> None:
    """Copy a delivery under a new ID, sometimes changing values or leaving ``replaces_id`` null."""
    for table in ("deliveries", "block_layouts", "sheet_rows"):
        for row in [
            row for row in inputs.rows[table] if row["delivery_id"] == original_id
        ]:
            reissued_row = {
                **row,
                "delivery_id": reissue_id,
                "replaces_id": rng.choice([original_id, None]),
            }
            if reissued_row.get("cells") and rng.random() < 0.1:
                reissued_row["cells"] = [
                    *reissued_row["cells"][:-1],
                    rng.choice(["1.20", None]),
                ]
            inputs.rows[table].append(reissued_row)


def _add_master(rng: _FuzzRandom, inputs: Inputs) -> None:
    derived = (
        "base_saturation",
        "c_n_ratio",
        "total_carbon",
        "total_nitrogen",
        "bulk_density",
    )
    parameters = (
        *ROUTINE_CHEMISTRY,
        *PARTICLE_SIZES,
        *BASE_CATIONS,
        *derived,
        "texture",
        None,
        "",
    )
    edge_case_numbers = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        -999.0,
        0.0,
        -0.0,
        -2.5,
        14.0,
        100.0,
        650.0,
    )
    catalog_rows = inputs.rows["upland_events"] + inputs.rows["wetland_events"]
    event_names = [row["event_name"] for row in catalog_rows]
    for n in range(130):
        year = rng.randrange(2016, 2026)
        visit = {
            "site_name": rng.usually(
                rng.choice(SITES), [None, "", "AB", f"DDDD_{n:03}"], 0.3
            ),
            "protocol": rng.choice(["VCSS", "VCSS", "WEI", "TBD", None]),
            "event_name": rng.usually(
                f"V-{n}", [*event_names, None, "TBD", "￿", "𝔸"], 0.5
            ),
            "start_date": rng.usually(
                datetime(year, 7, 1, 23), [None, *TIMESTAMPS], 0.2
            ),
            "year_sampled": rng.usually(year, [None, 1999]),
        }
        for parameter in parameters:
            for _ in range(rng.usually(1, [0, 2, 3, 4], 0.4)):
                _add_result(rng, inputs, visit, parameter, edge_case_numbers)


def _add_result(
    rng: _FuzzRandom,
    inputs: Inputs,
    visit: dict,
    parameter: str | None,
    edge_case_numbers: Sequence,
) -> None:
    value = rng.usually(round(rng.lognormvariate(2, 0.6), 1), edge_case_numbers, 0.1)
    columns = {
        "parameter_raw": rng.choice([*PARAMETER_NAMES, "Mo (ppm)"]),
        "parameter_dataset": parameter,
        "unit_dataset": rng.usually("pH unit", ["%", None], 0.3),
        "qc_status": rng.choice([0, 0, 1, 1, 2, None]),
        "qc_notes": rng.usually("", [None, "Null"]),
        "data_flag": rng.usually("Null", [None, "<", "< "]),
        "max_value": rng.usually(value, [None, 1.0]),
    }
    if parameter == "texture":
        value, columns["value_text"] = -999.0, rng.choice(
            ["Sandy Loam", "SandyLoam", "CLAY", "É"]
        )
    elif rng.random() < 0.1:
        detection_limit = rng.choice(["0.5", "2", "2", "=1", "0", "3.", "9\n"])
        value = None
        columns = {
            **columns,
            "data_flag": "<",
            "value_text": detection_limit,
            "max_value": None,
        }
    for _ in range(rng.usually(1, [2])):
        inputs.measure(value, **visit, **columns)
