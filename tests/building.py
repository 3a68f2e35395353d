"""Building small input tables and xlsx files. Everything in them is made up for the tests."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loamline.operators.measurements import QC_DEFAULTS
from loamline.schemas import INPUT_TABLES, Schema, ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

VISIT_DATE = datetime(2024, 7, 9)
SAMPLE_ID = "AAAA_001_20240709_CM"
EVENT_NAME = "AAAA_001_20240709"

CROSSWALK = [
    ("pH 1:1", "s.u.", "ph", "pH unit"),
    ("P (ppm)", "ppm", "phosphorus", "mg/kg"),
    ("Bulk Density (g/cm)", "g/cm3", "bulk_density", "g/cm3"),
    ("Texture Class", None, "texture", "class"),
    ("Texture_Categorical", None, "texture", "class"),
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; keyword arguments map column names to types."""
    table = make_arrow_table((dict(zip(schema, row)) for row in rows), schema)
    return spark.createDataFrame(table, ddl(schema))


class Inputs:
    """Builder for all input tables, each of which starts empty."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in INPUT_TABLES}

    @classmethod
    def with_lookups(cls) -> "Inputs":
        """Create inputs seeded with ``CROSSWALK`` and the upland visit for ``SAMPLE_ID``."""
        inputs = cls()
        inputs.add("crosswalk", *CROSSWALK)
        inputs.add("upland_events", (EVENT_NAME, "AAAA_001", "20240709", VISIT_DATE))
        return inputs

    def add(self, table: str, *rows: Sequence) -> None:
        self.rows[table] += [
            dict(zip(INPUT_TABLES[table], row, strict=True)) for row in rows
        ]

    def register(
        self, delivery_id: int, profile: str = "two_blocks", **columns: object
    ) -> None:
        defaults = {
            "lab_name": "North Lab",
            "file_name": f"report {delivery_id}.xlsx",
            "sheet_name": "Data",
            "first_col": 1,
            "no_data_marker": "*",
            "received_at": datetime(2024, 9, 2),
        }
        self.rows["deliveries"].append(
            {"delivery_id": delivery_id, "profile": profile, **defaults, **columns}
        )

    def deliver(
        self,
        delivery_id: int,
        *blocks: Sequence,
        profile: str = "two_blocks",
        **columns: object,
    ) -> None:
        """Add a delivery with its sheet and a matching layout. Each block is ``[header, *data_rows]``."""
        self.register(delivery_id, profile, **columns)
        padding = [None] * (self.rows["deliveries"][-1]["first_col"] - 1)
        sheet = [["Soil report"]]
        for block_no, (header, *data_rows) in enumerate(blocks, 1):
            extent = (
                (None, data_rows[-1][0])
                if profile == "id_range"
                else (len(data_rows), None)
            )
            self.add(
                "block_layouts",
                (delivery_id, block_no, data_rows[0][0], *extent, header),
            )
            sheet += [["Lab", "Sample", *header], *data_rows]
        numbered_rows = enumerate(sheet, 1)
        self.add(
            "sheet_rows",
            *(
                (delivery_id, row_no, [*padding, *cells])
                for row_no, cells in numbered_rows
            ),
        )

    def measure(self, value: float | None, **columns: object) -> None:
        """Add a pH result for ``EVENT_NAME`` to the master table; ``columns`` override the defaults."""
        defaults = {
            "site_name": "AAAA_001",
            "protocol": "VCSS",
            "event_name": EVENT_NAME,
            "start_date": VISIT_DATE,
            "year_sampled": VISIT_DATE.year,
            "parameter_raw": "pH 1:1",
            "unit_raw": "s.u.",
            "parameter_dataset": "ph",
            "unit_dataset": "pH unit",
            "value_text": str(value),
            "min_value": value,
            "max_value": value,
        }
        self.rows["soil_chemistry"].append({**defaults, **QC_DEFAULTS, **columns})

    def pack_sheets(self) -> None:
        """Move all sheets from ``sheet_rows`` into ``workbooks``, encoded as xlsx."""
        sheets: dict[int, dict] = {}
        for row in self.rows["sheet_rows"]:
            sheets.setdefault(row["delivery_id"], {})[row["row_no"]] = row["cells"]
        self.rows["sheet_rows"] = []
        self.add(
            "workbooks",
            *(
                (delivery_id, build_xlsx({"Data": build_text_rows_xml(sheet)}))
                for delivery_id, sheet in sheets.items()
            ),
        )

    def write(self, data_dir: Path, part: str = "part-0") -> str:
        """Write one Parquet file per table under ``data_dir`` and return the directory path."""
        for name, rows in self.rows.items():
            write_rows(data_dir / f"{name}.parquet" / f"{part}.parquet", name, rows)
        return str(data_dir)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, INPUT_TABLES[table]), path)


def make_simple_blocks(
    value: str = "6.5", sample: str = SAMPLE_ID, lab_id: str = "R1"
) -> list[list]:
    """Return two blocks for one sample: a pH of ``value`` and 12 ppm of phosphorus."""
    return [
        [["pH 1:1"], [lab_id, sample, value]],
        [["P (ppm)"], [lab_id, sample, "12"]],
    ]


def build_xlsx(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an xlsx workbook from each sheet's row XML and each shared string's XML."""
    sheet_ids = range(1, len(sheets) + 1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in zip(sheet_ids, sheets)
    )
    relationships = {
        f"rId{n}": ("worksheet", f"worksheets/s{n}.xml") for n in sheet_ids
    }
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"rId1": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            {**relationships, "s": ("sharedStrings", "/xl/strings.xml")}
        ),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    for n, rows_xml in zip(sheet_ids, sheets.values()):
        worksheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/s{n}.xml"] = worksheet_xml
    return build_zip(parts)


def build_text_rows_xml(rows: Mapping[int, Sequence[str | None]]) -> str:
    """Build the XML for rows keyed by row number, writing cells as inline strings."""

    def build_cell_xml(text: str | None) -> str:
        if text is None:
            return "<c/>"
        content = escape(text, {"\r": "&#13;"})
        return f'<c t="inlineStr"><is><t xml:space="preserve">{content}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(map(build_cell_xml, rows[row_no]))}</row>'
        for row_no in sorted(rows)
    )


def build_zip(parts: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _build_relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{entries}</Relationships>"
