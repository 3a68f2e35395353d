"""Reading xlsx files. The damaged files are made up for the tests."""

import io
import math
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from hypothesis import settings
from loamline.plans import extraction
from loamline.sources import workbooks
from loamline.sources.tables import Tables
from loamline.storage import Folder
from loamline.streaming.deliveries import stream_load_workbooks
from tests.building import Inputs, build_text_rows_xml, build_xlsx, build_zip
from tests.checking import assert_same_rows, query, collect_rows, read_output_rows
from tests.oddities import generate_fuzz_inputs

VALID_WORKBOOK = build_xlsx(
    {
        "Notes": build_text_rows_xml({1: ["other"]}),
        "Data": build_text_rows_xml({4: [None, "NA"]}),
    }
)
INVALID_WORKBOOKS = {
    2: b"",
    3: VALID_WORKBOOK[:-40],
    4: b"lab,sample\n1,2\n",
    5: build_zip({"word/document.xml": "<document/>"}),
    6: build_xlsx({"Data": build_text_rows_xml({1: ["kept back"]}) + "<row>"}),
}


@pytest.fixture(scope="module")
def packed_dir(tmp_path_factory):
    """Write the fuzz inputs with every sheet packed into a workbook, plus a few invalid files."""
    inputs = generate_fuzz_inputs(seed=1)
    inputs.pack_sheets()
    inputs.add(
        "workbooks",
        *(
            (1000 + delivery_id, content)
            for delivery_id, content in INVALID_WORKBOOKS.items()
        ),
    )
    return inputs.write(tmp_path_factory.mktemp("packed"))


def test_invalid_files_do_not_block_valid_files(spark, tmp_path):
    inputs = Inputs()
    inputs.add(
        "workbooks",
        (1, VALID_WORKBOOK),
        *INVALID_WORKBOOKS.items(),
        (7, VALID_WORKBOOK),
        (8, VALID_WORKBOOK),
    )
    for delivery_id in (1, *INVALID_WORKBOOKS):
        inputs.register(delivery_id)
    inputs.register(7, sheet_name="data")
    input_dir = inputs.write(tmp_path / "in")

    expected_failures = {
        **dict.fromkeys(INVALID_WORKBOOKS, "unreadable"),
        7: "missing_sheet",
        8: "unregistered",
    }
    file_sizes = {
        row["delivery_id"]: len(row["file_bytes"]) for row in inputs.rows["workbooks"]
    }
    assert_same_rows(
        extraction.check_workbook_files(spark, input_dir, str(tmp_path)),
        [
            (
                file_id,
                status,
                None if file_id in INVALID_WORKBOOKS else ["Notes", "Data"],
                file_sizes[file_id],
            )
            for file_id, status in {1: "ok", **expected_failures}.items()
        ],
    )
    assert (
        dict(read_output_rows(tmp_path, "unusable_files", "delivery_id", "status"))
        == expected_failures
    )
    assert (3, INVALID_WORKBOOKS[3]) in read_output_rows(
        tmp_path, "unusable_files", "delivery_id", "file_bytes"
    )
    assert collect_rows(extraction.scan_workbooks(spark, input_dir)) == [
        (1, 4, 2, "NA")
    ]


def mounted(spark, folder, links=(("top", ""),)):
    """Mount the folder on ViewFS, which only Hadoop supports, and return its URI."""
    mount_table = f"mount{abs(hash(folder))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for link, target in links:
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./{link}",
            (folder / target).as_uri(),
        )
    return f"viewfs://{mount_table}/top"


@pytest.fixture
def reach(request, monkeypatch):
    """Return a folder path resolver. The opaque mount simulates any file system unsupported by Arrow."""
    if request.param == "opaque":
        monkeypatch.setattr(Folder, "behind_mount", lambda folder: folder)
    return (lambda spark, folder: folder) if request.param == "file" else mounted


@pytest.mark.parametrize("reach", ["file", "viewfs"], indirect=True)
def test_status_is_independent_of_file_size(spark, tmp_path, reach):
    inputs, landing_dir = Inputs(), tmp_path / "drop"
    inputs.register(1)
    landing_dir.mkdir()
    # Zip archives allow arbitrary leading data, so prepend a 3 GiB sparse region that uses no disk space.
    with open(landing_dir / "1.xlsx", "wb") as file, zipfile.ZipFile(
        io.BytesIO(VALID_WORKBOOK)
    ) as source_archive:
        file.seek(3 * 2**30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("xl/media/blank.bmp", bytes(70_000_000))
            for name in source_archive.namelist():
                archive.writestr(name, source_archive.read(name))
    landing_uri = f"{reach(spark, tmp_path)}/{landing_dir.name}"
    decoded = extraction.decode_files(
        Tables(spark, inputs.write(tmp_path / "in")), landing_uri
    )
    assert collect_rows(decoded.files.selectExpr("status", "n_bytes > 3e9")) == [
        ("ok", True)
    ]
    assert collect_rows(decoded.rows) == [(1, 4, [None, "NA"])]


def test_large_sheet_is_decoded_in_batches_with_bounded_memory():
    n_rows, padding = 20_000, "x" * 5000
    rows_xml = "".join(
        f'<row><c t="s"><v>{i * 7 % n_rows}</v></c></row>' for i in range(n_rows)
    )
    shared_strings = [f"<t>{i} {padding}</t>" for i in range(n_rows)]
    content = build_xlsx({"Data": " " * 100_000_000 + rows_xml}, shared_strings)
    input_batch = pa.record_batch(
        {"delivery_id": [1], "file_bytes": [content], "sheet_name": ["Data"]}
    )
    tracemalloc.start()
    try:
        for batch in workbooks._decode_file_batches(None, [input_batch]):
            (first_row,), (last_row,) = batch[:1].to_pylist(), batch[-1:].to_pylist()
            assert first_row["cells"] == [
                f"{(first_row['row_no'] - 1) * 7 % n_rows} {padding}"
            ]
            assert batch.nbytes < 5 * 2**20
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (last_row["status"], last_row["n_rows"]) == ("ok", n_rows)
    assert peak_bytes < 20 * 2**20


def test_io_error_raises_instead_of_marking_file_unreadable():
    class FailingStorage(io.BytesIO):
        def open(self, path):
            return self

        def read(self, size=None):
            raise OSError("made up for the test")

    file_record = {
        "path": "1.xlsx",
        "n_bytes": len(VALID_WORKBOOK),
        "sheet_name": "Data",
    }
    with pytest.raises((OSError, zipfile.BadZipFile)):
        list(workbooks._decode_file(file_record, FailingStorage(VALID_WORKBOOK)))
