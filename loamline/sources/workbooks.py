"""Decode delivered xlsx files into sheet rows in parallel.

Zip files are not splittable, so the unit of work is one file. A task streams out the file's rows as
it reads them, followed by a file report. If the report marks the file as corrupt, the rows already
emitted are filtered out downstream.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.operators.joins import anti_join
from loamline.schemas import SHEET_ROWS, ddl
from loamline.sizing import repartition_small_scan
from loamline.sources.drop_folders import DropFolder
from loamline.sources.file_systems import FileStreams
from loamline.sources.xlsx import Workbook
from loamline.storage import materialize

OK = "ok"
UNREADABLE = "unreadable"
UNREGISTERED = "unregistered"
MISSING_SHEET = "missing_sheet"
AMBIGUOUS = "ambiguous"

# Drop-folder files above this size are quarantined by path only. This does not affect their status.
MAX_QUARANTINED_BYTES = 64 * 2**20

# The decoding outcome of each file. Only unusable files keep their bytes, for quarantine.
# Drop-folder files also have their relative path and the number of deliveries matching their name.
FILE_REPORT_SCHEMA = {
    "delivery_id": "bigint",
    "path": "string",
    "n_matches": "bigint",
    "status": "string",
    "detail": "string",
    "sheet_names": "array<string>",
    "n_bytes": "bigint",
    "file_bytes": "binary",
}

_DECODED_SCHEMA = {**FILE_REPORT_SCHEMA, "n_rows": "bigint", **SHEET_ROWS}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
_DECODED_ARROW_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[dtype] for name, dtype in _DECODED_SCHEMA.items()}
)

# A task flushes its buffered rows at _BATCH_BYTES, counting _CELL_BYTES of overhead per cell.
_BATCH_BYTES = 4 * 2**20
_CELL_BYTES = 32


@dataclass(frozen=True)
class DecodedWorkbooks:
    """One ``FILE_REPORT_SCHEMA`` row per file, and the sheet rows of the usable files."""

    files: DataFrame
    rows: DataFrame

    @property
    def unusable(self) -> DataFrame:
        return self.files.filter(F.col("status") != OK)


def decode_workbooks(
    workbooks_df: DataFrame, deliveries_df: DataFrame
) -> DecodedWorkbooks:
    """Decode the sheet named by each file's delivery. Bad files do not fail the job."""
    sheet_names_df = deliveries_df.select("delivery_id", "sheet_name")
    return _decode(
        repartition_small_scan(workbooks_df, "delivery_id").join(
            sheet_names_df, "delivery_id", "left"
        ),
        None,
    )


def decode_drop_folder(
    folder: DropFolder, deliveries_df: DataFrame
) -> DecodedWorkbooks:
    """Decode all files in a drop folder like ``decode_workbooks``. Empty sheets count as missing."""
    return _decode(folder.files(deliveries_df), folder.streams)


def _decode(files_df: DataFrame, streams: FileStreams | None) -> DecodedWorkbooks:
    decoded_df = materialize(
        files_df.mapInArrow(
            partial(_decode_file_batches, streams), ddl(_DECODED_SCHEMA)
        )
    )
    rows_df = decoded_df.filter("row_no IS NOT NULL").select(*SHEET_ROWS)
    partially_read_df = decoded_df.filter(f"status = '{UNREADABLE}' AND n_rows > 0")
    if not partially_read_df.isEmpty():
        rows_df = anti_join(rows_df, partially_read_df, ["delivery_id"])
    return DecodedWorkbooks(
        decoded_df.filter("status IS NOT NULL").select(*FILE_REPORT_SCHEMA), rows_df
    )


def _decode_file_batches(
    streams: FileStreams | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        for (file,) in (batch.slice(i, 1).to_pylist() for i in range(len(batch))):
            for record in _decode_file(file, streams):
                buffer.append(record)
                n_bytes += _estimate_record_bytes(record)
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _DECODED_ARROW_SCHEMA)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _DECODED_ARROW_SCHEMA)


def _decode_file(file: dict, streams: FileStreams | None) -> Iterator[dict]:
    """Yield the file's sheet rows, followed by its report."""
    is_streamed = streams and file["n_bytes"]
    content = file.get("file_bytes", b"")
    with _ErrorTrackingStream(
        streams.open(file["path"]) if is_streamed else io.BytesIO(content)
    ) as stream:
        report = {"n_bytes": len(content), **file, "n_rows": 0, "file_bytes": None}
        try:
            workbook = Workbook(stream)
            outcome = _get_rejection_reason(file, workbook.sheet_names) or {
                "status": OK
            }
            if outcome["status"] == OK:
                for row_no, cells in workbook.rows(file["sheet_name"]):
                    report["n_rows"] += 1
                    yield {
                        "delivery_id": file["delivery_id"],
                        "row_no": row_no,
                        "cells": cells,
                    }
                if "path" in file and not report["n_rows"]:
                    outcome = {"status": MISSING_SHEET}
            report.update(outcome, sheet_names=workbook.sheet_names)
        except Exception as error:
            # A corrupt file can raise almost any error from zip, deflate, XML or number parsing.
            if isinstance(error, MemoryError) or stream.has_failed:
                raise
            report.update(status=UNREADABLE, detail=f"{type(error).__name__}: {error}")
        can_store_bytes = (
            "path" not in file or (file["n_bytes"] or 0) <= MAX_QUARANTINED_BYTES
        )
        if report["status"] != OK and can_store_bytes:
            stream.seek(0)
            report["file_bytes"] = stream.read()
    yield report


def _get_rejection_reason(file: dict, sheet_names: list[str]) -> dict | None:
    """Return why a readable workbook's sheet should not be loaded, or ``None`` if it should be."""
    if file.get("n_matches", 1) > 1:
        return {"status": AMBIGUOUS, "detail": "several deliveries have this name"}
    if file["sheet_name"] is None:
        return {"status": UNREGISTERED}
    if file.get("n_files", 1) > 1:
        return {"status": AMBIGUOUS, "detail": "the delivery has several files"}
    return None if file["sheet_name"] in sheet_names else {"status": MISSING_SHEET}


def _estimate_record_bytes(record: dict) -> int:
    values = record.get("cells") or [record["file_bytes"]]
    return _CELL_BYTES * (len(values) + len(record)) + sum(
        map(len, filter(None, values))
    )


class _ErrorTrackingStream(io.BufferedIOBase):
    """A stream that records I/O failures, so they trigger a Spark retry instead of a bad-file status."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self.has_failed = stream, False
        self.seek = stream.seek
        self.tell = stream.tell
        self.seekable = stream.seekable

    def read(self, size: int | None = -1) -> bytes:
        try:
            return self._stream.read(None if size == -1 else size)
        except OSError:
            self.has_failed = self.tell() <= self.seek(0, io.SEEK_END)
            raise

    def close(self) -> None:
        self._stream.close()
