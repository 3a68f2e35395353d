"""Atomic commits across multiple Parquet tables, in sequentially numbered batches.

All tables in a batch are written to a hidden staging directory, which is committed by renaming it
to ``batch=<number>``. Readers never see a partial batch, and a restarted job can determine exactly
where to resume. This requires a single writer per directory and a file system with atomic renames.
Nothing is deleted, so users must clean up abandoned staging directories and superseded data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.schemas import Schema, ddl, create_empty_df
from loamline.storage import Folder, table_path

# Maps each partition of the ``sinks.partitions`` tables to the batches that hold its current rows.
MANIFEST = "in_force"
MANIFEST_SCHEMA = {
    "table": "string",
    "part": "bigint",
    "batch": "bigint",
    "slice": "int",
}


@dataclass(frozen=True)
class OpenBatch:
    """An uncommitted batch, with its number and staging directory.

    ``in_force`` holds the new ``MANIFEST`` rows for each partitioned table that the batch modified.
    """

    number: int
    folder: str
    in_force: dict[str, DataFrame] = field(default_factory=dict)


class Batches:
    """The log of committed batches in a directory, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = str(base_dir)
        self._n_seen = 0

    def next_number(self) -> int:
        """Return the next batch number, which equals the number of committed batches.

        Uses exponential search from the last known count to avoid listing the directory.
        """
        count, stride = self._n_seen, 1
        while stride:
            if Folder(self.spark, self.path(count + stride - 1)).exists():
                count, stride = count + stride, 2 * stride
            else:
                stride //= 2
        self._n_seen = count
        return count

    def path(self, batch_number: int) -> str:
        return f"{self.folder}/batch={batch_number}"

    def any_holds(self, relative_path: str) -> bool:
        """Return whether any committed batch contains the given file or directory."""
        return Folder(self.spark, self.folder).has(f"batch=*/{relative_path}")

    def has_label(self, label: str) -> bool:
        """Return whether any batch was committed with the given label."""
        return self.any_holds(f"_{label}")

    def scan(self, relative_path: str, schema: Schema) -> DataFrame:
        """Read ``relative_path`` from all committed batches, adding a ``batch`` number column."""
        schema = {**schema, "batch": "bigint"}
        if not self.any_holds(relative_path):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(ddl(schema)).option("basePath", self.folder)
        return reader.parquet(f"{self.folder}/batch=*/{relative_path}")

    def in_force(self, ever: bool = False) -> DataFrame:
        """Read the latest ``MANIFEST``, or all of its versions if ``ever`` is set.

        Every batch carries the manifest forward. Raises if the latest batch has none, so a
        directory with an incompatible layout is never mistaken for an empty one.
        """
        n_batches = self.next_number()
        if not n_batches:
            return create_empty_df(self.spark, MANIFEST_SCHEMA)
        path = table_path(
            f"{self.folder}/batch={'*' if ever else n_batches - 1}", MANIFEST
        )
        return self.spark.read.schema(ddl(MANIFEST_SCHEMA)).parquet(path)

    @contextmanager
    def writing(self, label: str = "batch") -> Iterator[OpenBatch]:
        """Open the next batch and commit it only if the ``with`` block exits without an error.

        Raises ``FileExistsError`` on commit if another writer has committed in the meantime.
        """
        batch = OpenBatch(
            self.next_number(), f"{self.folder}/_unfinished-{uuid.uuid4().hex}"
        )
        staging_dir = Folder(self.spark, batch.folder)
        staging_dir.write_text(f"_{label}", "")
        yield batch
        unchanged_entries = self.in_force().filter(
            ~F.col("table").isin(*batch.in_force)
        )
        manifest = reduce(
            DataFrame.unionByName, batch.in_force.values(), unchanged_entries
        )
        manifest.coalesce(1).write.parquet(table_path(batch.folder, MANIFEST))
        staging_dir.rename(self.path(batch.number))


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored in a ``Batches``."""

    batches: Batches
    name: str
    schema: Schema

    def exists(self) -> bool:
        return self.batches.any_holds(f"{self.name}.parquet")

    def append(self, df: DataFrame, batch: OpenBatch) -> DataFrame:
        """Write ``df`` to this table in the pending batch and return the staged rows.

        The returned DataFrame is valid only while the batch is open.
        """
        path = table_path(batch.folder, self.name)
        df.selectExpr(*self.schema).write.parquet(path)
        return self.batches.spark.read.schema(ddl(self.schema)).parquet(path)

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self.read_numbered().drop("batch")

    def read_numbered(self) -> DataFrame:
        """Read the rows of all committed batches, including the ``batch`` number column."""
        return self.batches.scan(f"{self.name}.parquet", self.schema)
