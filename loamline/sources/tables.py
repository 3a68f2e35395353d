"""Input tables for the jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from loamline.schemas import INPUT_TABLES, ddl, create_empty_df, require_schema
from loamline.session import JOB_SETTINGS, TABLE_SETTINGS, apply_default_settings
from loamline.sinks.batches import Batches, AppendOnlyTable
from loamline.sinks.outputs import MASTER
from loamline.sinks.partitions import PartitionedTable
from loamline.sinks.publishing import get_backup_path
from loamline.sizing import scale_shuffle_partitions
from loamline.storage import Folder, table_path

log = logging.getLogger(__name__)

# These may be missing: all sheets may arrive in one format, and there may be no overrides yet.
OPTIONAL_TABLES = ("sheet_rows", "workbooks", "sample_overrides")


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The {name} table.")


class Tables:
    """A job's input tables, read from ``<folder>/<name>.parquet`` with their declared schemas.

    Tables that a load or stream writes to the folder's batches are also resolved, and a batched
    master table takes precedence over the plain Parquet table it was seeded from. Tables are opened
    lazily, so only those in use must exist. Any table can be overridden with a DataFrame, for
    example from a database or catalog. As the entry point of every job, this class also applies
    any ``JOB_SETTINGS`` and ``TABLE_SETTINGS`` that the session has not set, and scales shuffle
    partitions to the table sizes.
    """

    deliveries = _table_property("deliveries")
    block_layouts = _table_property("block_layouts")
    sheet_rows = _table_property("sheet_rows")
    workbooks = _table_property("workbooks")
    upland_events = _table_property("upland_events")
    wetland_events = _table_property("wetland_events")
    wetland_soil = _table_property("wetland_soil")
    sample_overrides = _table_property("sample_overrides")
    crosswalk = _table_property("crosswalk")
    crosswalk_additions = _table_property("crosswalk_additions")
    soil_chemistry = _table_property("soil_chemistry")
    returned_lists = _table_property("returned_lists")
    foreign_sheet_rows = _table_property("foreign_sheet_rows")

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        apply_default_settings(spark, JOB_SETTINGS | TABLE_SETTINGS)
        self.spark = spark
        self.folder = folder
        self._opened = {
            name: require_schema(df, INPUT_TABLES[name], name)
            for name, df in overrides.items()
        }

    def read(self, name: str) -> DataFrame:
        """Return the named table, opening it on first access."""
        if name not in self._opened:
            self._opened[name] = self._open(
                name, self.spark.read.schema(ddl(INPUT_TABLES[name]))
            )
            scale_shuffle_partitions(self._opened[name])
        return self._opened[name]

    def read_verified(self, name: str) -> DataFrame:
        """Return the stored table after validating its files against the declared schema."""
        return require_schema(
            self._open(name, self.spark.read), INPUT_TABLES[name], name
        )

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with some tables overridden by the given DataFrames."""
        tables = Tables(self.spark, self.folder, **overrides)
        tables._opened = self._opened | tables._opened
        return tables

    def _open(self, name: str, reader: DataFrameReader) -> DataFrame:
        path = table_path(self.folder, name)
        schema = INPUT_TABLES[name]
        batch_log = Batches(self.spark, self.folder)
        partitioned_table = PartitionedTable(batch_log, name, schema)
        if name == MASTER and partitioned_table.exists():
            return partitioned_table.read()
        for candidate_path in (path, get_backup_path(self.folder, name)):
            if Folder(self.spark, candidate_path).exists():
                return reader.parquet(candidate_path)
        for table in (partitioned_table, AppendOnlyTable(batch_log, name, schema)):
            if table.exists():
                return table.read()
        if name not in OPTIONAL_TABLES:
            return reader.parquet(path)
        log.warning("%s does not exist and counts as empty", path)
        return create_empty_df(self.spark, schema)
