"""Crash-safe overwrite of a Parquet table: an interruption leaves the old or the new version."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loamline.schemas import Schema, ddl
from loamline.storage import Folder, table_path


def publish(
    df: DataFrame,
    folder: str,
    name: str,
    schema: Schema,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``df`` as table ``name`` in ``folder`` and return the table read back from storage.

    The data is written to a hidden staging path and renamed into place once complete. During the
    swap, any previous version is available at ``get_backup_path``. It is then archived under a
    unique hidden name, and the table's owner is responsible for expiring it.
    """
    spark = df.sparkSession
    path = table_path(folder, name)
    version = uuid.uuid4().hex
    staging_path = f"{folder}/_unfinished-{name}-{version}"
    df.selectExpr(*schema).write.parquet(
        staging_path, partitionBy=list(partition_by) or None
    )
    finalize_table_swap(spark, folder, name)
    if (previous_dir := Folder(spark, path)).exists():
        Folder(spark, f"{folder}/_standby").create()
        previous_dir.rename(get_backup_path(folder, name))
    Folder(spark, staging_path).rename(path)
    finalize_table_swap(spark, folder, name)
    return spark.read.schema(ddl(schema)).parquet(path).selectExpr(*schema)


def get_backup_path(folder: str, name: str) -> str:
    """Return the path where readers find a table's previous version during a swap."""
    return table_path(f"{folder}/_standby", name)


def finalize_table_swap(spark: SparkSession, folder: str, name: str) -> None:
    """Finish a swap by archiving the backup, or restoring it if no new version is in place."""
    backup_dir = Folder(spark, get_backup_path(folder, name))
    path = table_path(folder, name)
    if backup_dir.exists():
        archive_path = f"{folder}/_superseded-{name}-{uuid.uuid4().hex}"
        backup_dir.rename(archive_path if Folder(spark, path).exists() else path)
