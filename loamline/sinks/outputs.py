"""Side tables that a run writes alongside the master table."""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline import schemas
from loamline.operators import gates, measurements
from loamline.sources import workbooks
from loamline.storage import table_path

MASTER = "soil_chemistry"
REJECTS = "rejected_rows"
VIOLATIONS = "violations"
AUDIT = "audit"
UNUSABLE_FILES = "unusable_files"

# ``status`` values are defined in ``operators.merging``. ``reason`` explains why a row failed.
AUDIT_ENTRY_SCHEMA = {
    "delivery_id": "bigint",
    "block_no": "int",
    "row_no": "int",
    "event_name": "string",
    "parameter_raw": "string",
    "raw_value": "string",
    "value_text": "string",
    "status": "string",
    "reason": "string",
}

_RUN_METADATA_SCHEMA = {"run_id": "string", "logged_at": "timestamp"}

SIDE_TABLES = {
    REJECTS: {**measurements.ATTEMPTS_SCHEMA, **_RUN_METADATA_SCHEMA},
    VIOLATIONS: {**gates.VIOLATIONS_SCHEMA, **_RUN_METADATA_SCHEMA},
    AUDIT: {**AUDIT_ENTRY_SCHEMA, **_RUN_METADATA_SCHEMA},
    UNUSABLE_FILES: {**workbooks.FILE_REPORT_SCHEMA, **_RUN_METADATA_SCHEMA},
}

# The audit table has one row per result and is queried by run and by delivery, so only those
# columns need statistics.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.size.statistics.enabled": False,
    "parquet.column.statistics.enabled": False,
    "parquet.column.statistics.enabled#run_id": True,
    "parquet.column.statistics.enabled#delivery_id": True,
}


class LoadOutputs:
    """Appends one run's rows to the ``SIDE_TABLES`` in ``folder`` as plain Parquet.

    A run that also changes the master table writes them into its batch; see ``sinks.master``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.run_id = uuid.uuid4().hex
        self._stamp = {
            "run_id": F.lit(self.run_id),
            "logged_at": F.lit(datetime.now(timezone.utc)),
        }
        self._folder = folder

    def append(self, table_name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, selecting columns by name and adding the run ID and timestamp."""
        conformed_df = df.withColumns(self._stamp).selectExpr(*SIDE_TABLES[table_name])
        conformed_df.write.options(**_FILE_OPTIONS).parquet(
            table_path(self._folder, table_name), "append"
        )

    def read_own(self, table_name: str) -> DataFrame:
        """Return the rows this run wrote to a table, without the run ID and timestamp."""
        reader = self.spark.read.schema(schemas.ddl(SIDE_TABLES[table_name]))
        stored_df = reader.parquet(table_path(self._folder, table_name))
        return stored_df.filter(F.col("run_id") == self.run_id).drop(
            *_RUN_METADATA_SCHEMA
        )
