"""Schemas of the tables that the jobs read and write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

DELIVERIES = {
    "delivery_id": "bigint",
    "lab_name": "string",
    "file_name": "string",
    "sheet_name": "string",
    "profile": "string",
    "first_col": "int",
    "no_data_marker": "string",
    "received_at": "timestamp_ntz",
    "replaces_id": "bigint",
}

BLOCK_LAYOUTS = {
    "delivery_id": "bigint",
    "block_no": "int",
    "anchor": "string",
    "n_rows": "int",
    "last_id": "string",
    "parameter_names": "array<string>",
}

SHEET_ROWS = {"delivery_id": "bigint", "row_no": "int", "cells": "array<string>"}

WORKBOOKS = {"delivery_id": "bigint", "file_bytes": "binary"}

UPLAND_EVENTS = {
    "event_name": "string",
    "site_name": "string",
    "date_num": "string",
    "start_date": "timestamp_ntz",
}

WETLAND_EVENTS = {"event_name": "string", "start_date": "timestamp_ntz"}

WETLAND_SOIL = {
    "event_name": "string",
    "chem": "string",
    "comments_soil": "string",
    "comments_sample": "string",
}

SAMPLE_OVERRIDES = {
    "entry_id": "bigint",
    "delivery_id": "bigint",
    "sample_id": "string",
    "protocol": "string",
    "site_name": "string",
    "event_name": "string",
    "start_date_text": "string",
    "entered_at": "timestamp_ntz",
}

RETURNED_LISTS = {
    "list_id": "bigint",
    "delivery_id": "bigint",
    "file_name": "string",
    "returned_at": "timestamp_ntz",
    "file_bytes": "binary",
}

CROSSWALK = {
    "parameter_native": "string",
    "unit_native": "string",
    "parameter_dataset": "string",
    "unit_dataset": "string",
}

SAMPLE_METADATA = {
    "delivery_id": "bigint",
    "lab_id": "string",
    "sample_id": "string",
    "protocol": "string",
    "site_name": "string",
    "event_name": "string",
    "start_date": "timestamp_ntz",
}

MASTER = {
    "site_name": "string",
    "protocol": "string",
    "event_name": "string",
    "start_date": "timestamp_ntz",
    "year_sampled": "int",
    "parameter_raw": "string",
    "unit_raw": "string",
    "parameter_dataset": "string",
    "unit_dataset": "string",
    "qc_status": "int",
    "qc_flag": "string",
    "qc_notes": "string",
    "data_flag": "string",
    "sample_count": "int",
    "st_dev": "double",
    "st_err": "double",
    "value_text": "string",
    "min_value": "double",
    "max_value": "double",
}

# The master schema, preceded by lineage columns that locate each row on its source sheet.
TRACED_MASTER = {"delivery_id": "bigint", "block_no": "int", "row_no": "int", **MASTER}

METADATA_TYPE = "struct<protocol: string, site_name: string, event_name: string, start_date: timestamp_ntz>"

# Provenance columns needed by later runs: when the row's delivery was received and, if its metadata
# was overridden, the original catalog match in ``as_matched``.
PROVENANCE = {"received_at": "timestamp_ntz", "as_matched": METADATA_TYPE}

# The storage schema of the master table, shared by all jobs. Corrected rows store the correction
# type in ``correction`` and their original metadata in ``as_loaded``. ``merged`` and ``restored``
# are true or null. Rows that predate the first load populate only the ``MASTER`` columns.
STORED_MASTER = {
    **TRACED_MASTER,
    "sample_id": "string",
    **PROVENANCE,
    "as_loaded": METADATA_TYPE,
    "correction": "string",
    "merged": "boolean",
    "restored": "boolean",
}

INPUT_TABLES: Mapping[str, Schema] = {
    "deliveries": DELIVERIES,
    "block_layouts": BLOCK_LAYOUTS,
    "sheet_rows": SHEET_ROWS,
    "workbooks": WORKBOOKS,
    "upland_events": UPLAND_EVENTS,
    "wetland_events": WETLAND_EVENTS,
    "wetland_soil": WETLAND_SOIL,
    "sample_overrides": SAMPLE_OVERRIDES,
    "crosswalk": CROSSWALK,
    "crosswalk_additions": CROSSWALK,
    "soil_chemistry": MASTER,
    "returned_lists": RETURNED_LISTS,
    "foreign_sheet_rows": SHEET_ROWS,
}


class SchemaError(ValueError):
    """Raised when a table is missing or violates its declared schema or key constraints."""


def ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def pad_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from ``df``, adding missing ones as typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                name
                if name in existing_columns
                else f"CAST(NULL AS {schema[name]}) AS {name}"
            )
            for name in schema
        )
    )


def require_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate ``df`` against the schema and select the declared columns.

    Raises ``SchemaError`` listing every column that is missing or has the wrong type.
    """
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"table {table_name}: column {'; column '.join(errors)}")
    return df.selectExpr(*schema)
