"""Preflight checks for the uniqueness and not-null constraints that jobs assume of their inputs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.sources.tables import Tables

# Maps each table to its primary key columns and its other non-nullable columns. The catalogs, the
# crosswalk and the master table have no constraints.
INPUT_RULES = {
    "deliveries": (
        ("delivery_id",),
        ("file_name", "sheet_name", "profile", "first_col", "received_at"),
    ),
    "block_layouts": (("delivery_id", "block_no"), ("anchor", "parameter_names")),
    "sheet_rows": (("delivery_id", "row_no"), ("cells",)),
    "workbooks": (("delivery_id",), ("file_bytes",)),
    "sample_overrides": (("entry_id",), ("delivery_id", "sample_id", "entered_at")),
}


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a duplicate key or a null required value in each keyed input table.

    Both counts should be zero before a load. Raises ``SchemaError`` if a table's files are missing
    a declared column, which other jobs would read as nulls.
    """
    tables = Tables(spark, data_dir)
    violation_counts = (
        count_rule_violations(tables.read_verified(name), name) for name in INPUT_RULES
    )
    return reduce(DataFrame.unionByName, violation_counts)


def count_rule_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Return a one-row summary of the ``INPUT_RULES`` violations in ``df`` for the given table."""
    key_columns, required_columns = INPUT_RULES[table_name]
    is_incomplete = " OR ".join(
        f"{column} IS NULL" for column in (*key_columns, *required_columns)
    )
    counts_per_key = df.groupBy(*key_columns).agg(
        F.expr("count(*) AS n"), F.expr(f"count_if({is_incomplete}) AS n_incomplete")
    )
    return counts_per_key.selectExpr(
        f"'{table_name}' AS table_name",
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n - 1), 0) AS n_repeated",
        "coalesce(sum(n_incomplete), 0) AS n_incomplete",
    )
