"""Register deliveries from manually written manifests.

A manifest is a JSON file containing one delivery or a list of deliveries. Each delivery has the
columns of ``deliveries`` plus a ``blocks`` list. Blocks have the columns of ``block_layouts`` and
are listed in sheet order, from top to bottom.
"""

from pyspark.sql import DataFrame, SparkSession

from loamline.operators.joins import anti_join
from loamline.plans.preflight import count_rule_violations
from loamline.schemas import BLOCK_LAYOUTS, DELIVERIES, SchemaError, ddl
from loamline.sources.tables import Tables
from loamline.storage import Folder, materialize, table_path

_BLOCK_SCHEMA = {
    name: BLOCK_LAYOUTS[name]
    for name in ("anchor", "n_rows", "last_id", "parameter_names")
}
_MANIFEST_SCHEMA = {**DELIVERIES, "blocks": f"array<struct<{ddl(_BLOCK_SCHEMA)}>>"}


def register_deliveries(
    spark: SparkSession, data_dir: str, manifests: str
) -> DataFrame:
    """Append deliveries from a manifest file or directory to ``data_dir`` and return the new ones.

    Deliveries that are already registered are left unchanged. Raises ``SchemaError`` before writing
    anything if a delivery is listed twice or is missing a required value.
    """
    reader = spark.read.schema(ddl(_MANIFEST_SCHEMA)).options(
        multiLine=True, mode="FAILFAST"
    )
    manifest_entries = materialize(reader.json(str(manifests)))
    blocks = manifest_entries.selectExpr(
        "delivery_id", "posexplode(blocks) AS (position, block)"
    )
    layouts = blocks.selectExpr("delivery_id", "position + 1 AS block_no", "block.*")
    deliveries = manifest_entries.drop("blocks")
    for df, table_name in ((deliveries, "deliveries"), (layouts, "block_layouts")):
        violations = count_rule_violations(df, table_name).first()
        if violations.n_repeated or violations.n_incomplete:
            raise SchemaError(
                f"{table_name} in {manifests}: {violations.n_repeated} repeated, "
                f"{violations.n_incomplete} incomplete"
            )

    # Write layouts first so that a load never sees a delivery without its layout.
    _append_new(layouts, data_dir, "block_layouts")
    return _append_new(deliveries, data_dir, "deliveries")


def _append_new(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    spark = df.sparkSession
    path = table_path(data_dir, table_name)
    if Folder(spark, path).exists():
        df = materialize(
            anti_join(df, Tables(spark, data_dir).read(table_name), ["delivery_id"])
        )
    df.write.mode("append").parquet(path)
    return df
