"""Corpus table schemas and document transformations shared by all operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.schemas import ddl
from loamline.session import JOB_SETTINGS, default_settings, apply_default_settings
from loamline.sizing import estimate_input_bytes, repartition_small_scan
from loamline.storage import materialize, new_scratch_path, scratch_scope, table_path

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum total file size for broadcasting a table of per-document results.
MAX_BROADCAST_BYTES = 8 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from ``<data_dir>/<name>.parquet``."""
    apply_default_settings(spark, JOB_SETTINGS)
    return spark.read.schema(ddl(TABLES[name])).parquet(table_path(data_dir, name))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files immediately."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and release the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        result = build_df()
        with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized table to avoid shuffling document text in joins.

    Applies up to ``MAX_BROADCAST_BYTES``, unless broadcast joins are disabled for the session.
    """
    is_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    is_small = estimate_input_bytes(df) <= MAX_BROADCAST_BYTES
    return F.broadcast(df) if is_enabled and is_small else df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id``. Only IDs are shuffled unless there are duplicates."""
    docs = docs.filter("doc_id IS NOT NULL")
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if not duplicate_ids.count():
        return docs
    duplicate_ids = store(duplicate_ids)
    deduplicated = (
        semi_join_by_id(docs, duplicate_ids)
        .select(F.struct("*").alias("row"))
        .groupBy("row.doc_id")
        .agg(F.expr("max_by(row, struct(row.text, cast(row AS string))) AS row"))
    )
    return anti_join_by_id(docs, duplicate_ids).union(deduplicated.select("row.*"))


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, repartitioning small inputs."""
    selected = deduplicate_by_id(docs).selectExpr(
        "doc_id", "coalesce(text, '') AS text", *extra_cols
    )
    return repartition_small_scan(
        selected.withColumn("doc_id", F.col("doc_id").cast("bigint")), "doc_id"
    )


def semi_join_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in the materialized table ``ids_df``."""
    return _filter_by_id(docs, ids_df, "left_semi")


def anti_join_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids_df``."""
    return _filter_by_id(docs, ids_df, "left_anti")


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one ``good`` label per ``doc_id``. Nulls are ignored; conflicts resolve to false."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND good IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(F.min("good").alias("good"))


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids_df.select(F.col("doc_id").alias("listed_id")))
    return docs.join(join_keys, docs["doc_id"] == join_keys["listed_id"], how)
