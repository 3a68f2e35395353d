"""Jobs that analyze reissued and duplicate reports and samples."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamline.operators import cells, graphs
from loamline.operators.joins import semi_join
from loamline.operators.similarity import find_similar_sets
from loamline.plans import intake
from loamline.profiles import COUNTED_PROFILES
from loamline.sources.tables import Tables
from loamline.storage import materialize

NEAR_DUPLICATE_SIMILARITY = Fraction(4, 5)


def diff_reissued_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that each reissue added, removed or changed, by lab ID and parameter."""
    tables = Tables(spark, data_dir)
    pair_key = ["delivery_id", "replaces_id"]
    pair_members = (
        tables.deliveries.filter("replaces_id != delivery_id")
        .select(
            F.struct(*pair_key).alias("pair"),
            F.explode(F.array(*pair_key)).alias("delivery_id"),
        )
        .withColumn("is_new", F.col("delivery_id") == F.col("pair.delivery_id"))
    )
    filtered_tables = tables.replace(
        deliveries=semi_join(tables.deliveries, pair_members, ["delivery_id"])
    )
    values = cells.unpivot(
        materialize(
            intake.block_lines(filtered_tables).join(pair_members, "delivery_id")
        )
    )
    values = values.drop("delivery_id").select("pair.*", "*")

    comparable_pairs = (
        values.groupBy(*pair_key)
        .agg((F.min("is_new") != F.max("is_new")).alias("both"))
        .filter("both")
    )
    old, new = F.col("old"), F.col("new")
    is_unchanged = old.sample_id.eqNullSafe(new.sample_id) & old.raw_value.eqNullSafe(
        new.raw_value
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        values.filter("lab_id IS NOT NULL AND parameter_raw IS NOT NULL")
        .groupBy(*pair_key, "lab_id", "parameter_raw")
        .agg(
            _first_cell(~F.col("is_new")).alias("old"),
            _first_cell(F.col("is_new")).alias("new"),
        )
        .filter(~is_unchanged)
        .join(materialize(comparable_pairs), pair_key, "left_semi")
        .select(
            *pair_key,
            "lab_id",
            "parameter_raw",
            change_type.alias("change"),
            old.sample_id.alias("old_sample_id"),
            new.sample_id.alias("new_sample_id"),
            old.raw_value.alias("old_value"),
            new.raw_value.alias("new_value"),
        )
    )


def reissue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each delivery to its root (original) delivery and the latest delivery with that root.

    A delivery whose reissue chain contains a cycle has no root, so its derived columns are null.
    """
    deliveries = Tables(spark, data_dir).deliveries
    nodes = deliveries.selectExpr(
        "delivery_id AS node", "replaces_id AS parent", "received_at"
    )
    known_ids = deliveries.selectExpr("delivery_id AS parent")
    reissues = graphs.find_roots(nodes.join(known_ids, "parent", "left_semi"))
    root_nodes = nodes.join(known_ids, "parent", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    nodes_with_root = materialize(
        nodes.join(reissues.unionByName(root_nodes), "node", "left")
    )
    stats_per_root = nodes_with_root.groupBy("root").agg(
        F.count("*").alias("family_size"),
        F.max(F.struct("received_at", "node")).node.alias("current_id"),
    )
    return nodes_with_root.join(materialize(stats_per_root), "root", "left").selectExpr(
        "node AS delivery_id",
        "root AS root_id",
        "int(depth) AS depth",
        "family_size",
        "current_id",
    )


def near_duplicate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of reports whose results have a Jaccard similarity of at least 0.8.

    ``declared`` distinguishes registered reissues from undeclared resubmissions.
    """
    tables = Tables(spark, data_dir)
    result_columns = ["sample_id", "parameter_raw", "raw_value"]
    values = cells.unpivot(intake.block_lines(tables)).dropna(subset=result_columns)
    similar_pairs = find_similar_sets(
        values, "delivery_id", result_columns, NEAR_DUPLICATE_SIMILARITY
    )
    reissues = (
        tables.deliveries.filter("replaces_id IS NOT NULL")
        .selectExpr(
            "least(delivery_id, replaces_id) AS owner_a",
            "greatest(delivery_id, replaces_id) AS owner_b",
            "true AS is_reissue",
        )
        .distinct()
    )
    return similar_pairs.join(reissues, ["owner_a", "owner_b"], "left").selectExpr(
        "owner_a AS delivery_a",
        "owner_b AS delivery_b",
        "similarity",
        "is_reissue IS NOT NULL AS declared",
    )


def sample_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lab IDs and sample IDs into connected components, linking those on the same sheet row.

    ID-range sheets are excluded because their lab IDs are reused across unrelated deliveries.
    """
    block_ids = intake.get_block_ids(
        intake.restrict_to_profiles(Tables(spark, data_dir), COUNTED_PROFILES)
    )
    return group_identities(block_ids.select("lab_id", "sample_id"))


def group_identities(df: DataFrame) -> DataFrame:
    """Return distinct (``lab_id``, ``sample_id``) pairs with their group's min lab ID and size."""
    pairs = materialize(df.dropna().distinct())
    # Link each sample ID's lab IDs to the smallest one. This removes the sample IDs from the graph,
    # along with the many isolated pairs.
    min_lab_ids = (
        pairs.groupBy("sample_id")
        .agg(F.min("lab_id").alias("other"), F.count("*").alias("n_lab_ids"))
        .filter("n_lab_ids > 1")
    )
    edges = pairs.join(materialize(min_lab_ids), "sample_id").selectExpr(
        "lab_id AS one", "other"
    )
    initial_groups = pairs.withColumn("group_id", F.col("lab_id"))
    grouped = materialize(
        graphs.replace_with_root(
            initial_groups, "group_id", graphs.connected_components(edges)
        )
    )
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("lab_id").alias("n_lab_ids"),
        F.count_distinct("sample_id").alias("n_sample_ids"),
    )
    return grouped.join(materialize(group_sizes), "group_id").select(
        "lab_id", "sample_id", "group_id", "n_lab_ids", "n_sample_ids"
    )


def _first_cell(condition: Column) -> Column:
    return F.min(
        F.when(condition, F.struct("row_no", "column_no", "sample_id", "raw_value"))
    )
