"""Graph algorithms that traverse paths of any length in a logarithmic number of joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.storage import materialize

# Number of pointer jumps applied to each unfinished path between materializations.
POINTER_JUMPS_PER_STEP = 3


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per ``node``.

    A root is a parent with no parent of its own. Nodes whose path leads into a cycle are dropped.
    Uses pointer jumping, so each iteration multiplies the distance covered. Every iteration
    finishes at least one path while any acyclic path remains, so no progress means that only
    cycles are left.
    """
    paths = parent_links.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS finished"
    )
    prev_n_unfinished = None
    while True:
        jumps = paths.selectExpr(
            "node AS jump_from", "struct(root, depth, finished) AS onward"
        )
        extended = paths.filter("NOT finished")
        for _ in range(POINTER_JUMPS_PER_STEP):
            extended = extended.join(
                jumps, F.expr("root = jump_from"), "left"
            ).selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.finished, true) AS finished",
            )
        paths = materialize(paths.filter("finished").unionByName(extended))
        n_unfinished = paths.filter("NOT finished").count()
        if n_unfinished in (0, prev_n_unfinished):
            return paths.filter("finished").drop("finished")
        prev_n_unfinished = n_unfinished


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``one`` and ``other``. Roots themselves are omitted from the result.
    Each iteration links every node to its smallest neighbour and contracts the resulting trees, so
    no adjacency list is ever collected in a single task.
    """
    edges = materialize(_canonicalize_edges(edges))
    components = edges.selectExpr("one AS node", "other AS root").filter("false")
    while not edges.isEmpty():
        parent_links = edges.groupBy(F.col("one").alias("node")).agg(
            F.min("other").alias("parent")
        )
        roots = find_roots(parent_links).drop("depth")
        components = replace_with_root(components, "root", roots).unionByName(roots)
        contracted = replace_with_root(
            replace_with_root(edges, "one", roots), "other", roots
        )
        edges = materialize(_canonicalize_edges(contracted))
    return components


def replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, if it has one."""
    lookup = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("replacement")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("replacement", node_col))
        .select(*df.columns)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("one != other")
        .selectExpr("greatest(one, other) AS one", "least(one, other) AS other")
        .distinct()
    )
