"""Build a trie of conversation prefixes by bottom-up aggregation (truncation peeling).

Depths are processed from deepest to shallowest. At each depth, the conversations that end there are
combined with the rows carried up from below, and rows with the same path are merged. This creates a
node and finalizes its totals in one step. The node's last turn is then dropped, and the row is
carried up as a partial aggregate of its parent.

With one shuffle per depth, the number of jobs would grow with the longest conversation. Instead, a
single shuffle sends each small subtree to one task, which processes all its depths. Spark merges the
results at the oversized nodes above, with map-side aggregation before the shuffle, and the much
smaller output is processed in the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import store

# Maximum turns in a subtree processed by one task, excluding its longest path. The first pass
# handles nearly all rows, so it uses smaller subtrees to limit task skew.
MAX_SUBTREE_TURNS = 250_000
_INITIAL_SUBTREE_TURNS = 256

_KEY_BYTES = 16
_ROOT_KEY = bytes(_KEY_BYTES)

# A *share* is a partial aggregate for a node: the ``path`` of nodes from the root, their ``sizes``,
# the smallest ``conv_id`` and these sums. Shares cover disjoint sets of conversations.
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_PATHS_SCHEMA = "conv_id bigint, path array<binary>, sizes array<bigint>"
_NODES_SCHEMA = "node binary, parent binary, " + ", ".join(
    f"{name} bigint"
    for name in ("conv_id", "depth", "parent_conv_id", "n_bytes", *_SUM_COLUMNS)
)


@dataclass(frozen=True)
class Trie:
    """A prefix trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to its final ``node``.

    Each node has a 128-bit key ``node``, its ``parent`` key and its ``depth``. ``n_convs`` counts
    the conversations that start with the node's prefix; ``conv_id`` is their smallest ID, and
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_bytes`` is the text size of the last turn.
    ``n_children`` counts direct children and ``n_leaves`` counts the leaves in the subtree, including
    the node itself. ``saved_bytes`` is the amount of text saved by processing each node of that
    subtree only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    max_subtree_turns: int = MAX_SUBTREE_TURNS,
) -> Trie:
    """Build a trie with an empty root from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Turns are sorted in ascending order with nulls first; ties are broken by role and then by a hash
    of the text. A duplicate row counts as an additional turn. A null role or text is treated as
    empty, and texts of any length are compared in full by hash. Conversations listed only in
    ``conv_ids`` have no turns and end at the root. Rows with a null ``conv_id`` and extra columns are
    ignored. With no conversations, the trie has no nodes, not even a root. Texts are never shuffled:
    each conversation is shuffled as one row of about 40 bytes per turn.
    """
    if max_subtree_turns < 1:
        raise ValueError("a task must be allowed at least one turn")
    paths = store(
        _hash_turns(turns, conv_ids).mapInArrow(_compute_prefix_keys, _PATHS_SCHEMA)
    )
    shares = paths.withColumns(
        {name: F.lit(name == "n_convs").cast("bigint") for name in _SUM_COLUMNS}
    )
    layers = []
    limit = min(_INITIAL_SUBTREE_TURNS, max_subtree_turns)
    while not (oversized_nodes := _find_oversized_nodes(shares, limit)).isEmpty():
        assigned_shares = _with_subtree_root_depth(shares, oversized_nodes)
        layers.append(_build_subtrees(assigned_shares))
        shares = _collapse_to_oversized_nodes(assigned_shares, layers[-1])
        limit = max_subtree_turns
    layers.append(_build_subtrees(shares.withColumn("top", F.lit(0))))
    return Trie(
        _link_subtrees(layers),
        paths.selectExpr("conv_id", "element_at(path, -1) AS node"),
    )


def with_ends_digest(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversations that end at each node.

    The digest covers their decimal IDs, sorted in ascending order and joined by commas. For a heavily
    duplicated conversation, the IDs are sorted and serialized across many tasks. SHA-256 cannot be
    parallelized, so a single task then streams the chunks in order, one at a time.
    """
    digests = (
        trie.ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_serialize_ids, "node binary, conv_id bigint, ids string")
        .repartition("node")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_digest_id_chunks, "node binary, ends_sha256 string")
    )
    return trie.nodes.join(store(digests), "node", "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _hash_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return the ordered turn ``hashes`` and ``sizes`` for each ``conv_id``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    serialized_turn = F.concat_ws(":", F.octet_length(role), role, text)
    hashed_turn = F.struct(
        "turn",
        role.alias("role"),
        F.unhex(F.sha2(serialized_turn, 256)).alias("hash"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(conv_id, hashed_turn.alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    return (
        rows.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .selectExpr(
            "conv_id", "turns.hash AS hashes", "concat(array(0L), turns.size) AS sizes"
        )
    )


def _compute_prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_child_key(parent_key: bytes, turn_hash: bytes) -> bytes:
        return sha256(parent_key + turn_hash).digest()[:_KEY_BYTES]

    for batch in batches:
        paths = [
            list(accumulate(hashes, compute_child_key, initial=_ROOT_KEY))
            for hashes in batch[1].to_pylist()
        ]
        yield batch.set_column(1, "path", pa.array(paths, pa.list_(pa.binary())))


def _explode_path_nodes(shares: DataFrame) -> DataFrame:
    """Return one row per share and path ``node``, with ``n_turns`` from that node to the path's end."""
    path_nodes = shares.selectExpr(
        "conv_id", "size(path) AS n", "posexplode(path) AS (depth, node)"
    )
    return path_nodes.selectExpr("conv_id", "node", "n - depth AS n_turns")


def _find_oversized_nodes(shares: DataFrame, limit: int) -> DataFrame:
    """Return the nodes whose subtree is too large for one task, which includes all their ancestors."""
    loads = (
        _explode_path_nodes(shares)
        .groupBy("node")
        .agg(F.expr("sum(n_turns) - max(n_turns) AS load"))
    )
    return store(loads.filter(F.col("load") > limit).select("node"))


def _with_subtree_root_depth(
    shares: DataFrame, oversized_nodes: DataFrame
) -> DataFrame:
    """Add ``top``, the first depth below the oversized nodes on each share's path."""
    oversized_path_nodes = _explode_path_nodes(shares).join(
        oversized_nodes, "node", "left_semi"
    )
    root_depths = oversized_path_nodes.groupBy("conv_id").agg(
        F.expr("int(count(*)) AS top")
    )
    return store(shares.join(root_depths.hint("shuffle_hash"), "conv_id"))


def _build_subtrees(assigned_shares: DataFrame) -> DataFrame:
    """Build the nodes at or below each share's ``top``. Subtree roots get a null ``parent_conv_id``."""
    subtree_shares = assigned_shares.filter("top < size(path)").selectExpr(
        "path[top] AS subtree",
        "get(path, top - 1) AS above",
        "top",
        *(
            f"slice({name}, top + 1, size(path)) AS {name}"
            for name in ("path", "sizes")
        ),
        "conv_id",
        *_SUM_COLUMNS,
    )
    partitioned = subtree_shares.repartition("subtree").sortWithinPartitions("subtree")
    return store(
        partitioned.mapInArrow(
            lambda batches: map(_build_subtree_nodes, _rebatch_by_subtree(batches)),
            _NODES_SCHEMA,
        )
    )


def _collapse_to_oversized_nodes(
    assigned_shares: DataFrame, subtree_nodes: DataFrame
) -> DataFrame:
    """Aggregate to one share per oversized node where a conversation ends or a built subtree attaches."""
    truncated_paths = assigned_shares.selectExpr(
        "path[top - 1] AS node",
        "struct(slice(path, 1, top) AS path, slice(sizes, 1, top) AS sizes) AS way",
        "conv_id",
        *(f"if(top = size(path), {name}, 0) AS {name}" for name in _SUM_COLUMNS),
    )
    subtree_totals = (
        subtree_nodes.filter("parent_conv_id IS NULL")
        .withColumns({"node": F.col("parent"), "n_children": F.lit(1)})
        .select("node", "conv_id", *_SUM_COLUMNS)
    )
    return store(
        truncated_paths.unionByName(subtree_totals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.any_value("way", True).alias("way"),
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .select("conv_id", "way.*", *_SUM_COLUMNS)
    )


def _link_subtrees(layers: list[DataFrame]) -> DataFrame:
    """Union all layers, joining each subtree root to its parent in the much smaller later layers."""
    nodes = reduce(DataFrame.union, layers)
    if len(layers) == 1:
        return nodes
    parents = reduce(DataFrame.union, layers[1:]).selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    is_unlinked = F.isnull("parent_conv_id") & F.isnotnull("parent")
    subtree_roots = (
        nodes.filter(is_unlinked).drop("parent_conv_id").join(parents, "parent")
    )
    return nodes.filter(~is_unlinked).unionByName(subtree_roots)


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no subtree is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_subtree_start = pc.index(rows["subtree"], rows["subtree"][-1]).as_py()
        if last_subtree_start:
            yield rows[:last_subtree_start]
        pending = [rows[last_subtree_start:]]
    yield from pending


def _build_subtree_nodes(shares: pa.RecordBatch) -> pa.RecordBatch:
    """Build the nodes for a batch of complete subtrees, aggregating them all together bottom-up.

    Each active row holds a position in the flattened paths, so dropping its last turn just
    decrements that position. Totals are indexed by node and written when the node is created.
    """
    keys = shares["path"].flatten().dictionary_encode()
    node_ids = arrays.as_numpy(keys.indices)
    sizes = arrays.as_numpy(shares["sizes"].flatten())
    offsets = arrays.sizes_to_offsets(
        arrays.as_numpy(pc.list_value_length(shares["path"]))
    )
    depths = arrays.concat_ranges(arrays.as_numpy(shares["top"]), np.diff(offsets))
    is_subtree_root = np.zeros(len(node_ids), bool)
    is_subtree_root[offsets[:-1]] = True

    end_rows = np.column_stack(
        [offsets[1:] - 1, *(shares[name] for name in ("conv_id", *_SUM_COLUMNS))]
    )
    end_rows = end_rows[np.argsort(depths[end_rows[:, 0]])]
    depth_offsets = np.searchsorted(depths[end_rows[:, 0]], np.arange(depths.max() + 2))
    node_totals = np.empty((len(keys.dictionary), end_rows.shape[1]), np.int64)
    carried_rows = end_rows[:0]
    for depth in arrays.distinct(depths)[::-1]:
        rows = np.concatenate(
            [carried_rows, end_rows[depth_offsets[depth] : depth_offsets[depth + 1]]]
        )
        rows = rows[np.argsort(node_ids[rows[:, 0]])]
        group_starts = arrays.run_offsets(node_ids[rows[:, 0]])[:-1]
        nodes = np.add.reduceat(rows, group_starts)
        nodes[:, :2] = np.minimum.reduceat(rows[:, :2], group_starts)
        position, _, n_convs, n_children, n_leaves, saved_bytes = nodes.T
        n_leaves += n_children == 0
        saved_bytes += (n_convs - 1) * sizes[position]
        node_totals[node_ids[position]] = nodes
        has_local_parent = ~is_subtree_root[position]
        position -= 1
        n_children[:] = 1
        carried_rows = nodes[has_local_parent]

    position, conv_id, *sums = node_totals.T
    parent_ids = node_ids[position - 1]
    subtree_parent_keys = shares["above"].take(arrays.segment_ids(offsets)[position])
    return pa.record_batch(
        {
            "node": keys.dictionary,
            "parent": pc.if_else(
                is_subtree_root[position],
                subtree_parent_keys,
                keys.dictionary.take(parent_ids),
            ),
            "conv_id": conv_id,
            "depth": depths[position],
            "parent_conv_id": pa.array(
                conv_id[parent_ids], mask=is_subtree_root[position]
            ),
            "n_bytes": sizes[position],
            **dict(zip(_SUM_COLUMNS, sums)),
        }
    )


def _serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each run of a node's IDs into one comma-separated chunk, keyed by its first ID."""
    for batch in filter(len, batches):
        offsets = arrays.run_offsets(arrays.as_numpy(batch["node"]))
        id_strings = arrays.as_list_array(batch["conv_id"].cast(pa.string()), offsets)
        first_rows = batch.select(["node", "conv_id"]).take(offsets[:-1])
        yield first_rows.append_column("ids", pc.binary_join(id_strings, ","))


def _digest_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(digests: dict) -> pa.RecordBatch:
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {"node": pa.array(digests, pa.binary()), "ends_sha256": hex_digests}
        )

    digests = {}
    for batch in filter(len, batches):
        for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
            if node in digests:
                digests[node].update(f",{ids}".encode())
            else:
                digests[node] = sha256(ids.encode())
        pending = digests.popitem()
        yield to_record_batch(digests)
        digests = dict([pending])
    yield to_record_batch(digests)
