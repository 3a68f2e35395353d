"""Connected components of the document link graph."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamline.llm import arrays
from loamline.llm.corpus import store
from loamline.operators.graphs import connected_components

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the smallest ID in its connected component, returned as ``other``.

    ``edges`` is a materialized table of ``doc_id`` and ``other``. The smallest document in each
    component has no output row. Each task first contracts a bounded partition of the edges into
    star graphs, which are then merged across tasks with joins.
    """
    n_tasks = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
    star_edges = edges.repartition(n_tasks).mapInArrow(
        _contract_local_components, "doc_id bigint, other bigint"
    )
    if n_tasks > 1:
        star_edges = connected_components(star_edges.toDF("one", "other")).select(
            "node", "root"
        )
    return store(star_edges.toDF("doc_id", "other"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        [arrays.as_numpy(batch[name]) for name in ("doc_id", "other")]
        for batch in batches
    ]
    if not edges:
        return
    nodes, node_indices = np.unique(np.hstack(edges).ravel(), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_non_root = nodes != nodes[root]
    yield pa.record_batch(
        {"doc_id": nodes[is_non_root], "other": nodes[root[is_non_root]]}
    )
