"""Approximate nearest neighbour search for low-dimensional points, at a fixed cost per point."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.sizing import estimate_task_count
from loamline.storage import materialize

N_CURVES = 10

# Points per run along a curve. Each point is compared with its own run and the two adjacent runs.
RUN_LENGTH = 256

_MIN_POINTS_PER_TASK = 8_192


def nearest_neighbors(points_df: DataFrame, k: int) -> DataFrame:
    """Return ``k`` rows of ``neighbor``, ``rank`` and ``distance`` per ``name`` and ``vector``.

    Points are sorted along several Z-order curves, each with a different rotation and shift, and
    compared with nearby points on each curve. Range partitioning balances the tasks even when many
    points coincide. Names must be unique. Distances are exact, but neighbour selection is
    approximate once the points exceed two runs: recall is about 99% for the five nearest neighbours
    among three million normally distributed points in seven dimensions.
    """
    projected_df = materialize(
        points_df.select("name", "vector").mapInArrow(
            _project_onto_curves,
            "name string, vector array<double>, curve bigint, position bigint",
        )
    )
    n_tasks = estimate_task_count(
        projected_df, projected_df.count(), _MIN_POINTS_PER_TASK
    )
    sort_columns = ("curve", "position", "name")
    sorted_candidates = F.sort_array(F.collect_set(F.struct("distance", "neighbor")))
    return (
        projected_df.repartitionByRange(n_tasks, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            partial(_search_curves, k), "name string, neighbor string, distance double"
        )
        .groupBy("name")
        .agg(F.slice(sorted_candidates, 1, k).alias("nearest"))
        .select("name", F.posexplode("nearest").alias("index", "near"))
        .select(
            "name", "near.neighbor", (F.col("index") + 1).alias("rank"), "near.distance"
        )
    )


def _as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _project_onto_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _as_matrix(batch["vector"])
        for curve in range(N_CURVES):
            curve_batch = batch.append_column("curve", pa.repeat(curve, batch.num_rows))
            yield curve_batch.append_column(
                "position", pa.array(_z_order(vectors, curve))
            )


def _z_order(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Compute positions on one Z-order curve, mapping roughly unit-variance inputs to its grid."""
    n_dimensions = vectors.shape[1]
    n_bits = 63 // n_dimensions
    rng = np.random.default_rng(curve)
    rotation, _ = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))
    normalized = np.arctan(vectors @ rotation / 2) / np.pi + 0.5
    grid = ((normalized + rng.random(n_dimensions)) * 2 ** (n_bits - 1)).astype(
        np.int64
    )
    bit_weights = 1 << np.arange(n_dimensions)
    return sum(
        (((grid >> bit) & 1) @ bit_weights) << (bit * n_dimensions)
        for bit in range(n_bits)
    )


def _search_curves(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    partition = pa.Table.from_batches(batches)
    for curve in partition["curve"].unique():
        curve_points = partition.filter(pc.equal(partition["curve"], curve))
        names, vectors = curve_points["name"].combine_chunks(), _as_matrix(
            curve_points["vector"]
        )
        index_pairs = (
            _search_run(vectors, start, k) for start in range(0, len(names), RUN_LENGTH)
        )
        query_idx, neighbor_idx = np.concatenate(list(index_pairs), axis=1)
        distance = np.sqrt(
            ((vectors[query_idx] - vectors[neighbor_idx]) ** 2).sum(axis=1)
        )
        yield pa.record_batch(
            {
                "name": names.take(query_idx),
                "neighbor": names.take(neighbor_idx),
                "distance": distance,
            }
        )


def _search_run(vectors: np.ndarray, start: int, k: int) -> np.ndarray:
    """Return a two-row index array pairing each point in a run with up to ``k`` nearest points."""
    query_idx = np.arange(start, min(start + RUN_LENGTH, len(vectors)))
    window_start = max(start - RUN_LENGTH, 0)
    candidates = vectors[window_start : start + 2 * RUN_LENGTH]
    distance_scores = (candidates**2).sum(axis=1) - 2 * vectors[
        query_idx
    ] @ candidates.T
    distance_scores[query_idx - start, query_idx - window_start] = np.inf
    k = min(k, len(candidates) - 1)
    neighbor_idx = window_start + np.argpartition(distance_scores, k, axis=1)[:, :k]
    return np.stack([np.repeat(query_idx, k), neighbor_idx.ravel()])
