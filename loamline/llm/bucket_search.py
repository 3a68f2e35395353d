"""Candidate pair search in buckets that span more than one connected component.

Members with too many shingles unique to their document cannot match anything and are pruned.
Members of a bucket's largest component need not be compared with each other. The remaining members,
the *outsiders*, are compared with all members by parity bitmap, in tiles of bounded size. A bucket
with more outsiders than fit in one tile is first split by ``prefix_filter``, and each pair is
compared only in the first bucket it shares. The bitmap filter has no false negatives and few false
positives, so few pairs are materialized as rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import store
from loamline.llm.minhash import fold_bitmaps
from loamline.llm.prefix_filter import split_crowded

# Approximate number of shingles per tile side. Each member also adds a fixed overhead.
TILE_SHINGLES = 250_000
_MEMBER_COST_IN_SHINGLES = 250

_PAIRS_PER_BATCH = 10_000

# Number of 64-bit bitmap words compared per step, sized to fit in the CPU cache.
_WORDS_PER_STEP = 2**15


class Tile(NamedTuple):
    """A tile's members in columnar form. ``earlier`` lists each member's preceding buckets."""

    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    is_outsider: np.ndarray
    seeks: np.ndarray
    is_offered: np.ndarray
    bitmaps: tuple[bytes, ...]
    earlier: tuple[np.ndarray, ...]


def filter_by_overlap_bound(members: DataFrame, min_percent: int) -> DataFrame:
    """Keep members whose Jaccard similarity upper bound reaches ``min_percent``.

    The bound assumes a match that contains all ``n_shared`` shingles and as few others as the
    bucket's ``smallest`` set size allows.
    """
    best_match_size = F.greatest("smallest", "n_shared")
    union_size = F.col("n_shingles") + best_match_size - F.col("n_shared")
    return members.filter(100 * F.col("n_shared") >= min_percent * union_size)


def find_cross_component_candidates(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` candidates (``other``) per outsider ``doc_id``, ranked by distance.

    ``members`` has ``bucket``, ``doc_id``, ``n_shingles`` and ``component_id``; ``shingle_sets``
    has their bitmaps and prefixes. If no outsider reaches ``limit`` rows, the result contains every
    candidate pair exactly once.
    """
    distance_window = Window.partitionBy("doc_id").orderBy("distance", "other")
    return store(
        _find_candidate_links(members, shingle_sets, min_percent, limit)
        .select("doc_id", "other", F.row_number().over(distance_window).alias("rank"))
        .filter(F.col("rank") <= limit)
    )


def _find_candidate_links(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, limit: int
) -> DataFrame:
    grids = _plan_tile_grids(members)
    grid_members = members.join(grids, "bucket")
    if not grids.filter("n_rows > 1").isEmpty():
        grid_members = store(grid_members)
        split_df = split_crowded(grid_members.filter("n_rows > 1"), shingle_sets)
        members = store(
            split_df.union(grid_members.filter("n_rows = 1").select(*split_df.columns))
        )
        grid_members = members.join(_plan_tile_grids(members), "bucket")
    # Order large buckets first so that rows replicated to many tiles have short ``earlier`` lists.
    doc_window = Window.partitionBy("doc_id").orderBy(F.desc("n_columns"), "bucket")
    earlier = F.collect_list("bucket").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    grid_members = grid_members.withColumn("earlier", earlier)
    return (
        _in_tiles(grid_members.join(shingle_sets.select("doc_id", "bitmap"), "doc_id"))
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "doc_id")
        .mapInArrow(
            partial(_search_tiles, min_percent, limit),
            "doc_id bigint, other bigint, distance bigint",
        )
    )


def _plan_tile_grids(members: DataFrame) -> DataFrame:
    """Return the ``largest`` component and tile grid dimensions of each bucket with outsiders."""
    component_sizes = members.groupBy("bucket", "component_id").agg(
        F.sum(F.col("n_shingles") + _MEMBER_COST_IN_SHINGLES).alias("weight"),
        F.count("*").alias("n"),
    )
    grids = component_sizes.groupBy("bucket").agg(
        F.expr("max_by(component_id, weight) AS largest"),
        F.expr("sum(n) - max_by(n, weight) AS n_outsiders"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {TILE_SHINGLES}) AS n_rows"),
        F.expr(f"ceil(sum(weight) / {TILE_SHINGLES}) AS n_columns"),
    )
    return store(grids.filter("n_rows > 0"))


def _in_tiles(members: DataFrame) -> DataFrame:
    """Replicate members across the tiles of their bucket's grid.

    Every member is a candidate (``is_offered``) in one grid column. Each outsider is also a probe
    (``seeks``) in one grid row.
    """
    assigned = members.withColumns(
        {
            "row": F.expr(
                "if(component_id = largest, NULL, pmod(xxhash64(doc_id, 1), n_rows))"
            ),
            "col": F.expr("pmod(xxhash64(doc_id, 2), n_columns)"),
        }
    )
    col_tiles = F.expr("sequence(col, n_rows * n_columns - 1, n_columns)")
    row_tiles = F.expr(
        "coalesce(sequence(row * n_columns, (row + 1) * n_columns - 1), array())"
    )
    return assigned.withColumn(
        "tile", F.explode(F.array_union(col_tiles, row_tiles))
    ).selectExpr(
        "bucket",
        "tile",
        "doc_id",
        "component_id",
        "n_shingles",
        "row IS NOT NULL AS is_outsider",
        "tile div n_columns <=> row AS seeks",
        "tile % n_columns = col AS is_offered",
        "bitmap",
        "earlier",
    )


def _search_tiles(
    min_percent: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(list(np.hstack(chunks)), ["doc_id", "other", "distance"])

    rows = (
        row
        for batch in batches
        for row in zip(*(arrays.as_numpy(column).tolist() for column in batch.columns))
    )
    buffer, n_buffered = [], 0
    for _, members in groupby(rows, itemgetter(0, 1)):
        *scalar_columns, bitmaps, earlier = list(zip(*members))[2:]
        tile = Tile(*map(np.array, scalar_columns), bitmaps, earlier)
        for pairs in _search_tile(min_percent, limit, tile):
            buffer.append(pairs)
            n_buffered += pairs.shape[1]
        if n_buffered >= _PAIRS_PER_BATCH:
            yield to_record_batch(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _search_tile(min_percent: int, limit: int, tile: Tile) -> Iterator[np.ndarray]:
    """Yield 3-row arrays of probe IDs, their nearest candidates' IDs and Hamming distances."""
    sizes = tile.sizes
    lengths = np.array([len(bitmap) for bitmap in tile.bitmaps])
    for length in set(lengths[tile.seeks].tolist()):
        # Sets of very different sizes cannot match and would make folded bitmaps less selective.
        probes = np.flatnonzero(tile.seeks & (lengths == length))
        min_size = sizes[probes].min()
        max_size = sizes[probes].max()
        in_range = (100 * sizes >= min_percent * min_size) & (
            min_percent * sizes <= 100 * max_size
        )
        left, right = _generate_unique_pairs(
            tile, probes, np.flatnonzero(tile.is_offered & in_range)
        )
        if not len(left):
            continue
        folded = fold_bitmaps([tile.bitmaps[i] for i in np.flatnonzero(in_range)])
        words = np.zeros((folded.shape[1], len(sizes)), np.uint64)
        words[:, in_range] = folded.T
        distance = _hamming_distances(words, left, right)
        distance_bound = (100 - min_percent) * (sizes[left] + sizes[right])
        within_bound = np.flatnonzero((100 + min_percent) * distance <= distance_bound)
        if len(within_bound):
            ranked = within_bound[
                np.lexsort((distance[within_bound], left[within_bound]))
            ]
            ranks = np.arange(len(ranked)) - np.searchsorted(left[ranked], left[ranked])
            top_k = ranked[ranks < limit]
            yield np.stack(
                [tile.ids[left[top_k]], tile.ids[right[top_k]], distance[top_k]]
            )


def _generate_unique_pairs(
    tile: Tile, probes: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-component pairs unique to this tile. Of two outsiders, the higher ID probes."""
    pair_mask = tile.groups[probes, None] != tile.groups[candidates]
    pair_mask &= (tile.ids[probes, None] > tile.ids[candidates]) | ~tile.is_outsider[
        candidates
    ]
    if pair_mask.any():
        pair_mask &= ~_shares_earlier_bucket(tile.earlier, probes, candidates)
    rows, columns = np.nonzero(pair_mask)
    return probes[rows], candidates[columns]


def _shares_earlier_bucket(
    earlier_buckets: tuple[np.ndarray, ...], probes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a probe-by-candidate mask of the pairs that share an earlier bucket.

    Each shared bucket has a bitset of its candidates, so one operation checks a probe against 64
    candidates.
    """

    def explode_buckets(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = [earlier_buckets[i] for i in members]
        return np.concatenate(lists), np.repeat(
            np.arange(len(lists)), list(map(len, lists))
        )

    (probe_buckets, probe_idx), (cand_buckets, cand_idx) = explode_buckets(
        probes
    ), explode_buckets(candidates)
    is_shared = arrays.isin_sorted(probe_buckets, np.sort(cand_buckets))
    probe_buckets = probe_buckets[is_shared]
    probe_idx = probe_idx[is_shared]
    shared = arrays.distinct(probe_buckets)
    is_shared = arrays.isin_sorted(cand_buckets, shared)
    cand_buckets = cand_buckets[is_shared]
    cand_idx = cand_idx[is_shared].astype(np.uint64)

    n_words = len(candidates) // 64 + 1
    bucket_bits = np.zeros((len(shared), n_words), "<u8")
    probe_bits = np.zeros((len(probes), n_words), "<u8")
    np.bitwise_or.at(
        bucket_bits,
        (np.searchsorted(shared, cand_buckets), cand_idx // 64),
        1 << cand_idx % 64,
    )
    starts = arrays.run_offsets(probe_idx)[:-1]
    probe_bits[probe_idx[starts]] = np.bitwise_or.reduceat(
        bucket_bits[np.searchsorted(shared, probe_buckets)], starts
    )
    return np.unpackbits(probe_bits.view(np.uint8), 1, len(candidates), "little").view(
        bool
    )


def _hamming_distances(
    words: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between columns ``one[i]`` and ``other[i]`` of ``words``."""
    distances = np.empty(len(one), np.int64)
    step = _WORDS_PER_STEP // len(words) + 1
    for chunk in (slice(start, start + step) for start in range(0, len(one), step)):
        diff_bits = words.take(one[chunk], axis=1) ^ words.take(other[chunk], axis=1)
        distances[chunk] = np.bitwise_count(diff_bits).sum(axis=0, dtype=np.uint32)
    return distances
