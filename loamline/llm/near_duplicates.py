"""Cluster near-duplicate documents using min-max hashing and exact verification."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.bucket_search import (
    find_cross_component_candidates,
    filter_by_overlap_bound,
)
from loamline.llm.components import find_connected_components
from loamline.llm.corpus import (
    semi_join_by_id,
    anti_join_by_id,
    deduplicate_by_id,
    store,
    materialize_with_cleanup,
    select_texts,
)
from loamline.llm.minhash import MinMaxBands, parity_bitmap
from loamline.llm.prefix_filter import compute_shared_prefix
from loamline.llm.tallies import Block, BlockedCorpus, KeyCounts
from loamline.llm.words import Words

# Initial limit on the candidate pairs verified per document, and the factor by which the limit grows
# while any document has more candidates.
FIRST_LIMIT = 16
LIMIT_GROWTH_FACTOR = 16

_SKETCHES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>"
)
_SETS_SCHEMA = (
    "doc_id bigint, set binary, bitmap binary, n_shared bigint,"
    " prefix array<bigint>, n_prefix_holders bigint"
)
_LINKS_SCHEMA = "doc_id bigint, other bigint"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_chance: float = 1e-6,
    band_rows: int = 6,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Shingles are windows of ``shingle_words`` words with ASCII letters lowercased; a shorter document
    forms a single shingle. Identical sets are deduplicated first. The rest are assigned to LSH
    buckets by their min-max signatures, which miss a pair at the threshold with probability at most
    ``miss_chance``. Every match is verified on the full sets of 64-bit shingle hashes. Each document
    is first compared with one central member of its buckets, which resolves most of a large cluster
    in linear time. Buckets that still span several components are then searched exhaustively.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` in its connected component. Null texts and texts without words have no shingles and no
    matches, and long texts are not truncated. See the package docstring for null and duplicate IDs,
    extra columns and empty tables.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or not 0 < miss_chance < 1:
        raise ValueError("shingle_words, min_percent or miss_chance is out of range")
    corpus = select_texts(docs)
    bands = MinMaxBands.finding(min_percent / 100, miss_chance, band_rows)
    sketches = store(
        arrays.map_text_batches(
            corpus, partial(_sketch_documents, shingle_words, bands), _SKETCHES_SCHEMA
        )
    )
    unique_sketches = store(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("buckets").alias("buckets"))
    )
    members = _explode_shared_buckets(unique_sketches)
    candidates = semi_join_by_id(corpus, store(members.select("doc_id").distinct()))
    shingle_sets = store(
        BlockedCorpus.of(candidates)
        .with_totals(
            "shingles",
            lambda block: _count_shingles(
                _build_shingle_sets(shingle_words, block.docs)
            ),
        )
        .map(partial(_build_candidate_sets, shingle_words, min_percent), _SETS_SCHEMA)
    )
    eligible_members = filter_by_overlap_bound(
        members.join(shingle_sets.select("doc_id", "n_shared"), "doc_id"), min_percent
    )
    clusters = _with_component_id(
        unique_sketches,
        _cluster_members(store(eligible_members), shingle_sets, min_percent),
    )
    return sketches.join(
        clusters.select("set_key", "component_id"), "set_key", "left"
    ).selectExpr(
        "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    uncleaned: DataFrame | None = None,
) -> DataFrame:
    """Keep the lowest-ID document of each ``find_near_duplicates`` cluster, with all its columns.

    Line deduplication removes exactly the content that a near duplicate shared with its original.
    If ``uncleaned`` is given, documents that were near duplicates before cleaning are therefore
    clustered too. An uncleaned text is used only if it contains every line of the current text with
    the same ID.
    """
    docs, spark = deduplicate_by_id(docs), docs.sparkSession

    def find_duplicate_edges(texts: DataFrame) -> DataFrame:
        clusters = find_near_duplicates(texts, shingle_words, min_percent)
        return clusters.filter("doc_id != component_id").selectExpr(
            "doc_id", "component_id AS other"
        )

    duplicates = materialize_with_cleanup(spark, partial(find_duplicate_edges, docs))
    if uncleaned is not None:
        uncleaned_duplicates = materialize_with_cleanup(
            spark,
            lambda: find_duplicate_edges(_get_uncleaned_versions(docs, uncleaned)),
        )
        duplicates = find_connected_components(duplicates.union(uncleaned_duplicates))
    return anti_join_by_id(docs, duplicates)


def _get_uncleaned_versions(docs: DataFrame, uncleaned: DataFrame) -> DataFrame:
    """Return the uncleaned documents that contain every line of their counterpart in ``docs``."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    uncleaned = deduplicate_by_id(uncleaned.select("doc_id", "text"))
    joined = uncleaned.select("doc_id", line_hashes.alias("before")).join(
        docs.filter(F.col("text").rlike(r"\S")).select(
            "doc_id", line_hashes.alias("after")
        ),
        "doc_id",
    )
    matched = joined.filter(F.size(F.array_except("after", "before")) == 0)
    return semi_join_by_id(uncleaned, store(matched.select("doc_id")))


def _explode_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return one row per shingle set and ``bucket``, for buckets with more than one member.

    ``smallest`` is the size of the bucket's smallest set, and ``centrality`` is the total member
    count across the set's shared buckets.
    """
    members = unique_sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    size_aggs = F.count("*").alias("count"), F.min("n_shingles").alias("smallest")
    shared_buckets = store(
        members.groupBy("bucket").agg(*size_aggs).filter("count > 1")
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id"))
    return store(
        members.join(shared_buckets, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _cluster_members(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Map each matched ``doc_id`` to ``other``, the smallest ID in its connected component."""
    roots = find_connected_components(
        _verify_pairs(_pair_with_bucket_leader(members), shingle_sets, min_percent)
    )
    limit = FIRST_LIMIT
    while True:
        pairs = find_cross_component_candidates(
            _with_component_id(members, roots), shingle_sets, min_percent, limit
        )
        max_rank = pairs.agg(F.max("rank")).first()[0]
        if max_rank:
            roots = find_connected_components(
                roots.unionByName(_verify_pairs(pairs, shingle_sets, min_percent))
            )
        if max_rank != limit:
            return roots
        limit *= LIMIT_GROWTH_FACTOR


def _pair_with_bucket_leader(members: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with ``other``, the most frequent leader among its buckets.

    A bucket's leader is the member with the highest centrality.
    """
    leader = F.max(F.struct("centrality", "doc_id")).alias("leader")
    return (
        members.join(store(members.groupBy("bucket").agg(leader)), "bucket")
        .filter("doc_id != leader.doc_id")
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.expr("max(struct(count, leader)).leader.doc_id AS other"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the (``doc_id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    pairs_with_sets = pairs.join(shingle_sets.select("doc_id", "set"), "doc_id").join(
        shingle_sets.selectExpr("doc_id AS other", "set AS other_set"), "other"
    )
    return store(
        pairs_with_sets.mapInArrow(
            partial(_filter_similar_pairs, min_percent), _LINKS_SCHEMA
        )
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("other", "doc_id")).drop(
        "other"
    )


def _build_shingle_sets(width: int, docs: pa.RecordBatch) -> list[np.ndarray]:
    shingles, offsets = Words.of(pc.ascii_lower(docs["text"])).shingles(
        width, keep_short=True
    )
    return [arrays.distinct(shingles[start:end]) for start, end in pairwise(offsets)]


def _sketch_documents(
    width: int, bands: MinMaxBands, docs: pa.RecordBatch
) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(width, docs)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    buckets = bands.buckets(
        np.concatenate(shingle_sets), arrays.sizes_to_offsets(sizes)[:-1][sizes > 0]
    )
    bucket_offsets = arrays.sizes_to_offsets((sizes > 0) * buckets.shape[1])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "set_key": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "buckets": arrays.as_list_array(buckets.ravel(), bucket_offsets),
        }
    )


def _count_shingles(shingle_sets: list[np.ndarray]) -> KeyCounts:
    shingles = np.concatenate(shingle_sets)
    return KeyCounts.of(shingles, [np.ones(len(shingles), bool)])


def _build_candidate_sets(width: int, min_percent: int, block: Block) -> pa.RecordBatch:
    """Build each candidate's shingle set, bitmap, prefix and count of shared shingles."""
    shingle_sets = _build_shingle_sets(width, block.docs)
    (doc_freqs,) = block.totals("shingles", _count_shingles(shingle_sets))
    offsets = arrays.sizes_to_offsets(
        np.array([len(shingles) for shingles in shingle_sets])
    )
    prefixes, prefix_match_counts = zip(
        *(
            compute_shared_prefix(shingles, doc_freqs[start:end], min_percent)
            for shingles, (start, end) in zip(shingle_sets, pairwise(offsets))
        )
    )
    prefix_offsets = arrays.sizes_to_offsets(
        np.array([len(prefix) for prefix in prefixes])
    )
    return pa.record_batch(
        {
            "doc_id": block.docs["doc_id"],
            "set": [shingles.tobytes() for shingles in shingle_sets],
            "bitmap": [parity_bitmap(shingles) for shingles in shingle_sets],
            "n_shared": arrays.segment_sums(doc_freqs > 1, offsets),
            "prefix": arrays.as_list_array(
                np.concatenate(prefixes).view(np.int64), prefix_offsets
            ),
            "n_prefix_holders": np.array(prefix_match_counts, np.int64),
        }
    )


def _filter_similar_pairs(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
        n_common = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(100 * n_common >= min_percent * (len(merged) - n_common))

    for pairs in batches:
        mask = pa.array(map(is_similar, pairs["set"], pairs["other_set"]), pa.bool_())
        yield pairs.select(["doc_id", "other"]).filter(mask)
