"""Test near-duplicate detection against a brute-force pairwise comparison of shingle sets."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loamline.llm import bucket_search, components, near_duplicates, prefix_filter
from loamline.llm.minhash import MinMaxBands, fold_bitmaps, parity_bitmap
from loamline.llm.near_duplicates import find_near_duplicates
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    apply_random_edits,
    make_rare_words,
    make_df,
    sliding_windows,
    words_of,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(texts, width, percent):
    """Return each text's distinct shingle count and the smallest index in its connected component."""
    tokenized = [
        words_of((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ]
    shingle_sets = [
        set(sliding_windows(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]
    component_ids = list(range(len(texts)))
    for i, shingles in enumerate(shingle_sets):
        for j, other_shingles in enumerate(shingle_sets[:i]):
            n_shared = len(shingles & other_shingles)
            if n_shared and 100 * n_shared >= percent * (
                len(shingles) + len(other_shingles) - n_shared
            ):
                low, high = sorted((component_ids[i], component_ids[j]))
                component_ids = [
                    low if component_id == high else component_id
                    for component_id in component_ids
                ]
    return [len(shingle_set) for shingle_set in shingle_sets], component_ids


def make_near_duplicate_texts(rng):
    """Generate copies above and below the threshold, chains of small edits, and very short texts."""
    texts = ["A b", "a  B", "É", "é", "a b c", "a b c d"]
    for n_words in (30, 80, 170, 400):
        original = make_rare_words(rng, n_words)
        edit_counts = rng.choices(range(n_words // 25 + 2), k=40)
        texts += [
            " ".join(apply_random_edits(rng, original, n_edits))
            for n_edits in edit_counts
        ]
        texts += [
            " ".join(original[: n_words * twentieths // 20])
            for twentieths in range(8, 20)
        ]
    edited_words = make_rare_words(rng, 100)
    for _ in range(40):
        edited_words = apply_random_edits(rng, edited_words, 2)
        texts.append(" ".join(edited_words))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_matches_brute_force_comparison(spark, width, percent):
    texts = make_near_duplicate_texts(random.Random(width))
    result = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), width, percent)
    )
    actual = get_column_values(result, "n_shingles"), get_column_values(
        result, "component_id"
    )
    assert actual == brute_force_groups(texts, width, percent)


def test_small_tiles_and_limits_preserve_components(spark_at_scale, monkeypatch):
    monkeypatch.setattr(bucket_search, "TILE_SHINGLES", 2000)
    monkeypatch.setattr(near_duplicates, "FIRST_LIMIT", 1)
    texts = make_near_duplicate_texts(random.Random(7))
    result = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark_at_scale, texts), 3, 85)
    )
    assert (
        get_column_values(result, "component_id") == brute_force_groups(texts, 3, 85)[1]
    )


def test_large_clusters_above_or_below_threshold_skip_bucket_search(spark, monkeypatch):
    rng = random.Random(8)
    original_in_tiles = bucket_search._in_tiles
    searched_counts = []
    template = make_rare_words(rng, 100)
    original = make_rare_words(rng, 100)
    texts = [" ".join(template + make_rare_words(rng, 20)) for _ in range(1000)]
    texts += [" ".join(apply_random_edits(rng, original, 1)) for _ in range(1000)]

    def spy_in_tiles(members):
        searched_counts.append(members.count())
        return original_in_tiles(members)

    monkeypatch.setattr(bucket_search, "_in_tiles", spy_in_tiles)
    result = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), 3, 85)
    )
    assert get_column_values(result, "component_id") == [*range(1000), *[1000] * 1000]
    assert searched_counts == [0]


def make_templated_pages(rng, n_pages, n_choices):
    """Generate pages from one template, with four fields that each take one of ``n_choices`` words."""
    template = make_rare_words(rng, 80)
    pages = [list(template) for _ in range(n_pages)]
    for page in pages:
        page[10::20] = [f"field{i}choice{rng.randrange(n_choices)}" for i in range(4)]
    return pages


def test_splitting_skewed_buckets_preserves_components(spark, monkeypatch):
    rng, pair_counts = random.Random(9), []
    pages = make_templated_pages(rng, 700, 100) + make_templated_pages(rng, 40, 5)
    texts = [
        " ".join(page)
        for page in pages + [apply_random_edits(rng, page, 2) for page in pages[::10]]
    ]

    def spy_split_crowded(members, shingle_sets):
        split_members = prefix_filter.split_crowded(members, shingle_sets)
        for df in (members, split_members):
            bucket_sizes = df.groupBy("bucket").count()
            pair_counts.append(bucket_sizes.selectExpr("sum(count * count)").first()[0])
        return split_members

    monkeypatch.setattr(bucket_search, "TILE_SHINGLES", 25_000)
    monkeypatch.setattr(bucket_search, "split_crowded", spy_split_crowded)
    result = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), 3, 85)
    )
    assert (
        get_column_values(result, "component_id") == brute_force_groups(texts, 3, 85)[1]
    )
    assert pair_counts[1] < pair_counts[0] / 4


def test_rebucketed_member_still_shares_a_bucket_with_unmoved_member(spark):
    members = spark.range(3).selectExpr(
        "7L AS bucket",
        "id AS doc_id",
        "9 AS n_shingles",
        "id AS component_id",
        "999 AS n_outsiders",
    )
    shingle_sets = spark.sql(
        "VALUES (0L, array(1L), 1L), (1L, array(1L, 2L), 5000L), (2L, array(2L), 5000L)"
    ).toDF("doc_id", "prefix", "n_prefix_holders")
    split_members = prefix_filter.split_crowded(members, shingle_sets).select(
        "bucket", "doc_id"
    )
    assert sorted(map(tuple, split_members.collect())) == [
        (1, 0),
        (1, 1),
        (7, 1),
        (7, 2),
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_have_overlapping_prefixes(percent):
    rng = np.random.default_rng(percent)
    membership = rng.random((150, 20)) < rng.uniform(0.7, 1, 20)
    membership[1] = membership[0]
    shingle_sets = [np.flatnonzero(row) for row in membership]
    doc_frequencies = membership.sum(axis=0)
    prefixes = [
        set(
            prefix_filter.compute_shared_prefix(
                shingles, doc_frequencies[shingles], percent
            )[0]
        )
        for shingles in shingle_sets
    ]
    for i, j in combinations(range(len(shingle_sets)), 2):
        if (
            100 * (membership[i] & membership[j]).sum()
            >= percent * (membership[i] | membership[j]).sum()
        ):
            assert prefixes[i] & prefixes[j]


def test_pairs_sharing_multiple_buckets_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(bucket_search, "TILE_SHINGLES", 20_000)
    rng = random.Random(10)
    buckets = [set(rng.sample(range(8), 3)) for _ in range(300)]
    component_ids = [doc_id if doc_id % 4 else 0 for doc_id in range(300)]
    members = make_df(
        spark,
        [
            (bucket, doc_id, 10, component_ids[doc_id])
            for doc_id, doc_buckets in enumerate(buckets)
            for bucket in doc_buckets
        ],
        pa.schema(
            dict.fromkeys(
                ["bucket", "doc_id", "n_shingles", "component_id"], pa.int64()
            )
        ),
    )
    # With identical bitmaps, every comparison produces a candidate pair.
    shingle_sets = spark.range(300).selectExpr(
        "id AS doc_id",
        "unhex(repeat('00', 8)) AS bitmap",
        "array(-1L) AS prefix",
        "1000000L AS n_prefix_holders",
    )
    candidate_pairs = bucket_search._find_candidate_links(
        members, shingle_sets, 85, limit=300
    ).collect()
    assert sorted(tuple(sorted(row[:2])) for row in candidate_pairs) == [
        (i, j)
        for i, j in combinations(range(300), 2)
        if buckets[i] & buckets[j] and component_ids[i] != component_ids[j]
    ]


def test_similarity_threshold_is_inclusive(spark):
    words_a = make_rare_words(random.Random(1), 22)
    words_b = make_rare_words(random.Random(2), 22)
    texts = [
        " ".join(words) for words in (words_a, words_a[:19], words_b, words_b[:18])
    ]
    result = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts), 3, 85)
    )
    assert get_column_values(result, "component_id") == [0, 0, 2, 3]


def test_connected_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    edges = [(doc_id, doc_id + 2) for doc_id in range(100)]
    edges_df = make_df(
        spark, edges, pa.schema({"doc_id": pa.int64(), "other": pa.int64()})
    )
    roots = collect_by_doc_id(components.find_connected_components(edges_df))
    assert {doc_id: row["other"] for doc_id, row in roots.items()} == {
        doc_id: doc_id % 2 for doc_id in range(2, 102)
    }


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng, n_pairs = np.random.default_rng(1), 20_000
    union = rng.integers(2**64, size=(n_pairs, 6), dtype=np.uint64)
    shingles = np.hstack([union[:, :4], union[:, 1:]]).ravel()
    offsets = np.sort(np.append(np.arange(n_pairs) * 9, np.arange(n_pairs) * 9 + 4))

    def estimate_jaccard(signatures):
        return (
            (signatures[..., ::2] == signatures[..., 1::2])
            .reshape(-1, n_pairs)
            .mean(axis=0)
        )

    min_max_estimates = estimate_jaccard(
        MinMaxBands(1, 16).signatures(shingles, offsets)
    )
    minhash_estimates = estimate_jaccard(
        MinMaxBands(1, 32).signatures(shingles, offsets)[0]
    )
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert min_max_estimates.var() < 0.9 * minhash_estimates.var()


def test_parity_bitmaps_never_overestimate_set_difference():
    rng = np.random.default_rng(2)
    for size in range(2, 400, 7):
        shingles = rng.integers(2**64, size=size, dtype=np.uint64)
        n_missing = size // 3
        full_bitmap, subset_bitmap = fold_bitmaps(
            [parity_bitmap(shingles), parity_bitmap(shingles[n_missing:])]
        )
        assert (
            n_missing // 2
            <= np.bitwise_count(full_bitmap ^ subset_bitmap).sum()
            <= n_missing
        )
