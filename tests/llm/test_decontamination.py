"""Test contamination search against a brute-force comparison of documents and benchmark items."""

import random

import pytest

from loamline.llm import decontamination
from loamline.llm.decontamination import find_contamination
from loamline.llm.jobs import benchmark_leaks
from tests.checking import assert_same_rows
from tests.llm.texts import (
    make_documents_df,
    apply_random_edits,
    items,
    make_rare_words,
    sliding_windows,
)


@pytest.mark.parametrize(
    "n_cells", [2**20, 2], ids=["sharp filter", "saturated filter"]
)
def test_matches_brute_force_comparison(spark, monkeypatch, n_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", n_cells)
    rng = random.Random(1)
    benchmark_items = [
        make_rare_words(rng, size)
        for size in (5, 6, 9, 14, 20, 35, 36, 60, 150, 400) * 2
    ]
    docs = []
    for _ in range(120):
        leak = apply_random_edits(
            rng, item := rng.choice(benchmark_items), rng.randrange(len(item) // 20 + 2)
        )
        split_at = rng.choice([0, rng.randrange(len(leak))])
        filler = [make_rare_words(rng, rng.choice([0, 7, 300, 5000])) for _ in range(3)]
        docs.append(
            [*filler[0], *leak[:split_at], *filler[1], *leak[split_at:], *filler[2]]
        )
    item_shingle_sets = [set(sliding_windows(item, 5)) for item in benchmark_items]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in enumerate(
            set(sliding_windows(doc, 5)) for doc in docs
        )
        for item_id, item_shingles in enumerate(item_shingle_sets)
        if 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    ]
    assert 30 < len(expected) < 110
    benchmark_df = items(spark, enumerate(map(" ".join, benchmark_items)))
    assert_same_rows(
        find_contamination(make_documents_df(spark, map(" ".join, docs)), benchmark_df),
        expected,
    )


def test_ignores_case_and_punctuation_and_handles_null_empty_and_duplicate_items(spark):
    question = "What is the capital of the old country today?"
    edge_case_items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    texts = [
        "Q: WHAT is - the “capital” of the old country",
        "What is the capital of the old",
    ]
    leaks = find_contamination(
        make_documents_df(spark, texts), items(spark, edge_case_items)
    )
    assert_same_rows(leaks, [(0, 1, 5, 4, 0.8), (0, None, 5, 4, 0.8)])


def test_items_shorter_than_a_shingle_are_matched_in_full(spark):
    short_items = ["Who wrote this book?", "wrote this", "Zanzibar"]
    short_items += ["中国的首都是哪里？", "首都"]
    texts = [
        "So, who wrote this book",
        "who wrote this other book",
        "zanzibar!",
        "Zanzibari",
    ]
    texts += ["请问中国的首都是哪里呢"]
    leaks = find_contamination(
        make_documents_df(spark, texts), items(spark, enumerate(short_items))
    )
    expected = [(0, 0, 1), (0, 1, 1), (1, 1, 1), (2, 2, 1), (4, 3, 4), (4, 4, 1)]
    assert_same_rows(leaks, [(*leak, leak[-1], 1.0) for leak in expected])


def test_containment_ties_are_broken_by_smallest_item_id(spark, tmp_path):
    make_documents_df(spark, ["one two three"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items(spark, [(9, "one"), (4, "three")]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_same_rows(benchmark_leaks(spark, str(tmp_path)), [(0, True, 2, 1.0, 4)])


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, ["one two three four five"]), items(spark, [])
    ).isEmpty()
