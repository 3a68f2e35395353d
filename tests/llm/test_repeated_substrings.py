"""Test repeated substring removal against a brute-force count of word n-grams."""

import random
from collections import Counter

import pytest

from loamline.llm import tallies
from loamline.llm.repeated_substrings import remove_repeated_substrings
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    make_rare_words,
    sliding_windows,
    words_of,
)


def reference_remove_repeated_substrings(texts, window_size):
    tokenized_texts = [words_of(text) for text in texts]
    counts = Counter(
        window
        for words in tokenized_texts
        for window in sliding_windows(words, window_size)
    )
    deduplicated = []
    for words in tokenized_texts:
        starts = [
            i
            for i, window in enumerate(sliding_windows(words, window_size))
            if counts[window] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


@pytest.mark.parametrize("max_fan_out", [1000, 3], ids=["one hop", "three hops"])
def test_removal_matches_brute_force_window_counts(
    spark_at_scale, monkeypatch, max_fan_out
):
    monkeypatch.setattr(tallies, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(tallies, "TEXT_BYTES_PER_COUNTER", 1000)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", max_fan_out)
    rng = random.Random(1)
    fragments = ["a ", "b\n", "A\t ", "é  "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(80)]
    result = collect_by_doc_id(
        remove_repeated_substrings(
            make_documents_df(spark_at_scale, texts), window_words=8
        )
    )
    expected = reference_remove_repeated_substrings(texts, 8)
    assert list(map(words_of, get_column_values(result, "text"))) == expected
    assert (
        0.2 < sum(map(len, expected)) / sum(get_column_values(result, "n_words")) < 0.9
    )


def test_windows_merge_into_maximal_intervals(spark):
    rng = random.Random(2)
    long_phrase = " ".join(make_rare_words(rng, 9))
    short_phrase = " ".join(make_rare_words(rng, 4))
    texts = [
        f"x\n{long_phrase} {short_phrase}\ny  z",
        f"{short_phrase} w {long_phrase}",
        "p q r",
        "p q r",
    ]
    result = collect_by_doc_id(
        remove_repeated_substrings(make_documents_df(spark, texts), window_words=4)
    )
    intervals = [
        [tuple(interval.values()) for interval in row]
        for row in get_column_values(result, "removed")
    ]
    assert intervals == [[(1, 13)], [(0, 4), (5, 9)], [], []]
    assert get_column_values(result, "text") == ["x\ny  z", "w ", "p q r", "p q r"]
