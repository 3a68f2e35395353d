"""Test spelling variant grouping against a brute-force single-edit search. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loamline.llm import spellings
from loamline.llm.spellings import PartEnum, group_spellings, extract_letter_runs
from tests.checking import assert_same_rows, collect_rows
from tests.llm.texts import DOCUMENT_SCHEMA, make_df


def reference_spelling_groups(counts, min_length=6, min_count=5, min_ratio=5):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]

    def find_neighbours(word):
        edits = product(range(len(word) + 1), letters, (0, 1))
        candidates = {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        } - {word}
        return sorted(
            filter(counts.get, candidates),
            key=lambda neighbour: (-counts[neighbour], neighbour),
        )

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    neighbours_by_word = {word: find_neighbours(word) for word in counts}
    top_neighbours = {
        word: neighbours[0]
        for word, neighbours in neighbours_by_word.items()
        if neighbours
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= min_ratio * counts[word]
    }
    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours_by_word[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, counts):
    words = [(word,) for word in Counter(counts).elements()]
    return make_df(spark, words, pa.schema({"word": pa.string()}))


@pytest.mark.parametrize("scheme", [PartEnum(), PartEnum(2, 3), PartEnum(3, 1)])
def test_grouping_matches_brute_force_on_dense_vocabulary(spark, scheme):
    rng = random.Random(1)
    words = ("".join(rng.choices("abcé𝛼", k=rng.randint(0, 7))) for _ in range(4000))
    counts = {word: rng.choice([1, 2, 2, 4, 8, 16]) for word in words}
    thresholds = {"min_length": 0, "min_count": 2, "min_ratio": 2}
    grouped_df = group_spellings(
        make_words_df(spark, counts), scheme=scheme, **thresholds
    )
    assert_same_rows(grouped_df, reference_spelling_groups(counts, **thresholds))


def test_grouping_handles_ties_frequency_ratios_and_variant_chains(spark):
    counts = {"colour": 125, "colourÿ": 25, "colours": 25, "colourz": 5, "dolours": 5}
    counts |= {"coloursx": 6, "colorus": 5, "color": 900, "coloure": 4, None: 9}
    conflicting_columns = dict.fromkeys(["n", "count", "form", "signature"], F.lit("x"))
    assert_same_rows(
        group_spellings(make_words_df(spark, counts).withColumns(conflicting_columns)),
        [
            ("colour", None, "colour", 125, 3, None),
            ("colourÿ", "colour", "colour", 25, 3, 125),
            ("colours", "colour", "colour", 25, 5, 125),
            ("colourz", "colour", "colour", 5, 3, 125),
            ("dolours", "colours", "colour", 5, 1, 25),
            ("coloursx", None, "coloursx", 6, 1, None),
            ("colorus", None, "colorus", 5, 0, None),
        ],
    )
    tied_df = group_spellings(
        make_words_df(spark, {"tiedaé": 25, "tiedaz": 25, "tiedaa": 5})
    )
    assert collect_rows(tied_df.filter("word = 'tiedaa'").select("form")) == [
        ("tiedaz",)
    ]


def test_oversized_anagram_buckets_are_split_without_losing_pairs(spark):
    counts = {"xx" + "".join(permutation): 1 for permutation in permutations("abcdefg")}
    counts |= {"xxabcdef": 5, "xxgfedcbz": 9}
    words_df = make_words_df(spark, counts)
    bucketed_df = spellings._assign_buckets(
        words_df.distinct().withColumn("n", F.lit(1)), PartEnum()
    )
    bucket_sizes_df = (
        spellings._split_oversized_buckets(bucketed_df)
        .groupBy("signature", "before", "after")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= spellings.MAX_BUCKET_WORDS
    assert_same_rows(
        group_spellings(words_df, min_count=1),
        reference_spelling_groups(counts, min_count=1),
    )


def test_very_long_words_are_compared_without_truncation(spark):
    canonical = "ab" * 10_000
    variant = canonical[:15_001] + canonical[15_002:]
    non_variant = "ba" + canonical[2:]
    grouped_df = group_spellings(
        make_words_df(spark, {canonical: 25, variant: 5, non_variant: 5})
    )
    expected = [
        (canonical, canonical, 1),
        (variant, canonical, 1),
        (non_variant, non_variant, 0),
    ]
    assert_same_rows(grouped_df.select("word", "root", "n_near"), expected)


def test_extract_letter_runs_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "ÉCOLE×s d'été, x2Y"),
        (4, "Twice"),
        (4, "Twice"),
        (None, "no"),
    ]
    docs_df = make_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"word": F.lit(1), "run": F.lit(2)}
    )
    expected = [(3, "École×s"), (3, "d"), (3, "été"), (3, "x"), (3, "y"), (4, "twice")]
    assert_same_rows(extract_letter_runs(docs_df), expected)
    assert_same_rows(
        extract_letter_runs(docs_df, min_length=5), [expected[0], expected[-1]]
    )


def test_empty_input_returns_empty_result(spark):
    grouped_df = group_spellings(
        extract_letter_runs(make_df(spark, [], DOCUMENT_SCHEMA))
    )
    assert grouped_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert grouped_df.isEmpty()
