"""Test that winnowing removes exactly the repeated line runs found by a brute-force window scan."""

import random
from collections import defaultdict

import pytest

from loamline.llm.repeated_lines import remove_repeated_lines, deduplicate_lines
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    make_sentence,
    sliding_windows,
    words_of,
)

UNREACHABLE_THRESHOLD = 10**6


def reference_remove_repeated_lines(
    texts, window, min_words=UNREACHABLE_THRESHOLD, min_documents=UNREACHABLE_THRESHOLD
):
    def iter_runs(lines):
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for width in range(1, window + 1):
            for indices in sliding_windows(non_blank_indices, width):
                yield indices, tuple(lines[i].strip() for i in indices)

    doc_ids_by_run = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for _, run in iter_runs(text.split("\n")):
            doc_ids_by_run[run].add(doc_id)

    seen, deduplicated_texts = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for indices, run in iter_runs(lines):
            is_long = len(run) == window or len(words_of(" ".join(run))) >= min_words
            if run in seen and (is_long or len(doc_ids_by_run[run]) >= min_documents):
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        for prev_index, next_index in sliding_windows(non_blank_indices, 2):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        deduplicated_texts.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return deduplicated_texts


@pytest.mark.parametrize("window", [1, 3, 5])
def test_matches_brute_force_window_scan(spark_at_scale, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", " a\r", "", "d e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 30))) for _ in range(60)]
    result = collect_by_doc_id(
        remove_repeated_lines(
            make_documents_df(spark_at_scale, texts),
            window,
            UNREACHABLE_THRESHOLD,
            UNREACHABLE_THRESHOLD,
        )
    )
    assert get_column_values(result, "text") == reference_remove_repeated_lines(
        texts, window
    )


@pytest.mark.parametrize("window", [3, 5])
def test_short_repeats_match_brute_force_scan(spark_at_scale, window):
    rng = random.Random(window)
    lines = [" \t".join([f"w{i}"] * rng.choice([0, 1, 1, 2, 3, 5])) for i in range(400)]
    passages = [
        lines[start : start + rng.randrange(1, 6)]
        for start in rng.choices(range(400), k=240)
    ]
    texts = ["\n".join(sum(passages[doc_id::60], [])) for doc_id in range(60)]
    expected = reference_remove_repeated_lines(texts, window, 5, 3)
    assert (
        reference_remove_repeated_lines(texts, window, min_words=5)
        != expected
        != reference_remove_repeated_lines(texts, window, min_documents=3)
    )
    result = collect_by_doc_id(
        remove_repeated_lines(make_documents_df(spark_at_scale, texts), window)
    )
    assert get_column_values(result, "text") == expected


def test_keeps_only_first_occurrence_of_long_line_or_line_pair(spark):
    line = make_sentence(random.Random(1), 50)
    pair = "one two three\nfour five"
    texts = [f"{line}\nx\n{line}", f"a\n{line}\nb", line, pair, f"c\n{pair}"]
    result = collect_by_doc_id(remove_repeated_lines(make_documents_df(spark, texts)))
    assert get_column_values(result, "text") == [f"{line}\nx", "a\nb", "", pair, "c"]


def test_deduplicates_frequent_footer_but_keeps_infrequent_short_repeat(spark):
    texts = [
        "Yes.\na\nContact us",
        "Yes.\nb\nYes.\nContact us",
        "c\nContact us",
        "Contact us",
    ]
    result = collect_by_doc_id(deduplicate_lines(make_documents_df(spark, texts)))
    assert get_column_values(result, "text") == [texts[0], "Yes.\nb\nYes.", "c"]


def test_match_extends_to_both_ends_of_repeated_run(spark):
    run = [f"line {i}" for i in range(40)]
    texts = ["\n".join(["top", *run]), "\n".join(["x", "y", *run, "z", *run[:2]])]
    result = collect_by_doc_id(
        remove_repeated_lines(make_documents_df(spark, texts), min_run_lines=7)
    )
    assert get_column_values(result, "removed") == [
        [],
        [{"first_line": 2, "n_lines": 40}],
    ]
    assert get_column_values(result, "text") == [texts[0], "x\ny\nz\nline 0\nline 1"]


def test_drops_emptied_documents_and_recomputes_n_chars(spark):
    docs = make_documents_df(spark, ["a\nb\nc", "a\nb\nc\n", "é\na\nb\nc", ""])
    result = collect_by_doc_id(deduplicate_lines(docs))
    actual = {doc_id: (row["text"], row["n_chars"]) for doc_id, row in result.items()}
    assert actual == {0: ("a\nb\nc", 5), 2: ("é", 1), 3: ("", 0)}
