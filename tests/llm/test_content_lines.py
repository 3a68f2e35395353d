"""Test the CRF against brute force, the counts against plain Python, and labelling of unseen lines."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from loamline.llm.content_lines import CONTENT, _Lines, fit_line_model, label_lines
from loamline.llm.crf import Crf
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    junk,
    labels,
    prose,
    sliding_windows,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SEQUENCE_OFFSETS = np.array([0, 1, 1, 6, 9, 15])


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        i
        for i, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def compute_path_scores(crf, features):
    emission_scores = features @ crf.weights
    return {
        path: emission_scores[range(len(path)), path].sum()
        + sum(crf.transitions[transition] for transition in pairwise(path))
        for path in product(range(emission_scores.shape[1]), repeat=len(features))
    }


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    crf = Crf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    features = rng.random((15, 4))
    path_scores = [
        compute_path_scores(crf, features[start:end])
        for start, end in pairwise(np.unique(SEQUENCE_OFFSETS))
    ]
    expected = [
        label for scores in path_scores for label in max(scores, key=scores.get)
    ]
    assert crf.decode(features, SEQUENCE_OFFSETS).tolist() == expected


def test_training_maximises_regularised_likelihood():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(15, 3))
    true_labels = rng.integers(2, size=15)

    def compute_loss(crf):
        total = ((crf.weights**2).sum() + (crf.transitions**2).sum()) / 2
        for start, end in pairwise(np.unique(SEQUENCE_OFFSETS)):
            scores = compute_path_scores(crf, features[start:end])
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(true_labels[start:end])]
            )
        return total

    crf = Crf.fit(features, SEQUENCE_OFFSETS, true_labels, n_labels=2)
    for _ in range(30):
        perturbations = rng.normal(0, 0.03, (3, 2)), rng.normal(0, 0.03, (2, 2))
        assert compute_loss(
            Crf(crf.weights + perturbations[0], crf.transitions + perturbations[1])
        ) > compute_loss(crf)


def test_counts_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é😀", "<#>", " ", " ", " ", "\n", "\r\n", "\t", " "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    docs = make_documents_df(spark, texts)
    result = collect_by_doc_id(
        label_lines(docs, fit_line_model(docs, labels(spark, [])))
    )
    assert [tuple(map(row.get, COUNT_COLUMNS)) for row in result.values()] == [
        *map(plain_counts, texts)
    ]
    assert get_column_values(result, "kept") == [
        not failed for failed in get_column_values(result, "base_failed")
    ]


def test_labels_unseen_boilerplate_and_filters_by_content_share(spark):
    rng = random.Random(4)
    texts = [
        f"Home | News | Login\n{prose(rng)}\nAll rights reserved" for _ in range(60)
    ]
    texts += [prose(rng) for _ in range(30)] + [junk(rng) for _ in range(30)]
    labels_df = labels(spark, [(doc_id, doc_id < 90) for doc_id in range(120)])
    model = fit_line_model(make_documents_df(spark, texts), labels_df)
    unseen_texts = [f"Shop | Cart\n\n{prose(rng)}\nTerms of use"]
    unseen_texts += [f"{prose(rng, 1)}\n{junk(rng)}", prose(rng)]
    result = collect_by_doc_id(
        label_lines(make_documents_df(spark, unseen_texts), model)
    )
    assert get_column_values(result, "boilerplate_lines") == [[0, 6], [1, 2, 3, 4], []]
    assert result[0]["content_share"] == pytest.approx(112 / 118)
    assert get_column_values(result, "kept") == [True, False, True]

    half_content_text = f"{prose(rng)}\n{' '.join(junk(rng).split()[:112])}"
    mixed_texts = [
        "\n".join(rng.sample("\n".join(unseen_texts).split("\n"), 6)) for _ in range(30)
    ]
    result = collect_by_doc_id(
        label_lines(make_documents_df(spark, [half_content_text, *mixed_texts]), model)
    )
    assert (result[0]["content_share"], result[0]["kept"]) == (0.5, True)
    for text, row in zip([half_content_text, *mixed_texts], result.values()):
        scores = compute_path_scores(model, _Lines.of(pa.array([text])).features())
        word_counts = [
            len(words_of(line)) for line in text.split("\n") if words_of(line)
        ]
        best_path = max(scores, key=scores.get)
        expected_share = sum(
            n_words
            for n_words, label in zip(word_counts, best_path)
            if label == CONTENT
        ) / sum(word_counts)
        assert row["content_share"] == pytest.approx(expected_share)
        assert row["kept"] == (expected_share >= 0.5 and not plain_counts(text)[-1])
