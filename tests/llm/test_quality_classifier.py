"""Test the quality classifier's held-out accuracy and its agreement with a plain Python reference."""

import math
import random
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from loamline.llm import quality_classifier
from loamline.llm.quality_classifier import CoTrainingConfig, score_quality
from loamline.llm.quality_views import (
    FEATURE_HASH_BITS,
    FeatureView,
    ViewModel,
    fit_logistic,
)
from loamline.llm.words import PUNCTUATION
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    junk,
    labels,
    prose,
    make_df,
    words_of,
)


def reference_feature_views(text, lang, source):
    """Return the (hashed, numeric) features of a document's content view and metadata view."""

    def hash_feature(name, seed=0):
        return (
            xxhash.xxh3_64_intdigest((name or "").encode(), seed)
            >> 64 - FEATURE_HASH_BITS
        )

    def extract_word_features(word):
        stripped = word.strip(PUNCTUATION)
        n_chars = len(stripped)
        n_punctuation = len(word) - len(stripped)
        case_flags = (
            stripped.islower(),
            stripped.istitle(),
            stripped.isupper() and n_chars > 1,
        )
        length_flags = n_chars == 0, 0 < n_chars <= 3, n_chars > 15
        has_digit = any(char in string.digits for char in stripped)
        return (
            *case_flags,
            has_digit,
            *length_flags,
            n_chars > 0 and n_punctuation == 1,
            n_punctuation > 1,
        )

    words = words_of(text)
    n_bytes = len(text.encode()) + 1
    term_hashes = sorted(
        {
            hash_feature(term)
            for word in words
            if (term := word.strip(PUNCTUATION).lower())
        }
    )
    totals = [
        *map(sum, zip(*map(extract_word_features, words))),
        sum(a == b for a, b in pairwise(words)),
    ]
    content_features = [
        *(total / len(words) for total in totals),
        math.log(len(term_hashes) + 2, len(words) + 2),
    ]
    char_classes = (
        string.whitespace,
        string.punctuation,
        string.ascii_uppercase,
        string.digits,
    )
    metadata_features = [
        math.log1p(len(text)),
        math.log(n_bytes / len(text.split("\n"))),
        min(len(zstandard.compress(text.encode(), 1)) / n_bytes, 1),
        *(
            sum(char in char_class for char in text) / n_bytes
            for char_class in char_classes
        ),
    ]
    return (term_hashes, content_features), (
        [hash_feature(lang), hash_feature(source, 1)],
        metadata_features,
    )


def reference_co_training(rows, labels_by_id, config):
    """Return each document's content, metadata and combined scores.

    Only the regression models are shared with the implementation under test.
    """
    views = {
        doc_id: reference_feature_views(text, lang, src)
        for doc_id, text, lang, src, _ in rows
        if words_of(text)
    }
    labelled_ids = sorted(labels_by_id.keys() & views.keys())
    ids_by_label = (
        [doc_id for doc_id in labelled_ids if labels_by_id[doc_id] == label]
        for label in (False, True)
    )
    held_out_ids = sorted(doc_id for ids in ids_by_label for doc_id in ids[1::4])
    train_labels = {
        doc_id: labels_by_id[doc_id]
        for doc_id in labelled_ids
        if doc_id not in held_out_ids
    }
    held_out_labels = np.array([labels_by_id[doc_id] for doc_id in held_out_ids])

    def build_view(view_index, ids):
        hashed_features, numeric_features = zip(
            *(views[doc_id][view_index] for doc_id in ids)
        )
        packed = pa.chunked_array(
            [[np.array(hashes, np.uint32).tobytes() for hashes in hashed_features]]
        )
        return FeatureView(
            packed, np.array(numeric_features, np.float32).astype(np.float64)
        )

    def fit_and_score(view_index, pseudo_labels):
        examples = train_labels | pseudo_labels
        model = ViewModel.fit(
            build_view(view_index, examples), np.array([*examples.values()])
        )
        model = model.calibrated(build_view(view_index, held_out_ids), held_out_labels)
        return dict(zip(views, model.log_odds(build_view(view_index, views))))

    def combine_views(logits):
        design_matrix = np.array(
            [[logits[0][doc_id], logits[1][doc_id], 1] for doc_id in held_out_ids]
        )
        weights = fit_logistic(
            design_matrix, held_out_labels, np.array([0.5, 0.5, 0]), 5.0
        )
        combined = {
            doc_id: weights @ [logits[0][doc_id], logits[1][doc_id], 1]
            for doc_id in views
        }
        negated_margins = (
            -combined[doc_id] if labels_by_id[doc_id] else combined[doc_id]
            for doc_id in held_out_ids
        )
        return combined, sum(math.log1p(math.exp(x)) for x in negated_margins)

    def select_pseudo_labels(teacher_logits, student_logits):
        min_logit = math.log(config.confidence / (1 - config.confidence))
        return {
            doc_id: logit > 0
            for doc_id, logit in teacher_logits.items()
            if doc_id not in labels_by_id
            and abs(logit) >= min_logit
            and logit * (logit + student_logits[doc_id]) > 0
        }

    logits = [fit_and_score(view_index, {}) for view_index in (0, 1)]
    for _ in range(config.rounds):
        new_logits = [
            fit_and_score(
                view_index,
                select_pseudo_labels(logits[1 - view_index], logits[view_index]),
            )
            for view_index in (0, 1)
        ]
        logits = (
            new_logits
            if combine_views(new_logits)[1] < combine_views(logits)[1] + math.log(2)
            else logits
        )
    logits.append(combine_views(logits)[0])
    return np.array(
        [
            [
                1 / (1 + math.exp(-logits_by_id[doc_id])) if doc_id in views else 0
                for doc_id, *_ in rows
            ]
            for logits_by_id in logits
        ]
    )


def test_matches_reference_co_training(spark):
    rng, rows, labels_by_id = random.Random(5), [], {}
    for doc_id in range(240):
        is_good = rng.random() < 0.6
        source = rng.choice(
            ["library", "press", None] if is_good else ["farm", "farm", "press"]
        )
        text = prose(rng, rng.randint(1, 6)) if is_good else junk(rng)
        rows.append(
            (
                doc_id,
                text if doc_id % 50 else rng.choice([None, " "]),
                "en",
                source,
                None,
            )
        )
        labels_by_id |= {} if doc_id % 3 else {doc_id: is_good}
    result = collect_by_doc_id(
        score_quality(
            make_df(spark, rows, DOCUMENT_SCHEMA), labels(spark, labels_by_id.items())
        )
    )
    actual = [
        get_column_values(result, name)
        for name in ("content_score", "metadata_score", "score")
    ]
    expected = reference_co_training(rows, labels_by_id, CoTrainingConfig())
    assert np.array(actual) == pytest.approx(expected, abs=1e-4)
    assert get_column_values(result, "kept") == (expected[2] >= 0.5).tolist()
    assert reference_co_training(
        rows, labels_by_id, CoTrainingConfig(rounds=0)
    ) != pytest.approx(expected, abs=1e-3)


def test_rejects_junk_and_toxic_text_and_keeps_clean_prose(spark):
    rng = random.Random(1)
    # "Grobnik" is a made-up insult that stands in for toxic content.
    text_factories = [
        prose,
        prose,
        prose,
        junk,
        lambda rng: prose(rng).replace(" ", " grobnik ", 1),
    ]
    texts = [text_factories[doc_id % 5](rng) for doc_id in range(1000)]
    is_good = [doc_id % 5 < 3 for doc_id in range(1000)]
    labels_df = labels(
        spark, [*enumerate(is_good[:400]), (None, True), (999, None), (3, True)]
    )
    result = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), labels_df)
    )
    assert get_column_values(result, "kept")[400:] == is_good[400:]
    assert sum(get_column_values(result, "score")[400:]) / 600 == pytest.approx(
        0.6, abs=0.02
    )


@pytest.mark.parametrize(
    ("n_words", "n_uses"), [(20, 3), (600, 8)], ids=["rare", "many"]
)
def test_learns_every_discriminative_word(n_words, n_uses):
    negative_rows = [[0, word] for word in range(1, n_words + 1)] * n_uses
    hashed_features = [
        np.array(row, np.uint32).tobytes()
        for row in [*negative_rows, *[[0]] * len(negative_rows)]
    ]
    view = FeatureView(
        pa.chunked_array([hashed_features]), np.zeros((len(hashed_features), 1))
    )
    is_good = np.arange(len(hashed_features)) >= len(negative_rows)
    log_odds = ViewModel.fit(view, is_good).log_odds(view)
    assert log_odds[~is_good].max() < 0 < log_odds[is_good].min()


def test_content_view_learns_unlabelled_word_from_metadata_pseudo_labels(spark):
    rng = random.Random(2)
    word_source_pairs = [("", "library"), ("casino", "farm")] * 40
    word_source_pairs += [("", "library"), ("jackpot", "farm")] * 200 + [
        ("jackpot", "unheard of")
    ]
    rows = [
        (
            doc_id,
            prose(rng).replace(" ", f" {word or 'garden'} ", 1),
            "en",
            source,
            None,
        )
        for doc_id, (word, source) in enumerate(word_source_pairs)
    ]
    docs = make_df(spark, rows, DOCUMENT_SCHEMA)
    labels_df = labels(spark, [(doc_id, doc_id % 2 == 0) for doc_id in range(80)])

    def score_last_document(rounds):
        return get_column_values(
            collect_by_doc_id(score_quality(docs, labels_df, CoTrainingConfig(rounds))),
            "content_score",
        )[-1]

    assert score_last_document(rounds=0) > 0.25 and score_last_document(rounds=2) < 0.05


def test_training_set_sizes_respect_configured_limits(spark, monkeypatch):
    train_sizes = []

    class SpyViewModel:
        @staticmethod
        def fit(view, is_good):
            train_sizes.append(len(is_good))
            return ViewModel.fit(view, is_good)

    monkeypatch.setattr(quality_classifier, "ViewModel", SpyViewModel)
    rng = random.Random(3)
    docs = make_documents_df(
        spark, [prose(rng) if doc_id % 2 else junk(rng) for doc_id in range(300)]
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2 == 1) for doc_id in range(150)])
    score_quality(
        docs,
        labels_df,
        CoTrainingConfig(rounds=1, pseudo_labels_per_round=20, max_labelled=40),
    )
    assert (
        len(train_sizes) == 4
        and max(train_sizes[:2]) <= 40
        and sum(train_sizes[2:]) == sum(train_sizes[:2]) + 20
    )


def test_discards_round_that_increases_held_out_loss(spark, monkeypatch):
    select_pseudo_labels = quality_classifier._confident_opinions
    monkeypatch.setattr(
        quality_classifier,
        "_confident_opinions",
        lambda *args: select_pseudo_labels(*args).selectExpr(
            "* EXCEPT (good)", "NOT good AS good"
        ),
    )
    rng = random.Random(4)
    docs = make_documents_df(
        spark, [prose(rng) if doc_id % 2 else junk(rng) for doc_id in range(120)]
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2 == 1) for doc_id in range(60)])
    baseline_scores = get_column_values(
        collect_by_doc_id(score_quality(docs, labels_df, CoTrainingConfig(rounds=0))),
        "score",
    )
    threshold = sorted(baseline_scores)[10]
    result = collect_by_doc_id(
        score_quality(docs, labels_df, CoTrainingConfig(rounds=1, min_score=threshold))
    )
    assert get_column_values(result, "score") == baseline_scores
    assert get_column_values(result, "kept") == [
        score >= threshold for score in baseline_scores
    ]


def test_keeps_all_non_empty_texts_when_labels_have_one_class(spark):
    result = collect_by_doc_id(
        score_quality(
            make_documents_df(spark, ["a b", None]), labels(spark, [(0, True)])
        )
    )
    assert [(row["score"], row["kept"]) for row in result.values()] == [
        (None, True),
        (0, False),
    ]
