"""Test the jobs and the pipeline on the sample corpus against plain Python references."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from loamline.llm import jobs
from loamline.llm.corpus import read_table, store
from loamline.llm.quality_classifier import score_quality
from tests.checking import read_output_rows
from tests.conftest import sample_tables
from tests.llm.test_content_lines import COUNT_COLUMNS, plain_counts
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_repeated_lines import reference_remove_repeated_lines
from tests.llm.test_repeated_substrings import reference_remove_repeated_substrings
from tests.llm.test_sanitisation import plain_identifiers
from tests.llm.test_token_counts import make_reference_token_counter
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    prose,
    words_of,
)


@pytest.fixture(scope="module")
def texts(small_dir):
    """Return the sample texts ordered by ``doc_id``, which is sequential from 0."""
    return [
        text
        for _, text in sorted(
            read_output_rows(small_dir, "documents", "doc_id", "text")
        )
    ]


@pytest.fixture(scope="module")
def known(small_dir):
    return read_output_rows(small_dir, "labels", "doc_id", "quality", "toxic")


def digest(text):
    return sha256(text.encode()).hexdigest()


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def test_token_counts(spark, small_dir, texts):
    result = collect_by_doc_id(jobs.token_counts(spark, small_dir))
    expected = list(map(make_reference_token_counter(jobs.TOKENIZER), texts))
    assert get_column_values(result, "n_tokens") == expected
    assert get_column_values(result, "over_limit") == [
        count > 512 for count in expected
    ]


def test_repeated_lines(spark, small_dir, texts):
    expected = reference_remove_repeated_lines(texts, 3, min_words=5, min_documents=3)
    assert (
        get_column_values(
            collect_by_doc_id(jobs.repeated_lines(spark, small_dir)), "text"
        )
        == expected
    )


def test_near_duplicates(spark, small_dir, texts):
    result = collect_by_doc_id(jobs.near_duplicates(spark, small_dir))
    shingle_counts, component_ids = brute_force_groups(texts, 3, 85)
    assert (
        get_column_values(result, "n_shingles"),
        get_column_values(result, "component_id"),
    ) == (shingle_counts, component_ids)
    assert get_column_values(result, "kept") == [
        doc_id == component_id for doc_id, component_id in enumerate(component_ids)
    ]


def test_benchmark_leaks(spark, small_dir, texts):
    questions = [text for (text,) in read_output_rows(small_dir, "benchmark", "text")]
    verbatim_ids = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(question in text for question in questions)
    }
    flagged_ids = collect_by_doc_id(
        jobs.benchmark_leaks(spark, small_dir).filter("contaminated")
    ).keys()
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(verbatim_ids)
    )


def test_repeated_substrings(spark, small_dir, texts):
    result = collect_by_doc_id(jobs.repeated_substrings(spark, small_dir))
    for row, text, remaining_words in zip(
        result.values(),
        texts,
        reference_remove_repeated_substrings(texts, 35),
        strict=True,
    ):
        n_words = len(words_of(text))
        assert tuple(row.values())[1:] == (
            n_words,
            n_words - len(remaining_words),
            digest(" ".join(remaining_words)),
        )


def test_content_shares(spark, small_dir, texts, known):
    result = collect_by_doc_id(jobs.content_shares(spark, small_dir))
    assert [tuple(map(row.get, COUNT_COLUMNS)) for row in result.values()] == [
        *map(plain_counts, texts)
    ]
    labelled_rows = [
        (result[doc_id], quality)
        for doc_id, quality, _ in known
        if not result[doc_id]["base_failed"]
    ]
    assert (
        fraction_true(row["kept"] == quality for row, quality in labelled_rows) > 0.97
    )


def test_personal_data_spans(spark, small_dir, texts):
    result = collect_by_doc_id(jobs.personal_data_spans(spark, small_dir))
    for row, spans in zip(result.values(), map(plain_identifiers, texts), strict=True):
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == digest(",".join(formatted_spans))
        assert set(formatted_spans) <= set(row["spans"].split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)


def test_quality_on_held_out_labels(spark, small_dir, known):
    train_labels = jobs.read_fitness_labels(spark, small_dir).filter("doc_id % 3 > 0")
    result = collect_by_doc_id(
        score_quality(read_table(spark, small_dir, "documents"), train_labels)
    )
    held_out = [
        (result[doc_id]["kept"], quality, toxic)
        for doc_id, quality, toxic in known
        if doc_id % 3 == 0
    ]
    assert (
        fraction_true(
            kept for kept, quality, toxic in held_out if quality and not toxic
        )
        > 0.97
    )
    assert fraction_true(kept for kept, quality, _ in held_out if not quality) < 0.1
    languages = dict(read_output_rows(small_dir, "documents", "doc_id", "lang"))
    toxic_ids = [
        doc_id
        for doc_id, quality, toxic in known
        if doc_id % 3 == 0 and quality and toxic
    ]
    assert (
        fraction_true(
            result[doc_id]["kept"] for doc_id in toxic_ids if languages[doc_id] == "en"
        )
        < 0.1
    )


def test_toxic_recall_by_language_on_held_out_labels(spark):
    # The smaller samples have too few non-English toxic labels to train on.
    input_dir = sample_tables("sf0.1")
    train_labels = jobs.read_fitness_labels(spark, input_dir).filter("doc_id % 3 > 0")
    result = collect_by_doc_id(
        score_quality(read_table(spark, input_dir, "documents"), train_labels)
    )
    languages = dict(read_output_rows(input_dir, "documents", "doc_id", "lang"))
    rejected_by_language = defaultdict(list)
    for doc_id, quality, toxic in read_output_rows(
        input_dir, "labels", "doc_id", "quality", "toxic"
    ):
        if doc_id % 3 == 0 and quality and toxic:
            rejected_by_language[languages[doc_id]].append(not result[doc_id]["kept"])
    for language, min_recall in {"en": 0.95, "fr": 0.75, "de": 0.5}.items():
        assert fraction_true(rejected_by_language[language]) >= min_recall, language


def test_source_mixture_preserves_total_token_count(spark, small_dir, texts):
    plan = jobs.source_mixture(spark, small_dir).collect()
    assert sum(row.n_taken for row in plan) == sum(
        len(words_of(text)) for text in texts
    )


def test_near_duplicate_is_removed_after_line_dedup_strips_its_shared_lines(
    spark, tmp_path
):
    rng = random.Random(1)
    originals = [prose(rng, n_lines=12) for _ in range(4)]
    copies = [
        text.replace(" ", f" edit{i} ", 1) for i, text in enumerate(originals * 2)
    ]
    make_documents_df(spark, originals + copies).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    # Simulate upstream stages dropping the first original and changing the last document's text.
    docs = make_documents_df(spark, [*originals, *copies[:-1], prose(rng)]).filter(
        "doc_id > 0"
    )
    for stage in (corpus_pipeline.dedupe_lines, corpus_pipeline.dedupe_documents):
        docs = store(stage(spark, docs, str(tmp_path)))
    assert list(collect_by_doc_id(docs)) == [1, 2, 3, 4, 11]


def test_pipeline_removes_low_quality_duplicate_and_contaminated_documents(
    spark, small_dir, texts, known
):
    output_df = (
        corpus_pipeline.run(spark, small_dir).select("doc_id", "text").distinct()
    )
    output_texts = {
        doc_id: row["text"] for doc_id, row in collect_by_doc_id(output_df).items()
    }
    assert len(output_texts) > 400
    assert (
        fraction_true(
            doc_id in output_texts for doc_id, quality, _ in known if not quality
        )
        < 0.05
    )
    for corpus_version in (
        list(output_texts.values()),
        [texts[doc_id] for doc_id in output_texts],
    ):
        assert brute_force_groups(corpus_version, 5, 80)[1] == list(
            range(len(output_texts))
        )
    for (question,) in read_output_rows(small_dir, "benchmark", "text"):
        assert not any(question in text for text in output_texts.values())
