"""Test that chunked token counts match the counts from encoding each full text."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loamline.llm.encoders import JsonEncoder
from loamline.llm.token_counts import count_tokens
from tests.llm.texts import (
    collect_by_doc_id,
    get_column_values,
    make_documents_df,
    prose,
)

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", " ", " ", "\u0085", "\x1c", "'s", "'ll", "'", "a"),
    *("Word", " é", "12", "3.5", "...", "😀", "語", "<|endoftext|>", "<|endof", " the"),
]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_reference_token_counter(filename):
    if filename.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(filename)
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", [BYTE_BPE_TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(1)
    texts = [prose(rng, n_lines) for n_lines in (1, 5, 60)]
    texts += ["".join(rng.choices(FRAGMENTS, k=1500)) for _ in range(30)]
    texts += [prose(rng, 20)[:length] for length in (599, 600, 601, 944, 945)]
    counts = collect_by_doc_id(
        count_tokens(
            make_documents_df(spark, texts), tokenizer_path(name), chunk_chars=600
        )
    )
    assert get_column_values(counts, "n_tokens") == list(
        map(make_reference_token_counter(name), texts)
    )
    assert get_column_values(counts, "n_bytes") == [
        len(text.encode()) for text in texts
    ]
    assert counts[2]["n_chunks"] > 10


def test_chunk_overlap_grows_to_cover_unsplittable_runs(spark):
    rng = random.Random(2)
    base_text = prose(rng, 100)
    texts = [
        base_text,
        base_text[:5000] + "ab" * 200 + base_text[5400:],
        " " * 3000 + "x",
    ]
    counts = collect_by_doc_id(
        count_tokens(
            make_documents_df(spark, texts),
            tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
            chunk_chars=600,
        )
    )
    assert get_column_values(counts, "n_tokens") == list(
        map(make_reference_token_counter(BYTE_BPE_TOKENIZER_FILE), texts)
    )
    assert counts[0]["n_chunks"] > counts[1]["n_chunks"] > counts[2]["n_chunks"] == 1


def test_cached_word_counts_sum_to_full_text_count():
    with open(tokenizer_path(BYTE_BPE_TOKENIZER_FILE), "rb") as file:
        encoder = JsonEncoder(file.read())
        reference_counter = make_reference_token_counter(BYTE_BPE_TOKENIZER_FILE)
    fragment_lists = st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(fragment_lists.map("".join), min_size=1, max_size=4))
    def assert_counts_match(texts):
        assert encoder.count(pa.array(texts)) == list(map(reference_counter, texts))

    assert_counts_match()
