"""Substring deduplication: remove passages that occur more than once in a corpus."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamline.llm import arrays
from loamline.llm.corpus import select_texts
from loamline.llm.tallies import Block, BlockedCorpus, KeyCounts
from loamline.llm.words import Words

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint,"
    " removed array<struct<first_word: bigint, n_words: bigint>>"
)


def remove_repeated_substrings(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    Rabin-Karp hashes of all windows are counted across the corpus, and each document's repeated
    windows are merged into maximal intervals. All copies are removed, including those within one
    document, and repeats are detected on the original input. A window is identified by a 64-bit
    hash plus the counter it is routed to, so its collision probability is about 1e-13 regardless of
    corpus size.

    Returns one row per document with ``doc_id``, the remaining ``text`` with its whitespace
    preserved, the input's ``n_words`` and the ``removed`` intervals, using zero-based word indices.
    A text shorter than a window is unchanged, a null text becomes empty, and a very long text gets
    its own block. See the package docstring for null and duplicate IDs, extra columns and empty
    tables.
    """
    if window_words < 1:
        raise ValueError("a window holds at least one word")
    blocks = BlockedCorpus.of(select_texts(docs)).with_totals(
        "windows", partial(_count_block_windows, window_words)
    )
    return blocks.map(partial(_remove_repeats, window_words), _RESULT_SCHEMA)


def _count_block_windows(width: int, block: Block) -> KeyCounts:
    return _count_window_hashes(Words.of(block.docs["text"]), width)


def _count_window_hashes(words: Words, width: int) -> KeyCounts:
    starts = words.window_starts(width)
    routing_hashes = arrays.mix64(words.rolling_hashes(starts, width, seed=1))
    return KeyCounts.of(
        words.rolling_hashes(starts, width),
        [np.ones(len(starts), bool)],
        routing_hashes,
    )


def _remove_repeats(width: int, block: Block) -> pa.RecordBatch:
    words = Words.of(block.docs["text"])
    (window_counts,) = block.totals("windows", _count_window_hashes(words, width))
    repeated_starts = words.window_starts(width)[window_counts > 1]
    first_words, lengths, offsets = _merge_windows(repeated_starts, width, words.bounds)
    texts = arrays.as_numpy(block.docs["text"].cast(pa.large_binary()))
    cleaned_texts = [
        (
            _remove_intervals(text, first_words[start:end], lengths[start:end])
            if end > start
            else text
        )
        for text, (start, end) in zip(texts, pairwise(offsets))
    ]
    intervals = pa.StructArray.from_arrays(
        [first_words, lengths], ["first_word", "n_words"]
    )
    return pa.record_batch(
        {
            "doc_id": block.docs["doc_id"],
            "text": pa.array(cleaned_texts, pa.string()),
            "n_words": words.counts,
            "removed": arrays.as_list_array(intervals, offsets),
        }
    )


def _merge_windows(
    starts: np.ndarray, width: int, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each maximal interval's first word and length, plus per-document interval offsets."""
    doc_indices = np.searchsorted(word_offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
    first_starts = starts[is_boundary[:-1]]
    last_starts = starts[is_boundary[1:]]
    doc_indices = doc_indices[is_boundary[:-1]]
    offsets = np.searchsorted(doc_indices, np.arange(len(word_offsets)))
    return (
        first_starts - word_offsets[doc_indices],
        last_starts + width - first_starts,
        offsets,
    )


def _remove_intervals(
    text: bytes, first_words: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Remove the words in the given intervals, along with their trailing whitespace."""
    padded_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (padded_bytes == 0x20) | (
        (padded_bytes >= 0x09) & (padded_bytes <= 0x0D)
    )
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    retained_ranges = zip(
        [0, *word_starts[first_words + lengths]], [*word_starts[first_words], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges)
