"""Vectorized word splitting, hashing and style features for batches of texts."""

from __future__ import annotations

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loamline.llm import arrays

# All punctuation and symbol characters in the Unicode Basic Multilingual Plane.
PUNCTUATION = "".join(
    c for c in map(chr, range(2**16)) if unicodedata.category(c)[0] in "PS"
)

# The rolling hash base, which is odd so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    ``ids`` indexes into ``vocabulary``, and text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``.
    Properties that depend only on spelling are computed per vocabulary entry, not per occurrence.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        bounds = arrays.sizes_to_offsets(
            arrays.as_numpy(pc.list_value_length(word_lists))
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, arrays.as_numpy(encoded.indices), bounds
        )._without_empty()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def terms(self) -> Words:
        """Apply ``normalize_words`` and drop words that consist only of punctuation."""
        encoded = normalize_words(self.vocabulary).dictionary_encode()
        ids = arrays.as_numpy(encoded.indices)[self.ids]
        return Words(encoded.dictionary, ids, self.bounds)._without_empty()

    def sums(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the words of each text."""
        return arrays.segment_sums(np.asarray(vocab_values)[self.ids], self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within a text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def rolling_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return the Rabin-Karp hash of the ``widths`` words beginning at each start index.

        The hash is a polynomial in the word hashes modulo 2**64. It is computed from prefix sums,
        so the cost is independent of the window width.
        """
        n_words = len(self.ids)
        hashes = arrays.hash_strings(self.vocabulary, seed)[self.ids]
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(hashes * _powers(_HASH_BASE, n_words), out=prefix_sums[1:])
        window_sums = prefix_sums[starts + widths] - prefix_sums[starts]
        return window_sums * _powers(_INVERSE_HASH_BASE, n_words)[starts]

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and their per-text offsets.

        With ``keep_short``, a non-empty text of fewer than ``width`` words becomes one shingle.
        """
        n_shingles = np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        starts = arrays.concat_ranges(self.bounds[:-1], n_shingles)
        widths = np.repeat(np.minimum(self.counts, width), n_shingles)
        return arrays.mix64(
            self.rolling_hashes(starts, widths)
        ), arrays.sizes_to_offsets(n_shingles)

    def style(self) -> np.ndarray:
        """Return per-text style features that separate prose from lists, all-caps and noise."""
        raw = self.vocabulary
        trimmed = pc.utf8_trim(self.vocabulary, PUNCTUATION)
        trimmed_length = arrays.as_numpy(pc.utf8_length(trimmed))
        n_punctuation = arrays.as_numpy(pc.utf8_length(raw)) - trimmed_length
        vocab_features = (
            pc.utf8_is_lower(trimmed),
            pc.utf8_is_title(trimmed),
            arrays.as_numpy(pc.utf8_is_upper(trimmed)) & (trimmed_length > 1),
            count_characters(trimmed, string.digits) > 0,
            trimmed_length == 0,
            (trimmed_length > 0) & (trimmed_length <= 3),
            trimmed_length > 15,
            (trimmed_length > 0) & (n_punctuation == 1),
            n_punctuation > 1,
        )
        repeats_previous = np.zeros(len(self.ids) + 1, bool)
        repeats_previous[1:-1] = self.ids[1:] == self.ids[:-1]
        repeats_previous[self.bounds] = False
        totals = [
            *map(self.sums, vocab_features),
            arrays.segment_sums(repeats_previous[:-1], self.bounds),
        ]
        return np.column_stack(totals) / np.maximum(self.counts, 1)[:, None]

    def _without_empty(self) -> Words:
        is_empty = arrays.as_numpy(pc.binary_length(self.vocabulary)) == 0
        empty_indices = np.flatnonzero(is_empty[self.ids])
        bounds = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return Words(
            self.vocabulary, np.delete(self.ids, empty_indices).astype(np.intp), bounds
        )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, PUNCTUATION))


def count_characters(strings: pa.Array, ascii_characters: str) -> np.ndarray:
    """Count the characters in each string that appear in ``ascii_characters``."""
    byte_mask = np.zeros(256, bool)
    byte_mask[list(ascii_characters.encode("ascii"))] = True
    content, bounds = arrays.to_ragged(strings)
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(content)), bounds))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
