"""Rank documents by their similarity to a target set relative to the whole corpus.

Implements the cross-entropy difference method of Moore and Lewis (2010).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loamline.llm import arrays
from loamline.llm.corpus import select_texts
from loamline.llm.tallies import Block, BlockedCorpus, KeyCounts
from loamline.llm.words import Words

_RESULT_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint, n_unknown bigint,"
    " target_bits double, background_bits double"
)

# Appended to each block's vocabulary. Words never contain spaces, so these cannot collide with one.
_SPECIAL_TOKENS = ("end of text", "unknown word", "any token")
_END, _UNKNOWN, _ANY = -3, -2, -1


def score_cross_entropy(
    docs: DataFrame, target_ids: DataFrame, min_count: int = 2, smoothing: float = 100.0
) -> DataFrame:
    """Score each document under a target bigram model and a whole-corpus background model.

    The models share one vocabulary: the words that occur at least ``min_count`` times in the target
    set. All other words map to a single unknown token. Both models back off to unigrams with
    ``smoothing`` pseudo-counts, and the background counts are scaled to the size of the target set
    rather than sampled. Scoring is leave-one-out: a document's own counts are excluded from both
    models. Counts cover the whole corpus and stay distributed; no model is broadcast.

    Returns one row per document with ``doc_id``, ``in_target``, ``n_tokens`` (its words plus an
    end-of-text token), ``n_unknown``, the mean bits per token as ``target_loss`` and
    ``background_loss``, and their ``difference`` (lower means more similar to the target set).

    A text that is null or has no words gets zero tokens and null losses. A very long text is
    processed in its own block. Null, duplicate and unmatched ``doc_id`` values in ``target_ids``
    are ignored; if the target set is empty, all differences are 0. See the package docstring for
    the handling of null and duplicate IDs, extra columns and empty tables.
    """
    if min_count < 1 or smoothing <= 0:
        raise ValueError("min_count and smoothing must be positive")
    models = _BigramModels(min_count, smoothing)
    scored = (
        BlockedCorpus.of(select_texts(docs))
        .with_marks("targets", target_ids)
        .with_totals("words", models.count_words)
        .with_totals("pairs", models.count_pairs)
        .map(models.score, _RESULT_SCHEMA)
    )
    return scored.selectExpr(
        "doc_id",
        "in_target",
        "n_tokens",
        "n_unknown",
        "try_divide(target_bits, n_tokens) AS target_loss",
        "try_divide(background_bits, n_tokens) AS background_loss",
        "try_divide(target_bits - background_bits, n_tokens) AS difference",
    )


@dataclass(frozen=True)
class _Tokens:
    """A tokenized block. Each text's end-of-text token is also the context of its first word."""

    keys: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray
    in_target: np.ndarray

    @classmethod
    def of(cls, block: Block) -> _Tokens:
        words = Words.of(block.docs["text"])
        keys = np.concatenate(
            [*map(arrays.hash_strings, (words.vocabulary, pa.array(_SPECIAL_TOKENS)))]
        )
        has_words = words.counts > 0
        ids = np.insert(words.ids, words.bounds[1:][has_words], len(keys) + _END)
        sizes = words.counts + has_words
        in_target = np.repeat(block.marks("targets"), sizes)
        return cls(keys, ids, arrays.sizes_to_offsets(sizes), in_target)

    def previous(self) -> np.ndarray:
        """Return the index of each token's context token."""
        indices = np.arange(len(self.ids)) - 1
        has_tokens = np.diff(self.bounds) > 0
        indices[self.bounds[:-1][has_tokens]] = self.bounds[1:][has_tokens] - 1
        return indices

    def frequencies(self) -> np.ndarray:
        """Count each vocabulary entry in the block's target documents and in the whole block."""
        ids_by_model = (self.ids[self.in_target], self.ids)
        counts = np.stack(
            [np.bincount(ids, minlength=len(self.keys)) for ids in ids_by_model]
        )
        counts[:, _ANY] = counts.sum(axis=1)
        return counts

    def word_tally(self) -> KeyCounts:
        return KeyCounts.of(self.keys, self.frequencies())

    def pair_tally(self) -> KeyCounts:
        """Count bigrams, with one item per token and a final item for the unknown token."""
        bigrams = (
            arrays.mix64(self.keys)[self.ids[self.previous()]] + self.keys[self.ids]
        )
        target_unknown, total_unknown = self.frequencies()[:, _UNKNOWN]
        weights = np.append(self.in_target, target_unknown), np.append(
            np.ones_like(self.ids), total_unknown
        )
        return KeyCounts.of(np.append(bigrams, self.keys[_UNKNOWN]), weights)


@dataclass(frozen=True)
class _BigramModels:
    """The three passes over a block: count unigrams, count bigrams and score.

    Count arrays have one row for the target set and one for the whole corpus.
    """

    min_count: int
    smoothing: float

    def count_words(self, block: Block) -> KeyCounts:
        return _Tokens.of(block).word_tally()

    def count_pairs(self, block: Block) -> KeyCounts:
        return self._in_shared_vocabulary(block)[0].pair_tally()

    def score(self, block: Block) -> pa.RecordBatch:
        tokens, unigram_counts = self._in_shared_vocabulary(block)
        bigrams = tokens.pair_tally()
        bigram_counts = block.totals("pairs", bigrams)
        unigram_counts[:, _UNKNOWN] = bigram_counts[:, -1]

        doc_indices = arrays.segment_ids(tokens.bounds)
        sizes = np.diff(tokens.bounds)
        doc_unigram_counts = arrays.occurrence_counts(doc_indices << 32 | tokens.ids)
        doc_bigram_counts = arrays.occurrence_counts(
            doc_indices << 32 | bigrams.key_of_item[:-1]
        )
        context_indices = tokens.previous()
        n_target, n_corpus = unigram_counts[:, _ANY]
        prior = unigram_counts[1][tokens.ids] / max(n_corpus, 1)

        def compute_bits(
            model_idx: int, in_model: np.ndarray | bool, scale: float
        ) -> np.ndarray:
            n_unigram = scale * (
                unigram_counts[model_idx][tokens.ids] - in_model * doc_unigram_counts
            )
            n_bigram = scale * (
                bigram_counts[model_idx][:-1] - in_model * doc_bigram_counts
            )
            n_tokens = scale * (
                unigram_counts[model_idx][_ANY] - in_model * sizes[doc_indices]
            )
            p_unigram = (n_unigram + self.smoothing * prior) / (
                n_tokens + self.smoothing
            )
            p_bigram = (n_bigram + self.smoothing * p_unigram) / (
                n_unigram[context_indices] + self.smoothing
            )
            return np.bincount(doc_indices, -np.log2(p_bigram), len(sizes)).astype(
                np.float64
            )

        is_unknown = tokens.ids == len(tokens.keys) + _UNKNOWN
        return pa.record_batch(
            {
                "doc_id": block.docs["doc_id"],
                "in_target": block.marks("targets"),
                "n_tokens": sizes,
                "n_unknown": arrays.segment_sums(is_unknown, tokens.bounds),
                "target_bits": compute_bits(0, tokens.in_target, 1.0),
                "background_bits": compute_bits(1, True, n_target / max(n_corpus, 1)),
            }
        )

    def _in_shared_vocabulary(self, block: Block) -> tuple[_Tokens, np.ndarray]:
        """Return the block's tokens, with rare words mapped to unknown, and corpus-wide counts."""
        tokens = _Tokens.of(block)
        counts = block.totals("words", tokens.word_tally())
        is_known = counts[0] >= self.min_count
        is_known[_END] = True
        ids = np.where(is_known[tokens.ids], tokens.ids, len(tokens.keys) + _UNKNOWN)
        return replace(tokens, ids=ids), counts
