"""Line-level boilerplate detection and document filtering by content share."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import store, select_texts, resolve_labels
from loamline.llm.crf import Crf
from loamline.llm.fitting import bounded_sample
from loamline.llm.words import Words, count_characters

CONTENT, BOILERPLATE = 0, 1

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW_WORDS = 3

# A training line is boilerplate if its document frequency is at least this multiple of the median
# for its document's lines. Duplicates of a whole document raise both frequencies equally.
BOILERPLATE_RATIO = 4

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, n_content_words bigint, boilerplate_lines array<bigint>"
)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 2000,
    max_bytes: int = 16 * 2**20,
) -> Crf:
    """Train the line labeller on at most ``max_docs`` labelled documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and a boolean ``good``; line-level labels are derived automatically.
    Every line of a bad document is boilerplate, as is any line of a good document whose corpus-wide
    document frequency is far above that of the document's other lines. With no labels, the model
    predicts content for every line.
    """
    corpus = select_texts(docs)
    doc_sizes = corpus.selectExpr("doc_id", "octet_length(text) AS n_bytes")
    sampled_labels = bounded_sample(
        doc_sizes.join(resolve_labels(labels), "doc_id"),
        F.xxhash64("doc_id"),
        max_docs,
        max_bytes,
    )
    line_keys = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    sample = store(
        corpus.join(sampled_labels, "doc_id").withColumn("line_keys", line_keys)
    )
    sample_keys = F.broadcast(sample.select(F.explode("line_keys").alias("key")))
    corpus_keys = corpus.select(F.explode(F.array_distinct(line_keys)).alias("key"))
    key_counts = (
        corpus_keys.join(sample_keys, "key", "left_semi")
        .groupBy("key")
        .count()
        .toArrow()
    )

    sample = sample.toArrow().sort_by("doc_id")
    lines = _Lines.of(sample["text"].combine_chunks())
    key_idx = pc.index_in(
        pc.list_flatten(sample["line_keys"]), key_counts["key"].combine_chunks()
    )
    doc_freq = arrays.as_numpy(key_counts["count"].take(key_idx))[lines.places]
    is_boilerplate = np.repeat(~arrays.as_numpy(sample["good"]), np.diff(lines.bounds))
    for start, end in pairwise(arrays.distinct(lines.bounds)):
        median_freq = np.quantile(doc_freq[start:end], 0.5, method="lower")
        is_boilerplate[start:end] |= (
            doc_freq[start:end] >= BOILERPLATE_RATIO * median_freq
        )
    line_labels = np.where(is_boilerplate, BOILERPLATE, CONTENT)
    return Crf.fit(lines.features(), lines.bounds, line_labels, n_labels=2)


def label_lines(
    docs: DataFrame,
    model: Crf,
    min_content_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Label each line as content or boilerplate, and flag whether each document is ``kept``.

    Returns one row per document with ``doc_id`` and:

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters in ``SYMBOLS``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
      (words in trigrams that occur more than once in the document);
    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` repeated;
    - ``boilerplate_lines`` (0-based) and ``content_share`` (fraction of words in content lines);
    - ``kept``: not ``base_failed``, and a content share of at least ``min_content_share``.

    Blank lines are not labelled, and ties resolve to content. Null or blank text has zero counts
    and a share of 0. Long documents are decoded without truncation. See the package docstring for
    the handling of null and duplicate IDs, extra columns and empty input.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    return (
        arrays.map_text_batches(
            select_texts(docs), partial(_decode_batch, model), _RESULT_SCHEMA
        )
        .withColumn("base_failed", (n_words < min_words) | is_repetitive)
        .withColumn("content_share", F.expr("n_content_words / greatest(n_words, 1)"))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.col("content_share") >= min_content_share),
        )
        .drop("n_content_words")
    )


@dataclass(frozen=True)
class _Lines:
    """The non-blank lines of a batch. Document ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``places`` holds each line's index among all lines in the batch, and ``numbers`` its index
    within its own document.
    """

    texts: pa.Array
    words: Words
    bounds: np.ndarray
    places: np.ndarray
    numbers: np.ndarray
    is_duplicate: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Lines:
        doc_lines = pc.split_pattern(texts, "\n")
        all_offsets = arrays.sizes_to_offsets(
            arrays.as_numpy(pc.list_value_length(doc_lines))
        )
        words = Words.of(doc_lines.flatten())
        line_idx = np.flatnonzero(words.counts)
        lines = doc_lines.flatten().take(line_idx)
        offsets = np.searchsorted(line_idx, all_offsets)
        words = replace(words, bounds=arrays.sizes_to_offsets(words.counts[line_idx]))

        doc_idx = arrays.segment_ids(offsets)
        keys = doc_idx << 32 | arrays.as_numpy(lines.dictionary_encode().indices)
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        is_repeated = _repeated_window_mask(
            replace(words, bounds=words.bounds[offsets])
        )
        n_repeated = arrays.segment_sums(is_repeated, words.bounds)
        line_numbers = line_idx - all_offsets[doc_idx]
        return cls(
            lines, words, offsets, line_idx, line_numbers, is_duplicate, n_repeated
        )

    def features(self) -> np.ndarray:
        n_words = self.words.counts
        is_doc_boundary = np.zeros(len(n_words) + 1, bool)
        is_doc_boundary[self.bounds] = True
        last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(self.texts), -1)
        return np.column_stack(
            [
                np.ones(len(n_words)),
                self.words.style(),
                np.log(n_words) / 4,
                n_words[:, None] <= np.array([2, 5, 10, 20]),
                count_characters(last_chars, ".?!"),
                self.is_duplicate,
                self.n_repeat_words / n_words,
                is_doc_boundary[:-1],
                is_doc_boundary[1:],
            ]
        )


def _repeated_window_mask(words: Words) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in the same document."""
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    doc_salts = np.repeat(arrays.mix64(np.arange(len(words.counts))), words.counts)
    keys = words.rolling_hashes(starts, REPEAT_WINDOW_WORDS) + doc_salts[starts]
    repeated_starts = starts[arrays.occurrence_counts(keys) > 1]
    return arrays.window_coverage_mask(
        repeated_starts, REPEAT_WINDOW_WORDS, len(words.ids)
    )


def _decode_batch(model: Crf, docs: pa.RecordBatch) -> pa.RecordBatch:
    lines = _Lines.of(docs["text"])
    words = lines.words
    is_content = model.decode(lines.features(), lines.bounds) == CONTENT
    line_metrics = {
        "n_words": words.counts,
        "word_chars": words.sums(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_characters(lines.texts, SYMBOLS),
        "n_dup_lines": lines.is_duplicate,
        "n_repeat_words": lines.n_repeat_words,
        "n_content_words": words.counts * is_content,
    }
    boilerplate_offsets = arrays.sizes_to_offsets(~is_content)[lines.bounds]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            **{
                name: arrays.segment_sums(values, lines.bounds)
                for name, values in line_metrics.items()
            },
            "boilerplate_lines": arrays.as_list_array(
                lines.numbers[~is_content], boilerplate_offsets
            ),
        }
    )
