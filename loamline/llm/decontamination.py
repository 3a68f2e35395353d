"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. As in LSH
Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition is compared
with sets of a matching size: document segments that are ``SEGMENT_RATIO`` times as long as the
partition's smallest item.

If a document contains a fraction t of an item's shingles, the item's minimum under a permutation
occurs in the document with probability t, and is then also the minimum of its segment with
probability at least 1 / (1 + SEGMENT_RATIO). This bound holds regardless of the document's length
and of how the shingles are distributed within it.

An item shorter than a shingle is treated as a single shingle, which is also its minimum. Each such
length forms its own partition, which is matched against document windows of that many words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays
from loamline.llm.corpus import anti_join_by_id, deduplicate_by_id, store, select_texts
from loamline.llm.minhash import permute_shingles
from loamline.llm.words import Words

SEGMENT_RATIO = 4

# Number of MinHash values a document and an item must share to become a candidate for verification.
MIN_KEY_MATCHES = 2

# Caps the Bloom filter sent to every task, regardless of benchmark size. Each cell is four bytes.
MAX_FILTER_CELLS = 2**22

# Scripts written without spaces between words. Each of their characters is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

# Each join key in ``keys`` encodes a size partition, a permutation and a MinHash value.
_ITEMS_SCHEMA = "item_no bigint, width int, length bigint, shingles array<bigint>, keys array<bigint>"
_SKETCHES_SCHEMA = "doc_id bigint, shingles array<bigint>, keys array<bigint>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    miss_chance: float = 1e-6,
) -> DataFrame:
    """Find documents that contain at least ``min_percent`` of a benchmark item's distinct shingles.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are lowercased and stripped of
    surrounding punctuation before comparison. The false-negative probability per match is at most
    ``miss_chance``, and candidates are verified against all shingles of both texts. The corpus is
    hashed once and never shuffled. Its MinHash values are joined to those of the items; a Bloom
    filter of bounded size drops most non-matching values before the join, with no false negatives.

    Returns one row per match with ``doc_id``, ``item_id``, the item's ``n_shingles``, the number
    found in the document as ``n_found``, and their ratio as ``containment``. The ``min_percent``
    threshold is inclusive. An item shorter than ``shingle_words`` words matches wherever it appears
    in full.

    A text that is null or has no words matches nothing, and very long texts are searched in full.
    Duplicate items count once, and a null ``item_id`` is reported as null. See the package
    docstring for the handling of null and duplicate ``doc_id``, extra columns and empty tables.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100 or not 0 < miss_chance < 1:
        raise ValueError("shingle_words, min_percent or miss_chance is out of range")
    n_permutations = _min_permutations(
        min_percent / 100 / (1 + SEGMENT_RATIO), miss_chance
    )
    item_texts = benchmark.selectExpr("bigint(item_id) AS item_id", "text").dropna(
        subset="text"
    )
    indexed_items = store(
        item_texts.distinct().withColumn("item_no", F.monotonically_increasing_id())
    )
    sketch_items = partial(_sketch_items, shingle_words, n_permutations)
    items = store(arrays.map_text_batches(indexed_items, sketch_items, _ITEMS_SCHEMA))
    sketcher = _Sketcher.matching(items, shingle_words, n_permutations)
    sketches = store(
        arrays.map_text_batches(select_texts(docs), sketcher.sketch, _SKETCHES_SCHEMA)
    )

    matches = (
        _verified(_find_candidates(sketches, items), sketches, items)
        .filter(100 * F.col("n_found") >= min_percent * F.col("n_shingles"))
        .join(indexed_items.select("item_no", "item_id"), "item_no")
        .select("doc_id", "item_id", "n_shingles", "n_found")
    )
    return store(matches).withColumn("containment", F.expr("n_found / n_shingles"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return anti_join_by_id(
        docs, find_contamination(docs, benchmark, shingle_words, min_percent)
    )


def _min_permutations(hit_probability: float, max_miss_probability: float) -> int:
    """Return the fewest trials with P(hits < ``MIN_KEY_MATCHES``) <= ``max_miss_probability``."""

    def miss_probability(trials: int) -> float:
        return sum(
            math.comb(trials, hits)
            * hit_probability**hits
            * (1 - hit_probability) ** (trials - hits)
            for hits in range(MIN_KEY_MATCHES)
        )

    return next(
        trials
        for trials in count(MIN_KEY_MATCHES)
        if miss_probability(trials) <= max_miss_probability
    )


def _find_candidates(sketches: DataFrame, items: DataFrame) -> DataFrame:
    """Return the (``doc_id``, ``item_no``) pairs that share enough keys to be verified."""
    required_matches = F.least(F.size("keys"), F.lit(MIN_KEY_MATCHES)).alias("needed")
    return (
        sketches.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
        .join(
            items.select("item_no", required_matches, F.explode("keys").alias("key")),
            "key",
        )
        .groupBy("doc_id", "item_no", "needed")
        .count()
        .filter("count >= needed")
        .select("doc_id", "item_no")
    )


def _verified(
    candidates: DataFrame, sketches: DataFrame, items: DataFrame
) -> DataFrame:
    """Count each candidate's item shingles (``n_shingles``) and those matched (``n_found``)."""
    shingle = F.explode(F.array_distinct("shingles")).alias("shingle")
    doc_shingles = sketches.select("doc_id", shingle, F.lit(True).alias("is_held"))
    return (
        candidates.join(items, "item_no")
        .select("doc_id", "item_no", shingle)
        .join(doc_shingles, ["doc_id", "shingle"], "left")
        .groupBy("doc_id", "item_no")
        .agg(F.count("*").alias("n_shingles"), F.count("is_held").alias("n_found"))
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts)
    if pc.any(
        pc.match_substring_regex(words.vocabulary, _UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        words = Words.of(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    return words.terms()


def _partition_salts(length: np.ndarray | int, n_permutations: int) -> np.ndarray:
    """Return the salt added to each permutation's minimum to form its key in a size partition."""
    return arrays.mix64(length * n_permutations + np.arange(n_permutations))


def _sketch_items(
    shingle_words: int, n_permutations: int, items: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the shingles and join keys of each benchmark item that has words.

    ``width`` is the number of words per shingle, and ``length`` is the length of the document
    segments that the item is compared with.
    """
    terms = _tokenize(items["text"])
    raw_shingles, bounds = terms.shingles(shingle_words, keep_short=True)
    shingle_sets = [
        arrays.distinct(raw_shingles[start:end])
        for start, end in pairwise(bounds)
        if start < end
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
    shingles, bounds = np.concatenate(
        [raw_shingles[:0], *shingle_sets]
    ), arrays.sizes_to_offsets(sizes)
    permuted_hashes = permute_shingles(shingles, n_permutations)
    minima = np.column_stack(
        [np.minimum.reduceat(hashes, bounds[:-1]) for hashes in permuted_hashes]
    )
    lengths = SEGMENT_RATIO << np.log2(sizes).astype(np.int64)
    keys = minima + _partition_salts(lengths[:, None], n_permutations)
    widths = np.minimum(terms.counts[terms.counts > 0], shingle_words).astype(np.int32)
    shingle_lists = arrays.as_list_array(shingles.view(np.int64), bounds)
    key_lists = arrays.as_list_array(
        keys.ravel().view(np.int64), np.arange(len(bounds)) * n_permutations
    )
    return pa.record_batch(
        {
            "item_no": items["item_no"].filter(terms.counts > 0),
            "width": widths,
            "length": pa.array(lengths, mask=widths < shingle_words),
            "shingles": shingle_lists,
            "keys": pc.if_else(widths < shingle_words, shingle_lists, key_lists),
        }
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A blocked Bloom filter on the low 32 bits of hashes. Each sets three bits in one cell."""

    cells: np.ndarray

    _CELLS_PER_VALUE = 4
    _MULTIPLIER = 0x61C88647
    _SHIFTS = (0, 5, 10)

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> _BloomFilter:
        n_cells = min(
            2 << (cls._CELLS_PER_VALUE * n_hashes // 2).bit_length(), MAX_FILTER_CELLS
        )
        cell_expr = f"((value & {2**32 - 1}) * {cls._MULTIPLIER} & {2**32 - 1}) div {2**32 // n_cells}"
        mask_expr = " | ".join(
            f"shiftleft(1L, int((value >> {shift}) & 31))" for shift in cls._SHIFTS
        )
        cell_masks = (
            hashes.toDF("value")
            .groupBy(F.expr(cell_expr))
            .agg(F.bit_or(F.expr(mask_expr)))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.uint32)
        cells[arrays.as_numpy(cell_masks[0])] = arrays.as_numpy(cell_masks[1])
        return cls(cells)

    def passing(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the 32-bit values that may be in the filter."""
        hashed = values * np.uint32(self._MULTIPLIER)
        cells = self.cells.take(hashed >> np.uint32(33 - len(self.cells).bit_length()))
        indices = np.flatnonzero(cells >> (values & 31) & 1)
        for shift in self._SHIFTS[1:]:
            indices = indices[
                cells[indices] >> (values[indices] >> shift & 31) & 1 == 1
            ]
        return indices


@dataclass(frozen=True)
class _Sketcher:
    """Sketches documents for a benchmark's size partitions (``lengths`` and ``short_widths``)."""

    known: _BloomFilter
    lengths: list[int]
    short_widths: list[int]
    shingle_words: int
    n_permutations: int

    @classmethod
    def matching(
        cls, items: DataFrame, shingle_words: int, n_permutations: int
    ) -> _Sketcher:
        hashes = F.concat("shingles", "keys")
        lengths, short_widths, n_hashes = items.agg(
            F.collect_set("length"),
            F.collect_set(F.when(F.isnull("length"), F.col("width"))),
            F.sum(F.size(hashes)),
        ).first()
        bloom_filter = _BloomFilter.of(items.select(F.explode(hashes)), n_hashes or 0)
        return cls(bloom_filter, lengths, short_widths, shingle_words, n_permutations)

    def sketch(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's keys and shingles that pass the Bloom filter.

        Documents with no remaining keys are dropped.
        """
        terms = _tokenize(docs["text"])
        shingles, bounds = terms.shingles(self.shingle_words)
        short_hits = [
            self._known_shingles(*terms.shingles(width)) for width in self.short_widths
        ]
        key_hits = [*short_hits, *self._known_keys(shingles, bounds)]
        shingle_hits = [*short_hits, self._known_shingles(shingles, bounds)]
        sketches = pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "shingles": _group_hashes_by_document(shingle_hits, len(docs)),
                "keys": _group_hashes_by_document(key_hits, len(docs)),
            }
        )
        return sketches.filter(pc.greater(pc.list_value_length(sketches["keys"]), 0))

    def _known_shingles(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self.known.passing(shingles.astype(np.uint32))
        return np.searchsorted(bounds, indices, "right") - 1, shingles[indices]

    def _known_keys(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for length, doc_indices, minima in self._segments(shingles, bounds):
            if length in self.lengths:
                salts = _partition_salts(length, self.n_permutations)
                indices = self.known.passing((minima + salts.astype(np.uint32)).ravel())
                segments, permutations = np.divmod(indices, self.n_permutations)
                yield doc_indices[segments], minima[segments, permutations] + salts[
                    permutations
                ]

    def _segments(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each segment length with the document index and MinHash values of every segment.

        Only the shortest segments are hashed, with texts padded to a whole number of segments.
        Each longer segment takes the element-wise minimum of its two halves.
        """
        if not self.lengths:
            return
        length = min(*self.lengths, 8 * SEGMENT_RATIO)
        segments_per_doc = -(-np.diff(bounds) // length)
        doc_indices = arrays.segment_ids(arrays.sizes_to_offsets(segments_per_doc))
        offsets = (
            arrays.concat_ranges(np.zeros_like(segments_per_doc), segments_per_doc)
            * length
        )
        indices = bounds[doc_indices] + offsets + np.arange(length)[:, None]
        padded = shingles[np.minimum(indices, bounds[doc_indices + 1] - 1)]
        minima = np.column_stack(
            [
                hashes.min(axis=0)
                for hashes in permute_shingles(padded, self.n_permutations)
            ]
        )
        while length <= max(self.lengths):
            yield length, doc_indices, minima
            left_halves = np.flatnonzero(offsets % (2 * length) == 0)
            doc_indices = doc_indices[left_halves]
            offsets = offsets[left_halves]
            has_right_half = offsets + length < np.diff(bounds)[doc_indices]
            minima = np.minimum(
                minima[left_halves], minima[left_halves + has_right_half]
            )
            length = 2 * length


def _group_hashes_by_document(
    hits: list[tuple[np.ndarray, np.ndarray]], n_docs: int
) -> pa.Array:
    """Collect (document indices, hashes) array pairs into one list of hashes per document."""
    empty = np.empty(0, np.intp), np.empty(0, np.uint64)
    doc_indices, hashes = map(np.concatenate, zip(empty, *hits))
    bounds = arrays.sizes_to_offsets(np.bincount(doc_indices, minlength=n_docs))
    return arrays.as_list_array(hashes[np.argsort(doc_indices)].view(np.int64), bounds)
