"""Feature extraction and models for the two document views used in co-training.

The *content* view is built from a document's words. The *metadata* view uses only crawl-level
properties of a page: origin, size, layout and character composition. Each view consists of hashed
sparse binary features (``flags``) and a fixed number of dense features (``measures``).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from loamline.llm import arrays
from loamline.llm.fitting import minimize, minimize_l1
from loamline.llm.words import Words, count_characters

VIEWS = ("content", "metadata")

# ``n_bytes`` is the combined size of the row's sparse and dense features.
FEATURES_SCHEMA = (
    "doc_id bigint, n_words bigint, content_flags binary, content_measures binary,"
    " metadata_flags binary, metadata_measures binary, n_bytes bigint"
)

FEATURE_HASH_BITS = 20

# Elastic net: all weights get an L2 penalty, and sparse feature weights also get an L1 penalty.
L2_PENALTY = 0.3

_INITIAL_ACTIVE_FEATURES = 64
_ROWS_PER_SLICE = 500


def extract_features(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Build ``FEATURES_SCHEMA`` rows from ``text``, ``lang``, ``source`` and ``n_chars``."""
    words = Words.of(docs["text"])
    columns = {}
    for view, (feature_ids, offsets, dense) in zip(
        VIEWS, (_extract_content_features(words), _metadata(docs))
    ):
        dense_offsets = np.arange(docs.num_rows + 1) * dense.shape[1]
        columns[f"{view}_flags"] = arrays.as_binary_array(feature_ids, offsets)
        columns[f"{view}_measures"] = arrays.as_binary_array(
            dense.astype(np.float32).ravel(), dense_offsets
        )
    n_bytes = sum(np.diff(arrays.to_ragged(column)[1]) for column in columns.values())
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            **columns,
            "n_bytes": n_bytes,
        }
    )


def _extract_content_features(
    words: Words,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = words.terms()
    feature_ids, offsets = arrays.distinct_by_segment(
        _hash_features(terms.vocabulary)[terms.ids], terms.bounds
    )
    lexical_diversity = np.log(np.diff(offsets) + 2) / np.log(words.counts + 2)
    return feature_ids, offsets, np.column_stack([words.style(), lexical_diversity])


def _metadata(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = docs["text"]
    lang = docs["lang"].fill_null("")
    source = docs["source"].fill_null("")
    origin_ids = [_hash_features(lang), _hash_features(source, seed=1)]
    n_bytes = arrays.as_numpy(pc.binary_length(texts)) + 1.0
    n_chars = arrays.as_numpy(pc.coalesce(docs["n_chars"], pc.utf8_length(texts)))
    n_lines = count_characters(texts, "\n") + 1
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array([len(compress(text.as_buffer())) for text in texts])
    char_classes = (
        string.whitespace,
        string.punctuation,
        string.ascii_uppercase,
        string.digits,
    )
    dense = [
        np.log1p(np.maximum(n_chars, 0)),
        np.log(n_bytes / n_lines),
        np.minimum(compressed_sizes / n_bytes, 1.0),
        *(count_characters(texts, chars) / n_bytes for chars in char_classes),
    ]
    offsets = np.arange(docs.num_rows + 1) * len(origin_ids)
    return np.column_stack(origin_ids).ravel(), offsets, np.column_stack(dense)


def _hash_features(names: pa.Array, seed: int = 0) -> np.ndarray:
    return (
        arrays.hash_strings(names, seed) >> np.uint64(64 - FEATURE_HASH_BITS)
    ).astype(np.uint32)


@dataclass(frozen=True)
class FeatureView:
    """One view of one or more documents: ragged sparse ``flags`` and dense ``measures``."""

    flags: pa.ChunkedArray
    measures: np.ndarray

    @classmethod
    def of(cls, features: pa.Table, view: str) -> FeatureView:
        values, _ = arrays.to_ragged(
            features[f"{view}_measures"].combine_chunks(), np.float32
        )
        dense = values.reshape(features.num_rows, -1).astype(np.float64)
        return cls(features[f"{view}_flags"], dense)

    def flags_with_rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sparse feature IDs and their row indices, in slices to limit memory use."""
        for start in range(0, len(self.flags), _ROWS_PER_SLICE):
            packed = self.flags.slice(start, _ROWS_PER_SLICE).combine_chunks()
            feature_ids, offsets = arrays.to_ragged(packed, np.uint32)
            yield feature_ids, start + arrays.segment_ids(offsets)

    def places_of(self, feature_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and the index into ``feature_ids`` of each occurrence (COO format)."""
        column_lookup = np.full(2**FEATURE_HASH_BITS, -1, np.int32)
        column_lookup[feature_ids] = np.arange(len(feature_ids))
        all_rows, all_columns = [], []
        for slice_ids, rows in self.flags_with_rows():
            columns = column_lookup.take(slice_ids)
            all_rows.append(rows[columns >= 0])
            all_columns.append(columns[columns >= 0])
        return np.concatenate(all_rows), np.concatenate(all_columns, dtype=np.intp)


@dataclass(frozen=True)
class ViewModel:
    """A logistic regression model trained on one view.

    Dense features are clipped to the ``measure_range`` seen in training, so that one extreme value,
    such as document size, cannot dominate the prediction.
    """

    flags: np.ndarray
    flag_weights: np.ndarray
    measure_weights: np.ndarray
    intercept: float
    measure_range: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, view: FeatureView, labels: np.ndarray) -> ViewModel:
        """Fit the model over all sparse features, most of which the L1 penalty leaves at zero.

        Features that would lower the loss are added to the active set, steepest first, until none
        remain. Those with nonzero weights are then refitted without ``_compute_l1_penalties`` (the
        relaxed lasso of Meinshausen, 2007), since shrunken weights would be too weak relative to
        the other view.
        """
        mean = view.measures.mean(axis=0)
        scale = view.measures.std(axis=0) + 0.05
        design = np.column_stack([(view.measures - mean) / scale, np.ones(len(labels))])
        active_ids = np.zeros(0, np.int64)
        weights = np.zeros(design.shape[1])
        l1_penalties = _compute_l1_penalties(view)
        while True:
            sparse_indices = view.places_of(active_ids)
            weights, residuals = _fit_sparse_logistic(
                design, sparse_indices, labels, weights, l1_penalties[active_ids]
            )
            new_ids = _select_features_to_add(
                view, residuals, l1_penalties, active_ids
            )[: max(len(active_ids), _INITIAL_ACTIVE_FEATURES)]
            if not len(new_ids):
                break
            active_ids = np.append(active_ids, new_ids)
            weights = np.append(weights, np.zeros(len(new_ids)))
        active_ids = active_ids[weights[design.shape[1] :] != 0]
        initial_weights = np.zeros(design.shape[1] + len(active_ids))
        weights, _ = _fit_sparse_logistic(
            design,
            view.places_of(active_ids),
            labels,
            initial_weights,
            np.zeros(len(active_ids)),
        )
        dense_weights = weights[: len(mean)] / scale
        intercept = weights[len(mean)] - mean @ dense_weights
        training_range = view.measures.min(axis=0), view.measures.max(axis=0)
        return cls(
            active_ids,
            weights[design.shape[1] :],
            dense_weights,
            intercept,
            training_range,
        )

    def log_odds(self, view: FeatureView) -> np.ndarray:
        """Return the log-odds that each document is high quality."""
        weight_lookup = np.zeros(2**FEATURE_HASH_BITS, np.float32)
        weight_lookup[self.flags] = self.flag_weights
        sparse_scores = sum(
            np.bincount(rows, weight_lookup.take(feature_ids), len(view.measures))
            for feature_ids, rows in view.flags_with_rows()
        )
        clipped = np.clip(view.measures, *self.measure_range)
        return sparse_scores + clipped @ self.measure_weights + self.intercept

    def calibrated(self, holdout: FeatureView, labels: np.ndarray) -> ViewModel:
        """Return the model calibrated on holdout data with Platt scaling (Platt, 1999)."""
        design = np.column_stack([self.log_odds(holdout), np.ones(len(labels))])
        slope, bias = fit_logistic(design, labels, np.array([1.0, 0.0]))
        return replace(
            self,
            flag_weights=slope * self.flag_weights,
            measure_weights=slope * self.measure_weights,
            intercept=slope * self.intercept + bias,
        )


def fit_logistic(
    design: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float = L2_PENALTY,
) -> np.ndarray:
    """Fit logistic regression weights for ``design``, with an L2 ``penalty`` toward ``prior``."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (design @ weights.astype(design.dtype)).astype(np.float64)
        residuals = (sigmoid(log_odds) - labels).astype(design.dtype)
        delta = weights - prior
        loss = (
            np.logaddexp(0, log_odds).sum()
            - log_odds[labels].sum()
            + penalty * delta @ delta / 2
        )
        return loss, residuals @ design + penalty * delta

    return minimize(objective, prior, tolerance=1e-5)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_sparse_logistic(
    design: np.ndarray,
    sparse_indices: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    initial_weights: np.ndarray,
    sparse_penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted weights (``design`` columns, then sparse features) and row residuals."""
    rows, columns = sparse_indices
    n_dense = design.shape[1]
    n_sparse = len(sparse_penalties)

    def compute_log_odds(weights: np.ndarray) -> np.ndarray:
        sparse_scores = np.bincount(rows, weights[n_dense:].take(columns), len(labels))
        return design @ weights[:n_dense] + sparse_scores

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = compute_log_odds(weights)
        residuals = sigmoid(log_odds) - labels
        loss = np.logaddexp(0, log_odds).sum() - log_odds[labels].sum()
        gradient = np.append(
            residuals @ design, np.bincount(columns, residuals.take(rows), n_sparse)
        )
        return (
            loss + L2_PENALTY * weights @ weights / 2,
            gradient + L2_PENALTY * weights,
        )

    l1_penalties = np.append(np.zeros(n_dense), sparse_penalties)
    weights = minimize_l1(objective, initial_weights, l1_penalties, tolerance=1e-5)
    return weights, sigmoid(compute_log_odds(weights)) - labels


def _compute_l1_penalties(view: FeatureView) -> np.ndarray:
    """Return the L1 penalty of each sparse feature, on the scale of summed document residuals.

    Random residuals over n documents sum to about sqrt(n) / 2. The penalty grows at that rate but
    starts at 1, so that a feature seen in only one document cannot be used to memorise it.
    """
    doc_frequencies = _sum_by_feature(view, np.ones(len(view.measures)))
    return np.sqrt(doc_frequencies + 3) / 2


def _select_features_to_add(
    view: FeatureView,
    residuals: np.ndarray,
    l1_penalties: np.ndarray,
    active_ids: np.ndarray,
) -> np.ndarray:
    """Return inactive features whose absolute gradient exceeds their L1 penalty, best first."""
    abs_gradient = np.abs(_sum_by_feature(view, residuals))
    abs_gradient[active_ids] = 0
    candidates = np.flatnonzero(abs_gradient > l1_penalties)
    return candidates[
        np.argsort(l1_penalties[candidates] / abs_gradient[candidates], kind="stable")
    ]


def _sum_by_feature(view: FeatureView, row_values: np.ndarray) -> np.ndarray:
    sums = np.zeros(2**FEATURE_HASH_BITS)
    for feature_ids, rows in view.flags_with_rows():
        np.add.at(sums, feature_ids, row_values.take(rows))
    return sums
