"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: sequence ``i`` spans rows ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loamline.llm import arrays
from loamline.llm.fitting import minimize


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights`` indexed by (feature, label) and ``transitions`` by (from, to) label."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        n_labels: int,
    ) -> Crf:
        """Fit the MAP estimate under a standard normal prior. Empty input gives zero weights."""
        non_initial = np.setdiff1d(np.arange(len(labels)), offsets)
        one_hot = np.eye(n_labels)[labels]
        observed = np.vstack(
            [features.T @ one_hot, one_hot[non_initial - 1].T @ one_hot[non_initial]]
        ).ravel()

        def unpack(params: np.ndarray) -> Crf:
            return cls(*np.split(params.reshape(-1, n_labels), [features.shape[1]]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = unpack(params)._expectations(
                features, offsets, non_initial
            )
            loss = log_partition - observed @ params + params @ params / 2
            return loss, expected - observed + params

        return unpack(minimize(objective, np.zeros(len(observed)), tolerance=1e-5))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for each sequence. Ties resolve to the lower label."""
        rows_by_position = _later_rows_by_position(offsets)
        best_scores = features @ self.weights
        backpointers = np.zeros(best_scores.shape, np.intp)
        for rows in rows_by_position:
            path_scores = best_scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(rows_by_position):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def _expectations(
        self, features: np.ndarray, offsets: np.ndarray, non_initial: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the total log partition and expected feature counts by scaled forward-backward.

        Each row has a potential matrix indexed by (previous label, label). Only ``non_initial``
        rows include transition weights, so a sequence's first row is independent of the previous
        label and all sequences can be processed as one chain.
        """
        scores = features @ self.weights
        max_scores = scores.max(axis=1, keepdims=True)
        potentials = np.repeat(
            np.exp(scores - max_scores).T[None], len(self.transitions), axis=0
        )
        potentials[..., non_initial] *= np.exp(self.transitions)[..., None]
        max_length = np.diff(offsets).max(initial=0)
        forward = _normalize(_prefix_products(potentials, max_length).sum(axis=0))
        reversed_potentials = np.roll(potentials, -1, axis=2).transpose(1, 0, 2)[
            ..., ::-1
        ]
        backward = _prefix_products(reversed_potentials, max_length).sum(axis=0)[
            :, ::-1
        ]
        edge_forward = np.roll(forward, 1, axis=1)[:, None] * potentials
        edge_marginals = _normalize(edge_forward * backward)
        expected = np.vstack(
            [
                (edge_marginals.sum(axis=0) @ features).T,
                edge_marginals[..., non_initial].sum(axis=2),
            ]
        )
        return (
            float(np.log(edge_forward.sum(axis=(0, 1))).sum() + max_scores.sum()),
            expected.ravel(),
        )


def _prefix_products(matrices: np.ndarray, min_span: int) -> np.ndarray:
    """Compute scaled prefix products along the last axis, looking back ``min_span`` or more matrices.

    The span doubles on each iteration, so the iteration count is logarithmic in ``min_span``.
    """
    products, span = matrices.copy(), 1
    while span < min_span:
        combined = np.einsum(
            "ijn,jkn->ikn", products[..., :-span], products[..., span:]
        )
        products[..., span:], span = _normalize(combined), 2 * span
    return products


def _normalize(values: np.ndarray) -> np.ndarray:
    """Scale the values to sum to 1 at each index of the last axis."""
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def _later_rows_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, skipping each sequence's first row."""
    positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    order = np.argsort(positions, kind="stable")
    return np.split(order, arrays.run_offsets(positions[order])[1:-1])[1:]
