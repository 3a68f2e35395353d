"""Size-limited sampling of training data, and optimizers for fitting small models to it."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamline.llm import arrays

_LBFGS_HISTORY_SIZE = 12


def bounded_sample(
    df: DataFrame, sort_key: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the first rows by ``sort_key``, up to ``max_rows`` and ``max_bytes`` of ``n_bytes``.

    ``df`` should be narrow, as the sample is collected to the driver. The result has a broadcast
    hint, so the sampled documents can be selected with a join that does not shuffle them.
    """
    # Each partition contributes its own top rows, so the partition count must not grow with input.
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    eligible = df.filter(F.col("n_bytes") <= max_bytes).repartition(
        n_partitions, "doc_id"
    )
    top_rows = eligible.orderBy(sort_key, "doc_id").limit(max_rows).toArrow()
    sample = top_rows.filter(
        np.cumsum(arrays.as_numpy(top_rows["n_bytes"])) <= max_bytes
    )
    return F.broadcast(
        df.sparkSession.createDataFrame(sample, df.schema).drop("n_bytes")
    )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a strictly convex ``objective``, which returns its value and gradient, with L-BFGS.

    Stops when the relative improvement of a step falls below ``tolerance``.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(x + step)
        while (
            new_value > value + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            new_value, new_gradient = objective(x + step)
        if not value - new_value > tolerance * max(abs(value), 1.0):
            return x + step
        history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient


def minimize_l1(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l1_weights: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective`` plus ``l1_weights @ abs(x)`` with OWL-QN (Andrew and Gao, 2007).

    The other arguments and the stopping criterion are the same as for ``minimize``.
    """

    def penalized_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = objective(x)
        return value + l1_weights @ np.abs(x), gradient

    x, (value, gradient) = x0, penalized_objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        l1_subgradient = np.where(
            x == 0, -np.clip(gradient, -l1_weights, l1_weights), l1_weights * np.sign(x)
        )
        pseudo_gradient = gradient + l1_subgradient
        step = -_apply_inverse_hessian(pseudo_gradient, history)
        step[(l1_weights > 0) & (step * pseudo_gradient >= 0)] = 0
        while True:
            # The L1 penalty is not differentiable at zero, so clip coordinates that would cross it.
            new_x = np.where((l1_weights > 0) & (x * (x + step) < 0), 0, x + step)
            new_value, new_gradient = penalized_objective(new_x)
            if (
                new_value <= value + 1e-4 * (pseudo_gradient @ (new_x - x))
                or np.abs(step).max() <= 1e-12
            ):
                break
            step /= 2
        if not value - new_value > tolerance * max(abs(value), 1.0):
            return new_x
        history.append((new_x - x, (new_gradient - gradient) * (new_x != x)))
        x, value, gradient = new_x, new_value, new_gradient


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
