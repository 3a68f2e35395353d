"""Maximum likelihood estimation of a normal distribution from a left-censored sample.

The optimizer works on a parameter vector ``point`` = ((mean - centre) / stddev, 1 / stddev), where
``centre`` is the mean of the detected values. The log-likelihood is concave under this
parameterization (Olsen, 1978).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

CensoredTerms = Callable[[float, np.ndarray], np.ndarray]

# Enough Newton steps to cover the full float64 range if each one doubles the standard deviation.
MAX_STEPS = 2500
_CONVERGENCE_TOLERANCE = 1e-10


class ConvergenceError(ArithmeticError):
    """Raised when a fit fails to converge."""


def censored_terms(
    limits: np.ndarray, n_below: np.ndarray, centre: float, point: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood contribution of ``n_below[i]`` values censored at ``limits[i]``.

    Returns seven numbers: the log-likelihood, its gradient and its flattened negative Hessian.
    These are additive, so results from separate batches can be summed.
    """
    # A limit that overflows float64 is above every value and carries no information.
    limits, n_below = limits[np.isfinite(limits)], n_below[np.isfinite(limits)]
    jacobian = np.stack([-np.ones_like(limits), limits - centre])
    z_scores = point @ jacobian
    log_cdf = _log_normal_cdf(z_scores)
    inv_mills = _inverse_mills_ratio(z_scores, log_cdf)
    neg_hessian = (
        jacobian * n_below * np.clip(inv_mills * (z_scores + inv_mills), 0, 1)
    ) @ jacobian.T
    return np.array(
        [n_below @ log_cdf, *jacobian @ (n_below * inv_mills), *neg_hessian.ravel()]
    )


@dataclass(frozen=True)
class CensoredSample:
    """Summary statistics of the detected values, plus the likelihood ``terms`` of non-detects."""

    n_detects: int
    mean: float
    variance: float
    terms: CensoredTerms

    def fit(self) -> tuple[float, float]:
        """Estimate the mean and standard deviation using Newton's method with step halving."""
        point = np.array([0.0, 1 / math.sqrt(self.variance + 1)])
        log_likelihood, step = self._height_and_step(point)
        for _ in range(MAX_STEPS):
            while True:
                if np.all(
                    np.abs(step) <= _CONVERGENCE_TOLERANCE * (np.abs(point) + [1, 0])
                ):
                    return self.mean + point[0] / point[1], 1 / point[1]
                new_log_likelihood, new_step = self._height_and_step(point + step)
                if new_log_likelihood > log_likelihood:
                    break
                step = step / 2
            point = point + step
            log_likelihood = new_log_likelihood
            step = new_step
        raise ConvergenceError(f"no optimum after {MAX_STEPS} steps")

    def _height_and_step(self, point: np.ndarray) -> tuple[float, np.ndarray | None]:
        """Return the log-likelihood (up to a constant) and the Newton step at ``point``."""
        shift, inv_stddev = point
        if inv_stddev <= 0:
            return -math.inf, None
        log_density = (
            math.log(inv_stddev) - (shift**2 + inv_stddev**2 * self.variance) / 2
        )
        gradient = [-shift, 1 / inv_stddev - inv_stddev * self.variance]
        neg_hessian = [1, 0, 0, 1 / inv_stddev**2 + self.variance]
        detected_terms = self.n_detects * np.array(
            [log_density, *gradient, *neg_hessian]
        )
        total = detected_terms + self.terms(self.mean, point)
        if not np.isfinite(total).all():
            raise ConvergenceError(f"the likelihood is not finite at {point}")
        return total[0], np.linalg.solve(total[3:].reshape(2, 2), total[1:3])


def _log_normal_density(z_scores: np.ndarray) -> np.ndarray:
    return -(z_scores**2 + math.log(2 * math.pi)) / 2


def _log_normal_cdf(z_scores: np.ndarray) -> np.ndarray:
    """Compute the standard normal log-CDF, using an asymptotic series where erfc underflows."""
    central_z = np.maximum(z_scores, -30)
    tail_z = np.minimum(z_scores, -30)
    direct = np.log([math.erfc(-z / math.sqrt(2)) / 2 for z in central_z])
    return np.where(
        z_scores > -30,
        direct,
        _log_normal_density(tail_z) - np.log(_tail_inverse_mills_ratio(tail_z)),
    )


def _inverse_mills_ratio(z_scores: np.ndarray, log_cdf: np.ndarray) -> np.ndarray:
    """Compute the ratio of the standard normal PDF to its CDF."""
    direct = np.exp(np.minimum(_log_normal_density(z_scores) - log_cdf, 30))
    return np.where(
        z_scores > -30, direct, _tail_inverse_mills_ratio(np.minimum(z_scores, -30))
    )


def _tail_inverse_mills_ratio(tail_z: np.ndarray) -> np.ndarray:
    return -tail_z / (1 - 1 / tail_z**2 + 3 / tail_z**4)
