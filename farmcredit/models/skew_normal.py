"""The skew-normal distribution (Azzalini 1985), used to model credit scores.

Scores are integers in a narrow range, so these functions only process a few hundred values.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_SHAPE = 20.0
_QUADRATURE = np.polynomial.legendre.leggauss(128)
_erfc = np.vectorize(math.erfc, otypes=[float])


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    return _erfc(-z / math.sqrt(2)) / 2


def _log_normal_pdf(z: np.ndarray) -> np.ndarray:
    return -z * z / 2 - math.log(2 * math.pi) / 2


def _log_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Return the log of the standard normal CDF, using an asymptotic series where the CDF would underflow."""
    z_body = np.maximum(z, -30.0)
    z_tail = np.minimum(z, -30.0)
    series = (
        _log_normal_pdf(z_tail)
        - np.log(-z_tail)
        + np.log1p(-1 / z_tail**2 + 3 / z_tail**4 - 15 / z_tail**6)
    )
    return np.where(z > -30.0, np.log(_normal_cdf(z_body)), series)


@dataclass(frozen=True)
class SkewNormal:
    """A skew-normal distribution. A negative shape gives a long left tail."""

    location: float
    scale: float
    shape: float

    @classmethod
    def with_mean(cls, mean: float, scale: float, shape: float) -> "SkewNormal":
        """Create a distribution from its mean instead of its location."""
        return cls(mean - cls(0.0, scale, shape).mean, scale, shape)

    @property
    def mean(self) -> float:
        return self.location + self.scale * self.shape / math.hypot(
            1, self.shape
        ) * math.sqrt(2 / math.pi)

    def cdf(self, values: np.ndarray) -> np.ndarray:
        """Evaluate the CDF as the normal CDF minus twice Owen's T function, integrated numerically over its angle."""
        z = (values - self.location) / self.scale
        points, weights = _QUADRATURE
        angle_limit = math.atan(self.shape)
        angles = (points + 1) * angle_limit / 2
        owens_t = (
            np.exp(-np.outer(z**2 / 2, np.cos(angles) ** -2))
            @ weights
            * angle_limit
            / (4 * math.pi)
        )
        return _normal_cdf(z) - 2 * owens_t


def _fit_fixed_shape(
    values: np.ndarray, weights: np.ndarray, shape: float
) -> tuple[float, SkewNormal]:
    """Fit location and scale for a fixed shape, and return the mean log-likelihood and the fitted distribution.

    With z = slope * value - offset, the log-likelihood is concave, so Newton's method finds its maximum.
    """
    design = np.column_stack([values, -np.ones_like(values)])

    def log_likelihood(params: np.ndarray) -> float:
        if params[0] <= 0:
            return -math.inf
        z = design @ params
        return math.log(2 * params[0]) + weights @ (
            _log_normal_pdf(z) + _log_normal_cdf(shape * z)
        )

    params = np.array([1.0, 0.0])
    best_loglik = log_likelihood(params)
    for _ in range(100):
        z = design @ params
        hazard = np.exp(_log_normal_pdf(shape * z) - _log_normal_cdf(shape * z))
        gradient = design.T @ (weights * (shape * hazard - z)) + [1 / params[0], 0]
        curvature = weights * (
            1 + shape**2 * np.clip(hazard * (shape * z + hazard), 0, 1)
        )
        step = np.linalg.solve(
            design.T * curvature @ design + np.diag([params[0] ** -2, 0]), gradient
        )
        if gradient @ step < 1e-15:
            break
        while (new_loglik := log_likelihood(params + step)) < best_loglik:
            step /= 2
        params, best_loglik = params + step, new_loglik
    return best_loglik, SkewNormal(params[1] / params[0], 1 / params[0], shape)


def fit_skew_normal(values: np.ndarray, counts: np.ndarray) -> SkewNormal:
    """Fit a skew-normal distribution to a histogram by maximum likelihood, with ``abs(shape) <= MAX_SHAPE``.

    The likelihood always has a stationary point at shape 0, which traps gradient methods, so the
    shape is found by an iteratively refined grid search.
    """
    weights = counts / counts.sum()
    mean = weights @ values
    std = math.sqrt(weights @ (values - mean) ** 2)
    standardized = (values - mean) / std
    shapes = MAX_SHAPE * np.sinh(np.linspace(-4, 4, 33)) / np.sinh(4)
    while True:
        fits = [
            _fit_fixed_shape(standardized, weights, float(shape)) for shape in shapes
        ]
        best_idx = int(np.argmax([loglik for loglik, _ in fits]))
        if shapes[-1] - shapes[0] < 1e-6:
            fit = fits[best_idx][1]
            return SkewNormal(
                float(mean + std * fit.location), float(std * fit.scale), fit.shape
            )
        shapes = np.linspace(
            shapes[max(best_idx - 1, 0)], shapes[min(best_idx + 1, len(shapes) - 1)], 6
        )
