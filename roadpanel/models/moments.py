"""Sufficient statistics for least-squares fitting and evaluation over any number of rows.

The last axis of each array holds the features followed by the label. Any leading axes index
groups, so a whole batch of groups is solved at once.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Directions in which the scaled features vary less than this are treated as collinear.
_RANK_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Count, means, population covariances and ranges of a set of rows."""

    n: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Moments":
        """Read a batch with one row per group, one column per field and flattened matrices."""
        mean, covariance, low, high = (
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in cls._fields[1:]
        )
        return cls(
            batch["n"].to_numpy(), mean, covariance.reshape(*mean.shape, -1), low, high
        )

    def each(self) -> list["Moments"]:
        """Split a batch into one :class:`Moments` per group."""
        return [Moments(*fields) for fields in zip(*self, strict=True)]

    def pooled(self, other: "Moments") -> "Moments":
        """Return the pooled moments of this group and ``other``."""
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within_covariance = (1 - weight) * self.covariance + weight * other.covariance
        covariance = within_covariance + weight * (1 - weight) * np.outer(delta, delta)
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(n, self.mean + weight * delta, covariance, low, high)

    def least_squares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the intercept and coefficients that minimise the squared error.

        If the solution is not unique, collinear features share the weight and constant ones get 0.
        """
        has_variance = (self.low < self.high)[..., :-1]
        variance = np.diagonal(self.covariance, axis1=-2, axis2=-1)[..., :-1]
        scale = has_variance / np.sqrt(np.where(has_variance, variance, 1))
        correlation = (
            self.covariance[..., :-1, :-1] * scale[..., :, None] * scale[..., None, :]
        )
        pseudo_inverse = np.linalg.pinv(correlation, _RANK_TOLERANCE, hermitian=True)
        label_covariance = scale * self.covariance[..., :-1, -1]
        coefficients = scale * np.einsum(
            "...ij,...j->...i", pseudo_inverse, label_covariance
        )
        return (
            self.mean[..., -1] - (coefficients * self.mean[..., :-1]).sum(-1),
            coefficients,
        )

    def errors(
        self, intercept: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a linear model's RMSE and R-squared (NaN for a constant label) on these rows."""
        weights = np.concatenate(
            [-coefficients, np.ones_like(self.mean[..., -1:])], axis=-1
        )
        bias = (weights * self.mean).sum(-1) - intercept
        residual_variance = np.einsum(
            "...i,...ij,...j->...", weights, self.covariance, weights
        )
        mse = np.maximum(residual_variance, 0) + bias**2
        label_has_variance = self.low[..., -1] < self.high[..., -1]
        label_variance = np.where(
            label_has_variance, self.covariance[..., -1, -1], np.nan
        )
        return np.sqrt(mse), 1 - mse / label_variance


# Serialise this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
