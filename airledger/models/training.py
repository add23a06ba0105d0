"""Shared helpers for reproducible model training."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.matrix_sums import (
    Moments,
    compute_moments,
    compute_cumulative_moments,
)

# Train/test split: readings before this date are training data, and the rest are test data.
TEST_PERIOD_START = "2024-01-01"
SEED = 42

_ROWS_PER_PARTITION = 1_000_000
_MIN_PARTITIONS = 8
# Ensures that a constant feature gets zero weight.
_MIN_RIDGE_PENALTY = 1e-6


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Fit a ridge regression in one pass and return its prediction expression. Features must not be null."""
    return predict_linear(
        ridge_coefficients(compute_moments(train_df, [*features, target])), features
    )


def predict_linear(coefficients: Sequence[float], features: Sequence[Column]) -> Column:
    """Build a linear model's prediction expression. ``coefficients`` holds the intercept, then the weights."""
    intercept, *weights = coefficients
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        F.lit(intercept),
    )


def fit_linear_as_of(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    period: Column,
    periods: range,
) -> Column:
    """Like :func:`fit_linear`, but fit a model for each of ``periods`` on an expanding window of earlier periods.

    All models are fitted in one pass. Each row is scored by the model for its own ``period``.
    """
    first_model_idx = F.greatest(period - periods.start + 1, F.lit(0))
    moments = compute_cumulative_moments(
        train_df, [*features, target], first_model_idx, len(periods)
    )
    coefs_by_term = zip(*map(ridge_coefficients, moments), strict=True)
    intercept, *weights = (
        F.lit(list(values))[period - periods.start] for values in coefs_by_term
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, features, strict=True)),
        intercept,
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys`` and sort by them within each partition.

    MLlib draws its seeded samples per partition, so this makes a model independent of how the input is stored.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fourier_features(
    position: Column, period: float, harmonics: int = 2
) -> list[Column]:
    """Return sine and cosine features that let a linear model capture seasonality."""
    angles = [
        position * (math.tau * harmonic / period)
        for harmonic in range(1, harmonics + 1)
    ]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(float(lower))), F.lit(float(upper)))


def concentration_from_log(log_value: Column) -> Column:
    """Invert ``log1p``, clipping the input so that the result is always finite and non-negative."""
    return F.expm1(clip(log_value, 0, 700))


def ridge_coefficients(
    moments: Moments, prior: Sequence[float] | None = None
) -> list[float]:
    """Return the intercept and weights of a ridge regression of the last column on the others.

    Coefficients shrink towards ``prior`` (zeros by default), which is returned as is when there are no rows. The
    prior counts as one row per feature, so it regularises small samples and is negligible for large ones.
    """
    prior = np.zeros(len(moments.means)) if prior is None else np.array(prior)
    if moments.rows == 0:
        return prior.tolist()
    cov_xx = moments.covariances[:-1, :-1]
    cov_xy = moments.covariances[:-1, -1]
    penalty = cov_xx.diagonal() * len(cov_xy) / moments.rows + _MIN_RIDGE_PENALTY
    weights = np.linalg.solve(cov_xx + np.diag(penalty), cov_xy + penalty * prior[1:])
    fitted = [moments.means[-1] - weights @ moments.means[:-1], *weights]
    return np.average(
        [fitted, prior], axis=0, weights=[moments.rows, len(weights)]
    ).tolist()
