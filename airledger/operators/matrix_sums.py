"""Distributed sums of fixed-size arrays, computed with NumPy within each task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.workspace import register_module_by_value

register_module_by_value(__name__)

BatchSum = Callable[[pd.DataFrame], np.ndarray]


class Moments(NamedTuple):
    """Sufficient statistics for linear regression and PCA: row count, means and covariances."""

    rows: int
    means: np.ndarray
    covariances: np.ndarray

    def of(self, columns: slice) -> "Moments":
        """Return the moments for a slice of the columns."""
        return Moments(
            self.rows, self.means[columns], self.covariances[columns, columns]
        )


def sum_over_batches(
    df: DataFrame, batch_sum: BatchSum, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_sum`` to every batch and sum the results. ``shape`` must not grow with the data.

    Partial sums are combined in a shuffle, so only the final array is collected to the driver.
    """
    partial_sums = df.mapInPandas(
        partial(_sum_partition, batch_sum, shape), "cell bigint, value double"
    )
    total = np.zeros(shape)
    for flat_idx, value in partial_sums.groupBy("cell").agg(F.sum("value")).collect():
        total.flat[flat_idx] = value
    return total


def compute_moments(df: DataFrame, columns: Sequence[Column]) -> Moments:
    """Compute the count, means and population covariances of non-null columns. All are zero for empty input."""
    return compute_cumulative_moments(df, columns, F.lit(0), stages=1)[0]


def compute_cumulative_moments(
    df: DataFrame, columns: Sequence[Column], stage: Column, stages: int
) -> list[Moments]:
    """Compute the moments of all rows up to and including each zero-based ``stage``, in a single pass.

    Values are shifted by those of one reference row. This keeps the sums numerically stable and makes the
    variance of a constant column exactly zero.
    """
    values = [column.cast("double").alias(f"x{i}") for i, column in enumerate(columns)]
    origin = np.array(df.select(*values).first() or [0.0] * len(columns))
    staged_df = df.select(*values, stage.alias("stage"))
    gram_matrices = sum_over_batches(
        staged_df,
        partial(_compute_gram_matrices, origin, stages),
        (stages, len(values) + 1, len(values) + 1),
    )

    moments = []
    for sums in gram_matrices.cumsum(axis=0):
        averages = sums / max(sums[0, 0], 1.0)
        offsets = averages[0, 1:]
        means = averages[0, 0] * origin + offsets
        moments.append(
            Moments(
                int(sums[0, 0]), means, averages[1:, 1:] - np.outer(offsets, offsets)
            )
        )
    return moments


def _compute_gram_matrices(
    origin: np.ndarray, stages: int, batch: pd.DataFrame
) -> np.ndarray:
    stage = batch.pop("stage").to_numpy()
    design_matrix = np.column_stack([np.ones(len(batch)), batch.to_numpy() - origin])
    return np.stack(
        [rows.T @ rows for rows in (design_matrix[stage == i] for i in range(stages))]
    )


def _sum_partition(
    batch_sum: BatchSum, shape: tuple[int, ...], batches: Iterable[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    partial_sum = sum(map(batch_sum, batches), np.zeros(shape)).ravel()
    nonzero_idx = np.flatnonzero(partial_sum)
    yield pd.DataFrame({"cell": nonzero_idx, "value": partial_sum[nonzero_idx]})
