"""Province index levels, adjusted to be comparable across provinces measured in different months."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.matrix_sums import sum_over_batches
from airledger.operators.series import array_mean, compute_monthly_index
from airledger.workspace import materialize, register_module_by_value

register_module_by_value(__name__)


def coverage_adjusted_levels(readings: DataFrame) -> DataFrame:
    """Fit monthly mean index = province level + month effect by least squares, and return the levels.

    A level is the province's mean minus the mean effect of its months. Substituting that leaves one equation
    per month regardless of the number of provinces, so one pass and a small linear solve give the exact fit.
    """
    provinces = materialize(
        compute_monthly_index(readings)
        .groupBy("province_id")
        .agg(
            F.avg("mean_index").alias("raw_level"),
            F.collect_list(F.struct("month_no", "mean_index")).alias("series"),
        )
        .select("province_id", "raw_level", "series.month_no", "series.mean_index")
    )
    months = sorted(
        row.month
        for row in provinces.select(F.explode("month_no").alias("month"))
        .distinct()
        .collect()
    )
    equations = sum_over_batches(
        provinces,
        partial(_build_month_normal_equations, months),
        (len(months), len(months) + 1),
    )
    # The minimum-norm solution is the one whose effects average zero in every connected set of months.
    effects = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]

    effect_by_month = F.map_from_arrays(
        F.lit(months).cast("array<int>"), F.lit(effects)
    )
    mean_effect = array_mean(
        F.transform("month_no", lambda month: effect_by_month[month])
    )
    return provinces.select(
        "province_id",
        F.size("month_no").alias("months"),
        "raw_level",
        (F.col("raw_level") - mean_effect).alias("adjusted_level"),
    )


def _build_month_normal_equations(
    months: list[int], provinces: pd.DataFrame
) -> np.ndarray:
    """Return this batch's contribution to the month-effect normal equations as an augmented matrix ``[A | b]``."""
    month_counts = provinces["month_no"].map(len).to_numpy()
    province_idx = np.repeat(np.arange(len(provinces)), month_counts)
    month_idx = np.searchsorted(
        months, np.concatenate(provinces["month_no"].to_numpy())
    )
    coverage = np.zeros((len(provinces), len(months)))
    coverage[province_idx, month_idx] = 1.0
    deviations = (
        np.concatenate(provinces["mean_index"].to_numpy())
        - provinces["raw_level"].to_numpy()[province_idx]
    )
    lhs = np.diag(coverage.sum(axis=0)) - coverage.T @ (
        coverage / month_counts[:, None]
    )
    return np.column_stack([lhs, np.bincount(month_idx, deviations, len(months))])
