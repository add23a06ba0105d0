"""Exact percentiles and median-based outlier detection for multiple measures per group.

Small groups are sorted within a single task. Large groups are aggregated to counts per distinct value, and
the cumulative count locates the value at each requested position. Nulls are ignored.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.groups import (
    GROUP_ROW_LIMIT,
    dispatch_by_group_size,
    map_whole_groups,
)
from airledger.operators.numbering import add_running_total
from airledger.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

_MEDIAN_POSITIONS = {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"}
_OUTLIER_SCHEMA = "measure string, value double, n bigint, median double, spread double"


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    positions: Mapping[str, str],
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Return the count ``n`` and the values at the given sorted positions for each group and ``measure``.

    ``positions`` maps each output column to a 1-based ascending position, written as a SQL expression of ``n``.
    """

    def process_small_groups(df: DataFrame) -> DataFrame:
        statistic_exprs = [
            f"sorted[int({position}) - 1] AS {name}"
            for name, position in positions.items()
        ]
        # Partial aggregation does not shrink collect_list input, so shuffle the raw rows in wide format.
        return (
            df.repartition(*keys)
            .groupBy(*keys)
            .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in measures))
            .unpivot(list(keys), list(measures), "measure", "sorted")
            .withColumn("n", F.size("sorted").cast("bigint"))
            .where("n > 0")
            .selectExpr(*keys, "measure", "n", *statistic_exprs)
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        return _order_statistics_from_counts(
            _count_values(df, keys, measures), [*keys, "measure"], positions
        )

    return dispatch_by_group_size(
        rows, keys, process_small_groups, process_large_groups, group_row_limit
    )


def find_high_outliers(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    spreads: float,
    group_row_limit: int = GROUP_ROW_LIMIT,
) -> DataFrame:
    """Return each ``measure`` and ``value`` more than ``spreads`` times ``spread`` above its group's ``median``.

    ``spread`` is the group's median absolute deviation (MAD); a MAD of zero yields no outliers. The
    output also includes the group's count ``n`` and all non-measure columns.
    """
    group_keys = [*keys, "measure"]
    id_columns = [name for name in rows.columns if name not in measures]

    def process_small_groups(df: DataFrame) -> DataFrame:
        schema = f"{df.select(*id_columns).schema.toDDL()}, {_OUTLIER_SCHEMA}"
        return map_whole_groups(
            df,
            keys,
            partial(_find_group_outliers, list(keys), list(measures), spreads),
            schema,
        )

    def process_large_groups(df: DataFrame) -> DataFrame:
        median_expr = (F.col("lower") + F.col("upper")) / 2
        counts = _count_values(df, keys, measures)
        medians = materialize(
            _order_statistics_from_counts(counts, group_keys, _MEDIAN_POSITIONS).select(
                *group_keys, "n", median_expr.alias("median")
            )
        )
        deviation_counts = (
            counts.join(medians, group_keys)
            .groupBy(
                *group_keys, F.abs(F.col("value") - F.col("median")).alias("value")
            )
            .agg(F.sum("count").alias("count"))
        )
        mads = _order_statistics_from_counts(
            deviation_counts, group_keys, _MEDIAN_POSITIONS
        ).select(*group_keys, median_expr.alias("spread"))
        values_with_stats = _unpivot_measures(df, id_columns, measures).join(
            materialize(medians.join(mads, group_keys)), group_keys
        )
        return values_with_stats.where(
            F.expr("try_divide(value - median, spread)") > spreads
        )

    return dispatch_by_group_size(
        rows, keys, process_small_groups, process_large_groups, group_row_limit
    )


def _find_group_outliers(
    keys: list[str], measures: list[str], spreads: float, rows: pd.DataFrame
) -> pd.DataFrame:
    """Find high outliers in pandas; Spark aggregates or windows take about twice as long for the median and MAD."""
    values = rows[measures]
    group_ids = rows.groupby(keys).ngroup().to_numpy()
    medians = values.groupby(group_ids).median().to_numpy()
    counts = values.groupby(group_ids).count().to_numpy()
    deviations = values - medians[group_ids]
    mads = deviations.abs().groupby(group_ids).median().to_numpy()
    row_idx, col_idx = np.nonzero(
        deviations / np.where(mads > 0, mads, np.nan)[group_ids] > spreads
    )
    return (
        rows.drop(columns=measures)
        .iloc[row_idx]
        .assign(
            measure=np.array(measures)[col_idx],
            value=values.to_numpy()[row_idx, col_idx],
            n=counts[group_ids[row_idx], col_idx],
            median=medians[group_ids[row_idx], col_idx],
            spread=mads[group_ids[row_idx], col_idx],
        )
    )


def _unpivot_measures(
    rows: DataFrame, id_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return rows.unpivot(list(id_columns), list(measures), "measure", "value").where(
        "value IS NOT NULL"
    )


def _count_values(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return materialize(
        _unpivot_measures(rows, keys, measures)
        .groupBy(*keys, "measure", "value")
        .count()
    )


def _order_statistics_from_counts(
    counts: DataFrame, group_keys: list[str], positions: Mapping[str, str]
) -> DataFrame:
    statistic_exprs = [
        F.expr(f"min(if(so_far >= {position}, value, NULL))").alias(name)
        for name, position in positions.items()
    ]
    cumulative_counts = add_running_total(
        counts, group_keys, ["value"], F.col("count")
    ).withColumnRenamed("total", "n")
    return cumulative_counts.groupBy(*group_keys, "n").agg(*statistic_exprs)
