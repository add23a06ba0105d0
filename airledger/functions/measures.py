"""Validation and aggregation of measurements.

There are two validity rules. The monthly views keep every *finite* value, including fault codes such as
-9999, so that they reflect the stored data. Analyses keep only values that are *finite and non-negative*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.schemas import BEST_INDEX, INDEX, WORST_INDEX

# Spark orders NaN above infinity, so one comparison with this bound excludes both.
_INFINITY = "double('Infinity')"

COMPARISON_DECIMALS = 6


def finite_or_null_sql(col_name: str) -> str:
    """Return the SQL expression for :func:`finite_or_null`."""
    return f"if(abs(`{col_name}`) < {_INFINITY}, `{col_name}`, NULL)"


def finite_or_null(col_name: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return F.expr(finite_or_null_sql(col_name))


def non_negative_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and non-negative, otherwise null."""
    return F.expr(
        f"if(`{col_name}` >= 0 AND `{col_name}` < {_INFINITY}, `{col_name}`, NULL)"
    )


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return F.expr(
        f"if(`{col_name}` > 0 AND `{col_name}` < {_INFINITY}, `{col_name}`, NULL)"
    )


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null in the column."""
    return F.nanvl(F.col(col_name), F.lit(None))


def valid_aqi_or_null() -> Column:
    """Return the air quality index if it is within the service's range, otherwise null."""
    return F.when(F.col(INDEX).between(BEST_INDEX, WORST_INDEX), F.col(INDEX))


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether a computed value exceeds a threshold, ignoring floating-point error."""
    # Rounding is expensive, and the plain comparison short-circuits it for most rows.
    return (value > threshold) & (F.round(value, COMPARISON_DECIMALS) > threshold)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute the weighted mean over rows with a non-null value and weight; null if there are none."""
    effective_weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)), F.sum(effective_weight)
    )


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant.

    Constant columns are detected by min and max, because merging partial variances may not give exactly zero.
    """
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return F.when(
        both_vary,
        F.try_divide(
            F.covar_pop(left, right), F.stddev_pop(left) * F.stddev_pop(right)
        ),
    )
