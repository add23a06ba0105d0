"""Hourly, daily, monthly and yearly aggregations of readings.

Daily and coarser aggregations use partial aggregation before the shuffle. After aggregation, a province has at most
8,784 hourly rows per year regardless of polling frequency, so windows partitioned by province are safe.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import non_negative_or_null
from airledger.functions.times import (
    HOURS_PER_DAY,
    hours_since_epoch,
    month_number,
    year_and_month,
)
from airledger.schemas import INDEX, POLLUTANTS

# Minimum number of hourly values for a valid 24-hour mean.
MIN_HOURS_PER_DAY = 18
_READINGS_PER_TASK = 500_000


def nullify_invalid_concentrations(readings: DataFrame) -> DataFrame:
    """Replace negative and non-finite concentrations with null."""
    return readings.withColumns(
        {name: non_negative_or_null(name) for name in POLLUTANTS}
    )


def compute_pollutant_means(readings: DataFrame, *periods: Column) -> DataFrame:
    """Average each pollutant's valid values, grouped by province and the given periods."""
    return readings.groupBy("province_id", *periods).agg(
        *(F.avg(non_negative_or_null(name)).alias(name) for name in POLLUTANTS)
    )


def compute_yearly_pm2_5(readings: DataFrame) -> DataFrame:
    """Return mean valid ``pm2_5`` per province and ``year``, or null if a year has readings but no valid values."""
    return compute_pollutant_means(readings, F.year("date_time").alias("year")).select(
        "province_id", "year", "pm2_5"
    )


def compute_monthly_index(readings: DataFrame) -> DataFrame:
    """Return ``mean_index`` per province and month with a non-null index, plus ``year``, ``month`` and ``month_no``."""
    return (
        readings.filter(F.col(INDEX).isNotNull())
        .groupBy("province_id", *year_and_month())
        .agg(F.avg(INDEX).alias("mean_index"))
        .withColumn("month_no", month_number())
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average each pollutant's valid values for every province and epoch ``hour`` that has readings.

    Most hours have a single reading, so partial aggregation would hold a whole input split in memory for little
    benefit. Instead, the readings are repartitioned based on their row count to keep the rows per task constant.
    """
    num_partitions = max(
        readings.sparkSession.sparkContext.defaultParallelism,
        readings.count() // _READINGS_PER_TASK + 1,
    )
    partitioned = readings.withColumn("hour", hours_since_epoch()).repartition(
        num_partitions, "province_id", "hour"
    )
    return compute_pollutant_means(partitioned, F.col("hour"))


def collect_hourly_pm2_5_by_day(readings: DataFrame) -> DataFrame:
    """Collect the 24 hourly means into an ``hours`` array for each province and ``day`` with valid pm2_5.

    Missing hours are null. Each day is shuffled as one row instead of 24.
    """
    hourly_means_sql = ", ".join(
        f"avg(pm2_5) FILTER (WHERE hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    return (
        nullify_invalid_concentrations(readings)
        .withColumns(
            {"day": F.col("date_time").cast("date"), "hour": F.hour("date_time")}
        )
        .filter("pm2_5 IS NOT NULL")
        .groupBy("province_id", "day")
        .agg(F.expr(f"array({hourly_means_sql})").alias("hours"))
    )


def get_valid_pm2_5_days(readings: DataFrame) -> DataFrame:
    """Return days with at least ``MIN_HOURS_PER_DAY`` hourly values, with their ``hours`` and daily mean ``pm2_5``."""
    valid_days = collect_hourly_pm2_5_by_day(readings).filter(
        F.size(F.array_compact("hours")) >= MIN_HOURS_PER_DAY
    )
    return valid_days.withColumn("pm2_5", array_mean(F.col("hours")))


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null_values = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null_values, F.lit(0.0), lambda total, value: total + value),
        F.size(non_null_values),
    )


def explode_measures(
    label: str,
    measures: Sequence[str],
    build_columns: Callable[[str], dict[str, Column]],
) -> Column:
    """Generate one row per measure, with its name in the ``label`` column and the columns from ``build_columns``."""
    structs = [
        F.struct(
            F.lit(measure).alias(label),
            *(value.alias(name) for name, value in build_columns(measure).items()),
        )
        for measure in measures
    ]
    return F.inline(F.array(*structs))
