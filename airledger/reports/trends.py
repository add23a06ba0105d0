"""Month-over-month and year-over-year air quality trend reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import finite_or_null
from airledger.functions.times import (
    local_time,
    month_number,
    month_start,
    year_and_month,
)
from airledger.operators.dimensions import with_province_name
from airledger.operators.series import compute_monthly_index, compute_pollutant_means
from airledger.operators.streaks import consecutive_group_id
from airledger.schemas import INDEX, POLLUTANTS, PROVINCE_MONTH
from airledger.workspace import checkpoint

MIN_MONTHS_FOR_TREND = 3
# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96
_CHANGE_TOLERANCE = 1e-9


def best_and_worst_month(readings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return the months with the highest and lowest mean index per province and year; ties use the earliest month."""
    extremes = (
        compute_monthly_index(readings)
        .groupBy("province_id", "year")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.min_by("month", F.struct(-F.col("mean_index"), "month")).alias(
                "worst_month"
            ),
            F.max("mean_index").alias("worst_index"),
            F.min_by("month", F.struct("mean_index", "month")).alias("best_month"),
            F.min("mean_index").alias("best_index"),
        )
    )
    return with_province_name(extremes, provinces)


def regulation_priority_provinces(
    readings: DataFrame, provinces: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the provinces in each month's ``top_n`` ranks by mean index, with their consecutive months on the list.

    Spark also applies the rank limit before the shuffle, so no single task receives all provinces for a month.
    """
    rank_window = Window.partitionBy("month_no").orderBy(F.desc("mean_index"))
    streak_window = Window.partitionBy("province_id", "stay").orderBy("month_no")
    top_provinces = (
        compute_monthly_index(readings)
        .withColumn("priority", F.dense_rank().over(rank_window))
        .filter(F.col("priority") <= top_n)
        .withColumn("stay", consecutive_group_id(["province_id"], "month_no"))
        .select(
            *PROVINCE_MONTH,
            F.col("mean_index").alias(f"avg_{INDEX}"),
            "priority",
            F.row_number().over(streak_window).alias("months_running"),
        )
    )
    return with_province_name(top_provinces, provinces)


def project_next_month_trend(readings: DataFrame) -> DataFrame:
    """Forecast each province's mean index for the month after the latest reading, using linear regression."""
    means = readings.groupBy("province_id", *year_and_month()).agg(
        F.avg(INDEX).alias("mean_index")
    )
    monthly_means = checkpoint(means.withColumn("month_no", month_number()))
    next_month_no = monthly_means.agg(F.max("month_no") + 1).scalar()
    trend_lines = (
        monthly_means.filter("mean_index IS NOT NULL")
        .groupBy("province_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope("mean_index", "month_no").alias("slope_per_month"),
            F.avg("month_no").alias("middle_month"),
            F.avg("mean_index").alias("middle_index"),
        )
        .filter(F.col("months") >= MIN_MONTHS_FOR_TREND)
        .withColumn("next_month_no", next_month_no)
    )
    return trend_lines.select(
        "province_id",
        "months",
        "slope_per_month",
        month_start(F.col("next_month_no")).alias("next_month"),
        F.expr("middle_index + slope_per_month * (next_month_no - middle_month)").alias(
            "projected_index"
        ),
    )


def national_monthly_trend(readings: DataFrame) -> DataFrame:
    """Return the national mean index per month, with changes for provinces that also reported the previous month."""
    province_window = Window.partitionBy("province_id").orderBy("month_no")
    has_previous_month = (
        F.lag("month_no").over(province_window) == F.col("month_no") - 1
    )
    return (
        compute_monthly_index(readings)
        .withColumn(
            "change",
            F.when(
                has_previous_month,
                F.col("mean_index") - F.lag("mean_index").over(province_window),
            ),
        )
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("provinces"),
            F.avg("mean_index").alias(f"avg_{INDEX}"),
            F.count_if(F.col("change") < 0).alias("improved"),
            F.count_if(F.col("change") > 0).alias("worsened"),
            F.count_if(F.col("change") == 0).alias("unchanged"),
            F.avg("change").alias("mean_change"),
        )
    )


def year_over_year_change(readings: DataFrame) -> DataFrame:
    """Compare each monthly mean concentration with the same month a year earlier and its average over prior years."""
    month_window = Window.partitionBy("province_id", "pollutant", "month").orderBy(
        "year"
    )
    prior_years_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    has_previous_year = F.lag("year").over(month_window) == F.col("year") - 1
    previous_year_value = F.when(
        has_previous_year, F.lag("mean_value").over(month_window)
    )
    seasonal_norm = F.avg("mean_value").over(prior_years_window)
    return _compute_monthly_concentrations(readings).select(
        "province_id",
        "pollutant",
        "year",
        "month",
        "mean_value",
        previous_year_value.alias("previous_year_value"),
        F.try_divide("mean_value", previous_year_value).alias("year_ratio"),
        F.count("*").over(prior_years_window).cast("int").alias("norm_years"),
        seasonal_norm.alias("seasonal_norm"),
        F.try_divide("mean_value", seasonal_norm).alias("norm_ratio"),
    )


def seasonal_trend_test(
    readings: DataFrame, z_threshold: float = SIGNIFICANT_Z
) -> DataFrame:
    """Compute the seasonal Mann-Kendall test and Sen's slope for each province and pollutant.

    Each monthly mean is compared with the same month of all prior years, which handles seasonality and gaps.
    ``score`` counts increases minus decreases and the slope is a median, so both are robust to outliers.
    The number of pairs per province is bounded by the date range, regardless of the number of readings.
    """
    month_window = Window.partitionBy("province_id", "pollutant", "month").orderBy(
        "year"
    )
    prior_years_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    all_years_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    difference = F.col("mean_value") - F.col("earlier.mean_value")
    change = F.when(F.abs(difference) < _CHANGE_TOLERANCE, 0.0).otherwise(difference)
    trend = (
        F.when(F.col("z") > z_threshold, "rising")
        .when(F.col("z") < -z_threshold, "falling")
        .otherwise("none")
    )
    return (
        _compute_monthly_concentrations(readings)
        .repartition("province_id", "pollutant")
        .withColumn("years", F.count("*").over(all_years_window))
        .withColumn(
            "earlier",
            F.collect_list(F.struct("year", "mean_value")).over(prior_years_window),
        )
        .withColumn("earlier", F.explode("earlier"))
        .groupBy("province_id", "pollutant")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.signum(change).cast("int")).alias("score"),
            F.median(change / (F.col("year") - F.col("earlier.year"))).alias(
                "slope_per_year"
            ),
            # A month observed in n years has variance n(n - 1)(2n + 5) / 18, or (2n + 5) / 9 per pair.
            (F.sum(2 * F.col("years") + 5) / 9).alias("variance"),
        )
        .withColumn("z", (F.col("score") - F.signum("score")) / F.sqrt("variance"))
        .withColumn("trend", trend)
        .drop("variance")
    )


def monthly_avg_local_time(readings: DataFrame, timezone: str = "+07:00") -> DataFrame:
    """Compute monthly means in ``timezone`` (an offset or zone name) and count readings that shift month."""
    return (
        readings.withColumn("local_time", local_time(F.col("date_time"), timezone))
        .groupBy("province_id", *year_and_month("local_time"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.month("local_time") != F.month("date_time")).alias("moved_in"),
            F.avg(INDEX).alias(f"avg_{INDEX}"),
            F.avg(finite_or_null("pm2_5")).alias("avg_pm2_5"),
        )
    )


def _compute_monthly_concentrations(readings: DataFrame) -> DataFrame:
    """Return one ``mean_value`` per province, month and ``pollutant``, dropping groups with no valid values."""
    means = compute_pollutant_means(readings, *year_and_month())
    return means.unpivot(
        list(PROVINCE_MONTH), list(POLLUTANTS), "pollutant", "mean_value"
    ).dropna(subset="mean_value")
