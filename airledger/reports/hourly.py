"""Reports built on hourly aggregates, weighting each hour equally regardless of polling frequency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import non_negative_or_null, valid_aqi_or_null
from airledger.functions.times import hour_bit, hours_since_epoch, hour_start
from airledger.operators.dimensions import with_province_name
from airledger.operators.series import (
    MIN_HOURS_PER_DAY,
    compute_hourly_means,
    nullify_invalid_concentrations,
)
from airledger.operators.streaks import consecutive_group_id
from airledger.schemas import BEST_INDEX, INDEX, POLLUTANTS, POOR_INDEX, WORST_INDEX

# Rolling means that health limits are defined on: (pollutant, window length in hours, minimum hourly values).
ROLLING_MEAN_SPECS = (
    ("pm2_5", 24, MIN_HOURS_PER_DAY),
    ("pm10", 24, MIN_HOURS_PER_DAY),
    ("o3", 8, 6),
)


def daily_air_quality(readings: DataFrame) -> DataFrame:
    """Aggregate per province and day: hours covered, means of hourly means, max AQI, and peak pm2_5 with its time."""
    day_key = ["province_id", "reading_day"]
    cleaned_readings = nullify_invalid_concentrations(readings).withColumn(
        "reading_day", F.col("date_time").cast("date")
    )
    peak_sort_key = F.expr(
        "if(pm2_5 IS NULL, NULL, struct(-pm2_5 AS negated, date_time, pm2_5))"
    )
    return (
        cleaned_readings.groupBy(*day_key, F.hour("date_time"))
        .agg(
            *(F.avg(name).alias(name) for name in POLLUTANTS),
            F.max(INDEX).alias(INDEX),
            F.min(peak_sort_key).alias("peak"),
        )
        .groupBy(*day_key)
        .agg(
            F.count("*").cast("int").alias("hours_covered"),
            *(F.avg(name).alias(f"avg_{name}") for name in POLLUTANTS),
            F.max(INDEX).alias(f"highest_{INDEX}"),
            F.min("peak")["pm2_5"].alias("peak_pm2_5"),
            F.min("peak")["date_time"].alias("peak_at"),
        )
    )


def rolling_pollutant_means(readings: DataFrame) -> DataFrame:
    """Compute the :data:`ROLLING_MEAN_SPECS` means for each hour with a reading. Windows span hours, not rows."""
    province_window = Window.partitionBy("province_id").orderBy("hour")

    def compute_rolling_mean(
        pollutant: str, window_hours: int, min_values: int
    ) -> Column:
        rolling_window = province_window.rangeBetween(1 - window_hours, 0)
        count = F.count(pollutant).over(rolling_window)
        return F.when(
            count >= min_values, F.sum(pollutant).over(rolling_window) / count
        ).alias(f"{pollutant}_{window_hours}h")

    return compute_hourly_means(readings).select(
        "province_id",
        hour_start(F.col("hour")).alias("hour_start"),
        *(compute_rolling_mean(*spec) for spec in ROLLING_MEAN_SPECS),
    )


def fill_short_gaps(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return hourly pm2_5 per province, linearly interpolating gaps of up to ``max_gap_hours`` hours."""
    province_window = Window.partitionBy("province_id").orderBy("hour")
    hours_to_fill = F.when(
        F.col("stride") <= max_gap_hours + 1, F.col("stride") - 1
    ).otherwise(0)
    return (
        compute_hourly_means(readings.filter(non_negative_or_null("pm2_5").isNotNull()))
        .withColumn("stride", F.lead("hour").over(province_window) - F.col("hour"))
        .withColumn("rise", F.lead("pm2_5").over(province_window) - F.col("pm2_5"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "province_id",
            hour_start(F.col("hour") + F.col("step")).alias("hour_start"),
            F.expr("if(step = 0, pm2_5, pm2_5 + rise * step / stride)").alias("pm2_5"),
            (F.col("step") > 0).alias("filled"),
        )
    )


def pollution_episodes(readings: DataFrame, min_duration_hours: int = 3) -> DataFrame:
    """Find runs of consecutive poor-AQI hours per province, with peaks and whether recovery or a data gap ended them."""
    province_window = Window.partitionBy("province_id").orderBy("hour")
    hourly_peaks = (
        readings.groupBy("province_id", hours_since_epoch().alias("hour"))
        .agg(
            F.max(INDEX).alias(INDEX),
            F.max(non_negative_or_null("pm2_5")).alias("pm2_5"),
        )
        .filter(F.col(INDEX).isNotNull())
        .withColumn(
            "next_is_rated",
            F.lead("hour").over(province_window).eqNullSafe(F.col("hour") + 1),
        )
    )
    return (
        hourly_peaks.filter(F.col(INDEX) >= POOR_INDEX)
        .withColumn("episode", consecutive_group_id(["province_id"], "hour"))
        .groupBy("province_id", "episode")
        .agg(
            hour_start(F.min("hour")).alias("started_at"),
            hour_start(F.max("hour") + 1).alias("ended_at"),
            F.count("*").cast("int").alias("duration_hours"),
            F.max(INDEX).alias("peak_index"),
            F.max("pm2_5").alias("peak_pm2_5"),
            F.bool_and("next_is_rated").alias("recovered"),
        )
        .filter(F.col("duration_hours") >= min_duration_hours)
        .drop("episode")
    )


def index_level_shares(readings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count hours at each AQI level per province and year, classifying each hour by its worst reading.

    A day's hours are encoded as one bitmask per level, so each day is shuffled as a single row.
    """
    levels = range(BEST_INDEX, WORST_INDEX + 1)

    def count_hours_at_or_above(level: int) -> Column:
        return F.expr(f"bit_count(bit_or(if({INDEX} >= {level}, hour_bit, 0)))")

    hours = {level: F.col(f"hours_{level}") for level in levels}
    level_sort_keys = [
        F.struct(hours[level].alias("hours"), F.lit(level).alias("level"))
        for level in levels
    ]
    shares = (
        readings.filter(valid_aqi_or_null().isNotNull())
        .withColumn("hour_bit", hour_bit())
        .groupBy("province_id", F.col("date_time").cast("date").alias("day"))
        .agg(
            *(
                (
                    count_hours_at_or_above(level) - count_hours_at_or_above(level + 1)
                ).alias(f"hours_{level}")
                for level in levels
            )
        )
        .groupBy("province_id", F.year("day").alias("year"))
        .agg(
            *(
                F.sum(hours[level]).cast("int").alias(f"hours_{level}")
                for level in levels
            )
        )
        .withColumn(
            "poor_share",
            sum(hours[level] for level in levels if level >= POOR_INDEX)
            / sum(hours.values()),
        )
        .withColumn("usual_level", F.greatest(*level_sort_keys)["level"])
    )
    return with_province_name(shares, provinces)
