"""Data quality checks for missing, invalid and anomalous values in the stored readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import evaluate_once
from airledger.functions.measures import (
    exceeds,
    finite_or_null,
    positive_or_null,
    non_negative_or_null,
    valid_aqi_or_null,
)
from airledger.functions.times import floor_div, hours_since_epoch, year_and_month
from airledger.operators.order_statistics import find_high_outliers
from airledger.operators.series import explode_measures, nullify_invalid_concentrations
from airledger.operators.streaks import streak_number
from airledger.schemas import INDEX, MEASURES, POLLUTANTS, PROVINCE_MONTH, READINGS
from airledger.workspace import materialize

# A spike is more than this many median absolute deviations (MADs) above the median of a month with enough values.
SPIKE_SCORE_THRESHOLD = 10.0
MIN_VALUES_FOR_SPIKES = 12
MIN_STUCK_HOURS = 6

_SERIES_KEY = ("province_id", "pollutant")
_MAX_GAP = "INTERVAL 1 HOUR"
_MEETS_MIN_DURATION = f"last_at >= first_at + INTERVAL {MIN_STUCK_HOURS} HOURS"


def profile_readings(readings: DataFrame) -> DataFrame:
    """Count null, non-finite, out-of-range and valid values per province and measure, with the valid min and max."""

    def build_metrics(measure: str) -> dict[str, Column]:
        valid_value = (
            valid_aqi_or_null() if measure == INDEX else non_negative_or_null(measure)
        )
        return {
            "readings": F.count("*"),
            "null_values": F.count("*") - F.count(measure),
            "non_finite": F.count(measure) - F.count(finite_or_null(measure)),
            "out_of_range": F.count(finite_or_null(measure)) - F.count(valid_value),
            "valid": F.count(valid_value),
            "lowest": F.min(valid_value).cast("double"),
            "highest": F.max(valid_value).cast("double"),
            "last_valid_at": F.max(F.when(valid_value.isNotNull(), F.col("date_time"))),
        }

    return readings.groupBy("province_id").agg(
        explode_measures("measure", MEASURES, build_metrics)
    )


def flag_pollutant_spikes(readings: DataFrame) -> DataFrame:
    """Return high outliers per province, month and pollutant, scored in MADs above the median."""
    concentrations = nullify_invalid_concentrations(readings).select(
        *READINGS.key, *year_and_month(), *POLLUTANTS
    )
    return (
        find_high_outliers(
            concentrations, PROVINCE_MONTH, POLLUTANTS, SPIKE_SCORE_THRESHOLD
        )
        .withColumn("score", F.try_divide(F.col("value") - F.col("median"), "spread"))
        .filter(
            (F.col("n") >= MIN_VALUES_FOR_SPIKES)
            & exceeds(F.col("score"), SPIKE_SCORE_THRESHOLD)
        )
        .withColumnsRenamed(
            {"measure": "pollutant", "value": "concentration", "median": "median_value"}
        )
        .select(
            *READINGS.key,
            "pollutant",
            "concentration",
            "median_value",
            "spread",
            "score",
        )
    )


def find_stuck_values(readings: DataFrame) -> DataFrame:
    """Find periods of at least six hours in which a province's concentration is constant, with no gap over an hour.

    An aggregation first prunes the input to the few candidate hours. Their readings are sorted only
    within each province and day, and the resulting runs are merged across day boundaries.
    """
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("first_at")
    continues_previous_run = (
        F.col("opens_day")
        & F.lag("closes_day").over(series_window)
        & (F.col("concentration") == F.lag("concentration").over(series_window))
        & (F.col("first_at") <= F.lag("last_at").over(series_window) + F.expr(_MAX_GAP))
    )
    return (
        _find_daily_constant_runs(_find_stuck_candidates(readings))
        .withColumn("stretch", streak_number(continues_previous_run, series_window))
        .groupBy(*_SERIES_KEY, "stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            F.max("concentration").alias("concentration"),
        )
        .filter(_MEETS_MIN_DURATION)
        .drop("stretch")
    )


def _find_stuck_candidates(readings: DataFrame) -> DataFrame:
    """Return each pollutant's readings in or adjacent to the three-hour blocks in which it is constant.

    Any six-hour period contains a full block, so these candidates fully cover every stuck period.
    """
    block_hours = MIN_STUCK_HOURS // 2
    block_readings = readings.select(
        *READINGS.key,
        evaluate_once(floor_div(hours_since_epoch(), block_hours)).alias("block"),
        *(
            F.coalesce(positive_or_null(name), F.lit(0.0)).alias(name)
            for name in POLLUTANTS
        ),
    )
    constant_flags = [
        F.expr(f"min(`{name}`) = max(`{name}`) AND min(`{name}`) > 0").alias(name)
        for name in POLLUTANTS
    ]
    candidate_blocks = materialize(
        block_readings.groupBy("province_id", "block")
        .agg(F.count("*").alias("readings"), *constant_flags)
        .filter(F.col("readings") >= block_hours)
        .unpivot(["province_id", "block"], list(POLLUTANTS), "pollutant", "is_constant")
        .filter("is_constant")
        .selectExpr(
            *_SERIES_KEY, "explode(array(block - 1, block, block + 1)) AS block"
        )
        .distinct()
    )
    concentration = F.coalesce(
        *(F.when(F.col("pollutant") == name, F.col(name)) for name in POLLUTANTS)
    )
    candidate_readings = block_readings.join(candidate_blocks, ["province_id", "block"])
    return candidate_readings.select(
        *_SERIES_KEY, "date_time", concentration.alias("concentration")
    )


def _find_daily_constant_runs(candidates: DataFrame) -> DataFrame:
    """Find intraday runs of a constant positive value that meet the minimum duration, or start or end the day."""
    day_window = Window.partitionBy(*_SERIES_KEY, "day").orderBy("date_time")
    repeats_previous = (
        F.col("concentration") == F.lag("concentration").over(day_window)
    ) & (F.col("date_time") <= F.lag("date_time").over(day_window) + F.expr(_MAX_GAP))
    return (
        candidates.withColumn("day", F.col("date_time").cast("date"))
        .withColumns(
            {
                "run": streak_number(repeats_previous, day_window),
                "is_last": F.lead("date_time").over(day_window).isNull(),
            }
        )
        .groupBy(*_SERIES_KEY, "day", "run", "concentration")
        .agg(
            F.min("date_time").alias("first_at"),
            F.max("date_time").alias("last_at"),
            F.count("*").alias("readings"),
            (F.col("run") == 1).alias("opens_day"),
            F.bool_or("is_last").alias("closes_day"),
        )
        .filter(
            f"concentration > 0 AND (opens_day OR closes_day OR {_MEETS_MIN_DURATION})"
        )
    )
