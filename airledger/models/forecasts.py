"""Next-month index and next-day pm2_5 forecasts, each reported with a persistence baseline and the actual value.

Both models predict the change from the latest known value, so they fall back to the baseline without training data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import HOURS_PER_DAY, MONTHS_PER_YEAR, month_start
from airledger.models.training import (
    TEST_PERIOD_START,
    clip,
    concentration_from_log,
    fit_linear,
    fit_linear_as_of,
    fourier_features,
)
from airledger.operators.series import (
    array_mean,
    compute_monthly_index,
    get_valid_pm2_5_days,
)
from airledger.schemas import BEST_INDEX, WORST_INDEX
from airledger.workspace import materialize

BACKTEST_MONTHS = 12

_DAYS_PER_YEAR = 365.25
_SATURDAY = 5


def forecast_next_month_index(readings: DataFrame) -> DataFrame:
    """Forecast each province's mean index for the month after the latest, and backtest the last twelve months.

    Each target month has its own model, trained on the months before it. Features are point-in-time:
    the latest mean, the province's running mean, and the seasons in which both were measured.
    """
    province_window = Window.partitionBy("province_id").orderBy("month_no")
    baseline_seasonal_terms = fourier_features(F.col("month_no"), MONTHS_PER_YEAR)
    history = materialize(
        compute_monthly_index(readings).select(
            "province_id",
            "month_no",
            F.col("mean_index").alias("baseline"),
            F.avg("mean_index").over(province_window).alias("usual_index"),
            F.array(
                *(F.avg(term).over(province_window) for term in baseline_seasonal_terms)
            ).alias("usual_season"),
            F.lead("month_no").over(province_window).alias("next_month_no"),
            F.lead("mean_index").over(province_window).alias("next_index"),
        )
    )
    last_target = (history.agg(F.max("month_no")).first()[0] or 0) + 1
    first_target = last_target - BACKTEST_MONTHS

    features = [F.col("baseline"), F.col("usual_index") - F.col("baseline")]
    for i, term in enumerate(fourier_features(F.col("target_no"), MONTHS_PER_YEAR)):
        features += [term - baseline_seasonal_terms[i], term - F.col("usual_season")[i]]
    training = history.withColumn("target_no", F.col("next_month_no")).filter(
        "target_no IS NOT NULL"
    )
    target_months = range(first_target, last_target + 1)
    predicted_change = fit_linear_as_of(
        training,
        features,
        F.col("next_index") - F.col("baseline"),
        F.col("target_no"),
        target_months,
    )

    # Forward-fill each month as the baseline for later targets, up to the province's next month with a mean.
    return (
        history.withColumn(
            "served_until", F.coalesce("next_month_no", F.lit(last_target))
        )
        .filter(F.col("served_until") >= first_target)
        .withColumn(
            "target_no",
            F.explode(
                F.expr(
                    f"sequence(greatest(month_no + 1, {first_target}), served_until)"
                )
            ),
        )
        .select(
            "province_id",
            month_start(F.col("target_no")).alias("target_month"),
            "baseline",
            F.expr("if(target_no = next_month_no, next_index, NULL)").alias("actual"),
            clip(F.col("baseline") + predicted_change, BEST_INDEX, WORST_INDEX).alias(
                "forecast"
            ),
        )
    )


def forecast_next_day_pm2_5(
    readings: DataFrame, test_start: str = TEST_PERIOD_START
) -> DataFrame:
    """Forecast mean pm2_5 one day ahead for each valid day from ``test_start`` onwards that follows a valid day.

    The model is fitted in log space. Its features are the previous day's final hours, that day's deviation from
    the province's 7-day and all-time running means, seasonality, and whether a weekend begins or ends.
    """
    province_window = Window.partitionBy("province_id").orderBy(F.unix_date("day"))
    log_level = F.log1p("pm2_5")

    def compute_end_of_day_deviation(hours: int) -> Column:
        last_hours_mean = array_mean(F.slice("hours", HOURS_PER_DAY - hours + 1, hours))
        return F.coalesce(F.log1p(last_hours_mean) - log_level, F.lit(0.0))

    seasonal_terms = fourier_features(F.dayofyear("day"), _DAYS_PER_YEAR, harmonics=1)
    is_weekend_today, is_weekend_tomorrow = (
        (F.weekday(F.date_add("day", offset)) >= _SATURDAY).cast("double")
        for offset in (0, 1)
    )
    features = [
        compute_end_of_day_deviation(2),
        compute_end_of_day_deviation(6),
        F.avg(log_level).over(province_window.rangeBetween(-6, 0)) - log_level,
        F.avg(log_level).over(province_window) - log_level,
        *(term - F.avg(term).over(province_window) for term in seasonal_terms),
        is_weekend_tomorrow - is_weekend_today,
    ]
    examples = materialize(
        get_valid_pm2_5_days(readings)
        .select(
            "province_id",
            "day",
            F.lead("day").over(province_window).alias("target_day"),
            F.col("pm2_5").alias("baseline"),
            F.lead("pm2_5").over(province_window).alias("actual"),
            F.array(*features).alias("inputs"),
        )
        .filter("target_day = date_add(day, 1)")
    )
    in_test_period = F.col("target_day") >= F.lit(test_start).cast("date")
    predicted_change = fit_linear(
        examples.filter(~in_test_period),
        [F.col("inputs")[i] for i in range(len(features))],
        F.log1p("actual") - F.log1p("baseline"),
    )
    forecast = F.when(predicted_change == 0, F.col("baseline")).otherwise(
        concentration_from_log(F.log1p("baseline") + predicted_change)
    )
    return (
        examples.filter(in_test_period)
        .withColumn("forecast", forecast)
        .drop("day", "inputs")
    )
