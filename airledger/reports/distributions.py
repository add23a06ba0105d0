"""Concentration distribution reports: percentiles, daily cycles, correlations and samples."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import correlation, nan_as_null
from airledger.functions.times import year_and_month
from airledger.operators.order_statistics import compute_order_statistics
from airledger.operators.series import explode_measures, nullify_invalid_concentrations
from airledger.schemas import INDEX, POLLUTANTS, PROVINCE_MONTH, READINGS

PERCENTILES = (50, 90, 98)
# A KLL sketch of this size has a normalized rank error below 0.001 with 99% confidence.
SKETCH_SIZE = 4_096

_SATURDAY = 5


def yearly_pollutant_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank :data:`PERCENTILES` and the maximum of each pollutant, per province and year."""
    rank_exprs = {
        **{f"p{pct}": f"({pct} * n + 99) DIV 100" for pct in PERCENTILES},
        "highest": "n",
    }
    concentrations = nullify_invalid_concentrations(readings).withColumn(
        "year", F.year("date_time")
    )
    return compute_order_statistics(
        concentrations, ["province_id", "year"], POLLUTANTS, rank_exprs
    ).withColumnsRenamed({"measure": "pollutant", "n": "readings"})


def approx_pollutant_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of each pollutant across all provinces, by month, by year and overall.

    KLL sketches are built once per month and then merged for the longer periods.
    """
    periods = F.expr(
        "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in PERCENTILES])
    )
    return (
        nullify_invalid_concentrations(readings)
        .groupBy(*year_and_month())
        .agg(
            *(
                F.kll_sketch_agg_double(name, SKETCH_SIZE).alias(name)
                for name in POLLUTANTS
            )
        )
        .unpivot(["year", "month"], list(POLLUTANTS), "pollutant", "sketch")
        .filter(F.kll_sketch_get_n_double("sketch") > 0)
        .withColumn("period", F.explode(periods))
        .groupBy("pollutant", "period")
        .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(
            "pollutant",
            "period",
            F.kll_sketch_get_n_double("sketch").alias("readings"),
            quantiles.alias("values"),
        )
        .withColumns(
            {f"p{pct}": F.col("values")[i] for i, pct in enumerate(PERCENTILES)}
        )
        .drop("values")
    )


def weekly_cycle_profile(readings: DataFrame) -> DataFrame:
    """Compute each pollutant's weekday and weekend mean by hour of day, and its ratio to the province's overall mean."""
    series_window = Window.partitionBy("province_id", "pollutant")
    overall_mean = F.sum("total").over(series_window) / F.sum("readings").over(
        series_window
    )
    mean_value = F.col("total") / F.col("readings")
    return (
        nullify_invalid_concentrations(readings)
        .withColumns(
            {
                "weekend": F.weekday("date_time") >= _SATURDAY,
                "hour_of_day": F.hour("date_time"),
            }
        )
        .groupBy("province_id", "weekend", "hour_of_day")
        .agg(
            explode_measures(
                "pollutant",
                POLLUTANTS,
                lambda name: {"readings": F.count(name), "total": F.sum(name)},
            )
        )
        .filter("readings > 0")
        .select(
            "province_id",
            "pollutant",
            "weekend",
            "hour_of_day",
            "readings",
            mean_value.alias("mean_value"),
            F.try_divide(mean_value, overall_mean).alias("relative_level"),
        )
    )


def pollutant_correlations(readings: DataFrame, min_readings: int = 3) -> DataFrame:
    """Compute the Pearson correlation of all 28 pollutant pairs per province, using pairwise-complete readings."""
    pairs = list(combinations(POLLUTANTS, 2))
    stack_args = ", ".join(
        f"{i}, `{name_a}`, `{name_b}`" for i, (name_a, name_b) in enumerate(pairs)
    )
    names_a, names_b = (F.lit(list(names)) for names in zip(*pairs, strict=True))
    return (
        nullify_invalid_concentrations(readings)
        .selectExpr("province_id", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .selectExpr(
            "province_id",
            "pair",
            "if(b IS NULL, NULL, a) AS a",
            "if(a IS NULL, NULL, b) AS b",
        )
        .groupBy("province_id", "pair")
        .agg(
            F.count("a").alias("readings"),
            correlation(F.col("a"), F.col("b")).alias("correlation"),
        )
        .select(
            "province_id",
            names_a[F.col("pair")].alias("pollutant_a"),
            names_b[F.col("pair")].alias("pollutant_b"),
            "readings",
            F.when(F.col("readings") >= min_readings, F.col("correlation")).alias(
                "correlation"
            ),
        )
    )


def sample_readings_by_month(
    readings: DataFrame, sample_size: int = 10, seed: int = 42
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` readings per province and month, with sampling weights.

    Rows are ranked by a hash of the seed and their key, so the sample does not depend on partitioning or row order.
    """
    stratum_window = Window.partitionBy(*PROVINCE_MONTH)
    readings = readings.select(
        "province_id",
        *year_and_month(),
        "date_time",
        INDEX,
        nan_as_null("pm2_5").alias("pm2_5"),
    )
    sample_hash = F.xxhash64(F.lit(seed), *READINGS.key)
    return (
        readings.withColumn(
            "place",
            F.row_number().over(stratum_window.orderBy(sample_hash, "date_time")),
        )
        .filter(F.col("place") <= sample_size)
        .withColumn("draw_no", F.row_number().over(stratum_window.orderBy("date_time")))
        .join(readings.groupBy(*PROVINCE_MONTH).count(), list(PROVINCE_MONTH))
        .withColumn("weight", F.col("count") / F.least("count", F.lit(sample_size)))
        .select(*PROVINCE_MONTH, "draw_no", "date_time", INDEX, "pm2_5", "weight")
    )
