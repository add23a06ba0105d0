"""Reports on population exposure to air pollution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.measures import exceeds, positive_or_null, weighted_mean
from airledger.functions.times import year_and_month
from airledger.operators.dimensions import get_latest_population
from airledger.operators.latest import keep_last
from airledger.operators.series import (
    compute_pollutant_means,
    get_valid_pm2_5_days,
    compute_yearly_pm2_5,
)
from airledger.schemas import POLLUTANTS
from airledger.sources.cross_tab import ALL_AGES, filter_province_rows, unpivot_years

# Health limits for pm2_5, in micrograms per cubic metre.
DAILY_PM2_5_LIMIT = 37.5
YEARLY_PM2_5_LIMIT = 25.0


def population_weighted_exposure(
    readings: DataFrame,
    population: DataFrame,
    first_year: int = 2018,
    last_year: int = 2020,
) -> DataFrame:
    """Compute each pollutant's mean concentration weighted by that year's population, per year and overall.

    Readings are averaged per province first, so polling frequency does not affect a province's weight.
    """
    in_year_range = F.expr(
        f"date_time >= TIMESTAMP_NTZ '{first_year:04d}-01-01' AND date_time < TIMESTAMP_NTZ '{last_year + 1:04d}-01-01'"
    )
    periods = F.array(F.col("year").cast("string"), F.lit(f"{first_year}-{last_year}"))
    return (
        compute_pollutant_means(
            readings.filter(in_year_range), F.year("date_time").alias("year")
        )
        .join(_counted(population), ["province_id", "year"])
        .unpivot(
            ["year", "num_population"], list(POLLUTANTS), "pollutant", "mean_value"
        )
        .filter("mean_value IS NOT NULL")
        .withColumn("period", F.explode(periods))
        .groupBy("period", "pollutant")
        .agg(
            F.count("*").alias("province_years"),
            F.sum("num_population").alias("person_years"),
            weighted_mean("mean_value", "num_population").alias("exposure"),
        )
    )


def exceedance_days(
    readings: DataFrame, population: DataFrame, limit: float = DAILY_PM2_5_LIMIT
) -> DataFrame:
    """Count days with mean pm2_5 above ``limit`` per province and year, with the longest streak and person-days.

    A year without a population count falls back to the most recent earlier one.
    """
    cumulative_exceedances = F.count_if("is_over").over(
        Window.partitionBy("province_id", "year").orderBy("day")
    )
    yearly_stats = (
        get_valid_pm2_5_days(readings)
        .select(
            "province_id",
            F.year("day").alias("year"),
            "day",
            exceeds(F.col("pm2_5"), limit).alias("is_over"),
        )
        .withColumn("streak", F.unix_date("day") - cumulative_exceedances)
        .groupBy("province_id", "year", "streak")
        .agg(F.count("*").alias("valid_days"), F.count_if("is_over").alias("days_over"))
        .groupBy("province_id", "year")
        .agg(
            F.sum("valid_days").cast("int").alias("valid_days"),
            F.sum("days_over").cast("int").alias("days_over"),
            F.max("days_over").cast("int").alias("longest_streak"),
        )
    )
    population_history = _counted(population).select(
        F.col("province_id").alias("counted_id"),
        F.col("year").alias("counted_in"),
        F.lead("year")
        .over(Window.partitionBy("province_id").orderBy("year"))
        .alias("recounted_in"),
        "num_population",
    )
    as_of_condition = F.expr(
        "province_id = counted_id AND year BETWEEN counted_in AND coalesce(recounted_in - 1, year)"
    )
    return yearly_stats.join(population_history, as_of_condition, "left").select(
        *yearly_stats.columns,
        "num_population",
        (F.col("days_over") * F.col("num_population")).alias("person_days"),
    )


def regional_rollup(
    readings: DataFrame, sheet: DataFrame, provinces: DataFrame, population: DataFrame
) -> DataFrame:
    """Roll up monthly province pm2_5 means by region and overall, both unweighted and population-weighted.

    A province's region is taken from its first row in the population cross-tab.
    """
    province_regions = (
        filter_province_rows(sheet)
        .filter("region IS NOT NULL")
        .groupBy("province_name")
        .agg(F.min_by("region", "row_order").alias("region"))
        .join(provinces, "province_name")
        .select("province_id", "region")
    )
    monthly_means = (
        compute_pollutant_means(readings, *year_and_month())
        .filter("pm2_5 IS NOT NULL")
        .join(province_regions, "province_id", "left")
        .join(_counted(get_latest_population(population)), "province_id", "left")
        .fillna({"region": "Unassigned"})
    )
    return (
        monthly_means.groupingSets(
            [["region", "year", "month"], ["year", "month"]], "region", "year", "month"
        )
        .agg(
            F.count("*").alias("provinces"),
            F.avg("pm2_5").alias("avg_pm2_5"),
            F.sum("num_population").alias("people"),
            weighted_mean("pm2_5", "num_population").alias("weighted_pm2_5"),
        )
        .select(F.expr("if(region IS NULL, 'all', 'region')").alias("level"), "*")
        .fillna({"region": "All", "people": 0.0})
    )


def age_group_exposure(
    readings: DataFrame,
    sheet: DataFrame,
    provinces: DataFrame,
    limit: float = YEARLY_PM2_5_LIMIT,
) -> DataFrame:
    """Compute yearly pm2_5 exposure per age group in the cross-tab, and the population exposed above ``limit``."""
    age_group_rows = filter_province_rows(sheet).filter(
        F.lower(F.trim("age_group")) != ALL_AGES.lower()
    )
    province_ids = provinces.groupBy("province_name").agg(
        F.min("province_id").alias("province_id")
    )
    latest_rows = keep_last(
        age_group_rows, ["province_name", "age_group"], ["row_order"]
    ).join(province_ids, "province_name")
    yearly_means = compute_yearly_pm2_5(readings).filter("pm2_5 IS NOT NULL")
    population_over_limit = F.when(
        exceeds(F.col("pm2_5"), limit), F.col("num_population")
    ).otherwise(0.0)
    return (
        _counted(unpivot_years(latest_rows, "province_id", "age_group"))
        .join(yearly_means, ["province_id", "year"])
        .groupBy("age_group", "year")
        .agg(
            F.sum("num_population").alias("people"),
            weighted_mean("pm2_5", "num_population").alias("exposure"),
            F.sum(population_over_limit).alias("people_over_limit"),
        )
    )


def _counted(population: DataFrame) -> DataFrame:
    """Keep rows with a valid, positive population count that can be used as a weight."""
    return population.filter(positive_or_null("num_population").isNotNull())
