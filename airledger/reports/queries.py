"""Entry points that run each report against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from airledger.reports import audit, distributions, exposure, hourly, spatial, trends
from airledger.schemas import (
    GAZETTEER,
    POPULATION,
    POPULATION_SHEET,
    PROVINCES,
    READINGS,
    RUN_LOG,
)
from airledger.sources.tables import read_table, read_tables
from airledger.workspace import spread


def best_and_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest and lowest mean AQI per province and year."""
    return trends.best_and_worst_month(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def regulation_priority_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provinces in the five worst ranks each month, and how long each has ranked there."""
    return trends.regulation_priority_provinces(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def project_next_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each province's monthly mean AQI trend to the next month."""
    return trends.project_next_month_trend(read_table(spark, data_dir, READINGS))


def national_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean AQI across provinces, and how many improved or worsened."""
    return trends.national_monthly_trend(read_table(spark, data_dir, READINGS))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly means with the previous year and the seasonal baseline, per province and pollutant."""
    return trends.year_over_year_change(read_table(spark, data_dir, READINGS))


def seasonal_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a significant multi-year trend per province and pollutant, and estimate its yearly slope."""
    return trends.seasonal_trend_test(read_table(spark, data_dir, READINGS))


def monthly_avg_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly means per province in UTC+7, and count the readings that fall in a different UTC month."""
    return trends.monthly_avg_local_time(read_table(spark, data_dir, READINGS))


def daily_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage, means of hourly means, and peaks per province and day."""
    return hourly.daily_air_quality(read_table(spark, data_dir, READINGS))


def rolling_pollutant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour particulate means and 8-hour ozone mean per province and hour."""
    return hourly.rolling_pollutant_means(read_table(spark, data_dir, READINGS))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pm2_5 per province, interpolating gaps of up to three hours."""
    return hourly.fill_short_gaps(read_table(spark, data_dir, READINGS))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, peaks and recovery status of each run of three or more poor-AQI hours in a province."""
    return hourly.pollution_episodes(read_table(spark, data_dir, READINGS))


def index_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours at each AQI level per province and year."""
    return hourly.index_level_shares(*read_tables(spark, data_dir, READINGS, PROVINCES))


def population_weighted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's population-weighted mean concentration for 2018 to 2020."""
    return exposure.population_weighted_exposure(
        *read_tables(spark, data_dir, READINGS, POPULATION)
    )


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days and person-days above the daily pm2_5 limit per province and year."""
    return exposure.exceedance_days(*read_tables(spark, data_dir, READINGS, POPULATION))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly pm2_5 by region and overall."""
    return exposure.regional_rollup(
        *read_tables(spark, data_dir, READINGS, POPULATION_SHEET, PROVINCES, POPULATION)
    )


def age_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pm2_5 exposure and the population exposed above the yearly limit, per age group and year."""
    return exposure.age_group_exposure(
        *read_tables(spark, data_dir, READINGS, POPULATION_SHEET, PROVINCES)
    )


def yearly_pollutant_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, upper percentiles and maximum per province, year and pollutant."""
    return distributions.yearly_pollutant_percentiles(
        read_table(spark, data_dir, READINGS)
    )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles per pollutant and period."""
    return distributions.approx_pollutant_quantiles(
        read_table(spark, data_dir, READINGS)
    )


def weekly_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekday and weekend hour-of-day profiles per province and pollutant."""
    return distributions.weekly_cycle_profile(read_table(spark, data_dir, READINGS))


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation of each pollutant pair per province."""
    return distributions.pollutant_correlations(
        spread(read_table(spark, data_dir, READINGS), "date_time")
    )


def sample_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of up to ten readings per province and month."""
    return distributions.sample_readings_by_month(read_table(spark, data_dir, READINGS))


def province_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each province's sub-districts in the gazetteer."""
    return spatial.province_centroids(read_table(spark, data_dir, GAZETTEER))


def province_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each province's sub-districts in the gazetteer."""
    return spatial.province_median_centres(read_table(spark, data_dir, GAZETTEER))


def subdistrict_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly pm2_5 per sub-district from the three nearest provinces."""
    readings, gazetteer, provinces = read_tables(
        spark, data_dir, READINGS, GAZETTEER, PROVINCES
    )
    return spatial.subdistrict_estimates(
        readings, spread(gazetteer, "row_order"), provinces
    )


def neighbour_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pm2_5 cross-correlation for each pair of neighbouring provinces and each lag."""
    return spatial.neighbour_lag_correlation(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def pollution_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month's polluted provinces to contiguous hotspots."""
    return spatial.pollution_hotspots(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def estimate_unmonitored_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly pm2_5 per province, estimating missing values from its neighbours."""
    return spatial.estimate_unmonitored_provinces(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, outcome and consecutive failure count of each logged run."""
    return audit.run_outcomes(read_table(spark, data_dir, RUN_LOG))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs and affected jobs per error message."""
    return audit.run_failure_causes(read_table(spark, data_dir, RUN_LOG))


def readings_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings loaded by each logged run, and flag failed runs."""
    return audit.attribute_readings_to_runs(
        *read_tables(spark, data_dir, READINGS, RUN_LOG)
    )
