"""Entry points that fit and apply each model on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from airledger.models import apportionment, forecasts, imputation, levels, patterns
from airledger.schemas import READINGS
from airledger.sources.tables import read_table


def forecast_next_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each province's mean index for next month and for each of the last twelve months."""
    return forecasts.forecast_next_month_index(read_table(spark, data_dir, READINGS))


def forecast_next_day_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast mean pm2_5 one day ahead for each province and day of the test period."""
    return forecasts.forecast_next_day_pm2_5(read_table(spark, data_dir, READINGS))


def predict_missing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the index for readings where it is missing and for readings in the test period."""
    return imputation.predict_missing_index(read_table(spark, data_dir, READINGS))


def impute_missing_pm2_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pm2_5 for readings where it is missing and for readings in the test period."""
    return imputation.impute_missing_pm2_5(read_table(spark, data_dir, READINGS))


def cluster_province_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each province to one of four clusters by pollutant profile."""
    return patterns.cluster_province_profiles(read_table(spark, data_dir, READINGS))


def pollutant_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant loadings of the top three principal components."""
    return patterns.pollutant_principal_components(
        read_table(spark, data_dir, READINGS)
    )


def coverage_adjusted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's index level, adjusted for the months in which it was measured."""
    return levels.coverage_adjusted_levels(read_table(spark, data_dir, READINGS))


def apportion_pollution_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's share of pollution per province and month."""
    return apportionment.apportion_pollution_sources(
        read_table(spark, data_dir, READINGS)
    )
