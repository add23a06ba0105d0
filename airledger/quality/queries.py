"""Run the data-quality checks on a data directory with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from airledger.quality import (
    coverage,
    dimensions,
    feed,
    gazetteer,
    population,
    readings,
)
from airledger.schemas import (
    FEED,
    GAZETTEER,
    POPULATION,
    POPULATION_SHEET,
    PROVINCES,
    READINGS,
    WORKBOOKS,
)
from airledger.sinks.warehouse import Warehouse
from airledger.sources.feed import get_latest_feed_readings
from airledger.sources.tables import read_table, read_tables, read_verified_table


def check_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the eight dimension checks. Raise an error on a missing table or schema mismatch."""
    tables = [
        read_verified_table(spark, data_dir, spec)
        for spec in (PROVINCES, POPULATION, READINGS)
    ]
    return dimensions.count_dimension_violations(*tables)


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed reading as new, unchanged or corrected, and count the values an upsert would set to null."""
    incoming = get_latest_feed_readings(read_table(spark, data_dir, FEED))
    return feed.classify_incoming_changes(
        incoming, read_table(spark, data_dir, READINGS)
    )


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each feed reading, which upserts do not preserve."""
    return feed.build_version_history(read_table(spark, data_dir, FEED))


def approx_feed_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries, then use them to compare deliveries with approximate distinct readings per fetch day."""
    summary_table = Warehouse.scratch(spark).table(feed.DAILY_FETCHES)
    summary_table.upsert(
        feed.summarize_daily_fetches(read_table(spark, data_dir, FEED))
    )
    return feed.estimate_cumulative_redundancy(summary_table.read())


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and valid values per province and measure."""
    return readings.profile_readings(read_table(spark, data_dir, READINGS))


def flag_pollutant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pollutant values that are high outliers for their province and month."""
    return readings.flag_pollutant_spikes(read_table(spark, data_dir, READINGS))


def find_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a province reported the same concentration for several hours."""
    return readings.find_stuck_values(read_table(spark, data_dir, READINGS))


def find_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in the configured date range for which a province has no readings."""
    return coverage.find_coverage_gaps(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history requests for the missing hours in the configured date range."""
    return coverage.plan_backfill_requests(
        *read_tables(spark, data_dir, READINGS, PROVINCES)
    )


def find_stray_subdistricts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-districts whose coordinates are outliers within their province."""
    return gazetteer.find_outlier_subdistricts(read_table(spark, data_dir, GAZETTEER))


def reconcile_population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-tab totals that do not equal the sum of their age bands or provinces."""
    return population.reconcile_population_totals(
        read_table(spark, data_dir, POPULATION_SHEET)
    )


def match_province_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched cross-tab province name with its closest fuzzy match."""
    return population.match_province_names(
        *read_tables(spark, data_dir, POPULATION_SHEET, PROVINCES)
    )


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's row count and year range, and whether it is unreadable or a duplicate."""
    return population.audit_workbooks(read_table(spark, data_dir, WORKBOOKS))


def compare_population_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare population counts across the three sources by province and year."""
    tables = read_tables(
        spark, data_dir, POPULATION_SHEET, WORKBOOKS, PROVINCES, POPULATION
    )
    return population.compare_population_editions(*tables)
