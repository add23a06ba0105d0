"""Run the monthly views on a data directory. Any tables or views are created in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.latest import get_latest_readings
from airledger.plans.readings import extract_feed_readings
from airledger.schemas import FEED, POPULATION, PROVINCES, READINGS, TableSpec
from airledger.session import new_session
from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import read_table, read_tables
from airledger.views.monthly import (
    compute_control_totals,
    evaluate_view,
    materialize_views,
)
from airledger.views.publishing import publish, query_views
from airledger.views.rollup import (
    EXACT_TOTAL_COLUMNS,
    MONTHLY_ROLLUP,
    build_refresh_report,
    refresh_rollup,
    rollup_by_month,
)

MONTHLY_OVERVIEW_SQL = """
    SELECT province_id, means.province_name, year, month,
           means.avg_air_quality_index, extremes.highest_air_quality_index, trend.air_quality_prev_month,
           means.avg_pm2_5, exposure.avg_pm2_5 AS pm2_5_per_head
    FROM monthly_avg_pollutants_by_province AS means
    JOIN monthly_regulation_by_province AS extremes USING (province_id, year, month)
    JOIN air_quality_trend_next_month AS trend USING (province_id, year, month)
    LEFT JOIN exposure_pollutants_by_population AS exposure USING (province_id, year, month)
"""
ALL_VIEWS_SQL = """
    SELECT province_id, means.province_name, year, month, means.avg_pm2_5, extremes.lowest_air_quality_index,
           ranks.rank_pm2_5, trend.air_quality_prev_month, exposure.total_population
    FROM monthly_avg_pollutants_by_province AS means
    JOIN monthly_regulation_by_province AS extremes USING (province_id, year, month)
    JOIN monthly_rank_pollutants_by_provinces AS ranks USING (province_id, year, month)
    JOIN air_quality_trend_next_month AS trend USING (province_id, year, month)
    LEFT JOIN exposure_pollutants_by_population AS exposure USING (province_id, year, month)
"""


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly views' base aggregates: count, averages, min/max index and totals per province and month."""
    return rollup_by_month(read_table(spark, data_dir, READINGS)).drop(
        *EXACT_TOTAL_COLUMNS
    )


def monthly_avg_pollutants_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average index and concentrations per province and calendar month."""
    return _evaluate_monthly_view(
        spark, data_dir, "monthly_avg_pollutants_by_province", PROVINCES
    )


def monthly_regulation_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, maximum and minimum index per province and calendar month."""
    return _evaluate_monthly_view(
        spark, data_dir, "monthly_regulation_by_province", PROVINCES
    )


def monthly_rank_pollutants_by_provinces(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each province's monthly total and rank per pollutant. Totals are not normalized by reading count."""
    return _evaluate_monthly_view(
        spark, data_dir, "monthly_rank_pollutants_by_provinces", PROVINCES
    )


def air_quality_trend_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's average index for each month and its previous month with readings (not a forecast)."""
    return _evaluate_monthly_view(
        spark, data_dir, "air_quality_trend_next_month", PROVINCES
    )


def exposure_pollutants_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's monthly average concentrations per capita, using the latest population year."""
    return _evaluate_monthly_view(
        spark, data_dir, "exposure_pollutants_by_population", POPULATION
    )


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three source tables, publish the monthly views, and run a query that joins four of them."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, PROVINCES, POPULATION)
    publish(warehouse)
    return query_views(warehouse, MONTHLY_OVERVIEW_SQL)


def reopen_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views in one session, upsert the feed in a second, and query all five views in a third.

    The later sessions receive only the warehouse location, and each registers it as a new database.
    """
    warehouse = Warehouse.copy_of(
        spark, data_dir, READINGS, PROVINCES, POPULATION, fed_by=FEED
    )
    publish(warehouse)

    reopened_warehouse = Warehouse.open(new_session(spark), warehouse.location)
    feed_readings = extract_feed_readings(
        read_table(reopened_warehouse.spark, data_dir, FEED), reopened_warehouse.rejects
    )
    reopened_warehouse.table(READINGS).upsert(get_latest_readings(feed_readings))

    return query_views(
        Warehouse.open(new_session(spark), warehouse.location), ALL_VIEWS_SQL
    )


def materialize_monthly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize all five views and return each table's row count and control total by month."""
    tables = read_tables(spark, data_dir, READINGS, PROVINCES, POPULATION)
    return compute_control_totals(materialize_views(Warehouse.scratch(spark), *tables))


def refresh_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rollup, upsert the feed, and refresh the rollup incrementally; ``refreshed`` flags recomputed rows."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, fed_by=FEED)
    warehouse.table(MONTHLY_ROLLUP).append(monthly_rollup(spark, data_dir))

    feed_readings = extract_feed_readings(
        read_table(spark, data_dir, FEED), warehouse.rejects
    )
    upserted = warehouse.table(READINGS).upsert(get_latest_readings(feed_readings))
    refresh_rollup(warehouse, upserted)
    return build_refresh_report(warehouse, upserted)


def _evaluate_monthly_view(
    spark: SparkSession, data_dir: str, name: str, dimension: TableSpec
) -> DataFrame:
    tables = {dimension.name: read_table(spark, data_dir, dimension)}
    return evaluate_view(
        name, rollup_by_month(read_table(spark, data_dir, READINGS)), **tables
    )
