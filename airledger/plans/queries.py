"""Load jobs that run on a data directory. All writes go to a scratch warehouse, so every job is a dry run."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.latest import get_latest_readings
from airledger.plans import fetching, load, population, provinces, readings
from airledger.plans.backfill import backfill
from airledger.plans.renumbering import renumber
from airledger.schemas import (
    FEED,
    GAZETTEER,
    POLLUTANTS,
    POPULATION,
    POPULATION_SHEET,
    PROVINCES,
    READINGS,
    RESPONSES,
    RUN_LOG,
    WORKBOOKS,
)
from airledger.settings import DATE_FORMAT, END_DATE, START_DATE, LoadSettings
from airledger.sinks.rejects import RejectStore
from airledger.sinks.warehouse import Warehouse
from airledger.sources.gazetteer import land_gazetteer, read_gazetteer
from airledger.sources.service import ReadingsService, RecordedService
from airledger.sources.tables import read_table, read_tables, table_path
from airledger.sources.transport import RecordedTransport
from airledger.views.publishing import query_views
from airledger.workspace import spread

FIRST_LOAD_SUMMARY_SQL = """
    SELECT province_id, means.province_name, year, month,
           means.avg_air_quality_index, extremes.highest_air_quality_index, means.avg_pm2_5, exposure.total_population
    FROM monthly_avg_pollutants_by_province AS means
    JOIN monthly_regulation_by_province AS extremes USING (province_id, year, month)
    LEFT JOIN exposure_pollutants_by_population AS exposure USING (province_id, year, month)
"""


def run_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw inputs into an empty warehouse and query its views for a summary by province and month.

    Province IDs are reassigned from the gazetteer, so responses are matched by coordinates instead of their old ID.
    """
    warehouse = Warehouse.scratch(spark)
    settings = LoadSettings(
        job_name="first load",
        warehouse=warehouse.location,
        database=warehouse.database,
        gazetteer=land_gazetteer(read_table(spark, data_dir, GAZETTEER)),
        workbooks=table_path(data_dir, WORKBOOKS.name),
        responses=table_path(data_dir, RESPONSES.name),
        match_by="position",
    )
    load.run_load(spark, settings)
    return query_views(warehouse, FIRST_LOAD_SUMMARY_SQL)


def run_scheduled_refresh(
    spark: SparkSession, data_dir: str, job_name: str = "scheduled refresh"
) -> DataFrame:
    """Refresh the configured date range in a populated warehouse and report the effect on each province-month."""
    warehouse = Warehouse.copy_of(
        spark, data_dir, READINGS, PROVINCES, POPULATION, RUN_LOG, fed_by=RESPONSES
    )
    settings = LoadSettings(
        job_name=job_name,
        warehouse=warehouse.location,
        database=warehouse.database,
        responses=table_path(data_dir, RESPONSES.name),
        start_date=START_DATE,
        end_date=END_DATE,
    )
    return load.build_run_report(warehouse, load.run_load(spark, settings))


def run_backfill(
    spark: SparkSession, data_dir: str, service: ReadingsService | None = None
) -> DataFrame:
    """Fetch and insert only the missing hours, then report the remaining gaps by province and month.

    Recorded responses are replayed if no ``service`` is given.
    """
    warehouse = Warehouse.copy_of(
        spark, data_dir, READINGS, PROVINCES, fed_by=RESPONSES
    )
    settings = LoadSettings(
        "backfill", warehouse.location, start_date=START_DATE, end_date=END_DATE
    )
    return backfill(
        warehouse,
        service or RecordedService(read_table(spark, data_dir, RESPONSES)),
        settings,
    )


def build_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gazetteer CSV into the province table and return all provinces with their assigned IDs."""
    csv_dir = land_gazetteer(read_table(spark, data_dir, GAZETTEER))
    return provinces.load_provinces(
        Warehouse.scratch(spark), read_gazetteer(spark, csv_dir)
    )


def upsert_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new gazetteer edition into the province table and report the effect on province IDs."""
    warehouse = Warehouse.copy_of(spark, data_dir, PROVINCES)
    return provinces.merge_gazetteer_edition(
        warehouse, read_table(spark, data_dir, GAZETTEER)
    )


def renumber_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate readings and population to a new gazetteer edition's IDs and report the outcome for each old ID."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, PROVINCES, POPULATION)
    return renumber(warehouse, read_table(spark, data_dir, GAZETTEER))


def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into the population table and return all counts, including those with no province ID."""
    return population.load_population(
        Warehouse.scratch(spark), *read_tables(spark, data_dir, WORKBOOKS, PROVINCES)
    )


def unpivot_population_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cross-tab to one row per province and year, excluding age bands and regional subtotals."""
    counts = population.extract_sheet_counts(
        read_table(spark, data_dir, POPULATION_SHEET)
    )
    matched = population.with_province_ids(
        counts, read_table(spark, data_dir, PROVINCES)
    )
    return matched.select(
        "row_order", "year", "province_id", "province_name", "num_population"
    )


def upsert_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new cross-tab edition into the population table and return the counts before and after."""
    warehouse = Warehouse.copy_of(spark, data_dir, POPULATION)
    return population.merge_sheet_edition(
        warehouse, *read_tables(spark, data_dir, POPULATION_SHEET, PROVINCES)
    )


def plan_fetch_requests(
    spark: SparkSession,
    data_dir: str,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
    province_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build one history request per province and 30-day slice of the date range."""
    locations = fetching.select_locations(
        read_table(spark, data_dir, PROVINCES), province_ids
    )
    return fetching.build_history_slices(
        locations, fetching.FetchWindow.between(start_date, end_date)
    )


def fetch_with_retries(
    spark: SparkSession, data_dir: str, access_key: str | None = "recording"
) -> DataFrame:
    """Replay each recorded request with the retry policy and report its outcome."""
    recorded_responses = read_table(spark, data_dir, RESPONSES)
    requests = recorded_responses.select("request_id").distinct()
    return fetching.fetch_request_outcomes(
        requests, RecordedTransport(recorded_responses), access_key
    )


def fetch_history(
    spark: SparkSession, data_dir: str, service: ReadingsService | None = None
) -> DataFrame:
    """Fetch each province's history for the configured date range. ``service`` defaults to recorded responses."""
    service = service or RecordedService(read_table(spark, data_dir, RESPONSES))
    locations = fetching.select_locations(read_table(spark, data_dir, PROVINCES))
    records = fetching.fetch_records(service, locations, fetching.FetchWindow.between())
    return records.select("province_id", "dt", "aqi", *POLLUTANTS)


def fetch_current(
    spark: SparkSession, data_dir: str, service: ReadingsService | None = None
) -> DataFrame:
    """Fetch each province's current reading. ``service`` defaults to recorded responses."""
    service = service or RecordedService(read_table(spark, data_dir, RESPONSES))
    locations = fetching.select_locations(read_table(spark, data_dir, PROVINCES))
    return service.records(fetching.build_current_requests(locations)).select(
        "province_id", "dt", "aqi", *POLLUTANTS
    )


def fetch_history_and_current(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 6, 3, 12, tzinfo=UTC),
    service: ReadingsService | None = None,
) -> DataFrame:
    """Fetch historical and current readings as of ``run_time``, without deduplicating any overlap."""
    window = fetching.FetchWindow.between(
        end_date=run_time.strftime(DATE_FORMAT), now=run_time
    )
    service = service or fetching.recorded_service_as_of(
        read_table(spark, data_dir, RESPONSES), window.end_epoch
    )
    records = fetching.fetch_records(
        service,
        fetching.select_locations(read_table(spark, data_dir, PROVINCES)),
        window,
    )
    return records.select("province_id", "endpoint", "dt", "aqi", *POLLUTANTS)


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed reading per valid list element of each distinct response, without deduplicating by hour."""
    responses = spread(
        read_table(spark, data_dir, RESPONSES), "response_id"
    ).dropDuplicates(["response_id"])
    valid_readings = readings.extract_response_readings(
        responses, RejectStore.scratch(spark)
    )
    return valid_readings.select("response_id", "position", *READINGS.columns)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the readings table, including corrections of any age, and return the full table."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, fed_by=FEED)
    warehouse.table(READINGS).upsert(
        _get_latest_feed_readings(spark, data_dir, warehouse.rejects)
    )
    return readings.read_stored_readings(warehouse)


def overwrite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the readings table with the latest version of each feed reading and return the full table."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, fed_by=FEED)
    warehouse.table(READINGS).replace(
        _get_latest_feed_readings(spark, data_dir, warehouse.rejects)
    )
    return readings.read_stored_readings(warehouse)


def insert_reading_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed batches to the readings table without updating existing rows. One invalid key rejects a batch."""
    warehouse = Warehouse.copy_of(spark, data_dir, READINGS, fed_by=FEED)
    return readings.insert_batches(warehouse, read_table(spark, data_dir, FEED))


def _get_latest_feed_readings(
    spark: SparkSession, data_dir: str, rejects: RejectStore
) -> DataFrame:
    return get_latest_readings(
        readings.extract_feed_readings(read_table(spark, data_dir, FEED), rejects)
    )
