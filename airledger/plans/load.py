"""End-to-end load job: a single entry point for the initial load and subsequent refreshes."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import year_and_month
from airledger.operators.latest import get_latest_readings
from airledger.plans.fetching import (
    FetchWindow,
    select_locations,
    build_window_requests,
)
from airledger.plans.population import load_population
from airledger.plans.provinces import load_provinces
from airledger.plans.readings import extract_response_readings
from airledger.schemas import (
    INDEX,
    POPULATION,
    PROVINCE_MONTH,
    PROVINCES,
    READINGS,
    RESPONSES,
    RUN_LOG,
    TableSpec,
)
from airledger.settings import MATCH_COLUMNS, LoadSettings, Secrets
from airledger.sinks.database import Database
from airledger.sinks.keyed_table import KeyedTable
from airledger.sinks.run_log import Run, logged_run
from airledger.sinks.warehouse import Warehouse, estimate_bucket_count
from airledger.sources.gazetteer import read_gazetteer
from airledger.sources.service import RemoteService
from airledger.sources.transport import HttpTransport, Transport
from airledger.sources.workbooks import read_workbooks
from airledger.views.publishing import publish
from airledger.views.rollup import rollup_by_month
from airledger.workspace import run_concurrently, path_exists, spread

LOAD_COUNTS = TableSpec(
    name="load_counts",
    columns={
        "job_name": "string",
        "run_id": "bigint",
        "province_id": "bigint",
        "year": "int",
        "month": "int",
        "inserted": "bigint",
        "updated": "bigint",
    },
    key=("job_name", "run_id", *PROVINCE_MONTH),
)


def run_load(
    spark: SparkSession,
    settings: LoadSettings,
    secrets: Secrets | None = None,
    transport: Transport | None = None,
    now: datetime | None = None,
) -> Run:
    """Run and log a load: create missing tables, seed empty dimensions, upsert readings and publish missing views.

    Every step is idempotent, so a failed run can be retried with the same call. ``transport``
    overrides the default HTTP transport, and ``now`` overrides the current time used to validate dates.
    """
    secrets = secrets or Secrets()
    warehouse = open_warehouse(spark, settings)
    mirror = open_mirror(spark, settings, secrets)
    with logged_run(warehouse, settings.job_name, settings.as_logged(), mirror) as run:
        window = get_fetch_window(settings, now)
        service = (
            None
            if settings.responses
            else build_remote_service(settings, secrets, transport)
        )
        provinces = warehouse.table(PROVINCES)
        if _should_load_dimension(provinces, settings.gazetteer, run):
            load_provinces(
                warehouse,
                read_gazetteer(spark, settings.gazetteer),
                settings.provinces_at_centroid,
            )

        def seed_population() -> None:
            if _should_load_dimension(
                warehouse.table(POPULATION), settings.workbooks, run
            ):
                load_population(
                    warehouse,
                    read_workbooks(spark, settings.workbooks),
                    provinces.read(),
                )

        def load_readings() -> None:
            upserted = warehouse.table(READINGS).upsert(
                _get_incoming_readings(warehouse, settings, window, service)
            )
            run.log("Readings upserted")
            warehouse.table(LOAD_COUNTS).append(
                _count_inserts_and_updates(upserted, run)
            )
            if mirror:
                mirror.load(upserted, READINGS)

        run_concurrently(spark, seed_population, load_readings)
        if mirror:
            _seed_mirror(warehouse, mirror)
        run.log(f"Views in place: {', '.join(publish(warehouse, settings.views))}")
    return run


def build_run_report(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the reading count and means for each stored province-month, with the insert and update counts of ``run``."""
    run_filter = (F.col("job_name") == run.job_name) & (F.col("run_id") == run.run_id)
    return (
        rollup_by_month(warehouse.table(READINGS).read())
        .join(
            warehouse.table(LOAD_COUNTS).read().filter(run_filter),
            list(PROVINCE_MONTH),
            "left",
        )
        .select(
            *PROVINCE_MONTH,
            "readings",
            "inserted",
            "updated",
            f"avg_{INDEX}",
            "avg_pm2_5",
        )
        .fillna(0, ["inserted", "updated"])
    )


def open_warehouse(spark: SparkSession, settings: LoadSettings) -> Warehouse:
    """Open the configured warehouse, creating its three data tables and the run log if they do not exist."""
    has_landed_responses = settings.responses and path_exists(spark, settings.responses)
    num_buckets = settings.buckets or (
        estimate_bucket_count(_read_landed_responses(spark, settings))
        if has_landed_responses
        else 1
    )
    warehouse = Warehouse(spark, settings.warehouse, settings.database, num_buckets)
    for spec in (PROVINCES, POPULATION, READINGS, RUN_LOG):
        warehouse.table(spec)
    return warehouse


def open_mirror(
    spark: SparkSession, settings: LoadSettings, secrets: Secrets
) -> Database | None:
    """Return the relational mirror database, or None if it is not configured."""
    if settings.mirror_url is None:
        return None
    return Database(
        spark, settings.mirror_url, secrets.mirror_login, settings.chunk_size
    )


def get_fetch_window(
    settings: LoadSettings, now: datetime | None = None
) -> FetchWindow | None:
    """Return the configured date range, which is optional only when loading landed responses."""
    if settings.responses and settings.start_date is None:
        return None
    dates = settings.required("start_date"), settings.required("end_date")
    return FetchWindow.between(*dates, settings.date_format, settings.zone, now)


def build_remote_service(
    settings: LoadSettings, secrets: Secrets, transport: Transport | None = None
) -> RemoteService:
    """Build the readings service client, using HTTP unless another transport is given."""
    transport = transport or HttpTransport(
        settings.required("service_url"),
        settings.max_concurrent_requests,
        settings.max_requests_per_second,
    )
    return RemoteService(transport, secrets.access_key)


def own_responses(
    warehouse: Warehouse, settings: LoadSettings, landed: DataFrame
) -> DataFrame:
    """Filter the landed responses to the configured provinces and assign this warehouse's province ids."""
    locations = select_locations(
        warehouse.table(PROVINCES).read(), settings.province_ids
    )
    join_keys = list(MATCH_COLUMNS[settings.match_by])
    replaced_columns = [name for name in locations.columns if name not in join_keys]
    return (
        landed.drop(*replaced_columns)
        .join(locations, join_keys)
        .select(*RESPONSES.columns)
    )


def _should_load_dimension(dimension: KeyedTable, source: str | None, run: Run) -> bool:
    """Check that the dimension is empty and has a source. Reloading it could change the ids that readings reference."""
    if not dimension.is_empty():
        return False
    if source is None:
        run.log(
            f"Table {dimension.spec.name} is empty, and no source is set for it",
            logging.WARNING,
        )
        return False
    run.log(f"Filling {dimension.spec.name} from {source}")
    return True


def _get_incoming_readings(
    warehouse: Warehouse,
    settings: LoadSettings,
    window: FetchWindow | None,
    service: RemoteService | None,
) -> DataFrame:
    """Return the latest version of each requested reading, from the service if given or else from landed responses."""
    if service:
        locations = select_locations(
            warehouse.table(PROVINCES).read(), settings.province_ids
        )
        responses = service.responses(
            build_window_requests(locations, window, settings.slice_days),
            warehouse.rejects,
        )
    else:
        responses = own_responses(
            warehouse,
            settings,
            spread(_read_landed_responses(warehouse.spark, settings), "response_id"),
        )
    readings = extract_response_readings(responses, warehouse.rejects)
    return get_latest_readings(
        readings.filter(window.covers_record()) if window else readings
    )


def _read_landed_responses(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    return spark.read.schema(RESPONSES.ddl).parquet(settings.responses)


def _count_inserts_and_updates(upserted: DataFrame, run: Run) -> DataFrame:
    """Count the inserted and updated readings per province-month."""
    return (
        upserted.groupBy("province_id", *year_and_month())
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(action)
                for action in ("inserted", "updated")
            )
        )
        .withColumns({"job_name": F.lit(run.job_name), "run_id": F.lit(run.run_id)})
    )


def _seed_mirror(warehouse: Warehouse, mirror: Database) -> None:
    for spec in (PROVINCES, POPULATION):
        mirror.create_table(spec)
        if mirror.count(spec.name) == 0:
            mirror.load(warehouse.table(spec).read(), spec)
