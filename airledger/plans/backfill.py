"""Backfill gaps in the stored readings without refetching the whole date range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import finite_or_null
from airledger.functions.times import (
    HOURS_PER_DAY,
    from_epoch_seconds,
    hour_bit,
    hour_start,
    year_and_month,
)
from airledger.operators.latest import get_latest_readings
from airledger.plans.fetching import (
    FetchWindow,
    build_history_requests,
    select_locations,
)
from airledger.plans.readings import to_readings
from airledger.quality.coverage import (
    compute_daily_coverage,
    day_number,
    build_gap_slices,
    hour_bounds,
    within_hours,
)
from airledger.schemas import PROVINCE_MONTH, PROVINCES, READINGS
from airledger.settings import LoadSettings
from airledger.sinks.database import Database
from airledger.sinks.keyed_table import KeyedTable
from airledger.sinks.run_log import logged_run
from airledger.sinks.warehouse import Warehouse
from airledger.sources.service import ReadingsService
from airledger.workspace import materialize


def backfill(
    warehouse: Warehouse,
    service: ReadingsService,
    settings: LoadSettings,
    mirror: Database | None = None,
) -> DataFrame:
    """Fetch and insert readings for the missing clock hours in the configured date range.

    Existing rows are never modified. Records for hours that already have a reading are skipped, so reruns are
    idempotent. The mirror is written first because a retry only requests hours missing from the warehouse.

    Returns the missing hours before and after, the inserted row count and the mean pm2_5 per province and month.
    """
    with logged_run(warehouse, settings.job_name, settings.as_logged(), mirror) as run:
        dates = settings.required("start_date"), settings.required("end_date")
        window = FetchWindow.between(*dates, settings.date_format, settings.zone)
        table = warehouse.table(READINGS)
        locations = select_locations(
            warehouse.table(PROVINCES).read(), settings.province_ids
        )
        existing_daily_stats = materialize(
            _aggregate_daily_stats(_read_window_partitions(table, window), window)
        )

        requests = build_history_requests(
            build_gap_slices(
                locations, existing_daily_stats, window, settings.slice_days
            )
        )
        fetched_readings = to_readings(service.records(requests))
        timestamped_readings = fetched_readings.withColumn(
            "created_at", from_epoch_seconds(F.unix_seconds(F.current_timestamp()))
        )
        new_readings = materialize(
            get_latest_readings(
                _filter_to_missing_hours(
                    timestamped_readings, existing_daily_stats, window
                )
            )
        )
        if mirror:
            mirror.load(new_readings, READINGS)
        table.insert(new_readings)
        run.log(f"{new_readings.count()} readings inserted")
    return _build_report(
        _build_province_month_grid(locations, window),
        existing_daily_stats,
        _aggregate_daily_stats(new_readings, window),
    )


def _read_window_partitions(table: KeyedTable, window: FetchWindow) -> DataFrame:
    bounds = F.explode(F.array(*map(hour_start, hour_bounds(window))))
    return table.read_across(table.spark.range(1).select(bounds.alias("date_time")))


def _aggregate_daily_stats(readings: DataFrame, window: FetchWindow) -> DataFrame:
    pm2_5_aggs = F.sum(finite_or_null("pm2_5")).alias("pm2_5_sum"), F.count(
        finite_or_null("pm2_5")
    ).alias("pm2_5_count")
    return compute_daily_coverage(
        readings, window, F.count("*").alias("readings"), *pm2_5_aggs
    )


def _filter_to_missing_hours(
    readings: DataFrame, existing_daily_stats: DataFrame, window: FetchWindow
) -> DataFrame:
    return (
        readings.filter(within_hours(window))
        .select("*", day_number())
        .join(
            existing_daily_stats.select("province_id", "day", "covered"),
            ["province_id", "day"],
            "left",
        )
        .filter(F.coalesce("covered", F.lit(0)).bitwiseAND(hour_bit()) == 0)
    )


def _build_province_month_grid(locations: DataFrame, window: FetchWindow) -> DataFrame:
    """Return one row per province and month, with the number of ``hours`` that fall within the window."""
    first_hour, end_hour = hour_bounds(window)
    first_month, last_month = (
        F.trunc(hour_start(hour).cast("date"), "month")
        for hour in (first_hour, end_hour)
    )
    overlap_start = F.greatest(F.unix_date("first_day") * HOURS_PER_DAY, first_hour)
    overlap_end = F.least(
        F.unix_date(F.add_months("first_day", 1)) * HOURS_PER_DAY, end_hour
    )
    province_months = locations.withColumn(
        "first_day",
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
    )
    return province_months.select(
        "province_id",
        *year_and_month("first_day"),
        (overlap_end - overlap_start).alias("hours"),
    ).filter("hours > 0")


def _build_report(
    province_months: DataFrame,
    existing_daily_stats: DataFrame,
    new_daily_stats: DataFrame,
) -> DataFrame:
    """Build the monthly report. Existing and new hours are disjoint, so their stats are summed without a table rescan."""
    daily_stats = existing_daily_stats.withColumn("is_new", F.lit(False)).union(
        new_daily_stats.withColumn("is_new", F.lit(True))
    )
    monthly_totals = (
        daily_stats.withColumn("date", F.date_from_unix_date("day"))
        .groupBy("province_id", *year_and_month("date"))
        .agg(
            F.expr("sum(bit_count(covered)) FILTER (WHERE NOT is_new)").alias(
                "covered_before"
            ),
            F.expr("sum(bit_count(covered))").alias("covered_after"),
            F.expr("sum(readings) FILTER (WHERE is_new)").alias("inserted"),
            F.try_divide(F.sum("pm2_5_sum"), F.sum("pm2_5_count")).alias("avg_pm2_5"),
        )
    )
    return (
        province_months.join(monthly_totals, list(PROVINCE_MONTH), "left")
        .fillna(0, ["covered_before", "covered_after", "inserted"])
        .selectExpr(
            *PROVINCE_MONTH,
            "int(hours - covered_before) AS missing_before",
            "inserted",
            "int(hours - covered_after) AS missing_after",
            "avg_pm2_5",
        )
    )
