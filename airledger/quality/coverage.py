"""Find missing hours in the configured date range and plan requests to backfill them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_bit,
    hour_start,
)
from airledger.plans.fetching import FetchWindow, select_locations
from airledger.settings import END_DATE, SLICE_DAYS, START_DATE


def hour_bounds(window: FetchWindow) -> tuple[Column, Column]:
    """Return the window's start (inclusive) and end (exclusive) as hours since the epoch, rounded down."""
    return F.lit(window.start_epoch // SECONDS_PER_HOUR), F.lit(
        window.end_epoch // SECONDS_PER_HOUR
    )


def within_hours(window: FetchWindow) -> Column:
    """Return a predicate that matches readings within the window's hour bounds."""
    start_time, end_time = map(hour_start, hour_bounds(window))
    return (F.col("date_time") >= start_time) & (F.col("date_time") < end_time)


def day_number() -> Column:
    """Return a reading's ``day`` as days since the epoch."""
    return F.unix_date(F.col("date_time").cast("date")).alias("day")


def compute_daily_coverage(
    readings: DataFrame, window: FetchWindow, *extra_aggs: Column
) -> DataFrame:
    """Compute a ``covered`` bitmask of hours with readings, plus ``extra_aggs``, per province and day in the window."""
    in_window = readings.filter(within_hours(window))
    return in_window.groupBy("province_id", day_number()).agg(
        F.bit_or(hour_bit()).alias("covered"), *extra_aggs
    )


def compute_gap_ranges(
    locations: DataFrame, daily_coverage: DataFrame, window: FetchWindow
) -> DataFrame:
    """Return each location's maximal ranges of missing hours as ``[gap_start, gap_end)`` in epoch hours.

    Of the hours from :func:`compute_daily_coverage`, only the boundaries of each covered run are sorted.
    """
    start_hour, end_hour = hour_bounds(window)
    boundaries = (
        daily_coverage.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .selectExpr(
            "province_id",
            f"day * {HOURS_PER_DAY} + bit AS hour",
            "getbit(covered & ~shiftleft(covered, 1), bit) = 1 AS begins_run",
            "getbit(covered & ~shiftright(covered, 1), bit) = 1 AS ends_run",
        )
        .filter("begins_run OR ends_run")
        .drop("ends_run")
    )
    # Add a covered sentinel hour just after the range to close each province's trailing gap.
    with_sentinels = boundaries.union(
        locations.select("province_id", end_hour, F.lit(True))
    )
    hour_after_previous = (
        F.lag("hour").over(Window.partitionBy("province_id").orderBy("hour")) + 1
    )
    return (
        with_sentinels.withColumn(
            "gap_start", F.coalesce(hour_after_previous, start_hour)
        )
        .filter("begins_run AND gap_start < hour")
        .selectExpr("province_id", "gap_start", "hour AS gap_end")
        .join(locations, "province_id")
    )


def find_coverage_gaps(
    readings: DataFrame,
    provinces: DataFrame,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Find each province's ranges of consecutive hours without readings within the date range."""
    window = FetchWindow.between(start_date, end_date)
    return compute_gap_ranges(
        select_locations(provinces), compute_daily_coverage(readings, window), window
    ).select(
        "province_id",
        hour_start(F.col("gap_start")).alias("gap_start"),
        hour_start(F.col("gap_end")).alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start")).alias("missing_hours"),
    )


def plan_backfill_requests(
    readings: DataFrame,
    provinces: DataFrame,
    start_date: str = START_DATE,
    end_date: str = END_DATE,
) -> DataFrame:
    """Build one history request per province and 30-day slice with gaps, trimmed to the span of its missing hours."""
    window = FetchWindow.between(start_date, end_date)
    return build_gap_slices(
        select_locations(provinces), compute_daily_coverage(readings, window), window
    )


def build_gap_slices(
    locations: DataFrame,
    daily_coverage: DataFrame,
    window: FetchWindow,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Return the count of missing hours and the time range spanning them, per location and window slice."""
    base_hour = window.start_epoch // SECONDS_PER_HOUR
    slice_hours = slice_days * HOURS_PER_DAY
    slice_numbers = F.expr(
        f"sequence(int((gap_start - {base_hour}) DIV {slice_hours}), int((gap_end - 1 - {base_hour}) DIV {slice_hours}))"
    )
    clipped_start = F.greatest(
        "gap_start", base_hour + F.col("slice_no") * slice_hours
    ).cast("bigint")
    clipped_end = F.least(
        "gap_end", base_hour + (F.col("slice_no") + 1) * slice_hours
    ).cast("bigint")
    return (
        compute_gap_ranges(locations, daily_coverage, window)
        .withColumn("slice_no", F.explode(slice_numbers))
        .groupBy("province_id", "slice_no", "lat", "long")
        .agg(
            (F.min(clipped_start) * SECONDS_PER_HOUR).alias("start_epoch"),
            (F.max(clipped_end) * SECONDS_PER_HOUR - 1).alias("end_epoch"),
            F.sum(clipped_end - clipped_start).alias("missing_hours"),
        )
    )
