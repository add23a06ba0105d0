"""Build requests, one per province and time slice, and send them to the readings service."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import SECONDS_PER_DAY, from_epoch_seconds
from airledger.operators.latest import keep_last
from airledger.schemas import ROW_VERSION
from airledger.settings import DATE_FORMAT, END_DATE, SLICE_DAYS, START_DATE
from airledger.sources.responses import parse_bodies
from airledger.sources.service import ReadingsService, RecordedService
from airledger.sources.transport import Transport, send_requests


@dataclass(frozen=True)
class FetchWindow:
    """An inclusive time range in epoch seconds, with a flag to also fetch the current reading."""

    start_epoch: int
    end_epoch: int
    with_current: bool = False

    @classmethod
    def between(
        cls,
        start_date: str = START_DATE,
        end_date: str = END_DATE,
        date_format: str = DATE_FORMAT,
        timezone: str = "UTC",
        now: datetime | None = None,
    ) -> Self:
        """Create a window between two dates at midnight in ``timezone``, ending at ``now`` if the end date is today.

        Raises:
            ValueError: if a date is malformed, or the end date is in the future or before the start date.
        """
        local_tz = ZoneInfo(timezone)
        now = (now or datetime.now(UTC)).astimezone(local_tz)
        start, end = (
            datetime.strptime(date_str, date_format).replace(tzinfo=local_tz)
            for date_str in (start_date, end_date)
        )
        if end.date() > now.date():
            raise ValueError(f"The end date {end_date} lies in the future")
        if end < start:
            raise ValueError(
                f"The end date {end_date} lies before the start date {start_date}"
            )
        ends_today = end.date() == now.date()
        return cls(
            int(start.timestamp()),
            int((now if ends_today else end).timestamp()),
            ends_today,
        )

    def covers_record(self) -> Column:
        """Return a predicate for records in the window. A current reading may be timestamped just after its end."""
        is_requested_current = F.lit(self.with_current) & (
            F.col("endpoint") == "current"
        )
        return (F.col("dt") >= self.start_epoch) & (
            (F.col("dt") <= self.end_epoch) | is_requested_current
        )


@dataclass(frozen=True)
class PollSchedule:
    """A schedule of polls in ``(after_epoch, last_epoch]``. Each requests its own interval plus a look-back period."""

    after_epoch: int
    last_epoch: int
    interval: int
    look_back_seconds: int

    def window(self) -> FetchWindow:
        """Return the fetch window spanning all polls."""
        return FetchWindow(
            self.after_epoch - self.look_back_seconds,
            self.last_epoch,
            with_current=True,
        )


def select_locations(
    provinces: DataFrame, province_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return the ids and coordinates of the given provinces, or of all provinces if ``province_ids`` is None."""
    locations = provinces.select("province_id", "lat", "long")
    return (
        locations
        if province_ids is None
        else locations.filter(F.col("province_id").isin(list(province_ids)))
    )


def build_history_slices(
    locations: DataFrame, window: FetchWindow, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Split the window into slices per location to limit response size. Adjacent slices share a boundary timestamp."""
    slice_seconds = slice_days * SECONDS_PER_DAY
    last_slice = max(0, (window.end_epoch - window.start_epoch - 1) // slice_seconds)
    slice_start = (
        F.lit(window.start_epoch) + F.col("slice_no").cast("bigint") * slice_seconds
    )
    return locations.select(
        "province_id",
        F.explode(F.sequence(F.lit(0), F.lit(last_slice))).alias("slice_no"),
        "lat",
        "long",
    ).withColumns(
        {
            "start_epoch": slice_start,
            "end_epoch": F.least(slice_start + slice_seconds, F.lit(window.end_epoch)),
        }
    )


def build_history_requests(slices: DataFrame) -> DataFrame:
    """Build one history request per location and time slice."""
    return _to_requests(slices, "history")


def build_current_requests(locations: DataFrame) -> DataFrame:
    """Build one current-reading request per location."""
    null_epoch = F.lit(None).cast("bigint")
    return _to_requests(
        locations.withColumns({"start_epoch": null_epoch, "end_epoch": null_epoch}),
        "current",
    )


def build_window_requests(
    locations: DataFrame, window: FetchWindow, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Build all requests needed to cover the window for each location."""
    history_requests = build_history_requests(
        build_history_slices(locations, window, slice_days)
    )
    return (
        history_requests.unionByName(build_current_requests(locations))
        if window.with_current
        else history_requests
    )


def build_poll_requests(locations: DataFrame, schedule: PollSchedule) -> DataFrame:
    """Build a history request and a current request per location and poll, with the poll time as ``asked_at``."""
    sequence_args = (
        schedule.after_epoch + schedule.interval,
        schedule.last_epoch,
        schedule.interval,
    )
    polls = locations.withColumn(
        "end_epoch",
        F.explode(F.sequence(*(F.lit(arg).cast("bigint") for arg in sequence_args))),
    )
    time_ranges = polls.withColumn(
        "start_epoch",
        F.col("end_epoch") - schedule.interval - schedule.look_back_seconds,
    )
    requests = _to_requests(time_ranges, "history").union(
        _to_requests(time_ranges, "current")
    )
    return requests.withColumn("asked_at", F.col("end_epoch"))


def fetch_records(
    service: ReadingsService,
    locations: DataFrame,
    window: FetchWindow,
    slice_days: int = SLICE_DAYS,
) -> DataFrame:
    """Fetch the records for all locations, deduplicating those returned by overlapping slices."""
    records = service.records(build_window_requests(locations, window, slice_days))
    return keep_last(records, ["province_id", "endpoint", "dt"], [ROW_VERSION])


def fetch_request_outcomes(
    requests: DataFrame, transport: Transport, access_key: str | None
) -> DataFrame:
    """Send the requests and return the attempt count, final status, outcome and record count of each."""
    return parse_bodies(send_requests(requests, transport, access_key)).select(
        "request_id",
        F.col("attempt").alias("tries"),
        "status_code",
        F.expr("if(outcome = 'retryable', 'exhausted', outcome)").alias("outcome"),
        F.array_size("elements").alias("records"),
    )


def recorded_service_as_of(responses: DataFrame, epoch: int) -> RecordedService:
    """Return a service that replays the responses fetched at or before ``epoch``."""
    return RecordedService(
        responses.filter(F.col("fetched_at") <= from_epoch_seconds(F.lit(epoch)))
    )


def _to_requests(time_ranges: DataFrame, endpoint: str) -> DataFrame:
    """Add the endpoint and a deterministic ``request_id`` hashed from the request parameters."""
    requests = time_ranges.select(
        "province_id",
        "lat",
        "long",
        F.lit(endpoint).alias("endpoint"),
        "start_epoch",
        "end_epoch",
    )
    return requests.select(F.xxhash64(*requests.columns).alias("request_id"), "*")
