"""Poll the readings service for all provinces as a stream with checkpointed offsets."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    to_epoch_micros,
    floor_div,
)
from airledger.operators.latest import keep_last, get_latest_readings
from airledger.plans.fetching import (
    PollSchedule,
    select_locations,
    build_poll_requests,
    build_window_requests,
)
from airledger.plans.readings import extract_response_readings
from airledger.schemas import PROVINCES, READINGS, ROW_VERSION
from airledger.settings import LOOK_BACK_SECONDS, REFRESH_SECONDS, SLICE_DAYS
from airledger.sinks.database import Database
from airledger.sinks.rejects import RejectStore
from airledger.sinks.run_log import logged_run
from airledger.sinks.warehouse import Warehouse
from airledger.sources.poll_clock import PollClock
from airledger.sources.service import RemoteService
from airledger.sources.transport import RequestLimits
from airledger.streaming.runner import REPLAY_DELIVERIES, progress_folder
from airledger.workspace import materialize, spread

# Replay runs much faster than real time, so it needs a higher rate limit.
REPLAY_LIMITS = RequestLimits(concurrent=8, per_second=100_000)


class PollSource(Protocol):
    """Interface for sources that can be polled for readings."""

    def readings(self, locations: DataFrame, schedule: PollSchedule) -> DataFrame:
        """Return the results of the scheduled polls for these locations, in the stored readings schema."""


@dataclass(frozen=True)
class LivePollSource:
    """Polls the live service. It only serves its current state, so missed polls are combined into one."""

    service: RemoteService
    rejects: RejectStore

    def readings(self, locations: DataFrame, schedule: PollSchedule) -> DataFrame:
        """Fetch readings, quarantining and retrying malformed responses. The poll fails if they remain malformed."""
        responses = self.service.responses(
            build_window_requests(locations, schedule.window()), self.rejects
        )
        return extract_response_readings(responses, self.rejects)


@dataclass(frozen=True)
class RecordedPollSource:
    """Replays landed responses in place of the live service. Each poll sees the data as of its scheduled time.

    Redelivering a record is a no-op, so each record is assigned only to the first poll that can
    see it: the first at or after its fetch time and, for history records, its event time.
    """

    news: DataFrame
    limits: RequestLimits = REPLAY_LIMITS

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        locations: DataFrame,
        interval: int,
        rejects: RejectStore,
    ) -> Self:
        """Build a replay source for polling these locations at every multiple of ``interval`` seconds."""
        matched_responses = (
            spread(responses, "response_id")
            .drop("province_id")
            .join(locations, ["lat", "long"])
        )
        history_time = F.when(F.col("endpoint") == "history", F.col("date_time"))
        poll_epoch = _next_poll_epoch(F.greatest("fetched_at", history_time), interval)
        readings = extract_response_readings(matched_responses, rejects).withColumn(
            "asked_at", poll_epoch
        )
        return cls(
            materialize(
                readings.select(
                    *READINGS.columns, ROW_VERSION, "endpoint", "asked_at", "dt"
                )
            )
        )

    def readings(self, locations: DataFrame, schedule: PollSchedule) -> DataFrame:
        """Return each poll's latest current record and the versioned history records in its lookback window."""
        request_key = ["province_id", "endpoint", "asked_at"]
        records = self.news.filter(
            F.col("asked_at").between(schedule.after_epoch, schedule.last_epoch)
        )
        latest_current = keep_last(
            records.filter("endpoint = 'current'"), request_key, [ROW_VERSION]
        )
        # Without the hint, Spark would size the requests from the locations and collect them on the driver to broadcast.
        requests = self.limits.release(build_poll_requests(locations, schedule)).hint(
            "shuffle_hash"
        )
        matched_records = (
            records.filter("endpoint = 'history'")
            .unionByName(latest_current)
            .join(requests, request_key)
        )
        return matched_records.filter("endpoint = 'current' OR dt >= start_epoch")


@dataclass(frozen=True)
class Poller:
    """Fetches and upserts each province's current reading and its history since the last poll.

    Polls are scheduled at every multiple of ``interval``. Each micro-batch processes the polls that are due and is
    recorded as one run in the run log. A failed micro-batch stops the stream and is retried on restart.

    Attributes:
        look_back_seconds: how much history each poll refetches to pick up corrections.
        longest_span: maximum seconds covered by one micro-batch; a longer outage is backfilled over several.
        mirror: a relational database that receives the same readings and log rows.
    """

    warehouse: Warehouse
    source: PollSource
    province_ids: Sequence[int] | None = None
    interval: int = REFRESH_SECONDS
    look_back_seconds: int = LOOK_BACK_SECONDS
    longest_span: int = SLICE_DAYS * SECONDS_PER_DAY
    job_name: str = "poll"
    mirror: Database | None = None

    def start(self, since: int) -> StreamingQuery:
        """Start polling from the checkpointed offset, or from ``since`` (epoch seconds) on the first run."""
        return self._stream(self.interval, since=since)

    def catch_up(self, since: int, until: int) -> None:
        """Run all polls up to ``until`` (epoch seconds) with no trigger delay, then stop."""
        query = self._stream(0, since=since, until=until)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _stream(self, trigger_seconds: int, **bounds: int) -> StreamingQuery:
        spark = self.warehouse.spark
        spark.dataSource.register(PollClock)
        return (
            spark.readStream.format(PollClock.name())
            .options(interval=self.interval, longest_span=self.longest_span, **bounds)
            .load()
            .writeStream.option(
                "checkpointLocation", progress_folder(self.warehouse, "polling")
            )
            .foreachBatch(lambda batch, _: self._poll(batch))
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .start()
        )

    def _poll(self, batch: DataFrame) -> None:
        start, end = batch.agg(F.min("start_epoch"), F.max("end_epoch")).first()
        if start is None:
            return
        schedule = PollSchedule(start, end, self.interval, self.look_back_seconds)
        with logged_run(
            self.warehouse, self.job_name, json.dumps(asdict(schedule)), self.mirror
        ) as run:
            locations = select_locations(
                self.warehouse.table(PROVINCES).read(), self.province_ids
            )
            readings = get_latest_readings(self.source.readings(locations, schedule))
            upserted = self.warehouse.table(READINGS).upsert(readings, only_newer=True)
            if self.mirror:
                self.mirror.load(upserted, READINGS)
            run.log("Readings upserted")


def replay_recorded_polls(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: int = REFRESH_SECONDS,
    batches: int = REPLAY_DELIVERIES,
) -> None:
    """Replay every poll in the time range of the landed responses, in about ``batches`` micro-batches.

    Batching does not affect the resulting readings.
    """
    poll_epoch = _next_poll_epoch(F.col("fetched_at"), interval)
    since, until = responses.agg(
        F.min(poll_epoch) - interval, F.max(poll_epoch)
    ).first()
    if since is not None:
        source = RecordedPollSource.of(
            responses,
            select_locations(warehouse.table(PROVINCES).read()),
            interval,
            warehouse.rejects,
        )
        batch_seconds = (until - since) // batches + interval
        Poller(
            warehouse, source, interval=interval, longest_span=batch_seconds
        ).catch_up(since, until)


def _next_poll_epoch(timestamp: Column, interval: int) -> Column:
    """Return the time of the first poll at or after ``timestamp``, in epoch seconds."""
    return (
        -floor_div(-to_epoch_micros(timestamp), interval * MICROS_PER_SECOND) * interval
    )
