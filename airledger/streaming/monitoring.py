"""Streaming jobs that monitor the readings service and the load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    to_epoch_micros,
    floor_div,
    from_epoch_micros,
    hours_since_epoch,
    hour_start,
)
from airledger.operators.as_of import as_of_join
from airledger.reports.audit import run_events
from airledger.schemas import RESPONSES, RUN_LOG, TableSpec, uniform_fraction_sql
from airledger.settings import REFRESH_SECONDS
from airledger.sinks.run_log import FAIL, START
from airledger.sinks.warehouse import Warehouse
from airledger.sources.responses import OUTCOMES, parse_bodies
from airledger.streaming.runner import StreamJob

_JOURNAL_PARTITION_DAYS = 30

SERVICE_HEALTH = TableSpec(
    name="service_health",
    columns={
        "hour_start": "timestamp_ntz",
        "endpoint": "string",
        **dict.fromkeys(("responses", *OUTCOMES, "records"), "bigint"),
    },
    key=("hour_start", "endpoint"),
    period="year(hour_start)",
)
RUN_EVENTS = TableSpec(
    name="run_events",
    columns={
        "micros": "bigint",
        "job_name": "string",
        "run_id": "bigint",
        "status": "string",
    },
    key=("micros", "job_name", "run_id", "status"),
    period=f"micros DIV {_JOURNAL_PARTITION_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND}",
)
RUN_ENDINGS = TableSpec(
    name="run_endings",
    columns={
        "job_name": "string",
        "run_id": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "outcome": "string",
    },
    key=("job_name", "run_id", "started_at"),
    period="year(started_at) * 100 + month(started_at)",
    position=uniform_fraction_sql("run_id"),
)

_RUN_KEY = ["job_name", "run_id"]


class ServiceHealthMonitor(StreamJob):
    """Counts responses by hour, endpoint and outcome. Deduplication state stores response IDs, never bodies."""

    name = "service_health"
    source = RESPONSES

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            parse_bodies(stream)
            .select(
                "response_id",
                "fetched_at",
                "endpoint",
                "outcome",
                F.array_size("elements").alias("records"),
            )
            .dropDuplicates(["response_id"])
            .groupBy(
                hour_start(hours_since_epoch("fetched_at")).alias("hour_start"),
                "endpoint",
            )
            .agg(
                F.count("*").alias("responses"),
                *(
                    F.count_if(F.col("outcome") == outcome).alias(outcome)
                    for outcome in OUTCOMES
                ),
                F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            )
        )

    def apply(self, batch: DataFrame) -> None:
        self.warehouse.table(SERVICE_HEALTH).upsert(batch)

    def result(self) -> DataFrame:
        return self.warehouse.table(SERVICE_HEALTH).read()


class OverdueRunMonitor(StreamJob):
    """Appends run log events and rematches the start events affected by each micro-batch to their end events.

    A run is overdue until it has an end event within ``allowed_seconds`` of its start, however late that event arrives.
    """

    name = "overdue_runs"
    source = RUN_LOG

    def __init__(
        self, warehouse: Warehouse, allowed_seconds: int = REFRESH_SECONDS
    ) -> None:
        super().__init__(warehouse)
        self.reach = allowed_seconds * MICROS_PER_SECOND

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            run_events(stream)
            .withColumn("micros", to_epoch_micros(F.col("logged_time")))
            .select(*RUN_EVENTS.columns)
        )

    def apply(self, batch: DataFrame) -> None:
        min_micros, max_micros = batch.agg(F.min("micros"), F.max("micros")).first()
        if min_micros is None:
            return
        events_table = self.warehouse.table(RUN_EVENTS)
        events_table.append(batch)

        bounds = [min_micros - self.reach, max_micros + self.reach]
        bounds_df = self.warehouse.spark.sql(
            "SELECT explode(array(?, ?)) AS micros", bounds
        )
        candidate_events = events_table.read_across(bounds_df).filter(
            F.col("micros").between(*bounds)
        )
        status = F.col("status")
        event_time = from_epoch_micros(F.col("micros"))
        start_events = self._around(
            batch,
            candidate_events.filter(
                (status == START) & (F.col("micros") <= max_micros)
            ),
            spans_after=0,
        )
        end_events = self._around(
            batch, candidate_events.filter(status != START), spans_after=1
        )
        failures_first = F.struct(status == FAIL, "status", event_time.alias("time"))
        matched_events = as_of_join(
            start_events.drop("status").distinct(),
            end_events.withColumn("event", failures_first),
            _RUN_KEY,
            "micros",
            self.reach,
            forward=True,
        )
        run_outcomes = matched_events.select(
            *_RUN_KEY,
            event_time.alias("started_at"),
            F.col("event.time").alias("ended_at"),
            F.coalesce("event.status", F.lit("overdue")).alias("outcome"),
        )
        self.warehouse.table(RUN_ENDINGS).upsert(run_outcomes)

    def result(self) -> DataFrame:
        return self.warehouse.table(RUN_ENDINGS).read()

    def _around(
        self, batch: DataFrame, events: DataFrame, spans_after: int
    ) -> DataFrame:
        """Filter ``events`` to those in time buckets near a batch event from the same run.

        Buckets are ``reach`` microseconds wide. The range is one bucket before the event to ``spans_after`` after it.
        """
        bucket = floor_div(F.col("micros"), self.reach)
        affected_buckets = batch.select(
            *_RUN_KEY,
            F.explode(F.sequence(bucket - 1, bucket + spans_after)).alias("span"),
        ).distinct()
        return (
            events.withColumn("span", bucket)
            .join(affected_buckets, [*_RUN_KEY, "span"], "left_semi")
            .drop("span")
        )
