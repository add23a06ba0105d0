"""Audit reports on past loads, built from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.text import parse_json_object
from airledger.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    parse_log_timestamp,
)
from airledger.operators.as_of import as_of_join
from airledger.operators.streaks import add_streak_length
from airledger.settings import REFRESH_SECONDS
from airledger.sinks.run_log import FAIL, START, SUCCESS

_ERROR_MESSAGE_PATTERN = r" - ERROR - ([^\n]*)"


def run_events(log: DataFrame) -> DataFrame:
    """Return log rows with a known status and a valid timestamp, parsed into ``logged_time``."""
    events = log.filter(F.col("status").isin(START, SUCCESS, FAIL))
    return events.withColumn(
        "logged_time", parse_log_timestamp(F.col("logged_at"))
    ).filter("logged_time IS NOT NULL")


def run_outcomes(log: DataFrame) -> DataFrame:
    """Return each run's start, end, duration and outcome, with the job's consecutive failure count as of that run."""
    status = F.col("status")
    logged_time = F.col("logged_time")
    started_at = F.min(F.when(status == START, logged_time))
    ended_at = F.max(F.when(status != START, logged_time))
    outcome = (
        F.when(F.bool_or(status == FAIL), FAIL)
        .when(F.bool_or(status == SUCCESS), SUCCESS)
        .otherwise("open")
    )
    runs = (
        run_events(log)
        .groupBy("job_name", "run_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            (
                (to_epoch_micros(ended_at) - to_epoch_micros(started_at))
                / MICROS_PER_SECOND
            ).alias("seconds"),
            outcome.alias("outcome"),
            F.count_if(status == START).cast("int").alias("starts"),
        )
    )
    streaks = add_streak_length(
        runs, ["job_name"], "run_id", F.col("outcome") == FAIL, "failures_running"
    )
    return streaks.withColumn("failures_running", F.col("failures_running").cast("int"))


def run_failure_causes(log: DataFrame) -> DataFrame:
    """Group failed runs by their first error message, masking numbers so that similar errors share a group."""
    masked_message = F.regexp_replace(
        F.regexp_extract("logs", _ERROR_MESSAGE_PATTERN, 1), "[0-9]+", "#"
    )
    return (
        log.filter(F.col("status") == FAIL)
        .groupBy(
            F.when(F.col("logs").rlike(_ERROR_MESSAGE_PATTERN), masked_message)
            .otherwise("unknown")
            .alias("cause")
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("job_name").alias("jobs"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def attribute_readings_to_runs(
    readings: DataFrame, log: DataFrame, max_run_seconds: int = REFRESH_SECONDS
) -> DataFrame:
    """Attribute stored readings to the run that loaded them, to identify rows written by failed runs.

    A reading belongs to the latest run that covered its province and started at most ``max_run_seconds``
    before the reading was stored. Unmatched readings are aggregated into one row with a null job.
    """
    province_ids = parse_json_object(F.col("config"), "province_ids array<string>")[
        "province_ids"
    ]
    start_events = (
        run_events(log)
        .filter(F.col("status") == START)
        .withColumn("listed_id", F.explode(province_ids))
        .select(
            F.col("listed_id").try_cast("bigint").alias("province_id"),
            to_epoch_micros(F.col("logged_time")).alias("micros"),
            F.struct("run_id", "job_name").alias("event"),
        )
    )
    write_batches = (
        readings.groupBy("province_id", "created_at")
        .agg(
            F.count("*").alias("readings"),
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
        )
        .withColumn("micros", to_epoch_micros(F.col("created_at")))
    )
    failure_flags = log.groupBy("job_name", "run_id").agg(
        F.bool_or(F.col("status") == FAIL).alias("failed")
    )
    return (
        as_of_join(
            write_batches,
            start_events,
            ["province_id"],
            "micros",
            max_run_seconds * MICROS_PER_SECOND,
        )
        .groupBy("event.job_name", "event.run_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("province_id").alias("provinces"),
            F.min("first").alias("first_reading"),
            F.max("last").alias("last_reading"),
        )
        .join(failure_flags, ["job_name", "run_id"], "left")
    )
