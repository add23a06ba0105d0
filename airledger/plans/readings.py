"""Extract readings from responses and the feed, and write them to the readings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import nan_as_null
from airledger.functions.times import (
    from_epoch_seconds,
    is_in_timestamp_range,
    truncate_to_seconds,
    year_and_month,
)
from airledger.schemas import INDEX, POLLUTANTS, READINGS, ROW_VERSION
from airledger.sinks.rejects import RejectStore
from airledger.sinks.warehouse import Warehouse
from airledger.sources.feed import NULL_KEY, get_valid_feed_readings, to_feed_records
from airledger.sources.responses import (
    TIME_OUT_OF_RANGE,
    parse_bodies,
    reject_reason,
    explode_response_records,
)
from airledger.workspace import checkpoint, materialize, disable_broadcast


def to_readings(records: DataFrame) -> DataFrame:
    """Add the readings columns to service records, dropping those with a null province ID or out-of-range timestamp.

    ``created_at`` is the fetch time rather than the load time, so reloading is idempotent.
    """
    return records.filter(
        F.col("province_id").isNotNull() & is_in_timestamp_range(F.col("dt"))
    ).withColumns(
        {
            INDEX: F.col("aqi"),
            "date_time": from_epoch_seconds(F.col("dt")),
            "created_at": truncate_to_seconds(F.col("fetched_at")),
        }
    )


def extract_response_readings(responses: DataFrame, rejects: RejectStore) -> DataFrame:
    """Extract readings from landed responses, parsing each response once. Write invalid responses to ``rejects``."""
    validated = parse_bodies(responses).withColumn("reason", reject_reason())
    parsed = checkpoint(
        validated.withColumn("body", F.expr("if(reason IS NULL, NULL, body)"))
    )
    rejects.add(
        "responses", parsed.filter("reason IS NOT NULL").drop("elements", "outcome")
    )
    return to_readings(explode_response_records(parsed))


def extract_feed_readings(feed: DataFrame, rejects: RejectStore) -> DataFrame:
    """Extract valid readings from the feed. Write records with an invalid key to ``rejects``."""
    rejects.add("records", to_feed_records(feed).filter("reason IS NOT NULL"))
    return get_valid_feed_readings(feed)


def read_stored_readings(warehouse: Warehouse) -> DataFrame:
    """Read the full readings table, converting the NaNs that older loads used for missing values to nulls."""
    return (
        warehouse.table(READINGS)
        .read()
        .withColumns({name: nan_as_null(name) for name in POLLUTANTS})
    )


def monthly_load_status(readings: DataFrame) -> DataFrame:
    """Return the reading count, mean air quality index and latest fetch time per province and month."""
    return readings.groupBy("province_id", *year_and_month()).agg(
        F.count("*").alias("readings"),
        F.avg(INDEX).alias(f"avg_{INDEX}"),
        F.max("created_at").alias("last_created_at"),
    )


def validate_batches(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the size and outcome (``inserted`` or the first reject reason) of each batch of distinct feed records.

    Each key is assigned to the lowest batch ID containing it, even if that batch is rejected, so that
    batches can be validated in parallel rather than sequentially.
    """
    key_cols = list(READINGS.key)
    batch_keys = materialize(
        records.groupBy("batch_id", "reason", *key_cols).agg(
            F.count("*").alias("records")
        )
    )
    batch_stats = batch_keys.groupBy("batch_id").agg(
        F.sum("records").alias("records"),
        F.count("*").alias("keys"),
        F.bool_or(F.col("reason") == NULL_KEY).alias("has_null_key"),
        F.bool_or(F.col("reason") == TIME_OUT_OF_RANGE).alias("is_off_calendar"),
    )
    first_batch_per_key = batch_keys.groupBy(*key_cols).agg(
        F.min("batch_id").alias("batch_id")
    )
    owned_key_counts = first_batch_per_key.groupBy("batch_id").agg(
        F.count("*").alias("owned_keys")
    )
    conflict_counts = (
        batch_keys.join(disable_broadcast(existing), key_cols, "left_semi")
        .groupBy("batch_id")
        .agg(F.count("*").alias("stored_keys"))
    )
    outcome = (
        F.when(F.col("has_null_key"), NULL_KEY)
        .when(F.col("is_off_calendar"), TIME_OUT_OF_RANGE)
        .when(F.col("keys") < F.col("records"), "repeated_key")
        .when(F.col("stored_keys") > 0, "stored_key")
        .when(F.col("owned_keys") == F.col("keys"), "inserted")
        .otherwise("earlier_batch")
    )
    return (
        batch_stats.join(owned_key_counts, "batch_id", "left")
        .join(conflict_counts, "batch_id", "left")
        .select("batch_id", "records", outcome.alias("outcome"))
        .withColumn("rows_written", F.expr("if(outcome = 'inserted', records, 0)"))
    )


def insert_batches(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Insert or reject each feed batch as a whole and return the outcome per batch."""
    table = warehouse.table(READINGS)
    records = materialize(
        to_feed_records(feed).drop(ROW_VERSION).dropDuplicates(["record_id"])
    )
    outcomes = materialize(validate_batches(records, table.read_near(records)))
    validated = records.drop("reason").join(
        outcomes.select("batch_id", F.col("outcome").alias("reason")), "batch_id"
    )
    table.insert(validated.filter("reason = 'inserted'"))
    warehouse.rejects.add("batches", validated.filter("reason <> 'inserted'"))
    return outcomes
