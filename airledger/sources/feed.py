"""The reading feed: service records already parsed by upstream fetchers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import nan_as_null
from airledger.functions.times import from_epoch_seconds, is_in_timestamp_range
from airledger.operators.latest import get_latest_readings
from airledger.schemas import INDEX, POLLUTANTS, ROW_VERSION
from airledger.sources.responses import TIME_OUT_OF_RANGE

NULL_KEY = "null_key"


def to_feed_records(feed_df: DataFrame) -> DataFrame:
    """Map every feed record to the readings schema, along with its ids and ``row_version``.

    Records with an invalid key get a reject ``reason``.
    """
    has_null_key = F.isnull("province_id") | F.isnull("dt")
    return feed_df.select(
        "record_id",
        "batch_id",
        F.when(has_null_key, NULL_KEY)
        .when(~is_in_timestamp_range(F.col("dt")), TIME_OUT_OF_RANGE)
        .alias("reason"),
        "province_id",
        F.col("main.aqi").alias(INDEX),
        *(nan_as_null(f"components.{name}").alias(name) for name in POLLUTANTS),
        from_epoch_seconds(F.col("dt")).alias("date_time"),
        F.col("fetched_at").alias("created_at"),
        F.struct(
            "fetched_at",
            F.col("record_id").alias("landing_id"),
            F.lit(0).alias("position"),
        ).alias(ROW_VERSION),
    )


def get_valid_feed_readings(feed_df: DataFrame) -> DataFrame:
    """Return the feed records that have a province and a valid timestamp. The result may contain duplicates."""
    return to_feed_records(
        feed_df.filter(
            F.col("province_id").isNotNull() & is_in_timestamp_range(F.col("dt"))
        )
    ).drop("reason")


def get_latest_feed_readings(feed_df: DataFrame) -> DataFrame:
    """Return the latest valid feed record for each reading."""
    return get_latest_readings(get_valid_feed_readings(feed_df))
