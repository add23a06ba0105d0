"""Deduplicate to one row per key using an explicit ordering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.schemas import READINGS, ROW_VERSION


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Null is treated as a regular key value.

    Spark also applies the rank limit on the map side, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key."""
    return keep_first(df, keys, [F.desc(name) for name in order_by])


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, by fetch time, then landing order, then position in the source."""
    return keep_last(
        readings.select(*READINGS.columns, ROW_VERSION), READINGS.key, [ROW_VERSION]
    )
