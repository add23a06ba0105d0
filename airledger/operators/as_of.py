"""As-of join: match each row to the nearest event in time, within a fixed tolerance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import floor_div


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    reach: int,
    forward: bool = False,
) -> DataFrame:
    """Add to each row the latest ``event`` with the same keys at most ``reach`` earlier, or null if there is none.

    Both sides need ``keys`` and the integer column ``time_col``. With ``forward``, the earliest following event
    is used instead. Exact time matches are included, and ties are broken by the greatest ``event`` value.

    To avoid a range join, both sides are unioned and sorted in time buckets of width ``reach``, which also splits
    hot keys. Each event is replicated into the next bucket, where it may still be within tolerance.
    """
    sort_time = -F.col(time_col) if forward else F.col(time_col)
    bucket = floor_div(sort_time, reach)
    candidate = F.struct(sort_time.alias("clock"), "event")
    candidates = events.select(
        *keys,
        time_col,
        candidate.alias("_offer"),
        F.explode(F.array(bucket, bucket + 1)).alias("_span")
    )
    timeline = df.withColumn("_span", bucket).unionByName(
        candidates, allowMissingColumns=True
    )
    nearest = F.max("_offer").over(
        Window.partitionBy(*keys, "_span").orderBy(sort_time)
    )
    event_in_range = F.when(
        sort_time - F.col("_nearest.clock") <= reach, F.col("_nearest.event")
    )
    matched_df = timeline.withColumn("_nearest", nearest).filter("_offer IS NULL")
    return matched_df.select(*df.columns, event_in_range.alias("event"))
