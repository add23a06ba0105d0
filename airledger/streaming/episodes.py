"""Sessionize poor air quality reports into episodes, extending and merging them as late records arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import floor_div, hours_since_epoch
from airledger.operators.latest import keep_first
from airledger.operators.streaks import streak_number
from airledger.plans.readings import extract_feed_readings
from airledger.schemas import (
    FEED,
    INDEX,
    POOR_INDEX,
    READINGS,
    TableSpec,
    uniform_fraction_sql,
)
from airledger.streaming.runner import StreamJob
from airledger.workspace import checkpoint, prefilter_by_keys

POOR_AIR_REPORTS = TableSpec(
    name="poor_air_reports",
    columns={"province_id": "bigint", "date_time": "timestamp_ntz", INDEX: "int"},
    key=("province_id", "date_time", INDEX),
    period=READINGS.period,
    position=uniform_fraction_sql("province_id"),
)
EPISODES = TableSpec(
    name="poor_air_episodes",
    columns={
        "province_id": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "reports": "bigint",
        "peak_index": "int",
        "absorbed": "boolean",
    },
    key=("province_id", "first_at"),
    period="year(first_at) * 100 + month(first_at)",
    position=uniform_fraction_sql("province_id"),
)
# Running maximum of episode duration, which bounds the lookback for episodes that overlap a given time.
LONGEST_EPISODES = TableSpec(
    name="longest_poor_air_episodes", columns={"hours": "bigint"}, key=("hours",)
)

# A gap of at least this many hours between reports starts a new episode.
EPISODE_GAP_HOURS = 3
_EPISODE_GAP = f"INTERVAL {EPISODE_GAP_HOURS} HOURS"


def aggregate_report_blocks(reports: DataFrame) -> DataFrame:
    """Aggregate reports into fixed three-hour blocks. Reports in a block always belong to the same episode.

    This yields at most eight rows per province per day. Duplicate timestamps are counted once.
    """
    return reports.groupBy(
        "province_id", floor_div(hours_since_epoch(), EPISODE_GAP_HOURS).alias("block")
    ).agg(
        F.min("date_time").alias("first_at"),
        F.max("date_time").alias("last_at"),
        F.count_distinct("date_time").alias("reports"),
        F.max(INDEX).alias("peak_index"),
    )


def merge_blocks_into_episodes(blocks: DataFrame) -> DataFrame:
    """Merge each province's report blocks into episodes, splitting at gaps of ``EPISODE_GAP_HOURS`` or more."""
    province_window = Window.partitionBy("province_id").orderBy("first_at")
    continues_episode = F.col("first_at") < F.lag("last_at").over(
        province_window
    ) + F.expr(_EPISODE_GAP)
    return (
        blocks.withColumn("episode", streak_number(continues_episode, province_window))
        .groupBy("province_id", "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reports").alias("reports"),
            F.max("peak_index").alias("peak_index"),
        )
        .drop("episode")
    )


class PollutionEpisodes(StreamJob):
    """Appends poor air quality reports and rebuilds the affected episodes.

    When an episode extends backwards or merges into an earlier one, its key changes and the old row is marked
    ``absorbed`` (a soft delete).
    """

    name = "pollution_episodes"
    source = FEED

    def apply(self, batch: DataFrame) -> None:
        reports_table = self.warehouse.table(POOR_AIR_REPORTS)
        episodes_table = self.warehouse.table(EPISODES)
        poor_air_readings = extract_feed_readings(batch, self.warehouse.rejects).filter(
            F.col(INDEX) >= POOR_INDEX
        )
        new_reports = checkpoint(
            poor_air_readings.select(*POOR_AIR_REPORTS.columns).distinct()
        )
        reports_table.append(new_reports)

        durations_table = self.warehouse.table(LONGEST_EPISODES)
        max_hours = durations_table.read().agg(F.max("hours")).first()[0] or 0
        bound_exprs = (
            F.expr(f"date_time + INTERVAL {hours} HOURS")
            for hours in (-max_hours - EPISODE_GAP_HOURS, EPISODE_GAP_HOURS)
        )
        start_bounds = new_reports.select(
            F.explode(F.array(*bound_exprs)).alias("first_at")
        )
        existing_episodes = episodes_table.read_across(start_bounds).filter(
            "NOT absorbed"
        )
        within_gap = (
            f"last_at + {_EPISODE_GAP} > since AND first_at - {_EPISODE_GAP} < until"
        )
        affected_episodes = checkpoint(
            existing_episodes.join(_get_time_ranges(new_reports), "province_id")
            .filter(within_gap)
            .drop("since", "until")
        )
        episode_bounds = affected_episodes.select(
            "province_id", F.explode(F.array("first_at", "last_at")).alias("date_time")
        )
        affected_times = new_reports.select(*READINGS.key).unionByName(episode_bounds)

        candidate_reports = prefilter_by_keys(
            reports_table.read_across(affected_times),
            new_reports.select("province_id").distinct(),
        )
        blocks = aggregate_report_blocks(candidate_reports).join(
            _get_time_ranges(affected_times), "province_id"
        )
        rebuilt_episodes = checkpoint(
            merge_blocks_into_episodes(
                blocks.filter("first_at BETWEEN since AND until")
            )
        )
        batch_max_duration = rebuilt_episodes.agg(
            F.max(
                hours_since_epoch("last_at") - hours_since_epoch("first_at") + 1
            ).alias("hours")
        )
        if (batch_max_duration.first().hours or 0) > max_hours:
            durations_table.append(batch_max_duration)
        tombstones = affected_episodes.withColumn("absorbed", F.lit(True))
        updates = rebuilt_episodes.withColumn("absorbed", F.lit(False)).unionByName(
            tombstones
        )
        episodes_table.upsert(keep_first(updates, EPISODES.key, ["absorbed"]))

    def result(self) -> DataFrame:
        return (
            self.warehouse.table(EPISODES)
            .read()
            .filter("NOT absorbed")
            .drop("absorbed")
        )


def _get_time_ranges(df: DataFrame) -> DataFrame:
    return df.groupBy("province_id").agg(
        F.min("date_time").alias("since"), F.max("date_time").alias("until")
    )
