"""Alerts on sliding 24-hour pm2_5 averages. Late corrections can update or retract an alert."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import exceeds, non_negative_or_null
from airledger.operators.dimensions import get_latest_population
from airledger.operators.latest import get_latest_readings
from airledger.plans.readings import extract_feed_readings
from airledger.schemas import (
    FEED,
    POPULATION,
    READINGS,
    TableSpec,
    uniform_fraction_sql,
)
from airledger.sinks.warehouse import Warehouse
from airledger.streaming.runner import StreamJob
from airledger.workspace import checkpoint, prefilter_by_keys

# Alerts only need the key columns and pm2_5.
PM2_5_READINGS = replace(
    READINGS,
    name="pm2_5_readings",
    columns={name: READINGS.columns[name] for name in (*READINGS.key, "pm2_5")},
)
ALERTS = TableSpec(
    name="pollution_alerts",
    columns={
        "province_id": "bigint",
        "window_start": "timestamp_ntz",
        "readings": "bigint",
        "avg_pm2_5": "double",
        "standing": "boolean",
    },
    key=("province_id", "window_start"),
    period="year(window_start) * 100 + month(window_start)",
    position=uniform_fraction_sql("province_id"),
)

ALERT_PM2_5_LIMIT = 25.0
MIN_READINGS_PER_WINDOW = 18
WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"


class PollutionAlerts(StreamJob):
    """Upserts the feed and re-evaluates affected windows. Retracted alerts are kept with ``standing`` set to false."""

    name = "pollution_alerts"
    source = FEED

    def __init__(self, warehouse: Warehouse, limit: float = ALERT_PM2_5_LIMIT) -> None:
        super().__init__(warehouse)
        self.limit = limit

    def apply(self, batch: DataFrame) -> None:
        readings_table = self.warehouse.table(PM2_5_READINGS)
        alerts_table = self.warehouse.table(ALERTS)
        key_columns = list(ALERTS.key)
        upserted = readings_table.upsert(
            get_latest_readings(extract_feed_readings(batch, self.warehouse.rejects)),
            only_newer=True,
        )

        affected_windows = checkpoint(
            _assign_sliding_windows(upserted)
            .select(*key_columns, "window_end")
            .distinct()
        )
        window_bounds = affected_windows.select(
            "province_id",
            F.explode(F.array("window_start", "window_end")).alias("date_time"),
        )
        day = F.col("date_time").cast("date").alias("day")
        candidate_readings = prefilter_by_keys(
            readings_table.read_near(window_bounds).select("*", day),
            window_bounds.select("province_id", day).distinct(),
        )
        is_active = (F.col("readings") >= MIN_READINGS_PER_WINDOW) & exceeds(
            F.col("avg_pm2_5"), self.limit
        )
        evaluated_windows = (
            _assign_sliding_windows(candidate_readings)
            .groupBy(*key_columns)
            .agg(
                F.count(non_negative_or_null("pm2_5")).alias("readings"),
                F.avg(non_negative_or_null("pm2_5")).alias("avg_pm2_5"),
            )
            .join(affected_windows, key_columns)
            .withColumn("standing", is_active)
        )
        existing_alerts = alerts_table.read_near(affected_windows).select(
            *key_columns, F.col("standing").alias("was_standing")
        )
        alerts_table.upsert(
            evaluated_windows.join(existing_alerts, key_columns, "left").filter(
                "standing OR was_standing"
            )
        )

    def result(self) -> DataFrame:
        population = get_latest_population(
            self.warehouse.table(POPULATION).read()
        ).toDF("province_id", "people")
        active_alerts = (
            self.warehouse.table(ALERTS).read().filter("standing").drop("standing")
        )
        return active_alerts.join(population, "province_id", "left")


def _assign_sliding_windows(readings: DataFrame) -> DataFrame:
    """Expand each reading into one row per sliding window that contains it."""
    windowed = readings.select(
        "province_id", "pm2_5", F.window("date_time", WINDOW_DURATION, SLIDE_DURATION)
    )
    return windowed.selectExpr(
        "province_id",
        "pm2_5",
        "window.start AS window_start",
        "window.end AS window_end",
    )
