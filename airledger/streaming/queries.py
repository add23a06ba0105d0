"""Run the streaming jobs to completion on a data directory's recorded tables, each in a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import to_epoch_micros, parse_log_timestamp
from airledger.plans.readings import read_stored_readings
from airledger.schemas import (
    FEED,
    LIVE_RESPONSES,
    POPULATION,
    PROVINCES,
    READINGS,
    RESPONSES,
    RUN_LOG,
)
from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import read_table
from airledger.streaming.alerts import PollutionAlerts
from airledger.streaming.episodes import PollutionEpisodes
from airledger.streaming.monitoring import OverdueRunMonitor, ServiceHealthMonitor
from airledger.streaming.polling import replay_recorded_polls


def poll_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay half-hourly polls of all provinces against recorded responses and return the ingested readings."""
    warehouse = Warehouse.copy_of(spark, data_dir, PROVINCES, fed_by=LIVE_RESPONSES)
    replay_recorded_polls(warehouse, read_table(spark, data_dir, LIVE_RESPONSES))
    return read_stored_readings(warehouse)
