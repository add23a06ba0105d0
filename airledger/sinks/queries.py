"""Run log writes against a temporary copy of a data directory's log."""

from pyspark.sql import DataFrame, SparkSession

from airledger.schemas import RUN_LOG
from airledger.sinks.warehouse import Warehouse
