"""Test that loads and maintenance avoid redundant scans of the stored readings. All data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from airledger.schemas import READINGS
from airledger.sinks.warehouse import Warehouse
from tests.support.metrics import rows_read_by_stage
from tests.support.tables import body, make_df, make_reading, collect_sorted_tuples

STORED_ROW_COUNT = 20_000


@pytest.fixture
def filled(spark):
    """Return a warehouse with one reading per second (province 1, co=1) from the start of 2023."""
    template_df = make_df(spark, READINGS, [make_reading(1, "2023-01-01", co=1.0)])
    readings_df = (
        spark.range(STORED_ROW_COUNT)
        .crossJoin(template_df)
        .withColumn("date_time", F.timestamp_add("SECOND", "id", "date_time"))
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.table(READINGS).append(readings_df)
    return warehouse


def passes(spark, action):
    """Return the number of rows ``action`` reads, expressed in full scans of the stored readings (rounded down)."""
    return sum(rows_read_by_stage(spark, action)) // STORED_ROW_COUNT


def test_partition_sizes_are_recomputed_after_writes(spark):
    def make_readings_df(row_count, co):
        return make_df(
            spark,
            READINGS,
            [
                make_reading(province_id, "2023-01-01", co=co)
                for province_id in range(row_count)
            ],
        )

    table = Warehouse.scratch(spark).table(READINGS)
    table.append(make_readings_df(1, 1.0))
    table.upsert(make_readings_df(100, 2.0))
    table.upsert(make_readings_df(1, 3.0))
    assert collect_sorted_tuples(
        spark.read.parquet(table.location).groupBy("co").count()
    ) == [(2.0, 100)]
    table.replace(make_readings_df(1, 4.0))
    table.upsert(make_readings_df(1, 5.0))
    assert collect_sorted_tuples(spark.read.parquet(table.location), "co") == [(5.0,)]
