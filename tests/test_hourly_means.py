"""Tests that partitions of hourly means stay bounded in size as the input grows."""

from pyspark.sql import functions as F

from airledger.operators import series
from airledger.schemas import POLLUTANTS
from tests.support.tables import collect_sorted_tuples


def test_hourly_means_for_single_province_have_bounded_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "_READINGS_PER_TASK", 1_000, raising=False)
    half_hourly_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id DIV 40000 AS province_id",
        "timestampadd(MINUTE, 30 * id, TIMESTAMP_NTZ '2020-01-01 00:00:00') AS date_time",
        *(f"double(id % 2) AS `{name}`" for name in POLLUTANTS),
    )
    hourly_df = series.compute_hourly_means(half_hourly_df).withColumn(
        "task", F.spark_partition_id()
    )
    means, row_counts = zip(
        *collect_sorted_tuples(
            hourly_df.groupBy("task", "pm2_5").count(), "pm2_5", "count"
        ),
        strict=True,
    )
    assert set(means) == {0.5} and sum(row_counts) == 20_000 and max(row_counts) < 1_000
