"""Test what upserts write and that the merged rows are visible to every reader."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airledger.schemas import FEED, POPULATION, PROVINCES, READINGS, TableSpec
from airledger.sinks import keyed_table
from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import read_table
from airledger.views.publishing import publish, query_views
from tests.support.tables import (
    make_feed_record,
    make_df,
    make_reading,
    collect_sorted_tuples,
)

KEY_VALUE_TABLE = TableSpec(
    "pairs",
    {"id": "int", "value": "int"},
    key=("id",),
    period="id DIV 50",
    version="int",
)


def list_warehouse_files(warehouse):
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*"))


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(file).num_rows
        for file in files
        if file.match("part-*.parquet")
    )


@pytest.fixture
def readings(spark):
    """Return a warehouse with a year of readings (co=1) and corrections (co=2) for 2% of them across all months."""
    warehouse = Warehouse.scratch(spark)
    keys = [
        (province_id, f"2023-{month:02}-01")
        for month in range(1, 13)
        for province_id in range(100)
    ]
    warehouse.table(READINGS).insert(
        make_df(spark, READINGS, [make_reading(*key, co=1.0) for key in keys])
    )
    return warehouse, make_df(
        spark, READINGS, [make_reading(*key, co=2.0) for key in keys[::50]]
    )


def test_sparse_upsert_writes_only_changed_rows_and_replay_is_noop(readings):
    warehouse, corrections_df = readings
    files_before = list_warehouse_files(warehouse)
    warehouse.table(READINGS).upsert(corrections_df)
    files_after = list_warehouse_files(warehouse)
    warehouse.table(READINGS).upsert(corrections_df)

    assert (
        files_before <= files_after
        and count_parquet_rows(files_after - files_before) == 24
    )
    assert list_warehouse_files(warehouse) == files_after


def test_pending_rows_are_visible_to_views_reports_and_new_sessions(spark, readings):
    warehouse, corrections_df = readings
    for spec in (PROVINCES, POPULATION):
        warehouse.table(spec)
    publish(warehouse)
    warehouse.table(READINGS).upsert(corrections_df)
    files_before = list_warehouse_files(warehouse)

    reopened = Warehouse.open(spark.newSession(), warehouse.location)
    averages_sql = (
        "SELECT avg_co, count(*) FROM monthly_avg_pollutants_by_province GROUP BY 1"
    )
    direct_read_df = (
        read_table(spark, warehouse.location, READINGS).groupBy("co").count()
    )
    for result_df in (
        warehouse.sql(averages_sql),
        reopened.sql(averages_sql),
        query_views(reopened, averages_sql),
        direct_read_df,
    ):
        assert collect_sorted_tuples(result_df) == [(1.0, 1176), (2.0, 24)]
    with pytest.raises(AnalysisException, match="never_published"):
        reopened.sql("SELECT * FROM never_published")
    assert list_warehouse_files(warehouse) == files_before


@pytest.mark.parametrize(
    ("broadcast_limit", "listed_partitions"), [(500_000, 1_000), (0, 2)]
)
def test_upsert_sequence_matches_dict_reference_model(
    spark, monkeypatch, broadcast_limit, listed_partitions
):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEY_LIMIT", broadcast_limit)
    monkeypatch.setattr(keyed_table, "_LISTED_PARTITIONS", listed_partitions)
    monkeypatch.setattr(keyed_table, "_PARTITION_RANGES", 2)
    rng = random.Random(1)
    table = Warehouse.scratch(spark).table(KEY_VALUE_TABLE)
    expected = {row_id: (0, 0) for row_id in range(300)}
    table.insert(make_df(spark, KEY_VALUE_TABLE, [(row_id, 0) for row_id in expected]))

    for version, sample_size in ((3, 3), (2, 20), (5, 60), (4, 4)):
        updates = {
            row_id: rng.choice([None, version])
            for row_id in [7, *rng.sample(range(320), sample_size)]
        }
        table.upsert(
            make_df(spark, KEY_VALUE_TABLE, updates.items()).withColumn(
                "row_version", F.lit(version)
            ),
            only_newer=True,
        )
        expected |= {
            key: (version, value)
            for key, value in updates.items()
            if version > expected.get(key, (0,))[0]
        }
        assert collect_sorted_tuples(table.read()) == sorted(
            (row_id, value) for row_id, (_, value) in expected.items()
        )
    assert (
        count_parquet_rows(
            Path(table.location.removeprefix("file:"), "_pending").iterdir()
        )
        <= 5
    )


def test_rebucketing_preserves_rows_and_later_loads_use_new_layout(spark, readings):
    warehouse, corrections_df = readings
    warehouse.table(READINGS).upsert(corrections_df)
    warehouse.table(READINGS).reorganise(62)

    table = Warehouse.open(spark, warehouse.location).table(READINGS)
    assert table.buckets == 62 and collect_sorted_tuples(
        table.read().groupBy("co").count()
    ) == [(1.0, 1176), (2.0, 24)]
    table.upsert(corrections_df.withColumn("co", F.lit(3.0)))
    assert collect_sorted_tuples(table.read().groupBy("co").count()) == [
        (1.0, 1176),
        (3.0, 24),
    ]


def test_replace_preserves_existing_rows_on_write_failure(readings, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("Disk full")

    warehouse, corrections_df = readings
    monkeypatch.setattr(DataFrameWriter, "partitionBy", raise_disk_full)
    with pytest.raises(OSError, match="Disk full"):
        warehouse.table(READINGS).replace(corrections_df)
    assert warehouse.table(READINGS).read().count() == 1200


def test_replace_interrupted_during_swap_is_completed_on_restart(
    spark, readings, monkeypatch
):
    def fail_on_final_move(session, source, target):
        if source.endswith(".ready"):
            raise OSError("Power cut")
        original_move(session, source, target)

    (warehouse, corrections_df), original_move = readings, keyed_table.move
    with monkeypatch.context() as patch, pytest.raises(OSError, match="Power cut"):
        patch.setattr(keyed_table, "move", fail_on_final_move)
        warehouse.table(READINGS).replace(corrections_df)
    assert (
        Warehouse(spark, warehouse.location, warehouse.database)
        .table(READINGS)
        .read()
        .count()
        == 24
    )


def test_bucket_count_is_derived_from_source_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airledger.sinks.warehouse.SPLITS_PER_BUCKET", 1)
    make_df(spark, FEED, [make_feed_record(1, 1, "2023-01-01")]).coalesce(
        1
    ).write.parquet(str(tmp_path / "reading_feed.parquet"))
    assert (
        Warehouse.copy_of(spark, str(tmp_path), fed_by=FEED).table(READINGS).buckets
        == 2
    )
