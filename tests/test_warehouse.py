"""Tests for keyed tables, the run log and views."""

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from airledger.reports.queries import national_monthly_trend
from airledger.schemas import POPULATION, PROVINCES, READINGS, TableSpec
from airledger.sinks.keyed_table import KeyViolation
from airledger.sinks.warehouse import Warehouse
from airledger.sources.tables import SchemaMismatch
from airledger.views.monthly import CONTROL_COLUMNS, materialize_views
from airledger.views.publishing import publish
from tests.support.tables import make_df, make_reading, collect_sorted_tuples

KEY_VALUE_TABLE = TableSpec(
    "pairs",
    {"id": "int", "value": "string"},
    key=("id",),
    period="id DIV 10",
    version="int",
)


@pytest.fixture
def pairs(spark, warehouse):
    table = warehouse.table(KEY_VALUE_TABLE)
    table.insert(make_df(spark, KEY_VALUE_TABLE, [(1, "a"), (2, "b"), (11, "c")]))
    return table


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(spark, pairs):
    files_before = set(pairs.read().inputFiles())
    for _ in range(2):
        pairs.upsert(make_df(spark, KEY_VALUE_TABLE, [(2, None), (3, "d")]))
        assert collect_sorted_tuples(pairs.read()) == [
            (1, "a"),
            (2, None),
            (3, "d"),
            (11, "c"),
        ]

    assert [
        file.split("/")[-2] for file in files_before & set(pairs.read().inputFiles())
    ] == ["part=40"]


def test_empty_batch_writes_nothing(spark, pairs):
    files_before = sorted(pairs.read().inputFiles())
    pairs.upsert(make_df(spark, KEY_VALUE_TABLE, []))
    pairs.insert(make_df(spark, KEY_VALUE_TABLE, []))
    assert sorted(pairs.read().inputFiles()) == files_before


def test_versioned_upsert_ignores_older_rows(spark, pairs):
    for value, version in (("new", 5), ("old", 3)):
        pairs.upsert(
            make_df(spark, KEY_VALUE_TABLE, [(1, value)]).withColumn(
                "row_version", F.lit(version)
            ),
            only_newer=True,
        )
    assert collect_sorted_tuples(pairs.read()) == [(1, "new"), (2, "b"), (11, "c")]


@pytest.mark.parametrize("method", ["insert", "upsert", "replace"])
def test_writes_reject_null_or_duplicate_keys(spark, pairs, method):
    for rows in ([(5, "x"), (None, "y")], [(5, "x"), (5, "y")]):
        with pytest.raises(KeyViolation):
            getattr(pairs, method)(make_df(spark, KEY_VALUE_TABLE, rows))
    assert pairs.read().count() == 3


def test_insert_rejects_existing_key(spark, pairs):
    with pytest.raises(KeyViolation, match="already stored"):
        pairs.insert(make_df(spark, KEY_VALUE_TABLE, [(5, "x"), (11, "y")]))
    assert pairs.read().count() == 3


def test_failed_job_leaves_table_unchanged(spark, pairs):
    failing_df = spark.range(3).selectExpr(
        "id", "if(id = 2, raise_error('bad row'), 'x') AS value"
    )
    for write in (pairs.upsert, pairs.replace):
        with pytest.raises((PySparkException, Py4JJavaError), match="bad row"):
            write(failing_df)
    assert collect_sorted_tuples(pairs.read()) == [(1, "a"), (2, "b"), (11, "c")]


def test_replace_overwrites_all_partitions_and_can_read_from_target_table(pairs):
    pairs.replace(pairs.read().filter("id = 1"))
    assert collect_sorted_tuples(pairs.read()) == [(1, "a")]


def test_reopened_warehouse_reads_existing_rows(spark, warehouse, pairs):
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    assert collect_sorted_tuples(
        reopened.table(KEY_VALUE_TABLE).read()
    ) == collect_sorted_tuples(pairs.read())


def test_correction_rewrites_one_bucket_after_reopening_with_different_bucket_count(
    spark,
):
    original = Warehouse.scratch(spark, buckets=2 * 31)
    rows = [
        make_reading(province_id, day, co=1.0)
        for province_id in range(20)
        for day in ("2023-01-01", "2023-01-31")
    ]
    original.table(READINGS).insert(make_df(spark, READINGS, rows))
    readings = Warehouse(
        spark, original.location, f"{original.database}_again", buckets=7
    ).table(READINGS)
    files_before = set(readings.read().inputFiles())

    correction_df = make_df(spark, READINGS, [make_reading(5, "2023-01-31", co=2.0)])
    readings.upsert(correction_df)
    readings.fold()

    assert (
        len(files_before),
        len(files_before - set(readings.read().inputFiles())),
    ) == (4, 1)
    assert collect_sorted_tuples(readings.read().groupBy("co").count()) == [
        (1.0, 39),
        (2.0, 1),
    ]
    assert readings.read_near(correction_df).count() < 20
    assert readings.read_across(correction_df).count() == 40


def test_relative_location_with_special_characters(spark, tmp_path):
    table = Warehouse(
        spark, os.path.relpath(tmp_path / "it's here"), "relative_location"
    ).table(KEY_VALUE_TABLE)
    table.replace(make_df(spark, KEY_VALUE_TABLE, [(1, "a")]))
    assert collect_sorted_tuples(table.read()) == [(1, "a")]


def test_existing_table_with_different_columns_raises_schema_mismatch(
    spark, warehouse, pairs
):
    with pytest.raises(SchemaMismatch):
        Warehouse(spark, warehouse.location, warehouse.database).table(
            TableSpec("pairs", {"id": "int"}, ("id",))
        )


def test_reports_accept_warehouse_location_as_data_folder(spark, warehouse):
    warehouse.table(READINGS).upsert(
        make_df(spark, READINGS, [make_reading(1, "2023-01-05", air_quality_index=3)])
    )
    assert collect_sorted_tuples(national_monthly_trend(spark, warehouse.location)) == [
        (2023, 1, 1, 3.0, 0, 0, 0, None)
    ]


def test_views_require_source_tables_and_reflect_later_loads(spark, warehouse):
    with pytest.raises(AnalysisException, match="air_pollution"):
        publish(warehouse)
    readings, *_ = (warehouse.table(spec) for spec in (READINGS, PROVINCES, POPULATION))

    assert publish(warehouse) == sorted(CONTROL_COLUMNS)
    for co in (1.0, 2.0):
        readings.upsert(
            make_df(spark, READINGS, [make_reading(1, "2023-01-05", co=co)])
        )
        assert collect_sorted_tuples(
            warehouse.sql(
                "SELECT rank_co, total_co FROM monthly_rank_pollutants_by_provinces"
            )
        ) == [(1, co)]
    assert spark.catalog.currentDatabase() == "default"


def test_view_is_replaced_only_when_replace_is_true(warehouse, tmp_path):
    warehouse.table(READINGS)
    for sql, replace, expected in (
        ("SELECT 1 AS n", False, 1),
        ("SELECT 2 AS n", False, 1),
        ("SELECT 3 AS n;", True, 3),
    ):
        (tmp_path / "answer.sql").write_text(sql)
        publish(warehouse, str(tmp_path), replace)
        assert collect_sorted_tuples(warehouse.sql("SELECT n FROM answer")) == [
            (expected,)
        ]


def test_materialize_views_is_idempotent(spark, warehouse):
    readings_df = make_df(spark, READINGS, [make_reading(1, "2023-01-05", co=1.0)])
    provinces_df = make_df(spark, PROVINCES, [])
    population_df = make_df(spark, POPULATION, [(1, 2022, 5.0)])
    for _ in range(2):
        tables = materialize_views(warehouse, readings_df, provinces_df, population_df)
    assert [table.count() for table in tables.values()] == [1] * 5
