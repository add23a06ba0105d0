"""Test gap backfills and province ID migration on a populated warehouse against hand-computed results."""

import pytest

from airledger.plans.backfill import backfill
from airledger.plans.renumbering import ID_CHANGES, KEY_TAKEN, NO_NEW_ID, renumber
from airledger.schemas import GAZETTEER, POPULATION, PROVINCES, READINGS, RUN_LOG
from airledger.settings import LoadSettings
from airledger.sinks.keyed_table import KeyedTable, KeyViolation
from airledger.sinks.warehouse import Warehouse
from airledger.sources.service import RemoteService
from airledger.sources.transport import HttpTransport
from tests.support.service import ACCESS_KEY, SERVICE_URL, daily_service
from tests.support.tables import (
    parse_timestamp,
    make_df,
    make_reading,
    collect_sorted_tuples,
)


def test_backfill_fills_only_missing_hours_and_is_idempotent(spark, warehouse):
    warehouse.table(PROVINCES).append(
        make_df(spark, PROVINCES, [(1, "Alpha", 10.0, 100.0)])
    )
    warehouse.table(READINGS).append(
        make_df(spark, READINGS, [make_reading(1, "2023-01-31 00:30", pm2_5=40.0)])
    )
    service = RemoteService(
        HttpTransport(SERVICE_URL, open_url=daily_service), ACCESS_KEY
    )
    settings = LoadSettings(
        "repair", warehouse.location, start_date="2023-01-30", end_date="2023-02-02"
    )

    first_result, second_result = (
        collect_sorted_tuples(backfill(warehouse, service, settings)) for _ in range(2)
    )
    assert first_result == [
        (1, 2023, 1, 47, 1, 46, 25.0),
        (1, 2023, 2, 24, 1, 23, 10.0),
    ]
    assert second_result == [
        (1, 2023, 1, 46, 0, 46, 25.0),
        (1, 2023, 2, 23, 0, 23, 10.0),
    ]
    stored_df = (
        warehouse.table(READINGS)
        .read()
        .selectExpr("date_time", "created_at > '2024-06-03'")
    )
    assert collect_sorted_tuples(stored_df) == [
        (parse_timestamp("2023-01-30"), True),
        (parse_timestamp("2023-01-31 00:30"), False),
        (parse_timestamp("2023-02-01"), True),
    ]
    run_log = collect_sorted_tuples(warehouse.table(RUN_LOG).read(), "run_id", "status")
    assert run_log == [(1, "start"), (1, "success"), (2, "start"), (2, "success")]


def test_renumbering_swaps_and_merges_ids_quarantines_rejects_and_is_idempotent(
    spark, warehouse
):
    provinces = [
        (1, "Alpha", 10.0, 100.0),
        (2, "Old name", 11.0, 100.0),
        (3, "Alpha", 12.0, 100.0),
    ]
    readings = [
        make_reading(province_id, "2023-01-01", co=float(province_id))
        for province_id in (1, 2, 3, 9)
    ]
    for spec, rows in (
        (PROVINCES, provinces),
        (READINGS, readings),
        (POPULATION, [(3, 2020, 5.0)]),
    ):
        warehouse.table(spec).append(make_df(spark, spec, rows))
    gazetteer_rows = [
        {"row_order": 1, "changwat_e": "Beta", "lat": "11", "long": "100"},
        {"row_order": 2, "changwat_e": "Alpha", "lat": "10", "long": "100"},
    ]

    assert collect_sorted_tuples(
        renumber(warehouse, make_df(spark, GAZETTEER, gazetteer_rows))
    ) == [
        (1, 2, "place", 1, 0, 0, 0),
        (2, 1, "place", 1, 0, 0, 0),
        (3, 2, "name", 0, 1, 1, 0),
        (9, None, "none", 0, 1, 0, 0),
    ]
    files_before = warehouse.table(READINGS).read().inputFiles()
    renumber(warehouse, make_df(spark, GAZETTEER, gazetteer_rows))

    assert warehouse.table(READINGS).read().inputFiles() == files_before
    assert collect_sorted_tuples(
        warehouse.table(READINGS).read(), "province_id", "co"
    ) == [(1, 2.0), (2, 1.0)]
    assert collect_sorted_tuples(warehouse.table(POPULATION).read()) == [(2, 2020, 5.0)]
    assert collect_sorted_tuples(warehouse.table(PROVINCES).read()) == [
        (1, "Beta", 11.0, 100.0),
        (2, "Alpha", 10.0, 100.0),
    ]
    assert collect_sorted_tuples(
        warehouse.rejects.read("renumbered_readings"), "old_id", "reason"
    ) == [(3, KEY_TAKEN), (9, NO_NEW_ID)]
    assert collect_sorted_tuples(
        warehouse.table(ID_CHANGES).read(), "old_id", "new_id"
    ) == [(1, 2), (2, 1), (3, 2), (9, None)]


def test_multi_table_replace_is_atomic(spark, warehouse, monkeypatch):
    def switch_only_provinces(table, version):
        if table.spec != PROVINCES:
            raise OSError("Power cut")
        original_switch_to(table, version)

    provinces_df = make_df(spark, PROVINCES, [(1, "Alpha", 1.0, 2.0)])
    population_df = make_df(spark, POPULATION, [(1, 2020, 5.0)])
    with pytest.raises(KeyViolation):
        warehouse.replace_together(
            (PROVINCES, provinces_df), (POPULATION, population_df.union(population_df))
        )
    assert warehouse.table(PROVINCES).is_empty()

    original_switch_to = KeyedTable.switch_to
    with monkeypatch.context() as patch, pytest.raises(OSError, match="Power cut"):
        patch.setattr(KeyedTable, "switch_to", switch_only_provinces)
        warehouse.replace_together(
            (PROVINCES, provinces_df), (POPULATION, population_df)
        )
    reopened = Warehouse.open(spark, warehouse.location)
    assert [
        reopened.table(spec).read().count() for spec in (PROVINCES, POPULATION)
    ] == [1, 1]
