"""End-to-end tests for loads: initial load, refresh, recovery and the CLI."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest

from airledger.cli import main
from airledger.plans.load import LOAD_COUNTS, run_load
from airledger.plans.queries import normalize_readings, run_first_load
from airledger.plans.readings import (
    extract_feed_readings,
    extract_response_readings,
    insert_batches,
)
from airledger.quality.dimensions import count_dimension_violations
from airledger.schemas import FEED, PROVINCES, READINGS, RESPONSES, RUN_LOG
from airledger.settings import LoadSettings
from airledger.sinks.keyed_table import KeyedTable
from tests.support.spreadsheets import make_population_workbook
from tests.support.tables import (
    parse_timestamp,
    body,
    make_feed_record,
    element,
    make_df,
    make_reading,
    make_response,
    collect_sorted_tuples,
)

HEADER = ["Region", "Province", "Age group", 2021, 2022]


@pytest.fixture
def settings(warehouse, tmp_path):
    """Write input files for 77 provinces and return load settings that point to them."""
    gazetteer_lines = [f"T{i},A,P{i % 77},{i % 77},{i / 4}\n" for i in range(231)]
    (tmp_path / "places.csv").write_text(
        "TAMBON_E,AMPHOE_E,CHANGWAT_E,LAT,LONG\n" + "".join(gazetteer_lines)
    )
    population_rows = [
        ["Whole", f"P{i} Province", "Total", 100, 200] for i in range(77)
    ]
    (tmp_path / "people.xlsx").write_bytes(
        make_population_workbook(
            HEADER, ["Whole", "Whole", "Total", 1, 1], *population_rows
        )
    )
    return LoadSettings(
        job_name="nightly",
        warehouse=warehouse.location,
        database=warehouse.database,
        gazetteer=str(tmp_path / "places.csv"),
        workbooks=str(tmp_path / "people.xlsx"),
        start_date="2024-05-31",
        end_date="2024-06-03",
        province_ids=[2, 3],
    )


def test_first_load_joins_responses_on_coordinates(spark, data_folder):
    workbook = make_population_workbook(
        HEADER, ["R", "Alpha Province", "Total", 10, 20], ["R", "Hidden", "Total", 1, 1]
    )
    january_readings = [element("2019-01-01", 4, pm2_5=-2), element("2019-01-02", 2)]
    data_dir = data_folder(
        gazetteer=[
            {"row_order": 5, "changwat_e": "Hidden", "lat": "10", "long": "100"},
            {"row_order": 6, "changwat_e": "Alpha ", "lat": "10.0", "long": "100.0"},
            {"row_order": 7, "changwat_e": "Beta", "lat": "11", "long": "100"},
        ],
        workbooks=[(1, "counts.xlsx", parse_timestamp("2023-01-01"), workbook)],
        api_responses=[
            make_response(1, body(*january_readings), "2024-06-02", province_id=None),
            make_response(2, body(element("2019-01-01", 5, pm2_5=99)), "2024-06-01"),
            make_response(
                3,
                body(element("2024-02-01", 1), element("2024-02-01", 3, pm2_5=7)),
                lat=11.0,
            ),
            make_response(4, body(element("2024-02-01")), lat=12.0),
        ],
    )

    assert collect_sorted_tuples(run_first_load(spark, data_dir)) == [
        (2, "Alpha", 2019, 1, 3.0, 4, -2.0, 20.0),
        (3, "Beta", 2024, 2, 3.0, 3, 7.0, None),
    ]


def test_future_end_date_fails_the_run_and_is_logged(spark, warehouse, settings):
    with pytest.raises(ValueError, match="future"):
        run_load(spark, settings, now=datetime(2024, 6, 2, tzinfo=UTC))

    start_entry, failure_entry = (
        warehouse.table(RUN_LOG).read().orderBy("logged_at").collect()
    )
    assert (start_entry.status, failure_entry.status) == ("start", "fail")
    assert " - ERROR - The end date 2024-06-03 lies in the future" in failure_entry.logs


def test_inserts_valid_batches_and_quarantines_conflicting_batches(spark, warehouse):
    warehouse.table(READINGS).insert(
        make_df(spark, READINGS, [make_reading(1, "2023-01-01", co=1.0)])
    )
    conflicting_batch = [
        make_feed_record(1, 1, "2023-01-01", co=2.0),
        make_feed_record(2, 1, "2023-01-02") | {"batch_id": 1},
    ]
    new_record = make_feed_record(3, 2, "2023-01-01", co=3.0)

    insert_batches(
        warehouse, make_df(spark, FEED, [*conflicting_batch, new_record, new_record])
    )

    assert collect_sorted_tuples(
        warehouse.table(READINGS).read(), "province_id", "co"
    ) == [(1, 1.0), (2, 3.0)]
    assert collect_sorted_tuples(
        warehouse.rejects.read("batches"), "record_id", "reason"
    ) == [(1, "stored_key"), (2, "stored_key")]


def test_extreme_timestamps_are_loaded_or_quarantined(spark, warehouse, data_folder):
    epochs = {1: 1_700_000_000_000, 2: -70_000_000_000, 3: 2**62}
    feed = make_df(
        spark,
        FEED,
        [
            make_feed_record(record_id, 1, "2023-01-01") | {"dt": dt}
            for record_id, dt in epochs.items()
        ],
    )
    responses = [make_response(1, body(*({"dt": dt} for dt in epochs.values())))]

    assert collect_sorted_tuples(insert_batches(warehouse, feed), "outcome") == [
        ("inserted",),
        ("inserted",),
        ("time_out_of_range",),
    ]
    warehouse.table(READINGS).upsert(extract_feed_readings(feed, warehouse.rejects))
    extract_response_readings(make_df(spark, RESPONSES, responses), warehouse.rejects)

    for df in (
        warehouse.table(READINGS).read(),
        normalize_readings(spark, data_folder(api_responses=responses)),
    ):
        assert collect_sorted_tuples(df.selectExpr("year(date_time)")) == [
            (-249,),
            (55_840,),
        ]
    for reject_type in ("records", "responses"):
        assert collect_sorted_tuples(warehouse.rejects.read(reject_type), "reason") == [
            ("time_out_of_range",)
        ]


def test_failed_upsert_writes_no_load_counts(spark, warehouse, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("Disk full")

    warehouse.table(PROVINCES).insert(
        make_df(spark, PROVINCES, [(1, "Alpha", 10.0, 100.0)])
    )
    make_df(
        spark, RESPONSES, [make_response(1, body(element("2023-01-01")))]
    ).write.parquet(str(tmp_path / "landed"))
    monkeypatch.setattr(KeyedTable, "upsert", raise_disk_full)
    with pytest.raises(OSError, match="Disk full"):
        run_load(
            spark,
            LoadSettings(
                "job",
                warehouse.location,
                warehouse.database,
                responses=str(tmp_path / "landed"),
            ),
        )
    assert warehouse.table(LOAD_COUNTS).is_empty()


@pytest.mark.parametrize("flaw", [{"match_by": "name"}, {"start_date": "2023-01-01"}])
def test_inconsistent_settings_are_rejected(flaw):
    with pytest.raises(ValueError):
        LoadSettings("job", "folder", **flaw)
