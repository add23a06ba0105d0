"""Tests for dimension loads, API fetches and data quality checks against hand-computed results."""

from airledger.plans import queries as loads
from airledger.quality import queries as checks
from tests.support.tables import (
    parse_timestamp,
    body,
    make_feed_record,
    element,
    epoch,
    make_reading,
    make_response,
    collect_sorted_tuples,
)

NAN = float("nan")
PROVINCE_ROWS = [(1, "Alpha", 10.0, 100.0), (2, "Beta", 11.0, 100.0)]


def test_upsert_provinces_reassigns_ids_by_gazetteer_position(spark, data_folder):
    places = [
        ("Hidden", "10", "100"),
        ("Fresh", "12", "100"),
        (" Renamed", "10.0", "100"),
        ("Nowhere", "NA", "100"),
    ]
    gazetteer = [
        (row_order, None, None, None, *place) for row_order, place in enumerate(places)
    ]
    assert collect_sorted_tuples(
        loads.upsert_provinces(
            spark, data_folder(province=PROVINCE_ROWS, gazetteer=gazetteer)
        )
    ) == [
        (10.0, 100.0, 3, "Renamed", 1, "updated", False),
        (11.0, 100.0, 2, "Beta", 2, "kept", True),
        (12.0, 100.0, 2, "Fresh", None, "inserted", True),
    ]


def test_upsert_population_uses_last_sheet_row_even_when_null(spark, data_folder):
    data_dir = data_folder(
        province=PROVINCE_ROWS,
        population=[(1, 2018, 5.0), (1, 2020, 6.0), (2, 2018, 7.0)],
        population_sheet=[
            (1, "North", "Alpha", "Total", 1.0, 1.0, 1.0),
            (2, "North", "Alpha Province", "Total", None, 6.0, 8.0),
            (3, "North", "BETA", "Total", 1.0, 1.0, 1.0),
        ],
    )
    assert collect_sorted_tuples(loads.upsert_population(spark, data_dir)) == [
        (1, 2018, None, 5.0, "updated"),
        (1, 2020, 6.0, 6.0, "updated"),
        (1, 2022, 8.0, None, "inserted"),
        (2, 2018, 7.0, 7.0, "kept"),
    ]


def test_subtotals_are_detected_before_labels_are_normalized(spark, data_folder):
    rows = [
        ("Alpha", "Alpha", "Total"),
        ("Alpha", "Alpha Province", "Total"),
        (None, "Delta\xa0", "Total"),
    ]
    rows += [("Alpha", "Beta", "total"), ("Alpha", None, "Total")]
    sheet = [(row_order, *row, -1.0, None, 3.0) for row_order, row in enumerate(rows)]
    data_dir = data_folder(province=PROVINCE_ROWS, population_sheet=sheet)
    assert collect_sorted_tuples(loads.unpivot_population_sheet(spark, data_dir)) == [
        (row_order, year, province_id, name, count)
        for row_order, province_id, name in ((1, 1, "Alpha"), (2, None, "Delta"))
        for year, count in ((2018, -1.0), (2020, None), (2022, 3.0))
    ]


def test_fetch_history_and_current_keeps_overlap_and_ignores_later_responses(
    spark, data_folder
):
    noon = "2024-06-03 12:00"
    out_of_range = [element("2022-12-31 23:59:59"), element("2024-06-03 12:00:01")]
    data_dir = data_folder(
        province=PROVINCE_ROWS,
        api_responses=[
            make_response(
                1,
                body(
                    element("2023-01-01", 1),
                    element(noon, 1),
                    element(noon, 2),
                    *out_of_range,
                ),
                province_id=2,
            ),
            make_response(2, body(element("2023-01-01", 5)), "2024-05-31"),
            make_response(3, body(element(noon, 3)), noon, endpoint="current"),
            make_response(
                4,
                body(element("2024-06-01", 4)),
                "2024-06-03 12:00:01",
                endpoint="current",
            ),
            make_response(
                5,
                body(element(noon, 5)),
                "2024-06-04",
                endpoint="current",
                status_code=503,
            ),
        ],
    )
    assert collect_sorted_tuples(
        loads.fetch_history_and_current(spark, data_dir),
        "province_id",
        "endpoint",
        "dt",
        "aqi",
    ) == [
        (1, "current", epoch(noon), 3),
        (1, "history", epoch("2023-01-01"), 1),
        (1, "history", epoch(noon), 2),
    ]
    assert collect_sorted_tuples(
        loads.fetch_current(spark, data_dir), "province_id", "dt", "aqi"
    ) == [(1, epoch("2024-06-01"), 4)]


def test_feed_reconciliation_treats_nan_as_null(spark, data_folder):
    data_dir = data_folder(
        air_pollution=[
            make_reading(
                province_id, "2023-01-01", air_quality_index=1, co=NAN, pm10=3.0
            )
            for province_id in (1, 2)
        ],
        reading_feed=[
            make_feed_record(1, 1, "2023-01-01", "2024-06-02", pm10=3.0),
            make_feed_record(2, 1, "2023-01-01", "2024-06-01", pm10=9.0),
            make_feed_record(3, 2, "2023-01-01", aqi=2, no=1.0),
            make_feed_record(4, 3, "2023-01-01"),
        ],
    )
    assert collect_sorted_tuples(
        checks.reconcile_feed_with_store(spark, data_dir).drop("date_time")
    ) == [
        (1, "unchanged", None, 0),
        (2, "corrected", "air_quality_index,no,pm10", 1),
        (3, "new", None, 0),
    ]


def test_profile_counts_each_value_in_exactly_one_category(spark, data_folder):
    values = [
        (0, 0.0),
        (6, 7.0),
        (5, -9999.0),
        (None, float("-inf")),
        (1, NAN),
        (None, None),
    ]
    rows = [
        make_reading(1, f"2023-01-0{day}", air_quality_index=aqi, co=co)
        for day, (aqi, co) in enumerate(values, 1)
    ]
    profile = collect_sorted_tuples(
        checks.profile_readings(spark, data_folder(air_pollution=rows))
    )
    assert len(profile) == 9 and profile[:3] == [
        (
            1,
            "air_quality_index",
            6,
            2,
            0,
            2,
            2,
            1.0,
            5.0,
            parse_timestamp("2023-01-05"),
        ),
        (1, "co", 6, 1, 2, 1, 2, 0.0, 7.0, parse_timestamp("2023-01-02")),
        (1, "nh3", 6, 6, 0, 0, 0, None, None, None),
    ]


def test_coverage_gaps_extend_to_range_bounds_and_backfill_requests_are_trimmed_to_gaps(
    spark, data_folder
):
    times = [
        "2022-12-31 23:00",
        "2023-01-01 00:59",
        "2023-01-01 03:00",
        "2023-01-30 23:00",
        "2024-06-03 00:00",
    ]
    data_dir = data_folder(
        province=PROVINCE_ROWS,
        air_pollution=[
            make_reading(province_id, time) for time in times for province_id in (1, 9)
        ],
    )
    assert collect_sorted_tuples(checks.find_coverage_gaps(spark, data_dir)) == [
        (
            1,
            parse_timestamp("2023-01-01 01:00"),
            parse_timestamp("2023-01-01 03:00"),
            2,
        ),
        (
            1,
            parse_timestamp("2023-01-01 04:00"),
            parse_timestamp("2023-01-30 23:00"),
            715,
        ),
        (1, parse_timestamp("2023-01-31"), parse_timestamp("2024-06-03"), 11_736),
        (2, parse_timestamp("2023-01-01"), parse_timestamp("2024-06-03"), 12_456),
    ]

    requests = collect_sorted_tuples(
        checks.plan_backfill_requests(spark, data_dir).drop("lat", "long")
    )
    assert len(requests) == 36
    assert requests[0] == (
        1,
        0,
        epoch("2023-01-01 01:00"),
        epoch("2023-01-30 22:59:59"),
        717,
    )
    assert requests[-1] == (
        2,
        17,
        epoch("2024-05-25"),
        epoch("2024-06-02 23:59:59"),
        216,
    )


def test_population_reconciliation_tolerates_differences_up_to_one_half(
    spark, data_folder
):
    sheet = [
        ("North", "North", "Total", 10.5, 12.0, 0.0),
        ("North", "Alpha", "Total", 10.5, 10.75, None),
        ("North", "Alpha", "0-4", 99.0, 99.0, 99.0),
        ("North", "Alpha", "0-4", 4.0, 10.0, None),
        ("North", "Alpha", "total", 6.0, None, None),
    ]
    data_dir = data_folder(
        population_sheet=[(row_order, *row) for row_order, row in enumerate(sheet)]
    )
    assert collect_sorted_tuples(
        checks.reconcile_population_totals(spark, data_dir)
    ) == [
        ("age_bands", "Alpha", 2020, 10.75, 10.0, 0.75),
        ("age_bands", "Alpha", 2022, None, 0.0, None),
        ("provinces", "North", 2020, 12.0, 10.75, 1.25),
    ]
