"""Test data quality reports that have no reference SQL, and the report code paths for very large groups."""

from datetime import timedelta

from airledger.expected import expected_sql
from airledger.quality.feed import build_version_history
from airledger.quality.queries import (
    audit_workbooks,
    compare_population_editions,
    find_stray_subdistricts,
    find_stuck_values,
    reading_revision_history,
)
from airledger.schemas import FEED
from airledger.sources.tables import read_table
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.spreadsheets import make_population_workbook
from tests.support.tables import parse_timestamp, make_reading, collect_sorted_tuples

HEADER_LABELS = ["Region", "Province", "Age group"]


def test_version_history_matches_reference_sql_for_large_groups(
    spark, awkward_data, many_partitions
):
    versions_df = build_version_history(read_table(spark, awkward_data, FEED), limit=3)
    assert_same_rows(
        versions_df.toArrow(),
        run_sql(awkward_data, expected_sql(reading_revision_history)),
    )


def test_detects_minimum_length_stuck_run_at_any_start_time(spark, data_folder):
    start_times = {
        province_id: parse_timestamp("2023-12-31 15:00")
        + timedelta(minutes=20 * province_id)
        for province_id in range(30)
    }
    rows = []
    for province_id, start in start_times.items():
        rows += [
            make_reading(
                province_id, start + timedelta(hours=hour), co=7.0, o3=float(hour < 6)
            )
            for hour in range(7)
        ]
        rows += [
            make_reading(province_id, start + timedelta(minutes=minute), co=8.0)
            for minute in (-1, 361)
        ]

    assert collect_sorted_tuples(
        find_stuck_values(spark, data_folder(air_pollution=rows))
    ) == [
        (province_id, "co", start, start + timedelta(hours=6), 7, 7.0)
        for province_id, start in start_times.items()
    ]


def test_distinguishes_swapped_coordinates_from_other_outliers(spark, data_folder):
    points = [
        (10.0, 100.0),
        (10.1, 100.2),
        (10.2, 100.1),
        (9.9, 99.9),
        (100.1, 10.1),
        (15.0, 100.0),
    ]
    rows = [
        {
            "row_order": row_order,
            "changwat_e": "Alpha",
            "lat": str(lat),
            "long": str(long),
        }
        for row_order, (lat, long) in enumerate(points)
    ]
    outliers_df = find_stray_subdistricts(spark, data_folder(gazetteer=rows))
    assert collect_sorted_tuples(outliers_df, "row_order", "looks_swapped") == [
        (4, True),
        (5, False),
    ]


def test_workbook_audit_detects_duplicate_and_corrupt_files(spark, data_folder):
    valid_workbook = make_population_workbook(
        [*HEADER_LABELS, 2020, "2022"],
        ["R", "Alpha", "Total", 1, 2],
        ["R", "Alpha", "0-4", 1, 1],
    )
    files = [
        valid_workbook,
        valid_workbook,
        valid_workbook[:99],
        make_population_workbook(HEADER_LABELS),
    ]
    data_dir = data_folder(
        workbooks=[
            (file_id, "file", parse_timestamp("2023-01-01"), content)
            for file_id, content in enumerate(files)
        ]
    )

    assert collect_sorted_tuples(
        audit_workbooks(spark, data_dir).drop("file_path", "modified_at")
    ) == [
        (0, None, 2, 2020, 2022, None),
        (1, 0, 2, 2020, 2022, None),
        (2, None, 0, None, None, "BadZipFile: File is not a zip file"),
        (3, None, 0, None, None, None),
    ]


def test_population_edition_comparison_uses_only_positive_counts(spark, data_folder):
    workbook = make_population_workbook(
        [*HEADER_LABELS, 2020, 2022], ["R", "Alpha Province", "Total", 50, 100]
    )
    data_dir = data_folder(
        province=[(1, "Alpha", 0.0, 0.0)],
        population=[(1, 2022, 80.0), (2, 2022, 5.0)],
        population_sheet=[
            (1, "R", "Alpha", "Total", 1.0, 1.0, 1.0),
            (2, "R", "Alpha", "Total", None, -1.0, 90.0),
        ],
        workbooks=[(1, "file", parse_timestamp("2023-01-01"), workbook)],
    )

    assert collect_sorted_tuples(compare_population_editions(spark, data_dir)) == [
        (1, 2018, None, None, None, None),
        (1, 2020, None, -1.0, 50.0, None),
        (1, 2022, 80.0, 90.0, 100.0, 0.2),
        (2, 2022, 5.0, None, None, None),
    ]
