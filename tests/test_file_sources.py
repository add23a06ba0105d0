"""Tests for reading gazetteer CSV files and population workbooks."""

import os

import pytest

from airledger.plans.population import load_population
from airledger.plans.provinces import load_provinces, assign_province_ids
from airledger.plans.queries import build_population
from airledger.schemas import POPULATION, PROVINCES
from airledger.sources.gazetteer import read_gazetteer
from airledger.sources.queries import scan_workbooks
from airledger.sources.tables import SchemaMismatch
from airledger.sources.workbooks import arrow_uri, read_workbooks
from airledger.sources.xlsx import UnreadableWorkbook, read_first_sheet
from tests.support.spreadsheets import make_population_workbook, make_workbook
from tests.support.tables import parse_timestamp, make_df, collect_sorted_tuples

HEADER_LABELS = ["Region", "Province", "Age group"]


def test_province_ids_are_assigned_in_file_order(spark, warehouse, tmp_path):
    header = "EXTRA,LONG,LAT,TAMBON_E,AMPHOE_E,CHANGWAT_E\r\n"
    (tmp_path / "a.csv").write_text(
        f'{header}x,100.0,10.0,t1,a1,"Beta "\r\nx,102.0,12.0,t2,a1,"Beta "\r\nx,,,,,\r\n'
    )
    (tmp_path / "b.csv").write_text(
        f"{header}x,99.0,15.0,t3,a2,Alpha\r\n" + 'x,NA,"1,5",t4,a2,Beta\r\n' * 9
    )

    provinces = load_provinces(warehouse, read_gazetteer(spark, str(tmp_path)))

    valid_rows = [(1, "Beta", 10.0, 100.0), (2, "Alpha", 15.0, 99.0)]
    assert collect_sorted_tuples(provinces) == [*valid_rows, (3, "Beta", None, None)]
    assert collect_sorted_tuples(warehouse.table(PROVINCES).read()) == valid_rows
    assert collect_sorted_tuples(
        warehouse.rejects.read("provinces"), "province_id", "reason"
    ) == [(3, "no position")]

    centroids = assign_province_ids(
        read_gazetteer(spark, str(tmp_path)), at_centroid=True
    )
    assert collect_sorted_tuples(centroids) == [
        (1, "Beta", 11.0, 101.0),
        (2, "Alpha", 15.0, 99.0),
        (3, "Beta", None, None),
    ]


def test_province_ids_are_independent_of_input_splits(spark, tmp_path, set_option):
    lines = [f"t,a,P{i * 37 % 77},1,{i}\n" for i in range(500)]
    (tmp_path / "places.csv").write_text(
        "tambon_e,amphoe_e,changwat_e,lat,long\n" + "".join(lines)
    )
    set_option("spark.sql.files.maxPartitionBytes", "500")

    provinces = assign_province_ids(
        read_gazetteer(spark, str(tmp_path), line_breaks_in_cells=False)
    )
    assert collect_sorted_tuples(provinces) == [
        (i + 1, f"P{i * 37 % 77}", 1.0, i) for i in range(77)
    ]


def test_gazetteer_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "places.csv").write_text("tambon_e,amphoe_e,changwat_e,lat\nt,a,p,1\n")
    with pytest.raises(SchemaMismatch, match="long"):
        read_gazetteer(spark, str(tmp_path))


@pytest.mark.parametrize("shared_strings", [True, False])
def test_cells_round_trip(shared_strings):
    rows = [
        [" <a> & b ", None, -1.5],
        [],
        [""],
        [None] * 27 + ["line_x000D_end _x005F_x0041_"],
    ]
    assert read_first_sheet(make_workbook(rows, shared_strings)) == {
        1: {1: " <a> & b ", 3: -1.5},
        4: {28: "line\rend _x0041_"},
    }


def test_corrupt_files_raise_unreadable_workbook():
    # The corruption is synthetic.
    valid_xlsx = make_workbook([["text"]])
    for content in (
        b"",
        b"not a zip",
        valid_xlsx[: len(valid_xlsx) // 2],
        valid_xlsx[:60] + bytes(40) + valid_xlsx[100:],
    ):
        with pytest.raises(UnreadableWorkbook):
            read_first_sheet(content)


def test_scan_preserves_cell_positions_and_attaches_headers(spark, data_folder):
    content = make_population_workbook(
        ["Province", 2012.0, None, "2013"],
        ["A", 5, "stray"],
        [],
        [None, None, None, "-"],
    )
    files = [
        (1, content),
        (2**40, content),
        (3, content[:100]),
        (4, make_population_workbook(["Province"])),
    ]
    data_dir = data_folder(
        workbooks=[
            (workbook_id, "same name.xlsx", parse_timestamp("2023-01-01"), data)
            for workbook_id, data in files
        ]
    )

    cells = [
        (5, 1, "Province", "A", None),
        (5, 2, "2012", None, 5.0),
        (5, 3, None, "stray", None),
        (7, 4, "2013", "-", None),
    ]
    assert collect_sorted_tuples(scan_workbooks(spark, data_dir)) == [
        (workbook_id, *cell) for workbook_id in (1, 2**40) for cell in cells
    ]


def test_population_uses_latest_workbook_per_province_and_year(spark, data_folder):
    final = make_population_workbook(
        [*HEADER_LABELS, 2021, "2022", "Note"],
        ["North", "North", "Total", 305, 116],
        ["North", "Alpha Province", "Total", 90, 90],
        [
            "North",
            "\N{NO-BREAK SPACE}Alpha Province Province",
            "Total",
            100,
            110,
            "restated",
        ],
        ["North", "Alpha Province", "0-4", 10, 11],
        ["North", "Alpha Province", "total", 1, 1],
        [None, "North Province", "Total", 200, None],
        ["North", None, "Total", 7, 7],
    )
    revised = make_population_workbook(
        ["Province", "Age group", "Region", 2022.0],
        ["Alpha Province", "Total", "South", "-"],
        ["Omega", "Total", "South", -1],
        shared_strings=False,
    )
    data_dir = data_folder(
        workbooks=[
            (2, "final", parse_timestamp("2023-01-01"), final),
            (1, "revised", parse_timestamp("2023-06-01"), revised),
        ],
        province=[
            (1, "Alpha", 0.0, 1.0),
            (2, "Alpha", 0.0, 2.0),
            (3, "North", 0.0, 3.0),
        ],
    )

    assert collect_sorted_tuples(build_population(spark, data_dir)) == [
        ("Alpha", 2021, 1, 100.0),
        ("Alpha", 2021, 2, 100.0),
        ("Alpha", 2022, 1, None),
        ("Alpha", 2022, 2, None),
        ("North", 2021, 3, 200.0),
        ("North", 2022, 3, None),
        ("Omega", 2022, None, -1.0),
    ]


def test_directory_load_quarantines_unmatched_rows_and_corrupt_files(
    spark, warehouse, tmp_path
):
    for name, population, mtime in (("a.xlsx", 2, 2_000), ("b.xlsx", 1, 1_000)):
        rows = [
            ["R", "Alpha", "Total", population],
            ["R", "Omega", "Total", population],
        ]
        (tmp_path / name).write_bytes(
            make_population_workbook([*HEADER_LABELS, 2022], *rows)
        )
        os.utime(tmp_path / name, (mtime, mtime))
    (tmp_path / "c.xlsx").write_bytes(b"made-up damage")

    load_population(
        warehouse,
        read_workbooks(spark, str(tmp_path)),
        make_df(spark, PROVINCES, [(1, "Alpha", 0.0, 0.0)]),
    )

    assert collect_sorted_tuples(warehouse.table(POPULATION).read()) == [(1, 2022, 2.0)]
    assert collect_sorted_tuples(
        warehouse.rejects.read("population"), "province_name"
    ) == [("Omega",)]
    assert [
        row.file_path.rpartition("/")[2]
        for row in warehouse.rejects.read("workbooks").collect()
    ] == ["c.xlsx"]


def test_converts_hadoop_paths_to_arrow_uris():
    paths = ["s3a://bucket/a b", "hdfs://node:8020/in", "file:/tmp/in"]
    assert list(map(arrow_uri, paths)) == ["s3://bucket/a%20b", *paths[1:]]
