"""Tests that compare the workbook jobs with a regex-based reference parser on generated data."""

import html
import io
import re
import zipfile

import pandas as pd
import pytest

from airledger.expected import expected_sql
from airledger.plans.queries import (
    build_population,
    build_provinces,
    normalize_readings,
    run_first_load,
)
from airledger.sources.queries import scan_workbooks
from tests.support.comparison import run_sql
from tests.support.tables import collect_sorted_tuples


@pytest.fixture(scope="module")
def sheets(medium_data):
    """Return each readable workbook's data rows as ``{row: {column: (header, value)}}``, oldest workbook first."""
    workbooks = pd.read_parquet(f"{medium_data}/workbooks.parquet").sort_values(
        ["modified_at", "workbook_id"]
    )
    files = {row.workbook_id: io.BytesIO(row.content) for row in workbooks.itertuples()}
    return {
        workbook_id: data_rows(zipfile.ZipFile(file))
        for workbook_id, file in files.items()
        if zipfile.is_zipfile(file)
    }


@pytest.fixture(scope="module")
def head_counts(sheets):
    """Return the latest population for each province name and year."""
    populations = {}
    for sheet in sheets.values():
        rows = [dict(cells.values()) for cells in sheet.values()]
        for row in rows:
            if row["Age group"] == "Total" and row["Province"] not in {
                None,
                *(other["Region"] for other in rows),
            }:
                name = row["Province"].replace(" Province", "").strip()
                for year in filter(str.isdigit, row):
                    populations[name, int(year)] = (
                        row[year] if isinstance(row[year], float) else None
                    )
    return populations


def data_rows(archive):
    def extract_text(xml):
        return html.unescape(re.sub("<[^>]*>", "", xml))

    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    sheet_rel_id = re.search(
        r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ).group(1)
    target = re.search(
        f'Id="{sheet_rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    ).group(1)

    rows = {}
    for letter, row_num, attrs, xml in re.findall(
        r'<c r="(\w)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{target}"], re.DOTALL
    ):
        value = (
            strings[int(extract_text(xml))]
            if '"s"' in attrs
            else extract_text(xml) if attrs else float(extract_text(xml))
        )
        rows.setdefault(int(row_num), {})[ord(letter) - ord("A") + 1] = value
    headers = {
        column: str(value).removesuffix(".0") for column, value in rows[4].items()
    }
    return {
        row_num: {
            column: (header, rows[row_num].get(column))
            for column, header in headers.items()
        }
        for row_num in sorted(rows)[:-2]
        if row_num > 4
    }


def test_every_cell_is_scanned(spark, medium_data, sheets):
    assert collect_sorted_tuples(scan_workbooks(spark, medium_data)) == sorted(
        (
            workbook_id,
            row,
            column,
            header,
            *((value, None) if isinstance(value, str) else (None, value)),
        )
        for workbook_id, sheet in sheets.items()
        for row, cells in sheet.items()
        for column, (header, value) in cells.items()
        if value is not None
    )


def test_population_is_joined_to_provinces_by_name(spark, medium_data, head_counts):
    ids_by_name = (
        pd.read_parquet(f"{medium_data}/province.parquet")
        .groupby("province_name")
        .province_id.agg(list)
    )
    expected = [
        (*key, province_id, count)
        for key, count in head_counts.items()
        for province_id in ids_by_name.get(key[0], [None])
    ]
    assert collect_sorted_tuples(build_population(spark, medium_data)) == sorted(
        expected
    )


def test_first_load_joins_provinces_readings_and_population(
    spark, medium_data, head_counts, tmp_path
):
    provinces = (
        run_sql(medium_data, expected_sql(build_provinces))
        .to_pandas()
        .dropna(subset=["lat", "long"])
    )
    provinces = provinces.sort_values("province_id").drop_duplicates(
        ["lat", "long"], keep="last"
    )
    responses = pd.read_parquet(f"{medium_data}/api_responses.parquet").drop(
        columns="province_id"
    )
    responses.merge(provinces, on=["lat", "long"]).to_parquet(
        tmp_path / "api_responses.parquet"
    )
    readings = run_sql(str(tmp_path), expected_sql(normalize_readings)).to_pandas()
    sorted_readings = readings.sort_values(["created_at", "response_id", "position"])
    latest_readings = sorted_readings.drop_duplicates(
        ["province_id", "date_time"], keep="last"
    )
    monthly_groups = latest_readings.groupby(
        [
            "province_id",
            latest_readings.date_time.dt.year,
            latest_readings.date_time.dt.month,
        ]
    )
    names_by_id = provinces.set_index("province_id").province_name
    latest_year = max(year for name, year in head_counts if name in set(names_by_id))

    result = run_first_load(spark, medium_data).collect()
    assert len(result) == monthly_groups.ngroups > 50
    for row in result:
        group = monthly_groups.get_group((row.province_id, row.year, row.month))
        aggregates = [
            group.air_quality_index.mean(),
            group.air_quality_index.max(),
            group.pm2_5.mean(),
        ]
        assert list(row[4:7]) == pytest.approx(
            [None if pd.isna(value) else value for value in aggregates]
        )
        assert row.province_name == names_by_id[row.province_id]
        assert row.total_population == head_counts.get((row.province_name, latest_year))
