"""Test the monthly views against hand-computed results, and the data quality checks on their source tables."""

import pytest
from pyspark.errors import AnalysisException

from airledger.quality.queries import check_dimensions
from airledger.sources.tables import SchemaMismatch
from airledger.views import queries as views
from tests.support.tables import make_reading, collect_sorted_tuples


@pytest.fixture
def worked_case(data_folder):
    readings = [
        (1, "2023-12-01 00:00", 2, 10.0),
        (1, "2023-12-31 23:00", 4, 30.0),
        (1, "2024-02-01 00:00", 5, 50.0),
        (2, "2023-12-01 00:00", 1, 40.0),
        (2, "2024-01-01 00:00", 3, None),
        (3, "2023-12-01 00:00", None, float("nan")),
        (9, "2023-12-01 00:00", 5, 8.0),
    ]
    return data_folder(
        air_pollution=[
            make_reading(*key, air_quality_index=aqi, co=co)
            for *key, aqi, co in readings
        ],
        province=[
            (1, "Alpha", 0.0, 1.0),
            (2, "Beta", 0.0, 2.0),
            (3, "Gamma", 0.0, 3.0),
        ],
        population=[
            (1, 2021, 50.0),
            (1, 2022, 100.0),
            (2, 2021, 200.0),
            (3, 2022, 400.0),
        ],
    )


def collect_in_order(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


def test_averages_are_ordered_by_month_and_include_unknown_provinces(
    spark, worked_case
):
    averages_df = views.monthly_avg_pollutants_by_province(spark, worked_case)
    assert collect_in_order(averages_df, "province_name", "month", "avg_co") == [
        ("Alpha", 12, 20.0),
        ("Beta", 12, 40.0),
        ("Gamma", 12, None),
        (None, 12, 8.0),
        ("Beta", 1, None),
        ("Alpha", 2, 50.0),
    ]


def test_aqi_extremes_are_ordered_by_province(spark, worked_case):
    extremes_df = views.monthly_regulation_by_province(spark, worked_case)
    assert collect_in_order(
        extremes_df,
        "province_id",
        "highest_air_quality_index",
        "lowest_air_quality_index",
    ) == [
        (1, 4, 2),
        (1, 5, 5),
        (2, 1, 1),
        (2, 3, 3),
        (3, None, None),
        (9, 5, 5),
    ]


def test_null_totals_rank_first_and_ties_share_a_rank(spark, worked_case):
    december_df = views.monthly_rank_pollutants_by_provinces(spark, worked_case).filter(
        "month = 12"
    )
    ranks = collect_sorted_tuples(december_df, "province_id", "total_co", "rank_co")
    assert ranks == [(1, 40.0, 2), (2, 40.0, 2), (3, None, 1), (9, 8.0, 3)]


def test_rank_ties_follow_decimal_arithmetic(spark, data_folder):
    values = {
        1: [0.1, 0.2],
        2: [0.3],
        3: [1e6, 0.3, -1e6],
        4: [0.300000001],
        5: [0.0],
        6: [1.5, -1.5],
        7: [-0.01],
    }
    rows = [
        make_reading(key, f"2023-01-0{day}", co=co)
        for key in values
        for day, co in enumerate(values[key], start=1)
    ]
    ranks_df = views.monthly_rank_pollutants_by_provinces(
        spark, data_folder(air_pollution=rows)
    )
    assert [row.rank_co for row in ranks_df.collect()] == [2, 2, 2, 1, 3, 3, 4]


def test_large_totals_rank_without_precision_loss_or_overflow(spark, data_folder):
    values = {
        1: [5000000002.0],
        2: [5000000001.0, 0.5, 0.5],
        3: [2e7],
        4: [2e7, 1e-9],
        5: [1e300],
        6: [1e300, 1e300],
    }
    rows = [
        make_reading(key, f"2023-01-0{day}", co=co)
        for key in values
        for day, co in enumerate(values[key], start=1)
    ]
    ranks_df = views.monthly_rank_pollutants_by_provinces(
        spark, data_folder(air_pollution=rows)
    )
    expected = [
        (3, 5000000002.0),
        (3, 5000000002.0),
        (5, 2e7),
        (4, 2e7),
        (2, 1e300),
        (1, 2e300),
    ]
    assert collect_in_order(ranks_df, "rank_co", "total_co") == expected


def test_previous_month_lag_skips_missing_months(spark, worked_case):
    trend_df = views.air_quality_trend_next_month(spark, worked_case)
    assert collect_in_order(trend_df, "province_id", "air_quality_prev_month")[3:] == [
        (9, None),
        (2, 1.0),
        (1, 3.0),
    ]


def test_exposure_requires_population_for_latest_year(spark, worked_case):
    exposure_df = views.exposure_pollutants_by_population(spark, worked_case)
    per_capita = collect_in_order(
        exposure_df, "province_id", "total_population", "avg_co"
    )
    assert per_capita == [(1, 100.0, 0.2), (3, 400.0, None), (1, 100.0, 0.5)]


def test_dimension_checks_raise_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(AnalysisException, match="province"):
        check_dimensions(spark, str(tmp_path))
    spark.range(1).toDF("province_id").write.parquet(str(tmp_path / "province.parquet"))
    with pytest.raises(SchemaMismatch, match="province_name"):
        check_dimensions(spark, str(tmp_path))


def test_empty_tables_fail_all_checks(spark, data_folder):
    assert (
        collect_sorted_tuples(
            check_dimensions(spark, data_folder()), "checked", "violations", "passed"
        )
        == [(0, 0, False)] * 8
    )
