"""Tests for reports against hand-computed results, covering ties, gaps, nulls and boundary values."""

from datetime import date, timedelta

import pytest

from airledger.reports import queries
from tests.support.tables import parse_timestamp, make_reading, collect_sorted_tuples

NAN = float("nan")
PROVINCE_ROWS = [
    (1, "Alpha", 10.0, 100.0),
    (2, "Beta", 10.4, 100.0),
    (3, "Gamma", 10.9, 100.0),
]


def make_hourly_readings(province_id, start, measure, values):
    """Build one reading per hour from ``start``, skipping hours whose value is ``...``."""
    return [
        make_reading(
            province_id,
            parse_timestamp(start) + timedelta(hours=hour),
            **{measure: value},
        )
        for hour, value in enumerate(values)
        if value is not ...
    ]


def make_aqi_reading(province_id, time, aqi):
    return make_reading(province_id, time, air_quality_index=aqi)


def test_priority_ranking_keeps_ties_and_resets_streak_after_missing_month(
    spark, data_folder
):
    december_rows = [
        make_aqi_reading(province_id, "2022-12-01", aqi)
        for province_id, aqi in enumerate([5, 5, 4, 3, 2, 1, 0, None], 1)
    ]
    later_rows = [
        make_aqi_reading(1, "2023-01-01", 1),
        make_aqi_reading(1, "2023-01-02", 2),
        make_aqi_reading(1, "2023-03-01", 1),
    ]
    data_dir = data_folder(
        air_pollution=december_rows + later_rows, province=PROVINCE_ROWS
    )
    priority_df = queries.regulation_priority_provinces(spark, data_dir)
    assert collect_sorted_tuples(
        priority_df,
        "province_id",
        "month",
        "province_name",
        "priority",
        "months_running",
    ) == [
        (1, 1, "Alpha", 1, 2),
        (1, 3, "Alpha", 1, 1),
        (1, 12, "Alpha", 1, 1),
        (2, 12, "Beta", 1, 1),
        (3, 12, "Gamma", 2, 1),
        (4, 12, None, 3, 1),
        (5, 12, None, 4, 1),
        (6, 12, None, 5, 1),
    ]


def test_trend_accounts_for_gaps_and_projects_month_after_latest_reading(
    spark, data_folder
):
    rising_rows = [
        make_aqi_reading(1, f"2023-0{month}-01", month) for month in (1, 2, 4)
    ]
    short_series_rows = [
        make_aqi_reading(2, "2023-01-01", 1),
        make_aqi_reading(2, "2023-02-01", 1),
        make_aqi_reading(2, "2023-12-31", None),
    ]
    trend_df = queries.project_next_month_trend(
        spark, data_folder(air_pollution=rising_rows + short_series_rows)
    )
    assert collect_sorted_tuples(trend_df) == [
        (1, 3, pytest.approx(1), date(2024, 1, 1), pytest.approx(13))
    ]


def test_year_over_year_uses_older_years_for_baseline_but_not_as_previous_year(
    spark, data_folder
):
    co_by_year = {2018: 0.0, 2019: 6.0, 2020: -9999.0, 2021: 9.0, 2022: 18.0}
    data_dir = data_folder(
        air_pollution=[
            make_reading(1, f"{year}-05-01", co=co) for year, co in co_by_year.items()
        ]
    )
    assert collect_sorted_tuples(
        queries.year_over_year_change(spark, data_dir).drop(
            "province_id", "pollutant", "month"
        )
    ) == [
        (2018, 0.0, None, None, 0, None, None),
        (2019, 6.0, 0.0, None, 1, 0.0, None),
        (2021, 9.0, None, None, 2, 3.0, 3.0),
        (2022, 18.0, 9.0, 2.0, 3, 5.0, 3.6),
    ]


def test_local_month_starts_seven_hours_before_utc_month(spark, data_folder):
    rows = [
        ("2023-12-31 16:59:59", 1, NAN),
        ("2023-12-31 17:00", 2, -10.0),
        ("2024-01-01 00:00", 5, 4.0),
    ]
    data_dir = data_folder(
        air_pollution=[
            make_reading(1, time, air_quality_index=aqi, pm2_5=value)
            for time, aqi, value in rows
        ]
    )
    means = collect_sorted_tuples(queries.monthly_avg_local_time(spark, data_dir))
    assert means == [(1, 2023, 12, 1, 0, 1.0, None), (1, 2024, 1, 2, 1, 3.5, -3.0)]


def test_daily_air_quality_weights_hours_equally_and_reports_earliest_peak(
    spark, data_folder
):
    pm2_5_by_time = {
        "08:00": 10.0,
        "08:20": 40.0,
        "08:40": 10.0,
        "09:00": 40.0,
        "10:00": NAN,
    }
    rows = [
        make_reading(1, f"2023-01-01 {time}", pm2_5=value)
        for time, value in pm2_5_by_time.items()
    ]
    daily_df = queries.daily_air_quality(
        spark, data_folder(air_pollution=[*rows, make_aqi_reading(1, "2023-01-02", 3)])
    )
    assert collect_sorted_tuples(
        daily_df,
        "hours_covered",
        "avg_pm2_5",
        "highest_air_quality_index",
        "peak_pm2_5",
        "peak_at",
    ) == [
        (1, None, 3, None, None),
        (3, 30.0, None, 40.0, parse_timestamp("2023-01-01 08:20")),
    ]


def test_rolling_means_require_minimum_hours_in_window(spark, data_folder):
    o3_rows = make_hourly_readings(
        1, "2022-12-31 20:00", "o3", [1.0, 2.0, 3.0, 4.0, 5.0, 9.0, ..., -1.0, ..., 7.0]
    )
    pm2_5_rows = make_hourly_readings(2, "2023-01-01", "pm2_5", [19.0] + [1.0] * 17)
    means_df = queries.rolling_pollutant_means(
        spark, data_folder(air_pollution=o3_rows + pm2_5_rows)
    )
    rows = collect_sorted_tuples(
        means_df, "province_id", "hour_start", "o3_8h", "pm2_5_24h"
    )
    assert [row[2] for row in rows if row[0] == 1] == [None] * 5 + [4, 4, None]
    assert [row[3] for row in rows if row[0] == 2] == [None] * 17 + [2]


def test_interpolates_only_gaps_up_to_three_hours(spark, data_folder):
    rows = make_hourly_readings(
        1,
        "2022-12-31 22:00",
        "pm2_5",
        [0.0, ..., -9999.0, ..., 8.0, ..., ..., ..., ..., 1.0, None],
    )
    series = collect_sorted_tuples(
        queries.fill_short_gaps(spark, data_folder(air_pollution=rows))
    )
    assert [row[2:] for row in series] == [
        (0, False),
        (2, True),
        (4, True),
        (6, True),
        (8, False),
        (1, False),
    ]


def test_episode_ends_when_aqi_improves_or_data_ends(spark, data_folder):
    rows = make_hourly_readings(
        1, "2023-01-31 22:00", "air_quality_index", [4, 5, 4, 3, 4, 4, None, 4, 4, 4]
    )
    null_aqi_row = make_reading(1, "2023-01-31 23:30", pm2_5=80.0)
    assert collect_sorted_tuples(
        queries.pollution_episodes(
            spark, data_folder(air_pollution=[*rows, null_aqi_row])
        )
    ) == [
        (
            1,
            parse_timestamp("2023-01-31 22:00"),
            parse_timestamp("2023-02-01 01:00"),
            3,
            5,
            80.0,
            True,
        ),
        (
            1,
            parse_timestamp("2023-02-01 05:00"),
            parse_timestamp("2023-02-01 08:00"),
            3,
            4,
            None,
            False,
        ),
    ]


def test_level_shares_use_hourly_max_and_break_ties_by_higher_level(spark, data_folder):
    rows = make_hourly_readings(
        1, "2023-01-01", "air_quality_index", [1, 1, 1, 4, 0, 6, None, 2]
    )
    rows.append(make_aqi_reading(1, "2023-01-01 00:30", 4))
    shares_df = queries.index_level_shares(
        spark, data_folder(air_pollution=rows, province=PROVINCE_ROWS)
    )
    assert collect_sorted_tuples(shares_df) == [
        (1, "Alpha", 2023, 2, 1, 0, 2, 0, 0.4, 4)
    ]


def test_exposure_weights_provinces_by_same_year_population(spark, data_folder):
    rows = [
        (1, "2018-01-01", 5.0),
        (1, "2018-02-01", 15.0),
        (2, "2018-01-01", 30.0),
        (3, "2018-01-01", 99.0),
    ]
    rows += [
        (1, "2019-01-01", 99.0),
        (1, "2020-12-31 23:00", 50.0),
        (1, "2021-01-01", 99.0),
    ]
    data_dir = data_folder(
        air_pollution=[
            make_reading(province_id, time, co=co) for province_id, time, co in rows
        ],
        population=[
            (1, 2018, 100.0),
            (2, 2018, 300.0),
            (3, 2018, 0.0),
            (1, 2020, 100.0),
            (1, 2021, 100.0),
        ],
    )
    assert collect_sorted_tuples(
        queries.population_weighted_exposure(spark, data_dir)
    ) == [
        ("2018", "co", 2, 400.0, 25.0),
        ("2018-2020", "co", 3, 500.0, 30.0),
        ("2020", "co", 1, 100.0, 50.0),
    ]


def test_day_at_threshold_or_with_too_few_hours_breaks_exceedance_streak(
    spark, data_folder
):
    days = [(38.0, 18), (38.0, 18), (37.5, 24), (38.0, 18), (38.0, 17), (38.0, 18)]
    rows = [
        make_hourly_readings(1, f"2023-01-0{day}", "pm2_5", [value] * hours)
        for day, (value, hours) in enumerate(days, 1)
    ]
    data_dir = data_folder(
        air_pollution=sum(rows, []),
        population=[(1, 2020, 10.0), (1, 2022, -1.0), (1, 2024, 99.0)],
    )
    assert collect_sorted_tuples(queries.exceedance_days(spark, data_dir)) == [
        (1, 2023, 5, 4, 2, 10.0, 40.0)
    ]


def test_rollup_maps_province_to_first_listed_region_or_unassigned(spark, data_folder):
    data_dir = data_folder(
        air_pollution=[
            make_reading(province_id, "2023-01-01", pm2_5=value)
            for province_id, value in ((1, 10.0), (2, 30.0), (9, 50.0))
        ],
        province=PROVINCE_ROWS,
        population=[(1, 2022, 300.0), (2, 2022, 100.0), (9, 2021, 999.0)],
        population_sheet=[
            (1, "North", "Alpha Province"),
            (2, "South", "Alpha"),
            (3, "North", " Beta Province"),
        ],
    )
    assert collect_sorted_tuples(
        queries.regional_rollup(spark, data_dir).drop("year", "month")
    ) == [
        ("all", "All", 3, 30.0, 400.0, 15.0),
        ("region", "North", 2, 20.0, 400.0, 15.0),
        ("region", "Unassigned", 1, 50.0, 0.0, None),
    ]


def test_age_group_exposure_deduplicates_bands_and_uses_exclusive_threshold(
    spark, data_folder
):
    bands = [
        ("Alpha", "0-4", 99.0),
        ("Alpha Province", "0-4", 30.0),
        ("Beta", "0-4", 10.0),
        ("Beta", " total", 5.0),
    ]
    data_dir = data_folder(
        air_pollution=[
            make_reading(1, "2018-01-01", pm2_5=25.0),
            make_reading(2, "2018-01-01", pm2_5=45.0),
        ],
        province=PROVINCE_ROWS,
        population_sheet=[
            (row_order, "North", *band, 7.0) for row_order, band in enumerate(bands)
        ],
    )
    assert collect_sorted_tuples(queries.age_group_exposure(spark, data_dir)) == [
        ("0-4", 2018, 40.0, 30.0, 10.0)
    ]


def test_weekly_profile_is_normalized_by_overall_mean(spark, data_folder):
    friday_to_monday = {
        "2023-01-06 23:59": 8.0,
        "2023-01-07": 1.0,
        "2023-01-08": 3.0,
        "2023-01-09": -1.0,
    }
    rows = [make_reading(1, time, co=co) for time, co in friday_to_monday.items()] + [
        make_reading(1, "2023-01-10", no=0.0)
    ]
    assert collect_sorted_tuples(
        queries.weekly_cycle_profile(spark, data_folder(air_pollution=rows))
    ) == [
        (1, "co", False, 23, 1, 8.0, 2.0),
        (1, "co", True, 0, 2, 2.0, 0.5),
        (1, "no", False, 0, 1, 0.0, None),
    ]


def test_correlation_requires_three_pairs_and_nonzero_variance(spark, data_folder):
    values = [
        (1.0, 1.0, 0.1, 5.0),
        (2.0, 3.0, 0.1, 6.0),
        (3.0, 2.0, 0.1, NAN),
        (-1.0, 9.0, 0.2, 7.0),
    ]
    rows = [
        make_reading(1, f"2023-01-0{day}", co=co, no=no, no2=no2, o3=o3)
        for day, (co, no, no2, o3) in enumerate(values, 1)
    ]
    correlations = collect_sorted_tuples(
        queries.pollutant_correlations(spark, data_folder(air_pollution=rows)).drop(
            "province_id"
        )
    )
    assert len(correlations) == 28 and correlations[:4] == [
        ("co", "nh3", 0, None),
        ("co", "no", 3, pytest.approx(0.5)),
        ("co", "no2", 3, None),
        ("co", "o3", 2, None),
    ]


def test_centroids_group_by_untrimmed_name(spark, data_folder):
    places = [
        ("A", "1,5", "9"),
        ("A", " 1 ", "10"),
        ("A", "1", "10"),
        ("A", "100", "40"),
    ]
    places += [("A\t", "5", "6"), ("NA", "1", "1")]
    data_dir = data_folder(
        gazetteer=[
            (row_order, None, None, None, *place)
            for row_order, place in enumerate(places)
        ]
    )
    assert collect_sorted_tuples(queries.province_centroids(spark, data_dir)) == [
        (1, "A", 3, 34.0, 20.0),
        (4, "A", 1, 5.0, 6.0),
    ]


def test_neighbour_correlation_detects_three_hour_lag(spark, data_folder):
    square_wave = [float(hour // 3 % 2) for hour in range(27)]
    start_times = {1: "2023-01-01 00:00", 2: "2023-01-01 03:00", 3: "2023-01-01 03:00"}
    rows = [
        row
        for province_id, start in start_times.items()
        for row in make_hourly_readings(province_id, start, "pm2_5", square_wave)
    ]
    assert collect_sorted_tuples(
        queries.neighbour_lag_correlation(
            spark, data_folder(air_pollution=rows, province=PROVINCE_ROWS)
        )
    ) == [
        (1, 2, 0, 24, pytest.approx(-1)),
        (1, 2, 3, 27, pytest.approx(1)),
        (1, 2, 6, 24, pytest.approx(-1)),
        (2, 1, 0, 24, pytest.approx(-1)),
    ]


def test_failures_are_grouped_by_first_error_with_numbers_masked(spark, data_folder):
    rows = [
        (
            "north",
            "2024-01-02",
            "fail",
            "t - j - INFO - go\nt - j - ERROR - Gave 503 - try 12\nt - j - ERROR - X\n",
        ),
        ("south", "2024-01-01", "fail", "t - j - ERROR - Gave 4 - try 5"),
        ("north", "2024-01-03", "fail", None),
        ("north", "2024-01-04", "fail", "t - j - WARNING - slow\n"),
        ("north", "2024-01-05", "FAIL", None),
    ]
    data_dir = data_folder(
        run_log=[(job, 1, time, status, None, logs) for job, time, status, logs in rows]
    )
    assert collect_sorted_tuples(queries.run_failure_causes(spark, data_dir)) == [
        ("Gave # - try #", 2, 2, "2024-01-01", "2024-01-02"),
        ("unknown", 2, 1, "2024-01-03", "2024-01-04"),
    ]


def test_seasonal_trend_compares_same_calendar_month_and_is_robust_to_outliers(
    spark, data_folder
):
    january_rows = [
        make_reading(1, f"{2018 + year_offset}-01-01", co=value)
        for year_offset, value in enumerate([1.0, 2.0, 3.0, 4.0, 900.0])
    ]
    july_rows = [
        make_reading(1, f"{year}-07-01", co=50.0, no=value)
        for year, value in ((2018, 9.0), (2022, 1.0))
    ]
    unpaired_rows = [
        make_reading(2, "2018-01-01", co=1.0),
        make_reading(2, "2019-02-01", co=2.0),
        make_reading(2, "2019-01-01", co=-1.0),
    ]
    trend_df = queries.seasonal_trend_test(
        spark, data_folder(air_pollution=january_rows + july_rows + unpaired_rows)
    )
    assert collect_sorted_tuples(trend_df) == [
        (1, "co", 11, 10, 1.0, pytest.approx(9 / (300 / 18 + 1) ** 0.5), "rising"),
        (1, "no", 1, -1, -2.0, 0.0, "none"),
    ]
