"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from airledger.models.queries import impute_missing_pm2_5
from airledger.plans.queries import fetch_history, normalize_readings
from airledger.quality.queries import (
    check_dimensions,
    find_coverage_gaps,
    match_province_names,
    reconcile_feed_with_store,
)
from airledger.reports.queries import (
    daily_air_quality,
    exceedance_days,
    neighbour_lag_correlation,
    population_weighted_exposure,
    project_next_month_trend,
    readings_by_run,
    regulation_priority_provinces,
    run_outcomes,
    sample_readings_by_month,
    subdistrict_estimates,
)
from airledger.views import queries as views
from airledger.views.monthly import CONTROL_COLUMNS
from tests.support.metrics import rows_read_by_stage

VIEWS = [getattr(views, name) for name in CONTROL_COLUMNS]


@pytest.fixture
def plan_of(spark, small_data, set_option, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("view", VIEWS)
def test_views_aggregate_readings_before_any_shuffle_or_join(plan_of, view):
    plan = plan_of(view)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "date_time" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize("query", [*VIEWS, normalize_readings])
def test_hot_paths_avoid_python_udfs(plan_of, query):
    assert not re.search("Python|Pandas|InArrow", plan_of(query))


def test_view_prunes_unused_columns(plan_of):
    schema = "struct<province_id:bigint,air_quality_index:int,date_time:timestamp_ntz>"
    assert f"ReadSchema: {schema}" in plan_of(views.monthly_regulation_by_province)


@pytest.mark.parametrize("query", [population_weighted_exposure, find_coverage_gaps])
def test_date_range_filters_are_pushed_down(plan_of, query):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_time.*LessThan\(date_time",
        plan_of(query),
    )


@pytest.mark.parametrize(
    "query",
    [
        regulation_priority_provinces,
        sample_readings_by_month,
        reconcile_feed_with_store,
    ],
)
def test_window_group_limits_apply_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        subdistrict_estimates,
        neighbour_lag_correlation,
        match_province_names,
        readings_by_run,
        run_outcomes,
        exceedance_days,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_broadcast(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|Broadcast", plan_of(query)
    )


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (daily_air_quality, 1),
        (project_next_month_trend, 1),
        (check_dimensions, 1),
        # One scan fits the model or writes the data; the other computes the result.
        (impute_missing_pm2_5, 2),
        (views.publish_views, 2),
    ],
)
def test_queries_avoid_redundant_scans_of_readings(spark, medium_data, query, passes):
    reading_count = spark.read.parquet(f"{medium_data}/air_pollution.parquet").count()
    stage_row_counts = rows_read_by_stage(
        spark, lambda: query(spark, medium_data).collect()
    )
    assert sum(row_count // reading_count for row_count in stage_row_counts) == passes


def test_recorded_fetch_limits_request_concurrency_and_joins_on_time_bucket(plan_of):
    plan = plan_of(fetch_history)
    assert re.search(r"hashpartitioning\(request_id#\w+, 8\)", plan) and re.search(
        r"Left keys .*stretch", plan
    )
