"""Tests that approximate, sampled and iterative results meet their accuracy guarantees."""

import numpy as np
import pandas as pd
import pytest

from airledger.expected import expected_sql
from airledger.quality.queries import approx_feed_redundancy
from airledger.reports import distributions
from airledger.reports.queries import (
    approx_pollutant_quantiles,
    estimate_unmonitored_provinces,
    province_median_centres,
    sample_readings_by_month,
)
from airledger.schemas import INDEX, POLLUTANTS, PROVINCE_MONTH, READINGS
from airledger.sources.queries import scan_gazetteer
from airledger.sources.tables import read_table
from tests.support.brute_force import (
    great_circle_km,
    min_total_distance,
    load_clean_readings,
)
from tests.support.comparison import run_sql
from tests.support.tables import collect_sorted_tuples


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error(spark, data):
    values = (
        load_clean_readings(data)
        .melt("date_time", list(POLLUTANTS), "pollutant")
        .dropna()
    )
    months = values.date_time.dt.to_period("M").astype(str)
    periods = pd.concat(
        [values.assign(period=period) for period in (months, months.str[:4], "all")]
    )
    groups = dict(iter(periods.groupby(["pollutant", "period"]).value))

    result = approx_pollutant_quantiles(spark, data).collect()
    assert sorted((row.pollutant, row.period) for row in result) == sorted(groups)
    for row in result:
        group = groups[row.pollutant, row.period]
        assert row.readings == len(group) and row.p50 <= row.p90 <= row.p98
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.98, row.p98)):
            assert (group < estimate).mean() <= quantile + 0.005 and (
                group <= estimate
            ).mean() >= quantile - 0.005


def test_approx_distinct_counts_are_within_tolerance(spark, data):
    feed = pd.read_parquet(f"{data}/reading_feed.parquet").dropna(
        subset=["province_id", "dt"]
    )
    days = feed.fetched_at.dt.date

    result = approx_feed_redundancy(spark, data).collect()
    assert sorted(row.fetch_day for row in result) == sorted(set(days))
    for row in result:
        daily_keys = feed.loc[days == row.fetch_day, ["province_id", "dt"]]
        cumulative_keys = feed.loc[days <= row.fetch_day, ["province_id", "dt"]]
        assert (row.deliveries, row.deliveries_to_date) == (
            len(daily_keys),
            len(cumulative_keys),
        )
        assert row.distinct_readings == pytest.approx(
            len(daily_keys.drop_duplicates()), rel=0.03, abs=2
        )
        assert row.distinct_to_date == pytest.approx(
            len(cumulative_keys.drop_duplicates()), rel=0.03, abs=2
        )


def test_stratified_sample_covers_every_month_and_is_representative(spark, data):
    readings = load_clean_readings(data)
    stratum_sizes = readings.groupby(list(PROVINCE_MONTH)).size()

    sample = sample_readings_by_month(spark, data).toPandas().sort_values("date_time")
    strata = sample.groupby(list(PROVINCE_MONTH))
    assert (
        list(strata.date_time.nunique())
        == list(strata.size())
        == list(stratum_sizes.clip(upper=10))
    )
    assert (sample.draw_no == strata.cumcount() + 1).all()
    assert np.allclose(strata.weight.sum(), stratum_sizes)
    assert len(sample.merge(readings, on=["province_id", "date_time", INDEX])) == len(
        sample
    )
    with_index = sample.dropna(subset=[INDEX])
    estimate = np.average(with_index[INDEX], weights=with_index.weight)
    assert estimate == pytest.approx(
        readings[INDEX].mean(), abs=5 / len(with_index) ** 0.5
    )


def test_sample_depends_on_seed_not_partitioning(spark, small_data, set_option):
    def sample_keys(seed):
        sample = distributions.sample_readings_by_month(
            read_table(spark, small_data, READINGS), seed=seed
        )
        return collect_sorted_tuples(sample, "province_id", "date_time")

    first_sample = sample_keys(1)
    set_option("spark.sql.shuffle.partitions", "3")
    assert sample_keys(1) == first_sample != sample_keys(2)


def test_unmonitored_province_estimates_equal_neighbour_mean(spark, data):
    provinces = pd.read_parquet(f"{data}/province.parquet")
    coords = {row.province_id: (row.lat, row.long) for row in provinces.itertuples()}
    readings = load_clean_readings(data)
    measured = readings.groupby(["province_id", "year"]).pm2_5.mean().dropna().to_dict()

    result = {
        (row.province_id, row.year): row
        for row in estimate_unmonitored_provinces(spark, data).collect()
    }
    assert set(result) == {
        (province_id, year) for province_id in coords for year in set(readings.year)
    }
    for (province_id, year), row in result.items():
        other_ids = coords.keys() - {province_id}
        neighbour_ids = [
            other
            for other in other_ids
            if great_circle_km(coords[other], coords[province_id]) <= 50
        ]
        neighbour_values = [result[other, year].pm2_5 for other in neighbour_ids]
        if (province_id, year) in measured:
            assert (row.basis, row.pm2_5) == (
                "measured",
                pytest.approx(measured[province_id, year]),
            )
        elif any(value is not None for value in neighbour_values):
            assert (row.basis, row.pm2_5) == (
                "estimated",
                pytest.approx(np.mean(neighbour_values), rel=1e-9),
            )
        else:
            assert (row.basis, row.pm2_5) == ("unreachable", None)


def test_median_centres_minimise_total_distance(spark, data):
    places = (
        run_sql(data, expected_sql(scan_gazetteer))
        .to_pandas()
        .dropna(subset=["changwat_e", "lat", "long"])
    )
    groups = {
        name: rows[["lat", "long"]].to_numpy()
        for name, rows in places.groupby(places.changwat_e.str.strip())
    }

    result = province_median_centres(spark, data).collect()
    assert {row.province_name: row.points for row in result} == {
        name: len(points) for name, points in groups.items()
    }
    for row in result:
        assert row.total_distance == pytest.approx(
            min_total_distance(groups[row.province_name]), rel=1e-9, abs=1e-9
        )
