"""Model tests: held-out accuracy, data leakage, reproducibility and exact solutions where they exist."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airledger.models import imputation
from airledger.models.queries import (
    apportion_pollution_sources,
    cluster_province_profiles,
    coverage_adjusted_levels,
    forecast_next_day_pm2_5,
    forecast_next_month_index,
    impute_missing_pm2_5,
    pollutant_principal_components,
    predict_missing_index,
)
from airledger.schemas import INDEX, POLLUTANTS
from tests.support.brute_force import load_clean_readings
from tests.support.comparison import assert_same_rows
from tests.support.tables import make_reading, collect_sorted_tuples

CONCENTRATION_COLUMNS = list(POLLUTANTS)


def mean_absolute_error(result: pd.DataFrame, column: str) -> float:
    return (result[column] - result.actual).abs().mean()


def keys(df: pd.DataFrame) -> list[tuple]:
    return sorted(zip(df.province_id, df.date_time, strict=True))


def write_modified_dataset(data_dir, output_dir, transform) -> str:
    """Write transformed readings to ``output_dir`` in many small row groups and return its path."""
    readings = transform(
        pd.read_parquet(f"{data_dir}/air_pollution.parquet", dtype_backend="pyarrow")
    )
    readings.to_parquet(
        output_dir / "air_pollution.parquet", index=False, row_group_size=500
    )
    return str(output_dir)


@pytest.mark.parametrize(
    "forecast", [forecast_next_month_index, forecast_next_day_pm2_5]
)
def test_forecast_beats_persistence_baseline(spark, medium_data, forecast):
    result = forecast(spark, medium_data).toPandas()
    assert result.actual.count() >= 200
    assert mean_absolute_error(result, "forecast") < 0.9 * mean_absolute_error(
        result, "baseline"
    )


@pytest.mark.parametrize(
    ("forecast", "target"),
    [
        (forecast_next_month_index, "target_month"),
        (forecast_next_day_pm2_5, "target_day"),
    ],
)
def test_forecast_has_no_target_or_future_leakage(
    spark, medium_data, tmp_path, forecast, target
):
    def perturb_future_readings(readings):
        readings.loc[
            readings.date_time >= pd.Timestamp("2024-03-01"), [INDEX, "pm2_5"]
        ] *= 2
        return readings

    before, after = (
        forecast(spark, data_dir)
        .where(f"{target} <= DATE '2024-03-01'")
        .drop("actual")
        .toArrow()
        for data_dir in (
            medium_data,
            write_modified_dataset(medium_data, tmp_path, perturb_future_readings),
        )
    )
    assert_same_rows(after, before)


def test_monthly_backtest_matches_point_in_time_forecast(spark, medium_data, tmp_path):
    truncated_dir = write_modified_dataset(
        medium_data, tmp_path, lambda df: df[df.date_time < pd.Timestamp("2024-03-01")]
    )
    backtest, point_in_time = (
        forecast_next_month_index(spark, data_dir)
        .where("target_month = DATE '2024-03-01'")
        .drop("actual")
        .toArrow()
        for data_dir in (medium_data, truncated_dir)
    )
    assert_same_rows(backtest, point_in_time)


def test_monthly_forecast_forward_fills_latest_mean_over_gaps(spark, data_folder):
    months = [
        (1, "2020-01-05", 0),
        (1, "2023-11-05", 3),
        (1, "2023-12-05", None),
        (2, "2024-01-05", 2),
    ]
    data_dir = data_folder(
        air_pollution=[
            make_reading(*key, air_quality_index=index) for *key, index in months
        ]
    )

    # From December on, the only observed change (+3) is shrunk towards a zero-change prior with a weight of ten rows.
    learned_delta = 3 / 11
    months_after_change = (date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1))
    assert collect_sorted_tuples(forecast_next_month_index(spark, data_dir)) == [
        *((1, date(2023, month, 1), 0.0, None, 1.0) for month in range(2, 11)),
        (1, date(2023, 11, 1), 0.0, 3.0, 1.0),
        *(
            (1, month, 3.0, None, pytest.approx(3 + learned_delta))
            for month in months_after_change
        ),
        (2, date(2024, 2, 1), 2.0, None, pytest.approx(2 + learned_delta)),
    ]


def test_daily_forecast_requires_consecutive_valid_days(spark, data_folder):
    valid_hours_by_day = {1: 18, 2: 24, 3: 17, 4: 24, 6: 24, 7: 18}
    rows = [
        make_reading(
            1,
            f"2024-01-0{day} {hour:02d}:00",
            pm2_5=10.0 * day if hour < valid_hours else -9999.0,
        )
        for day, valid_hours in valid_hours_by_day.items()
        for hour in range(24)
    ]
    assert collect_sorted_tuples(
        forecast_next_day_pm2_5(spark, data_folder(air_pollution=rows))
    ) == [
        (1, date(2024, 1, 2), 10.0, 20.0, 10.0),
        (1, date(2024, 1, 7), 60.0, 70.0, 60.0),
    ]


def test_index_is_predicted_for_held_out_readings(spark, small_data):
    held_out = (
        predict_missing_index(spark, small_data).where("actual IS NOT NULL").toPandas()
    )
    assert len(held_out) >= 200
    assert (held_out.predicted == held_out.actual).mean() >= 0.9


def test_pm2_5_is_imputed_for_held_out_readings(spark, small_data):
    result = impute_missing_pm2_5(spark, small_data).toPandas()
    assert result.actual.count() >= 200
    assert mean_absolute_error(result, "predicted") <= 0.4 * mean_absolute_error(
        result, "baseline"
    )


@pytest.mark.parametrize("rows_with_pm10", [0, 10])
def test_pm2_5_is_imputed_when_training_rows_lack_pm10(
    spark, small_data, rows_with_pm10
):
    readings = spark.read.parquet(f"{small_data}/air_pollution.parquet")
    row_num = F.expr(
        "row_number() OVER (PARTITION BY date_time < '2024-01-01' ORDER BY hash(province_id, date_time))"
    )
    keep_pm10 = (F.col("date_time") >= "2024-01-01") | (row_num <= rows_with_pm10)

    def compute_mae(pm10):
        imputed = imputation.impute_missing_pm2_5(readings.withColumn("pm10", pm10))
        return imputed.selectExpr(
            "avg(abs(predicted - actual))", "avg(abs(baseline - actual))"
        ).first()

    (sparse_mae, baseline_mae), (no_pm10_mae, _) = compute_mae(
        F.when(keep_pm10, F.col("pm10"))
    ), compute_mae(F.lit(None).cast("double"))
    assert sparse_mae <= 1.05 * no_pm10_mae and sparse_mae < baseline_mae


def test_rows_with_invalid_features_are_not_dropped(spark, awkward_data):
    readings = load_clean_readings(awkward_data)
    in_training_period = readings.date_time < "2024-01-01"
    has_pm2_5 = readings.pm2_5.notna()

    index_predictions = predict_missing_index(spark, awkward_data).toPandas()
    assert keys(index_predictions) == keys(
        readings[has_pm2_5 & ~(in_training_period & readings[INDEX].between(1, 5))]
    )
    assert index_predictions.predicted.between(1, 5).all()

    imputed = impute_missing_pm2_5(spark, awkward_data).toPandas()
    assert keys(imputed) == keys(readings[~(in_training_period & has_pm2_5)])
    assert imputed.predicted.between(0, 1e300).all()
    assert np.allclose(imputed.baseline, readings.pm2_5[in_training_period].mean())


@pytest.mark.parametrize("query", [predict_missing_index, cluster_province_profiles])
def test_model_is_independent_of_row_order_and_partitioning(
    spark, small_data, tmp_path, set_option, query
):
    original = query(spark, small_data).toArrow()
    set_option("spark.sql.files.maxPartitionBytes", "40000")
    shuffled_dir = write_modified_dataset(
        small_data, tmp_path, lambda readings: readings.sample(frac=1, random_state=0)
    )
    assert_same_rows(query(spark, shuffled_dir).toArrow(), original)


def test_clusters_are_compact_and_provinces_are_assigned_to_nearest_centroid(
    spark, medium_data
):
    log_means = np.log1p(
        load_clean_readings(medium_data)
        .groupby("province_id")[CONCENTRATION_COLUMNS]
        .mean()
        .dropna()
    )
    profiles = (log_means - log_means.mean()) / log_means.std(ddof=0)
    result = (
        cluster_province_profiles(spark, medium_data)
        .toPandas()
        .set_index("province_id")
        .sort_index()
    )

    centroids = profiles.groupby(result.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(profiles.index)
    assert len(centroids) == 4 and all(
        members.index.min() == cluster_id
        for cluster_id, members in result.groupby("cluster_id")
    )
    assert np.allclose(result.distance, distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.6 * (profiles**2).to_numpy().sum()


def test_cluster_count_does_not_exceed_distinct_profiles(spark, data_folder):
    rows = [
        make_reading(i, "2023-01-01", **dict.fromkeys(POLLUTANTS, 1.0) | {"co": i % 2})
        for i in range(6)
    ]
    clusters = cluster_province_profiles(spark, data_folder(air_pollution=rows))
    assert collect_sorted_tuples(clusters, "province_id", "cluster_id") == [
        (i, i % 2) for i in range(6)
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_principal_components_match_numpy_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    log_values = np.log1p(load_clean_readings(data_dir)[CONCENTRATION_COLUMNS].dropna())
    _, singular_values, axes = np.linalg.svd(
        (log_values - log_values.mean()) / log_values.std(ddof=0), full_matrices=False
    )

    result = pollutant_principal_components(spark, data_dir).collect()
    assert len({(row.component, row.pollutant) for row in result}) == 24
    for row in result:
        axis = axes[row.component - 1]
        sign = np.sign(max(axis, key=abs))
        assert row.loading == pytest.approx(
            sign * axis[POLLUTANTS.index(row.pollutant)], abs=1e-8
        )
        assert row.explained_share == pytest.approx(
            singular_values[row.component - 1] ** 2 / log_values.size
        )
        assert row.readings == len(log_values)


def test_constant_pollutant_gives_no_components(spark, data_folder):
    rows = [
        make_reading(i, "2023-01-01", **dict.fromkeys(POLLUTANTS, i) | {"no": 0.1})
        for i in range(9)
    ]
    assert pollutant_principal_components(
        spark, data_folder(air_pollution=rows)
    ).isEmpty()


def test_adjusted_levels_match_full_least_squares_solution(spark, awkward_data):
    means = (
        load_clean_readings(awkward_data)
        .groupby(["province_id", "year", "month"])[INDEX]
        .mean()
        .dropna()
        .reset_index()
    )
    province_dummies = pd.get_dummies(means.province_id)
    month_dummies = pd.get_dummies(means.year * 12 + means.month)
    sum_to_zero_constraint = [0] * province_dummies.shape[1] + [
        1
    ] * month_dummies.shape[1]
    design_matrix = np.vstack(
        [np.hstack([province_dummies, month_dummies]), sum_to_zero_constraint]
    )
    levels = np.linalg.lstsq(design_matrix, [*means[INDEX], 0])[0][
        : province_dummies.shape[1]
    ]

    result = (
        coverage_adjusted_levels(spark, awkward_data).orderBy("province_id").toPandas()
    )
    assert list(result.months) == list(province_dummies.sum())
    assert np.allclose(result.raw_level, means.groupby("province_id")[INDEX].mean())
    assert np.allclose(result.adjusted_level, levels, rtol=0, atol=1e-9)


def test_month_effects_have_zero_mean_per_connected_component(spark, data_folder):
    months = [
        (1, "2020-01-01", 1),
        (1, "2020-02-01", 3),
        (2, "2020-02-01", 5),
        (3, "2022-07-01", 2),
    ]
    data_dir = data_folder(
        air_pollution=[
            make_reading(*key, air_quality_index=index) for *key, index in months
        ]
    )
    levels = dict(
        collect_sorted_tuples(
            coverage_adjusted_levels(spark, data_dir), "province_id", "adjusted_level"
        )
    )
    assert levels == pytest.approx({1: 2.0, 2: 4.0, 3: 2.0})


def test_apportionment_recovers_synthetic_sources(spark, data_folder):
    profiles = {
        "traffic": [900, 20, 50, 0, 1, 5, 0, 8],
        "burning": [400, 0, 4, 0, 0, 70, 12, 85],
        "industry": [50, 1, 8, 0, 30, 4, 0, 10],
        "photochemical": [0, 0, 0, 90, 0, 2, 0, 3],
    }
    strengths = np.random.default_rng(0).exponential(size=(200, len(profiles)))
    ground_truth = pd.DataFrame(
        strengths @ list(profiles.values()), columns=CONCENTRATION_COLUMNS
    )
    rows = [
        make_reading(province_id, "2023-01-01", **values)
        for province_id, values in ground_truth.iterrows()
    ]
    for row in rows[:20]:
        row["nh3"] = None

    result = apportion_pollution_sources(
        spark, data_folder(air_pollution=rows)
    ).toPandas()

    totals = result.groupby("province_id")[["share", *POLLUTANTS]].sum()
    assert np.allclose(totals.share, 1) and (result[["share", *POLLUTANTS]] >= 0).all(
        axis=None
    )
    assert (
        (totals[CONCENTRATION_COLUMNS] - ground_truth).abs().mean()
        < 0.1 * ground_truth.mean()
    ).all()
    assert (totals.nh3 - ground_truth.nh3)[
        :20
    ].abs().mean() < 0.1 * ground_truth.nh3.mean()
    amounts = result.assign(amount=result[CONCENTRATION_COLUMNS].sum(axis=1))
    estimated_amounts = amounts.pivot(
        index="province_id", columns="source", values="amount"
    )
    assert (
        estimated_amounts.corrwith(pd.DataFrame(strengths, columns=list(profiles)))
        > 0.95
    ).all()
