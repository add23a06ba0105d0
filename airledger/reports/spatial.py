"""Spatial reports: province centres, interpolation, neighbour correlations and pollution hotspots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.measures import correlation, weighted_mean
from airledger.functions.times import HOURS_PER_DAY
from airledger.operators.components import connected_components
from airledger.operators.geometric_median import geometric_medians
from airledger.operators.harmonic import interpolate_from_neighbours
from airledger.operators.proximity import join_within_radius, find_nearest_sites
from airledger.operators.series import (
    compute_monthly_index,
    collect_hourly_pm2_5_by_day,
    compute_yearly_pm2_5,
)
from airledger.schemas import INDEX
from airledger.sources.gazetteer import get_places_with_coordinates, parse_places
from airledger.workspace import materialize, disable_broadcast

NEIGHBOUR_RADIUS_KM = 50.0
SOURCE_RADIUS_KM = 100.0
NUM_NEAREST_SOURCES = 3
LAGS_IN_HOURS = (0, 3, 6)
MIN_LAGGED_PAIRS = 24
POLLUTED_INDEX_THRESHOLD = 3.0


def neighbours(
    provinces: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return all (``province_id``, ``neighbour_id``) pairs within ``radius_km``, in both directions."""
    locations = provinces.select("province_id", "lat", "long")
    pairs = join_within_radius(
        locations, locations.withColumnRenamed("province_id", "neighbour_id"), radius_km
    )
    return pairs.filter("province_id <> neighbour_id").drop("distance_km")


def province_centroids(gazetteer: DataFrame) -> DataFrame:
    """Compute the centroid of each province's sub-districts, grouping by untrimmed name as the province table does."""
    return (
        get_places_with_coordinates(gazetteer)
        .groupBy("changwat_e", "province_name")
        .agg(
            F.min("row_order").alias("first_row"),
            F.count("*").alias("points"),
            F.avg("lat").alias("lat"),
            F.avg("long").alias("long"),
        )
        .select("first_row", "province_name", "points", "lat", "long")
    )


def province_median_centres(gazetteer: DataFrame) -> DataFrame:
    """Compute the geometric median of each province's sub-districts, as a query point robust to outliers."""
    return geometric_medians(get_places_with_coordinates(gazetteer), "province_name")


def subdistrict_estimates(
    readings: DataFrame, gazetteer: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Estimate yearly pm2_5 per sub-district from the nearest monitored provinces, weighted by inverse squared distance."""
    yearly_means = materialize(
        compute_yearly_pm2_5(readings).filter("pm2_5 IS NOT NULL")
    )
    source_sites = yearly_means.join(provinces, "province_id").selectExpr(
        "province_id AS site", "year", "pm2_5", "lat", "long"
    )
    subdistrict_years = (
        parse_places(gazetteer)
        .filter("coordinate_status = 'ok'")
        .select(
            F.col("row_order").alias("place"),
            "lat",
            "long",
            _explode_distinct_years(yearly_means, "year"),
        )
    )
    return (
        find_nearest_sites(
            subdistrict_years,
            source_sites,
            NUM_NEAREST_SOURCES,
            SOURCE_RADIUS_KM,
            on=["year"],
        )
        .withColumn("weight", F.pow(F.greatest("distance_km", F.lit(1.0)), -2))
        .groupBy("place", "year")
        .agg(
            F.count("*").cast("int").alias("sources"),
            F.min_by("site", "nearness").alias("nearest_province_id"),
            weighted_mean("pm2_5", "weight").alias("pm2_5"),
        )
        .withColumnRenamed("place", "row_order")
    )


def neighbour_lag_correlation(readings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Correlate each province's hourly pm2_5 with each neighbour's values 0, 3 and 6 hours later.

    Daily arrays are joined first and exploded afterwards, to avoid shuffling individual hourly rows.
    """
    province_days = materialize(collect_hourly_pm2_5_by_day(readings))
    # Also key each neighbour's day to the previous day, so that lags can cross midnight.
    neighbour_days = province_days.withColumn(
        "days_ahead", F.explode(F.lit([0, 1]))
    ).selectExpr(
        "province_id AS neighbour_id",
        "date_sub(day, days_ahead) AS day",
        f"days_ahead * {HOURS_PER_DAY} AS first_hour",
        f"if(days_ahead = 0, hours, slice(hours, 1, {max(LAGS_IN_HOURS)})) AS neighbour_hours",
    )
    return (
        province_days.join(neighbours(provinces), "province_id")
        .join(disable_broadcast(neighbour_days), ["neighbour_id", "day"])
        .withColumn("lag_hours", F.explode(F.lit(list(LAGS_IN_HOURS))))
        .select("*", F.posexplode("neighbour_hours").alias("hour", "later"))
        .withColumn("own", F.expr("get(hours, first_hour + hour - lag_hours)"))
        .filter("own IS NOT NULL AND later IS NOT NULL")
        .groupBy("province_id", "neighbour_id", "lag_hours")
        .agg(
            F.count("*").alias("pairs"),
            correlation(F.col("own"), F.col("later")).alias("correlation"),
        )
        .filter(F.col("pairs") >= MIN_LAGGED_PAIRS)
    )


def pollution_hotspots(readings: DataFrame, provinces: DataFrame) -> DataFrame:
    """Cluster each month's polluted provinces into hotspots, the connected components of their neighbour graph."""
    polluted_nodes = materialize(
        compute_monthly_index(readings)
        .filter(F.col("mean_index") >= POLLUTED_INDEX_THRESHOLD)
        .join(provinces.drop("province_name"), "province_id")
        .withColumnsRenamed({"month_no": "layer", "province_id": "node"})
    )
    edges = polluted_nodes.join(
        _build_neighbour_edges(provinces).filter("node < neighbour"), "node"
    ).join(
        polluted_nodes.selectExpr("layer", "node AS neighbour"),
        ["layer", "neighbour"],
        "left_semi",
    )
    members = polluted_nodes.join(
        connected_components(edges), ["layer", "node"], "left"
    ).select(
        "year",
        "month",
        F.col("node").alias("province_id"),
        F.col("mean_index").alias(f"avg_{INDEX}"),
        F.coalesce("component", "node").alias("hotspot_id"),
    )
    hotspot_key = ["year", "month", "hotspot_id"]
    hotspot_sizes = materialize(
        members.groupBy(*hotspot_key).agg(F.count("*").alias("hotspot_size"))
    )
    return members.join(hotspot_sizes, hotspot_key).select(
        *members.columns, "hotspot_size"
    )


def estimate_unmonitored_provinces(
    readings: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Return yearly pm2_5 per province, filling missing values by harmonic interpolation or marking them unreachable."""
    yearly_means = materialize(
        compute_yearly_pm2_5(readings).toDF("node", "layer", "pm2_5")
    )
    province_years = provinces.select(
        F.col("province_id").alias("node"),
        "lat",
        "long",
        _explode_distinct_years(yearly_means, "layer"),
    )
    nodes = province_years.join(yearly_means, ["layer", "node"], "left")
    edges = (
        nodes.filter("pm2_5 IS NULL")
        .join(_build_neighbour_edges(provinces), "node")
        .join(
            yearly_means.toDF("neighbour", "layer", "known"),
            ["layer", "neighbour"],
            "left",
        )
    )
    return nodes.join(
        interpolate_from_neighbours(edges), ["layer", "node"], "left"
    ).selectExpr(
        "node AS province_id",
        "layer AS year",
        "CASE WHEN pm2_5 IS NOT NULL THEN 'measured' WHEN estimate IS NOT NULL THEN 'estimated'"
        " ELSE 'unreachable' END AS basis",
        "coalesce(pm2_5, estimate) AS pm2_5",
    )


def _explode_distinct_years(df: DataFrame, year_col: str) -> Column:
    """Collect the few distinct years in ``year_col`` to the driver and return a column that explodes them."""
    years = df.agg(F.collect_set(year_col)).first()[0]
    return F.explode(F.lit(sorted(years)).cast("array<int>")).alias(year_col)


def _build_neighbour_edges(provinces: DataFrame) -> DataFrame:
    return neighbours(provinces).toDF("node", "neighbour")
