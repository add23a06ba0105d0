"""Geometric median: the point that minimises total distance to a group's points in the ``lat``/``long`` plane.

Small groups are solved within tasks by the ellipsoid method, which provides an error bound and does not slow
down when the points are collinear or the median is one of them. A large group is aggregated into a bounded-size
coreset around its current centre and solved the same way, repeating until convergence.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.groups import (
    GROUP_ROW_LIMIT,
    dispatch_by_group_size,
    map_whole_groups,
)
from airledger.operators.latest import keep_first
from airledger.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

_RELATIVE_ERROR = 1e-12
_MAX_CUTS = 2_000
_CONVERGENCE_TOLERANCE = 1e-11
_MAX_PASSES = 50
_NUM_SECTORS = 256
_RINGS_PER_E = 16
# Points within this fraction of the mean distance from the centre are treated as coinciding with it.
_MIN_RING_RADIUS = 1e-12


def geometric_medians(
    points: DataFrame, key: str, limit: int = GROUP_ROW_LIMIT
) -> DataFrame:
    """Return the ``points`` count, median ``lat`` and ``long``, and ``total_distance`` to it per non-null ``key``."""
    weighted = points.groupBy(key, "lat", "long").agg(
        F.count("*").cast("double").alias("weight")
    )
    medians = dispatch_by_group_size(
        weighted,
        [key],
        partial(_solve_small_groups, key),
        partial(_solve_large_groups, key),
        limit,
    )
    return medians.select(
        key,
        F.col("weight").cast("bigint").alias("points"),
        "lat",
        "long",
        "total_distance",
    )


def _solve_small_groups(key: str, points: DataFrame) -> DataFrame:
    key_type = points.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, weight double, lat double, long double, total_distance double"
    return map_whole_groups(
        points, [key], partial(_solve_by_ellipsoid_method, key), schema
    )


def _solve_by_ellipsoid_method(key: str, frame: pd.DataFrame) -> pd.DataFrame:
    """Find each group's median by repeatedly cutting a bounding ellipse in half using the gradient at its centre."""
    group_idx, group_keys = pd.factorize(frame[key])
    starts = np.flatnonzero(np.diff(group_idx, prepend=-1))
    points = frame[["lat", "long"]].to_numpy()
    weight = frame["weight"].to_numpy()
    bbox_min = np.minimum.reduceat(points, starts)
    bbox_max = np.maximum.reduceat(points, starts)

    centre = (bbox_min + bbox_max) / 2
    axes = np.eye(2) * np.hypot(*(bbox_max - bbox_min).T)[:, None, None]
    best = centre.copy()
    best_cost = np.full(len(group_keys), np.inf)
    lower_bound = np.zeros(len(group_keys))
    for _ in range(_MAX_CUTS):
        offset = centre[group_idx] - points
        distance = np.hypot(*offset.T)
        cost = np.add.reduceat(weight * distance, starts)
        best[cost < best_cost] = centre[cost < best_cost]
        best_cost = np.minimum(best_cost, cost)

        gradient = np.add.reduceat(
            offset * (weight / np.where(distance > 0, distance, np.inf))[:, None],
            starts,
        )
        scaled_gradient = np.einsum("gij,gi->gj", axes, gradient)
        max_improvement = np.hypot(*scaled_gradient.T)
        lower_bound = np.maximum(lower_bound, cost - max_improvement)
        unconverged = best_cost - lower_bound > _RELATIVE_ERROR * best_cost
        if not unconverged.any():
            break
        cut_normal = (
            scaled_gradient / np.where(unconverged, max_improvement, np.inf)[:, None]
        )
        radius = np.einsum("gij,gj->gi", axes, cut_normal)
        centre = centre - radius / 3
        scale = np.where(unconverged, 2 / math.sqrt(3), 1)[:, None, None]
        axes = scale * (
            axes + (1 / math.sqrt(3) - 1) * radius[:, :, None] * cut_normal[:, None, :]
        )
    else:
        raise ArithmeticError("The median centres did not settle")

    columns = {
        "weight": np.add.reduceat(weight, starts),
        "lat": best[:, 0],
        "long": best[:, 1],
        "total_distance": best_cost,
    }
    return pd.DataFrame({key: group_keys, **columns})


def _solve_large_groups(key: str, points: DataFrame) -> DataFrame:
    points = materialize(points)
    centres = _evaluate_centres(
        key,
        points,
        points.groupBy(key).agg(F.avg("lat").alias("lat"), F.avg("long").alias("long")),
    )
    for _ in range(_MAX_PASSES):
        candidates = _evaluate_centres(
            key, points, _solve_small_groups(key, _build_coreset(key, points, centres))
        )
        previous_costs = centres.select(key, F.col("total_distance").alias("before"))
        improved = candidates.join(previous_costs, key).where(
            F.col("total_distance") < F.col("before") * (1 - _CONVERGENCE_TOLERANCE)
        )
        centres = materialize(
            keep_first(
                centres.unionByName(candidates),
                [key],
                ["total_distance", "lat", "long"],
            )
        )
        if improved.isEmpty():
            return centres
    raise ArithmeticError("The median centres did not settle")


def _with_centre_offsets(key: str, points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each point's group ``centre`` as a struct, plus its ``north``/``east`` offsets and ``distance`` from it."""
    return (
        points.join(
            centres.select(key, F.struct(*centres.columns).alias("centre")), key
        )
        .withColumns(
            {"north": F.expr("lat - centre.lat"), "east": F.expr("long - centre.long")}
        )
        .withColumn("distance", F.hypot("north", "east"))
    )


def _evaluate_centres(key: str, points: DataFrame, centres: DataFrame) -> DataFrame:
    distances = _with_centre_offsets(key, points, centres).selectExpr(
        key, "centre.lat", "centre.long", "weight", "distance"
    )
    aggregations = F.sum("weight").alias("weight"), F.expr(
        "sum(weight * distance) AS total_distance"
    )
    return materialize(distances.groupBy(key, "lat", "long").agg(*aggregations))


def _build_coreset(key: str, points: DataFrame, centres: DataFrame) -> DataFrame:
    """Reduce each polar grid cell (sector and ring) to one weighted point with the same gradient at the centre.

    A centre that is the median of its coreset is therefore the median of all the points.
    """
    relative_distance = F.expr("distance * centre.weight / centre.total_distance")
    is_off_centre = relative_distance > _MIN_RING_RADIUS
    cells = (
        _with_centre_offsets(key, points, centres)
        .withColumn("closeness", F.when(is_off_centre, F.expr("weight / distance")))
        .groupBy(
            key,
            F.col("centre.lat").alias("centre_lat"),
            F.col("centre.long").alias("centre_long"),
            F.when(
                is_off_centre,
                F.floor(F.atan2("north", "east") * (_NUM_SECTORS / math.tau)),
            ).alias("sector"),
            F.when(
                is_off_centre, F.floor(F.log(relative_distance) * _RINGS_PER_E)
            ).alias("ring"),
        )
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight) / sum(closeness) AS distance"),
            F.expr("sum(closeness * north) AS pull_north"),
            F.expr("sum(closeness * east) AS pull_east"),
        )
        .withColumn("pull", F.hypot("pull_north", "pull_east"))
    )
    return cells.selectExpr(
        key,
        "centre_lat + coalesce(distance * pull_north / pull, 0) AS lat",
        "centre_long + coalesce(distance * pull_east / pull, 0) AS long",
        "coalesce(pull, weight) AS weight",
    )
