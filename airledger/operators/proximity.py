"""Spatial joins that use a grid index to avoid a cross join."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from airledger.functions.measures import finite_or_null
from airledger.workspace import materialize

_AXES = ("_x", "_y", "_z")
_GRID_CELL_COLUMNS = [f"_cube{axis}" for axis in _AXES]
_ROUNDING_MARGIN = 1e-9
# Target number of sites in the densest grid cell at the start of a nearest-neighbour search.
_SITES_PER_CELL = 128


def join_within_radius(
    locations: DataFrame, sites: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join each location to every site within ``radius_km`` that matches the ``on`` keys, adding ``distance_km``.

    Both inputs need ``lat`` and ``long``, which are dropped; other non-key column names must not overlap.
    The grid is 3D, so the poles and the date line need no special handling. Each location maps to one cell,
    while each site is replicated to the eight cells it could match, so ``sites`` should be the smaller input.
    """
    chord = _chord_length(radius_km)
    site_cells = _with_unit_vector(sites)
    for axis, cell_column in zip(_AXES, _GRID_CELL_COLUMNS, strict=True):
        first_cell, last_cell = (
            F.floor((F.col(axis) + offset) / (2 * chord)) for offset in (-chord, chord)
        )
        site_cells = site_cells.withColumn(
            cell_column, F.explode(F.sequence(first_cell, last_cell))
        )
    site_cells = site_cells.withColumnsRenamed(
        {name: f"site_{name}" for name in ("lat", "long", *_AXES)}
    )

    squared_chord = F.expr(
        " + ".join(f"({axis} - site_{axis}) * ({axis} - site_{axis})" for axis in _AXES)
    )
    output_columns = [
        name
        for name in dict.fromkeys(locations.columns + sites.columns)
        if name not in ("lat", "long")
    ]
    return (
        _with_grid_cell(locations, radius_km)
        .join(site_cells, [*_GRID_CELL_COLUMNS, *on])
        .filter(squared_chord <= chord**2)
        .select(
            *output_columns,
            distance_km("lat", "long", "site_lat", "site_long").alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )


def find_nearest_sites(
    locations: DataFrame,
    sites: DataFrame,
    count: int,
    radius_km: float,
    on: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`join_within_radius`, but keep each location's ``count`` nearest sites, ranked from 1 in ``nearness``.

    The ``place`` and ``site`` columns identify the rows, and ties are broken by the lowest ``site``. Using the
    full radius would produce too many candidate pairs in dense areas, so the search starts with a small radius
    and doubles it on each iteration, retrying only locations with fewer than ``count`` matches.
    """
    sites = materialize(sites)
    max_sites_per_cell = (
        _with_grid_cell(sites, radius_km)
        .groupBy(*_GRID_CELL_COLUMNS, *on)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    num_halvings = math.ceil(math.log(max_sites_per_cell / _SITES_PER_CELL, 4))
    keys = ["place", *on]
    distance_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy("distance_km", "site")
    )

    def find_nearest_within(
        query_locations: DataFrame, search_radius_km: float
    ) -> DataFrame:
        return (
            join_within_radius(query_locations, sites, search_radius_km, on)
            .withColumn("nearness", distance_rank)
            .filter(F.col("nearness") <= count)
        )

    results = []
    for exponent in range(num_halvings, 0, -1):
        matches = materialize(find_nearest_within(locations, radius_km / 2**exponent))
        completed_keys = matches.filter(F.col("nearness") == count).select(*keys)
        results.append(matches.join(completed_keys, keys, "left_semi"))
        locations = materialize(locations.join(completed_keys, keys, "left_anti"))
    return reduce(
        DataFrame.unionByName, results, find_nearest_within(locations, radius_km)
    )


def _chord_length(radius_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return (
        2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + _ROUNDING_MARGIN
    )


def _with_unit_vector(locations: DataFrame) -> DataFrame:
    valid_locations = locations.filter(
        finite_or_null("lat").isNotNull() & finite_or_null("long").isNotNull()
    )
    return valid_locations.withColumns(dict(zip(_AXES, unit_vector(), strict=True)))


def _with_grid_cell(locations: DataFrame, radius_km: float) -> DataFrame:
    cell_indices = [
        F.floor(F.col(axis) / (2 * _chord_length(radius_km))) for axis in _AXES
    ]
    return _with_unit_vector(locations).withColumns(
        dict(zip(_GRID_CELL_COLUMNS, cell_indices, strict=True))
    )
