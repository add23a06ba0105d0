"""Harmonic interpolation on a spatial graph: each unknown value equals the mean of its neighbours.

Each connected component of unknown nodes is an independent linear system. It is symmetric, and positive
definite if the component is adjacent to a known node, so the conjugate gradient method applies. Small
components are solved within tasks. A large one is partitioned into compact tiles that are also solved within
tasks, then coupled by conjugate gradient iterations over the boundary nodes only (domain decomposition).
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.components import connected_components
from airledger.operators.groups import dispatch_by_group_size, map_whole_groups
from airledger.operators.numbering import add_running_total
from airledger.workspace import materialize, register_module_by_value

register_module_by_value(__name__)

COMPONENT_EDGE_LIMIT = 2_000_000

_COMPONENT_KEYS = ["layer", "component"]
_NODE_KEYS = ["layer", "node"]
# The solver has converged once the squared residual falls to this fraction of its initial value.
_RESIDUAL_TOLERANCE = 1e-24
_BOUNDARY_RESIDUAL_TOLERANCE = 1e-20
_MAX_ITERATIONS = 1_000_000
_MAX_ROUNDS = 10_000
_GRID_BITS = 20
_ESTIMATES_SCHEMA = "layer bigint, node bigint, estimate double"


def interpolate_from_neighbours(
    links: DataFrame,
    limit: int = COMPONENT_EDGE_LIMIT,
    tile_links: int = COMPONENT_EDGE_LIMIT,
) -> DataFrame:
    """Return an ``estimate`` for each unknown ``node`` that is connected to a known node in its ``layer``.

    ``links`` has a row for every neighbour of every unknown node: ``layer``, ``node``, its ``lat`` and
    ``long``, ``neighbour``, and ``known`` (the neighbour's value, or null if also unknown). A component with more than
    ``limit`` edges is solved in tiles of about ``tile_links`` edges, with the same result.
    """
    links = materialize(links)
    internal_links = links.withColumn(
        "neighbour", F.expr("if(known IS NULL, neighbour, node)")
    ).where("node <= neighbour")
    components = connected_components(internal_links)
    return dispatch_by_group_size(
        links.select(
            *_NODE_KEYS, "neighbour", "known", _z_order_index().alias("place")
        ).join(components, _NODE_KEYS),
        _COMPONENT_KEYS,
        small=lambda df: map_whole_groups(
            df, _COMPONENT_KEYS, _solve_components, _ESTIMATES_SCHEMA
        ),
        large=lambda df: _solve_by_tiles(_assign_tiles(df, tile_links)),
        limit=limit,
    )


def _solve_components(links: pd.DataFrame) -> pd.DataFrame:
    solvable_links = links[
        links.groupby(_COMPONENT_KEYS)["known"].transform("count") > 0
    ]
    return _solve_locally(
        solvable_links, solvable_links.rename(columns={"known": "pull"})
    )


def _solve_locally(links: pd.DataFrame, pulls: pd.DataFrame) -> pd.DataFrame:
    """Solve for the nodes in ``links`` with the Jacobi-preconditioned conjugate gradient method.

    ``pulls`` gives the right-hand side: a node's ``pull`` values sum to the total of its external neighbours' values.
    """
    degrees = links.groupby(_NODE_KEYS).size()
    nodes, degree = degrees.index, degrees.to_numpy()
    residual = (
        pulls.groupby(_NODE_KEYS)["pull"]
        .sum()
        .reindex(nodes, fill_value=0.0)
        .to_numpy()
    )
    internal_links = links[links["known"].isna()]
    src = nodes.get_indexer(
        pd.MultiIndex.from_frame(internal_links[["layer", "neighbour"]])
    )
    dst = nodes.get_indexer(pd.MultiIndex.from_frame(internal_links[_NODE_KEYS]))

    estimate = np.zeros(len(nodes))
    direction = residual / degree
    error = residual @ direction
    tolerance = error * _RESIDUAL_TOLERANCE
    for _ in range(_MAX_ITERATIONS):
        if error <= tolerance:
            return nodes.to_frame(index=False).assign(estimate=estimate)
        matvec = degree * direction - np.bincount(dst, direction[src], len(nodes))
        alpha = error / (direction @ matvec)
        estimate = estimate + alpha * direction
        residual = residual - alpha * matvec
        previous_error = error
        error = residual @ (residual / degree)
        direction = residual / degree + error / previous_error * direction
    raise ArithmeticError("The estimates did not settle")


def _z_order_index() -> Column:
    """Return a node's Z-order (Morton) index. Contiguous index ranges cover compact areas."""
    cells = [
        f"bigint(nanvl(pmod(`{axis}`, 360), 0) / 360 * {1 << _GRID_BITS})"
        for axis in ("lat", "long")
    ]
    spread_bits = [f"bigint(conv(bin({cell}), 4, 10))" for cell in cells]
    return F.expr(f"2 * {spread_bits[0]} + {spread_bits[1]}")


def _assign_tiles(links: DataFrame, tile_links: int) -> DataFrame:
    """Add each edge's ``tile`` and a ``crosses`` flag. Cross-tile edges are treated as known, with value zero."""
    solvable_components = (
        links.where("known IS NOT NULL").select(*_COMPONENT_KEYS).distinct()
    )
    degrees = (
        links.join(solvable_components, _COMPONENT_KEYS, "left_semi")
        .groupBy(*_COMPONENT_KEYS, "place", "node")
        .count()
    )
    cumulative_degrees = add_running_total(
        degrees, ["layer"], ["component", "place", "node"], F.col("count")
    )
    tiles = cumulative_degrees.selectExpr(
        *_NODE_KEYS, f"so_far DIV {tile_links} AS tile"
    )
    tiled_df = links.join(tiles, _NODE_KEYS).join(
        tiles.toDF("layer", "neighbour", "far_tile"), ["layer", "neighbour"], "left"
    )
    is_cross_tile = F.expr("known IS NULL AND tile <> far_tile")
    known = F.when(is_cross_tile, 0.0).otherwise(F.col("known"))
    return materialize(
        tiled_df.select(
            *_NODE_KEYS,
            "neighbour",
            "tile",
            is_cross_tile.alias("crosses"),
            known.alias("known"),
        )
    )


def _solve_by_tiles(links: DataFrame) -> DataFrame:
    """Run the Chronopoulos-Gear conjugate gradient variant, with per-tile solves as the preconditioner.

    The unknown is other tiles' contribution to each boundary node's right-hand side, so each iteration
    exchanges only boundary values.
    """
    tile_keys = ["layer", "tile"]
    cross_tile_links = links.where("crosses").select(*_NODE_KEYS, "neighbour", "tile")
    known_rhs = links.where("known IS NOT NULL").select(
        *_NODE_KEYS, "tile", F.col("known").alias("pull")
    )

    def solve_tiles(pulls: DataFrame) -> DataFrame:
        # Both sides of the cogroup share lineage, so re-alias the columns to avoid ambiguous references.
        aliased = pulls.selectExpr(*(f"{name} AS {name}" for name in pulls.columns))
        return (
            links.groupBy(*tile_keys)
            .cogroup(aliased.groupBy(*tile_keys))
            .applyInPandas(_solve_locally, _ESTIMATES_SCHEMA)
        )

    def compute_boundary_values(pulls: DataFrame) -> DataFrame:
        """Solve for each boundary node's ``estimate`` and sum its cross-tile neighbours' estimates as ``echo``."""
        boundary = materialize(
            solve_tiles(pulls).join(cross_tile_links, _NODE_KEYS, "left_semi")
        )
        neighbour_estimates = cross_tile_links.join(
            boundary.withColumnRenamed("node", "neighbour"), ["layer", "neighbour"]
        )
        return (
            neighbour_estimates.groupBy(*_NODE_KEYS, "tile")
            .agg(F.sum("estimate").alias("echo"))
            .join(boundary, _NODE_KEYS)
        )

    if cross_tile_links.isEmpty():
        return solve_tiles(known_rhs)
    zero_columns = (f"0D AS {name}" for name in ("pull", "direction", "effect"))
    state = compute_boundary_values(known_rhs).selectExpr(
        *_NODE_KEYS, "tile", "echo AS residual", *zero_columns
    )
    tolerance, error, alpha = None, float("inf"), 1.0
    for _ in range(_MAX_ROUNDS):
        boundary_values = compute_boundary_values(
            state.selectExpr(*_NODE_KEYS, "tile", "residual AS pull")
        )
        state = materialize(state.join(boundary_values.drop("tile"), _NODE_KEYS))
        previous_error = error
        error, curvature = state.selectExpr(
            "sum(residual * estimate)", "sum((residual - echo) * estimate)"
        ).first()
        tolerance = (
            error * _BOUNDARY_RESIDUAL_TOLERANCE if tolerance is None else tolerance
        )
        if error <= tolerance:
            return solve_tiles(known_rhs.union(state.select(*known_rhs.columns)))
        beta = error / previous_error
        alpha = error / (curvature - beta * error / alpha)
        direction = F.col("residual") + beta * F.col("direction")
        matvec = F.col("residual") - F.col("echo") + beta * F.col("effect")
        state = state.select(
            *_NODE_KEYS,
            "tile",
            (F.col("residual") - alpha * matvec).alias("residual"),
            (F.col("pull") + alpha * direction).alias("pull"),
            direction.alias("direction"),
            matvec.alias("effect"),
        )
    raise ArithmeticError("The estimates did not settle")
