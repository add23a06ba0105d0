"""Connected components of a spatial graph whose edges link nearby locations.

Edges are short, so most of a component lies inside one map tile. Each tile is solved within a task. Nodes
shared between tiles then connect the local components, giving a much smaller graph that is solved
recursively on larger tiles. Three levels cover the globe regardless of graph diameter. A tile with too
many edges for one task is split into chunks, which are solved separately and merged in the same way.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.groups import (
    GROUP_ROW_LIMIT,
    dispatch_by_group_size,
    map_whole_groups,
)
from airledger.operators.numbering import add_row_number
from airledger.workspace import checkpoint, materialize, register_module_by_value

register_module_by_value(__name__)

_TILE_DEGREES = 4.0
_TILE_GROWTH_FACTOR = 10
_TILE_KEYS = ["layer", "tile_row", "tile_column"]
_SUBGRAPH_KEYS = [*_TILE_KEYS, "piece"]
_LOCAL_COMPONENTS_SCHEMA = (
    "layer bigint, tile_row bigint, tile_column bigint, node bigint, part bigint"
)


def connected_components(links: DataFrame, limit: int = GROUP_ROW_LIMIT) -> DataFrame:
    """Label each linked ``node`` with its ``component``, the lowest node id reachable within its ``layer``.

    ``links`` is an edge list with integer ``layer``, ``node`` and ``neighbour`` columns and each edge's approximate
    ``lat`` and ``long``. Layers, such as months, are independent graphs. Edges need only be listed in one direction.
    """
    tile_columns = {
        name: F.floor(F.pmod(F.col(coordinate), F.lit(360.0)) / _TILE_DEGREES)
        for name, coordinate in (("tile_row", "lat"), ("tile_column", "long"))
    }
    return _compute_components(
        links.withColumns(tile_columns).select(*_TILE_KEYS, "node", "neighbour"), limit
    )


def _compute_components(links: DataFrame, limit: int) -> DataFrame:
    def label_subgraphs(subgraphs: DataFrame) -> DataFrame:
        return map_whole_groups(
            subgraphs, _SUBGRAPH_KEYS, _label_local_components, _LOCAL_COMPONENTS_SCHEMA
        )

    def label_small_tiles(tiles: DataFrame) -> DataFrame:
        return label_subgraphs(tiles.withColumn("piece", F.lit(0)))

    def label_large_tiles(tiles: DataFrame) -> DataFrame:
        numbered = add_row_number(
            tiles.distinct(), ["node", "neighbour"], "piece", _TILE_KEYS
        )
        return label_subgraphs(
            numbered.withColumn("piece", F.expr(f"piece DIV {limit}"))
        )

    local_labels = dispatch_by_group_size(
        checkpoint(links), _TILE_KEYS, label_small_tiles, label_large_tiles, limit
    )
    local_labels = materialize(
        local_labels.withColumn(
            "lowest", F.min("part").over(Window.partitionBy("layer", "node"))
        )
    )
    labels = local_labels.select("layer", "node", "lowest").distinct()
    merge_links = local_labels.where("part <> lowest").selectExpr(
        "layer",
        f"tile_row DIV {_TILE_GROWTH_FACTOR} AS tile_row",
        f"tile_column DIV {_TILE_GROWTH_FACTOR} AS tile_column",
        "part AS node",
        "lowest AS neighbour",
    )
    if merge_links.isEmpty():
        return labels.withColumnRenamed("lowest", "component")
    merged_labels = _compute_components(
        merge_links.distinct(), limit
    ).withColumnRenamed("node", "lowest")
    return labels.join(merged_labels, ["layer", "lowest"], "left").select(
        "layer", "node", F.coalesce("component", "lowest").alias("component")
    )


def _label_local_components(links: pd.DataFrame) -> pd.DataFrame:
    """Label each node in each subgraph with the lowest node id reachable through that subgraph's edges."""
    endpoints = pd.concat(
        [
            links[[*_SUBGRAPH_KEYS, "node"]],
            links[[*_SUBGRAPH_KEYS, "neighbour"]].rename(columns={"neighbour": "node"}),
        ]
    )
    by_node = endpoints.groupby([*_SUBGRAPH_KEYS, "node"])
    nodes = by_node.size().index.to_frame(index=False)
    src, dst = by_node.ngroup().to_numpy().reshape(2, -1)

    # Union-find over nodes in ascending order: attach each edge's higher root to the lower, compress paths, repeat.
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        endpoint_roots = np.stack([root[src], root[dst]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return nodes.assign(part=nodes["node"].to_numpy()[root]).drop(columns="piece")
