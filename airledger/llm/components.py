"""Connected components of a document graph, computed by repeated graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.joins import salted_join
from airledger.workspace import materialize

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in ``edges`` (node, neighbour) with its ``component``, the smallest reachable node id.

    Each round merges every node into its first neighbour in a random ordering, which shrinks even a long chain by
    a constant factor. Once at most ``task_links`` edges remain, the graph is solved in a single task. Self-loops
    are ignored.
    """
    return _compute_components(edges, task_links, 0)


def _compute_components(edges: DataFrame, task_links: int, depth: int) -> DataFrame:
    endpoints = F.least("node", "neighbour").alias("node"), F.greatest(
        "node", "neighbour"
    ).alias("neighbour")
    edges = materialize(edges.filter("node <> neighbour").select(*endpoints).distinct())
    if edges.count() <= task_links:
        return materialize(
            edges.coalesce(1).mapInArrow(_label_nodes, "node long, component long")
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    candidates = symmetric_edges.select(
        "node", F.explode(F.array("node", "neighbour")).alias("choice")
    )
    parent = F.min_by("choice", F.xxhash64("choice", F.lit(depth)))
    parents = materialize(candidates.groupBy("node").agg(parent.alias("parent")))
    for _ in range(2):
        with_parents = salted_join(edges, parents, ["node"], ["neighbour"])
        edges = materialize(
            with_parents.selectExpr(
                "neighbour AS node", "parent AS neighbour"
            ).distinct()
        )

    parent_roots = _compute_components(edges, task_links, depth + 1).selectExpr(
        "node AS parent", "component AS root"
    )
    node_roots = salted_join(parents, parent_roots, ["parent"], ["node"], "left")
    node_roots = materialize(
        node_roots.select("node", F.coalesce("root", "parent").alias("root"))
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(
        salted_join(node_roots, component_ids, ["root"], ["node"]).select(
            "node", "component"
        )
    )


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while np.ptp(endpoint_roots := roots[endpoints], axis=0).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
