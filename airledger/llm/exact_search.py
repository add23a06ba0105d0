"""Exact top-k search that prunes with segment statistics at several resolutions.

When two vectors are split into segments, their squared distance is at least the sum over the segments of
``length * ((mean - mean')^2 + (std - std')^2)``, and finer segments give a tighter bound (Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Given the norms, a lower
bound on the distance is also an upper bound on the inner product. Pairs are pruned from coarse to fine, and
only those that can still reach a query's top k are scored exactly.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each task searches a pair of blocks.
Nothing is broadcast, so both sides may be of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COMPONENTS = 4_000_000
_QUERIES_PER_STEP = 128
_FIRST_CANDIDATES = 32
_CANDIDATES_PER_STEP = 2048
_REFINEMENT_FACTOR = 4
_ROUNDING_MARGIN = 1e-9
_INT64_MAX = np.iinfo(np.int64).max
_EMPTY_SCORE = -_INT64_MAX - 1


class Metric(Enum):
    """The metric used for ``score``. Higher is better for inner product, and lower for squared distance."""

    INNER_PRODUCT = "inner product"
    SQUARED_DISTANCE = "squared distance"


def quantise(embedding: Column, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``. Return null if any component is null, NaN or infinite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = Metric.INNER_PRODUCT,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer: query_id, rank (1-based), vec_id, score.

    Both inputs have ``vec_id`` and ``vector``, an integer array (see :func:`quantise`), so scores are exact
    regardless of summation order. Ties go to the smaller ``vec_id``, and a query never matches its own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors, including empty ones, are zero-padded. Scores are clamped to the 64-bit range.
    Extra columns are ignored regardless of name, and empty input returns no rows. Each task holds about
    ``block_components`` values from each side, regardless of the vector dimension.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    (query_count, query_dim), (candidate_count, candidate_dim) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    dim = max(query_dim, candidate_dim, 1)
    query_blocks = max(1, math.ceil(query_count * dim / block_components))
    candidate_blocks = max(
        math.ceil(candidate_count * dim / block_components),
        math.ceil(
            2 * queries.sparkSession.sparkContext.defaultParallelism / query_blocks
        ),
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            _Vectors.of(query_table, dim), _Vectors.of(candidate_table, dim), k, metric
        )

    tiled_queries = queries.withColumns(
        {
            "row": _assign_block(query_blocks),
            "column": _explode_blocks(candidate_blocks),
        }
    )
    tiled_candidates = candidates.withColumns(
        {
            "row": _explode_blocks(query_blocks),
            "column": _assign_block(candidate_blocks),
        }
    )
    tiles = tiled_queries.groupBy("row", "column").cogroup(
        tiled_candidates.groupBy("row", "column")
    )
    matches = tiles.applyInArrow(search, "query_id long, vec_id long, merit long")

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("merit"), "vec_id")
    )
    score = F.col("merit") if metric is Metric.INNER_PRODUCT else -F.col("merit")
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", score.alias("score")
    ).filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    count, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return count, dim or 0


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute segment means and standard deviations, scaled by ``sqrt(length)``, from coarse to fine resolution.

    The resulting rows preserve the vectors' norms, and their distance is a lower bound on the vectors' distance.
    """
    count, dim = vectors.shape
    levels, num_segments = [], 1
    while not levels or num_segments * _REFINEMENT_FACTOR <= dim:
        level = np.empty((count, 2 * num_segments))
        for i, segment in enumerate(np.array_split(vectors, num_segments, axis=1)):
            level[:, 2 * i] = segment.mean(axis=1) * math.sqrt(segment.shape[1])
            level[:, 2 * i + 1] = segment.std(axis=1) * math.sqrt(segment.shape[1])
        levels.append(level)
        num_segments *= _REFINEMENT_FACTOR
    return levels


@dataclass(frozen=True)
class _Vectors:
    """Vectors sorted by ascending id, with squared norms and segment statistics."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, dim: int) -> "_Vectors":
        ids = table["vec_id"].to_numpy()
        values = np.zeros((table.num_rows, dim), np.int64)
        value_mask = (
            np.arange(dim) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        values[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
        _, order = np.unique(ids, return_index=True)
        if len(order) < len(ids):
            vector_order = np.lexsort(values.T[::-1])
            order = vector_order[np.unique(ids[vector_order], return_index=True)[1]]
        values = values[order]
        return cls(
            ids[order],
            values,
            np.square(values, dtype=float).sum(axis=1),
            segment_statistics(values),
        )

    def steps(self, initial_size: int, max_size: int) -> Iterator["_Vectors"]:
        """Yield batches that double in size up to ``max_size``, so a small first batch sets the pruning threshold."""
        start, size = 0, initial_size
        while start < len(self.ids):
            rows = slice(start, start + size)
            yield _Vectors(
                self.ids[rows],
                self.values[rows],
                self.norms[rows],
                [level[rows] for level in self.levels],
            )
            start = start + size
            size = min(2 * size, max_size)


def _search_block(
    queries: _Vectors, candidates: _Vectors, k: int, metric: Metric
) -> pa.Table:
    """Return each query's top k in one block, ranked by ``merit``: the inner product or negated squared distance."""
    results = [np.empty((3, 0), np.int64)]
    for query_batch in queries.steps(_QUERIES_PER_STEP, _QUERIES_PER_STEP):
        top_ids = np.zeros((len(query_batch.ids), k), np.int64)
        top_scores = np.full((len(query_batch.ids), k), _EMPTY_SCORE)
        query_indices = np.repeat(np.arange(len(query_batch.ids)), k)
        for candidate_batch in candidates.steps(
            _FIRST_CANDIDATES, _CANDIDATES_PER_STEP
        ):
            thresholds = top_scores[:, -1]
            rows, columns = _prune_candidates(
                query_batch, candidate_batch, thresholds, metric
            )
            scores = _compute_exact_scores(
                query_batch, candidate_batch, rows, columns, metric
            )
            # Ids are ascending, so a candidate that ties with the k-th score loses the tie-break.
            qualifies = (scores > thresholds[rows]) & (
                query_batch.ids[rows] != candidate_batch.ids[columns]
            )
            rows = np.concatenate([query_indices, rows[qualifies]])
            ids = np.concatenate(
                [top_ids.ravel(), candidate_batch.ids[columns[qualifies]]]
            )
            scores = np.concatenate([top_scores.ravel(), scores[qualifies]])
            order = np.lexsort((ids, ~scores, rows))
            top_indices = order[
                np.searchsorted(rows[order], np.arange(len(query_batch.ids)))[:, None]
                + np.arange(k)
            ]
            top_ids = ids[top_indices]
            top_scores = scores[top_indices]
        ranked = np.stack(
            [query_batch.ids[query_indices], top_ids.ravel(), top_scores.ravel()]
        )
        results.append(ranked[:, ranked[2] != _EMPTY_SCORE])
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "merit"])


def _prune_candidates(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose score upper bound meets the query's threshold at every resolution."""
    norms = queries.norms[:, None] + candidates.norms
    min_score = np.where(thresholds == _EMPTY_SCORE, -np.inf, thresholds)[:, None]
    max_distance = (
        norms - 2 * min_score if metric is Metric.INNER_PRODUCT else -min_score
    )
    # The distance lower bound is norms - 2 * (inner product of the statistics); solve for the minimum product.
    min_product = (norms * (1 - _ROUNDING_MARGIN) - max_distance) / 2
    rows, columns = np.nonzero(
        queries.levels[0] @ candidates.levels[0].T >= min_product
    )
    for left, right in zip(queries.levels[1:], candidates.levels[1:], strict=True):
        meets_threshold = (
            _compute_inner_products(left, right, rows, columns)
            >= min_product[rows, columns]
        )
        rows = rows[meets_threshold]
        columns = columns[meets_threshold]
    return rows, columns


def _compute_exact_scores(
    queries: _Vectors,
    candidates: _Vectors,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    dtype = float if queries.norms.max() + candidates.norms.max() < 2.0**51 else object
    left = queries.values.astype(dtype)
    right = candidates.values.astype(dtype)
    scores = _compute_inner_products(left, right, rows, columns)
    if metric is Metric.SQUARED_DISTANCE:
        scores = (
            2 * scores
            - (left * left).sum(axis=1)[rows]
            - (right * right).sum(axis=1)[columns]
        )
    return np.clip(scores, -_INT64_MAX, _INT64_MAX).astype(np.int64)


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products of the selected pairs. For many pairs, a full matrix product is faster than indexing."""
    if len(rows) * 32 > len(left) * len(right):
        return (left @ right.T)[rows, columns]
    return (left[rows] * right[columns]).sum(axis=1)
