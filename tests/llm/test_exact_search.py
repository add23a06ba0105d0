"""Tests for top-k search, checked against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm.exact_search import Metric, quantise, segment_statistics, top_k
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


@pytest.mark.parametrize("metric", Metric)
@pytest.mark.parametrize("block_components", [900, 1_000_000])
def test_matches_brute_force_with_many_ties(spark, metric, block_components):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-2, 3, (1500, 19)).cumsum(axis=1)
    vectors[1000:] = vectors[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))

    expected = []
    for query_id in range(0, len(vectors), 25):
        is_inner_product = metric is Metric.INNER_PRODUCT
        scores = (
            vectors @ vectors[query_id]
            if is_inner_product
            else np.square(vectors - vectors[query_id]).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(
                -scores if is_inner_product else scores, kind="stable"
            )
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:5], 1)
        ]
    assert (
        collect_sorted_tuples(
            top_k(
                vectors_df.filter("vec_id % 25 = 0"),
                vectors_df,
                5,
                metric,
                block_components,
            )
        )
        == expected
    )


def test_lower_bounds_tighten_from_coarse_to_fine_and_never_exceed_distance():
    vectors = np.random.default_rng(2).integers(-9, 10, (300, 64)).cumsum(axis=1)
    distances = [
        np.square(level - level[0]).sum(axis=1)
        for level in (*segment_statistics(vectors), vectors)
    ]

    assert len(distances) == 4 and (np.diff(distances, axis=0) > -1e-6).all()
    assert (distances[-2] <= np.sort(distances[-1])[5]).mean() < 0.05


def test_handles_edge_case_vectors(spark):
    embeddings = [
        [1.0, -0.001],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [0.5],
        [],
        [1e30, 0.0],
    ]
    rows = [*enumerate(embeddings), (5, [0.5]), (5, [0.75]), (None, [1.0, 1.0])]
    raw_df = table(spark, "vec_id long, embedding array<float>", rows)
    vectors_df = with_conflicting_columns(
        raw_df.withColumn("vector", quantise(F.col("embedding"), 256))
    )

    assert vectors_df.first().vector == [256, -1]
    result_df = top_k(vectors_df.filter("vec_id < 5"), vectors_df, 5)
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 5, 256 * 128),
        (0, 3, 6, 0),
    ]


def test_scores_beyond_double_precision_are_exact(spark):
    vectors_df = table(
        spark, VECTOR_SCHEMA, enumerate([[2**30, 1], [2**30, 1], [2**30, 2]])
    )
    assert collect_sorted_tuples(top_k(vectors_df.limit(1), vectors_df, 1)) == [
        (0, 1, 2, 2**60 + 2)
    ]


def test_empty_inputs(spark):
    vectors_df = table(spark, VECTOR_SCHEMA, [(1, [1])])
    for queries_df, candidates_df in (
        (vectors_df.limit(0), vectors_df),
        (vectors_df, vectors_df.limit(0)),
        (vectors_df, vectors_df),
    ):
        assert top_k(queries_df, candidates_df, 3).isEmpty()
