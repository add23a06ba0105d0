"""Tests for source mixing: hand-computed targets and sampling statistics."""

import random

import pytest
from pyspark.sql import functions as F

from airledger.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import documents, table, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples

WEIGHT_SCHEMA = "source string, weight double"


def make_documents_with_sizes(spark, sizes_by_source):
    rows = [
        ("w " * size, None, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = make_documents_with_sizes(
        spark, {source: [1, 1] for source in (None, "😀", "\uff21", "a", "B", "")}
    )
    weights_df = cyclic_weights(docs_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "\uff21": 5,
        "😀": 2,
        None: 1,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = make_documents_with_sizes(spark, {"a": [10], "b": [190], None: [800]})
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, (5, 2, 1)))
    assert collect_sorted_tuples(plan_df, "source_size", "target") == [
        (10, 30.0),
        (190, 570.0),
        (800, 400.0),
    ]


def test_source_totals_approximate_targets_regardless_of_partitioning(spark):
    rng = random.Random(9)
    doc_counts = {"a": 900, "b": 60, "c": 1500}
    sizes = {
        source: [int(rng.lognormvariate(4, 1.2)) for _ in range(count)]
        for source, count in doc_counts.items()
    }
    docs_df = make_documents_with_sizes(spark, sizes)
    weights_df = table(spark, WEIGHT_SCHEMA, [("a", 30.0), ("b", 1.5), ("c", 10.0)])
    plan_pdf = plan_mix(docs_df, weights_df).toPandas()

    for (source_size, target), group in plan_pdf.groupby(["source_size", "target"]):
        assert (group["copies"] * group["size"]).sum() == pytest.approx(
            target, rel=0.02
        )
        assert set(group["copies"][group["size"] > 0]) == {
            target // source_size,
            target // source_size + 1,
        }
    repartitioned_rows = collect_sorted_tuples(
        plan_mix(docs_df.repartition(7), weights_df), "doc_id", "copies"
    )
    assert repartitioned_rows == sorted(
        zip(plan_pdf["doc_id"], plan_pdf["copies"], strict=True)
    )


def test_sample_has_fixed_size_and_follows_inclusion_probabilities(spark):
    docs_df = make_documents_with_sizes(spark, {"a": [5] * 4000}).withColumn(
        "worth", F.col("doc_id") % 2 * 2 + 1
    )
    samples = []
    for seed in (1, 2):
        plan_df = plan_mix(
            docs_df,
            table(spark, WEIGHT_SCHEMA, [("a", 1.0)]),
            total_share=0.25,
            importance="worth",
            seed=seed,
        )
        samples.append(
            collect_sorted_tuples(plan_df.where("copies = 1"), "doc_id", "probability")
        )
        assert len(samples[-1]) == 1000 and {
            probability for _, probability in samples[-1]
        } == {0.125, 0.375}
        assert sum(doc_id % 2 for doc_id, _ in samples[-1]) == pytest.approx(
            750, abs=45
        )
    assert samples[0] != samples[1]


def test_inclusion_probability_is_capped_at_one_and_excess_is_redistributed(spark):
    importance = F.coalesce(
        F.get(F.lit([1000, 100, 20]), F.col("doc_id").cast("int")), F.lit(1)
    )
    docs_df = make_documents_with_sizes(spark, {"a": [5] * 100}).withColumn(
        "worth", importance
    )
    plan_df = plan_mix(
        docs_df,
        table(spark, WEIGHT_SCHEMA, [("a", 1.0)]),
        total_share=0.1,
        importance="worth",
    )
    _, probabilities, copies = zip(
        *collect_sorted_tuples(plan_df, "doc_id", "probability", "copies"), strict=True
    )

    assert probabilities == pytest.approx([1, 1, 1, *[7 / 97] * 97])
    assert copies[:3] == (1, 1, 1) and sum(copies) == 10


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", None, "a"),
        (1, None, None, "a"),
        (2, "w\t" * 300_000, None, "a"),
        (2, "w\t" * 300_000, None, "a"),
        (3, "w\xa0w " * 300_000, None, "unweighted"),
        (4, " ", None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    weights_df = table(spark, WEIGHT_SCHEMA, [("a", 1.0), (None, 9.0)])

    plan_rows = collect_sorted_tuples(
        plan_mix(docs_df, weights_df), "doc_id", "size", "target", "copies"
    )
    assert plan_rows == [
        (1, 0, 600_000, 0),
        (2, 300_000, 600_000, 2),
        (3, 300_000, 0, 0),
        (4, 0, 0, 0),
    ]
    mixed_df = mix_sources(docs_df, weights_df)
    assert mixed_df.columns == docs_df.columns and collect_sorted_tuples(
        mixed_df, "doc_id", "copies"
    ) == [(2, "extra"), (2, "extra")]
    assert plan_mix(docs_df.limit(0), weights_df).isEmpty()
