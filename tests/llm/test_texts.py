"""Tests for batch word tokenization and the join helpers shared by all operators."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airledger.llm import joins
from airledger.llm.texts import Texts, build_byte_class_table
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples


@given(
    st.lists(st.text("ab é€\n.", max_size=12), max_size=8),
    st.integers(1, 30),
    st.integers(0, 2),
)
def test_tokenization_matches_regex_regardless_of_slicing(texts, slice_bytes, offset):
    actual = []
    for batch in Texts.slices(
        pa.array(["skipped"] * offset + texts, pa.string())[offset:], slice_bytes
    ):
        words = batch.words(build_byte_class_table(rb"[a-z\x80-\xff]", rb"\."))
        tokens = words.vocabulary.take(words.codes).to_pylist()
        actual += [
            tokens[words.bounds[i] : words.bounds[i + 1]] for i in range(len(batch))
        ]
    assert actual == [re.findall(r"[abé€]+|\.+", text) for text in texts]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions(spark, many_partitions, how):
    skewed_df = spark.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], ["id"], how)

    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.selectExpr("key", "spark_partition_id()")
        .filter("key = 0")
        .distinct()
        .count()
        > 3
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_anti_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ID_LIMIT", limit)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, "b")]).select("text", "doc_id")
    )
    result_df = joins.anti_join_by_id(docs_df, docs_df.filter("doc_id = 1"))
    assert result_df.columns == docs_df.columns and collect_sorted_tuples(
        result_df, "doc_id", "text"
    ) == [(2, "b")]


def test_deduplication_keeps_one_row_per_non_null_id(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "b"), (1, "a"), (1, "a"), (None, "c"), (2, None)])
    )
    deduped_df = joins.deduplicate_by_id(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == [(1, "a"), (2, None)]
