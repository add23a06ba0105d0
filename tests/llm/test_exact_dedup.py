"""Tests for exact deduplication, checked against grouping by normalised text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples


@pytest.mark.parametrize(("partitions", "levels_per_round"), [(1, 4), (13, 1), (19, 2)])
def test_matches_grouping_by_text_for_any_tree_shape(
    spark, partitions, levels_per_round
):
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("aA \t\n\x0b\xa0", k=rng.randint(0, 4))) for _ in range(600)
    ]
    texts += ["hot"] * 300 + [None]
    rng.shuffle(texts)
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)

    result_df = find_exact_duplicates(
        make_documents_from_texts(spark, texts).repartition(partitions),
        levels_per_round,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs_df = make_documents_from_texts(
        spark, ["ab", "ba", "ab", "abc", "ba"]
    ).repartition(4)
    result_df = find_exact_duplicates(
        docs_df, 1, digest=lambda _: F.lit(b"always the same")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 3),
        (4, 1),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        (None, "x"),
        (-1, None),
        (2, ""),
        (3, "y"),
        (3, "y"),
        (4, long_text),
        (5, long_text + "."),
        (6, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    actual = collect_sorted_tuples(
        find_exact_duplicates(docs_df), "doc_id", "keep_id", "group_size"
    )
    assert actual == [
        (-1, -1, 2),
        (2, -1, 2),
        (3, 3, 1),
        (4, 4, 2),
        (5, 5, 1),
        (6, 4, 2),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(-1,), (3,), (4,), (5,)]
    assert find_exact_duplicates(docs_df.limit(0)).isEmpty()
