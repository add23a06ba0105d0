"""Tests for the corpus report queries on generated data."""

import hashlib
import zlib

import pandas as pd
import pytest
from tokenizers import Tokenizer

from airledger.expected import expected_sql
from airledger.llm import queries
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_pii import standard_spans
from tests.support.comparison import assert_same_rows, run_sql


def join_query_with_table(spark, data_dir, query, table_name="documents"):
    return (
        query(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/{table_name}.parquet"), on="doc_id")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.best_inner_products,
        queries.exact_copy_groups,
        queries.near_copy_groups,
    ],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_same_rows(
        query(spark, medium_data).toArrow(), run_sql(medium_data, expected_sql(query))
    )


def test_license_notices_get_expected_labels(spark, medium_data):
    rows = join_query_with_table(spark, medium_data, queries.license_findings)
    for notice, base_label, label in (
        ("CC BY-NC 4.0", "cc-by", "cc-by-nc-4.0"),
        ("under the MIT License", "", "mit"),
    ):
        matches = rows[rows["text"].str.contains(notice)]
        assert (
            len(matches)
            and matches["base_labels"].str.contains(base_label).all()
            and matches["labels"].str.contains(label).all()
        )
    unlicensed = rows[~rows["text"].str.contains("licen|reserved|cc", case=False)]
    assert (
        set(unlicensed["labels"]) == {""}
        and not unlicensed["score"].any()
        and unlicensed["first_word"].isna().all()
    )


def test_quality_predictions_match_held_out_labels(spark, medium_data):
    rows = join_query_with_table(spark, medium_data, queries.quality_scores, "labels")
    assert rows["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows["doc_id"]
    ]
    assert (rows["predicted"] == rows["quality"])[rows["held_out"]].groupby(
        rows["quality"]
    ).mean().min() >= 0.9


def test_pii_digests_and_counts_match_regex_reference(spark, medium_data):
    for row in join_query_with_table(
        spark, medium_data, queries.personal_data_spans
    ).itertuples():
        expected_spans = [":".join(map(str, span)) for span in standard_spans(row.text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_languages_are_predicted_for_held_out_documents(spark, medium_data):
    rows = join_query_with_table(spark, medium_data, queries.document_languages)
    assert (rows["lang_pred"] == rows["lang"])[
        rows["held_out"]
    ].mean() >= 0.97 and rows["score"].between(0, 1).all()


def test_source_mix_meets_targets_within_tolerance(spark, medium_data):
    rows = join_query_with_table(spark, medium_data, queries.source_mix)
    sources = rows.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (
        sources["target"].sum() == pytest.approx(rows["size"].sum())
        and (rows["taken"] <= 3 * rows["size"]).all()
    )
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.05
    )


def test_packed_sequences_are_nearly_full_and_preserve_token_counts(spark, medium_data):
    pieces = join_query_with_table(spark, medium_data, queries.packed_sequences)
    docs = pieces.groupby("doc_id").agg({"length": "sum", "text": "first"})
    encodings = Tokenizer.from_file(queries.tokenizer_file()).encode_batch(
        list(docs["text"]), add_special_tokens=False
    )

    assert_contiguous_packing(pieces, 2048)
    assert docs["length"].tolist() == [len(encoding.ids) + 1 for encoding in encodings]
    assert pieces["sequence_id"].nunique() <= 1.01 * pieces["length"].sum() / 2048
