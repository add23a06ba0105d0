"""Tests for tokenisation and sequence packing: round trips, and lower bounds checked against the optimum."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    pack_pieces,
)
from airledger.llm.queries import tokenizer_file
from airledger.llm.texts import Texts
from airledger.llm.tokenizing import CachedWordEncoder, create_encoder
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples


def assert_contiguous_packing(packed_pdf, capacity):
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - sorted_pdf["length"] == sorted_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


def min_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        min_sequence_count(rest, capacity, next_loads)
        for next_loads in [*candidates, (*loads, first)]
    )


@pytest.mark.parametrize(
    ("name", "is_wordwise"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, is_wordwise):
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = create_encoder(tokenizer_json)
    rng = random.Random(14)
    fragments = [
        *" \n\t\0.,!'7é×ж語😀\xa0\x85\u2003\u0301",
        "  ",
        "word",
        " The",
        "'s",
        "'ll",
        "...",
        "<|endoftext|>",
    ]
    assert isinstance(encoder, CachedWordEncoder) == is_wordwise
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(600)
        ]
        token_ids, counts = encoder.encode(Texts.of(pa.array(texts)))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids.tolist() for ids in np.split(token_ids, counts.cumsum()[:-1])
        ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_lower_bound_never_exceeds_optimum(lengths):
    assert (
        -(-sum(lengths) // 20)
        <= lower_bound(np.array(lengths), 20)
        <= min_sequence_count(lengths, 20)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert [
        lower_bound(np.array([length] * 60), 100) for length in (51, 34, 26, 25)
    ] == [60, 30, 20, 15]


@given(st.lists(st.integers(1, 50), max_size=40))
def test_best_fit_decreasing_matches_naive_implementation(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 50), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    sequence_ids, _ = best_fit_decreasing(np.array(lengths, int), 50)
    assert sorted(
        load for load in np.bincount(sequence_ids, lengths) if load
    ) == sorted(loads)


def test_repacking_across_small_partitions_reduces_sequence_count(spark, monkeypatch):
    rng = random.Random(15)
    pieces_df = table(
        spark, "length long", [(rng.randint(20, 50),) for _ in range(3000)]
    )
    repacked_pdf = pack_pieces(pieces_df, 100, partition_pieces=60).toPandas()
    monkeypatch.setattr(
        "airledger.llm.packing.lower_bound",
        lambda lengths, capacity: (
            best_fit_decreasing(lengths, capacity)[1] == 0
        ).sum(),
    )
    single_round_pdf = pack_pieces(pieces_df, 100, partition_pieces=60).toPandas()

    assert_contiguous_packing(repacked_pdf, 100)
    assert (
        len(repacked_pdf) == 3000
        and repacked_pdf["sequence_id"].nunique()
        < single_round_pdf["sequence_id"].nunique()
    )


def test_partition_is_certified_only_when_it_meets_lower_bound(spark):
    for lengths, num_sequences, certified in (
        ([6, 6, 6, 4], 3, True),
        ([4, 4, 3, 3, 3, 3], 3, False),
    ):
        packed_pdf = pack_pieces(
            table(spark, "length long", [(length,) for length in lengths]), 10
        ).toPandas()
        assert (packed_pdf["sequence_id"].nunique(), set(packed_pdf["certified"])) == (
            num_sequences,
            {certified},
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 63),
        (5, " a" * 64),
    ]
    rows += [
        (doc_id, generate_text(doc_id, num_words))
        for doc_id, num_words in enumerate([3, 9, 17, 40, 30_000], 6)
    ]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_pdf = packed_df.toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_file())

    assert_contiguous_packing(packed_pdf, 64)
    for (_, pieces), (_, text) in zip(
        packed_pdf.sort_values("piece").groupby("occurrence"), rows, strict=True
    ):
        token_ids = np.concatenate(
            [
                sequences[p.sequence_id][p.offset : p.offset + p.length]
                for p in pieces.itertuples()
            ]
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        assert (pieces["length"].iloc[1:] == 64).all() and (
            pieces["length"].cumsum() - pieces["length"] == pieces["start"]
        ).all()
    assert pack_documents(documents(spark, []), tokenizer_file()).isEmpty()


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    rows = [(None, "a"), (0, "b"), (11, "c"), (10, "d", "old")]
    pieces_df = table(spark, "length long, key string, offset string", rows)
    assert collect_sorted_tuples(pack_pieces(pieces_df, 10), "key", "offset") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("d", 0),
    ]
