"""Tests for licence scanning: mentions checked against a naive search, and fuzzy matching of notices."""

import random
import re

import pyarrow as pa
import pytest

from airledger.llm.license_scan import TemplateIndex, scan_licenses
from airledger.llm.license_templates import MENTIONS, NOTICES, Template
from airledger.llm.texts import Texts
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    make_documents_from_texts,
    generate_text,
    with_conflicting_columns,
)


def scan_license_coverage(*texts):
    scans = (
        TemplateIndex(NOTICES, min_coverage=0.6, slack=3)
        .scan(Texts.of(pa.array(texts)))
        .to_pylist()
    )
    return [
        {match["label"]: match["coverage"] for match in scan["matches"]}
        for scan in scans
    ]


def test_mentions_match_naive_search(spark):
    rng = random.Random(3)
    fragments = [
        "CC",
        "cc by",
        "BY",
        "General Public",
        "license",
        "licenseé",
        "all_rights",
        "RESERVED",
        "7",
        "K\u212a",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n.\xa0") for _ in range(i % 40))
        for i in range(300)
    ]

    scans = index_by_doc_id(scan_licenses(make_documents_from_texts(spark, texts)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        expected = [
            (position, mention.label)
            for position in range(len(words))
            for mention in MENTIONS
            if words[position : position + len(mention.text.split())]
            == mention.text.split()
        ]
        assert scans[doc_id].n_words == len(words)
        assert [
            (match.word, match.label)
            for match in scans[doc_id].matches
            if match.is_mention
        ] == expected


def test_each_notice_matches_only_its_own_template():
    texts = [
        f"{generate_text(seed, 30)}\n{notice.text}\n{generate_text(seed, 9)}"
        for seed, notice in enumerate(NOTICES)
    ]
    assert scan_license_coverage(*texts) == [{notice.label: 1.0} for notice in NOTICES]


def test_tolerates_rewording_but_requires_key_phrases():
    reworded, without_key_phrase, scattered, first_half, second_half = (
        scan_license_coverage(
            "# Redistribution or use, whether in source and binary forms, with or without any modification, are "
            "permitted provided the following conditions hold",
            "Redistribution and use in source and binary forms, with or without modification, are not permitted "
            "provided that the following conditions are met",
            f"Licensed under the Apache License {generate_text(1, 20)} version 2.0",
            "Released under the MIT",
            "License",
        )
    )
    assert list(reworded) == ["bsd"] and 0.6 < reworded["bsd"] < 1
    assert without_key_phrase == scattered == first_half == second_half == {}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "cc by"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "cc by " * 400_000 + "All rights reserved"),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    summary = scanned_df.selectExpr(
        "doc_id", "n_words", "size(matches)", "array_max(matches.word)"
    ).collect()

    assert summary == [
        (None, 2, 1, 0),
        (1, 0, 0, None),
        (2, 0, 0, None),
        (2, 0, 0, None),
        (3, 800003, 400001, 800000),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_key_phrase_must_be_part_of_its_template():
    with pytest.raises(ValueError, match="key phrase"):
        TemplateIndex([Template("odd", "some notice", ("notice some",))], 0.6, 3)
