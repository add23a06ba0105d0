"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from airledger.llm.pii import find_pii, redact_pii, detect_spans, train_pii_model
from airledger.llm.pii_examples import generate_annotated_examples
from airledger.llm.semi_markov import Segment, viterbi_decode, expected_counts
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples


@pytest.fixture(scope="module")
def model():
    return train_pii_model()


def standard_spans(text):
    """Find standard-format PII spans using a regex-based reference implementation."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        doubled = [
            digit * 2 - 9 * (digit > 4) for digit in extract_digits(match)[-2::-2]
        ]
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(doubled + extract_digits(match)[::-2]) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_standard_format_spans_match_regex_reference(model):
    rng = random.Random(6)
    parts = ["a@b.c", "_d", "@", "e.f", "10.0.0.1", ".256", "007"]
    parts += ["4111 1111 1111 1111", "+1 (555) 555-0100", "+", "é😀"]
    for _ in range(1500):
        text = "".join(
            rng.choice(parts) + rng.choice(["", "", " ", "-", ", "])
            for _ in range(rng.randint(1, 7))
        )
        assert [
            span[:3] for span in detect_spans(text, model) if span.standard
        ] == standard_spans(text), text


def test_viterbi_and_expected_counts_match_brute_force():
    rng = random.Random(7)
    starts = [rng.randrange(6) for _ in range(9)]
    ends = [start + rng.randint(1, 3) for start in starts]
    candidates = [
        Segment(starts[n], ends[n], ends[n], rng.choice("ab"), (f"own {n}",))
        for n in range(9)
    ]
    feature_names = [f"own {n}" for n in range(9)] + [
        "follows=",
        "follows=a",
        "follows=b",
    ]
    weights = {
        (label, name): rng.gauss(0.3, 1) for label in "ab" for name in feature_names
    }

    def get_feature_keys(segments):
        prev_labels = {segment.resume: segment.label for segment in segments}
        return [
            (s.label, name)
            for s in segments
            for name in (*s.features, f"follows={prev_labels.get(s.start, '')}")
        ]

    potentials = {
        segments: math.exp(sum(weights[key] for key in get_feature_keys(segments)))
        for size in range(10)
        for segments in combinations(sorted(candidates), size)
        if all(left.resume <= right.start for left, right in pairwise(segments))
    }
    expected = Counter()
    for segments, potential in potentials.items():
        for key in get_feature_keys(segments):
            expected[key] += potential / sum(potentials.values())

    assert tuple(viterbi_decode(candidates, weights)) == max(
        potentials, key=potentials.get
    )
    assert dict(expected_counts(candidates, weights)) == pytest.approx(dict(expected))


def test_model_precision_and_recall_on_unseen_sentences(model):
    true_positives = decoded_count = true_count = 0
    for text, spans in generate_annotated_examples(800, seed=99):
        decoded = {span[:3] for span in detect_spans(text, model) if span.decoded}
        true_positives += len(decoded & set(spans))
        decoded_count = decoded_count + len(decoded)
        true_count = true_count + len(spans)
    assert true_positives / decoded_count > 0.97 and true_positives / true_count > 0.95


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ring (555) 555-0100 today", [("phone", "(555) 555-0100")]),
        ("or jo [at] example [dot] org.", [("email", "jo [at] example [dot] org")]),
        (
            "+1 (555) 555-0100 4111111111111111",
            [("phone", "+1 (555) 555-0100"), ("card", "4111111111111111")],
        ),
        (
            "IBAN DE89 3704 0044 0532 0130 00, please",
            [("iban", "DE89 3704 0044 0532 0130 00")],
        ),
        (
            "from 2001:db8::1f00 with password=0a1b2c3d4e5f6a7b",
            [("ip", "2001:db8::1f00"), ("secret", "0a1b2c3d4e5f6a7b")],
        ),
        (
            "Version 2.0 of 2021-03-14 sold 1,250,000 copies at 19.99 (commit 0a1b2c3d4e5f6a7b) in 1999-2004.",
            [],
        ),
    ],
)
def test_model_detects_pii_missed_by_regexes_and_ignores_ordinary_numbers(
    model, text, expected
):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_spans(text, model)
    ] == expected


def test_find_pii_handles_edge_case_rows(spark, model):
    long_text = (
        f"{'a' * 300_000} {'0' * 300_000} {generate_text(1, 100_000)} jo@example.org"
    )
    rows = [(None, "😀 10.0.0.1"), (1, None), (2, ""), (2, ""), (3, long_text)]
    pii_df = find_pii(with_conflicting_columns(documents(spark, rows)), model)

    assert [[span[:3] for span in row.spans] for row in pii_df.collect()] == [
        [("ip", 2, 10)],
        [],
        [],
        [],
        [("email", len(long_text) - 14, len(long_text))],
    ]
    assert find_pii(documents(spark, []), model).isEmpty()


def test_redaction_covers_overlapping_spans(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "Mail root@10.0.0.1 or call +1 555 555 0100."),
            (2, None),
            (3, "Nothing here"),
        ],
    )
    redacted = collect_sorted_tuples(redact_pii(docs_df, model), "doc_id", "text")
    assert redacted == [
        (1, "Mail [EMAIL] or call [PHONE]."),
        (2, None),
        (3, "Nothing here"),
    ]
