"""Tests for URL filtering, including a comparison with brute-force rule matching."""

import random

import pytest

from airledger.llm.queries import URL_RULES
from airledger.llm.url_filter import filter_urls
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import collect_sorted_tuples

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?a=/b#c": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/12": ("example.org", "/EN/12", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/x://org/": ("É.com", "/de/x://org/", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(table(spark, PAGES, enumerate(cases)))
    verdicts_df = filter_urls(pages_df, table(spark, RULES, URL_RULES))
    assert collect_sorted_tuples(verdicts_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_host_and_path(label_count_range, max_path_chars):
        host = ".".join(rng.choices("abcd", k=rng.randint(*label_count_range)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*generate_host_and_path((2, 4), 3), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = [generate_host_and_path((1, 5), 5) for _ in range(500)] + [
        ("a.b", "/")
    ] * 400
    pages_df = table(
        spark,
        PAGES,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
    )

    def evaluate_rules(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    verdicts_df = filter_urls(
        pages_df,
        table(spark, RULES, rules),
        "block",
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_sorted_tuples(verdicts_df) == [
        (page_id, *url, *evaluate_rules(*url)) for page_id, url in enumerate(urls)
    ]


def test_handles_nulls_duplicates_and_empty_tables(spark):
    pages_df = table(
        spark,
        PAGES,
        [(None, "http://a.net"), (1, "http://b.net/"), (1, "http://b.net/")],
    )
    rules_df = table(
        spark,
        RULES,
        [("A.net", None, "block"), (None, "/", "block"), ("b.net", "/", None)],
    )

    assert collect_sorted_tuples(
        filter_urls(pages_df, rules_df), "page_id", "verdict"
    ) == [(None, "block"), (1, "allow")]
    assert collect_sorted_tuples(filter_urls(pages_df, rules_df.limit(0)), "rule") == [
        (None,),
        (None,),
    ]
    assert filter_urls(pages_df.limit(0), rules_df).isEmpty()
