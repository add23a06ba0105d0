"""Tests for the Jaccard join, prefix signatures and connected components, checked against brute force."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from airledger.llm import jaccard_join
from airledger.llm.components import connected_components
from airledger.llm.jaccard_join import JaccardJoin
from airledger.llm.prefix_signatures import PrefixScheme
from tests.llm.corpus import (
    documents,
    make_documents_from_texts,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import collect_sorted_tuples


def get_shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"typo{rng.randrange(5000)}"]
    return " ".join(words)


@pytest.mark.parametrize(
    ("threshold", "length", "options"),
    [("0.8", 5, {}), ("0.5", 2, {"class_limits": (2, 8), "bucket_postings": 400})],
)
def test_groups_and_links_match_brute_force(
    spark, monkeypatch, threshold, length, options
):
    monkeypatch.setattr("airledger.llm.shingles.FAN_OUT", 16)
    rng = random.Random(10)
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([1, 4, 6, 20, 36, 68, 130, 150, 150])
    ]
    for _ in range(130):
        texts.append(apply_random_edits(rng.choice(texts), rng.randint(0, 2), rng))
    texts += [apply_random_edits(texts[7], rng.randint(1, 6), rng) for _ in range(150)]
    texts += [
        f"{texts[6]} {generate_text(100 + num_words, num_words)}".upper()
        for num_words in range(40)
    ]
    shingle_sets = [get_shingles(text, length) for text in texts]
    similarity = {
        (i, j): Fraction(
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(range(len(shingle_sets)), 2)
    }
    edges = [pair for pair, score in similarity.items() if score >= Fraction(threshold)]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)

    join = JaccardJoin(
        make_documents_from_texts(spark, texts), float(threshold), length, **options
    )
    assert collect_sorted_tuples(join.groups()) == [
        (i, len(shingles), component_ids[i], shingle_sets.index(shingles))
        for i, shingles in enumerate(shingle_sets)
    ]
    representative_edges = [
        pair
        for pair in edges
        if all(shingle_sets.index(shingle_sets[doc_id]) == doc_id for doc_id in pair)
    ]
    assert collect_sorted_tuples(join.links()) == [
        (*pair, float(similarity[pair])) for pair in representative_edges
    ]


@pytest.mark.parametrize("threshold", ["1/3", "4/5", "1"])
@pytest.mark.parametrize("class_limits", [(), (0,), (3, 6), (0, 0)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold, class_limits):
    rng = random.Random(11)
    scheme = PrefixScheme(Fraction(threshold), class_limits)
    num_checked = 0
    for _ in range(400):
        pool = sorted(
            (rng.randint(2, 9), rng.getrandbits(63), rng.choice([1, 1, 1, 2, 5]))
            for _ in range(150)
        )
        pool = [token for token in pool if rng.random() < rng.choice([0.03, 0.9])]
        drop_rate = rng.choice([0, 0.1, 0.4])
        pool = pool[rng.randrange(len(pool)) :]
        left, right = (
            [token for token in pool if rng.random() >= drop_rate] for _ in range(2)
        )
        overlap = sum(weight for _, _, weight in set(left) & set(right))
        sizes = [
            sum(weight for _, _, weight in tokens) + rng.choice([0, 0, 3])
            for tokens in (left, right)
        ]
        if overlap and overlap >= scheme.threshold * (sum(sizes) - overlap):
            left_sigs, right_sigs = scheme.signatures(
                sizes[0], *np.array(left).T
            ), scheme.signatures(sizes[1], *np.array(right).T)
            assert any(
                left_sigs[sig] >= sizes[1] and right_sigs[sig] >= sizes[0]
                for sig in left_sigs.keys() & right_sigs.keys()
            )
            num_checked += 1
    assert num_checked > 40


def test_single_frequent_token_does_not_produce_shared_signature():
    def get_signatures(class_limits, tokens):
        scheme = PrefixScheme(Fraction(4, 5), class_limits)
        return scheme.signatures(
            len(tokens),
            np.full(len(tokens), 100),
            np.array(tokens),
            np.ones(len(tokens), int),
        )

    left = [0, *range(1, 4000)]
    right = [0, *range(5001, 9000)]
    assert get_signatures((100,), left).keys() & get_signatures((100,), right).keys()
    assert not get_signatures((99,), left).keys() & get_signatures((99,), right).keys()
    assert len(get_signatures((9, 99), left)) < 2 * len(left)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparisons = Counter()
    original_pairs = jaccard_join._pairs

    def pairs_spy(*args):
        comparisons["pairs"] += original_pairs(*args).count()
        return original_pairs(*args)

    monkeypatch.setattr(jaccard_join, "_pairs", pairs_spy)
    rng = random.Random(12)
    base_text = generate_text(1, 200)
    groups_df = JaccardJoin(
        make_documents_from_texts(
            spark, [apply_random_edits(base_text, 1, rng) for _ in range(1500)]
        )
    ).groups()
    assert (
        collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [(0, 1500)]
        and comparisons["pairs"] < 20 * 1500
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 200_000)
    letters = "a b c d e f g h i"
    rows = [
        (None, letters),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "É b"),
        (5, "é b"),
        (-6, "é  B"),
        (-6, "é  B"),
        (7, letters),
        (8, letters[:-2]),
        (9, letters[:-4]),
        (2**62, long_text),
        (11, f"{long_text} the end"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    join = JaccardJoin(docs_df)

    assert collect_sorted_tuples(
        join.groups().filter("n_shingles < 9"), "doc_id", "n_shingles", "component_id"
    ) == [
        (-6, 1, -6),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, -6),
        (7, 5, 7),
        (8, 4, 7),
        (9, 3, 9),
    ]
    deduped_df = join.first_of_each_group()
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted_tuples(deduped_df, "doc_id")] == [
        -6,
        1,
        2,
        3,
        4,
        7,
        9,
        11,
    ]
    assert JaccardJoin(docs_df.limit(0)).groups().isEmpty()


def test_connected_components_of_graph_too_large_for_one_task(spark):
    rng = random.Random(13)
    chain = rng.sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2500, leaf) for leaf in range(2000, 2400)),
        (3001, 3000),
    ]
    components_df = connected_components(
        table(spark, "node long, neighbour long", [*edges, (9, 9)]), task_links=40
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
