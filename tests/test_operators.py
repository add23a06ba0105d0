"""Test the generic operators against brute-force results. Lowered limits also exercise the large-group code paths."""

import math
import random
import statistics
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.operators.as_of import as_of_join
from airledger.operators.components import connected_components
from airledger.operators.geometric_median import geometric_medians
from airledger.operators.groups import map_whole_groups
from airledger.operators.harmonic import interpolate_from_neighbours
from airledger.operators.numbering import add_row_number
from airledger.operators.order_statistics import (
    find_high_outliers,
    compute_order_statistics,
)
from airledger.operators.proximity import join_within_radius, find_nearest_sites
from airledger.operators.similar_names import normalize_name, find_similar_pairs
from airledger.operators.streaks import add_streak_length
from tests.support.brute_force import edit_distance, great_circle_km, min_total_distance
from tests.support.tables import collect_sorted_tuples


@pytest.fixture
def measured_rows():
    rng = random.Random(1)
    group_sizes = {1: 1, 2: 2, 3: 9, 4: 60, 5: 121}
    return [
        (
            key,
            rng.choice([None, 1.5, rng.random()]),
            None if key == 4 else float(rng.randrange(7)),
        )
        for key, size in group_sizes.items()
        for _ in range(size)
    ]


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    values = random.Random(0).sample(range(-(10**12), 10**12), 500)
    df = spark.createDataFrame(
        [(value % 2, value) for value in values], "parity int, value bigint"
    )

    assert collect_sorted_tuples(
        add_row_number(df, ["value"], "n"), "n", "value"
    ) == list(enumerate(sorted(values), start=1))
    odd_df = add_row_number(df, ["value"], "n", ["parity"]).filter("parity = 1")
    assert collect_sorted_tuples(odd_df, "n", "value") == list(
        enumerate(sorted(value for value in values if value % 2), start=1)
    )


def test_groups_are_not_split_across_arrow_batches(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(900).select(F.sqrt("id").cast("bigint").alias("key"))

    def count_by_key(pdf):
        return pdf.groupby("key", as_index=False).size()

    assert collect_sorted_tuples(
        map_whole_groups(df, ["key"], count_by_key, "key bigint, size bigint")
    ) == [(key, 2 * key + 1) for key in range(30)]


@pytest.mark.parametrize("limit", [1_000, 10])
def test_order_statistics_match_brute_force(
    spark, many_partitions, measured_rows, limit
):
    df = spark.createDataFrame(measured_rows, "key int, a double, b double")
    result_df = compute_order_statistics(
        df, ["key"], ["a", "b"], {"third": "(n + 2) DIV 3", "top": "n"}, limit
    )

    assert collect_sorted_tuples(result_df) == [
        (*group, len(values), values[math.ceil(len(values) / 3) - 1], values[-1])
        for group, values in sorted(_group_sorted_values(measured_rows).items())
    ]


@pytest.mark.parametrize("limit", [1_000, 10])
def test_high_outliers_match_brute_force(spark, measured_rows, limit):
    df = spark.createDataFrame(measured_rows, "key int, a double, b double")
    result_df = find_high_outliers(df, ["key"], ["a", "b"], 0.5, limit)

    expected = []
    for group, values in sorted(_group_sorted_values(measured_rows).items()):
        median = statistics.median(values)
        mad = statistics.median(abs(value - median) for value in values)
        outliers = [value for value in values if mad and (value - median) / mad > 0.5]
        expected += [(*group, value, len(values), median, mad) for value in outliers]
    assert len(expected) > 20
    assert (
        collect_sorted_tuples(
            result_df, "key", "measure", "value", "n", "median", "spread"
        )
        == expected
    )


def test_streaks_continue_across_blocks_and_gaps(spark):
    rng = random.Random(2)
    expected = []
    for job, probability in (("a", 0.5), ("b", 0.9), ("c", 1.0)):
        streak = 0
        for serial in sorted(rng.sample(range(-20, 100), 60)):
            condition_met = rng.random() < probability
            streak = streak + 1 if condition_met else 0
            expected.append((job, serial, condition_met, streak))
    df = spark.createDataFrame(
        [row[:3] for row in expected], "job string, serial bigint, holds boolean"
    )

    assert (
        collect_sorted_tuples(
            add_streak_length(
                df, ["job"], "serial", F.col("holds"), "streak", block_length=4
            )
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event_within_tolerance(spark, forward):
    rng = random.Random(3)
    probes = list(product(range(3), range(-30, 30)))
    events = [
        (rng.randrange(2), rng.randrange(-30, 30, 3), event_id)
        for event_id in range(20)
    ]
    result_df = as_of_join(
        spark.createDataFrame(probes, "key int, time bigint"),
        spark.createDataFrame(events, "key int, time bigint, event int"),
        ["key"],
        "time",
        reach=4,
        forward=forward,
    )

    def find_nearest_event(key, time):
        direction = 1 if forward else -1
        candidates = [
            (direction * (event_time - time), -event_id)
            for event_key, event_time, event_id in events
            if event_key == key
        ]
        within_tolerance = [
            candidate for candidate in candidates if 0 <= candidate[0] <= 4
        ]
        return -min(within_tolerance)[1] if within_tolerance else None

    assert collect_sorted_tuples(result_df) == [
        (key, time, find_nearest_event(key, time)) for key, time in probes
    ]


def test_radius_join_matches_across_poles_and_antimeridian(spark):
    rng = random.Random(4)
    centres = [(0, 0), (89.5, 0), (89.5, 180), (-30, 179.6), (-30, -180.4), (45, 90)]
    places = [
        (lat + rng.uniform(-0.5, 0.5), long + rng.uniform(-0.5, 0.5))
        for lat, long in centres * 20
    ]
    df = spark.createDataFrame(
        [
            (place_id, *place)
            for place_id, place in enumerate(
                [*places, (math.nan, 0.0), (0.0, math.inf)]
            )
        ],
        "place int, lat double, long double",
    )

    assert collect_sorted_tuples(
        join_within_radius(df, df.withColumnRenamed("place", "site"), 50),
        "place",
        "site",
    ) == [
        (left, right)
        for left, right in product(range(len(places)), repeat=2)
        if great_circle_km(places[left], places[right]) <= 50
    ]


def test_finds_nearest_sites_in_dense_and_sparse_areas(spark):
    rng = np.random.default_rng(8)
    sites = [
        *rng.normal([10, 100], 0.01, (2_000, 2)).tolist(),
        *rng.normal([10, 100], 1, (20, 2)).tolist(),
    ]
    places = [
        *rng.normal([10, 100], 0.1, (10, 2)).tolist(),
        *rng.normal([10, 100], 1.5, (30, 2)).tolist(),
    ]
    dfs = [
        spark.createDataFrame(
            [(point_id, *point) for point_id, point in enumerate(points)],
            [id_column, "lat", "long"],
        )
        for id_column, points in (("place", places), ("site", sites))
    ]

    expected = []
    for place, point in enumerate(places):
        nearest = sorted(
            (great_circle_km(point, site_point), site)
            for site, site_point in enumerate(sites)
        )[:3]
        expected += [
            (place, rank, site)
            for rank, (km, site) in enumerate(nearest, start=1)
            if km <= 100
        ]
    assert (
        collect_sorted_tuples(
            find_nearest_sites(*dfs, count=3, radius_km=100),
            "place",
            "nearness",
            "site",
        )
        == expected
    )


def test_connected_components_span_many_tiles(spark):
    nodes = random.Random(5).sample(range(2**53, 2**53 + 1000), 300)
    breaks_by_layer = {0: [], 1: [40, 41, 200]}
    edges = [
        (layer, nodes[index], nodes[index + 1], index / 3 - 50, index - 150.0)
        for layer, index in product(breaks_by_layer, range(len(nodes) - 1))
        if index not in breaks_by_layer[layer]
    ]
    edges_df = spark.createDataFrame(
        edges, "layer bigint, node bigint, neighbour bigint, lat double, long double"
    )

    components = [(0, nodes), (1, nodes[:41]), (1, nodes[42:201]), (1, nodes[201:])]
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        (layer, node, min(component))
        for layer, component in components
        for node in component
    )


def test_connected_components_process_oversized_tile_in_chunks(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    pairs = [
        (node, node + 3 * stride)
        for node in range(300)
        for stride in (1, 2)
        if node + 3 * stride < 300
    ]
    random.Random(9).shuffle(pairs)
    edges = [(0, *pair, 1.0, 1.0) for pair in pairs]
    edges_df = spark.createDataFrame(
        edges, "layer bigint, node bigint, neighbour bigint, lat double, long double"
    )

    assert collect_sorted_tuples(connected_components(edges_df, limit=60)) == [
        (0, node, node % 3) for node in range(300)
    ]


@pytest.mark.parametrize("limit", [1_000, 3])
def test_interpolates_missing_values_between_known_nodes(spark, limit):
    known_values = {0: 10.0, 5: 60.0, 7: 0.0}
    pairs = [(node, node + 1) for node in range(7)] + [(20, 21), (21, 22)]
    edges = [
        (2020, node, neighbour, 3.0 * node, 0.0, known_values.get(neighbour))
        for pair in pairs
        for node, neighbour in (pair, pair[::-1])
        if node not in known_values
    ]
    edges_df = spark.createDataFrame(
        edges,
        "layer int, node long, neighbour long, lat double, long double, known double",
    )

    estimates = dict(
        collect_sorted_tuples(
            interpolate_from_neighbours(edges_df, limit), "node", "estimate"
        )
    )
    assert estimates == pytest.approx({1: 20, 2: 30, 3: 40, 4: 50, 6: 30}, rel=1e-9)


def test_long_chain_converges_across_tiles_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr("airledger.operators.harmonic._MAX_ROUNDS", 6)
    known_values = {0: 0.0, 500: 1000.0}
    edges = [
        (1, n, neighbour, n / 10, 0.0, known_values.get(neighbour))
        for n in range(1, 500)
        for neighbour in (n - 1, n + 1)
    ]
    edges_df = spark.createDataFrame(
        edges,
        "layer int, node long, neighbour long, lat double, long double, known double",
    )

    estimates = dict(
        collect_sorted_tuples(
            interpolate_from_neighbours(edges_df, limit=400, tile_links=400),
            "node",
            "estimate",
        )
    )
    assert estimates == pytest.approx(
        {node: 2.0 * node for node in range(1, 500)}, rel=1e-8
    )


@pytest.mark.parametrize("limit", [10_000, 1])
def test_geometric_medians_minimize_total_distance(spark, limit):
    rng = np.random.default_rng(6)
    groups = {
        "single": np.array([[1.0, 2.0]] * 3),
        "pair": np.array([[0.0, 0.0], [3.0, 4.0]]),
        "line": np.array([[step, 2.0 * step] for step in (0, 1, 2, 7, 50)]),
        "on a point": np.array(
            [[5.0, 5.0]] * 4 + [[6.0, 5.0], [5.0, 9.0], [90.0, 5.0]]
        ),
        "barely off a point": np.array([[0.0, 0.0], [0.5001, 0.866], [0.5001, -0.866]]),
        "strays": np.vstack(
            [
                rng.normal([10, 100], 0.05, (2_000, 2)),
                rng.normal([100, 10], 0.05, (30, 2)),
            ]
        ),
        "two camps": np.vstack(
            [rng.normal([10, 100], 0.05, (50, 2)), rng.normal([100, 10], 0.05, (50, 2))]
        ),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(rows, "name string, lat double, long double")
    medians = geometric_medians(points_df, "name", limit).collect()

    assert {row.name: row.points for row in medians} == {
        name: len(points) for name, points in groups.items()
    }
    for row in medians:
        points = groups[row.name]
        assert row.total_distance == pytest.approx(
            np.hypot(*(points - [row.lat, row.long]).T).sum(), rel=1e-12
        )
        assert row.total_distance <= min_total_distance(points) * (1 + 1e-9), row.name


def test_similar_pairs_match_brute_force_for_any_name_length(spark):
    rng = random.Random(7)
    reference_names = [
        "".join(rng.choices("abç😀", k=length))
        for length in (0, 1, 2, 3, 5, 8, 30, 31, 32, 33, 34, 35, 36, 70)
    ]

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "a", "z"])
                + name[index + rng.randrange(2) :]
            )
        return name

    query_names = (
        {apply_random_edits(name) for name in reference_names * 12}
        | {name[2:] for name in reference_names}
        | {f"zz{name}" for name in reference_names}
    )
    dfs = (
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in (query_names, reference_names)
    )

    distances = [
        (left, right, edit_distance(left, right))
        for left, right in product(query_names, reference_names)
    ]
    assert collect_sorted_tuples(find_similar_pairs(*dfs, max_edits=2)) == sorted(
        pair for pair in distances if pair[2] <= 2
    )


def test_long_common_prefix_does_not_explode_candidate_pairs(spark, monkeypatch):
    rng = random.Random(10)
    reference_names = [
        "Autonomous Highland District of " + "".join(rng.choices("abcdefgh", k=8))
        for _ in range(900)
    ]
    query_names = [f"{name[:-6]}z{name[-4:]}" for name in reference_names[:40]]
    dfs = [
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in (query_names, reference_names)
    ]
    distances = [
        (left, right, edit_distance(left[30:], right[30:]))
        for left, right in product(query_names, reference_names)
    ]
    assert collect_sorted_tuples(find_similar_pairs(*dfs, max_edits=2)) == sorted(
        {pair for pair in distances if pair[2] <= 2}
    )

    monkeypatch.setattr(F, "levenshtein", lambda *_: F.lit(0))
    assert find_similar_pairs(*dfs, max_edits=2).count() < 10 * len(query_names)


def test_normalize_name_ignores_case_and_precomposed_or_combining_accents(spark):
    names_df = spark.createDataFrame(
        [("KÉNO",), ("Ke\N{COMBINING ACUTE ACCENT}no",), (None,)], "name string"
    )
    assert collect_sorted_tuples(names_df.select(normalize_name(F.col("name")))) == [
        (None,),
        ("keno",),
        ("keno",),
    ]


def _group_sorted_values(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        for measure, value in zip("ab", values, strict=True):
            if value is not None:
                groups[key, measure].append(value)
    return {group: sorted(values) for group, values in groups.items()}
