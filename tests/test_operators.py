"""Tests comparing the generic operators with plain Python on skewed data with one hot key."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction
from statistics import median, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F

from loamline.operators import graphs, joins, ordered, similarity
from loamline.operators.neighbors import nearest_neighbors
from tests.building import make_df
from tests.checking import assert_same_rows, collect_rows


@pytest.fixture
def dice():
    return random.Random(3)


@pytest.fixture(scope="module")
def spark_in_pieces(spark):
    """Return a session with AQE coalescing disabled so small shuffles keep multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def series(dice):
    sizes = {
        "hot": 900,
        "odd": 301,
        "tied": 200,
        **{f"small {n}": n for n in range(1, 9)},
    }
    return {
        key: [
            float(dice.randrange(3)) if key == "tied" else dice.gauss(0, 9)
            for _ in range(size)
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(params=[100, 1000], ids=["split", "whole"])
def groups(request, spark_in_pieces, series, monkeypatch):
    monkeypatch.setattr(ordered, "ORDINARY_GROUP_SIZE", request.param)
    rows = [
        (key, n, value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    df = make_df(spark_in_pieces, rows, key="string", n="int", value="double")
    groups = ordered.SkewAwareGroups.of(df, ["key"])
    assert (groups.large is None) == (request.param == 1000)
    return groups


def test_medians_are_exact(groups, series):
    result_df = groups.medians("value", high=F.max("value")).rows
    assert_same_rows(
        result_df.select("key", "n_values", "lower_median", "median", "high"),
        [
            (key, len(values), median_low(values), median(values), max(values))
            for key, values in series.items()
        ],
    )


def test_with_median_adds_group_median_to_each_row(groups, series):
    result_df = groups.with_median("middle", F.abs("value")).rows.select(
        "key", "n_values", "middle"
    )
    medians = {key: median(map(abs, values)) for key, values in series.items()}
    assert_same_rows(
        result_df,
        [
            (key, len(values), medians[key])
            for key, values in series.items()
            for _ in values
        ],
    )


def test_with_previous_adds_lagged_value_to_each_row(groups, series):
    result_df = groups.with_previous(["n"], ["value"]).rows.select(
        "key", "n", "previous.value"
    )
    assert_same_rows(
        result_df,
        [
            (key, n, previous_value)
            for key, values in series.items()
            for n, previous_value in enumerate([None, *values[:-1]])
        ],
    )


def test_running_total_spans_buckets_and_handles_null_keys(spark):
    df = make_df(
        spark, itertools.product(["a", None], range(25)), key="string", n="int"
    )
    totals_df = ordered.running_total(
        df, ["key"], "n", F.expr("n div 4"), "total", F.col("n")
    )
    expected = [(key, n, n * (n + 1) // 2) for key in ("a", None) for n in range(25)]
    assert_same_rows(totals_df, expected)


def test_skew_aware_joins_match_standard_joins(spark_at_scale):
    left_rows = [("hot", 1), ("hot", 1), ("lone", 2), (None, 3)]
    left_df = make_df(spark_at_scale, left_rows, k="string", a="int")
    lookup_rows = [*(("hot", n) for n in range(50)), ("unused", 0), (None, 0)]
    lookup_df = make_df(spark_at_scale, lookup_rows, k="string", b="int")
    assert_same_rows(
        joins.left_join(left_df, lookup_df, ["k"]),
        collect_rows(left_df.join(lookup_df, "k", "left")),
    )
    assert_same_rows(
        joins.semi_join(left_df, lookup_df, ["k"]), [("hot", 1), ("hot", 1)]
    )
    assert_same_rows(
        joins.anti_join(left_df, lookup_df, ["k"]), [("lone", 2), (None, 3)]
    )


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    fan_in = [(1000 + n, 5) for n in range(200)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    roots_df = graphs.find_roots(
        make_df(spark, chain + fan_in + cycles, node="int", parent="int")
    )
    assert_same_rows(
        roots_df, [(n, 0, n) for n, _ in chain] + [(n, 0, 6) for n, _ in fan_in]
    )


def test_connected_components_span_paths_of_any_length(spark, dice):
    path = dice.sample(range(150), 150)
    edges = [
        *itertools.pairwise(path),
        *((999, n) for n in range(200, 400)),
        (500, 500),
    ]
    edges += [(dice.randrange(600, 800), dice.randrange(600, 800)) for _ in range(90)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        graphs.connected_components(make_df(spark, edges, one="int", other="int")),
        [
            (node, min(component))
            for node, component in component_by_node.items()
            if node != min(component)
        ],
    )


def test_finds_all_matches_within_edit_distance_one(spark):
    texts = [
        "".join(chars) for n in range(5) for chars in itertools.product("a𝔸_", repeat=n)
    ]

    def generate_edits(text):
        splits = ((text[:i], text[i:]) for i in range(len(text) + 1))
        for (prefix, suffix), char in itertools.product(splits, ["", *"a𝔸_"]):
            yield from (prefix + char + suffix, prefix + char + suffix[1:])

    probes_df = make_df(
        spark, [("k", text) for text in texts[::3]], key="string", probe="string"
    )
    entries = [("k", None), ("other", "a"), *(("k", text) for text in texts * 2)]
    catalog_df = make_df(spark, entries, key="string", entry="string")
    assert_same_rows(
        similarity.match_within_one_edit(
            probes_df, catalog_df, ["key"], "probe", "entry"
        ),
        [
            ("k", probe, entry, int(probe != entry))
            for probe in texts[::3]
            for entry in set(generate_edits(probe)).intersection(texts)
        ],
    )


def test_long_strings_are_compared_without_truncation(spark, dice):
    text = "".join(dice.choices("abc𝔸", k=30_000))
    entries = [("k", text[:-1] + "x"), ("k", text[1:]), ("k", "x" + text[1:-1] + "x")]
    probes_df = make_df(spark, [("k", text)], key="string", probe="string")
    catalog_df = make_df(spark, entries, key="string", entry="string")
    result_df = similarity.match_within_one_edit(
        probes_df, catalog_df, ["key"], "probe", "entry"
    )
    assert_same_rows(result_df, [("k", text, entry, 1) for _, entry in entries[:2]])


def test_finds_all_similar_sets_with_exact_jaccard_similarity(spark, dice, monkeypatch):
    monkeypatch.setattr(similarity, "COPIES_PER_TILE", 7)
    monkeypatch.setattr(similarity, "ELEMENTS_PER_SLICE", 5)
    base_sets = [
        {0, *dice.sample(range(300), dice.choice([0, 3, 4, 9, 40]))} for _ in range(30)
    ]
    sets = [base_sets[0]] * 40
    for base_set in base_sets * 4:
        sets.append(base_set ^ set(dice.sample(range(1, 300), dice.randrange(4))))
    rows = [
        (set_id, element)
        for set_id, members in enumerate(sets)
        for element in [*members, 0]
    ]
    result_df = similarity.find_similar_sets(
        make_df(spark, rows, owner="int", element="int"),
        "owner",
        ["element"],
        Fraction(4, 5),
    )
    assert_same_rows(
        result_df,
        [
            (left_id, right_id, len(left & right) / len(left | right))
            for (left_id, left), (right_id, right) in itertools.combinations(
                enumerate(sets), 2
            )
            if 5 * len(left & right) >= 4 * len(left | right)
        ],
    )


def test_overlapping_sets_with_too_many_unique_elements_are_pruned(spark, monkeypatch):
    original_verify = similarity._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    rows = [
        (set_id, n if n < 17 else set_id * 100 + n)
        for set_id in range(200)
        for n in range(20)
    ]
    df = make_df(spark, rows, owner="int", element="int")
    assert similarity.find_similar_sets(
        df, "owner", ["element"], Fraction(4, 5)
    ).isEmpty()
    assert candidate_counts == [0]


@pytest.mark.parametrize(
    ("n_points", "least_recall"), [(1, 1), (4, 1), (300, 1), (6000, 0.97)]
)
def test_nearest_neighbors_meet_minimum_recall(spark, n_points, least_recall):
    vectors = np.random.default_rng(4).normal(size=(n_points, 7))
    vectors[: n_points // 3] = 0.5
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    points_df = make_df(spark, rows, name="string", vector="array<double>")
    neighbors_by_point = defaultdict(list)
    k = min(5, n_points - 1)
    for name, neighbor, rank, distance in collect_rows(nearest_neighbors(points_df, 5)):
        neighbors_by_point[int(name)].append((rank, distance, neighbor))

    n_true_positives = 0
    for i, vector in enumerate(vectors):
        distances, ranked = np.linalg.norm(vectors - vector, axis=1), sorted(
            neighbors_by_point[i]
        )
        assert [rank for rank, _, _ in ranked] == list(range(1, k + 1))
        assert ranked == sorted(ranked, key=lambda row: row[1:])
        assert len({neighbor for _, _, neighbor in ranked} - {str(i)}) == k
        assert all(
            abs(distance - distances[int(neighbor_id)]) < 1e-9
            for _, distance, neighbor_id in ranked
        )
        max_distance = np.partition(distances, k)[k] + 1e-9
        n_true_positives += sum(distance <= max_distance for _, distance, _ in ranked)
    assert n_true_positives >= least_recall * k * n_points
