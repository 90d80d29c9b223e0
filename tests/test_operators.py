"""Test operators against brute-force reference implementations on random data."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.operators.fisher import with_upper_tail_p_value
from kinsift.operators.graph import connected_components, shortest_paths
from kinsift.operators.intervals import (
    cluster_overlapping_intervals,
    join_points_to_intervals,
)
from kinsift.operators.numbering import with_row_number
from kinsift.operators.runs import find_marked_runs
from kinsift.operators.skew import KeyStats
from tests.compare import sorted_rows


@pytest.fixture
def frame(spark):
    return lambda rows, columns: spark.createDataFrame(
        pa.table(list(zip(*rows)), columns.split())
    )


def groups_by_label(labelled_items):
    groups = defaultdict(set)
    for item, label in labelled_items:
        groups[repr(label)].add(item)
    return {frozenset(group) for group in groups.values()}


def brute_force_components(nodes, edges):
    component = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            merged = component[a] | component[b]
            component.update(dict.fromkeys(merged, merged))
    return set(component.values())


def test_deduplicate_keeps_first_row_regardless_of_partitioning(spark):
    df = spark.range(1000).selectExpr(
        "id % 3 AS key", "id AS at", "nullif(id, 1) AS value"
    )
    for n_partitions in (1, 7):
        deduplicated_df = deduplicate_by_key(
            df.repartition(n_partitions), ["key"], ["at"]
        )
        assert sorted_rows(deduplicated_df) == [(0, 0, 0), (1, 1, None), (2, 2, 2)]


def test_skewed_join_spreads_hot_key_across_partitions_without_losing_rows(
    spark, as_if_large
):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, -1, id % 1000) AS key")
    counts_df = df.filter("key != 7").groupBy("key").count()
    joined_df = KeyStats.of(counts_df, "count").attach(df, ["key"], ["id"], "left")
    assert sorted_rows(joined_df) == sorted_rows(df.join(counts_df, "key", "left"))
    partition_sizes = [
        n for _, n in sorted_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 30_000 / 3


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS group", "string(id) AS name"
    )
    numbered = sorted_rows(
        with_row_number(df, "group", ["name"], "n").select("group", "name", "n")
    )
    for _, group_rows in itertools.groupby(sorted(numbered), key=lambda row: row[0]):
        row_numbers = [n for _, _, n in group_rows]
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert len(numbered) == 3000


def test_connected_components_on_chain_star_and_random_graphs(frame):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1001 + n) for n in range(200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2300, 2600)) for _ in range(250)
    ]
    actual = sorted_rows(
        connected_components(frame([*edges, *edges[:5], (9, 9)], "a b")).rows
    )
    assert groups_by_label(actual) == brute_force_components(
        itertools.chain(*edges), edges
    )
    assert len(actual) == len(set(itertools.chain(*edges)))


def test_shortest_paths_on_long_cycle_with_shortcut(frame):
    edges = [(n, (n + 1) % 21) for n in range(21)] + [(3, 12)]
    distance = {edge: 1 for edge in edges}
    for via, a, b in itertools.product(range(21), repeat=3):
        if (a, via) in distance and (via, b) in distance:
            distance[a, b] = min(
                distance.get((a, b), 99), distance[a, via] + distance[via, b]
            )
    rows = [("ring", *edge) for edge in edges] + [("other", 5, 3)]
    actual = set(sorted_rows(shortest_paths(frame(rows, "pid source target"), "pid")))
    assert actual == {("ring", *endpoints, n) for endpoints, n in distance.items()} | {
        ("other", 5, 3, 1)
    }


def test_range_join_handles_varied_interval_lengths(frame):
    rng = random.Random(2)
    end_offsets = (-1, 0, 15, 16, 255, 10**12)
    intervals = {
        (
            rng.choice("ab"),
            start := rng.randint(-300, 300),
            start + rng.choice(end_offsets),
        )
        for _ in range(120)
    }
    points = list(itertools.product("abc", [*range(-310, 600), 10**11]))
    joined_df = join_points_to_intervals(
        frame(points, "k at"), frame(intervals, "k s e"), ["k"], "at", "s", "e"
    )
    expected = [
        (k, pos, s, e)
        for k, pos in points
        for j, s, e in intervals
        if j == k and s <= pos <= e
    ]
    assert sorted(sorted_rows(joined_df.select("k", "at", "s", "e"))) == sorted(
        expected
    )


def test_overlap_clusters_are_exact_for_small_scattered_and_borderline_intervals(frame):
    rng = random.Random(3)
    intervals = {
        (n % 9, s := rng.randint(-20, 20), s + rng.randint(0, 25)) for n in range(500)
    }
    for n in range(400):
        intervals.add(
            (10 + n % 9, s := rng.randint(0, 9000), s + rng.randint(900, 5000))
        )
    for key in range(20, 140):
        # Two groups of intervals whose closest members are near the 80% overlap threshold.
        shift = rng.choice(
            [(0.2, 0.2), (0, 0.25), (-0.25, 0), (0.2, 0.1), (-0.1, 0.15)]
        )
        size, shift_scale = rng.randint(50_000, 200_000), rng.uniform(1.02, 1.09)
        for dx, dy in [(0, 0), shift] * 12:
            bounds = (
                shift_scale * dx + rng.uniform(0, 0.02),
                1 + shift_scale * dy + rng.uniform(0, 0.02),
            )
            intervals.add((key, *(int(size * bound) for bound in bounds)))

    def has_reciprocal_overlap(a, b):
        overlap = min(a[2], b[2]) - max(a[1], b[1]) + 1
        return 5 * overlap >= 4 * (max(a[2] - a[1], b[2] - b[1]) + 1)

    edges = [
        (a, b)
        for a, b in itertools.combinations(intervals, 2)
        if a[0] == b[0] and has_reciprocal_overlap(a, b)
    ]
    actual = sorted_rows(
        cluster_overlapping_intervals(frame(intervals, "k s e"), ["k"], "s", "e")
    )
    assert groups_by_label(
        (row[:3], row[3]) for row in actual
    ) == brute_force_components(intervals, edges)


def test_runs_span_block_boundaries_but_not_gaps_or_unmarked_sites(frame):
    rng = random.Random(4)
    sites = [
        (key, pos, rng.random() < 0.85)
        for key in range(20)
        for pos in sorted(rng.sample(range(-99, 300), 90))
    ]
    runs = []
    adjacent_sites = itertools.pairwise([(None, 0, False), *sites])
    for (prev_key, prev_pos, was_marked), (key, pos, is_marked) in adjacent_sites:
        if is_marked and was_marked and prev_key == key and pos - prev_pos <= 10:
            runs[-1] = (key, runs[-1][1], pos, runs[-1][3] + 1)
        elif is_marked:
            runs.append((key, pos, pos, 1))
    runs_df = find_marked_runs(
        frame(sites, "k at marked"), ["k"], "at", "marked", max_gap=10, min_sites=2
    )
    assert sorted(sorted_rows(runs_df)) == [run for run in runs if run[3] >= 2]


def test_fisher_p_values_match_exact_fractions(frame):
    contingency_tables = [
        (1, 0, 1, 0),
        (0, 2, 0, 9),
        (0, 3, 5, 5),
        (3, 1, 20, 21),
        (40, 2, 700, 1100),
    ]
    contingency_tables += [
        (900, 0, 1000, 9000),
        (950, 1050, 4000, 4500),
        (1, 1999, 4000, 4500),
    ]

    def compute_upper_tail(hits, other_hits, size, other_size):
        draws = hits + other_hits
        counts = range(hits, draws + 1)
        n_combinations = sum(
            math.comb(size, k) * math.comb(other_size, draws - k) for k in counts
        )
        probability = float(
            Fraction(n_combinations, math.comb(size + other_size, draws))
        )
        return probability if probability >= 1e-300 else 0

    actual = sorted_rows(
        with_upper_tail_p_value(
            frame(contingency_tables, "a b m n"), "a", "b", "m", "n"
        )
    )
    assert len(actual) == len(contingency_tables)
    for *table, p_value in actual:
        assert p_value == pytest.approx(compute_upper_tail(*table), rel=1e-9, abs=0)
