"""Tests that compare approximate queries with exact results."""

import bisect
import itertools
import math
import random

import pyarrow as pa
import pytest

from kinsift.operators import similarity, skew
from kinsift.operators.similarity import (
    find_lsh_pairs,
    find_candidate_pairs,
    signatures,
)
from kinsift.plans import estimates
from kinsift.plans.common_sql import RARE
from tests.compare import sorted_rows, run_sql
from tests.made_up import make_call


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = "SELECT gene, count(*), count(DISTINCT var_uniqueid), count(DISTINCT pid) FROM vars"
    expected = sorted_rows(run_sql(data_dir, f"{exact_sql} WHERE {RARE} GROUP BY gene"))
    actual = sorted_rows(estimates.approx_distinct_alleles(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=1)


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    scores = ", ".join(estimates.FILTER_SCORES)
    unpivot_sql = f"UNPIVOT (SELECT consequence, {scores} FROM vars) ON {scores}"
    grouped = run_sql(
        data_dir,
        f"SELECT consequence, name, list(value) FROM ({unpivot_sql}) GROUP BY ALL",
    )
    values = {
        (consequence, name): sorted(group)
        for consequence, name, group in sorted_rows(grouped)
    }
    actual = sorted_rows(estimates.approx_score_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(group)) for key, group in values.items()
    ]
    for consequence, name, n, *quantiles in actual:
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect.bisect_left(values[consequence, name], quantile) + 1
            max_rank = bisect.bisect_right(values[consequence, name], quantile)
            assert (
                min_rank <= max_rank
                and min_rank - (0.001 * n + 1) <= prob * n <= max_rank + 0.001 * n + 1
            )


def test_finds_all_frequent_alleles_with_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT var_uniqueid, count(*) AS n, (sum(n) OVER ())::BIGINT AS total
        FROM vars WHERE max_pop_af < 0.01 GROUP BY var_uniqueid QUALIFY 1000 * n >= total"""
    expected = sorted_rows(run_sql(data_dir, exact_sql))
    assert (
        expected
        and sorted_rows(estimates.approx_frequent_alleles(spark, data_dir)) == expected
    )


def assert_duplicates_found(spark, data_dir):
    alleles_sql = (
        "SELECT sampleid, list(var_uniqueid) FROM genos WHERE gt IN (1, 2) GROUP BY ALL"
    )
    sample_alleles = sorted_rows(run_sql(data_dir, alleles_sql))
    sets = {
        sample: set(alleles) for sample, alleles in sample_alleles if len(alleles) >= 10
    }
    expected = {
        (a, b, n_shared, jaccard)
        for a, b in itertools.combinations(sorted(sets), 2)
        if (jaccard := (n_shared := len(sets[a] & sets[b])) / len(sets[a] | sets[b]))
        >= 0.7
    }
    actual = sorted_rows(estimates.approx_duplicate_samples(spark, data_dir))
    assert expected and sorted(actual) == sorted(expected)


def test_finds_duplicate_samples_in_typical_cohort(spark, cohort_dir):
    assert_duplicates_found(spark, cohort_dir)


def test_finds_duplicate_samples_at_threshold_and_under_skew(
    spark, tables, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_SIDE", 4)
    rng = random.Random(6)
    sets = {f"copy{n}": range(30) for n in range(25)} | {
        f"small{n}": range(9) for n in range(3)
    }
    sets |= {f"near{n}": rng.sample(range(34), 29) for n in range(25)}
    for n in range(1, 200):
        sets[f"on{n}a"] = range(100 * n, 100 * n + 17)
        sets[f"on{n}b"] = range(100 * n + 3, 100 * n + 20)
        sets[f"below{n}"] = range(100 * n - 4, 100 * n + 14)
    calls = [
        make_call("A", name, f"allele{n}", 1, None)
        for name, alleles in sets.items()
        for n in alleles
    ]
    assert_duplicates_found(
        spark, tables(genos=[*calls, make_call("A", "small0", "absent", 0)])
    )


def test_lsh_applies_only_to_samples_with_mostly_common_alleles(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(skew, "TILE_SIDE", 4)
    rng, hashed_ids = random.Random(2), set()
    mostly_common = {
        f"crowd{n}": [*rng.sample(range(32), 30), 100 + n] for n in range(45)
    }
    mostly_common |= {"part": [*range(14), *range(200, 206)]}
    other_sets = {"near_part": [*range(13), *range(200, 207)]}
    for n in range(1, 30):
        other_sets[f"on{n}a"] = [*range(7), *range(1000 * n, 1000 * n + 10)]
        other_sets[f"on{n}b"] = [*range(7), *range(1000 * n + 3, 1000 * n + 13)]

    def signatures_spy(members, min_jaccard):
        hashed_ids.update(row.set_id for row in members.collect())
        return signatures(members, min_jaccard)

    monkeypatch.setattr(similarity, "signatures", signatures_spy)
    sets = mostly_common | other_sets
    calls = [
        make_call("A", name, f"allele{n}", 1)
        for name, alleles in sets.items()
        for n in alleles
    ]
    assert_duplicates_found(spark, tables(genos=calls))
    assert hashed_ids == set(mostly_common)


def test_candidate_count_scales_linearly_despite_common_alleles(spark):
    """Synthetic samples have a pairwise Jaccard similarity near 1/3; every tenth has a near-duplicate."""
    rng, candidate_counts = random.Random(0), []
    for n_samples in (300, 600):
        common, rare = range(80), range(100, 100 + 10 * n_samples)
        sets = [rng.sample(common, 63) + rng.sample(rare, 37) for _ in range(n_samples)]
        sets += [rng.sample(alleles, 90) for alleles in sets[::10]]
        rows = [
            (n, item, len(alleles))
            for n, alleles in enumerate(sets)
            for item in alleles
        ]
        members_df = spark.createDataFrame(
            pa.table(list(zip(*rows)), ["set_id", "item", "size"])
        )
        candidates = set(sorted_rows(find_candidate_pairs(members_df, 0.7).rows))
        assert candidates >= {(10 * n, n_samples + n) for n in range(n_samples // 10)}
        candidate_counts.append(len(candidates))
    assert candidate_counts[1] <= 2.3 * candidate_counts[0]


def test_lsh_candidate_fraction_is_small_and_decreasing_with_few_rare_alleles(spark):
    """Synthetic samples have 95 of 185 common alleles plus 5 private ones: a Jaccard similarity near 1/3."""
    rng, fractions = random.Random(0), []
    for n_samples in (300, 600, 1200):
        private_alleles = (range(1000 + 5 * n, 1005 + 5 * n) for n in range(n_samples))
        sets = [[*rng.sample(range(185), 95), *rare] for rare in private_alleles]
        pairs_at_threshold = {(n, n_samples + n // 3) for n in range(0, n_samples, 3)}
        sets += [rng.sample(alleles, 70) for alleles in sets[::3]]
        rows = [(n, item) for n, alleles in enumerate(sets) for item in alleles]
        members_df = spark.createDataFrame(
            pa.table(list(zip(*rows)), ["set_id", "item"])
        )
        candidates = set(sorted_rows(find_lsh_pairs(signatures(members_df, 0.7))))
        assert len(candidates & pairs_at_threshold) >= 0.99 * len(pairs_at_threshold)
        fractions.append(len(candidates) / math.comb(len(sets), 2))
    assert fractions[0] < 0.06 and all(
        b < 0.8 * a for a, b in itertools.pairwise(fractions)
    ), fractions
