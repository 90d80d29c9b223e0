"""Test Bloom filters and how much they reduce the shuffle when joining pairs to their members."""

import pytest

from kinsift.inspection import iter_plan_nodes
from kinsift.operators import bloom
from kinsift.operators.bloom import BloomFilter
from kinsift.plans import screening
from kinsift.plans.screening import PRUNE_THRESHOLD_CONF, SPLICE, Cohort
from tests.compare import assert_same_rows


def collect_with_shuffle_count(df):
    table = df.toArrow()
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return table, sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


@pytest.mark.parametrize(
    "max_blocks, most_others", [(bloom.MAX_BLOCKS, 0.02), (20, 0.4)]
)
def test_bloom_filter_matches_keys_in_either_column_with_few_false_positives(
    spark, monkeypatch, max_blocks, most_others
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    bloom_filter = BloomFilter.of(spark.range(2000).selectExpr("'key ' || id"), 2000)
    df = spark.range(40_000).selectExpr(
        "id", "'key ' || id AS a", "'key ' || (id - 3000) AS b"
    )
    matched_ids = {row.id for row in bloom_filter.keep(df, "a", "b").collect()}
    assert matched_ids >= {*range(2000), *range(3000, 5000)}
    assert (
        len(matched_ids) - 4000 < most_others * 36_000
        and bloom_filter.blocks.count() <= max_blocks
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    df = spark.sql("SELECT explode(array('a', NULL)) AS key")
    assert BloomFilter.of(df.filter("false"), 0).keep(df, "key").collect() == []


def test_pruning_preserves_results_and_reduces_shuffle(
    spark, cohort_dir, as_if_large, configure, monkeypatch
):
    def run_flag_pairs(prune_threshold):
        configure(PRUNE_THRESHOLD_CONF, prune_threshold)
        return collect_with_shuffle_count(
            screening.flag_pairs([SPLICE], Cohort.read(spark, cohort_dir))
        )

    (baseline, n_shuffled_baseline), (pruned, n_shuffled_pruned) = run_flag_pairs(
        1 << 40
    ), run_flag_pairs(0)
    assert baseline.num_rows and n_shuffled_pruned < n_shuffled_baseline / 3
    assert_same_rows(pruned, baseline)
    monkeypatch.setattr(bloom, "MAX_KEYS", 1)
    assert_same_rows(run_flag_pairs(0)[0], baseline)
