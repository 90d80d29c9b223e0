"""Approximate jobs that trade a small, bounded error for much less shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    shiftright,
    xxhash64,
)

from kinsift.arguments import ensure_list
from kinsift.functions.genotypes import has_allele
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.similarity import find_similar_sets
from kinsift.plans.reports import rare_records
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store

# Score columns that the screens apply thresholds to.
FILTER_SCORES = (
    "cadd_phredscore",
    "remm_score",
    "linsight",
    "spliceai_snp_spliceai_max",
    "spliceai_indel_spliceai_max",
)

# 2**13 registers give a standard error of about 1.2%, and small sets are counted almost exactly.
_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# With 2**14 hash buckets, a typical bucket holds far less than 0.1% of all records.
_BUCKET_BITS = 14


def approx_distinct_alleles(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate the number of distinct rare alleles and families per gene with HyperLogLog."""

    def estimate_distinct(column: str, alias: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(column), _SKETCH_BITS)
        return hll_sketch_estimate(sketch).alias(alias)

    return (
        rare_records(spark, data_dir, limits)
        .groupBy("gene")
        .agg(
            count("*").alias("n_records"),
            estimate_distinct("var_uniqueid", "approx_alleles"),
            estimate_distinct("pid", "approx_families"),
        )
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, scores: Sequence[str] = FILTER_SCORES
) -> DataFrame:
    """Estimate each score's median and upper quantiles per consequence, for checking thresholds."""
    summary_exprs = [
        f"struct('{name}' AS score_name, count({name}) AS n_values, "
        f"approx_percentile({name}, array(0.5d, 0.9d, 0.99d), {_QUANTILE_ACCURACY}) AS p)"
        for name in ensure_list(scores)
    ]
    return (
        Store(spark, data_dir)
        .table("vars")
        .groupBy("consequence")
        .agg(expr(f"array({', '.join(summary_exprs)})").alias("summaries"))
        .select("consequence", inline("summaries"))
        .filter("n_values > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def approx_frequent_alleles(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_share: float = 0.001,
) -> DataFrame:
    """Find likely artefacts: population-rare alleles with at least ``min_share`` of such records.

    This is a two-pass heavy-hitter search. The first pass counts records per hash bucket. A frequent
    allele can only be in a frequent bucket, and there are at most ``1 / min_share`` of those. The
    second pass counts only their alleles, so the long tail is never shuffled and counts are exact.
    """
    records = Store(spark, data_dir).table("vars")
    alleles = records.filter(col("max_pop_af") < limits.population_frequency).select(
        "var_uniqueid",
        shiftright(xxhash64("var_uniqueid"), 64 - _BUCKET_BITS).alias("bucket"),
    )
    bucket_counts = save(alleles.groupBy("bucket").count(), total=F.sum("count"))
    n_total = bucket_counts.figures["total"] or 0
    is_frequent = f"count >= {min_share} * {n_total}"
    return (
        alleles.join(
            broadcast(bucket_counts.rows.filter(is_frequent)), "bucket", "left_semi"
        )
        .groupBy("var_uniqueid")
        .count()
        .filter(is_frequent)
        .selectExpr("var_uniqueid", "count AS approx_records", f"{n_total}L AS n_total")
    )


def approx_duplicate_samples(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.7, min_alleles: int = 10
) -> DataFrame:
    """Find duplicate samples with different IDs by the Jaccard similarity of their allele sets."""
    carrier_calls = Store(spark, data_dir).table("genos").filter(has_allele())
    set_items = carrier_calls.selectExpr("sampleid AS set_id", "var_uniqueid AS item")
    with leaving_no_scratch() as save_result:
        pairs = save_result(find_similar_sets(set_items, min_jaccard, min_alleles)).rows
    return pairs.withColumnsRenamed({"a": "sample_a", "b": "sample_b"})
