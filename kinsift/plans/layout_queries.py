"""Queries on the split and normalized layouts, which require joining their tables back together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from kinsift.functions.predicates import is_rare, is_recessive
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.skew import KeyStats, materialize_for_join
from kinsift.plans import layouts
from kinsift.schema import ALLELES, SPLIT_SCORES
from kinsift.sources.delivery import VARIANT_FILE, Delivery


def filter_rare_calls(
    calls: DataFrame, scores: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the split layout's calls for alleles that are rare in any family's score row.

    The score table has duplicate alleles, so it is aggregated to one row per allele before the join.
    """
    rare_condition = is_rare(limits)
    allele_stats = scores.groupBy("var_uniqueid").agg(
        count_if(rare_condition).alias("n_rare_scores"),
        F.max(when(rare_condition, col("cadd_phredscore"))).alias("max_cadd"),
        count("*").alias("n_scores"),
    )
    rare_allele_stats = KeyStats.of(
        allele_stats.filter("n_rare_scores > 0"), "n_scores"
    )
    return rare_allele_stats.attach(
        calls, ["var_uniqueid"], spread_by=["var_dbid"]
    ).select(*calls.columns, "n_rare_scores", "max_cadd")


def recessive_alleles(
    alleles: DataFrame,
    consequences: DataFrame,
    segregation: DataFrame,
    families: DataFrame,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the normalized layout's rare recessive alleles, one row per family and consequence."""
    distinct_consequences = consequences.select(
        "var_dbid", "gene", "consequence"
    ).distinct()
    rare_alleles = alleles.filter(is_rare(limits)).select(
        "var_dbid", "max_pop_af", "cohort_af"
    )
    rare_consequences = materialize_for_join(
        distinct_consequences.join(rare_alleles, "var_dbid")
    )
    return (
        segregation.join(families, "pid")
        .filter(is_recessive("n_affected"))
        .join(rare_consequences, "var_dbid")
        .select(
            *"pid var_dbid gene consequence max_pop_af cohort_af hom_aff n_affected".split()
        )
    )


def split_layout_rare_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a delivery's rare calls using the split layout's score table."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE)
    score_table = SPLIT_SCORES.only(
        "var_uniqueid", "max_pop_af", "cohort_af", "cadd_phredscore"
    )
    return filter_rare_calls(
        layouts.split_calls(delivery), layouts.split_scores(delivery, score_table)
    )


def normalized_layout_recessive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a delivery's rare recessive candidates using the normalized layout."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE)
    return recessive_alleles(
        layouts.alleles(delivery, ALLELES.only("var_dbid", "max_pop_af", "cohort_af")),
        layouts.consequences(delivery),
        layouts.segregation(delivery),
        layouts.families(delivery.manifest),
    )
