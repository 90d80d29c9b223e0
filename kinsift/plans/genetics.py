"""Genotype jobs: allele counts, sample QC, trio analyses and association tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from kinsift.functions import genotypes as G
from kinsift.functions import predicates as P
from kinsift.functions import vocabulary as terms
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.fisher import with_upper_tail_p_value
from kinsift.operators.pairs import SIDES, with_member_attributes
from kinsift.operators.runs import find_marked_runs
from kinsift.operators.skew import KeyStats, materialize_for_join
from kinsift.operators.trios import get_trio_genotypes, find_trios
from kinsift.sources.scratch import save
from kinsift.sources.store import Store, read_tables

FAMILY_ALLELE_KEY = ["pid", "var_uniqueid"]
PERSON_KEY = ["pid", "sampleid"]


def get_affected_status(samples: DataFrame) -> DataFrame:
    """Return each sample's ``affected`` status, keyed for joining to calls."""
    return samples.selectExpr("pid", "sample_id AS sampleid", "affected")


def cohort_allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute allele counts and frequencies, since the upstream ones go stale as the store grows.

    Samples without a call for an allele count as non-carriers.
    """
    calls = Store(spark, data_dir).table("genos")
    is_confident = G.is_confident_call()
    count_conditions = {
        "n_rows": lit(True),
        "n_called": is_confident,
        "n_het": is_confident & (col("gt") == 1),
        "n_hom": is_confident & (col("gt") == 2),
    }
    n_samples = calls.agg(count_distinct("sampleid")).scalar()
    return (
        calls.groupBy(*FAMILY_ALLELE_KEY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .groupBy("var_uniqueid")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            expr("count_if(n_het + n_hom > 0)").alias("n_families"),
        )
        .withColumns({"n_unusable": expr("n_rows - n_called"), "n_samples": n_samples})
        .selectExpr(
            *"var_uniqueid n_called n_het n_hom n_unusable n_families".split(),
            "try_divide(n_het + 2 * n_hom, 2 * (n_samples - n_unusable)) AS allele_frequency",
        )
    )


def segregation_recount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose carrier counts disagree with the stored genotypes and pedigrees."""
    records, calls, samples = read_tables(spark, data_dir, "vars", "genos", "samples")
    count_conditions = {
        "hom_aff": f"gt = 2 AND affected = {G.AFFECTED}",
        "hom_unaff": f"gt = 2 AND affected = {G.UNAFFECTED}",
        "het_aff": f"gt = 1 AND affected = {G.AFFECTED}",
        "het_unaff": f"gt = 1 AND affected = {G.UNAFFECTED}",
    }
    recounts = (
        calls.join(get_affected_status(samples), PERSON_KEY, "left")
        .groupBy(*FAMILY_ALLELE_KEY)
        .agg(
            *[
                expr(f"count_if({condition}) AS new_{name}")
                for name, condition in count_conditions.items()
            ]
        )
    )
    return (
        records.join(materialize_for_join(recounts), FAMILY_ALLELE_KEY)
        .filter(
            " OR ".join(
                f"{name} IS DISTINCT FROM new_{name}" for name in count_conditions
            )
        )
        .select(
            "var_dbid",
            *FAMILY_ALLELE_KEY,
            *count_conditions,
            *[f"new_{name}" for name in count_conditions],
        )
    )


def trio_denovo_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call de novo alleles from trio genotypes. Carriers in other families suggest an artefact."""
    calls, samples = read_tables(spark, data_dir, "genos", "samples")
    sites = get_trio_genotypes(
        calls.filter(G.is_autosomal() & (col("gt") < 2)), find_trios(samples)
    )
    de_novo = save(sites.filter("child = 1 AND father = 0 AND mother = 0")).rows
    carriers = calls.filter(G.is_carrier())
    family_carriers = carriers.join(de_novo, FAMILY_ALLELE_KEY, "left_semi")
    family_counts = family_carriers.groupBy(*FAMILY_ALLELE_KEY).agg(
        count("*").alias("n_in_family")
    )
    cohort_counts = carriers.groupBy("var_uniqueid").agg(
        count("*").alias("n_in_cohort")
    )
    de_novo_counts = cohort_counts.join(
        de_novo.groupBy("var_uniqueid").count(), "var_uniqueid"
    )
    return (
        KeyStats.of(de_novo_counts, "count")
        .attach(
            de_novo.join(family_counts, FAMILY_ALLELE_KEY),
            ["var_uniqueid"],
            ["pid", "sample_id"],
        )
        .selectExpr(
            *"pid sample_id var_uniqueid affected min_gq".split(),
            "n_in_cohort - n_in_family AS n_other_carriers",
        )
    )


def mendel_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trio's Mendelian error rate: how often the child's genotype can't be inherited."""
    calls, samples = read_tables(spark, data_dir, "genos", "samples")
    trios = find_trios(samples)
    min_copies = "int(father = 2) + int(mother = 2)"
    max_copies = "int(father > 0) + int(mother > 0)"
    is_consistent = f"child BETWEEN {min_copies} AND {max_copies}"
    counts = (
        get_trio_genotypes(calls.filter(G.is_autosomal()), trios)
        .groupBy("pid", "sample_id")
        .agg(
            count("*").alias("n_sites"),
            count_if(~expr(is_consistent)).alias("n_errors"),
        )
    )
    return (
        trios.join(counts, ["pid", "sample_id"], "left")
        .withColumn("error_rate", expr("n_errors / n_sites"))
        .fillna(0, ["n_sites", "n_errors"])
        .select(
            *"pid sample_id father_id mother_id n_sites n_errors error_rate".split()
        )
    )


def pair_phase_by_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase each pair per affected child: trans if its members came from different parents."""
    pairs, records, calls, samples = read_tables(
        spark, data_dir, "comphet", "vars", "genos", "samples"
    )
    affected_trios = find_trios(samples).filter(col("affected") == G.AFFECTED)
    origins = (
        get_trio_genotypes(calls, affected_trios)
        .filter("child = 1 AND (father = 0) != (mother = 0)")
        .selectExpr(
            "pid", "sample_id", "var_uniqueid", "if(mother = 0, 'father', 'mother')"
        )
    )
    phased = with_member_attributes(pairs, records, allele=col("var_uniqueid"))
    phased = phased.join(affected_trios.select("pid", "sample_id"), "pid")
    for side in SIDES:
        join_key = ["pid", "sample_id", f"{side}_allele"]
        phased = phased.join(
            origins.toDF(*join_key, f"{side}_origin"), join_key, "left"
        )
    phase_expr = (
        "CASE v1_origin = v2_origin WHEN true THEN 'cis' WHEN false THEN 'trans' END"
    )
    return phased.selectExpr(
        *"var_dbid sample_id pid gene v1_origin v2_origin".split(),
        f"{phase_expr} AS phase",
    ).fillna("unknown", ["v1_origin", "v2_origin", "phase"])


def trio_compound_het_genes(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find the genes in which an affected child inherited a rare allele from each parent.

    ``n_unlisted`` counts the allele combinations missing from the upstream pairs. It is the product
    of the two list sizes minus the listed combinations, which avoids building the cross product.
    """
    tables = read_tables(
        spark, data_dir, "vars", "genos", "samples", "comphet", "genes_hpo"
    )
    records, calls, samples, pairs, gene_scores = tables
    family_gene_key = ["pid", "gene"]
    child_gene_key = ["pid", "sample_id", "gene"]
    parent_by_origin = {"paternal": "father", "maternal": "mother"}
    origin_exprs = [
        f"if({parent} > 0, var_uniqueid, NULL) AS {origin}"
        for origin, parent in parent_by_origin.items()
    ]
    rare_alleles = (
        records.filter(P.is_rare(limits)).select(*FAMILY_ALLELE_KEY, "gene").distinct()
    )
    inherited = save(
        get_trio_genotypes(
            calls, find_trios(samples).filter(col("affected") == G.AFFECTED)
        )
        .filter("child = 1 AND (father > 0) != (mother > 0)")
        .join(rare_alleles, FAMILY_ALLELE_KEY)
        .selectExpr(*child_gene_key, *origin_exprs)
    ).rows
    allele_lists = [
        sort_array(collect_list(origin)).alias(f"{origin}_alleles")
        for origin in parent_by_origin
    ]
    n_combinations = size("paternal_alleles").cast("long") * size("maternal_alleles")
    genes = save(
        inherited.groupBy(*child_gene_key).agg(*allele_lists).filter(n_combinations > 0)
    ).rows

    candidate_pairs = pairs.join(genes, family_gene_key, "left_semi")
    both_orders_expr = (
        "stack(2, v1_allele, v2_allele, v2_allele, v1_allele) AS (paternal, maternal)"
    )
    listed_counts = (
        with_member_attributes(candidate_pairs, records, allele=col("var_uniqueid"))
        .selectExpr(*family_gene_key, both_orders_expr)
        .distinct()
        .join(inherited.drop("maternal"), [*family_gene_key, "paternal"])
        .join(inherited, [*child_gene_key, "maternal"], "left_semi")
        .groupBy(*child_gene_key)
        .count()
    )
    n_unlisted = (n_combinations - coalesce("count", lit(0))).alias("n_unlisted")
    return (
        genes.join(listed_counts, child_gene_key, "left")
        .join(gene_scores, family_gene_key, "left")
        .select(
            *child_gene_key,
            "gado_perc",
            "paternal_alleles",
            "maternal_alleles",
            n_unlisted,
        )
    )


def sample_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sample QC metrics for detecting low-quality or contaminated samples."""
    calls = Store(spark, data_dir).table("genos")
    is_carrier = G.is_carrier()
    metrics = calls.groupBy(*PERSON_KEY).agg(
        count("*").alias("n_calls"),
        (count_if(G.is_confident_call()) / count("*")).alias("call_rate"),
        avg("gq").alias("mean_gq"),
        count_if(is_carrier & (col("gt") == 1)).alias("n_het"),
        count_if(is_carrier & (col("gt") == 2)).alias("n_hom"),
        try_divide(
            count_if(is_carrier & G.is_transition()),
            count_if(is_carrier & G.is_transversion()),
        ).alias("ti_tv"),
    )
    singletons = (
        calls.filter(is_carrier)
        .groupBy("var_uniqueid")
        .agg(
            count("*").alias("n_carriers"),
            *[F.min(name).alias(name) for name in PERSON_KEY],
        )
        .filter("n_carriers = 1")
        .groupBy(*PERSON_KEY)
        .agg(count("*").alias("n_singletons"))
    )
    return (
        metrics.join(singletons, PERSON_KEY, "left")
        .fillna(0, "n_singletons")
        .select(
            *PERSON_KEY,
            *"n_calls call_rate mean_gq n_het n_hom n_singletons ti_tv".split(),
        )
    )


def sample_sex_check(
    spark: SparkSession,
    data_dir: str,
    min_sites: int = 3,
    max_male_het_rate: float = 0.2,
) -> DataFrame:
    """Compare each sample's reported sex with its chrX genotypes to detect sample swaps.

    Males have one X, so their chrX alleles are called as homozygous. ``inferred_sex`` is null for
    samples that carry fewer than ``min_sites`` chrX alleles, and for those that would be inferred
    female from a single heterozygous call, which could be a genotyping error.
    """
    calls, samples = read_tables(spark, data_dir, "genos", "samples")
    chrx_stats = (
        calls.filter(col("var_uniqueid").startswith("chrX_") & G.is_carrier())
        .groupBy("pid", col("sampleid").alias("sample_id"))
        .agg(count("*").alias("n_sites"), expr("avg(int(gt = 1))").alias("het_rate"))
    )
    n_het = F.round(col("het_rate") * col("n_sites"))
    inferred_sex = when(col("het_rate") <= max_male_het_rate, G.MALE).when(
        n_het > 1, G.FEMALE
    )
    return (
        samples.join(chrx_stats, ["pid", "sample_id"], "left")
        .withColumn(
            "inferred_sex",
            when(col("n_sites") >= min_sites, inferred_sex).cast("bigint"),
        )
        .selectExpr(
            *"pid sample_id sex".split(),
            "coalesce(n_sites, 0) AS n_sites",
            "het_rate",
            "inferred_sex",
            f"(sex IN ({G.MALE}, {G.FEMALE}) AND sex != inferred_sex) IS TRUE AS disagrees",
        )
    )


def gene_burden_test(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Test each gene for an excess of rare severe allele carriers in cases versus controls."""
    records, calls, samples = read_tables(spark, data_dir, "vars", "genos", "samples")
    samples = get_affected_status(samples).filter(
        col("affected").isin(G.AFFECTED, G.UNAFFECTED)
    )
    is_case = col("affected") == G.AFFECTED
    genotyped_samples = samples.join(calls.select(*PERSON_KEY).distinct(), PERSON_KEY)
    n_cases, n_controls = genotyped_samples.agg(
        count_if(is_case), count_if(~is_case)
    ).first()

    severe_records = records.filter(
        P.is_rare(limits) & P.has_consequence(terms.SEVERE_CONSEQUENCES)
    )
    carriers = (
        calls.filter(G.is_carrier())
        .join(
            severe_records.select(*FAMILY_ALLELE_KEY, "gene").distinct(),
            FAMILY_ALLELE_KEY,
        )
        .select(*PERSON_KEY, "gene")
        .distinct()
        .join(samples, PERSON_KEY)
    )
    contingency_tables = carriers.groupBy("gene").agg(
        count_if(is_case).alias("case_carriers"),
        count_if(~is_case).alias("control_carriers"),
        lit(n_cases).cast("bigint").alias("n_cases"),
        lit(n_controls).cast("bigint").alias("n_controls"),
    )
    return with_upper_tail_p_value(
        contingency_tables, "case_carriers", "control_carriers", "n_cases", "n_controls"
    )


def transmission_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each allele for over-transmission from heterozygous parents to affected children (TDT)."""
    calls, samples = read_tables(spark, data_dir, "genos", "samples")
    affected_trios = find_trios(samples).filter(col("affected") == G.AFFECTED)
    return (
        get_trio_genotypes(calls.filter(G.is_autosomal()), affected_trios)
        .selectExpr(
            "var_uniqueid",
            "int(father = 1) + int(mother = 1) AS chances",
            "child - int(father = 2) - int(mother = 2) AS taken",
        )
        .filter("chances >= 1 AND taken BETWEEN 0 AND chances")
        .groupBy("var_uniqueid")
        .agg(
            count("*").alias("n_trios"),
            F.sum("taken").alias("transmitted"),
            expr("sum(chances - taken)").alias("untransmitted"),
        )
        .selectExpr(
            "*",
            "pow(transmitted - untransmitted, 2) / (transmitted + untransmitted) AS chi_square",
        )
    )


def homozygosity_runs(
    spark: SparkSession, data_dir: str, max_gap: int = 1_000_000, min_sites: int = 3
) -> DataFrame:
    """Find each sample's runs of homozygosity over small variants, a sign of consanguinity."""
    calls, records = read_tables(spark, data_dir, "genos", "vars")
    autosomal_records = records.filter(
        P.has_type(terms.SMALL_TYPES)
        & ~col("chr").isin(*terms.NON_AUTOSOMES)
        & col("start_pos").isNotNull()
    )
    positions = autosomal_records.select(
        *FAMILY_ALLELE_KEY, "chr", "start_pos"
    ).distinct()
    partition_key = [*PERSON_KEY, "chr"]
    sites = (
        calls.filter(G.is_carrier())
        .join(positions.hint("merge"), FAMILY_ALLELE_KEY)
        .select(*partition_key, "start_pos", (col("gt") == 2).alias("is_homozygous"))
    )
    return find_marked_runs(
        sites, partition_key, "start_pos", "is_homozygous", max_gap, min_sites
    )
