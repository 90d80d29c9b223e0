"""Cohort-wide candidate variant jobs: gene rankings, recurrence and summary counts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    explode_outer,
    lit,
    sort_array,
    split,
    trim,
    when,
)

from kinsift.functions import predicates as P
from kinsift.functions import vocabulary as terms
from kinsift.functions.cells import MISSING
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.dedupe import top_n_per_key
from kinsift.operators.intervals import join_points_to_intervals
from kinsift.operators.pairs import filter_pairs_by_members
from kinsift.plans.reports import rare_records
from kinsift.plans.screening import Cohort
from kinsift.sources.store import read_tables

FAMILY_GENE_KEY = ["pid", "gene"]


def panel_screen(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Screen all families against all gene panels, using each panel's expected inheritance model.

    Panels are curated manually, so gene symbols are matched ignoring ASCII case and outer spaces.
    """
    records, panels, gene_scores = read_tables(
        spark, data_dir, "vars", "gene_panels", "genes_hpo"
    )
    symbol = P.ascii_upper(trim("gene")).alias("symbol")
    models = {"dominant": P.is_dominant(), "recessive": P.is_recessive()}
    expected_models = when(col("inheritance").isNull(), lit(list(models))).otherwise(
        array("inheritance")
    )
    panel_genes = panels.select(
        "panel", symbol, explode(expected_models).alias("model")
    ).distinct()
    matches = (
        records.filter(P.is_rare(limits) & (col("tot_aff") >= 1))
        .select("*", symbol, P.explode_passed_filters(models).alias("model"))
        .join(panel_genes, ["symbol", "model"])
    )
    return matches.join(gene_scores, FAMILY_GENE_KEY, "left").select(
        *"panel var_dbid model pid gene var_uniqueid consequence gado_perc".split()
    )


def dominant_screen_strict(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find dominant candidates cohort-wide, applying each score threshold only to its variant group."""
    records, gene_scores = read_tables(spark, data_dir, "vars", "genes_hpo")
    return (
        records.filter(P.is_rare(limits) & P.is_dominant())
        .withColumn("variant_group", P.variant_group(limits))
        .filter("variant_group IS NOT NULL")
        .join(gene_scores, FAMILY_GENE_KEY)
        .select(
            *"var_dbid pid gene var_uniqueid var_type consequence variant_group gado_perc".split()
        )
    )


def family_top_genes(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    n_genes: int = 10,
) -> DataFrame:
    """Return each family's top genes by GADO score with recessive, de novo or compound het evidence."""
    cohort = Cohort.read(spark, data_dir, limits)
    records = cohort.rare_records()
    is_recessive = P.is_recessive()
    is_de_novo = P.is_de_novo(limits)
    alleles = (
        records.filter(is_recessive | is_de_novo)
        .groupBy(*FAMILY_GENE_KEY, "var_uniqueid")
        .agg(F.max(is_recessive).alias("recessive"), F.max(is_de_novo).alias("de_novo"))
    )
    pairs = filter_pairs_by_members(
        cohort.pairs.filter(P.all_affected_carry_pair()), records
    )
    evidence = _union_by_name(
        alleles, pairs.selectExpr(*FAMILY_GENE_KEY, "true AS pair")
    )
    counts = evidence.groupBy(*FAMILY_GENE_KEY).agg(
        count_if("recessive").alias("n_recessive"),
        count_if("de_novo").alias("n_denovo"),
        count_if("pair").alias("n_pairs"),
    )
    genes = (
        counts.join(cohort.gene_scores, FAMILY_GENE_KEY)
        .join(cohort.families, "pid")
        .withColumn(
            "n_denovo", when(P.is_trio_or_larger(limits), col("n_denovo")).otherwise(0)
        )
        .filter("n_recessive + n_denovo + n_pairs > 0")
    )
    rank_order = [desc_nulls_last("gado_perc"), "gene"]
    return top_n_per_key(genes, ["pid"], rank_order, n_genes, "gene_rank").select(
        *"pid gene_rank gene gado_perc n_recessive n_denovo n_pairs".split()
    )


def recurrent_denovo_genes(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_families: int = 2,
) -> DataFrame:
    """Find genes with protein-altering de novo variants in several families."""
    records, families, genes = read_tables(spark, data_dir, "vars", "families", "genes")
    is_candidate = P.is_presumed_de_novo(limits) & P.has_consequence(
        terms.PROTEIN_ALTERING
    )
    return (
        records.filter(P.is_rare(limits) & is_candidate)
        .join(families.filter(P.is_trio_or_larger(limits)), "pid", "left_semi")
        .groupBy("gene")
        .agg(*_family_and_allele_counts())
        .filter(col("n_families") >= min_families)
        .join(genes, "gene", "left")
        .selectExpr(
            *"gene n_families n_alleles pli_gnomad".split(),
            "if(max_transcript_length > 0, 1000 * n_families / max_transcript_length, NULL)"
            " AS families_per_kb",
        )
    )


def filter_funnel(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the records per family that pass each filter, to diagnose empty or oversized reports."""
    records, families, gene_scores = read_tables(
        spark, data_dir, "vars", "families", "genes_hpo"
    )
    is_rare = P.is_rare(limits)
    is_scored = col("is_scored")
    # Each stage has a record-level predicate and a (family, gene)-level predicate.
    stages = {
        "n_records": (lit(True), lit(True)),
        "n_rare": (is_rare, lit(True)),
        "n_scored": (is_rare, is_scored),
        "n_recessive": (is_rare & P.is_recessive(), is_scored),
        "n_denovo": (is_rare & P.is_de_novo(limits), is_scored),
        "n_dominant": (is_rare & P.is_dominant(), is_scored),
    }
    family_counts = (
        records.groupBy(*FAMILY_GENE_KEY)
        .agg(
            *[
                count_if(predicate).alias(name)
                for name, (predicate, _) in stages.items()
            ]
        )
        .join(gene_scores.withColumn("is_scored", lit(True)), FAMILY_GENE_KEY, "left")
        .groupBy("pid")
        .agg(
            *[
                F.sum(when(predicate, col(name))).alias(name)
                for name, (_, predicate) in stages.items()
            ]
        )
    )
    return (
        families.join(family_counts, "pid", "left")
        .withColumn("n_denovo", when(P.is_trio_or_larger(limits), col("n_denovo")))
        .select("pid", *stages)
        .fillna(0)
    )


def inheritance_consequence_totals(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Cross-tabulate rare records by inheritance and consequence; null marks a total.

    Alleles and families are each deduplicated before the cube expands every row fourfold.
    """
    model = (
        when(coalesce("tot_aff", lit(0)) < 1, "unknown")
        .when(P.is_recessive(), "recessive")
        .when(P.is_called_de_novo(), "de_novo")
        .when(P.is_dominant(), "dominant")
        .otherwise("other")
    )
    records = rare_records(spark, data_dir, limits).withColumn("model", model)
    dimensions = ("model", "consequence")

    def build_cube(column: str, alias: str) -> DataFrame:
        value_counts = records.groupBy(*dimensions, column).count()
        return value_counts.cube(*dimensions).agg(
            F.sum("count").alias("n_records"), count_distinct(column).alias(alias)
        )

    cubes = _union_by_name(
        build_cube("var_uniqueid", "n_alleles"), build_cube("pid", "n_families")
    )
    metrics = ("n_records", "n_alleles", "n_families")
    return cubes.groupBy(*dimensions).agg(
        *[F.max(name).alias(name) for name in metrics]
    )


def unsolved_families(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_fit: float = 0.9,
) -> DataFrame:
    """List families not explained by a protein-altering variant in a gene with a high GADO score."""
    cohort = Cohort.read(spark, data_dir, limits)
    strong_candidates = (
        cohort.rare_records()
        .filter(P.has_consequence(terms.PROTEIN_ALTERING))
        .join(
            cohort.gene_scores.filter(col("gado_perc") >= min_fit),
            FAMILY_GENE_KEY,
            "left_semi",
        )
    )
    variant_evidence = strong_candidates.select(
        "pid",
        "var_dbid",
        P.is_recessive().alias("solves"),
        P.is_de_novo(limits).alias("de_novo"),
    )
    shared_pairs = cohort.pairs.filter(P.all_affected_carry_pair()).filter("v1 != v2")
    pair_evidence = filter_pairs_by_members(shared_pairs, strong_candidates).selectExpr(
        "pid", "true AS solves"
    )
    evidence = (
        _union_by_name(variant_evidence, pair_evidence)
        .groupBy("pid")
        .agg(
            count("var_dbid").alias("n_strong"),
            F.max("solves").alias("solves"),
            F.max("de_novo").alias("de_novo"),
        )
    )
    is_solved = col("solves") | (col("de_novo") & P.is_trio_or_larger(limits))
    return (
        cohort.families.filter("n_affected >= 1")
        .join(evidence, "pid", "left")
        .filter(~coalesce(is_solved, lit(False)))
        .selectExpr("pid", "n_all", "n_affected", "coalesce(n_strong, 0) AS n_strong")
    )


def constrained_gene_severe_variants(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_pli: float = 0.9,
) -> DataFrame:
    """Find rare severe variants that segregate dominantly in loss-of-function-intolerant genes."""
    records, genes, gene_scores = read_tables(
        spark, data_dir, "vars", "genes", "genes_hpo"
    )
    gene_constraint = genes.selectExpr(
        "gene", "coalesce(pli_gnomad, pli_exac) AS pli", "rvis"
    )
    variant_cols = (*FAMILY_GENE_KEY, "var_uniqueid", "consequence")
    return (
        records.filter(P.is_rare(limits) & P.has_consequence(terms.SEVERE_CONSEQUENCES))
        .filter(P.is_dominant() & (col("tot_aff") >= 1))
        .select(*variant_cols)
        .distinct()
        .join(gene_constraint.filter(col("pli") >= min_pli), "gene")
        .join(gene_scores, FAMILY_GENE_KEY, "left")
        .select(*variant_cols, "pli", "rvis", "gado_perc", "exomiser_gene_pheno_score")
    )


def regulatory_element_recurrence(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_families: int = 2,
) -> DataFrame:
    """Find regulatory elements with rare damaging variants in several families, and their genes."""
    is_damaging = P.has_regulatory_score(limits) | P.has_type(terms.STRUCTURAL_TYPES)
    damaging_records = rare_records(spark, data_dir, limits).filter(
        (col("reg_id") != "")
        & P.has_consequence(terms.REGULATORY_CONSEQUENCES)
        & is_damaging
    )
    recurrent_elements = (
        damaging_records.groupBy("reg_id")
        .agg(*_family_and_allele_counts())
        .filter(col("n_families") >= min_families)
    )
    sources = array_except(split("db_source", ","), lit([MISSING, ""]))
    element_annotations = (
        damaging_records.withColumn("source", explode_outer(sources))
        .groupBy("reg_id")
        .agg(
            sort_array(collect_set("gene")).alias("target_genes"),
            sort_array(collect_set("source")).alias("sources"),
            F.max("reg_constraint").alias("max_reg_constraint"),
        )
    )
    return recurrent_elements.join(element_annotations, "reg_id")


def deletion_unmasked_variants(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find apparently homozygous small variants within a heterozygous deletion in the same family."""
    records = rare_records(spark, data_dir, limits)
    deletions = records.filter("var_type = 'DEL' AND het_aff >= 1").selectExpr(
        "pid",
        "chr",
        "var_uniqueid AS deletion_id",
        "start_pos AS deletion_start",
        "end_pos AS deletion_end",
    )
    small_variants = records.filter(
        P.has_type(terms.SMALL_TYPES) & (col("hom_aff") >= 1)
    )
    small_variants = small_variants.select("pid", "chr", "var_uniqueid", "start_pos")
    overlaps = join_points_to_intervals(
        small_variants.distinct(),
        deletions.distinct(),
        on=["pid", "chr"],
        position="start_pos",
        start="deletion_start",
        end="deletion_end",
    )
    return overlaps.select(*deletions.columns, "var_uniqueid", "start_pos")


def _family_and_allele_counts() -> list[Column]:
    return [
        count_distinct("pid").alias("n_families"),
        count_distinct("var_uniqueid").alias("n_alleles"),
    ]


def _union_by_name(*tables: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
