"""Predicates on wide-layout records: rarity, variant class and inheritance pattern.

Each returns a Column that is null, and so fails a filter, when a required value is missing.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    lit,
    translate,
    when,
)

from kinsift.functions import vocabulary as terms
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits


def is_rare(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match variants rare in both the population and the source cohort; null frequencies fail."""
    return (col("max_pop_af") < limits.population_frequency) & (
        col("cohort_af") < limits.cohort_frequency
    )


def has_consequence(consequences: Iterable[str]) -> Column:
    return col("consequence").isin(*consequences)


def has_type(var_types: Iterable[str]) -> Column:
    return col("var_type").isin(*var_types)


def has_splice_score(min_score: float) -> Column:
    """Match variants whose SNP or indel SpliceAI score is at least ``min_score``."""
    return (col("spliceai_snp_spliceai_max") >= min_score) | (
        col("spliceai_indel_spliceai_max") >= min_score
    )


def disturbs_splicing(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match variants with a high splice score, excluding those in distal regulatory elements."""
    return has_splice_score(limits.min_splice_score) & ~has_consequence(
        terms.REGULATORY_CONSEQUENCES
    )


def only_disturbs_splicing(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match variants with a high splice score that don't otherwise alter the protein."""
    return has_splice_score(limits.min_splice_score) & has_consequence(
        terms.SPLICE_COMPATIBLE
    )


def is_exonic_sv() -> Column:
    return has_type(terms.STRUCTURAL_TYPES) & (col("consequence") == "exonic_sv")


def is_regulatory_sv() -> Column:
    return has_type(terms.STRUCTURAL_TYPES) & has_consequence(
        terms.REGULATORY_CONSEQUENCES
    )


def is_recessive(n_affected_col: str = "tot_aff") -> Column:
    """Match if all affected members support recessive inheritance and no unaffected is homozygous."""
    return (col("sup_rec") == col(n_affected_col)) & (col("hom_unaff") == 0)


def is_dominant() -> Column:
    """Match variants that are heterozygous in all affected members and in no unaffected member."""
    return expr("het_aff = tot_aff AND het_unaff = 0")


def is_called_de_novo() -> Column:
    """Match variants called de novo in all affected members, with no unaffected heterozygotes."""
    return expr("sup_dnm = tot_aff AND het_unaff = 0")


def is_de_novo(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match de novo calls that are too rare in the source cohort to be calling artefacts."""
    return is_called_de_novo() & (col("cohort_het") <= limits.max_cohort_carriers)


def is_presumed_de_novo(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match variants with no unaffected carriers and few carriers in the source cohort.

    The variant must be called de novo or be heterozygous in the family's only affected member.
    """
    only_affected_carry = expr(
        "het_unaff = 0 AND hom_unaff = 0 AND (sup_dnm = tot_aff OR (het_aff = 1 AND tot_aff = 1))"
    )
    return only_affected_carry & (col("cohort_het") <= limits.max_cohort_carriers)


def is_trio_or_larger(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Match ``families`` rows with enough members to call de novo variants."""
    return col("n_all") >= limits.min_family_size


def all_affected_carry_pair() -> Column:
    return expr("num_aff = tot_aff")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also fold accented and dotless letters."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def in_study(tag: str) -> Column:
    """Match rows whose family id contains the study ``tag``, ignoring ASCII case."""
    return ascii_upper(col("pid")).contains(ascii_upper(lit(tag)))


def has_regulatory_score(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    return (col("remm_score") >= limits.min_group_remm) | (
        col("linsight") >= limits.min_group_linsight
    )


def variant_group(limits: Limits = DEFAULT_THRESHOLDS) -> Column:
    """Return the highest-priority variant group whose criteria the record meets, or null."""
    is_deleterious_missense = (col("consequence") == "missense_variant") & (
        col("cadd_phredscore") >= limits.min_group_cadd
    )
    is_splice = has_consequence(terms.NEAR_SPLICE) & has_splice_score(
        limits.min_group_splice_score
    )
    return (
        when(has_consequence(terms.SEVERE_CONSEQUENCES), "severe")
        .when(has_type(terms.REARRANGEMENT_TYPES), "structural")
        .when(is_deleterious_missense, "missense")
        .when(is_splice, "splice")
        .when(
            has_consequence(terms.REGULATORY_CONSEQUENCES)
            & has_regulatory_score(limits),
            "regulatory",
        )
    )


def passes_group_limits(
    limits: Limits = DEFAULT_THRESHOLDS, strict: bool = False
) -> Column:
    """Match records for which ``variant_group`` returns a group.

    Unless ``strict``, a high LinSight or indel splice score also passes regardless of group.
    """
    in_group = variant_group(limits).isNotNull()
    if strict:
        return in_group
    return (
        in_group
        | (col("linsight") >= limits.min_group_linsight)
        | (col("spliceai_indel_spliceai_max") >= limits.min_group_splice_score)
    )


def explode_passed_filters(filters: Mapping[str, Column]) -> Column:
    """Explode each record into one row per filter it passes, holding that filter's name."""
    names = [when(condition, name) for name, condition in filters.items()]
    return explode(array_compact(array(*names)))
