"""Predicates on genotype calls, and the codes used in pedigree files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_count, substring, when

from kinsift.functions.vocabulary import NON_AUTOSOMES

MIN_QUALITY = 20

UNKNOWN_PARENT = "0"
UNAFFECTED, AFFECTED = 1, 2
MALE, FEMALE = 1, 2


def has_allele() -> Column:
    """Match calls with one or two copies of the allele, regardless of genotype quality."""
    return col("gt").between(1, 2)


def is_confident_call(min_quality: int = MIN_QUALITY) -> Column:
    """Match calls with zero, one or two copies and a genotype quality of at least ``min_quality``."""
    return col("gt").between(0, 2) & (col("gq") >= min_quality)


def is_carrier(min_quality: int = MIN_QUALITY) -> Column:
    """Match calls with one or two copies and a genotype quality of at least ``min_quality``."""
    return has_allele() & (col("gq") >= min_quality)


def raw_allele_count() -> Column:
    """Return the allele count from ``gt``, falling back to a ``gt_text`` such as 0/1 or 1|1."""
    is_diploid_call = col("gt_text").rlike(r"^[01][/|][01]\z")
    n_alt_alleles = regexp_count("gt_text", lit("1"))
    return when(col("gt").between(0, 2), col("gt")).when(is_diploid_call, n_alt_alleles)


def is_autosomal() -> Column:
    """Match alleles on an autosome, based on the chromosome prefix of the allele id."""
    return ~col("var_uniqueid").rlike(f"^(?:{'|'.join(NON_AUTOSOMES)})_")


def is_transition() -> Column:
    """Match purine-to-purine and pyrimidine-to-pyrimidine substitutions."""
    return _base_change().isin("_A_G", "_G_A", "_C_T", "_T_C")


def is_transversion() -> Column:
    """Match substitutions between a purine and a pyrimidine."""
    return _base_change().isin(
        "_A_C", "_A_T", "_G_C", "_G_T", "_C_A", "_C_G", "_T_A", "_T_G"
    )


def _base_change() -> Column:
    return substring("var_uniqueid", -4, 4)
