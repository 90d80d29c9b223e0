"""Annotation terms and default thresholds used by the variant filters."""

from __future__ import annotations

from dataclasses import dataclass

# Variant types. Mobile-element deletions count as structural, except in the per-group filters.
SMALL_TYPES = ("SNV", "INDEL")
REARRANGEMENT_TYPES = ("DEL", "DUP", "INS", "INV")
STRUCTURAL_TYPES = ("DEL", "DUP", "INS", "INV", "DEL:MEI")
SPANNING_TYPES = ("DEL", "DUP", "INV", "DEL:MEI")

# Consequences in a distal regulatory element.
REGULATORY_CONSEQUENCES = (
    "enhancer_variant",
    "silencer_variant",
    "insulator_variant",
    "bivalent_variant",
)

# Consequences that are likely to cause loss of function.
SEVERE_CONSEQUENCES = (
    "frameshift_variant",
    "splice_acceptor_variant",
    "splice_donor_variant",
    "stop_gained",
    "start_lost",
    "stop_lost",
)

# Consequences that don't directly alter the protein, so any predicted damage comes from splicing.
SPLICE_COMPATIBLE = (
    "splice_acceptor_variant",
    "splice_donor_variant",
    "splice_region_variant",
    "5_prime_UTR_variant",
    "promoter_variant",
    "intron_variant",
    "synonymous_variant",
    "non_coding_transcript_exon_variant",
)

# Consequences evaluated by splice score in the per-group filters.
NEAR_SPLICE = ("synonymous_variant", "intron_variant", "splice_region_variant")

# Coding consequences that can pair with a splice variant and a structural variant, respectively.
CODING_PAIRED_WITH_SPLICE = (
    "stop_gained",
    "frameshift_variant",
    "exonic_sv",
    "missense_variant",
    "start_lost",
    "stop_lost",
)
CODING_PAIRED_WITH_STRUCTURAL = (
    "stop_gained",
    "frameshift_variant",
    "missense_variant",
    "start_lost",
    "stop_lost",
    "splice_acceptor_variant",
    "splice_donor_variant",
)
PROTEIN_ALTERING = (*CODING_PAIRED_WITH_STRUCTURAL, "exonic_sv")

# Genes in which de novo variants are known to cause developmental disorders.
DEVELOPMENTAL_GENES = tuple("""
    AP2S1 ARF1 ARHGAP35 ATP6V0A1 DDX23 DSP FBXW7 GIGYF1 GNB2 H3F3A HNRNPD KCNK3 MFN2 MIB1
    MMGT1 MSL2 PRKAR1B PRPF8 PSMC5 RAB14 SATB1 SPEN SRRM2 TCF7L2 TFE3 U2AF2 UPF1 ZFHX4
    """.split())

# Sex and mitochondrial chromosomes, which are not diploid in every individual.
NON_AUTOSOMES = ("chrX", "chrY", "chrM")


@dataclass(frozen=True)
class Limits:
    """Variant filter thresholds. Frequencies are exclusive upper bounds; all others are inclusive."""

    population_frequency: float = 0.01
    cohort_frequency: float = 0.05
    min_splice_score: float = 0.6
    max_cohort_carriers: int = 5
    min_family_size: int = 3
    min_group_remm: float = 0.8
    min_group_linsight: float = 0.5
    min_group_splice_score: float = 0.5
    min_group_cadd: float = 20.0


DEFAULT_THRESHOLDS = Limits()
