"""DuckDB reference queries for the expected output of the report jobs."""

from __future__ import annotations

from kinsift.functions.vocabulary import DEVELOPMENTAL_GENES
from kinsift.plans.common_sql import (
    BEST_SPLICE_SCORE,
    DE_NOVO,
    DOMINANT,
    PRESUMED_DE_NOVO,
    PROTEIN_ALTERING,
    RARE,
    RECESSIVE,
    REGULATORY,
    SEVERE,
    STRUCTURAL,
)

SPLICE = f"{BEST_SPLICE_SCORE} >= 0.6 AND NOT {REGULATORY}"
EXONIC_SV = f"{STRUCTURAL} AND consequence = 'exonic_sv'"
REGULATORY_SV = f"{STRUCTURAL} AND {REGULATORY}"

# A high splice score combined with a consequence that does not directly alter the protein sequence.
_SPLICE_MEMBER = f"""{BEST_SPLICE_SCORE} >= 0.6 AND consequence IN (
    'splice_acceptor_variant', 'splice_donor_variant', 'splice_region_variant',
    '5_prime_UTR_variant', 'promoter_variant', 'intron_variant', 'synonymous_variant',
    'non_coding_transcript_exon_variant')"""
_SPLICE_PARTNER = f"{PROTEIN_ALTERING} AND NOT starts_with(consequence, 'splice_')"
_SV_PARTNER = f"{PROTEIN_ALTERING} AND consequence != 'exonic_sv'"

_SITE_COLUMNS = "chr, start_pos, ref_allele, alt_allele"
_SPAN_COLUMNS = "chr, start_pos, end_pos, ref_allele, alt_allele"
_FREQUENCY_COLUMNS = "max_pop_af, cohort_af, cohort_het, cohort_hom"
_SCORE_COLUMNS = (
    "spliceai_snp_spliceai_max, spliceai_indel_spliceai_max, cadd_phredscore"
)
_SMALL_VARIANT_COLUMNS = (
    f"{_SITE_COLUMNS}, consequence, aa_change, {_FREQUENCY_COLUMNS}, {_SCORE_COLUMNS}"
)
_SV_COLUMNS = f"{_SPAN_COLUMNS}, consequence, {_FREQUENCY_COLUMNS}"


def _record_report_sql(columns: str, *conditions: str) -> str:
    return f"""
    SELECT DISTINCT pid, gene, gado_perc, {columns}, tot_aff, n_all
    FROM vars JOIN families USING (pid) JOIN genes_hpo USING (pid, gene)
    WHERE {" AND ".join((RARE, *conditions))}"""


def _pairs(hit_condition: str, partner_condition: str) -> str:
    return f"""
    WITH member AS (
        SELECT var_dbid AS id, ({hit_condition}) IS TRUE AS hit, ({partner_condition}) IS TRUE AS coding
        FROM vars WHERE {RARE}
    )
    SELECT comphet.*, a.coding OR b.coding AS with_coding, a.hit AND b.hit AS both_hits
    FROM comphet JOIN member a ON a.id = v1 JOIN member b ON b.id = v2
    WHERE num_aff = tot_aff AND (a.hit OR b.hit)"""


def _member_report_sql(
    pairs_sql: str, flag_column: str, columns: str, with_family: bool = True
) -> str:
    return f"""
    SELECT pid, gene, gado_perc, var_dbid, {_SPAN_COLUMNS}, consequence, aa_change, {columns},
        num_aff, tot_aff {", n_all" * with_family}
    FROM (SELECT DISTINCT *, unnest([v1, v2]) AS id FROM ({pairs_sql}) WHERE {flag_column})
    JOIN (SELECT var_dbid AS id, * EXCLUDE (var_dbid, pid, gene, tot_aff) FROM vars) USING (id)
    JOIN genes_hpo USING (pid, gene) {"JOIN families USING (pid)" * with_family}"""


def _screen_candidates_sql(locus_columns: str, **reports: str) -> str:
    return " UNION ".join(
        f"SELECT '{label}' AS report, pid, gene, gado_perc, {locus_columns}, consequence FROM ({report})"
        for label, report in reports.items()
    )


RARE_RECORDS = f"SELECT * FROM vars WHERE {RARE}"

RARE_PAIRS = f"""
SELECT comphet.* FROM comphet
JOIN ({RARE_RECORDS}) a ON a.var_dbid = v1 JOIN ({RARE_RECORDS}) b ON b.var_dbid = v2"""

PANEL_DE_NOVO_RECORDS = _record_report_sql(
    f"{_SMALL_VARIANT_COLUMNS}, remm_score, sup_dnm, het_aff",
    f"gene IN {DEVELOPMENTAL_GENES}",
    PRESUMED_DE_NOVO,
)

DOMINANT_RECORDS = _record_report_sql(
    f"{_SITE_COLUMNS}, var_type, consequence, aa_change, {_FREQUENCY_COLUMNS}, {_SCORE_COLUMNS},"
    " remm_score, linsight, hom_aff",
    "gene = 'VHL' AND regexp_matches(pid, '[Vv][Hh][Ll]')",
    DOMINANT,
    f"""list_bool_or([
        {REGULATORY} AND remm_score >= 0.8,
        linsight >= 0.5,
        {STRUCTURAL} AND var_type != 'DEL:MEI',
        consequence IN ('synonymous_variant', 'intron_variant', 'splice_region_variant')
            AND spliceai_snp_spliceai_max >= 0.5,
        spliceai_indel_spliceai_max >= 0.5,
        consequence = 'missense_variant' AND cadd_phredscore >= 20,
        {SEVERE}
    ])""",
)

_SPLICE_PAIRS = _pairs(_SPLICE_MEMBER, _SPLICE_PARTNER)
SPLICE_RECESSIVE = _record_report_sql(
    f"{_SMALL_VARIANT_COLUMNS}, hom_aff, het_aff, het_unaff", SPLICE, RECESSIVE
)
SPLICE_DE_NOVO = _record_report_sql(
    f"{_SMALL_VARIANT_COLUMNS}, sup_dnm, het_aff, het_unaff", SPLICE, DE_NOVO
)
SPLICE_PAIRS = f"SELECT * EXCLUDE both_hits FROM ({_SPLICE_PAIRS})"
DOUBLE_SPLICE_PAIRS = (
    f"SELECT * EXCLUDE (with_coding, both_hits) FROM ({_SPLICE_PAIRS}) WHERE both_hits"
)
SPLICE_CODING_MEMBERS = _member_report_sql(
    _SPLICE_PAIRS, "with_coding", f"{_SCORE_COLUMNS}, {_FREQUENCY_COLUMNS}"
)
SPLICE_CANDIDATES = _screen_candidates_sql(
    _SITE_COLUMNS,
    recessive=SPLICE_RECESSIVE,
    dnm=SPLICE_DE_NOVO,
    comphet=SPLICE_CODING_MEMBERS,
)

_SV_RECESSIVE_COLUMNS = f"{_SV_COLUMNS}, hom_aff, het_aff, het_unaff"
_SV_DE_NOVO_COLUMNS = f"{_SV_COLUMNS}, sup_dnm, het_aff, het_unaff"
_SV_MEMBER_COLUMNS = f"cadd_phredscore, {_FREQUENCY_COLUMNS}"

EXONIC_SV_RECESSIVE = _record_report_sql(_SV_RECESSIVE_COLUMNS, EXONIC_SV, RECESSIVE)
EXONIC_SV_DE_NOVO = _record_report_sql(_SV_DE_NOVO_COLUMNS, EXONIC_SV, PRESUMED_DE_NOVO)
EXONIC_SV_PAIRS = _pairs(EXONIC_SV, _SV_PARTNER)
EXONIC_SV_CODING_MEMBERS = _member_report_sql(
    EXONIC_SV_PAIRS, "with_coding", _SV_MEMBER_COLUMNS
)
DOUBLE_EXONIC_SV_MEMBERS = _member_report_sql(
    EXONIC_SV_PAIRS, "both_hits", _FREQUENCY_COLUMNS, with_family=False
)
EXONIC_SV_CANDIDATES = _screen_candidates_sql(
    _SPAN_COLUMNS,
    recessive=EXONIC_SV_RECESSIVE,
    dnm=EXONIC_SV_DE_NOVO,
    comphet=EXONIC_SV_CODING_MEMBERS,
    both_comphet=DOUBLE_EXONIC_SV_MEMBERS,
)

_REGULATORY_SV_PAIRS = _pairs(REGULATORY_SV, _SV_PARTNER)
REGULATORY_SV_RECESSIVE = _record_report_sql(
    _SV_RECESSIVE_COLUMNS, REGULATORY_SV, RECESSIVE
)
REGULATORY_SV_DE_NOVO = _record_report_sql(_SV_DE_NOVO_COLUMNS, REGULATORY_SV, DE_NOVO)
REGULATORY_SV_PAIRS = f"SELECT * EXCLUDE both_hits FROM ({_REGULATORY_SV_PAIRS})"
REGULATORY_SV_CODING_MEMBERS = _member_report_sql(
    _REGULATORY_SV_PAIRS, "with_coding", _SV_MEMBER_COLUMNS
)
REGULATORY_SV_CANDIDATES = _screen_candidates_sql(
    _SPAN_COLUMNS,
    recessive=REGULATORY_SV_RECESSIVE,
    dnm=REGULATORY_SV_DE_NOVO,
    comphet=REGULATORY_SV_CODING_MEMBERS,
)

PAIRS_BY_SCREEN = f"""
SELECT 'splice' AS screen, * FROM ({_SPLICE_PAIRS})
UNION ALL SELECT 'exonic_sv', * FROM ({EXONIC_SV_PAIRS})
UNION ALL SELECT 'regulatory_sv', * FROM ({_REGULATORY_SV_PAIRS})"""

_REPORTS_BY_NAME = {
    "splice_recessive_report": SPLICE_RECESSIVE,
    "splice_denovo_report": SPLICE_DE_NOVO,
    "exonic_sv_recessive_report": EXONIC_SV_RECESSIVE,
    "exonic_sv_denovo_report": EXONIC_SV_DE_NOVO,
    "regulatory_sv_recessive_report": REGULATORY_SV_RECESSIVE,
    "regulatory_sv_denovo_report": REGULATORY_SV_DE_NOVO,
    "splice_coding_pair_report": SPLICE_CODING_MEMBERS,
    "exonic_sv_coding_pair_report": EXONIC_SV_CODING_MEMBERS,
    "regulatory_sv_coding_pair_report": REGULATORY_SV_CODING_MEMBERS,
    "double_exonic_sv_pair_report": DOUBLE_EXONIC_SV_MEMBERS,
    "denovo_panel_report": PANEL_DE_NOVO_RECORDS,
}
VARIANTS_BY_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, pid, gene, gado_perc, {_SITE_COLUMNS}, consequence FROM ({report})"
    for name, report in _REPORTS_BY_NAME.items()
)

DAMAGING_PAIR_MEMBERS = f"""
WITH classed AS (
    SELECT *, CASE WHEN {_SPLICE_MEMBER} THEN 'splice' WHEN {EXONIC_SV} THEN 'exonic_sv'
        WHEN {REGULATORY_SV} THEN 'regulatory_sv' WHEN {_SV_PARTNER} THEN 'coding' END AS class
    FROM vars WHERE {RARE}
)
SELECT p.var_dbid AS pair_id, own AS member_id, p.pid, p.gene, gado_perc, m.class AS member_class,
    partner.class AS partner_class, m.var_uniqueid, m.var_type, m.consequence, m.aa_change,
    m.cadd_phredscore, m.max_pop_af, m.cohort_af, p.tot_aff, n_all
FROM (SELECT *, v1 AS own, v2 AS other FROM comphet UNION SELECT *, v2, v1 FROM comphet) p
JOIN families USING (pid) JOIN genes_hpo USING (pid, gene)
JOIN classed m ON m.var_dbid = own JOIN classed partner ON partner.var_dbid = other
WHERE num_aff = p.tot_aff AND m.class IS NOT NULL AND partner.class IS NOT NULL"""

X_LINKED_RECESSIVE = f"""
SELECT var_dbid, son.sample_id, v.pid, son.mother_id, gene, gado_perc, v.var_uniqueid, var_type,
    consequence, aa_change, max_pop_af, cohort_af, cadd_phredscore, his.gt, his.gq,
    hers.gq AS mother_gq
FROM vars v JOIN genes_hpo USING (pid, gene)
JOIN samples son ON son.pid = v.pid AND son.sex = 1 AND son.affected = 2 AND son.mother_id != '0'
JOIN samples mum ON mum.pid = v.pid AND mum.sample_id = son.mother_id AND mum.affected = 1
JOIN genos his ON (his.pid, his.var_uniqueid, his.sampleid) = (v.pid, v.var_uniqueid, son.sample_id)
JOIN genos hers
    ON (hers.pid, hers.var_uniqueid, hers.sampleid) = (v.pid, v.var_uniqueid, mum.sample_id)
WHERE chr = 'chrX' AND {RARE} AND hom_unaff = 0
    AND his.gt IN (1, 2) AND hers.gt = 1 AND his.gq >= 20 AND hers.gq >= 20"""

_REPORTS_BY_FILE = {
    "dnm_DDD_genes": PANEL_DE_NOVO_RECORDS,
    "splice_recessive_vars": SPLICE_RECESSIVE,
    "splice_dnm_vars": SPLICE_DE_NOVO,
    "splice_comphet_vars": SPLICE_CODING_MEMBERS,
    "exonicSV_recessive_vars": EXONIC_SV_RECESSIVE,
    "exonicSV_dnm_vars": EXONIC_SV_DE_NOVO,
    "exonicSV_comphet_vars": EXONIC_SV_CODING_MEMBERS,
    "exonicSV_both_comphet_vars": DOUBLE_EXONIC_SV_MEMBERS,
    "regSV_recessive_vars": REGULATORY_SV_RECESSIVE,
    "regSV_dnm_vars": REGULATORY_SV_DE_NOVO,
    "regSV_comphet_vars": REGULATORY_SV_CODING_MEMBERS,
}
_ALL_REPORTS = " UNION ALL BY NAME ".join(
    f"SELECT '{name}.tsv' AS export_name, * FROM ({sql})"
    for name, sql in _REPORTS_BY_FILE.items()
)

EXPORTED_ROWS = f"""
SELECT export_name,
    row_number() OVER (
        PARTITION BY export_name
        ORDER BY pid, gado_perc DESC NULLS LAST, var_dbid,
            gene, chr, start_pos NULLS FIRST, ref_allele, alt_allele, consequence
    ) AS row_no,
    pid, gado_perc, var_dbid AS pair_id, gene, chr, start_pos, ref_allele, alt_allele, consequence
FROM ({_ALL_REPORTS})"""
