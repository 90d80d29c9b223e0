"""DuckDB reference queries for the expected output of the store maintenance jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import (
    DE_NOVO,
    PARSED_DELIVERY_CTE,
    RARE,
    RECESSIVE,
    qualify_first_row,
)
from kinsift.plans.reports_sql import EXONIC_SV, REGULATORY_SV, SPLICE


def _merge_counts_sql(table: str, key: str, source: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS n_before,
        (SELECT count(*) FROM {source}) AS n_offered,
        (SELECT count(*) FROM (SELECT {key} FROM {source} EXCEPT SELECT {key} FROM {table}))
            AS n_added"""


_TABLE_MERGE_COUNTS = " UNION ALL ".join(
    [
        _merge_counts_sql("vars", "var_dbid", "variant_lines"),
        _merge_counts_sql("comphet", "var_dbid", "offered_pairs"),
        _merge_counts_sql("genos", "var_uniqueid, sampleid", "call_offers"),
        _merge_counts_sql("families", "pid", "(SELECT pedigree AS pid FROM manifest)"),
        _merge_counts_sql("samples", "pid, sample_id", "people_lines"),
        _merge_counts_sql("genes_hpo", "pid, gene", "gene_lines"),
        _merge_counts_sql("genes", "gene", "gene_lines"),
    ]
)

MERGE_COUNTS = f"""{PARSED_DELIVERY_CTE},
offered_pairs AS (SELECT pid || '_' || rec_id AS var_dbid FROM pair_lines)
SELECT *, n_before + n_added AS n_after FROM ({_TABLE_MERGE_COUNTS})"""

RECORDS_WITHOUT_BLANKS = """
SELECT var_dbid, pid, aa_change,
    nullif(sup_comphet_mum, '') AS sup_comphet_mum, nullif(sup_comphet_dad, '') AS sup_comphet_dad,
    max_pop_af, closest_gene_dist, cadd_phredscore
FROM vars"""

_LATEST_RECORDS_CTE = f"""{PARSED_DELIVERY_CTE},
delivered AS (
    SELECT * FROM variant_lines
    WHERE entry_no IN (SELECT max(entry_no) FROM variant_lines GROUP BY pid)
    {qualify_first_row("pid, rec_id")}
)"""

RECORD_CHANGES = f"""{_LATEST_RECORDS_CTE},
kept AS (
    SELECT * FROM vars SEMI JOIN delivered USING (pid) {qualify_first_row("pid, rec_id", "var_dbid")}
)
SELECT pid, rec_id,
    CASE WHEN k.var_dbid IS NULL THEN 'inserted' WHEN d.var_dbid IS NULL THEN 'deleted'
        ELSE 'replaced' END AS change_type,
    k.var_uniqueid AS old_var_uniqueid, d.var_uniqueid AS new_var_uniqueid,
    k.max_pop_af AS old_max_pop_af, d.max_pop_af AS new_max_pop_af,
    k.cadd_phredscore AS old_cadd_phredscore, d.cadd_phredscore AS new_cadd_phredscore
FROM kept k FULL JOIN delivered d USING (pid, rec_id)"""

DELIVERED_RECESSIVE_CANDIDATES = f"""{PARSED_DELIVERY_CTE}
SELECT screen, var_dbid, pid, gene, var_uniqueid, var_type, consequence,
    max_pop_af, cohort_af, tot_aff
FROM (
    SELECT *, unnest(['splice', 'exonic_sv', 'regulatory_sv']) AS screen,
        unnest([{SPLICE}, {EXONIC_SV}, {REGULATORY_SV}]) AS passes
    FROM loaded_records SEMI JOIN gene_lines USING (pid, gene)
)
WHERE passes AND {RARE} AND {RECESSIVE}"""

CANDIDATE_CHANGES = f"""{_LATEST_RECORDS_CTE},
tested AS (
    SELECT *, unnest(['recessive', 'denovo']) AS model,
        unnest([{RARE} AND {RECESSIVE}, {RARE} AND {DE_NOVO}]) AS fits
    FROM (
        SELECT *, 'lost' AS side FROM vars
        UNION ALL BY NAME SELECT *, 'gained' AS side FROM delivered
    )
    JOIN families USING (pid) WHERE pid IN (SELECT pid FROM delivered)
)
SELECT pid, gene, var_uniqueid, model, min(side) FILTER (WHERE fits) AS change_type,
    count(DISTINCT side) = 2 AS in_both, min(gado_perc) AS gado_perc
FROM tested LEFT JOIN genes_hpo USING (pid, gene)
GROUP BY ALL HAVING count(DISTINCT side) FILTER (WHERE fits) = 1"""

_IN_STUDY = "regexp_matches(pid, '[Vv][Hh][Ll]')"
_WITHDRAWAL_FILTERS = dict.fromkeys(
    "vars comphet genos families samples genes_hpo".split(), _IN_STUDY
) | {
    "genes": "false",
    "variant_reviews": f"""var_uniqueid IN (
        SELECT var_uniqueid FROM vars WHERE {_IN_STUDY}
        EXCEPT SELECT var_uniqueid FROM vars WHERE NOT {_IN_STUDY})""",
}

WITHDRAWAL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_before,
        count(*) FILTER (WHERE goes) AS n_removed, n_before - n_removed AS n_after
    FROM (SELECT {condition} AS goes FROM {table})"""
    for table, condition in _WITHDRAWAL_FILTERS.items()
)
