"""DuckDB reference SQL for the queries on the split and normalized layouts."""

from __future__ import annotations

from kinsift.plans.common_sql import PARSED_DELIVERY_CTE, RARE, qualify_first_row
from kinsift.plans.loads_sql import FAMILIES
from kinsift.schema import SPLIT_CALLS

RARE_CALLS = f"""{PARSED_DELIVERY_CTE}
SELECT {", ".join(SPLIT_CALLS.columns)}, n_rare_scores, max_cadd
FROM loaded_records JOIN (
    SELECT var_uniqueid, count(*) AS n_rare_scores, max(cadd_phredscore) AS max_cadd
    FROM variant_lines WHERE {RARE} GROUP BY ALL
) USING (var_uniqueid)"""

RECESSIVE_ALLELES = f"""{PARSED_DELIVERY_CTE},
alleles AS (
    SELECT var_uniqueid, max_pop_af, cohort_af FROM variant_lines {qualify_first_row("var_uniqueid")}
),
counts AS (
    SELECT pid, var_uniqueid, sup_rec, hom_aff, hom_unaff
    FROM variant_lines {qualify_first_row("pid, var_uniqueid")}
),
effects AS (SELECT DISTINCT var_uniqueid, gene, consequence FROM variant_lines)
SELECT pid, var_uniqueid AS var_dbid, gene, consequence, max_pop_af, cohort_af, hom_aff, n_affected
FROM counts JOIN alleles USING (var_uniqueid) JOIN effects USING (var_uniqueid)
JOIN ({FAMILIES}) USING (pid)
WHERE {RARE} AND sup_rec = n_affected AND hom_unaff = 0"""
