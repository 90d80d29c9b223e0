"""DuckDB reference query: the reports of the full merged store, filtered to delivered families."""

from __future__ import annotations

from kinsift.plans.loads_sql import FAMILIES, FAMILY_GENE_SCORES, PAIRS, WIDE_RECORDS
from kinsift.plans.reports_sql import VARIANTS_BY_REPORT


def _merged_table_cte(table: str, delivery_query: str, key: str) -> str:
    return f"""merged_{table} AS MATERIALIZED (
        FROM {table} UNION ALL BY NAME FROM ({delivery_query}) ANTI JOIN {table} USING ({key}))"""


DELIVERED_VARIANTS_BY_REPORT = f"""
WITH {_merged_table_cte("vars", WIDE_RECORDS, "var_dbid")},
    {_merged_table_cte("comphet", PAIRS, "var_dbid")},
    {_merged_table_cte("families", FAMILIES, "pid")},
    {_merged_table_cte("genes_hpo", FAMILY_GENE_SCORES, "pid, gene")}
SELECT * FROM (
    WITH vars AS (FROM merged_vars), comphet AS (FROM merged_comphet),
        families AS (FROM merged_families), genes_hpo AS (FROM merged_genes_hpo)
    {VARIANTS_BY_REPORT})
WHERE pid IN (SELECT pedigree FROM manifest)"""
