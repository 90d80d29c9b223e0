"""DuckDB reference query for the per-family summary of a store after a delivery is merged into it."""

from __future__ import annotations

from kinsift.plans.common_sql import PARSED_DELIVERY_CTE, double, qualify_first_row
from kinsift.plans.loads_sql import FAMILIES


def _merge_cte(table: str, columns: str, source: str, key: str) -> str:
    return f"""all_{table} AS MATERIALIZED (
        SELECT {columns} FROM {table}
        UNION ALL
        SELECT {columns} FROM (FROM {source} {qualify_first_row(key)}) ANTI JOIN {table} USING ({key}))"""


def _family_count_subquery(table: str) -> str:
    return f"(SELECT count(*) FROM {table} AS counted WHERE counted.pid = ids.pid)"


_INCOMING_GENES = f"""(
    SELECT *, {double("cells[8]")} AS pli_exac, {double("cells[9]")} AS pli_gnomad
    FROM gene_lines)"""
_INCOMING_PAIRS = "(SELECT *, pid || '_' || rec_id AS var_dbid FROM pair_lines)"
_TABLES_WITH_IDS = ("vars", "comphet", "genos", "samples", "genes_hpo", "families")

FAMILY_OVERVIEW = f"""{PARSED_DELIVERY_CTE},
{_merge_cte("vars", "pid", "variant_lines", "var_dbid")},
{_merge_cte("comphet", "pid", _INCOMING_PAIRS, "var_dbid")},
{_merge_cte("genos", "pid", "call_offers", "var_uniqueid, sampleid")},
{_merge_cte("samples", "pid", "people_lines", "pid, sample_id")},
{_merge_cte("genes_hpo", "pid, gene", "gene_lines", "pid, gene")},
{_merge_cte("genes", "gene, pli_exac, pli_gnomad", _INCOMING_GENES, "gene")},
all_families AS (FROM families UNION ALL FROM ({FAMILIES}) ANTI JOIN families USING (pid)),
constrained AS (
    FROM all_genes_hpo JOIN all_genes USING (gene) WHERE coalesce(pli_gnomad, pli_exac) >= 0.9),
ids AS ({" UNION ".join(f"SELECT pid FROM all_{table}" for table in _TABLES_WITH_IDS)})
SELECT pid, n_all, n_affected, {_family_count_subquery("all_vars")} AS n_records,
    {_family_count_subquery("all_comphet")} AS n_pairs, {_family_count_subquery("all_genos")} AS n_calls,
    {_family_count_subquery("all_samples")} AS n_samples, {_family_count_subquery("all_genes_hpo")} AS n_genes,
    {_family_count_subquery("constrained")} AS n_constrained
FROM ids LEFT JOIN all_families USING (pid)"""
