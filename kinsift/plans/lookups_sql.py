"""DuckDB reference queries for the expected output of the lookup jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import PARSED_DELIVERY_CTE, qualify_first_row

_RECORD_FILTERS = {
    "gene": "gene = 'VHL'",
    "consequence": "consequence = 'exonic_sv'",
    "frequency": "max_pop_af < 1e-5",
}
_CALL_FILTERS = {
    "genotype": "gt = 2 AND gq >= 20",
    "allele": "var_uniqueid IN (SELECT var_uniqueid FROM records WHERE gene = 'VHL')",
}


def _lookup_union_sql(
    record_filters: dict[str, str], call_filters: dict[str, str]
) -> str:
    record_queries = [
        f"""SELECT '{name}' AS lookup, var_dbid AS item, var_uniqueid, pid, gene, consequence,
            max_pop_af, NULL::BIGINT AS gt, NULL::BIGINT AS gq
        FROM records WHERE {condition}"""
        for name, condition in record_filters.items()
    ]
    call_queries = [
        f"""SELECT '{name}', sampleid, var_uniqueid, pid, NULL, NULL, NULL, gt, gq
        FROM calls WHERE {condition}""" for name, condition in call_filters.items()
    ]
    return " UNION ALL ".join(record_queries + call_queries)


STORED_LOOKUPS = f"""
WITH records AS (FROM vars), calls AS (FROM genos) {_lookup_union_sql(_RECORD_FILTERS, _CALL_FILTERS)}"""

_LAST_FAMILY_FILTER = {
    "family": "pid = (SELECT arg_max(pedigree, entry_no) FROM manifest)"
}
_LAST_SAMPLE_FILTER = {"sample": "sampleid = (SELECT max(sampleid) FROM calls)"}

LOADED_LOOKUPS = f"""{PARSED_DELIVERY_CTE},
records AS MATERIALIZED (FROM loaded_records),
calls AS MATERIALIZED (FROM call_offers {qualify_first_row("var_uniqueid, sampleid")})
{_lookup_union_sql(_RECORD_FILTERS | _LAST_FAMILY_FILTER, _CALL_FILTERS | _LAST_SAMPLE_FILTER)}"""
