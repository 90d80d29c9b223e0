"""DuckDB queries for the expected output of each streaming job once all input is processed."""

from __future__ import annotations

from kinsift.plans.common_sql import (
    LISTED_FILES_CTE,
    PARSED_DELIVERY_CTE,
    PRESUMED_DE_NOVO,
    RARE,
    SEVERE,
    USABLE_CALL,
    count_where,
)

LOADED_RECORDS = f"""{PARSED_DELIVERY_CTE}
SELECT var_dbid, entry_no, line_no, var_uniqueid, pid, tot_aff, gene, consequence,
    max_pop_af, cohort_af, cadd_phredscore
FROM loaded_records"""

READINESS = f"""{LISTED_FILES_CTE}
SELECT entry_no, pid,
    coalesce(list_sort(list(kind) FILTER (WHERE line_no IS NULL)), []) AS missing_kinds,
    missing_kinds = [] AS is_ready, count(line_no) AS n_lines,
    CASE WHEN is_ready THEN max(written_at) END AS ready_at
FROM listed LEFT JOIN file_lines USING (file_path) GROUP BY entry_no, pid"""

DAILY_VOLUME = f"""{LISTED_FILES_CTE}
SELECT make_timestamp(epoch_us(written_at))::DATE AS written_on, coalesce(kind, 'unlisted') AS kind,
    count(DISTINCT file_path) AS n_files, count(*) AS n_lines,
    sum(strlen(line_text) + 1)::BIGINT AS n_bytes
FROM file_lines LEFT JOIN (SELECT DISTINCT file_path, kind FROM listed) USING (file_path)
GROUP BY ALL"""

DE_NOVO_ALERTS = f"""
SELECT DISTINCT pid, gene, var_uniqueid, gado_perc, n_all
FROM vars JOIN families USING (pid) JOIN genes_hpo USING (pid, gene)
WHERE {RARE} AND {PRESUMED_DE_NOVO} AND {SEVERE} AND gado_perc >= 0.5"""

CARRIER_COUNTS = f"""
SELECT var_uniqueid, count(*) AS n_called, sum(gt)::BIGINT AS allele_count,
    {count_where("gt > 0 AND affected = 2")} AS affected_carriers,
    {count_where("gt > 0 AND affected = 1")} AS unaffected_carriers,
    {count_where("gt > 0")} - affected_carriers - unaffected_carriers AS other_carriers
FROM genos g LEFT JOIN samples s ON s.pid = g.pid AND sample_id = sampleid
WHERE {USABLE_CALL} GROUP BY var_uniqueid"""

RARE_PAIRS = f"""
WITH rare AS (SELECT * FROM vars WHERE {RARE})
SELECT comphet.*, a.consequence AS v1_consequence, b.consequence AS v2_consequence
FROM comphet JOIN rare a ON a.var_dbid = v1 JOIN rare b ON b.var_dbid = v2"""

RARE_RECORDS = f"SELECT *, 0 AS load_no FROM vars WHERE {RARE}"
