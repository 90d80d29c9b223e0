"""DuckDB reference queries for the audit jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import PARSED_DELIVERY_CTE, count_where, double, integer
from kinsift.schema import VARIANT_FIELDS

LINE_COUNTS = f"""{PARSED_DELIVERY_CTE}
SELECT entry_no, kind, pid, file_path,
    count(line_no) AS n_lines,
    {count_where("starts_with(line_text, '#')")} AS n_comments,
    {count_where("NOT starts_with(line_text, '#') AND is_good IS NULL")} AS n_headers,
    {count_where("is_good")} AS n_good,
    {count_where("NOT is_good")} AS n_bad
FROM listed LEFT JOIN file_lines USING (file_path)
LEFT JOIN (SELECT entry_no, kind, line_no, is_good FROM data_lines) USING (entry_no, kind, line_no)
GROUP BY ALL"""

MANIFEST_FINDINGS = f"""{PARSED_DELIVERY_CTE}
SELECT 'absent_file' AS problem, entry_no, kind AS subject
FROM listed ANTI JOIN file_lines USING (file_path)
UNION ALL
SELECT 'repeated_pedigree', entry_no, pedigree FROM manifest
QUALIFY entry_no > min(entry_no) OVER (PARTITION BY pedigree)
UNION ALL
SELECT 'bad_count', entry_no, 'n_all_samples' FROM manifest
WHERE ({integer("n_all_samples")} >= 0) IS NOT TRUE
UNION ALL
SELECT 'bad_count', entry_no, 'n_affected_samples' FROM manifest
WHERE ({integer("n_affected_samples")} >= 0) IS NOT TRUE
UNION ALL
SELECT 'sample_count_differs', entry_no, pedigree FROM manifest m
WHERE pedigree_file IN (SELECT file_path FROM file_lines) AND {integer("n_all_samples")} >= 0
    AND {integer("n_all_samples")}
        != (SELECT count(DISTINCT sample_id) FROM people_lines p WHERE p.entry_no = m.entry_no)
UNION ALL
SELECT DISTINCT 'unlisted_file', NULL, file_path
FROM file_lines ANTI JOIN listed USING (file_path)"""

HEADER_SAMPLES = f"""{PARSED_DELIVERY_CTE},
titles AS (
    SELECT entry_no, pid, unnest(header) AS title, unnest(range(len(header)))::INT AS place
    FROM listed JOIN headers USING (file_path) WHERE kind = 'variant_file'
),
in_header AS (
    SELECT entry_no, pid, title[4:] AS sample_id,
        min(place) FILTER (WHERE title[:3] = 'GT_') AS gt_column,
        min(place) FILTER (WHERE title[:3] = 'GQ_') AS gq_column
    FROM titles WHERE title[:3] IN ('GT_', 'GQ_') GROUP BY ALL
)
SELECT entry_no, pid, sample_id, gt_column, gq_column, found IS NOT NULL AS in_pedigree
FROM in_header
FULL JOIN (SELECT DISTINCT entry_no, pedigree AS pid, sample_id, 1 AS found FROM people_lines)
    USING (entry_no, pid, sample_id)"""

UNRESOLVED_MEMBERS = f"""{PARSED_DELIVERY_CTE}
SELECT * FROM (
    SELECT entry_no, line_no, unnest(['v1', 'v2']) AS side, pid, rec_id AS pair_rec_id,
        unnest([v1, v2]) AS missing_rec_id
    FROM pair_lines
) m ANTI JOIN variant_lines v ON v.entry_no = m.entry_no AND v.rec_id = missing_rec_id"""

IGNORED_LINES = f"""{PARSED_DELIVERY_CTE}
SELECT v.entry_no, v.line_no, var_dbid, k.entry_no AS kept_entry_no, k.line_no AS kept_line_no,
    len([i FOR i IN range(1, 65) IF v.fixed[i] != k.fixed[i]])::INT AS n_differing,
    list_select(v.fixed, [4, 5, 7, 8]) = list_select(k.fixed, [4, 5, 7, 8]) AS same_allele
FROM variant_lines v JOIN loaded_records k USING (var_dbid)
WHERE (v.entry_no, v.line_no) != (k.entry_no, k.line_no)"""

CELL_PROFILE = f"""{PARSED_DELIVERY_CTE},
each_cell AS (
    SELECT unnest(fixed) AS cell, unnest({list(VARIANT_FIELDS)}) AS column_name,
        unnest({list(VARIANT_FIELDS.values())}) AS data_type
    FROM variant_lines
),
numbers AS (
    SELECT *, CASE data_type WHEN 'bigint' THEN {integer("cell")}
        WHEN 'double' THEN {double("cell")} END AS number
    FROM each_cell
)
SELECT column_name, count(*) AS n_cells,
    {count_where("cell = 'NA'")} AS n_na,
    {count_where("cell = ''")} AS n_empty,
    {count_where("data_type != 'string' AND number IS NULL AND cell NOT IN ('NA', '')")} AS n_junk,
    min(number) AS min_value, max(number) AS max_value
FROM numbers GROUP BY ALL"""

DANGLING_IDS = """
SELECT *, count(*) AS n_rows FROM (
    SELECT 'record_without_gene_score' AS problem, pid, gene AS item
    FROM vars ANTI JOIN genes_hpo USING (pid, gene)
    UNION ALL
    SELECT 'pair_without_gene_score', pid, gene FROM comphet ANTI JOIN genes_hpo USING (pid, gene)
    UNION ALL
    SELECT 'pair_without_member', pid, id
    FROM (SELECT DISTINCT var_dbid, pid, unnest([v1, v2]) AS id FROM comphet)
    WHERE id NOT IN (SELECT var_dbid FROM vars)
    UNION ALL
    SELECT 'call_without_sample', g.pid, sampleid
    FROM genos g ANTI JOIN samples s ON s.pid = g.pid AND sample_id = sampleid
    UNION ALL
    SELECT 'parent_without_sample', c.pid, id
    FROM (SELECT DISTINCT pid, sample_id, unnest([father_id, mother_id]) AS id FROM samples) c
    ANTI JOIN samples s ON s.pid = c.pid AND s.sample_id = id
    WHERE id != '0'
    UNION ALL
    SELECT 'unknown_family', pid, 'vars' FROM vars ANTI JOIN families USING (pid)
    UNION ALL
    SELECT 'unknown_family', pid, 'comphet' FROM comphet ANTI JOIN families USING (pid)
    UNION ALL
    SELECT 'unknown_family', pid, 'samples' FROM samples ANTI JOIN families USING (pid)
) GROUP BY ALL"""

ANNOTATION_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT var_uniqueid, '{column}' AS column_name, count(DISTINCT [{column}]) AS n_values,
        min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,
        count(*) AS n_records, count(DISTINCT pid) AS n_families
    FROM vars GROUP BY var_uniqueid HAVING n_values > 1"""
    for column in ("end_pos", "max_pop_af", "cohort_af", "cadd_phredscore")
)
