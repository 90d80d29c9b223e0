"""DuckDB reference queries for the lookup and per-family export jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import CARRIER, RARE, SEVERE

GENE_CARRIERS = f"""
SELECT g.*, consequences, affected
FROM genos g JOIN (
    SELECT pid, var_uniqueid, list_sort(list(DISTINCT consequence)) AS consequences
    FROM vars WHERE gene = 'VHL' AND {RARE} GROUP BY ALL
) USING (pid, var_uniqueid)
LEFT JOIN samples s ON s.pid = g.pid AND sample_id = sampleid
WHERE {CARRIER}"""

FAMILY_FILE_LINES = f"""
WITH rare AS (SELECT * FROM vars WHERE {RARE}),
people AS (SELECT DISTINCT pid, sampleid FROM genos)
SELECT pid, 1::BIGINT AS line_no,
    concat_ws(chr(9), 'var_dbid', 'var_uniqueid', 'gene', 'consequence',
        string_agg('GT_' || sampleid, chr(9) ORDER BY sampleid)) AS line_text
FROM (SELECT DISTINCT pid FROM rare) LEFT JOIN people USING (pid) GROUP BY pid
UNION ALL
SELECT pid, 1 + row_number() OVER (PARTITION BY pid ORDER BY var_dbid),
    concat_ws(chr(9), var_dbid, var_uniqueid, gene, consequence,
        string_agg(coalesce(gt::VARCHAR, 'NA'), chr(9) ORDER BY sampleid)
            FILTER (WHERE sampleid IS NOT NULL))
FROM rare LEFT JOIN people USING (pid) LEFT JOIN genos USING (pid, var_uniqueid, sampleid)
GROUP BY pid, var_dbid, var_uniqueid, gene, consequence"""

GENE_KNOCKOUTS = f"""
SELECT gene, count(DISTINCT var_uniqueid) AS n_alleles, count(DISTINCT g.pid) AS n_families,
    count(DISTINCT (g.pid, sampleid)) FILTER (WHERE affected = 2) AS n_affected,
    count(DISTINCT (g.pid, sampleid)) FILTER (WHERE affected = 1) AS n_unaffected,
    count(DISTINCT (g.pid, sampleid)) - n_affected - n_unaffected AS n_unknown
FROM genos g JOIN vars USING (pid, var_uniqueid)
LEFT JOIN samples s ON s.pid = g.pid AND sample_id = sampleid
WHERE {RARE} AND {SEVERE} AND gt = 2 AND gq >= 20
GROUP BY gene"""
