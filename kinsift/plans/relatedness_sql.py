"""DuckDB reference queries for the ancestor, family group and structural variant cluster jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import RARE

ANCESTORS = """
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT pid, sample_id, unnest([father_id, mother_id]) AS parent,
            count(*) OVER (PARTITION BY pid) AS n_people
        FROM samples
    ) WHERE parent != '0'
),
chains AS (
    SELECT pid, sample_id, parent AS ancestor_id, 1 AS steps FROM links
    UNION
    SELECT c.pid, c.sample_id, parent, steps + 1
    FROM chains c JOIN links l ON l.pid = c.pid AND l.sample_id = c.ancestor_id
    WHERE steps < n_people
)
SELECT pid, sample_id, ancestor_id, min(steps) AS distance,
    (pid, ancestor_id) IN (SELECT pid, sample_id FROM samples) AS has_row
FROM chains GROUP BY pid, sample_id, ancestor_id"""

FAMILY_GROUPS = f"""
WITH RECURSIVE private AS (
    SELECT var_uniqueid, pid FROM (SELECT DISTINCT var_uniqueid, pid FROM vars WHERE {RARE})
    QUALIFY count(*) OVER (PARTITION BY var_uniqueid) BETWEEN 2 AND 4
),
links AS (
    SELECT a.pid, b.pid AS other FROM private a JOIN private b USING (var_uniqueid)
    WHERE a.pid != b.pid GROUP BY ALL HAVING count(*) >= 5
),
reached AS (
    SELECT pid, pid AS member FROM vars
    UNION
    SELECT r.pid, other FROM reached r JOIN links l ON l.pid = r.member
)
SELECT pid, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.pid = r.pid) AS n_links
FROM reached r GROUP BY pid"""

STRUCTURAL_CLUSTERS = """
WITH RECURSIVE spans AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY chr, var_type, start_pos, end_pos) AS id,
        chr, var_type, start_pos, end_pos, end_pos - start_pos + 1 AS size, list(pid) AS pids
    FROM vars WHERE var_type IN ('DEL', 'DUP', 'INV', 'DEL:MEI') AND end_pos >= start_pos
    GROUP BY chr, var_type, start_pos, end_pos
),
links AS (
    SELECT a.id, b.id AS other FROM spans a JOIN spans b USING (chr, var_type)
    WHERE 5 * (least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1)
        >= 4 * greatest(a.size, b.size)
),
reached AS (
    SELECT id, id AS member FROM spans
    UNION
    SELECT r.id, other FROM reached r JOIN links l ON l.id = r.member
)
SELECT chr, var_type, start_pos, end_pos,
    arg_min(start_pos, id) OVER w AS cluster_start, arg_min(end_pos, id) OVER w AS cluster_end,
    count(*) OVER w AS n_intervals, list_unique(flatten(list(pids) OVER w))::BIGINT AS n_families
FROM spans JOIN (SELECT id, min(member) AS root FROM reached GROUP BY id) USING (id)
WINDOW w AS (PARTITION BY root)"""
