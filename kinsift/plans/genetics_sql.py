"""DuckDB reference queries for the genotype jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import CARRIER, RARE, SEVERE, USABLE_CALL, count_where

_AUTOSOMAL = "var_uniqueid[:5] NOT IN ('chrX_', 'chrY_', 'chrM_')"

_TRIO_SITES_CTE = f"""
WITH trios AS (
    SELECT * FROM samples
    WHERE len(list_distinct([sample_id, father_id, mother_id])) = 3
        AND '0' NOT IN (father_id, mother_id)
),
usable AS (SELECT * FROM genos WHERE {USABLE_CALL}),
sites AS (
    SELECT t.pid, t.sample_id, t.affected, c.var_uniqueid,
        c.gt AS child, f.gt AS father, m.gt AS mother, least(c.gq, f.gq, m.gq) AS min_gq
    FROM trios t
    JOIN usable c ON c.pid = t.pid AND c.sampleid = t.sample_id
    JOIN usable f ON f.pid = t.pid AND f.sampleid = t.father_id AND f.var_uniqueid = c.var_uniqueid
    JOIN usable m ON m.pid = t.pid AND m.sampleid = t.mother_id AND m.var_uniqueid = c.var_uniqueid
)"""


def _log_choose(n: str, k: str) -> str:
    return f"(lgamma({n} + 1) - lgamma({k} + 1) - lgamma({n} - ({k}) + 1))"


ALLELE_COUNTS = f"""
SELECT var_uniqueid, {count_where(USABLE_CALL)} AS n_called,
    {count_where(f"{USABLE_CALL} AND gt = 1")} AS n_het,
    {count_where(f"{USABLE_CALL} AND gt = 2")} AS n_hom,
    count(*) - n_called AS n_unusable,
    count(DISTINCT pid) FILTER (WHERE {CARRIER}) AS n_families,
    (n_het + 2 * n_hom) / nullif(2 * ((SELECT count(DISTINCT sampleid) FROM genos) - n_unusable), 0)
        AS allele_frequency
FROM genos GROUP BY var_uniqueid"""

RECOUNTED_RECORDS = f"""
SELECT var_dbid, v.pid, var_uniqueid, hom_aff, hom_unaff, het_aff, het_unaff,
    {count_where("gt = 2 AND affected = 2")} AS new_hom_aff,
    {count_where("gt = 2 AND affected = 1")} AS new_hom_unaff,
    {count_where("gt = 1 AND affected = 2")} AS new_het_aff,
    {count_where("gt = 1 AND affected = 1")} AS new_het_unaff
FROM vars v JOIN genos USING (pid, var_uniqueid)
LEFT JOIN samples s ON s.pid = v.pid AND sample_id = sampleid
GROUP BY ALL
HAVING [hom_aff, hom_unaff, het_aff, het_unaff]
    IS DISTINCT FROM [new_hom_aff, new_hom_unaff, new_het_aff, new_het_unaff]"""

DE_NOVO_CALLS = f"""{_TRIO_SITES_CTE}
SELECT pid, sample_id, var_uniqueid, affected, min_gq,
    (SELECT count(*) FROM usable u
        WHERE u.var_uniqueid = s.var_uniqueid AND u.pid != s.pid AND gt > 0) AS n_other_carriers
FROM sites s WHERE {_AUTOSOMAL} AND child = 1 AND father = 0 AND mother = 0"""

MENDEL_ERRORS = f"""{_TRIO_SITES_CTE},
checked AS (
    SELECT pid, sample_id, child NOT IN (
        father // 2 + mother // 2, (father + 1) // 2 + mother // 2,
        father // 2 + (mother + 1) // 2, (father + 1) // 2 + (mother + 1) // 2
    ) AS is_error
    FROM sites WHERE {_AUTOSOMAL}
)
SELECT pid, sample_id, father_id, mother_id, count(is_error) AS n_sites,
    {count_where("is_error")} AS n_errors, avg(is_error::INT) AS error_rate
FROM trios LEFT JOIN checked USING (pid, sample_id) GROUP BY ALL"""

PAIR_PHASES = f"""{_TRIO_SITES_CTE},
origins AS (
    SELECT *, CASE WHEN father > 0 AND mother = 0 THEN 'father'
        WHEN mother > 0 AND father = 0 THEN 'mother' END AS origin
    FROM sites WHERE child = 1
)
SELECT p.var_dbid, t.sample_id, p.pid, p.gene,
    coalesce(x.origin, 'unknown') AS v1_origin, coalesce(y.origin, 'unknown') AS v2_origin,
    CASE WHEN 'unknown' IN (v1_origin, v2_origin) THEN 'unknown'
        WHEN v1_origin = v2_origin THEN 'cis' ELSE 'trans' END AS phase
FROM comphet p JOIN vars a ON a.var_dbid = v1 JOIN vars b ON b.var_dbid = v2
JOIN trios t ON t.pid = p.pid AND t.affected = 2
LEFT JOIN origins x ON (x.pid, x.sample_id, x.var_uniqueid) = (p.pid, t.sample_id, a.var_uniqueid)
LEFT JOIN origins y ON (y.pid, y.sample_id, y.var_uniqueid) = (p.pid, t.sample_id, b.var_uniqueid)
"""

SAMPLE_QUALITY = f"""
SELECT pid, sampleid, count(*) AS n_calls, {count_where(USABLE_CALL)} / count(*) AS call_rate,
    avg(gq) AS mean_gq,
    {count_where("carried AND gt = 1")} AS n_het,
    {count_where("carried AND gt = 2")} AS n_hom,
    {count_where("carried AND n_carriers = 1")} AS n_singletons,
    {count_where("carried AND substitutes AND same_ring")}
        / nullif({count_where("carried AND substitutes AND NOT same_ring")}, 0) AS ti_tv
FROM (
    SELECT *, {CARRIER} AS carried,
        {count_where(CARRIER)} OVER (PARTITION BY var_uniqueid) AS n_carriers,
        regexp_matches(var_uniqueid, '_[ACGT]_[ACGT]$') AND var_uniqueid[-3] != var_uniqueid[-1]
            AS substitutes,
        (var_uniqueid[-3] IN ('A', 'G')) = (var_uniqueid[-1] IN ('A', 'G')) AS same_ring
    FROM genos
) GROUP BY pid, sampleid"""

SEX_CHECK = f"""
SELECT *, coalesce(sex + inferred_sex = 3, false) AS disagrees FROM (
    SELECT s.pid, sample_id, sex, count(gt) AS n_sites, avg(2 - gt) AS het_rate,
        CASE WHEN n_sites < 3 THEN NULL WHEN het_rate <= 0.2 THEN 1 WHEN sum(2 - gt) > 1 THEN 2
        END::BIGINT AS inferred_sex
    FROM samples s LEFT JOIN (SELECT * FROM genos WHERE var_uniqueid[:5] = 'chrX_' AND {CARRIER}) g
        ON g.pid = s.pid AND sampleid = sample_id
    GROUP BY s.pid, sample_id, sex
)"""

GENE_BURDEN = f"""
WITH people AS (
    SELECT pid, sample_id AS sampleid, affected FROM samples
    WHERE affected IN (1, 2) AND (pid, sample_id) IN (SELECT pid, sampleid FROM genos)
),
carriers AS (
    SELECT DISTINCT gene, pid, sampleid, affected
    FROM vars JOIN genos USING (pid, var_uniqueid) JOIN people USING (pid, sampleid)
    WHERE {RARE} AND {SEVERE} AND {CARRIER}
),
margins AS (
    SELECT gene, {count_where("affected = 2")} AS case_carriers,
        {count_where("affected = 1")} AS control_carriers,
        (SELECT count(*) FROM people WHERE affected = 2) AS n_cases,
        (SELECT count(*) FROM people WHERE affected = 1) AS n_controls,
        count(*) AS drawn
    FROM carriers GROUP BY gene
),
tails AS (
    SELECT gene, case_carriers, control_carriers, n_cases, n_controls,
        sum(exp({_log_choose("n_cases", "k")} + {_log_choose("n_controls", "drawn - k")}
            - {_log_choose("n_cases + n_controls", "drawn")})) AS p
    FROM (SELECT *, unnest(range(case_carriers, least(drawn, n_cases) + 1)) AS k FROM margins)
    GROUP BY ALL
)
SELECT * EXCLUDE p, CASE WHEN p < 1e-300 THEN 0 ELSE least(p, 1) END AS p_value FROM tails"""

TRANSMISSIONS = f"""{_TRIO_SITES_CTE}
SELECT var_uniqueid, count(*) AS n_trios, sum(t)::BIGINT AS transmitted,
    sum(h - t)::BIGINT AS untransmitted, sum(2 * t - h) ** 2 / sum(h) AS chi_square
FROM (
    SELECT *, father % 2 + mother % 2 AS h, child - father // 2 - mother // 2 AS t
    FROM sites WHERE affected = 2 AND {_AUTOSOMAL}
)
WHERE h >= 1 AND t BETWEEN 0 AND h GROUP BY var_uniqueid"""

HOMOZYGOUS_RUNS = f"""
WITH positions AS (
    SELECT pid, sampleid, chr, start_pos, bool_and(gt = 2) AS hom
    FROM genos JOIN vars USING (pid, var_uniqueid)
    WHERE {CARRIER} AND var_type IN ('SNV', 'INDEL') AND start_pos IS NOT NULL
        AND chr NOT IN ('chrX', 'chrY', 'chrM')
    GROUP BY ALL
),
marked AS (
    SELECT *,
        (lag(hom) OVER w AND start_pos - lag(start_pos) OVER w <= 1000000) IS NOT TRUE AS opens
    FROM positions WINDOW w AS (PARTITION BY pid, sampleid, chr ORDER BY start_pos)
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY pid, sampleid, chr ORDER BY start_pos) AS run
    FROM marked WHERE hom
)
SELECT pid, sampleid, chr, min(start_pos) AS run_start, max(start_pos) AS run_end,
    count(*) AS n_sites
FROM numbered GROUP BY pid, sampleid, chr, run HAVING n_sites >= 3"""

COMPOUND_HET_GENES = f"""{_TRIO_SITES_CTE},
inherited AS (
    SELECT DISTINCT pid, sample_id, gene, var_uniqueid, father, mother
    FROM sites JOIN vars USING (pid, var_uniqueid) WHERE affected = 2 AND child = 1 AND {RARE}
),
listed AS (
    SELECT DISTINCT p.pid, p.gene, list_sort([a.var_uniqueid, b.var_uniqueid]) AS alleles,
        true AS found
    FROM comphet p JOIN vars a ON a.var_dbid = v1 JOIN vars b ON b.var_dbid = v2
),
combined AS (
    SELECT pid, sample_id, gene, his.var_uniqueid AS paternal, hers.var_uniqueid AS maternal,
        list_sort([paternal, maternal]) AS alleles
    FROM inherited his JOIN inherited hers USING (pid, sample_id, gene)
    WHERE his.father > 0 AND his.mother = 0 AND hers.mother > 0 AND hers.father = 0
)
SELECT pid, sample_id, gene, gado_perc, list_sort(list(DISTINCT paternal)) AS paternal_alleles,
    list_sort(list(DISTINCT maternal)) AS maternal_alleles, count(*) - count(found) AS n_unlisted
FROM combined LEFT JOIN listed USING (pid, gene, alleles) LEFT JOIN genes_hpo USING (pid, gene)
GROUP BY ALL"""
