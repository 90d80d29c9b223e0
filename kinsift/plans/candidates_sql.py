"""DuckDB reference queries for the cohort-wide candidate jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import (
    BEST_SPLICE_SCORE,
    DE_NOVO,
    DOMINANT,
    PRESUMED_DE_NOVO,
    PROTEIN_ALTERING,
    RARE,
    RECESSIVE,
    REGULATORY,
    SEVERE,
    STRUCTURAL,
    count_where,
)

_RARE_CTE = f"WITH rare AS (SELECT * FROM vars WHERE {RARE})"
_NORMALIZED_GENE_SYMBOL = "translate(trim(gene, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

PANEL_MATCHES = f"""{_RARE_CTE},
fitting AS (
    SELECT *, {_NORMALIZED_GENE_SYMBOL} AS symbol, unnest(['dominant', 'recessive']) AS model,
        unnest([{DOMINANT}, {RECESSIVE}]) AS fits
    FROM rare WHERE tot_aff >= 1
)
SELECT DISTINCT panel, var_dbid, model, pid, gene, var_uniqueid, consequence, gado_perc
FROM fitting JOIN (SELECT panel, inheritance, {_NORMALIZED_GENE_SYMBOL} AS symbol FROM gene_panels) USING (symbol)
LEFT JOIN genes_hpo USING (pid, gene)
WHERE fits AND coalesce(inheritance, model) = model"""

GROUPED_DOMINANT_RECORDS = f"""{_RARE_CTE}
SELECT var_dbid, pid, gene, var_uniqueid, var_type, consequence,
    CASE
        WHEN {SEVERE} THEN 'severe'
        WHEN {STRUCTURAL} AND var_type != 'DEL:MEI' THEN 'structural'
        WHEN consequence = 'missense_variant' AND cadd_phredscore >= 20 THEN 'missense'
        WHEN consequence IN ('synonymous_variant', 'intron_variant', 'splice_region_variant')
            AND {BEST_SPLICE_SCORE} >= 0.5 THEN 'splice'
        WHEN {REGULATORY} AND (remm_score >= 0.8 OR linsight >= 0.5) THEN 'regulatory'
    END AS variant_group,
    gado_perc
FROM rare JOIN genes_hpo USING (pid, gene)
WHERE {DOMINANT} AND variant_group IS NOT NULL"""

TOP_GENES = f"""{_RARE_CTE},
singles AS (
    SELECT pid, gene,
        count(DISTINCT var_uniqueid) FILTER (WHERE {RECESSIVE}) AS recessive_alleles,
        count(DISTINCT var_uniqueid) FILTER (WHERE {DE_NOVO}) AS new_alleles
    FROM rare JOIN families USING (pid) GROUP BY ALL
),
doubles AS (
    SELECT p.pid, p.gene, count(*) AS pairs
    FROM comphet p JOIN rare a ON a.var_dbid = v1 JOIN rare b ON b.var_dbid = v2
    WHERE num_aff = p.tot_aff GROUP BY ALL
)
SELECT pid,
    (row_number() OVER (PARTITION BY pid ORDER BY gado_perc DESC NULLS LAST, gene))::INT
        AS gene_rank,
    gene, gado_perc, coalesce(recessive_alleles, 0) AS n_recessive,
    coalesce(new_alleles, 0) AS n_denovo, coalesce(pairs, 0) AS n_pairs
FROM genes_hpo JOIN families USING (pid)
LEFT JOIN singles USING (pid, gene) LEFT JOIN doubles USING (pid, gene)
WHERE recessive_alleles > 0 OR new_alleles > 0 OR pairs > 0
QUALIFY gene_rank <= 10"""

RECURRENT_DE_NOVO_GENES = f"""{_RARE_CTE}
SELECT gene, count(DISTINCT pid) AS n_families, count(DISTINCT var_uniqueid) AS n_alleles,
    pli_gnomad,
    CASE WHEN max_transcript_length > 0 THEN 1000 * n_families / max_transcript_length END
        AS families_per_kb
FROM rare JOIN families USING (pid) LEFT JOIN genes USING (gene)
WHERE {PRESUMED_DE_NOVO} AND {PROTEIN_ALTERING}
GROUP BY gene, pli_gnomad, max_transcript_length HAVING n_families >= 2"""

FILTER_FUNNEL = f"""
SELECT pid, count(var_dbid) AS n_records,
    {count_where(RARE)} AS n_rare,
    {count_where(f"{RARE} AND scored")} AS n_scored,
    {count_where(f"{RARE} AND scored AND {RECESSIVE}")} AS n_recessive,
    {count_where(f"{RARE} AND scored AND {DE_NOVO}")} AS n_denovo,
    {count_where(f"{RARE} AND scored AND {DOMINANT}")} AS n_dominant
FROM families LEFT JOIN vars USING (pid)
LEFT JOIN (SELECT pid, gene, true AS scored FROM genes_hpo) USING (pid, gene)
GROUP BY pid"""

INHERITANCE_TOTALS = f"""{_RARE_CTE}
SELECT model, consequence, count(*) AS n_records,
    count(DISTINCT var_uniqueid) AS n_alleles, count(DISTINCT pid) AS n_families
FROM (
    SELECT *, CASE
        WHEN tot_aff IS NULL OR tot_aff < 1 THEN 'unknown'
        WHEN {RECESSIVE} THEN 'recessive'
        WHEN sup_dnm = tot_aff AND het_unaff = 0 THEN 'de_novo'
        WHEN {DOMINANT} THEN 'dominant'
        ELSE 'other' END AS model
    FROM rare
)
GROUP BY CUBE (model, consequence) HAVING n_records > 0"""

UNSOLVED_FAMILIES = f"""{_RARE_CTE},
strong AS (
    SELECT * FROM rare JOIN genes_hpo USING (pid, gene)
    WHERE {PROTEIN_ALTERING} AND gado_perc >= 0.9
),
solved AS (
    SELECT pid FROM strong JOIN families USING (pid) WHERE {RECESSIVE} OR {DE_NOVO}
    UNION
    SELECT p.pid FROM comphet p JOIN strong a ON a.var_dbid = v1 JOIN strong b ON b.var_dbid = v2
    WHERE num_aff = p.tot_aff AND v1 != v2
)
SELECT pid, n_all, n_affected, count(var_dbid) AS n_strong
FROM families ANTI JOIN solved USING (pid) LEFT JOIN strong USING (pid)
WHERE n_affected >= 1 GROUP BY ALL"""

SEVERE_IN_CONSTRAINED_GENES = f"""{_RARE_CTE}
SELECT DISTINCT pid, gene, var_uniqueid, consequence, coalesce(pli_gnomad, pli_exac) AS pli, rvis,
    gado_perc, exomiser_gene_pheno_score
FROM rare JOIN genes USING (gene) LEFT JOIN genes_hpo USING (pid, gene)
WHERE pli >= 0.9 AND tot_aff >= 1 AND {DOMINANT} AND {SEVERE}"""

RECURRENT_ELEMENTS = f"""{_RARE_CTE}
SELECT reg_id, count(DISTINCT pid) AS n_families, count(DISTINCT var_uniqueid) AS n_alleles,
    list_sort(list(DISTINCT gene)) AS target_genes,
    list_sort([piece FOR piece IN list_distinct(flatten(list(string_split(db_source, ','))))
        IF piece NOT IN ('NA', '')]) AS sources,
    max(reg_constraint) AS max_reg_constraint
FROM rare
WHERE reg_id != '' AND {REGULATORY} AND (remm_score >= 0.8 OR linsight >= 0.5 OR {STRUCTURAL})
GROUP BY reg_id HAVING n_families >= 2"""

VARIANTS_INSIDE_DELETIONS = f"""{_RARE_CTE}
SELECT DISTINCT pid, chr, d.var_uniqueid AS deletion_id, d.start_pos AS deletion_start,
    d.end_pos AS deletion_end, s.var_uniqueid, s.start_pos
FROM rare d JOIN rare s USING (pid, chr)
WHERE d.var_type = 'DEL' AND d.het_aff >= 1 AND s.var_type IN ('SNV', 'INDEL') AND s.hom_aff >= 1
    AND s.start_pos BETWEEN d.start_pos AND d.end_pos"""
