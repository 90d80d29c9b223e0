-- What a wide store holds for each family id that any of its tables has.
WITH held AS (
    SELECT pid, 'record' AS kind, 1 AS n FROM vars
    UNION ALL SELECT pid, 'pair', 1 FROM comphet
    UNION ALL SELECT pid, 'call', 1 FROM genos
    UNION ALL SELECT pid, 'sample', 1 FROM samples
    UNION ALL
    SELECT pid, if(coalesce(pli_gnomad, pli_exac) >= 0.9, 'constrained gene', 'gene'), 1
    FROM genes_hpo LEFT JOIN genes USING (gene)
    UNION ALL SELECT pid, stack(2, 'members', n_all, 'affected', n_affected) FROM families
)
SELECT pid,
    max(n) FILTER (WHERE kind = 'members') AS n_all,
    max(n) FILTER (WHERE kind = 'affected') AS n_affected,
    count_if(kind = 'record') AS n_records,
    count_if(kind = 'pair') AS n_pairs,
    count_if(kind = 'call') AS n_calls,
    count_if(kind = 'sample') AS n_samples,
    count_if(kind IN ('gene', 'constrained gene')) AS n_genes,
    count_if(kind = 'constrained gene') AS n_constrained
FROM held
GROUP BY pid
