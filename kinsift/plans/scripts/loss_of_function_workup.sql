-- An example script: work up rare loss-of-function variants, alone and in pairs.

DROP TABLE IF EXISTS lof_records;
CREATE TABLE lof_records AS
SELECT var_dbid, var_uniqueid, pid, gene, consequence, cadd_phredscore, hom_aff, tot_aff
FROM vars
WHERE max_pop_af < 0.001
  AND consequence IN ('stop_gained', 'frameshift_variant', 'splice_donor_variant',
                      'splice_acceptor_variant');

-- Affected people in whom both copies of a gene are lost to one allele.
DROP TABLE IF EXISTS lof_knockouts;
CREATE TABLE lof_knockouts AS
SELECT DISTINCT lof.pid, person.sample_id, lof.gene, lof.var_uniqueid, fit.gado_perc, genes.pli_gnomad
FROM lof_records lof
JOIN genos ON genos.pid = lof.pid AND genos.var_uniqueid = lof.var_uniqueid
JOIN samples person ON person.pid = genos.pid AND person.sample_id = genos.sampleid
LEFT JOIN genes_hpo fit ON fit.pid = lof.pid AND fit.gene = lof.gene
LEFT JOIN genes ON genes.gene = lof.gene
WHERE genos.gt = 2 AND genos.gq >= 20 AND person.affected = 2
ORDER BY pid, gado_perc DESC NULLS LAST, sample_id, var_uniqueid;

-- Pairs that all affected members carry, with the number of members that are lost.
DROP TABLE IF EXISTS lof_pairs;
CREATE TABLE lof_pairs AS
SELECT pair.pid, pair.gene, pair.var_dbid, count(*) AS n_lost_members
FROM comphet pair
JOIN pair_members member ON member.var_dbid = pair.var_dbid
JOIN lof_records lof ON lof.var_dbid = member.member_id
WHERE pair.num_aff = pair.tot_aff
GROUP BY pair.pid, pair.gene, pair.var_dbid;

.mode tabs
.headers on
.output lof_knockouts.tsv
SELECT * FROM lof_knockouts;

.output lof_pair_genes.tsv
SELECT gene, count(DISTINCT pid) AS n_families, count(*) AS n_pairs, max(n_all) AS largest_family
FROM lof_pairs JOIN families USING (pid)
WHERE n_lost_members = 2
GROUP BY gene
ORDER BY n_families DESC, gene;
