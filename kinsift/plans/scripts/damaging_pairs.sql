-- Rare pairs that all affected members carry, and in which both members damage the gene in any way.

CREATE TEMP VIEW damaging AS
SELECT * FROM (
    SELECT *, variant_class(
        var_type, consequence, spliceai_snp_spliceai_max, spliceai_indel_spliceai_max) AS class
    FROM rare_records())
WHERE class IS NOT NULL;

DROP TABLE IF EXISTS damaging_pairs;
CREATE TABLE damaging_pairs AS
SELECT pair.var_dbid AS pair_id, pair.member_id, pair.pid, pair.gene, fit.gado_perc,
    member.class AS member_class, partner.class AS partner_class,
    member.var_uniqueid, member.var_type, member.consequence, member.aa_change,
    member.cadd_phredscore, member.max_pop_af, member.cohort_af, pair.tot_aff, families.n_all
FROM pairs_by_member() pair
JOIN damaging partner ON partner.var_dbid = pair.partner_id
JOIN damaging member ON member.var_dbid = pair.member_id
JOIN families ON families.pid = pair.pid
JOIN genes_hpo fit ON fit.pid = pair.pid AND fit.gene = pair.gene
WHERE all_affected_carry(pair.tot_aff, pair.num_aff);

.output damaging_pairs.tsv
SELECT * FROM damaging_pairs ORDER BY pid, gado_perc DESC NULLS LAST, pair_id, member_id;
