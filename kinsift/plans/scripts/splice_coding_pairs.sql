-- The report of pairs of a splice-disturbing and a coding variant, as a script to start from.

CREATE TEMP VIEW candidate AS
SELECT * FROM (
    SELECT *, is_coding_beside_splice(consequence) AS is_coding, only_disturbs_splicing(
        consequence, spliceai_snp_spliceai_max, spliceai_indel_spliceai_max) AS is_splice
    FROM rare_records())
WHERE is_coding OR is_splice;

DROP TABLE IF EXISTS splice_coding_members;
CREATE TABLE splice_coding_members AS
SELECT pair.pid, pair.gene, fit.gado_perc, pair.var_dbid,
    member.chr, member.start_pos, member.end_pos, member.ref_allele, member.alt_allele,
    member.consequence, member.aa_change,
    member.spliceai_snp_spliceai_max, member.spliceai_indel_spliceai_max, member.cadd_phredscore,
    member.max_pop_af, member.cohort_af, member.cohort_het, member.cohort_hom,
    pair.num_aff, pair.tot_aff, families.n_all
FROM pairs_by_member() pair
JOIN candidate partner ON partner.var_dbid = pair.partner_id
JOIN candidate member ON member.var_dbid = pair.member_id
JOIN families ON families.pid = pair.pid
JOIN genes_hpo fit ON fit.pid = pair.pid AND fit.gene = pair.gene
WHERE all_affected_carry(pair.tot_aff, pair.num_aff)
    AND (member.is_splice AND partner.is_coding OR member.is_coding AND partner.is_splice);

.output splice_coding_members.tsv
SELECT * FROM splice_coding_members ORDER BY pid, gado_perc DESC NULLS LAST, var_dbid;
