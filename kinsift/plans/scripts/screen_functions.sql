-- The screens' tests as SQL functions. Limits and term lists are filled in where a $$ stands.
-- A test on a missing value is null, and so fails a WHERE.

CREATE OR REPLACE TEMPORARY FUNCTION is_rare(max_pop_af DOUBLE, cohort_af DOUBLE)
RETURN max_pop_af < $population_frequency AND cohort_af < $cohort_frequency;

-- Kinds of variant.

CREATE OR REPLACE TEMPORARY FUNCTION has_splice_score(snp_score DOUBLE, indel_score DOUBLE)
RETURN snp_score >= $min_splice_score OR indel_score >= $min_splice_score;

-- Anywhere but in a distant regulatory element.
CREATE OR REPLACE TEMPORARY FUNCTION disturbs_splicing(
    consequence STRING, snp_score DOUBLE, indel_score DOUBLE)
RETURN has_splice_score(snp_score, indel_score) AND consequence NOT IN $REGULATORY;

-- Without otherwise changing the protein.
CREATE OR REPLACE TEMPORARY FUNCTION only_disturbs_splicing(
    consequence STRING, snp_score DOUBLE, indel_score DOUBLE)
RETURN has_splice_score(snp_score, indel_score) AND consequence IN $SPLICE_COMPATIBLE;

CREATE OR REPLACE TEMPORARY FUNCTION is_structural(var_type STRING)
RETURN var_type IN $STRUCTURAL_TYPES;

CREATE OR REPLACE TEMPORARY FUNCTION is_exonic_sv(var_type STRING, consequence STRING)
RETURN is_structural(var_type) AND consequence = 'exonic_sv';

CREATE OR REPLACE TEMPORARY FUNCTION is_regulatory_sv(var_type STRING, consequence STRING)
RETURN is_structural(var_type) AND consequence IN $REGULATORY;

CREATE OR REPLACE TEMPORARY FUNCTION is_severe(consequence STRING)
RETURN consequence IN $SEVERE;

CREATE OR REPLACE TEMPORARY FUNCTION is_coding(consequence STRING)
RETURN consequence IN $CODING_BESIDE_STRUCTURAL;

CREATE OR REPLACE TEMPORARY FUNCTION is_coding_beside_splice(consequence STRING)
RETURN consequence IN $CODING_BESIDE_SPLICE;

-- The way in which a member of a pair damages its gene, or null.
CREATE OR REPLACE TEMPORARY FUNCTION variant_class(
    var_type STRING, consequence STRING, snp_score DOUBLE, indel_score DOUBLE)
RETURN CASE
    WHEN only_disturbs_splicing(consequence, snp_score, indel_score) THEN 'splice'
    WHEN is_exonic_sv(var_type, consequence) THEN 'exonic_sv'
    WHEN is_regulatory_sv(var_type, consequence) THEN 'regulatory_sv'
    WHEN is_coding(consequence) THEN 'coding'
END;

-- The most telling group whose own score limit the record reaches, or null.
CREATE OR REPLACE TEMPORARY FUNCTION variant_group(
    var_type STRING, consequence STRING, snp_score DOUBLE, indel_score DOUBLE,
    cadd_phredscore DOUBLE, remm_score DOUBLE, linsight DOUBLE)
RETURN CASE
    WHEN is_severe(consequence) THEN 'severe'
    WHEN var_type IN $REARRANGEMENT_TYPES THEN 'structural'
    WHEN consequence = 'missense_variant' AND cadd_phredscore >= $min_group_cadd THEN 'missense'
    WHEN consequence IN $NEAR_SPLICE
        AND greatest(snp_score, indel_score) >= $min_group_splice_score THEN 'splice'
    WHEN consequence IN $REGULATORY
        AND (remm_score >= $min_group_remm OR linsight >= $min_group_linsight) THEN 'regulatory'
END;

-- Inheritance.

CREATE OR REPLACE TEMPORARY FUNCTION is_recessive(tot_aff BIGINT, sup_rec BIGINT, hom_unaff BIGINT)
RETURN sup_rec = tot_aff AND hom_unaff = 0;

CREATE OR REPLACE TEMPORARY FUNCTION is_dominant(tot_aff BIGINT, het_aff BIGINT, het_unaff BIGINT)
RETURN het_aff = tot_aff AND het_unaff = 0;

CREATE OR REPLACE TEMPORARY FUNCTION is_de_novo(
    tot_aff BIGINT, sup_dnm BIGINT, het_unaff BIGINT, cohort_het BIGINT)
RETURN sup_dnm = tot_aff AND het_unaff = 0 AND cohort_het <= $max_cohort_carriers;

-- Also where the only affected member carries the variant, and no unaffected one does.
CREATE OR REPLACE TEMPORARY FUNCTION is_presumed_de_novo(
    tot_aff BIGINT, sup_dnm BIGINT, het_unaff BIGINT, cohort_het BIGINT,
    het_aff BIGINT, hom_unaff BIGINT)
RETURN het_unaff = 0 AND hom_unaff = 0 AND cohort_het <= $max_cohort_carriers
    AND (sup_dnm = tot_aff OR (het_aff = 1 AND tot_aff = 1));

-- Families and pairs.

CREATE OR REPLACE TEMPORARY FUNCTION is_trio_or_larger(n_all BIGINT)
RETURN n_all >= $min_family_size;

-- The family id contains the tag, in any ASCII case.
CREATE OR REPLACE TEMPORARY FUNCTION in_study(pid STRING, tag STRING)
RETURN contains(translate(pid, $LOWER, $UPPER), translate(tag, $LOWER, $UPPER));

CREATE OR REPLACE TEMPORARY FUNCTION is_developmental_gene(gene STRING)
RETURN gene IN $DEVELOPMENTAL_GENES;

CREATE OR REPLACE TEMPORARY FUNCTION all_affected_carry(tot_aff BIGINT, num_aff BIGINT)
RETURN num_aff = tot_aff;

-- Tables.

CREATE OR REPLACE TEMPORARY FUNCTION rare_records() RETURNS TABLE
RETURN SELECT * FROM vars WHERE is_rare(max_pop_af, cohort_af);

-- Each pair once for each distinct member, so that an equality joins it to that member's record.
CREATE OR REPLACE TEMPORARY FUNCTION pairs_by_member() RETURNS TABLE
RETURN SELECT *, if(member_id = v1, v2, v1) AS partner_id
FROM (SELECT *, explode(array_distinct(array(v1, v2))) AS member_id FROM comphet);

-- The same for any table of pairs: FROM my_pairs p, LATERAL members_of(p.v1, p.v2).
CREATE OR REPLACE TEMPORARY FUNCTION members_of(one STRING, other STRING)
RETURNS TABLE (member_id STRING, partner_id STRING)
RETURN SELECT * FROM inline(array_distinct(array(
    named_struct('member_id', one, 'partner_id', other),
    named_struct('member_id', other, 'partner_id', one))));
