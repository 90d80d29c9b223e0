"""Shared SQL fragments for the DuckDB reference queries, which define each job's expected output.

Each ``*_sql`` module holds Spark-independent reference queries for the jobs in its sibling module.
The queries read views named after the tables, favour readability over speed, and serve as the test
oracle. Term lists are duplicated here on purpose, so that tests catch mistakes in the vocabulary.
"""

from __future__ import annotations

from kinsift.schema import VARIANT_FIELDS

RARE = "max_pop_af < 0.01 AND cohort_af < 0.05"
RECESSIVE = "sup_rec = tot_aff AND hom_unaff = 0"
DOMINANT = "het_aff = tot_aff AND het_unaff = 0"
DE_NOVO = "sup_dnm = tot_aff AND het_unaff = 0 AND cohort_het <= 5 AND n_all >= 3"
PRESUMED_DE_NOVO = """
    het_unaff = 0 AND hom_unaff = 0 AND cohort_het <= 5 AND n_all >= 3
    AND (sup_dnm = tot_aff OR het_aff = 1 AND tot_aff = 1)"""
BEST_SPLICE_SCORE = "greatest(spliceai_snp_spliceai_max, spliceai_indel_spliceai_max)"

# Predicates for groups of variant types and consequences.
STRUCTURAL = "var_type IN ('DEL', 'DUP', 'INS', 'INV', 'DEL:MEI')"
REGULATORY = """consequence IN (
    'enhancer_variant', 'silencer_variant', 'insulator_variant', 'bivalent_variant')"""
SEVERE = """consequence IN (
    'frameshift_variant', 'splice_acceptor_variant', 'splice_donor_variant',
    'stop_gained', 'start_lost', 'stop_lost')"""
PROTEIN_ALTERING = f"({SEVERE} OR consequence IN ('missense_variant', 'exonic_sv'))"

USABLE_CALL = "gt IN (0, 1, 2) AND gq >= 20"
CARRIER = "gt IN (1, 2) AND gq >= 20"


def integer(cell: str) -> str:
    return f"try_cast(regexp_extract({cell}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def double(cell: str) -> str:
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"try_cast(regexp_extract({cell}, '^ *({number_pattern}) *$', 1) AS DOUBLE)"


def qualify_first_row(key: str, order_by: str = "entry_no, line_no") -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


_PARSERS_BY_TYPE = {"string": str, "bigint": integer, "double": double}
_TYPED_VARIANT_CELLS = ", ".join(
    f"{_PARSERS_BY_TYPE[data_type](f'fixed[{position}]')} AS {name}"
    for position, (name, data_type) in enumerate(VARIANT_FIELDS.items(), start=1)
)

LISTED_FILES_CTE = f"""
WITH listed AS (
    SELECT entry_no, pedigree AS pid, {integer("n_affected_samples")} AS tot_aff,
        unnest(['gene_file', 'variant_file', 'comphet_file', 'pedigree_file', 'gado_file']) AS kind,
        unnest([gene_file, variant_file, comphet_file, pedigree_file, gado_file]) AS file_path
    FROM manifest
)"""

# Parse a delivery's lines into valid, typed rows by manifest entry and file kind. Lists are 1-based.
PARSED_DELIVERY_CTE = f"""{LISTED_FILES_CTE},
content AS (
    SELECT file_path, line_no, string_split(line_text, chr(9)) AS cells,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS nth
    FROM file_lines WHERE NOT starts_with(line_text, '#')
),
headers AS (
    SELECT file_path, cells AS header,
        [i FOR i IN range(1, len(cells) + 1) IF left(cells[i], 3) NOT IN ('GT_', 'GQ_')] AS fixed_at
    FROM content WHERE nth = 1
),
data_lines AS (
    SELECT *,
        CASE kind
            WHEN 'variant_file' THEN len(cells) = len(header) AND len(fixed_at) = 64
            WHEN 'gene_file' THEN len(cells) >= 14
            WHEN 'comphet_file' THEN len(cells) >= 5
            WHEN 'pedigree_file' THEN len(cells) >= 6
            WHEN 'gado_file' THEN len(cells) >= 3
        END AS is_good
    FROM listed JOIN content USING (file_path) JOIN headers USING (file_path)
    WHERE nth > 1 OR kind = 'pedigree_file'
),
good AS (SELECT * FROM data_lines WHERE is_good),
variant_lines AS (
    SELECT entry_no, line_no, pid, tot_aff, header, cells, fixed, {_TYPED_VARIANT_CELLS},
        pid || '_' || fixed[1] AS var_dbid,
        concat_ws('_', fixed[4], fixed[5], fixed[7], fixed[8]) AS var_uniqueid
    FROM (SELECT *, list_select(cells, fixed_at) AS fixed FROM good WHERE kind = 'variant_file')
),
pair_lines AS (
    SELECT entry_no, line_no, pid, tot_aff, cells[1] AS rec_id, cells[2] AS gene,
        cells[3] AS v1, cells[4] AS v2, {integer("cells[5]")} AS num_aff, cells[5] AS num_aff_text
    FROM good WHERE kind = 'comphet_file'
),
gene_lines AS (SELECT *, cells[2] AS gene FROM good WHERE kind = 'gene_file'),
people_lines AS (
    SELECT entry_no, line_no, pid AS pedigree, cells[1] AS pid, cells[2] AS sample_id, cells
    FROM good WHERE kind = 'pedigree_file'
),
call_offers AS (
    SELECT entry_no, line_no, var_uniqueid, title[4:] AS sampleid, pid,
        cells[list_position(header, title)] AS gt_text, {integer("gt_text")} AS gt,
        cells[list_position(header, 'GQ_' || title[4:])] AS gq_text, {integer("gq_text")} AS gq
    FROM (SELECT *, unnest([t FOR t IN header IF t[:3] = 'GT_']) AS title FROM variant_lines)
),
loaded_records AS (SELECT * FROM variant_lines {qualify_first_row("var_dbid")})"""
