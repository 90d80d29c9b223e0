"""DuckDB reference SQL for the tables returned by the load jobs."""

from __future__ import annotations

from kinsift.plans.common_sql import (
    PARSED_DELIVERY_CTE,
    double,
    qualify_first_row,
    integer,
)
from kinsift.schema import (
    ALLELE_FIELDS,
    SCORES,
    SEGREGATION_FIELDS,
    VARIANT_FIELDS,
    VARS,
)

_ALLELE_COLUMNS = ", ".join(ALLELE_FIELDS)

_RANKS_CTE = f"""{PARSED_DELIVERY_CTE},
ranks AS (
    SELECT entry_no, pid, cells[2] AS gene, {integer("cells[3]")} AS gene_rank,
        count(*) OVER (PARTITION BY entry_no) AS n_ranked
    FROM good WHERE kind = 'gado_file' {qualify_first_row("entry_no, gene", "line_no DESC")}
),
percentiles AS (
    SELECT *, floor(1000 * (n_ranked - gene_rank::DOUBLE) / n_ranked + 0.5) / 1000 AS gado_perc
    FROM ranks
)"""

_RESOLVED_PAIRS_CTE = f"""{PARSED_DELIVERY_CTE},
latest AS (SELECT * FROM variant_lines {qualify_first_row("entry_no, rec_id", "line_no DESC")}),
resolved AS (
    SELECT p.*, [a.var_uniqueid, b.var_uniqueid] AS members,
        concat_ws('_', p.gene, a.var_uniqueid, b.var_uniqueid) AS pair_id
    FROM pair_lines p
    JOIN latest a ON a.entry_no = p.entry_no AND a.rec_id = p.v1
    JOIN latest b ON b.entry_no = p.entry_no AND b.rec_id = p.v2
)"""

WIDE_RECORDS = f"""{PARSED_DELIVERY_CTE}
SELECT * REPLACE (
    nullif(aa_change, 'NA') AS aa_change,
    nullif(known_ids, 'NA') AS known_ids,
    nullif(reg_id, 'NA') AS reg_id,
    nullif(sup_comphet_mum, 'NA') AS sup_comphet_mum,
    nullif(sup_comphet_dad, 'NA') AS sup_comphet_dad
)
FROM (SELECT {", ".join(VARS.columns)} FROM loaded_records)"""

MAIN_RECORD_COLUMNS = f"""{PARSED_DELIVERY_CTE}
SELECT var_dbid, var_uniqueid, pid, tot_aff, gene, consequence, max_pop_af, cadd_phredscore
FROM loaded_records"""

GENOTYPES = f"""{PARSED_DELIVERY_CTE}
SELECT var_uniqueid, sampleid, pid, gt, gq FROM call_offers {qualify_first_row("var_uniqueid, sampleid")}"""

SPLIT_SCORES = (
    f"{PARSED_DELIVERY_CTE} SELECT var_uniqueid, {_ALLELE_COLUMNS} FROM variant_lines"
)

ALLELES = f"""{PARSED_DELIVERY_CTE}
SELECT var_uniqueid AS var_dbid, {_ALLELE_COLUMNS} FROM variant_lines {qualify_first_row("var_uniqueid")}"""

FAMILIES = f"""
SELECT pedigree AS pid, {integer("n_all_samples")} AS n_all,
    {integer("n_affected_samples")} AS n_affected
FROM manifest {qualify_first_row("pedigree", "entry_no")}"""

SAMPLES = f"""{PARSED_DELIVERY_CTE}
SELECT pid, sample_id, cells[3] AS father_id, cells[4] AS mother_id,
    {integer("cells[5]")} AS sex, {integer("cells[6]")} AS affected
FROM people_lines {qualify_first_row("pid, sample_id")}"""

GENES = f"""{PARSED_DELIVERY_CTE}
SELECT gene, {double("cells[8]")} AS pli_exac, {double("cells[9]")} AS pli_gnomad,
    {integer("cells[10]")} AS max_transcript_length, {double("cells[11]")} AS gdi_score,
    {double("cells[12]")} AS gdi_phred, {double("cells[13]")} AS eds, {double("cells[14]")} AS rvis
FROM gene_lines {qualify_first_row("gene")}"""

RANK_PERCENTILES = f"{_RANKS_CTE} SELECT * FROM percentiles"

FAMILY_GENE_SCORES = f"""{_RANKS_CTE}
SELECT pid, gene, {double("cells[3]")} AS gado_zscore,
    {double("cells[4]")} AS exomiser_gene_pheno_score, gado_perc
FROM gene_lines LEFT JOIN percentiles USING (entry_no, pid, gene) {qualify_first_row("pid, gene")}"""

PAIRS = f"""{PARSED_DELIVERY_CTE}
SELECT pid || '_' || rec_id AS var_dbid, pid, tot_aff, gene,
    pid || '_' || v1 AS v1, pid || '_' || v2 AS v2, num_aff
FROM pair_lines {qualify_first_row("var_dbid")}"""

CONSEQUENCES = f"""{PARSED_DELIVERY_CTE}
SELECT var_uniqueid AS var_dbid, gene, aa_change, reg_id, db_source, reg_type, closest_gene_dist,
    consequence, d_score, a_score
FROM variant_lines {qualify_first_row("var_uniqueid, gene, reg_id, consequence")}"""

SEGREGATION = f"""{_RESOLVED_PAIRS_CTE}
SELECT * EXCLUDE (entry_no, turn, line_no) FROM (
    SELECT entry_no, 1 AS turn, line_no, pid, var_uniqueid AS var_dbid,
        {", ".join(SEGREGATION_FIELDS)}, 0 AS comphet_aff
    FROM variant_lines
    UNION ALL
    SELECT entry_no, 2, line_no, pid, pair_id, 0, 0, 0, 0, 0, 0, 0, 0, num_aff FROM resolved
) {qualify_first_row("pid, var_dbid", "entry_no, turn, line_no")}"""

PAIR_MEMBERS = f"""{_RESOLVED_PAIRS_CTE}
SELECT DISTINCT pair_id AS var_dbid, gene, unnest(members) AS single_var FROM resolved"""


def _non_numeric_cells_sql(
    table: str, rows: str, key: str, **cell_specs: tuple[str, str]
) -> str:
    """Build SQL that unpivots numeric columns and flags the cells that cast to null.

    ``cell_specs`` maps each numeric column to its data type and raw text expression.
    """
    cast_by_type = {"bigint": integer, "double": double}
    null_checks = ", ".join(
        f"{cast_by_type[data_type](raw_expr)} IS NULL"
        for data_type, raw_expr in cell_specs.values()
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS row_key, unnest({list(cell_specs)}) AS column_name,
        unnest([{", ".join(raw_expr for _, raw_expr in cell_specs.values())}]) AS cell_text,
        unnest([{null_checks}]) AS is_lost
    FROM {rows}"""


def _cell_spec(
    position: int, data_type: str = "double", na_as_null: bool = True
) -> tuple[str, str]:
    return data_type, (
        f"nullif(cells[{position}], 'NA')" if na_as_null else f"cells[{position}]"
    )


_AFFECTED_COUNT_CELL = ("bigint", "n_affected_samples")
_RECORD_NUMERIC_CELLS = {
    name: _cell_spec(
        position, data_type, name in ("max_pop_af", "closest_gene_dist", *SCORES)
    )
    for position, (name, data_type) in enumerate(VARIANT_FIELDS.items(), start=1)
    if data_type != "string"
}
_PAIR_ID = "pid || '_' || rec_id"
_NON_NUMERIC_QUERIES = (
    _non_numeric_cells_sql(
        "vars",
        "(SELECT var_dbid, fixed AS cells, entry_no FROM loaded_records) NATURAL JOIN manifest",
        "var_dbid",
        tot_aff=_AFFECTED_COUNT_CELL,
        **_RECORD_NUMERIC_CELLS,
    ),
    _non_numeric_cells_sql(
        "comphet",
        f"(FROM pair_lines {qualify_first_row(_PAIR_ID)}) JOIN manifest USING (entry_no)",
        _PAIR_ID,
        tot_aff=_AFFECTED_COUNT_CELL,
        num_aff=("bigint", "num_aff_text"),
    ),
    _non_numeric_cells_sql(
        "genes",
        f"(FROM gene_lines {qualify_first_row('gene')})",
        "gene",
        pli_exac=_cell_spec(8),
        pli_gnomad=_cell_spec(9),
        max_transcript_length=_cell_spec(10, "bigint"),
        gdi_score=_cell_spec(11),
        gdi_phred=_cell_spec(12),
        eds=_cell_spec(13),
        rvis=_cell_spec(14),
    ),
    _non_numeric_cells_sql(
        "genes_hpo",
        f"(FROM gene_lines {qualify_first_row('pid, gene')})",
        "pid || chr(9) || gene",
        gado_zscore=_cell_spec(3),
        exomiser_gene_pheno_score=_cell_spec(4),
    ),
    _non_numeric_cells_sql(
        "samples",
        f"(FROM people_lines {qualify_first_row('pid, sample_id')})",
        "pid || chr(9) || sample_id",
        sex=("bigint", "cells[5]"),
        affected=("bigint", "cells[6]"),
    ),
    _non_numeric_cells_sql(
        "families",
        f"(FROM manifest {qualify_first_row('pedigree', 'entry_no')})",
        "pedigree",
        n_all=("bigint", "n_all_samples"),
        n_affected=_AFFECTED_COUNT_CELL,
    ),
)

NON_NUMERIC_CELLS = f"""{PARSED_DELIVERY_CTE}
SELECT * EXCLUDE is_lost FROM ({" UNION ALL ".join(_NON_NUMERIC_QUERIES)})
WHERE is_lost AND cell_text IS NOT NULL"""
