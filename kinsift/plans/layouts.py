"""Build the tables of the wide, split and normalized store layouts from a delivery.

Each function takes a parsed delivery and returns one table without writing it. Lines are
deduplicated by key as raw text and cast afterwards, because the text is cheaper to shuffle and most
lines in cohort-wide tables are duplicates.

With ``as_written``, a table also gets a ``non_numbers`` column, which holds, by column name, the
raw text of the cells that were cast to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, inline, lit, max_by

from kinsift import schema
from kinsift.functions.cells import (
    MISSING,
    NUMBER_PATTERNS,
    family_scoped_id,
    try_cast_numeric,
)
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.operators.pairs import SIDES
from kinsift.plans.non_numbers import failed_casts_sql
from kinsift.schema import Table
from kinsift.sources.delivery import (
    GENE_FILE,
    LOAD_ORDER,
    PAIR_FILE,
    PEDIGREE_FILE,
    RANK_FILE,
    VARIANT_FILE,
    FileKind,
    ParsedDelivery,
    to_quarantine_rows,
)
from kinsift.sources.scratch import save

# String columns in which the wide layout converts NA to null; other strings are left unchanged.
NULLABLE_TEXT_COLUMNS = (
    "aa_change",
    "known_ids",
    "reg_id",
    "sup_comphet_mum",
    "sup_comphet_dad",
)


def families(manifest: DataFrame, as_written: bool = False) -> DataFrame:
    """Return one row per pedigree from its first manifest entry, even if its files are missing."""
    source_columns = {"n_all": "n_all_samples", "n_affected": "n_affected_samples"}
    count_exprs = {
        name: try_cast_numeric(source, "bigint")
        for name, source in source_columns.items()
    }
    return deduplicate_by_key(manifest, ["pedigree"], ["entry_no"]).selectExpr(
        "pedigree AS pid",
        *(f"{expr} AS {name}" for name, expr in count_exprs.items()),
        *[failed_casts_sql(source_columns, count_exprs)] * as_written,
    )


def samples(delivery: ParsedDelivery, as_written: bool = False) -> DataFrame:
    """Return samples and their parents, using the family id from the pedigree line itself."""
    lines = delivery.good(PEDIGREE_FILE, "pid", "sample_id")
    return _cast_to_table_schema(
        _deduplicate_lines(lines, schema.SAMPLES),
        PEDIGREE_FILE,
        schema.SAMPLES,
        as_written,
    )


def genes(delivery: ParsedDelivery, as_written: bool = False) -> DataFrame:
    """Return cohort-wide gene scores, taken from the first family that lists each gene."""
    lines = delivery.good(GENE_FILE, "gene")
    return _cast_to_table_schema(
        _deduplicate_lines(lines, schema.GENES), GENE_FILE, schema.GENES, as_written
    )


def compute_rank_percentiles(delivery: ParsedDelivery) -> DataFrame:
    """Convert each entry's gene ranks to ``gado_perc = 1 - rank / number of ranked lines``.

    If a gene is ranked more than once, its last line is used. The percentile is rounded to three
    decimals with integer arithmetic, so exact halves always round up.
    """
    lines = delivery.good(RANK_FILE, "gene", "gene_rank")
    ranks = lines.groupBy("entry_no", "pid", "gene", "n_ranked").agg(
        max_by(F.expr(try_cast_numeric("gene_rank", "bigint")), "line_no").alias(
            "gene_rank"
        )
    )
    thousandths = (
        "(2000 * (n_ranked - gene_rank % n_ranked) + n_ranked) div (2 * n_ranked)"
    )
    return ranks.selectExpr(
        *"entry_no pid gene gene_rank n_ranked".split(),
        f"({thousandths} - 1000d * (gene_rank div n_ranked)) / 1000 AS gado_perc",
    )


def family_gene_scores(delivery: ParsedDelivery, as_written: bool = False) -> DataFrame:
    """Return phenotype match scores per family and gene, with the same entry's rank percentile."""
    deduped = _deduplicate_lines(delivery.good(GENE_FILE, "gene"), schema.GENES_HPO)
    percentiles = compute_rank_percentiles(delivery).select(
        "entry_no", "gene", "gado_perc"
    )
    ranked = deduped.join(percentiles, ["entry_no", "gene"], "left")
    return _cast_to_table_schema(ranked, GENE_FILE, schema.GENES_HPO, as_written)


def get_record_lines(delivery: ParsedDelivery) -> DataFrame:
    """Return the valid variant lines with their cohort-wide record id as ``var_dbid``."""
    return delivery.good(VARIANT_FILE).withColumn(
        "var_dbid", F.expr(family_scoped_id("rec_id"))
    )


def wide_records(
    delivery: ParsedDelivery,
    table: Table = schema.VARS,
    place: Callable[[DataFrame], DataFrame] = lambda lines: lines,
    as_written: bool = False,
) -> DataFrame:
    """Return one row per family record, with its allele, scores, consequence and segregation counts.

    ``place`` can filter and repartition the deduplicated lines by id before their cells are parsed.
    """
    nullable_exprs = {
        name: f"nullif({VARIANT_FILE.cell(name)}, '{MISSING}')"
        for name in NULLABLE_TEXT_COLUMNS
    }
    lines = place(_deduplicate_lines(get_record_lines(delivery), table))
    return _cast_to_table_schema(
        lines, VARIANT_FILE, table, as_written, **nullable_exprs
    )


def pairs(delivery: ParsedDelivery, as_written: bool = False) -> DataFrame:
    """Return compound-heterozygous pairs, with pair and member ids scoped by family."""
    lines = delivery.good(PAIR_FILE, "rec_id")
    lines = lines.withColumn("var_dbid", F.expr(family_scoped_id("rec_id")))
    member_id_exprs = {side: family_scoped_id(PAIR_FILE.cell(side)) for side in SIDES}
    deduped = _deduplicate_lines(lines, schema.COMPHET)
    return _cast_to_table_schema(
        deduped, PAIR_FILE, schema.COMPHET, as_written, **member_id_exprs
    )


def genotypes(delivery: ParsedDelivery, with_text: bool = False) -> DataFrame:
    """Return one call per allele and sample, from the per-sample columns of the variant lines.

    ``with_text`` adds the raw values as ``gt_text`` and ``gq_text``, for sources using 0/1 notation.
    """
    lines = delivery.good(VARIANT_FILE)
    calls = lines.select(*LOAD_ORDER, "var_uniqueid", "pid", inline("calls"))
    return _deduplicate_lines(calls, schema.GENOS).selectExpr(
        "var_uniqueid",
        "sampleid",
        "pid",
        f"{try_cast_numeric('gt', 'bigint')} AS gt",
        f"{try_cast_numeric('gq', 'bigint')} AS gq",
        *(["gt AS gt_text", "gq AS gq_text"] if with_text else []),
    )


def split_calls(delivery: ParsedDelivery) -> DataFrame:
    """Return each record's family-level columns: consequence and segregation counts, no scores."""
    deduped = _deduplicate_lines(get_record_lines(delivery), schema.SPLIT_CALLS)
    return _cast_to_table_schema(deduped, VARIANT_FILE, schema.SPLIT_CALLS)


def split_scores(
    delivery: ParsedDelivery,
    table: Table = schema.SPLIT_SCORES,
    one_per_allele: bool = False,
) -> DataFrame:
    """Return each variant line's allele-level columns, deduplicated only if ``one_per_allele``."""
    lines = delivery.good(VARIANT_FILE)
    if one_per_allele:
        lines = deduplicate_by_key(lines, ["var_uniqueid"], LOAD_ORDER)
    return _cast_to_table_schema(lines, VARIANT_FILE, table)


def alleles(delivery: ParsedDelivery, table: Table = schema.ALLELES) -> DataFrame:
    """Return one row per allele, with frequencies and scores from the first family that has it."""
    return _cast_to_table_schema(
        _deduplicate_lines(_get_allele_lines(delivery), table), VARIANT_FILE, table
    )


def consequences(delivery: ParsedDelivery) -> DataFrame:
    """Return allele consequences on genes and regulatory elements, deduplicated cohort-wide."""
    lines = _get_allele_lines(delivery, "gene", "reg_id", "consequence")
    return _cast_to_table_schema(
        _deduplicate_lines(lines, schema.CONSEQUENCE), VARIANT_FILE, schema.CONSEQUENCE
    )


def resolve_pairs(delivery: ParsedDelivery) -> DataFrame:
    """Join valid pair lines to their members' allele ids and derive ``var_dbid`` from those ids.

    Each member resolves to the last valid line with its ``rec_id`` in the same entry's variant file.
    If there is no match, its allele id and the pair's ``var_dbid`` are null.
    """
    records = delivery.good(VARIANT_FILE)
    latest_records = deduplicate_by_key(
        records, ["entry_no", "rec_id"], [desc("line_no")]
    )
    allele_ids = save(latest_records.select("entry_no", "rec_id", "var_uniqueid")).rows
    lines = delivery.good(PAIR_FILE, *PAIR_FILE.cells).drop("calls", "var_uniqueid")
    for side in SIDES:
        member_alleles = allele_ids.toDF("entry_no", side, f"{side}_allele")
        lines = lines.join(member_alleles, ["entry_no", side], "left")
    return lines.withColumn(
        "var_dbid", F.expr("gene || '_' || v1_allele || '_' || v2_allele")
    )


def pair_members(resolved: DataFrame) -> DataFrame:
    """Explode the output of ``resolve_pairs`` to one row per cohort-wide pair and member allele."""
    member_col = explode(array("v1_allele", "v2_allele")).alias("single_var")
    return (
        resolved.filter("var_dbid IS NOT NULL")
        .select("var_dbid", "gene", member_col)
        .distinct()
    )


def unresolved_pairs(resolved: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return quarantine rows for the pair lines that reference an unknown record."""
    return to_quarantine_rows(
        resolved.filter("var_dbid IS NULL"), lit("unknown_member"), *extra_columns
    )


def segregation(
    delivery: ParsedDelivery, resolved: DataFrame | None = None
) -> DataFrame:
    """Return segregation counts per family and allele, including pairs if ``resolved`` is given."""
    candidate_table = schema.SEGREGATION.plus(
        entry_no="bigint", is_pair="boolean", line_no="bigint"
    )
    lines = _get_allele_lines(delivery)
    candidates = _cast_to_table_schema(
        lines, VARIANT_FILE, candidate_table, is_pair="false", comphet_aff="0L"
    )
    if resolved is not None:
        pair_candidates = resolved.filter("var_dbid IS NOT NULL").selectExpr(
            *schema.SEGREGATION.key,
            *LOAD_ORDER,
            "true AS is_pair",
            *[f"0L AS {name}" for name in schema.SEGREGATION_FIELDS],
            f"{try_cast_numeric('num_aff', 'bigint')} AS comphet_aff",
        )
        candidates = candidates.unionByName(pair_candidates)
    deduped = deduplicate_by_key(
        candidates, schema.SEGREGATION.key, ["entry_no", "is_pair", "line_no"]
    )
    return deduped.select(*schema.SEGREGATION.columns)


def _get_allele_lines(delivery: ParsedDelivery, *cell_names: str) -> DataFrame:
    return delivery.good(VARIANT_FILE, *cell_names).withColumnRenamed(
        "var_uniqueid", "var_dbid"
    )


def _deduplicate_lines(lines: DataFrame, table: Table) -> DataFrame:
    return deduplicate_by_key(lines, table.key, LOAD_ORDER)


def _cast_to_table_schema(
    lines: DataFrame,
    kind: FileKind,
    table: Table,
    as_written: bool = False,
    **overrides: str,
) -> DataFrame:
    """Select ``table``'s columns, preferring ``overrides``, then parsed cells, then input columns.

    All numeric cells of one type are cast in a single ``transform``. With one cast per cell, the
    generated code is too large for the JVM to JIT-compile and runs at a third of the speed.
    """
    cell_names = [name for name in table.columns if name in kind.cells]
    column_exprs, array_exprs = {name: kind.cell(name) for name in cell_names}, []
    for data_type in NUMBER_PATTERNS:
        if names_of_type := [
            name for name in cell_names if table.columns[name] == data_type
        ]:
            cells_sql = ", ".join(map(kind.cell, names_of_type))
            cast_expr = try_cast_numeric("cell", data_type)
            array_exprs.append(
                f"transform(array({cells_sql}), cell -> {cast_expr}) AS {data_type}s"
            )
            column_exprs |= {
                name: f"get({data_type}s, {index})"
                for index, name in enumerate(names_of_type)
            }
    column_exprs = {
        name: (column_exprs | overrides).get(name, name) for name in table.columns
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    if as_written:
        raw_exprs = {name: kind.cell(name) for name in cell_names} | {
            "tot_aff": "tot_aff_text"
        }
        numeric_names = [
            name for name in raw_exprs if table.columns.get(name) in NUMBER_PATTERNS
        ]
        select_exprs.append(
            failed_casts_sql(
                {name: raw_exprs[name] for name in numeric_names}, column_exprs
            )
        )
    return (
        lines.selectExpr("*", f"{kind.split('text', cell_names)} AS cells")
        .selectExpr("*", *array_exprs)
        .selectExpr(*select_exprs)
    )
