"""Lookup and export jobs: table copies clustered for selective queries, and one file per family."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from kinsift.arguments import ensure_list
from kinsift.functions.cells import MISSING
from kinsift.functions.genotypes import AFFECTED, MIN_QUALITY, UNAFFECTED, is_carrier
from kinsift.functions.predicates import has_consequence, is_rare
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, SEVERE_CONSEQUENCES, Limits
from kinsift.operators.numbering import with_row_number
from kinsift.operators.skew import materialize_for_join
from kinsift.plans.genetics import FAMILY_ALLELE_KEY, PERSON_KEY, get_affected_status
from kinsift.schema import GENOS, VARS, Table
from kinsift.session import run_concurrently
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.sinks import write_text_files
from kinsift.sources.store import Store, Update, read_tables

FAMILY_FILES = "family_variant_files"
FAMILY_FILE_COLUMNS = ("var_dbid", "var_uniqueid", "gene", "consequence")


def write_clustered(
    txn: Update, table: Table, rows: DataFrame, lookup: Sequence[str]
) -> DataFrame:
    """Rewrite a table clustered by the ``lookup`` columns, so each value spans the fewest files."""
    lookup = ensure_list(lookup)
    return txn.replace(table.name, table.arranged(rows, lookup), lookup).rows


def find_gene_carriers(
    records: DataFrame,
    calls: DataFrame,
    samples: DataFrame,
    gene: str,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return confident carrier calls of a gene's rare alleles, with consequences and affected status.

    A gene's allele IDs share a prefix, so pushing their range down to the scan skips most of ``calls``.
    """
    rare_records = records.filter((col("gene") == gene) & is_rare(limits))
    min_id, max_id = rare_records.agg(
        F.min("var_uniqueid"), F.max("var_uniqueid")
    ).first()
    alleles = rare_records.groupBy(*FAMILY_ALLELE_KEY).agg(
        sort_array(collect_set("consequence")).alias("consequences")
    )
    return (
        calls.filter(col("var_uniqueid").between(min_id, max_id) & is_carrier())
        .join(alleles, FAMILY_ALLELE_KEY)
        .join(get_affected_status(samples), PERSON_KEY, "left")
        .select(*GENOS.columns, "consequences", "affected")
    )


def family_file_name(pid: Column) -> Column:
    """Return a name that is safe on any file system and unique even if IDs differ only in case."""
    sanitized_id = substring(regexp_replace(pid, "[^A-Za-z0-9_-]", "_"), 1, 64)
    return concat_ws("-", sanitized_id, substring(sha2(pid, 256), 1, 20))


def build_family_file_lines(records: DataFrame, calls: DataFrame) -> DataFrame:
    """Build each family's header and record lines, as ``pid``, ``line_no`` and ``line_text``.

    Each record line includes its genotypes. No aggregation collects more than one line of data, and
    the numbering of a family's lines is distributed across tasks.
    """
    records = records.select("pid", *FAMILY_FILE_COLUMNS)
    sample_ids = sort_array(collect_list("sampleid")).alias("samples")
    numbered_records, families = run_concurrently(
        records.sparkSession,
        [
            lambda: with_row_number(records, "pid", ["var_dbid"], "nth"),
            lambda: save(
                calls.select(*PERSON_KEY).distinct().groupBy("pid").agg(sample_ids)
            ).rows,
        ],
    )
    quoted_names = ", ".join(f"'{name}'" for name in FAMILY_FILE_COLUMNS)
    headers = (
        numbered_records.filter("nth = 1")
        .join(families, "pid", "left")
        .selectExpr(
            "pid",
            "nth AS line_no",
            f"concat_ws('\\t', {quoted_names}, transform(samples, id -> 'GT_' || id)) AS line_text",
        )
    )
    fixed_cells_sql = f"concat_ws('\\t', {', '.join(FAMILY_FILE_COLUMNS)})"
    padding_sql = _missing_cells_sql("coalesce(n_samples, 0) - coalesce(n_cells, 0)")
    exported_calls = calls.join(records, FAMILY_ALLELE_KEY, "left_semi")
    lines = (
        numbered_records.join(
            families.selectExpr("pid", "size(samples) AS n_samples"), "pid", "left"
        )
        .join(
            materialize_for_join(_build_genotype_cells(exported_calls, families)),
            FAMILY_ALLELE_KEY,
            "left",
        )
        .selectExpr(
            "pid",
            "nth + 1",
            f"{fixed_cells_sql} || coalesce(cells, '') || {padding_sql}",
        )
    )
    return headers.union(lines)


def write_family_files(lines: DataFrame, folder: str) -> None:
    """Write each family's lines in order to ``<family_file_name>.tsv`` in ``folder``."""
    file_name = concat(family_file_name(col("pid")), lit(".tsv"))
    write_text_files(lines.withColumn("file_path", file_name), folder)


def clustered_carrier_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gene: str = "VHL",
    record_lookup: Sequence[str] = ("gene",),
    call_lookup: Sequence[str] = ("var_uniqueid",),
) -> DataFrame:
    """Cluster records and calls for selective lookups, then query them for a gene's carriers."""
    source = Store(spark, data_dir)
    records, calls = _get_clustered_tables(
        source, Store(spark, out_dir), record_lookup, call_lookup
    )
    return find_gene_carriers(records, calls, source.table("samples"), gene)


def gene_knockout_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_quality: int = MIN_QUALITY,
) -> DataFrame:
    """Cluster the tables by frequency and genotype, then count homozygous knockouts per gene.

    Knockouts in unaffected samples are evidence against the gene as a recessive candidate.
    """
    source = Store(spark, data_dir)
    records, calls = _get_clustered_tables(
        source, Store(spark, out_dir), ["max_pop_af"], ["gt", "gq"]
    )
    lof_alleles = records.filter(
        is_rare(limits) & has_consequence(SEVERE_CONSEQUENCES)
    ).select(*FAMILY_ALLELE_KEY, "gene")
    status = coalesce("affected", lit(0))
    status_conditions = {
        "n_affected": status == AFFECTED,
        "n_unaffected": status == UNAFFECTED,
        "n_unknown": ~status.isin(AFFECTED, UNAFFECTED),
    }
    return (
        calls.filter((col("gt") == 2) & (col("gq") >= min_quality))
        .join(lof_alleles.distinct(), FAMILY_ALLELE_KEY)
        .join(get_affected_status(source.table("samples")), PERSON_KEY, "left")
        .groupBy("gene")
        .agg(
            count_distinct("var_uniqueid").alias("n_alleles"),
            count_distinct("pid").alias("n_families"),
            *(
                count_distinct(when(condition, True), *PERSON_KEY).alias(name)
                for name, condition in status_conditions.items()
            ),
        )
    )


@leaving_no_scratch()
def export_family_variant_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Export one file of rare records per family, with a column per sample, and return the lines."""
    records, calls = read_tables(spark, data_dir, "vars", "genos")
    with Store(spark, out_dir).update() as txn:
        rows = build_family_file_lines(records.filter(is_rare(limits)), calls)
        lines = txn.replace(FAMILY_FILES, rows).rows
        txn.export(FAMILY_FILES, partial(write_family_files, lines))
    return lines


def _get_clustered_tables(
    source: Store,
    store: Store,
    record_lookup: Sequence[str],
    call_lookup: Sequence[str],
) -> list[DataFrame]:
    """Return records and calls clustered for these lookups, copying only if the source is not."""

    def ensure_clustered(table: Table, lookup: Sequence[str]) -> DataFrame:
        rows = source.table(table.name)
        layout = source.filing(table.name)
        if layout and ensure_list(lookup) in layout.curve:
            return rows
        return write_clustered(txn, table, rows, lookup)

    with store.update() as txn:
        tasks = [
            partial(ensure_clustered, VARS, record_lookup),
            partial(ensure_clustered, GENOS, call_lookup),
        ]
        return run_concurrently(store.spark, tasks)


def _build_genotype_cells(calls: DataFrame, families: DataFrame) -> DataFrame:
    """Build the ``n_cells`` genotype cells per family and allele, up to the last called sample."""
    sample_positions = families.select(
        "pid", posexplode("samples").alias("place", "sampleid")
    )
    padding_sql = _missing_cells_sql(
        "call.place - coalesce(get(calls, nth - 1).place, -1) - 1"
    )
    return (
        calls.filter("gt IS NOT NULL")
        .join(sample_positions, PERSON_KEY)
        .groupBy(*FAMILY_ALLELE_KEY)
        .agg(sort_array(collect_list(struct("place", "gt"))).alias("calls"))
        .selectExpr(
            *FAMILY_ALLELE_KEY,
            f"array_join(transform(calls, (call, nth) -> {padding_sql} || '\\t' || call.gt), '') AS cells",
            "element_at(calls, -1).place + 1 AS n_cells",
        )
    )


def _missing_cells_sql(count_expr: str) -> str:
    return f"repeat('\\t{MISSING}', {count_expr})"
