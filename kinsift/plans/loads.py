"""Jobs that load a delivery from the ``manifest`` and ``file_lines`` tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from kinsift import schema
from kinsift.plans import layouts
from kinsift.plans.loader import LoadStopped, insert_new_rows, load_delivery
from kinsift.plans.non_numbers import read_non_numeric_cells
from kinsift.schema import Table
from kinsift.session import run_concurrently
from kinsift.sources.delivery import (
    GENE_FILE,
    PAIR_FILE,
    PEDIGREE_FILE,
    RANK_FILE,
    VARIANT_FILE,
    Delivery,
    ParsedDelivery,
)
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store


def load_wide_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a full store in the wide layout used by the reports, and return its records."""
    return _load_store(spark, data_dir, out_dir, "wide").table(schema.VARS.name)


def load_wide_store_with_genotypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a full wide store with one call per allele and sample, and return the calls."""
    return _load_store(spark, data_dir, out_dir, "wide", genotypes=True).table(
        schema.GENOS.name
    )


def load_keeping_non_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a wide store that keeps non-numeric text in numeric columns, and return those cells."""
    store = Store(spark, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store, keep_non_numbers=True)
    return read_non_numeric_cells(store)


def load_split_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    genotypes: bool = False,
) -> DataFrame:
    """Load a full store that separates family calls from allele scores, and return the scores."""
    return _load_store(spark, data_dir, out_dir, "split", genotypes).table(
        schema.SPLIT_SCORES.name
    )


def load_normalized_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a full store with alleles deduplicated across the cohort, and return the alleles."""
    return _load_store(spark, data_dir, out_dir, "normalized").table(
        schema.ALLELES.name
    )


def resume_stopped_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_after_tables: int = 3,
) -> DataFrame:
    """Stop and resume a wide load, as after an outage, and return the records' main columns.

    The two runs share no state other than the store directory and the delivery.
    """
    initial_store = Store(spark, out_dir)
    with suppress(LoadStopped):
        load_delivery(
            Delivery.from_tables(spark, data_dir),
            initial_store,
            max_tables=stop_after_tables,
        )
    return load_wide_store(spark, data_dir, initial_store.folder.path).select(
        *"var_dbid var_uniqueid pid tot_aff gene consequence max_pop_af cadd_phredscore".split()
    )


def load_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the family table, which requires only the manifest."""
    rows = layouts.families(Store(spark, data_dir).table("manifest"))
    return _load_table(Store(spark, out_dir), schema.FAMILIES, rows)


@leaving_no_scratch()
def load_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load samples and their parents; lines with too few fields go to ``samples_set_aside``."""
    delivery = Delivery.from_tables(spark, data_dir).parse(PEDIGREE_FILE)
    rows = layouts.samples(delivery)
    return _load_table(
        Store(spark, out_dir), schema.SAMPLES, rows, delivery.bad_lines()
    )


@leaving_no_scratch()
def load_genes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cohort-wide gene scores from all families' gene files."""
    delivery = Delivery.from_tables(spark, data_dir).parse(GENE_FILE)
    return _load_table(Store(spark, out_dir), schema.GENES, layouts.genes(delivery))


def gene_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry's gene ranks to percentiles, which are comparable across families."""
    return layouts.compute_rank_percentiles(
        Delivery.from_tables(spark, data_dir).parse(RANK_FILE)
    )


@leaving_no_scratch()
def load_family_gene_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the per-family gene scores used for ranking in all reports."""
    delivery = Delivery.from_tables(spark, data_dir).parse(GENE_FILE, RANK_FILE)
    rows = layouts.family_gene_scores(delivery)
    return _load_table(Store(spark, out_dir), schema.GENES_HPO, rows)


@leaving_no_scratch()
def load_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load compound-heterozygous pairs with the schema used by the wide and split layouts."""
    delivery = Delivery.from_tables(spark, data_dir).parse(PAIR_FILE)
    return _load_table(Store(spark, out_dir), schema.COMPHET, layouts.pairs(delivery))


@leaving_no_scratch()
def normalized_consequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the normalized layout's allele consequences on genes and regulatory elements."""
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE)
    return _load_table(
        Store(spark, out_dir), schema.CONSEQUENCE, layouts.consequences(delivery)
    )


def normalized_segregation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load allele and pair segregation counts; unresolved pairs go to ``segregation_set_aside``."""
    return _load_from_pairs(
        spark, data_dir, out_dir, schema.SEGREGATION, layouts.segregation
    )


def normalized_pair_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cohort-wide pairs, one row per member; unresolved pairs go to ``comphet_set_aside``."""
    return _load_from_pairs(
        spark,
        data_dir,
        out_dir,
        schema.PAIR_MEMBERS,
        lambda _, pairs: layouts.pair_members(pairs),
    )


def _load_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    layout: str,
    genotypes: bool = False,
) -> Store:
    store = Store(spark, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store, layout, genotypes)
    return store


@leaving_no_scratch()
def _load_from_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table: Table,
    build: Callable[[ParsedDelivery, DataFrame], DataFrame],
) -> DataFrame:
    delivery = Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE, PAIR_FILE)
    with save(layouts.resolve_pairs(delivery)) as resolved:
        rows = build(delivery, resolved.rows)
        quarantined = layouts.unresolved_pairs(resolved.rows)
        return _load_table(Store(spark, out_dir), table, rows, quarantined)


def _load_table(
    store: Store, table: Table, rows: DataFrame, quarantined: DataFrame | None = None
) -> DataFrame:
    """Insert new ``rows`` into a table and return it; ``quarantined`` overwrites its quarantine table."""
    with store.update() as update:
        write_tasks = [lambda: insert_new_rows(update, table, rows)]
        if quarantined is not None:
            write_tasks.append(
                lambda: update.replace(f"{table.name}_set_aside", quarantined)
            )
        run_concurrently(store.spark, write_tasks)
    return store.table(table.name)
