"""Load a delivery into a store atomically and idempotently, keeping the first row per key."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from kinsift import schema
from kinsift.functions.cells import candidate_pids
from kinsift.functions.genotypes import raw_allele_count
from kinsift.plans import layouts, non_numbers
from kinsift.schema import LAYOUTS, NON_NUMBERS, StorageLayout, Table
from kinsift.session import run_concurrently
from kinsift.sources.delivery import Delivery, ParsedDelivery
from kinsift.sources.files import open_delivery
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store, Update, WriteResult

log = logging.getLogger(__name__)

# The ids of a delivery's families and samples are broadcast if there are at most this many.
MAX_BROADCAST_IDS = 500_000

# Metadata key marking a store whose tables are laid out for lookups, appends and joins.
SEARCHABLE = "searchable"

TableBuilders = dict[Table, Callable[..., DataFrame]]


class LoadStopped(Exception):
    """Raised when a load stops at its ``max_tables`` limit without committing."""


@dataclass(frozen=True)
class LoadResult:
    """The number of rows added to each table, and the delivery's ``file_report`` rows."""

    n_added: dict[str, int]
    file_report: DataFrame


def load_files(
    spark: SparkSession,
    index_path: str,
    out_dir: str,
    layout: str = "wide",
    genotypes: bool = False,
    base_dir: str | None = None,
    genotype_text: bool = False,
    searchable: bool = False,
    keep_non_numbers: bool = False,
    skip_damaged: bool = False,
) -> Store:
    """Load the families in an index file into the store at ``out_dir``, creating it if needed.

    A corrupt file fails the load unless ``skip_damaged`` is set, which quarantines the whole file in
    ``bad_lines``. See ``load_delivery`` for the other options.
    """
    store = Store(spark, out_dir)
    _validate_layout(
        store, layout, genotypes or genotype_text, searchable or keep_non_numbers
    )
    with open_delivery(spark, index_path, base_dir, skip_damaged) as delivery:
        options = (genotype_text, searchable, keep_non_numbers)
        load_delivery(delivery, store, layout, genotypes, None, *options)
    return store


@leaving_no_scratch()
def load_delivery(
    delivery: Delivery,
    store: Store,
    layout: str = "wide",
    genotypes: bool = False,
    max_tables: int | None = None,
    genotype_text: bool = False,
    searchable: bool = False,
    keep_non_numbers: bool = False,
) -> LoadResult:
    """Insert the delivery's rows with new keys into every table and commit all tables atomically.

    Existing rows are never updated, so reloading a delivery adds nothing. Invalid lines go to the
    ``bad_lines`` table; ``file_report`` has line counts for each family's files and flags missing
    files. ``genotype_text`` stores the genotypes with their raw text alongside the parsed numbers.

    Two options apply only to wide stores and persist for all later loads. A new ``searchable`` store
    supports many kinds of lookup, reads few files when checking for existing keys, and is ranked
    without shuffling ``genes_hpo``. ``keep_non_numbers`` keeps non-numeric text in numeric columns.

    A failed load commits nothing. When rerun on the same delivery, it reuses the tables it had
    already written. ``max_tables`` stops the load after that many additional tables by raising
    ``LoadStopped``, so a long load can be spread over several maintenance windows.
    """
    genotypes = genotypes or genotype_text
    keep_non_numbers = keep_non_numbers or store.has(NON_NUMBERS.name)
    _validate_layout(store, layout, genotypes, searchable or keep_non_numbers)
    if searchable and store.has(schema.VARS.name) and not store.notes.get(SEARCHABLE):
        raise ValueError(
            f"{store.folder.path} isn't searchable; compact_store can make it so"
        )
    parsed = delivery.parse()
    if parsed.n_absent_files:
        log.warning(
            "%d listed files are absent; see file_report", parsed.n_absent_files
        )
    label_suffix = "-genotypes" * genotypes + "-text" * genotype_text
    label_suffix += "-searchable" * searchable + "-cells" * keep_non_numbers
    label = f"load-{layout}{label_suffix}-{parsed.fingerprint}"
    n_added: dict[str, int] = {}
    if store.label != label:
        with parsed.staged() as staged, store.update(label) as update:
            if searchable:
                update.notes[SEARCHABLE] = True
            builders = _get_table_builders(
                staged, layout, genotypes, genotype_text, keep_non_numbers
            )
            n_added = _write_tables(staged, update, builders, max_tables)
            update.notes["layout"] = layout
    log.info("version %d of %s: added %s", store.version, store.folder.path, n_added)
    report = store.table(schema.FILE_REPORT.name).filter(
        col("delivery") == parsed.fingerprint
    )
    return LoadResult(n_added, report)


def insert_new_rows(
    update: Update,
    table: Table,
    rows: DataFrame,
    delivery: ParsedDelivery | None = None,
) -> WriteResult:
    """Append the rows whose key is not already stored, creating the table if needed."""
    return _append(update, table, unknown_rows(update, table, rows, delivery))


def unknown_rows(
    update: Update,
    table: Table,
    rows: DataFrame,
    delivery: ParsedDelivery | None = None,
) -> DataFrame:
    """Return the rows whose key is not already stored, partitioned for writing to ``table``."""
    storage_spec = _get_storage_spec(update, table)
    if table.key and update.has(table.name):
        existing_keys = update.near(table.name, rows, table.key).select(*table.key)
        if delivery:
            existing_keys = prune_to_delivery(existing_keys, table, delivery)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
        rows = rows.join(existing_keys.hint("merge"), list(table.key), "left_anti")
    return table.arranged(rows) if table.filed_by and not storage_spec else rows


def prune_to_delivery(
    existing_keys: DataFrame, table: Table, delivery: ParsedDelivery
) -> DataFrame:
    """Filter existing keys to the delivery's families or samples, if few enough to broadcast.

    A small delivery then only scans a large store's keys instead of shuffling them.
    """
    if delivery.n_arrived_files + delivery.n_genotype_columns > MAX_BROADCAST_IDS:
        return existing_keys
    non_empty_files = delivery.files.filter("n_lines > 0")
    if table.name == schema.GENOS.name:
        existing_id_expr = "sampleid"
        delivery_id_expr = "explode(samples.sampleid)"
    elif table in (schema.VARS, schema.SPLIT_CALLS, schema.COMPHET):
        existing_id_expr = f"explode({candidate_pids('var_dbid')})"
        delivery_id_expr = "pid"
    elif table in (schema.GENES_HPO, schema.SEGREGATION):
        existing_id_expr, delivery_id_expr = "pid", "pid"
    else:
        return existing_keys
    delivery_ids = broadcast(
        non_empty_files.selectExpr(f"{delivery_id_expr} AS _owner")
    )
    keys_with_owner = existing_keys.selectExpr("*", f"{existing_id_expr} AS _owner")
    return keys_with_owner.join(delivery_ids, "_owner", "left_semi").drop("_owner")


def count_rows_per_family(store: Store) -> DataFrame:
    """Count the records, pairs, scored genes and samples of each family in a wide store."""
    tables = {
        "n_records": "vars",
        "n_pairs": "comphet",
        "n_genes": "genes_hpo",
        "n_samples": "samples",
    }
    counts = store.table("families").select("pid")
    for column, table_name in tables.items():
        family_counts = (
            store.table(table_name).groupBy("pid").agg(count("*").alias(column))
        )
        counts = counts.join(family_counts, "pid", "left")
    return counts.fillna(0)


def read_raw_calls(store: Store) -> DataFrame:
    """Read calls from a store with raw genotype text, parsing ``copies`` from either notation."""
    return (
        store.table("genos").withColumn("copies", raw_allele_count()).drop("gt", "gq")
    )


def _get_storage_spec(update: Update, table: Table) -> StorageLayout | None:
    """Return the table's current storage layout, or the one to use if this transaction creates it."""
    if update.has(table.name):
        return update.filing(table.name)
    return table.searchable if update.notes.get(SEARCHABLE) else None


def _append(update: Update, table: Table, rows: DataFrame) -> WriteResult:
    if rows.columns != list(table.columns):
        rows = rows.select(*table.columns)
    return update.append(
        table.name, rows, table.lookup, _get_storage_spec(update, table)
    )


def _validate_layout(
    store: Store, layout: str, genotypes: bool, requires_wide: bool
) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {', '.join(LAYOUTS)}, not {layout}")
    if genotypes and schema.GENOS not in LAYOUTS[layout]:
        raise ValueError(f"the {layout} layout holds no genotypes")
    if requires_wide and layout != "wide":
        raise ValueError("only a wide store can be searchable or keep its non-numbers")
    if (existing_layout := store.notes.get("layout", layout)) != layout:
        raise ValueError(
            f"{store.folder.path} has the {existing_layout} layout, not the {layout} one"
        )


def _get_table_builders(
    delivery: ParsedDelivery,
    layout: str,
    genotypes: bool,
    genotype_text: bool,
    as_written: bool,
) -> TableBuilders:
    """Map each table to be written to the function that builds its rows."""
    builders: TableBuilders = {
        schema.VARS: partial(layouts.wide_records, as_written=as_written),
        schema.SPLIT_CALLS: layouts.split_calls,
        schema.SPLIT_SCORES: layouts.split_scores,
        schema.ALLELES: layouts.alleles,
        schema.CONSEQUENCE: layouts.consequences,
        schema.COMPHET: partial(layouts.pairs, as_written=as_written),
        schema.GENOS: layouts.genotypes,
        schema.GENOS_WITH_TEXT: partial(layouts.genotypes, with_text=True),
        schema.GENES_HPO: partial(layouts.family_gene_scores, as_written=as_written),
        schema.GENES: partial(layouts.genes, as_written=as_written),
        schema.SAMPLES: partial(layouts.samples, as_written=as_written),
        schema.FAMILIES: lambda parsed: layouts.families(parsed.manifest, as_written),
    }
    tables = [
        table for table in LAYOUTS[layout] if genotypes or table is not schema.GENOS
    ]
    if genotype_text:
        tables[tables.index(schema.GENOS)] = schema.GENOS_WITH_TEXT
    if schema.PAIR_MEMBERS in tables:
        resolved = save(layouts.resolve_pairs(delivery)).rows
        builders[schema.SEGREGATION] = partial(layouts.segregation, resolved=resolved)
        builders[schema.PAIR_MEMBERS] = lambda _: layouts.pair_members(resolved)
        builders[schema.UNRESOLVED_PAIRS] = partial(
            _with_delivery_fingerprint, layouts.unresolved_pairs(resolved)
        )
        tables.append(schema.UNRESOLVED_PAIRS)
    return {table: builders[table] for table in tables}


def _write_tables(
    delivery: ParsedDelivery,
    update: Update,
    builders: TableBuilders,
    max_tables: int | None,
) -> dict[str, int]:
    """Write the tables concurrently, skipping keyless ones if the delivery was already loaded."""
    loaded_fingerprints = update.notes.setdefault("deliveries", [])
    is_new_delivery = delivery.fingerprint not in loaded_fingerprints
    tables = [table for table in builders if table.key or is_new_delivery]
    n_added: dict[str, int] = {}
    rows_with_raw_text: dict[Table, DataFrame] = {}

    def write_table(table: Table) -> None:
        filter_new_rows = partial(unknown_rows, update, table, delivery=delivery)
        build = builders[table]
        rows = (
            build(delivery, place=filter_new_rows)
            if table is schema.VARS
            else filter_new_rows(build(delivery))
        )
        if non_numbers.NON_NUMERIC_COLUMN in rows.columns:
            rows = rows_with_raw_text[table] = save(rows).rows
        n_added[table.name] = _append(update, table, rows).n_rows

    def write_audit_tables() -> None:
        bad_lines = insert_new_rows(
            update,
            schema.BAD_LINES,
            _with_delivery_fingerprint(delivery.bad_lines(), delivery),
        )
        line_counts = delivery.line_counts(bad_lines.rows)
        insert_new_rows(
            update,
            schema.FILE_REPORT,
            _with_delivery_fingerprint(line_counts, delivery),
        )

    if max_tables is not None:
        pending = [table for table in tables if not update.has_finished(table.name)]
        if len(pending) > max_tables:
            run_concurrently(
                update.spark,
                [partial(write_table, table) for table in pending[:max_tables]],
            )
            raise LoadStopped(
                f"{len(pending) - max_tables} tables are still to be written"
            )
    write_tasks = [partial(write_table, table) for table in tables]
    if is_new_delivery:
        loaded_fingerprints.append(delivery.fingerprint)
        write_tasks.append(write_audit_tables)
    run_concurrently(update.spark, write_tasks)
    if rows_with_raw_text:
        _append(
            update, NON_NUMBERS, non_numbers.build_side_table_rows(rows_with_raw_text)
        )
    return n_added


def _with_delivery_fingerprint(rows: DataFrame, delivery: ParsedDelivery) -> DataFrame:
    return rows.withColumn("delivery", lit(delivery.fingerprint))
