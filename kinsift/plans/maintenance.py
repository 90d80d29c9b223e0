"""Maintenance jobs for a wide store: merging deliveries, replacing families and cleaning values.

Each job operates on the store at ``out_dir``. Missing tables are initialized as copies of those in
``data_dir``, without rewriting any data or modifying ``data_dir``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    when,
)

from kinsift import schema
from kinsift.arguments import ensure_list
from kinsift.functions import predicates as P
from kinsift.functions.quoting import quoted_name
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.plans import layouts, non_numbers, reports, screening
from kinsift.plans.loader import SEARCHABLE, load_delivery
from kinsift.plans.screening import SCREENS, Cohort
from kinsift.session import run_concurrently
from kinsift.sources.delivery import (
    GENE_FILE,
    PAIR_FILE,
    PEDIGREE_FILE,
    VARIANT_FILE,
    Delivery,
    ParsedDelivery,
)
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store, Update

log = logging.getLogger(__name__)

# Columns, by table, in which an empty string always means a missing value.
NULLABLE_COLUMNS = {
    "vars": (
        "sup_comphet_mum",
        "sup_comphet_dad",
        "max_pop_af",
        "closest_gene_dist",
        *schema.SCORES,
    ),
    "genes": tuple(
        name for name in schema.GENES.columns if name not in schema.GENES.key
    ),
    "genes_hpo": ("gado_zscore", "exomiser_gene_pheno_score", "gado_perc"),
}

# SQL expressions, by table, for the number of incoming rows per row of the file report.
_INCOMING_ROW_COUNT_EXPRS = {
    "vars": f"if({VARIANT_FILE.selector}, n_good, 0)",
    "comphet": f"if({PAIR_FILE.selector}, n_good, 0)",
    "genos": f"if({VARIANT_FILE.selector}, n_good * n_genotype_columns, 0)",
    "families": f"if({PEDIGREE_FILE.selector}, 1, 0)",
    "samples": f"if({PEDIGREE_FILE.selector}, n_good, 0)",
    "genes_hpo": f"if({GENE_FILE.selector}, n_good, 0)",
    "genes": f"if({GENE_FILE.selector}, n_good, 0)",
}

_CHANGE_LOG_COLUMNS = ("var_uniqueid", "max_pop_af", "cadd_phredscore")
RECORD_CHANGES = "record_changes"
_LAST_REPLACEMENT = "last replacement"
_PRESERVED_METADATA_KEYS = ("layout", SEARCHABLE)

# Deduplicate within each family, keeping the first record and ignoring cross-family id collisions.
_FAMILY_RECORDS = replace(schema.VARS, key=("pid", "rec_id"))

# Key column of each table, across all layouts, that references alleles or cohort-wide pairs.
_ALLELE_COLUMNS = dict.fromkeys(
    (schema.VARS, schema.SPLIT_CALLS, schema.SPLIT_SCORES, schema.VARIANT_REVIEWS),
    "var_uniqueid",
) | dict.fromkeys(
    (schema.SEGREGATION, schema.ALLELES, schema.CONSEQUENCE, schema.PAIR_MEMBERS),
    "var_dbid",
)


def ensure_working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Store:
    """Return the store at ``out_dir`` after copying any missing wide tables from ``data_dir``."""
    store = Store(spark, out_dir)
    with store.update() as update:
        _copy_cohort_tables(update, Store(spark, data_dir))
    return store


def count_table_rows(
    tables: Mapping[str, DataFrame], column: str = "n_rows"
) -> DataFrame:
    """Return one row per ``table_name`` with that table's row count."""
    counts = [
        df.agg(count("*").alias(column)).select(lit(name).alias("table_name"), column)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def null_markers(update: Update, table: schema.Table, markers: Sequence[str]) -> None:
    """Replace ``markers`` with null in the table's string-typed ``NULLABLE_COLUMNS``.

    All columns are cleaned in a single rewrite, which is skipped if the table contains no markers.
    """
    df, markers = update.table(table.name), ensure_list(markers)
    string_columns = [
        name for name in NULLABLE_COLUMNS[table.name] if (name, "string") in df.dtypes
    ]
    has_marker = reduce(
        or_, [col(name).isin(*markers) for name in string_columns], lit(False)
    )
    if string_columns and not df.filter(has_marker).isEmpty():
        lookup_columns = [name for name in table.lookup if name in df.columns]
        cleaned_df = df.replace(dict.fromkeys(markers), subset=string_columns)
        update.replace(
            table.name, cleaned_df, lookup_columns, update.filing(table.name)
        )


def get_latest_entries(parsed: ParsedDelivery) -> tuple[DataFrame, ParsedDelivery]:
    """Return each family's latest entry with a valid variant line, and the delivery filtered to them."""
    latest_df = (
        parsed.good(VARIANT_FILE)
        .groupBy("pid")
        .agg(F.max("entry_no").alias("entry_no"))
    )
    entries_df = save(latest_df).rows
    return entries_df, replace(
        parsed, lines=parsed.lines.join(entries_df, "entry_no", "left_semi")
    )


@leaving_no_scratch()
def replace_families(delivery: Delivery, store: Store) -> DataFrame:
    """Replace each delivered family's records and pairs, and return the record-level changes.

    The changes are also appended to the ``record_changes`` table, and all three tables are
    committed atomically. Replaying the store's last delivery only returns its existing change log.
    """
    parsed = delivery.parse(VARIANT_FILE, PAIR_FILE)
    idempotency_key = [parsed.fingerprint, len(store.notes.get("deliveries", []))]
    if store.notes.get(_LAST_REPLACEMENT, {}).get("occasion") != idempotency_key:
        entries_df, latest = get_latest_entries(parsed)
        old = store.table("vars").join(entries_df, "pid", "left_semi")
        with store.update() as update:
            upsert = partial(update.upsert, key=["pid"], replacing=entries_df)
            records_df = layouts.wide_records(latest, _FAMILY_RECORDS)
            pairs_df = layouts.pairs(latest)
            new, _ = run_concurrently(
                store.spark,
                [
                    partial(upsert, table.name, table.arranged(df), lookup=table.lookup)
                    for table, df in (
                        (schema.VARS, records_df),
                        (schema.COMPHET, pairs_df),
                    )
                ],
            )
            if update.has(schema.NON_NUMBERS.name):
                _upsert_non_numeric_cells(update, latest, entries_df)
            audit_columns = {
                "delivery": lit(parsed.fingerprint),
                "version": lit(store.version + 1),
            }
            update.append(
                RECORD_CHANGES, _diff_records(old, new.rows).withColumns(audit_columns)
            )
            update.notes[_LAST_REPLACEMENT] = {
                "occasion": idempotency_key,
                "version": store.version + 1,
            }
    is_last_replacement = col("version") == store.notes[_LAST_REPLACEMENT]["version"]
    return (
        store.table(RECORD_CHANGES)
        .filter(is_last_replacement)
        .drop("delivery", "version")
    )


def append_delivery_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the store, inserting new keys only; return row counts per table."""
    store = ensure_working_copy(spark, data_dir, out_dir)
    empty_df = spark.range(0)
    before = {
        name: store.table(name) if store.has(name) else empty_df
        for name in _INCOMING_ROW_COUNT_EXPRS
    }
    result = load_delivery(Delivery.from_tables(spark, data_dir), store, genotypes=True)
    count_structs = [
        f"struct('{name}' AS table_name, coalesce(sum({count_expr}), 0) AS n_offered, "
        f"{result.n_added.get(name, 0)}L AS n_added)"
        for name, count_expr in _INCOMING_ROW_COUNT_EXPRS.items()
    ]
    after = {name: store.table(name) for name in _INCOMING_ROW_COUNT_EXPRS}
    count_dfs = [
        result.file_report.selectExpr(f"inline(array({', '.join(count_structs)}))"),
        count_table_rows(before, "n_before"),
        count_table_rows(after, "n_after"),
    ]
    columns = ("n_before", "n_offered", "n_added", "n_after")
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    return combined_df.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in columns]
    )


def append_to_searchable_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into a searchable copy of the store; return row counts per table.

    The first run rewrites the store if it isn't searchable yet. Key lookups then read only the
    partitions of the delivery's families and samples, but the row counts still scan all files.
    """
    store = ensure_working_copy(spark, data_dir, out_dir)
    if not store.notes.get(SEARCHABLE):
        compact_store(spark, store.folder.path, store.folder.path, searchable=True)
    return append_delivery_to_store(spark, data_dir, store.folder.path)


def replace_redelivered_families(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored rows of families in a re-annotated delivery; return the change log."""
    store = ensure_working_copy(spark, data_dir, out_dir)
    return replace_families(Delivery.from_tables(spark, data_dir), store)


def null_blank_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    markers: Sequence[str] = ("",),
) -> DataFrame:
    """Convert missing values stored as empty strings to null; return the records' main columns.

    Scores stored as strings are cleaned too; numeric-typed columns need no cleaning.
    """
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    tables = [schema.INPUT_TABLES[name] for name in NULLABLE_COLUMNS]
    with store.update() as update:
        _copy_cohort_tables(update, source, inspected=NULLABLE_COLUMNS)
        run_concurrently(
            spark, [partial(null_markers, update, table, markers) for table in tables]
        )
    return store.table("vars").select(
        *"var_dbid pid aa_change sup_comphet_mum sup_comphet_dad".split(),
        *"max_pop_af closest_gene_dist cadd_phredscore".split(),
    )


def compact_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    searchable: bool = False,
) -> DataFrame:
    """Compact a store's tables into evenly sized, sorted files; return row counts per table.

    Run this after many small deliveries, replacements or streaming micro-batches, each of which
    writes its own files. ``out_dir`` may equal ``data_dir``; otherwise it receives all tables and
    metadata. A wide store can be made ``searchable``. A store that is already searchable stays
    searchable and is repartitioned for its new size.
    """
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    metadata = source.notes | store.notes | ({SEARCHABLE: True} if searchable else {})
    if searchable and metadata.get("layout", "wide") != "wide":
        raise ValueError("only a wide store can be searchable")
    layout_tables = {
        table.name: table for table in schema.LAYOUTS[metadata.get("layout", "wide")]
    }

    def compact_table(name: str) -> None:
        df = update.table(name)
        table = layout_tables.get(name, schema.Table(name, {}))
        lookup_columns = update.lookup(name) or table.lookup
        sort_columns = (
            table.filed_by
            if table.filed_by and tuple(lookup_columns) == table.lookup
            else lookup_columns
        )
        partition_spec = (
            metadata.get(SEARCHABLE) and table.searchable
        ) or update.filing(name)
        if not partition_spec:
            df = (
                table.arranged(df, sort_columns)
                if sort_columns
                else df.hint("rebalance")
            )
        update.rewrite(name, df, lookup_columns, partition_spec)

    with store.update() as update:
        update.adopt(source, source.table_names() if source.version else layout_tables)
        run_concurrently(
            spark, [partial(compact_table, name) for name in update.table_names()]
        )
        update.notes.update(metadata)
    return count_table_rows({name: store.table(name) for name in store.table_names()})


@leaving_no_scratch()
def reanalysis_candidate_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """List the recessive and de novo candidates that redelivered families gain or lose.

    ``in_both`` distinguishes a variant whose annotation changed from one that was called only in
    the stored data or only in the new delivery.
    """
    source = Store(spark, data_dir)
    entries_df, latest = get_latest_entries(
        Delivery.from_tables(spark, data_dir).parse(VARIANT_FILE)
    )
    families_df = source.table("families").join(entries_df, "pid", "left_semi")
    records_by_side = {
        "lost": source.table("vars"),
        "gained": layouts.wide_records(latest, _FAMILY_RECORDS),
    }
    labeled_dfs = [
        df.withColumn("side", lit(side)) for side, df in records_by_side.items()
    ]
    model_filters = {
        "recessive": P.is_recessive(),
        "denovo": P.is_de_novo(limits) & P.is_trio_or_larger(limits),
    }
    matching_sides = [
        collect_set(when(P.is_rare(limits) & condition, col("side"))).alias(model)
        for model, condition in model_filters.items()
    ]
    candidate_key = ["pid", "gene", "var_uniqueid"]
    changes_df = (
        reduce(DataFrame.unionByName, labeled_dfs)
        .join(families_df, "pid")
        .groupBy(*candidate_key)
        .agg((size(collect_set("side")) == 2).alias("in_both"), *matching_sides)
        .unpivot([*candidate_key, "in_both"], list(model_filters), "model", "sides")
        .filter(size("sides") == 1)
        .join(source.table("genes_hpo"), ["pid", "gene"], "left")
        .selectExpr(
            *candidate_key, "model", "sides[0] AS change_type", "in_both", "gado_perc"
        )
    )
    with Store(spark, out_dir).update() as update:
        return update.replace("candidate_changes", changes_df).rows


@leaving_no_scratch()
def withdraw_families(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pids: Sequence[str] | None = None,
    study: str = "VHL",
) -> DataFrame:
    """Copy a store, excluding the families in ``pids`` or else a whole study; return removal counts.

    Reviews of alleles found only in these families are also removed, as they could identify them.
    For the same reason, the cohort-wide tables of a split or normalized store keep only alleles
    found in a remaining family. The copy has the source's layout and all its columns, but shares no
    files with it and omits its reports and logs. The target must be a new store, since earlier
    versions would retain the rows, unless there is nothing left to remove from it.
    """
    store = Store(spark, out_dir)
    source = store if store.version else Store(spark, data_dir)
    layout = schema.LAYOUTS[source.notes.get("layout", "wide")]
    tables = (*layout, schema.NON_NUMBERS, schema.VARIANT_REVIEWS)
    before = {
        t: source.table(t.name, inspect=True) for t in tables if source.has(t.name)
    }
    is_withdrawn = (
        P.in_study(study) if pids is None else col("pid").isin(ensure_list(pids))
    )
    after = _exclude_families(before, stays=~coalesce(is_withdrawn, lit(False)))

    def write_and_count(table: schema.Table) -> tuple[str, int, int, int]:
        n_before = before[table].count()
        retained_df = after[table]
        partition_spec = source.filing(table.name)
        if not store.version:
            n_after = update.create(
                table.name, retained_df, table.lookup, partition_spec
            ).n_rows
        elif (n_after := retained_df.count()) < n_before:
            raise ValueError(
                f"{store.folder.path} would keep the rows in its earlier versions"
            )
        return table.name, n_before, n_before - n_after, n_after

    with store.update() as update:
        counts = run_concurrently(
            spark, [partial(write_and_count, table) for table in before]
        )
        update.notes |= {
            k: source.notes[k] for k in _PRESERVED_METADATA_KEYS if k in source.notes
        }
    if not any(n_removed for _, _, n_removed, _ in counts):
        log.warning("no row of %s belongs to a withdrawn family", source.folder.path)
    columns = ["table_name", "n_before", "n_removed", "n_after"]
    return spark.createDataFrame(pa.table(list(zip(*counts)), columns))


def delivery_to_recessive_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load a delivery and publish its three recessive reports; return the records by screen."""
    store = Store(spark, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store)
    cohort = Cohort.of(store, limits)
    with store.update() as update:
        rare_df = cohort.rare_records()
        writes = [
            partial(screening.RECESSIVE.publish, update, screen, cohort)
            for screen in SCREENS
        ]
        writes.append(
            partial(update.replace, reports.RARE_RECORDS, rare_df, schema.VARS.lookup)
        )
        run_concurrently(spark, writes)

    screen_filters = {screen.name: screen.is_candidate(limits) for screen in SCREENS}
    return (
        store.table(reports.RARE_RECORDS)
        .filter(P.is_recessive())
        .withColumn("screen", P.explode_passed_filters(screen_filters))
        .join(cohort.gene_scores, ["pid", "gene"], "left_semi")
        .select(
            *"screen var_dbid pid gene var_uniqueid var_type consequence".split(),
            *"max_pop_af cohort_af tot_aff".split(),
        )
    )


@leaving_no_scratch()
def refresh_reports(store: Store, limits: Limits = DEFAULT_THRESHOLDS) -> None:
    """Rebuild a wide store's rare-variant tables, reports and exports in a single commit."""
    with store.update() as update:
        cohort = reports.write_rare_tables(
            update, Cohort.of(store, limits), replace=True
        )
        publish = partial(screening.publish_report, update)
        run_concurrently(
            store.spark,
            [
                lambda: screening.run_screens(update, SCREENS, cohort),
                lambda: publish(
                    "denovo_panel_report", reports.panel_de_novo_records(cohort)
                ),
                lambda: publish(
                    "dominant_gene_report", reports.find_dominant_records(cohort)
                ),
            ],
        )


def refresh_store_and_all_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge a delivery, then rerun and export every report; return row counts per table."""
    store = ensure_working_copy(spark, data_dir, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store, genotypes=True)
    refresh_reports(store, limits)
    counts_df = count_table_rows(
        {name: store.table(name) for name in store.table_names()}
    )
    return counts_df.withColumn(
        "is_exported", col("table_name").isin(*store.export_names())
    )


def _copy_cohort_tables(
    update: Update, source: Store, inspected: Iterable[str] = ()
) -> None:
    """Copy the wide tables; copied records keep their searchable flag and non-numeric side table."""
    if not update.has(schema.VARS.name):
        update.adopt(source, [schema.NON_NUMBERS.name])
        if source.notes.get(SEARCHABLE):
            update.notes[SEARCHABLE] = True
    update.adopt(source, inspected, inspect=True)
    update.adopt(source, [table.name for table in schema.WIDE_TABLES])


def _upsert_non_numeric_cells(
    update: Update, latest: ParsedDelivery, entries_df: DataFrame
) -> None:
    cells_df = non_numbers.build_side_table_rows(
        {
            schema.VARS: layouts.wide_records(latest, _FAMILY_RECORDS, as_written=True),
            schema.COMPHET: layouts.pairs(latest, as_written=True),
        }
    )
    keys_df = entries_df.selectExpr(
        "explode(array('vars', 'comphet')) AS table_name", "pid"
    )
    side_table = schema.NON_NUMBERS
    update.upsert(
        side_table.name, cells_df, keys_df.columns, side_table.lookup, replacing=keys_df
    )


def _exclude_families(
    tables: Mapping[schema.Table, DataFrame], stays: Column
) -> dict[schema.Table, DataFrame]:
    """Filter ``tables`` to families matching ``stays``, dropping allele data unique to the rest."""
    filtered = {
        t: df.filter(stays) if "pid" in t.columns else df for t, df in tables.items()
    }
    allele_keys = {
        table: column for table, column in _ALLELE_COLUMNS.items() if table in tables
    }
    family_tables = [table for table in allele_keys if "pid" in table.columns]
    if not family_tables or len(allele_keys) == 1:
        return filtered
    by_allele = tables[family_tables[0]].groupBy(allele_keys.pop(family_tables[0]))
    retention_df = save(by_allele.agg(bool_or(stays))).rows
    for table, column in allele_keys.items():
        df, alleles_df = tables[table], retention_df.toDF(column, "stays")
        if table is schema.VARIANT_REVIEWS:
            retained_df = df.join(alleles_df.filter("NOT stays"), column, "left_anti")
        else:
            retained_df = df.join(alleles_df.filter("stays"), column, "left_semi")
        filtered[table] = retained_df.select(*map(quoted_name, df.columns))
    return filtered


def _diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    join_key = ["pid", "rec_id"]

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        value_exprs = [
            f"{column} AS {prefix}_{column}" for column in _CHANGE_LOG_COLUMNS
        ]
        return df.selectExpr(*join_key, f"true AS is_{prefix}", *value_exprs)

    before_df = prefix_columns(deduplicate_by_key(old, join_key, ["var_dbid"]), "old")
    return before_df.join(prefix_columns(new, "new"), join_key, "full").selectExpr(
        *join_key,
        "CASE WHEN is_old AND is_new THEN 'replaced' WHEN is_new THEN 'inserted' ELSE 'deleted' END"
        " AS change_type",
        *[
            f"{prefix}_{column}"
            for column in _CHANGE_LOG_COLUMNS
            for prefix in ("old", "new")
        ],
    )
