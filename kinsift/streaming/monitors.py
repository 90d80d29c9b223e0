"""Streaming jobs that incrementally maintain rare records, rare pairs, alerts and allele counts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    regexp_replace,
    sequence,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from kinsift.functions import genotypes as G
from kinsift.functions import predicates as P
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, SEVERE_CONSEQUENCES, Limits
from kinsift.operators.pairs import SIDES, with_member_attributes, explode_member_ids
from kinsift.plans.genetics import PERSON_KEY, get_affected_status
from kinsift.plans.reports import RARE_RECORDS
from kinsift.schema import COMPHET, GENOS, VARS
from kinsift.session import run_concurrently
from kinsift.sources.scratch import save
from kinsift.sources.store import Store, Update, read_tables
from kinsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    materialize_batch,
    read_stream,
    run_stream,
    start_stream,
)
from kinsift.streaming.store_source import LOAD_NO

ALERTS = "denovo_alerts"
ALLELE_COUNTS = "allele_counts"
RARE_PAIRS = "rare_pairs"
WAITING_PAIRS = "waiting_pairs"
SEEN_RECORDS = "seen_records"

_RARITY_COLUMNS = ("max_pop_af", "cohort_af", "consequence")
_SEGREGATION_COLUMNS = (
    "tot_aff",
    "sup_dnm",
    "het_aff",
    "het_unaff",
    "hom_unaff",
    "cohort_het",
)

# Per-batch folders of seen records are compacted into one at this count. Further compaction is left
# to compact_store, so that the stream writes each record at most twice.
MAX_SEEN_FOLDERS = 64
_UNCOMPACTED_FOLDERS_KEY = "unmerged folders of seen records"
_N_PARTITIONS = 4096

# Maximum number of people for which the affected-status lookup table is broadcast.
MAX_BROADCAST_PEOPLE = 500_000

# Stateful streams run without adaptive execution, so the shuffle join is always salted to avoid skew.
_SALTS_PER_SAMPLE = 32


def stream_rare_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Incrementally append rare records, each tagged with the number of the load that added it."""
    store = Store(spark, out_dir)
    rare_records = _read_rare_records(Store(spark, data_dir), pace, limits)
    run_stream(RARE_RECORDS, rare_records, store, _append_rare_records, pace)
    return store.table(RARE_RECORDS)


def start_rare_records_stream(
    source: Store, store: Store, pace: Pace, limits: Limits = DEFAULT_THRESHOLDS
) -> StreamingQuery:
    """Start ``stream_rare_records`` without blocking, e.g. to run it alongside upstream loads."""
    rare_records = _read_rare_records(source, pace, limits)
    return start_stream(RARE_RECORDS, rare_records, store, _append_rare_records, pace)


def stream_denovo_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_THRESHOLDS,
    min_fit: float = 0.5,
) -> DataFrame:
    """Emit one alert per severe de novo allele in a gene that matches the family's phenotype."""
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    alert_key = ["pid", "gene", "var_uniqueid"]
    is_candidate = (
        P.is_rare(limits)
        & P.is_presumed_de_novo(limits)
        & P.has_consequence(SEVERE_CONSEQUENCES)
    )
    projection = VARS.only(*alert_key, *_RARITY_COLUMNS, *_SEGREGATION_COLUMNS)
    records = read_stream(source, projection, pace, rereads_store=True)
    candidates = records.filter(is_candidate).select(alert_key)

    def process_batch(update: Update, batch: DataFrame) -> None:
        families, gene_scores = read_tables(spark, data_dir, "families", "genes_hpo")
        families = families.filter(P.is_trio_or_larger(limits))
        matching_genes = gene_scores.filter(col("gado_perc") >= min_fit)
        alerts = (
            materialize_batch(spark, batch)
            .join(families, "pid")
            .join(matching_genes, ["pid", "gene"])
        )
        update.append(ALERTS, alerts.select(*alert_key, "gado_perc", "n_all"))

    run_stream(ALERTS, candidates.dropDuplicates(), store, process_batch, pace)
    return store.table(ALERTS)


def stream_allele_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain carrier counts per allele by affected status, upserting only changed alleles."""
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    calls = read_stream(source, GENOS, pace).filter(G.is_confident_call())
    status = coalesce("affected", lit(0))
    is_unknown = ~status.isin(G.AFFECTED, G.UNAFFECTED)
    counts = (
        with_affected_status(calls, source.table("samples"))
        .groupBy("var_uniqueid")
        .agg(
            count("*").alias("n_called"),
            F.sum("gt").alias("allele_count"),
            count_if(G.has_allele() & (status == G.AFFECTED)).alias(
                "affected_carriers"
            ),
            count_if(G.has_allele() & (status == G.UNAFFECTED)).alias(
                "unaffected_carriers"
            ),
            count_if(G.has_allele() & is_unknown).alias("other_carriers"),
        )
    )

    def process_batch(update: Update, updated_counts: DataFrame) -> None:
        update.upsert(
            ALLELE_COUNTS, updated_counts, key=["var_uniqueid"], lookup=["var_uniqueid"]
        )

    run_stream(ALLELE_COUNTS, counts, store, process_batch, pace, output_mode="update")
    return store.table(ALLELE_COUNTS)


def with_affected_status(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Left-join each person's ``affected`` status onto ``calls``, which may be a stream.

    Statuses are replicated per salt only in a sort-merge join, where no task has to hold them all.
    """
    statuses = get_affected_status(samples)
    if statuses.count() <= MAX_BROADCAST_PEOPLE:
        return calls.join(broadcast(statuses), list(PERSON_KEY), "left")
    salts = explode(sequence(lit(0), lit(_SALTS_PER_SAMPLE - 1)))
    replicated_statuses = statuses.withColumn("salt", salts).hint("merge")
    salted_calls = calls.withColumn(
        "salt", pmod(F.hash("var_uniqueid"), lit(_SALTS_PER_SAMPLE))
    )
    return salted_calls.join(replicated_statuses, [*PERSON_KEY, "salt"], "left").drop(
        "salt"
    )


def stream_rare_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Append each pair of two rare records once the pair and both members have arrived.

    A member can arrive arbitrarily late, so a stream-stream join could never evict a pair from its
    state. Instead, only unresolved pairs are retained, in the ``waiting_pairs`` table.
    """
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    is_rare = coalesce(P.is_rare(limits), lit(False)).alias("is_rare")
    records = read_stream(
        source, VARS.only("var_dbid", *_RARITY_COLUMNS), pace, rereads_store=True
    )
    records = records.select("var_dbid", struct(is_rare, "consequence").alias("record"))
    pairs = read_stream(source, COMPHET, pace, rereads_store=True)
    events = pairs.unionByName(records, allowMissingColumns=True)
    run_stream(RARE_PAIRS, events, store, _match_pairs, pace)
    return store.table(RARE_PAIRS)


def lookup_seen_records(seen_records: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``seen_records`` matching ``ids``, scanning only partitions that can contain them."""
    saved_ids = save(ids, shelves=collect_set(_record_partition_id()))
    pruned_records = seen_records.filter(
        col("shelf").isin(*saved_ids.figures["shelves"])
    )
    return pruned_records.join(saved_ids.rows, "var_dbid", "left_semi")


def _read_rare_records(source: Store, pace: Pace, limits: Limits) -> DataFrame:
    """Stream rare records; landing-folder rows get load number 0, like rows predating the first load."""
    records = read_stream(
        source, VARS.plus(**{LOAD_NO: "int"}), pace, rereads_store=True
    )
    return records.filter(P.is_rare(limits)).fillna(0, LOAD_NO)


def _append_rare_records(update: Update, batch: DataFrame) -> None:
    update.append(RARE_RECORDS, batch, VARS.lookup)


def _record_partition_id() -> Column:
    """Hash record IDs into a fixed number of partitions, co-locating each family's records."""
    return pmod(xxhash64(regexp_replace("var_dbid", "_[^_]*$", "")), lit(_N_PARTITIONS))


def _match_pairs(update: Update, batch: DataFrame) -> None:
    """Join pairs to their members. Pending pairs store theirs, so only new pairs query the history."""
    batch = materialize_batch(update.spark, batch)
    records = batch.filter("record IS NOT NULL").select("var_dbid", "record")
    records = records.withColumn("shelf", _record_partition_id())
    pairs = batch.filter("record IS NULL").select(*COMPHET.columns)
    known_records, pending_dfs = records, []
    if update.has(SEEN_RECORDS):
        member_ids = pairs.select(explode_member_ids().alias("var_dbid")).distinct()
        missing_ids = member_ids.join(records, "var_dbid", "left_anti")
        known_records = records.unionByName(
            lookup_seen_records(update.table(SEEN_RECORDS), missing_ids)
        )
        if folders := _find_pending_pair_folders(update.table(WAITING_PAIRS), records):
            pending_pairs = update.take_out(WAITING_PAIRS, folders)
            joined_pairs = with_member_attributes(
                pending_pairs, records, "left", new=col("record")
            )
            member_columns = [
                coalesce(f"{side}_record", f"{side}_new").alias(f"{side}_record")
                for side in SIDES
            ]
            pending_dfs.append(
                joined_pairs.select(
                    *COMPHET.columns, *member_columns, lit(False).alias("is_new")
                )
            )
    new_pairs = with_member_attributes(
        pairs, known_records, "left", record=col("record")
    )
    new_pairs = new_pairs.withColumn("is_new", lit(True))

    both_rare = expr("v1_record.is_rare AND v2_record.is_rare")
    all_pairs = reduce(DataFrame.unionByName, pending_dfs, new_pairs)
    candidate_pairs = save(all_pairs.filter(coalesce(both_rare, lit(True)))).rows
    consequences = [
        f"{side}_record.consequence AS {side}_consequence" for side in SIDES
    ]
    rare_pairs = candidate_pairs.filter(both_rare).selectExpr(
        *COMPHET.columns, *consequences
    )

    def append_pending_pairs() -> None:
        # Write old and new pending pairs to separate folders, or every batch would rewrite the old ones.
        for age_filter in ["is_new", *["NOT is_new"] * len(pending_dfs)]:
            update.append(
                WAITING_PAIRS,
                candidate_pairs.filter(both_rare.isNull())
                .filter(age_filter)
                .drop("is_new"),
            )

    run_concurrently(
        update.spark,
        [
            partial(update.append, RARE_PAIRS, rare_pairs, COMPHET.lookup),
            append_pending_pairs,
            partial(_append_seen_records, update, records),
        ],
    )


def _find_pending_pair_folders(
    pending_pairs: DataFrame, records: DataFrame
) -> list[str]:
    """Return the folders whose pending pairs reference any of ``records``; only these are rewritten."""
    folder = element_at(split("_metadata.file_path", "/"), -2).alias("folder")
    member_ids = pending_pairs.select(folder, explode_member_ids().alias("var_dbid"))
    matched_folders = (
        member_ids.join(records, "var_dbid", "left_semi").select("folder").distinct()
    )
    return [row.folder for row in matched_folders.collect()]


def _append_seen_records(update: Update, records: DataFrame) -> None:
    sort_columns = ["shelf", "var_dbid"]
    existing_folders = update.folders(SEEN_RECORDS) if update.has(SEEN_RECORDS) else []
    uncompacted = [
        folder
        for folder in update.notes.get(_UNCOMPACTED_FOLDERS_KEY, [])
        if folder in existing_folders
    ]
    if should_compact := len(uncompacted) >= MAX_SEEN_FOLDERS:
        records = records.unionByName(update.take_out(SEEN_RECORDS, uncompacted))
    update.append(SEEN_RECORDS, records.repartitionByRange(*sort_columns), sort_columns)
    update.notes[_UNCOMPACTED_FOLDERS_KEY] = (
        []
        if should_compact
        else uncompacted + update.folders(SEEN_RECORDS)[len(existing_folders) :]
    )
