"""Streaming ingestion of out-of-order variant lines, producing the same records as a batch load.

A file's header is its first non-comment line, so it is provisional until all lines have arrived.
Each micro-batch is parsed with the headers known so far and upserted into the table. In the rare
case that an earlier line arrives late, records parsed with the wrong header are retracted and the
affected lines are reprocessed from ``received_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kinsift.functions.cells import candidate_pids
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.plans.layouts import wide_records
from kinsift.plans.loader import prune_to_delivery
from kinsift.schema import FILE_LINES, VARS
from kinsift.session import run_concurrently
from kinsift.sources.delivery import LOAD_ORDER, VARIANT_FILE, Delivery, is_comment
from kinsift.sources.scratch import save
from kinsift.sources.store import Store, Update
from kinsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    materialize_batch,
    read_stream,
    run_stream,
)

# The wide table plus load-order columns, so that an earlier line arriving late can replace a record.
RECORDS = VARS.plus(entry_no="bigint", line_no="bigint")
RECEIVED = "received_lines"
HEADERS = "variant_headers"
SET_ASIDE = "vars_set_aside"


def stream_load_variants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the wide ``vars`` table as lines arrive and return its main columns."""
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    lines = (
        read_stream(source, FILE_LINES, pace).filter(~is_comment()).drop("written_at")
    )
    run_stream(
        "load_variants",
        lines,
        store,
        partial(merge_lines, source.table("manifest")),
        pace,
    )
    return store.table(RECORDS.name).select(
        *"var_dbid entry_no line_no var_uniqueid pid tot_aff gene consequence".split(),
        *"max_pop_af cohort_af cadd_phredscore".split(),
    )


def merge_lines(manifest: DataFrame, update: Update, batch: DataFrame) -> None:
    """Merge a micro-batch of delivered lines into the record, header and rejected-line tables."""
    previous_lines = update.table(RECEIVED) if update.has(RECEIVED) else None
    variant_lines = materialize_batch(update.spark, batch).join(
        _variant_file_paths(manifest), "file_path", "left_semi"
    )
    lines = update.append(RECEIVED, variant_lines).rows
    headers = deduplicate_by_key(lines, ["file_path"], ["line_no"])
    if previous_lines is not None:
        lines, headers = _reconcile_with_earlier_batches(
            previous_lines, lines, save(headers).rows, manifest, update
        )

    parsed = Delivery(manifest, lines).parse(VARIANT_FILE)
    records = wide_records(parsed, RECORDS)
    if update.has(RECORDS.name):
        existing_records = prune_to_delivery(
            update.table(RECORDS.name), VARS, parsed
        ).hint("merge")
        records = _join_on_preceding(
            records, existing_records, RECORDS.key, LOAD_ORDER, "left_anti"
        )
    run_concurrently(
        update.spark,
        [
            partial(update.upsert, RECORDS.name, records, RECORDS.key, RECORDS.lookup),
            partial(update.upsert, HEADERS, headers, ["file_path"]),
            partial(update.append, SET_ASIDE, parsed.bad_lines()),
        ],
    )


def _reconcile_with_earlier_batches(
    previous_lines: DataFrame,
    batch: DataFrame,
    candidate_headers: DataFrame,
    manifest: DataFrame,
    update: Update,
) -> tuple[DataFrame, DataFrame]:
    """Return the lines to parse for a subsequent batch and the ``candidate_headers`` to upsert.

    If a file continues in this batch, its stored header is added to the lines. If the stored header
    turns out not to be the file's first line, all of the file's ``previous_lines`` are replayed.
    """
    file_key, order_by = ["file_path"], ["line_no"]
    stored_headers = update.table(HEADERS).join(
        candidate_headers, file_key, "left_semi"
    )
    stale_headers = save(
        _join_on_preceding(
            stored_headers, candidate_headers, file_key, order_by, "left_semi"
        )
    )
    replay_lines = stored_headers
    if stale_headers.n_rows:
        replay_paths = _retract_files(update, manifest, stale_headers.rows)
        replay_lines = stored_headers.join(
            replay_paths, file_key, "left_anti"
        ).unionByName(previous_lines.join(replay_paths, file_key, "left_semi"))
    return batch.unionByName(replay_lines), _join_on_preceding(
        candidate_headers, stored_headers, file_key, order_by, "left_anti"
    )


def _retract_files(
    update: Update, manifest: DataFrame, stale_headers: DataFrame
) -> DataFrame:
    """Delete rows parsed with ``stale_headers`` and return the file paths to reprocess.

    A retracted record may have superseded a line from any manifest entry whose pedigree is a prefix
    of the record's ID, so those files are reprocessed too.
    """
    entries = manifest.withColumnRenamed("variant_file", "file_path")
    stale_entries = entries.join(stale_headers, "file_path", "left_semi")
    retracted_records = update.table(RECORDS.name).join(
        stale_entries, "entry_no", "left_semi"
    )
    pedigrees = retracted_records.selectExpr(
        f"explode({candidate_pids('var_dbid')}) AS pedigree"
    )
    related_paths = _variant_file_paths(
        manifest.join(pedigrees.distinct(), "pedigree", "left_semi")
    )
    replay_paths = save(
        related_paths.union(stale_headers.select("file_path")).distinct()
    ).rows
    update.delete(RECORDS.name, retracted_records.select(*RECORDS.key))
    update.delete(SET_ASIDE, replay_paths)
    return replay_paths


def _join_on_preceding(
    rows: DataFrame,
    other_rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Semi- or anti-join ``rows`` to ``other_rows`` with the same key and an equal or lower ``order_by``."""

    def sort_key_expr(alias: str) -> str:
        return "struct(" + ", ".join(f"{alias}.{name}" for name in order_by) + ")"

    key_condition = " AND ".join(f"mine.{name} = other.{name}" for name in key)
    condition = expr(
        f"{key_condition} AND {sort_key_expr('other')} <= {sort_key_expr('mine')}"
    )
    return rows.alias("mine").join(other_rows.alias("other"), condition, how)


def _variant_file_paths(manifest: DataFrame) -> DataFrame:
    return manifest.selectExpr("variant_file AS file_path")
