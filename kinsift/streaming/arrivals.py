"""Monitor an incoming delivery: per-family readiness and daily file volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length

from kinsift.schema import FILE_LINES
from kinsift.sources.delivery import list_manifest_files
from kinsift.sources.store import Store, Update
from kinsift.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream

ARRIVED_FILES = "arrived_files"
READINESS = "family_readiness"
FILE_DAYS = "file_days"
DAILY_VOLUME = "daily_file_volume"


def compute_readiness(manifest: DataFrame, arrived_files_df: DataFrame) -> DataFrame:
    """Compute each manifest entry's status from its arrived files' ``n_lines`` and ``last_written``."""
    return (
        list_manifest_files(manifest)
        .join(arrived_files_df, "file_path", "left")
        .groupBy("entry_no", "pid")
        .agg(
            expr(
                "sort_array(collect_list(if(n_lines IS NULL, kind, NULL))) AS missing_kinds"
            ),
            expr("bool_and(n_lines IS NOT NULL) AS is_ready"),
            expr("coalesce(sum(n_lines), 0) AS n_lines"),
            expr(
                "if(bool_and(n_lines IS NOT NULL), max(last_written), NULL) AS ready_at"
            ),
        )
    )


def compute_daily_volume(manifest: DataFrame, file_days_df: DataFrame) -> DataFrame:
    """Aggregate per-file daily counts by kind; a file counts once for each kind it is listed under."""
    file_kinds_df = list_manifest_files(manifest).select("file_path", "kind").distinct()
    return (
        file_days_df.join(file_kinds_df, "file_path", "left")
        .fillna("unlisted", "kind")
        .groupBy("written_on", "kind")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def stream_family_readiness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a status per manifest entry showing when all five of its files are ready to load."""
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    manifest = source.table("manifest")
    file_stats_df = (
        read_stream(source, FILE_LINES, pace)
        .groupBy("file_path")
        .agg(count("*").alias("n_lines"), F.max("written_at").alias("last_written"))
    )

    def process_batch(txn: Update, batch_df: DataFrame) -> None:
        txn.upsert(ARRIVED_FILES, batch_df, ["file_path"])
        txn.replace(READINESS, compute_readiness(manifest, txn.table(ARRIVED_FILES)))

    run_stream(
        READINESS, file_stats_df, store, process_batch, pace, output_mode="update"
    )
    return store.table(READINESS)


def stream_daily_file_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain file, line and byte counts per UTC day and kind; late lines count by event time."""
    source = Store(spark, data_dir)
    store = Store(spark, out_dir)
    manifest = source.table("manifest")
    utc_day = expr("date_from_unix_date(int(floor(unix_seconds(written_at) / 86400)))")
    daily_file_stats_df = (
        read_stream(source, FILE_LINES, pace)
        .groupBy(utc_day.alias("written_on"), "file_path")
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("line_text") + 1).alias("n_bytes"),
        )
    )

    def process_batch(txn: Update, batch_df: DataFrame) -> None:
        batch_df = txn.upsert(FILE_DAYS, batch_df, ["written_on", "file_path"]).rows
        affected_days_df = batch_df.select("written_on").distinct()
        affected_stats_df = txn.table(FILE_DAYS).join(
            affected_days_df, "written_on", "left_semi"
        )
        txn.upsert(
            DAILY_VOLUME,
            compute_daily_volume(manifest, affected_stats_df),
            ["written_on"],
        )

    run_stream(
        DAILY_VOLUME,
        daily_file_stats_df,
        store,
        process_batch,
        pace,
        output_mode="update",
    )
    return store.table(DAILY_VOLUME)
