"""Read a landing folder or a store as a stream and process each micro-batch exactly once."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinsift.schema import Table
from kinsift.session import unless_set
from kinsift.sources.filesystem import read_parquet, without_wildcards
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store, Update
from kinsift.streaming.store_source import UnfollowableSourceError, read_table_stream

# State grows with the cohort, so it is kept on disk rather than on the heap.
_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Without this, an availableNow run on a Python source would stop after replaying the crashed batch.
_AVAILABLE_NOW_SETTING = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: ``availableNow`` by default, or run indefinitely at the interval ``every``."""

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    source: Store, table: Table, trigger_config: Pace, rereads_store: bool = False
) -> DataFrame:
    """Read the columns of ``table`` from ``source`` as a stream.

    A load updates every table in a store, so a job may only run indefinitely against one if it
    joins no other table or rereads the store for each batch (``rereads_store``).
    """
    if source.version:
        if trigger_config.every and not rereads_store:
            raise UnfollowableSourceError(
                "this job follows a store by catching up after each load"
            )
        return read_table_stream(source, table)
    if not source.folder.exists("."):
        raise UnfollowableSourceError(f"{source.folder.path} doesn't exist")
    # Use a glob so that the path can match a single file, a folder or nothing yet.
    glob_pattern = f"{without_wildcards(source.folder.path)}/{table.name}.{{parquet}}"
    return (
        source.spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(glob_pattern)
    )


def materialize_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Reload a micro-batch as a scratch table in ``spark``, where joins get adaptive skew handling."""
    return read_parquet(spark, batch.schema, save(batch).folder.path)


def start_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Update, DataFrame], object],
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch and commit its changes as one store version.

    The batch ID is committed atomically with the changes. A batch that Spark replays after a crash
    is therefore either fully committed, in which case it is skipped, or not committed at all.
    """
    progress_key = _last_batch_key(name)
    checkpoint_dir = f"streams/{name}"
    if store.notes.get(progress_key, -1) >= 0 and not store.folder.exists(
        checkpoint_dir
    ):
        raise UnfollowableSourceError(
            f"{store.folder.path} has {name}, but not its checkpoint"
        )

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(progress_key, -1):
            # Stateful operators only commit their state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with leaving_no_scratch(), store.update() as update:
            process_batch(update, batch)
            update.notes[progress_key] = batch_id

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with (
        unless_set(store.spark, _PROVIDER_SETTING, _ROCKSDB),
        unless_set(store.spark, _AVAILABLE_NOW_SETTING, "true"),
    ):
        return writer.start(checkpointLocation=store.folder.resolve(checkpoint_dir))


def run_stream(
    name: str,
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Update, DataFrame], object],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Call ``start_stream`` and block until the query terminates."""
    try:
        start_stream(
            name, stream, store, process_batch, trigger_config, output_mode
        ).awaitTermination()
    except StreamingQueryException as error:
        # The source runs in a separate process, so its exception is only available as text.
        if error_match := re.search(
            f"{UnfollowableSourceError.__name__}: (.*)", str(error)
        ):
            raise UnfollowableSourceError(error_match[1]) from error
        raise
    if (progress_key := _last_batch_key(name)) not in store.notes:
        # No input has arrived yet; process an empty batch so that the output tables exist for readers.
        with leaving_no_scratch(), store.update() as update:
            process_batch(update, store.spark.createDataFrame([], stream.schema))
            update.notes[progress_key] = -1


def _last_batch_key(name: str) -> str:
    return f"last batch of {name}"
