"""Materialize intermediate results in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kinsift.sources.filesystem import UniqueFolder, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A folder's path is only exposed once the write completes, so no _SUCCESS marker is needed.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session, whose one machine is the whole cluster, falls back to a temporary folder.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kinsift-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> UniqueFolder:
    return UniqueFolder(spark, get_shared_folder(spark))


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    figures: dict[str, Any]
    folder: UniqueFolder

    def discard(self) -> None:
        """Delete the table's files; ``rows`` can't be read afterwards."""
        self.folder.remove()

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_) -> None:
        self.discard()


def save(
    rows: DataFrame, partition_by: Sequence[str] = (), **figures: Column
) -> ScratchTable:
    """Write ``rows`` to a scratch table and read them back.

    This truncates lineage, lets several consumers share one computation, and gives the optimizer
    accurate size statistics, so that it broadcasts only small tables. ``figures`` are aggregate
    metrics computed during the write, which saves a pass over the data.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    observed_df, observation = observe_metrics(rows, **figures)
    observed_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        *partition_by
    ).parquet(folder.path)
    metrics = observation.get
    table = ScratchTable(
        read_parquet(spark, rows.schema, folder.path),
        metrics["n_rows"],
        metrics,
        folder,
    )
    workspace = _current_workspace.get()
    return workspace.keep(table) if workspace else table


class Workspace(ExitStack):
    """Context manager that deletes its scratch tables on exit."""

    def save(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **figures: Column
    ) -> ScratchTable:
        return self.keep(save(rows, partition_by, **figures))

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Register an existing scratch table for cleanup on exit."""
        return self.enter_context(table)


_current_workspace: ContextVar[Workspace | None] = ContextVar(
    "owner of scratch tables", default=None
)


@contextmanager
def leaving_no_scratch() -> Iterator[Callable[[DataFrame], ScratchTable]]:
    """Delete all scratch tables saved in the block, except those saved by the yielded function."""
    outer_context = copy_context()
    with Workspace() as workspace:
        workspace.callback(_current_workspace.reset, _current_workspace.set(workspace))
        yield partial(outer_context.run, save)


def observe_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` with an observation that holds ``n_rows`` and ``figures`` after the write."""
    observation = Observation()
    aggregates = {"n_rows": count("*")} | figures
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.observe(observation, *metric_cols), observation
