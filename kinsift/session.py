"""Helpers for creating Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # For wider rows, whole-stage codegen takes seconds to compile and runs no faster.
    "spark.sql.codegen.maxFields": "50",
}


def build_session(
    app_name: str = "kinsift",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build a session with skew join handling; ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config as ``spark`` but isolated temp views and functions."""
    session = spark.newSession()
    for setting, value in spark.conf.getAll.items():
        if session.conf.get(setting, None) != value:
            # Application-wide configs can't be set per session, and already apply.
            with suppress(AnalysisException):
                session.conf.set(setting, value)
    return session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config, unless the session already has a value for it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle.

    Results are returned in the order of ``actions``. Errors are raised after all actions finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
