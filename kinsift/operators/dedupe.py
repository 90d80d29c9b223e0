"""Deterministic deduplication by key, independent of input partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark plans a filtered ``row_number`` as a window group limit on both sides of the shuffle. Each
    map task therefore emits at most ``n`` rows per key, so a hot key doesn't overload one task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key unchanged; later rows don't update it or fill its nulls."""
    return top_n_per_key(df, key, order_by, 1, "_rank").drop("_rank")
