"""Per-group row numbering that avoids shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from kinsift.operators.skew import KeyStats
from kinsift.sources.scratch import save


def with_row_number_from_blocks(
    df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Replace the ``block`` and ``serial`` columns with a 1-based row number within each group.

    A group's rows are split into blocks ordered by ``block``. Within a block, ``serial`` must be
    consecutive but may start at any value. The window processes only one row per block. ``df`` is
    scanned twice, so it must be materialized.
    """
    block_stats = df.groupBy(group_col, "block").agg(
        F.min("serial").alias("_first"), count("*").alias("_size")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy("block")
    )
    offset = cumulative_count - col("_size") - col("_first") + 1
    block_offsets = KeyStats.of(
        block_stats.select(group_col, "block", "_size", offset.alias("_shift")), "_size"
    )
    return (
        block_offsets.attach(df, [group_col, "block"], spread_by=["serial"])
        .withColumn(output_col, col("serial") + col("_shift"))
        .drop("block", "serial", "_size", "_shift")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a per-group ``row_number``, range partitioning so large groups are sorted in parallel."""
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    indexed_df = sorted_df.withColumns(
        {"block": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    return with_row_number_from_blocks(save(indexed_df).rows, group_col, output_col)
