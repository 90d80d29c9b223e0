"""Find runs of marked positions (gaps and islands) without sorting a whole sequence in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    pmod,
)


def find_marked_runs(
    sites: DataFrame,
    sequence_cols: Sequence[str],
    position_col: str,
    flag_col: str,
    max_gap: int,
    min_sites: int,
) -> DataFrame:
    """Return the maximal runs of marked sites with consecutive sites at most ``max_gap`` apart.

    A site is a position in a sequence, and is marked if ``flag_col`` is true for all its rows. The
    result has ``sequence_cols``, ``run_start``, ``run_end`` and ``n_sites`` (at least ``min_sites``).

    Sequences are split into blocks of ``max_gap`` positions, within which only an unmarked site ends
    a run. Segments at a block's boundaries (at most two) are then merged with their neighbours.
    """
    position = col(position_col)
    block_window = Window.partitionBy(*sequence_cols, "_block").orderBy(position_col)
    n_unmarked = count_if(~col(flag_col))
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = (
        sites.withColumn("_block", position - pmod(position, lit(max_gap)))
        .repartition(*sequence_cols, "_block")
        .groupBy(*sequence_cols, "_block", position_col)
        .agg(bool_and(flag_col).alias(flag_col))
        .withColumns(
            {
                "_before": n_unmarked.over(block_window),
                "_in_block": n_unmarked.over(full_block_window),
            }
        )
        .filter(flag_col)
        .groupBy(*sequence_cols, "_block", "_before", "_in_block")
        .agg(
            F.min(position).alias("first"),
            F.max(position).alias("last"),
            count("*").alias("n"),
        )
        .withColumns(
            {"opens": expr("_before = 0"), "closes": expr("_before = _in_block")}
        )
        .filter(f"opens OR closes OR n >= {min_sites}")
        .withColumn("_inner_piece", expr("if(opens OR closes, NULL, first)"))
    )
    segment_window = Window.partitionBy(*sequence_cols, "_inner_piece").orderBy("first")
    continues_run = (
        col("opens")
        & lag("closes").over(segment_window)
        & (col("first") - lag("last").over(segment_window) <= max_gap)
    )
    return (
        segments.withColumn("_starts", ~coalesce(continues_run, lit(False)))
        .withColumn("_run", count_if("_starts").over(segment_window))
        .groupBy(*sequence_cols, "_inner_piece", "_run")
        .agg(
            F.min("first").alias("run_start"),
            F.max("last").alias("run_end"),
            F.sum("n").alias("n_sites"),
        )
        .filter(col("n_sites") >= min_sites)
        .drop("_inner_piece", "_run")
    )
