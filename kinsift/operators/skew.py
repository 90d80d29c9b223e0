"""Skew-aware joins, for inputs in which one join key may account for most of the rows.

Adaptive query execution (AQE) splits a skewed join automatically if both sides come directly from
a shuffle. It can't if one side is aggregated by the join key, because the join reuses that
partitioning. This module handles that case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import ScratchTable, save

# Keys with fewer rows than this are never salted, since a single task processes them quickly.
MIN_HOT_ROWS_CONF = "spark.kinsift.minHotRows"
MIN_HOT_ROWS = 100_000

# Splits of a hot key are hash-partitioned, so they are sized below the average task's row count.
SPLITS_PER_TASK = 4

# Approximate number of rows on each side of one tile in a tiled self-join.
TILE_SIDE = 1000


def materialize_for_join(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate to a scratch table so a join can broadcast it or split on skew."""
    return save(aggregated_df).rows


@dataclass(frozen=True)
class KeyStats:
    """Materialized per-key statistics, whose ``weight`` column holds the row count of each key.

    The table size is known, so it is broadcast only if small. Weights determine which keys to salt.
    """

    saved: ScratchTable
    weight: str

    @classmethod
    def of(cls, summary: DataFrame, weight: str, **metrics: Column) -> KeyStats:
        return cls(
            save(summary, total=F.sum(weight), heaviest=F.max(weight), **metrics),
            weight,
        )

    def attach(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join ``rows`` with the summary, salting hot keys.

        The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries.
        The summary row of a hot key is replicated once per salt value.
        """
        spark = rows.sparkSession
        summary = self.saved.rows
        on = list(on)
        n_splits = SPLITS_PER_TASK * get_shuffle_partitions(spark)
        split_size = max(
            int(spark.conf.get(MIN_HOT_ROWS_CONF, str(MIN_HOT_ROWS))),
            (self.saved.figures["total"] or 0) // n_splits,
        )
        if (self.saved.figures["heaviest"] or 0) <= split_size:
            return rows.join(summary, on, how)

        # At most n_splits keys can exceed split_size, so this broadcast doesn't grow with the data.
        n_salts = greatest(ceil(col(self.weight) / split_size), lit(1))
        hot_keys = (
            summary.filter(n_salts > 1)
            .select(*on, n_salts.alias("_n_salts"))
            .distinct()
        )
        salt = pmod(xxhash64(*spread_by), coalesce("_n_salts", lit(1)))
        salted = rows.join(broadcast(hot_keys), on, "left").withColumn("_salt", salt)
        replicated = summary.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [*on, "_salt"], how).drop("_n_salts", "_salt")


def tiled_self_join(rows: DataFrame, on: Sequence[str], id_col: str) -> DataFrame:
    """Self-join ``rows`` on ``on``, returning structs ``one`` and ``other`` ordered by ``id_col``.

    Use this when the pairs themselves are the result. Their number is quadratic in a key's row
    count, which AQE doesn't anticipate, so hot keys are split into tiles that are distributed
    across tasks. ``rows`` is scanned three times.
    """
    key_stats = KeyStats.of(rows.groupBy(*on).agg(count("*").alias("_size")), "_size")
    join_keys, sides = list(on), [rows, rows]
    if (key_stats.saved.figures["heaviest"] or 0) > TILE_SIDE:
        n_tiles = ceil(col("_size") / TILE_SIDE)
        tile_index = pmod(xxhash64(id_col), n_tiles)
        all_tiles = explode(sequence(lit(0), n_tiles - 1))
        with_sizes = key_stats.attach(rows, on, spread_by=[id_col])
        join_keys += ["_row", "_column"]
        sides = [
            with_sizes.withColumns({"_row": tile_index, "_column": all_tiles}),
            with_sizes.withColumns({"_row": all_tiles, "_column": tile_index}).hint(
                "merge"
            ),
        ]
    left, right = (
        side.select(*join_keys, struct(*rows.columns).alias(name))
        for side, name in zip(sides, ("one", "other"))
    )
    return (
        left.join(right, join_keys)
        .filter(f"one.{id_col} <= other.{id_col}")
        .select("one", "other")
    )
