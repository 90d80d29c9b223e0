"""A Bloom filter built and probed with SQL functions, used to drop rows before a shuffle.

Spark only injects runtime Bloom filters when the small side of a join comes straight from a scan,
and never for a match on either of two columns. This filter is a table of eight-word blocks. Each key
sets one bit per word of a single block (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007), so building is an aggregation and probing is a broadcast join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, pmod, xxhash64

# Gives a false positive rate of about 0.4%.
KEYS_PER_BLOCK = 40

# The filter is broadcast, so cap its size at 128 MB.
MAX_BLOCKS = 1 << 21

# At this many keys the largest filter has a 1/6 false positive rate; beyond it, skip the filter.
MAX_KEYS = 100 * MAX_BLOCKS

_WORD_INDEXES = range(8)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``n_blocks`` blocks; ``blocks`` stores only the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter from single-column ``keys`` with at most ``n_keys`` distinct values."""
        n_blocks = min(max(1, math.ceil(n_keys / KEYS_PER_BLOCK)), MAX_BLOCKS)
        hashed = keys.select(xxhash64(*keys.columns).alias("hash"))
        words = array(
            *(expr(f"bit_or({_bit_mask_sql('hash', i)})") for i in _WORD_INDEXES)
        )
        return cls(hashed.groupBy(_block("hash", n_blocks)).agg(words), n_blocks)

    def keep(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the ``rows`` that match a key in any of ``columns``, plus some false positives."""
        probed, conditions = rows, []
        for column in columns:
            hash_col, block_col, words_col = (
                f"_{column}_{suffix}" for suffix in ("hash", "block", "words")
            )
            probed = probed.withColumn(hash_col, xxhash64(column))
            probed = probed.withColumn(block_col, _block(hash_col, self.n_blocks))
            probed = probed.join(
                broadcast(self.blocks.toDF(block_col, words_col)), block_col, "left"
            )
            conditions.append(
                " AND ".join(
                    f"({words_col}[{i}] & {_bit_mask_sql(hash_col, i)}) != 0"
                    for i in _WORD_INDEXES
                )
            )
        return probed.filter(" OR ".join(conditions)).select(*rows.columns)


def _block(hash_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(hash_col), lit(n_blocks))


def _bit_mask_sql(hash_col: str, word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright({hash_col}, {6 * word_index}) & 63))"
