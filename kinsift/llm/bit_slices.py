"""Exact top-k search by inner product on a bit-sliced index.

A slice is a bitmap that holds one bit of one attribute for all rows of a block, so each machine
word operation processes 64 rows (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic",
2001).
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from kinsift.llm.columns import is_finite_vector
from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import ScratchTable, save
from kinsift.sources.shipping import ship_library

# Each side is replicated once per block of the other, so large blocks reduce shuffle volume.
ROWS_PER_BLOCK = QUERIES_PER_BLOCK = 16_384

# With fewer queries, building a block's index would cost more than searching it.
_MIN_QUERIES_PER_BLOCK = 128

# Queries are scored in batches of about this many machine words per slice, to fit in CPU cache.
_WORDS_PER_BATCH = 2048


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    scale: float = 64,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` vectors.

    Each component x is quantised to ``floor(scale * x)``, and the score is the integer inner
    product. Ties are broken by the smaller ``vec_id``, and a query never matches its own id. Each
    tile (a pair of query block and row block) is searched in one task and emits at most ``k`` rows
    per query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids
    are deduplicated by keeping the smallest vector. Shorter vectors are zero-padded. Other columns
    are ignored, and the result is empty if either input is empty. Scores that could overflow 64
    bits raise an error.
    """
    ship_library(vectors.sparkSession)
    query_table = _quantise_vectors(queries, scale)
    row_table = _quantise_vectors(vectors, scale)
    # Tiles are small but CPU-heavy, so create enough to occupy every task, and use a fixed
    # partition count so that partitions aren't coalesced by size.
    n_tasks = get_shuffle_partitions(vectors.sparkSession)
    n_row_blocks = max(1, math.ceil(row_table.n_rows / rows_per_block))
    target_blocks = min(
        2 * n_tasks // n_row_blocks, query_table.n_rows // _MIN_QUERIES_PER_BLOCK
    )
    n_query_blocks = max(
        1, target_blocks, math.ceil(query_table.n_rows / queries_per_block)
    )
    n_blocks = {"query_block": n_query_blocks, "row_block": n_row_blocks}

    def group_by_tile(
        table: ScratchTable, hash_col: str, replica_col: str
    ) -> GroupedData:
        block_cols = {
            hash_col: pmod(xxhash64("vec_id"), lit(n_blocks[hash_col])).cast("int"),
            replica_col: explode(sequence(lit(0), lit(n_blocks[replica_col] - 1))),
        }
        return (
            table.rows.withColumns(block_cols)
            .repartition(n_tasks, *n_blocks)
            .groupBy(*n_blocks)
        )

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, row_block.sort_by("vec_id"), k)

    candidates = (
        group_by_tile(query_table, "query_block", "row_block")
        .cogroup(group_by_tile(row_table, "row_block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BitSlicedIndex:
    """A bit-sliced index of an integer matrix, with each attribute offset by its minimum."""

    def __init__(self, rows: np.ndarray):
        self.n_rows, self._n_attributes = rows.shape
        attributes = np.ascontiguousarray((rows - rows.min(axis=0)).T)
        n_bits = max(1, int(attributes.max(initial=0)).bit_length())
        slices = np.stack(
            [_pack_bitmaps((attributes >> bit) & 1 == 1) for bit in range(n_bits)]
        )
        self.n_words = slices.shape[-1]
        # A negative weight selects the complement, which shifts all scores by the same constant.
        # The all-zero bitmap pads queries that have fewer terms than others in their batch.
        padding = np.zeros((n_bits, 1, self.n_words), np.uint64)
        self._slices = np.concatenate([slices, ~slices, padding], axis=1)

    def best(
        self, weights: np.ndarray, allowed: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return query and row indices of the top ``k`` ``allowed`` rows per row of ``weights``.

        Slices are scanned from the most significant down, and at each one a row is selected,
        eliminated or left tied. Rows still tied at the end have exactly the cutoff score, and
        those with the lowest indices fill the remaining slots.
        """
        tied = _pack_bitmaps(allowed)
        selected = np.zeros_like(tied)
        for score_slice in reversed(self._score_slices(weights)):
            higher = tied & score_slice
            within_k = _popcount(selected | higher)[:, None] <= k
            selected = np.where(within_k, selected | higher, selected)
            tied = np.where(within_k, tied & ~score_slice, higher)
        query, row = _find_set_bits(tied)
        keep = (
            np.arange(len(query)) - np.searchsorted(query, query)
            < (k - _popcount(selected))[query]
        )
        return tuple(
            map(np.concatenate, zip(_find_set_bits(selected), (query[keep], row[keep])))
        )

    def _score_slices(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return the slices of each query's weighted sum of attributes, least significant first."""
        slice_indices = np.arange(self._n_attributes) + self._n_attributes * (
            weights < 0
        )
        magnitudes = np.abs(weights)
        addends: dict[int, list[np.ndarray]] = defaultdict(list)
        for shift in range(int(magnitudes.max(initial=0)).bit_length()):
            has_bit = (magnitudes >> shift) & 1 == 1
            terms = np.sort(
                np.where(has_bit, slice_indices, 2 * self._n_attributes), axis=1
            )
            terms = terms[:, : max(1, has_bit.sum(axis=1).max())].T
            for bit in range(len(self._slices)):
                addends[shift + bit].append(terms + bit * self._slices.shape[1])

        bitmaps = self._slices.reshape(-1, self.n_words)
        sums = []
        carries = []
        while addends or carries:
            operands = (
                [bitmaps[np.concatenate(addends.pop(len(sums)))]] if addends else []
            )
            sum_bit, carries = _carry_save_add(np.concatenate(operands + carries))
            sums.append(sum_bit)
        return sums


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equally significant bitmaps in place, three at a time; return the sum bit and carries."""
    carries = []
    while len(bitmaps) > 2:
        n = len(bitmaps) // 3
        a = bitmaps[:n]
        b = bitmaps[n : 2 * n]
        c = bitmaps[2 * n : 3 * n]
        carry = a & b
        b ^= a
        carry |= np.bitwise_and(b, c, out=a)
        c ^= b
        carries.append(carry)
        bitmaps = bitmaps[2 * n :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
    ).view(np.uint64)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and bit position of each set bit, in ascending order."""
    bitmap, word = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap, word].view(np.uint8), bitorder="little")
    )
    return bitmap[bits // 64], word[bits // 64] * 64 + bits % 64


def _quantise_vectors(vectors: DataFrame, scale: float) -> ScratchTable:
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite_vector(col("embedding"))
    )
    quantised = transform(F.min("embedding"), lambda x: floor(x.cast("double") * scale))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return save(by_id.agg(quantised.alias("steps")))


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(rows):
        weights, values = _to_matrices(queries["steps"], rows["steps"])
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = rows["vec_id"].to_numpy()
        index = BitSlicedIndex(values)
        batch_size = max(1, _WORDS_PER_BATCH // index.n_words)
        for start in range(0, len(queries), batch_size):
            ids = query_ids[start : start + batch_size]
            batch = weights[start : start + batch_size]
            query, row = index.best(batch, ids[:, None] != vec_ids, k)
            results.append(
                np.stack(
                    [ids[query], vec_ids[row], (batch[query] * values[row]).sum(1)]
                )
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _to_matrices(queries: pa.ChunkedArray, rows: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert both integer list columns to zero-padded matrices of the same width."""
    lists = pa.chunked_array(queries.chunks + rows.chunks)
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lists), max(1, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    matrices = np.split(matrix, [len(queries)])
    if np.dot(*(np.abs(m.astype(float)).max(axis=0) + 1 for m in matrices)) >= 2.0**62:
        raise OverflowError("scores could exceed 64 bits; use a smaller scale")
    return matrices
