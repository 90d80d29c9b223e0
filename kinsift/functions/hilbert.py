"""Hilbert curve ordering, for clustering rows by several columns at once.

The curve is computed over each column's quantile ranks rather than its raw values, so string and
numeric columns are treated alike and skewed data is spread evenly. The curve is continuous, which
gives any range of it tighter min/max bounds than Z-ordering does.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    collect_list,
    from_json,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from kinsift.functions.ranks import binary_search_rank, ranks_of_batch
from kinsift.sources.shipping import ship_library

RANK_BITS = 8
MAX_DIMENSIONS = 5

# Approximate sample size for quantiles. Sampling affects only the data layout, never the contents.
SAMPLE_ROWS = 100 << RANK_BITS

# Spark interprets the SQL version row by row. From this row count on, the Arrow UDF is worth the
# cost of starting Python workers.
MIN_BATCHED_ROWS = 20_000


def compute_hilbert_position(
    rows: DataFrame, n_rows: int, dimensions: Sequence[Sequence[str]]
) -> Column:
    """Return the Hilbert index of each row. Each dimension is an ordered list of columns."""
    values = [struct(*columns) for columns in dimensions]
    n_ranks = 1 << RANK_BITS
    sample_df = rows.sample(min(1.0, SAMPLE_ROWS / max(n_rows, 1)), seed=0)
    agg_exprs = (
        sort_array(collect_list(value)).alias(f"d{n}") for n, value in enumerate(values)
    )
    sorted_df = sample_df.agg(*agg_exprs)
    quantile_exprs = (
        f"transform(sequence(1, {n_ranks - 1}), n -> get({d}, int(n * size({d}) div {n_ranks})))"
        for d in sorted_df.columns
    )
    if n_rows >= MIN_BATCHED_ROWS:
        ship_library(rows.sparkSession)
        quantile_arrays = sorted_df.selectExpr(*quantile_exprs).toArrow().columns
        return _vectorized_hilbert_position(
            [arr.combine_chunks().flatten() for arr in quantile_arrays], values
        )
    quantiles = sorted_df.selectExpr(
        *(f"to_json({expr})" for expr in quantile_exprs)
    ).first()
    ranks = [
        binary_search_rank(from_json(lit(bounds), field.dataType), n_ranks - 1, value)
        for bounds, field, value in zip(quantiles, sorted_df.schema, values)
    ]
    return hilbert_index(ranks, RANK_BITS)


def hilbert_index(coordinates: Sequence[Column], n_bits: int) -> Column:
    """Return the Hilbert index of a point whose ``coordinates`` have ``n_bits`` bits each.

    The coordinate bits are interleaved into digits, each selecting a subcube of the current cube.
    One integer state packs that cube's orientation and the digits. Each iteration looks up the
    state's high bits in the transition table and shifts the subcube's visit order into the low bits.
    """
    n = len(coordinates)
    width = len(coordinates) * n_bits
    interleave_table, transitions = map(_long_array_literal, _tables(n, n_bits))
    digits = sum(
        shiftleft(interleave_table[value], axis)
        for axis, value in enumerate(coordinates)
    )

    def advance_state(state: Column, _: Column) -> Column:
        shifted_digits = shiftleft(state, n).bitwiseAND((1 << width) - 1)
        return transitions[shiftright(state, width - n).cast("int")] + shifted_digits

    final_state = aggregate(array_repeat(lit(0), n_bits), digits, advance_state)
    return final_state.bitwiseAND((1 << width) - 1)


def _vectorized_hilbert_position(
    bounds: Sequence[pa.StructArray], values: Sequence[Column]
) -> Column:
    """Compute ``hilbert_index`` over the ranks of ``values`` with a vectorised Arrow UDF."""
    n, width = len(values), len(values) * RANK_BITS
    interleave_table, transitions = (
        np.array(table, np.int64) for table in _tables(n, RANK_BITS)
    )
    mask = (1 << width) - 1

    @arrow_udf("long")
    def position(points: pa.Array) -> pa.Array:
        ranks = map(ranks_of_batch, bounds, points.flatten())
        state = sum(interleave_table[rank] << axis for axis, rank in enumerate(ranks))
        for _ in range(RANK_BITS):
            state = transitions[state >> (width - n)] + (state << n & mask)
        return pa.array(state & mask)

    return position(struct(*values))


def _tables(n: int, n_bits: int) -> tuple[list[int], list[int]]:
    """Build the bit-interleaving and state-transition lookup tables.

    The first spaces a coordinate's bits ``n`` apart. The second is indexed by a state's high bits.
    """
    if not 0 < n <= MAX_DIMENSIONS:
        raise ValueError(f"a curve has 1 to {MAX_DIMENSIONS} dimensions, not {n}")
    interleave_table = [
        int(("0" * (n - 1)).join(f"{k:b}"), 2) for k in range(1 << n_bits)
    ]
    return interleave_table, [
        orientation << n * n_bits | order
        for orientation, order in _build_state_table(n)
    ]


def _build_state_table(n: int) -> list[tuple[int, int]]:
    """Map each (orientation, corner) pair to that subcube's orientation and visit order.

    An orientation encodes the axis along which a cube's entry and exit points differ, plus its
    entry corner (Hamilton, "Compact Hilbert indices", 2006).
    """
    corners = range(1 << n)
    gray_codes = [order ^ order >> 1 for order in corners]

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift % n | corner >> -shift % n) % len(corners)

    transitions = []
    for axis in range(n):
        for entry in corners:
            for corner in corners:
                order = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
                odd_order = (order - 1) | 1
                subcube_axis = order and (odd_order ^ (odd_order + 1)).bit_length() - 1
                subcube_entry = entry ^ rotate_left(
                    order and gray_codes[odd_order - 1], axis + 1
                )
                transitions.append(
                    ((axis + subcube_axis + 1) % n << n | subcube_entry, order)
                )
    return transitions


def _long_array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(str(list(values))), "array<long>")
