"""Rank values against sorted bounds, such as a column's quantiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def binary_search_rank(bounds: Column, n_bounds: int, value: Column) -> Column:
    """Count the ascending ``bounds`` less than ``value`` by binary search; null values rank 0."""

    def advance(n_below: Column, stride: Column) -> Column:
        return n_below + when(
            get(bounds, n_below + stride - 1) < value, stride
        ).otherwise(0)

    strides = [1 << bit for bit in reversed(range(max(1, n_bounds.bit_length())))]
    return aggregate(lit(strides), lit(0), advance)


def ranks_of_batch(bounds: pa.StructArray, values: pa.StructArray) -> np.ndarray:
    """Compute ``binary_search_rank`` for a batch of structs by stable-sorting them with the bounds."""
    fields = pa.concat_arrays([values, bounds.cast(values.type)]).flatten()
    keys = [key for field in fields for key in _sort_keys(field)]
    table = pa.table(keys, [f"key{n}" for n in range(len(keys))])
    order = pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(order >= len(values))
    return ranks[: len(values)]


def _sort_keys(field: pa.Array) -> list[pa.Array]:
    """Return Arrow sort keys that match Spark's ordering of ``field``: nulls first, NaN last."""
    return [field.is_valid(), field] if field.null_count else [field]
