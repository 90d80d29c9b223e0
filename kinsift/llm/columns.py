"""Column expressions shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    from_json,
    lit,
    transform,
)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid column name collisions in text operators."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inside a higher-order function, Spark would otherwise re-evaluate it per reference and element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal, sent to the JVM as one JSON string and constant-folded."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def is_finite_vector(vector: Column) -> Column:
    """Check that ``vector`` is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite, lit(False))
