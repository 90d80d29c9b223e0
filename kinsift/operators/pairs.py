"""Join compound-heterozygous pairs to their two member records using only equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    when,
)

from kinsift.operators import bloom
from kinsift.operators.bloom import BloomFilter
from kinsift.operators.joins import shuffled_if_many
from kinsift.sources.scratch import save

SIDES = ("v1", "v2")


def filter_pairs_by_members(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the pairs with both members in ``records``."""
    filtered = pairs
    for side in SIDES:
        filtered = filtered.join(
            records.select(col("var_dbid").alias(side)), side, "left_semi"
        )
    return filtered.select(*pairs.columns)


def prefilter_by_hits(
    pairs: DataFrame, records: DataFrame, is_hit: Column
) -> list[DataFrame]:
    """Prefilter both tables to approximately the pairs with a hit and their member records.

    A Bloom filter of the hits selects candidate pairs, and a second one of their member ids selects
    the records. Neither table is shuffled, and downstream joins remove the false positives.
    A table is left unfiltered if its filter would need too many keys.
    """
    with save(records.filter(is_hit).select("var_dbid")) as hits:
        if hits.n_rows > bloom.MAX_KEYS:
            return [pairs, records]
        candidates = save(BloomFilter.of(hits.rows, hits.n_rows).keep(pairs, *SIDES))
    if (n_members := len(SIDES) * candidates.n_rows) <= bloom.MAX_KEYS:
        member_filter = BloomFilter.of(
            candidates.rows.select(explode_member_ids()), n_members
        )
        records = member_filter.keep(records, "var_dbid")
    return [shuffled_if_many(candidates.rows, candidates.n_rows), records]


def with_member_attributes(
    pairs: DataFrame, records: DataFrame, how: str = "inner", **attributes: Column
) -> DataFrame:
    """Add ``v1_<name>`` and ``v2_<name>`` for each attribute, evaluated on the member records.

    This takes two joins regardless of the number of attributes.
    The default inner joins drop pairs with a member missing from ``records``.
    """
    for side in SIDES:
        member_cols = [
            attribute.alias(f"{side}_{name}") for name, attribute in attributes.items()
        ]
        pairs = pairs.join(
            records.select(col("var_dbid").alias(side), *member_cols), side, how
        )
    return pairs


def with_member_flags(
    pairs: DataFrame, records: DataFrame, **predicates: Column
) -> DataFrame:
    """Add boolean flags using ``with_member_attributes``, treating a null predicate as false."""
    flags = {
        name: coalesce(predicate, lit(False)) for name, predicate in predicates.items()
    }
    return with_member_attributes(pairs, records, **flags)


def with_member_flags_from_struct(
    pairs: DataFrame, struct_name: str, **predicates: Column
) -> DataFrame:
    """Like ``with_member_flags``, but read each side's ``struct_name`` struct instead of joining."""
    for side in SIDES:
        flags = [
            coalesce(predicate, lit(False)).alias(f"{side}_{name}")
            for name, predicate in predicates.items()
        ]
        pairs = pairs.select("*", f"{side}_{struct_name}.*").select(
            *pairs.columns, *flags
        )
    return pairs


def either_member(flag: str) -> Column:
    return col(f"v1_{flag}") | col(f"v2_{flag}")


def both_members(flag: str) -> Column:
    return col(f"v1_{flag}") & col(f"v2_{flag}")


def explode_member_ids() -> Column:
    """Explode a pair into one row per distinct member id."""
    return explode(array_distinct(array(*SIDES)))


def join_member_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per pair and distinct member, adding the record columns not in ``pairs``.

    Joining on ``id = v1 OR id = v2`` instead would require a nested loop join.
    """
    members = records.withColumnRenamed("var_dbid", "member_id").drop(*pairs.columns)
    return pairs.withColumn("member_id", explode_member_ids()).join(
        members, "member_id"
    )


def explode_member_structs(pairs: DataFrame, struct_name: str) -> DataFrame:
    """Return one row per pair and distinct member, flattening its ``struct_name`` struct.

    Use this instead of ``join_member_records`` after ``with_member_attributes`` to avoid a join.
    """
    v1_col, v2_col = (f"{side}_{struct_name}" for side in SIDES)
    members = when(col("v1") == col("v2"), array(v1_col)).otherwise(
        array(v1_col, v2_col)
    )
    return pairs.select("*", inline(members)).drop(v1_col, v2_col)
