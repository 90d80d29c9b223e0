"""Jaccard similarity self-join for data where even unrelated sets have a similarity of about 1/3.

Sets that share a *rare* item are paired by an equi-join on that item, which has no false negatives
and scales linearly with the input. Two similar sets that share no rare item must both be
*ordinary*, meaning they consist mostly of common items. Only these get a MinHash signature, and they
become candidates if they match on any locality-sensitive hashing (LSH) *band*. Band length and count
grow with the number of ordinary sets, so each set collides with about one unrelated set per band
while a pair at the threshold still collides in at least one band. This stage is roughly O(n^1.4) in
the number of ordinary sets. Bucket sizes are not capped, and every candidate pair is verified with
an exact intersection count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kinsift.operators.joins import broadcast_if, shuffled_if_many
from kinsift.operators.skew import KeyStats, tiled_self_join
from kinsift.sources.scratch import ScratchTable, leaving_no_scratch, save
from kinsift.sources.shipping import ship_library

SIGNATURE_LENGTH = 1024

# Items in more sets than this are common. This selects the search strategy and excludes no pairs.
MAX_SETS_PER_RARE_ITEM = 32

# Maximum number of set or item ids to broadcast.
_MAX_BROADCAST_IDS = 500_000

# Jaccard similarity between the allele sets of two unrelated people.
BACKGROUND_SIMILARITY = 1 / 3

# Expected number of matching bands for a pair whose signatures are this margin below the threshold.
_EXPECTED_BANDS, _BAND_MARGIN = 7, 0.04

# A sketch stores one bit per signature bin; its estimate has a standard error of about 0.02.
_SKETCH_MARGIN = 0.15


def find_similar_sets(
    members: DataFrame, min_jaccard: float, min_size: int = 1
) -> DataFrame:
    """Return the set pairs ``a < b`` with ``jaccard >= min_jaccard`` and their ``n_shared`` count.

    ``members`` has one row per ``set_id`` and ``item``, and is scanned several times. Identical sets
    are deduplicated by fingerprint before the search, so duplicates add no comparisons and are
    never missed. For pairs of ordinary sets, the false negative rate is about 0.1% at the threshold
    and lower above it. All other pairs are always found.
    """
    sets = _with_representatives(members, min_size)
    distinct_sets = sets.filter("set_id = representative")
    with leaving_no_scratch() as save_result:
        members_with_size = save(
            members.join(
                _materialize_ids(distinct_sets.select("set_id", "size")), "set_id"
            )
        ).rows
        candidates = save_result(
            find_candidate_pairs(members_with_size, min_jaccard).rows
        ).rows
    duplicates = distinct_sets.filter("n_copies > 1").select(
        "set_id", "representative", "size"
    )

    matches = _count_shared_items(candidates, members).union(duplicates)
    for side in ("one", "other"):
        matches = matches.join(
            distinct_sets.select("set_id", "size").toDF(side, f"{side}_size"), side
        )
    matches = matches.withColumn(
        "jaccard", expr("n_shared / (one_size + other_size - n_shared)")
    )
    matches = matches.filter(col("jaccard") >= min_jaccard)
    for side in ("one", "other"):
        id_mapping = sets.select("representative", "set_id").toDF(side, f"{side}_id")
        matches = matches.join(id_mapping, side)
    return matches.filter("one != other OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS a",
        "greatest(one_id, other_id) AS b",
        "n_shared",
        "jaccard",
    )


def find_candidate_pairs(members: DataFrame, min_jaccard: float) -> ScratchTable:
    """Return candidate pairs ``one < other``. ``members`` must include each set's ``size``."""
    with leaving_no_scratch() as save_result:
        item_counts = members.groupBy("item").count()
        common_items = _materialize_ids(
            item_counts.filter(col("count") > MAX_SETS_PER_RARE_ITEM).select("item")
        )
        flagged = members.join(
            common_items.withColumn("is_common", lit(True)), "item", "left"
        )
        common_counts = flagged.groupBy("set_id", "size").agg(
            count("is_common").alias("n_common")
        )
        set_stats = save(
            common_counts.withColumn(
                "is_ordinary", expr("n_common / size") >= min_jaccard
            )
        )
        pairs = _pairs_by_rare_items(
            members.join(common_items, "item", "left_anti"), set_stats, min_jaccard
        )
        if not (
            ordinary_ids := set_stats.rows.filter("is_ordinary").select("set_id")
        ).isEmpty():
            ordinary_members = members.join(
                _materialize_ids(ordinary_ids), "set_id", "left_semi"
            )
            pairs = pairs.union(_pairs_by_bands(ordinary_members, min_jaccard))
        return save_result(pairs)


def signatures(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Compute each set's LSH band keys (``bands``) and 1-bit MinHash ``sketch``.

    A single hash assigns items to bins and each bin keeps its minimum (Li, Owen and Zhang, "One
    permutation hashing", 2012), so each item is hashed once and whole sets are never collected.
    """
    hashed = members.select("set_id", xxhash64("item").alias("hash"))
    bin_minima = hashed.groupBy("set_id", pmod("hash", lit(SIGNATURE_LENGTH))).min(
        "hash"
    )
    minima = save(
        bin_minima.groupBy("set_id").agg(collect_list("min(hash)").alias("minima"))
    )
    band_indexes, weights = _build_lsh_bands(minima.n_rows, min_jaccard)
    ship_library(members.sparkSession)

    def iter_signatures(batch: pa.Array) -> Iterator[np.ndarray]:
        return (
            _densify_signature(row.values.to_numpy().view(np.uint64)) for row in batch
        )

    @arrow_udf("array<long>")
    def hash_bands(batch: pa.Array) -> pa.Array:
        keys = (
            (signature[band_indexes] * weights).sum(axis=1)
            for signature in iter_signatures(batch)
        )
        return pa.array([row.view(np.int64) for row in keys], pa.list_(pa.int64()))

    @arrow_udf("array<long>")
    def build_sketch(batch: pa.Array) -> pa.Array:
        bits = (
            np.packbits(signature * _tables()[1] >> 63)
            for signature in iter_signatures(batch)
        )
        return pa.array([row.view(np.int64) for row in bits], pa.list_(pa.int64()))

    signatures_df = minima.rows.withColumns(
        {"bands": hash_bands("minima"), "sketch": build_sketch("minima")}
    )
    return signatures_df.drop("minima")


def find_lsh_pairs(signatures_df: DataFrame) -> DataFrame:
    """Return the distinct pairs ``one < other`` that share a band in the output of ``signatures``.

    Band keys are shuffled once, and only those shared by multiple sets are materialized.
    """
    # With a plain explode, Spark would compute the band keys twice: first for a non-empty check.
    postings = signatures_df.select("set_id", explode_outer("bands").alias("band"))
    with_counts = postings.withColumn(
        "n_sets", count("*").over(Window.partitionBy("band"))
    )
    shared_bands = save(with_counts.filter("n_sets > 1").drop("n_sets")).rows
    collisions = tiled_self_join(shared_bands, ["band"], "set_id").filter(
        "one.set_id != other.set_id"
    )
    return collisions.selectExpr(
        "one.set_id AS one", "other.set_id AS other"
    ).distinct()


def _pairs_by_rare_items(
    rare_members: DataFrame, set_stats: ScratchTable, min_jaccard: float
) -> DataFrame:
    """Return the pairs that share enough rare items, excluding pairs of two ordinary sets.

    A pair qualifies if it would reach ``min_jaccard`` given maximal overlap of its common items.
    """
    left, right = (
        rare_members.select("set_id", "item").toDF(side, "item")
        for side in ("one", "other")
    )
    shared_items = left.join(right.hint("merge"), "item").filter("one < other")
    pairs = shared_items.groupBy("one", "other").agg(count("*").alias("n_rare"))
    for side in ("one", "other"):
        stats_df = set_stats.rows.select(
            "set_id", struct("size", "n_common", "is_ordinary")
        )
        is_small = set_stats.n_rows <= _MAX_BROADCAST_IDS
        pairs = pairs.join(
            broadcast_if(is_small, stats_df.toDF(side, f"{side}_set")), side
        )
    max_intersection = expr("n_rare + least(one_set.n_common, other_set.n_common)")
    min_union = greatest(
        expr("one_set.size + other_set.size") - max_intersection, lit(1)
    )
    candidates = pairs.filter(max_intersection / min_union >= min_jaccard)
    return candidates.filter("NOT (one_set.is_ordinary AND other_set.is_ordinary)")[
        ["one", "other"]
    ]


def _pairs_by_bands(members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return the pairs that share an LSH band, pruned by their sketch-based Jaccard estimate."""
    signatures_df = signatures(members, min_jaccard)
    pairs = find_lsh_pairs(signatures_df)
    sketches = save(signatures_df.select("set_id", "sketch")).rows
    for side in ("one", "other"):
        pairs = pairs.join(sketches.toDF(side, f"{side}_sketch"), side)
    hamming_terms = (
        f"bit_count(one_sketch[{i}] ^ other_sketch[{i}])"
        for i in range(SIGNATURE_LENGTH // 64)
    )
    estimated_jaccard = 1 - 2 * expr(" + ".join(hamming_terms)) / SIGNATURE_LENGTH
    return pairs.filter(estimated_jaccard >= min_jaccard - _SKETCH_MARGIN).select(
        "one", "other"
    )


def _materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize set or item ids, with a join hint that keeps members from being broadcast."""
    saved = save(ids)
    return broadcast_if(saved.n_rows <= _MAX_BROADCAST_IDS, saved.rows)


def _build_lsh_bands(n_sets: int, min_jaccard: float) -> tuple[np.ndarray, np.ndarray]:
    """Return each band's bin indexes and hash weights; a trailing weight of 0 shortens a band."""
    band_length = math.log(9 * max(n_sets, 1)) / -math.log(
        min(BACKGROUND_SIMILARITY, min_jaccard / 2)
    )
    n_bands = math.ceil(
        _EXPECTED_BANDS / ((1 - _BAND_MARGIN) * min_jaccard) ** band_length
    )
    rng = np.random.default_rng(0)
    shape = (n_bands, math.ceil(band_length))
    weights = rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1
    if band_length > 1:
        weights[: int(-band_length % 1 * n_bands), -1] = 0
    return rng.integers(SIGNATURE_LENGTH, size=shape), weights


def _densify_signature(minima: np.ndarray) -> np.ndarray:
    """Build the signature, filling each empty bin from the first non-empty bin in its probe order.

    The probability that two sets match in a bin still equals their Jaccard similarity (Shrivastava,
    "Optimal densification for fast and accurate minwise hashing", 2017).
    """
    signature = np.zeros(SIGNATURE_LENGTH, np.uint64)
    filled_bins = (minima % SIGNATURE_LENGTH).astype(np.intp)
    if len(filled_bins) < SIGNATURE_LENGTH:
        signature = minima[_tables()[0][filled_bins].argmin(axis=0)]
    signature[filled_bins] = minima
    return signature


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the probe orders (one column per bin) and per-bin multipliers for the sketch bits."""
    rng = np.random.default_rng(1)
    probe_orders = (
        rng.random((SIGNATURE_LENGTH, SIGNATURE_LENGTH))
        .argsort(axis=0)
        .astype(np.int16)
    )
    return (
        probe_orders,
        rng.integers(1 << 64, size=SIGNATURE_LENGTH, dtype=np.uint64) | 1,
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size``, and the smallest id and count of the sets identical to it."""
    fingerprint_cols = ["size", "low", "high"]
    fingerprints = members.groupBy("set_id").agg(
        count("*").alias("size"),
        expr("bit_xor(xxhash64(-1, item))").alias("low"),
        expr("bit_xor(xxhash64(-2, item))").alias("high"),
    )
    fingerprints = save(fingerprints.filter(col("size") >= min_size)).rows
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("set_id").alias("representative"), count("*").alias("n_copies")
    )
    return KeyStats.of(representatives, "n_copies").attach(
        fingerprints, fingerprint_cols, spread_by=["set_id"]
    )


def _count_shared_items(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``n_shared`` for each candidate pair, shuffling only the members of candidate sets."""
    candidate_ids = candidates.selectExpr(
        "explode(array(one, other)) AS set_id"
    ).distinct()
    candidate_members = save(
        members.join(_materialize_ids(candidate_ids), "set_id", "left_semi")
    )
    items = shuffled_if_many(candidate_members.rows, candidate_members.n_rows)
    return (
        candidates.join(items.toDF("one", "item"), "one")
        .join(items.toDF("other", "item"), ["other", "item"])
        .groupBy("one", "other")
        .agg(count("*").alias("n_shared"))
    )
