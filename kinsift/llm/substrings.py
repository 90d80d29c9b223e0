"""Find and remove repeated passages using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a complete
block. Only these blocks are indexed. The algorithm has three steps:

1. Probe the index with every rolling block in the corpus. A match at another position is an *anchor*.
2. Extend each anchor left and right to all windows that have it as their first complete block.
   Group identical windows and find each group's first occurrence. Pairs of positions are never
   generated, so a passage with a million copies costs a million entries.
3. Merge consecutive windows whose first occurrences are also consecutive into one maximal repeat.

False positives in step 1 only add work. Step 2 treats windows as equal if their 64-bit hashes match
within a shard selected by other hash bits; the collision probability is below 1e-6 per shard.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from kinsift.llm import parcels
from kinsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    lookup_sorted,
    find_run_offsets,
    segment_sums,
)
from kinsift.llm.columns import select_id_and_text
from kinsift.llm.parcels import DocumentBuckets, unpack_values
from kinsift.llm.words import WordSpans, mix64

WINDOW_SIZE = 20

_IS_BLOCK, _IS_REPEATED = 1, 2
_NULL_ID = np.iinfo(np.int64).max


class _Repeats(NamedTuple):
    """Repeats in a bucket; ``at`` is the word offset across all of the bucket's texts."""

    at: np.ndarray
    length: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray


def find_repeats(docs: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Find passages of at least ``window`` words that also start at an earlier position.

    Returns ``doc_id``, ``start`` and ``length`` in words, and the first occurrence's
    ``source_id`` and ``source_start``. Passages with different sources may overlap. Edge cases are
    handled as in ``remove_repeats``.
    """

    def build_repeats_table(
        bucket: pa.Table, words: WordSpans, repeats: _Repeats
    ) -> pa.Table:
        text_indices = words.text_of[repeats.at]
        return pa.table(
            {
                "doc_id": bucket["doc_id"].take(text_indices),
                "start": repeats.at - words.bounds[text_indices],
                "length": repeats.length,
                "source_id": pa.array(
                    repeats.source_id, mask=repeats.source_id == _NULL_ID
                ),
                "source_start": repeats.source_start,
            }
        )

    schema = "doc_id long, start long, length long, source_id long, source_start long"
    return _process_repeats(
        select_id_and_text(docs), window, build_repeats_table, schema
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Remove every word covered by a ``window`` that also starts at an earlier position.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Each word is removed
    with its trailing whitespace; the rest is unchanged. Adds ``n_words`` and ``n_removed``,
    overwriting existing columns with those names, and preserves other columns.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the
    same id are ordered by text, so only the first of several duplicate rows keeps its words; rows
    with a null id sort last. Empty input returns no rows.
    """

    def remove_repeated_words(
        bucket: pa.Table, words: WordSpans, repeats: _Repeats
    ) -> pa.Table:
        is_removed = _interval_mask(len(words), repeats.at, repeats.at + repeats.length)
        return pa.table(
            {
                "row": bucket["row"],
                "text": pc.if_else(
                    bucket["text"].is_valid(), _remove_words(words, is_removed), None
                ),
                "n_words": words.counts,
                "n_removed": segment_sums(is_removed, words.bounds),
            }
        )

    rows = docs.drop("n_words", "n_removed").select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    schema = rows.selectExpr("row", "text", "0L AS n_words", "0L AS n_removed").schema
    return (
        _process_repeats(rows, window, remove_repeated_words, schema)
        .withColumn("row", col("row").withField("text", col("text")))
        .select("row.*", "n_words", "n_removed")
    )


def _process_repeats(
    docs: DataFrame,
    window: int,
    build_output: Callable[[pa.Table, WordSpans, _Repeats], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    buckets = DocumentBuckets.of(docs)
    n_shards = buckets.n_shards
    block_size = (window + 1) // 2

    def build_probes(bucket: pa.Table) -> pa.Table:
        words = WordSpans(bucket["text"])
        text_lengths = words.counts[words.text_of]
        is_block = (text_lengths - words.n_left) % block_size == 0
        tagged_keys = (
            parcels.make_shard_keys(words.phrase_hashes(block_size), n_shards) << 1
            | is_block
        )
        tagged_keys = np.sort(
            tagged_keys[(words.n_left >= block_size) & (text_lengths >= window)]
        )
        run_offsets = find_run_offsets(tagged_keys >> 1)
        last_keys = tagged_keys[run_offsets[1:] - 1]
        flags = np.where(last_keys & 1, _IS_BLOCK, 0) | np.where(
            np.diff(run_offsets) > 1, _IS_REPEATED, 0
        )
        return parcels.pack_for_shards(
            bucket,
            last_keys >> 33,
            prints=(last_keys >> 1).astype(np.uint32),
            flags=flags.astype(np.uint8),
        )

    def extend_anchors(bucket: pa.Table, anchors: pa.Table) -> pa.Table:
        words = WordSpans(bucket["text"])
        block_hashes = words.phrase_hashes(block_size)
        keys = np.sort(unpack_values(anchors, "keys", np.uint64))
        hits, _ = lookup_sorted(keys, parcels.make_shard_keys(block_hashes, n_shards))
        is_candidate = _interval_mask(
            len(words), np.maximum(hits - block_size + 1, 0), hits + 1
        )
        positions = np.flatnonzero(is_candidate & (words.n_left >= window))
        window_hashes = words.phrase_hashes(window)
        _, first_indices, counts = np.unique(
            window_hashes[positions], return_index=True, return_counts=True
        )
        order = np.argsort(first_indices)
        positions = positions[first_indices[order]]
        is_repeated = counts[order] > 1
        text_indices = words.text_of[positions]
        return parcels.pack_for_shards(
            bucket,
            parcels.hash_to_shard(
                mix64(block_hashes[positions])
                + block_hashes[positions + window - block_size],
                n_shards,
            ),
            prints=window_hashes[positions],
            is_repeated=is_repeated,
            doc_id=bucket["doc_id"].fill_null(_NULL_ID).to_numpy()[text_indices],
            text_at=words.bounds[text_indices].astype(np.uint32),
            at=positions.astype(np.uint32),
        )

    def merge_windows(bucket: pa.Table, sources: pa.Table) -> pa.Table:
        words = WordSpans(bucket["text"])
        return build_output(
            bucket, words, _find_maximal_repeats(words, sources, window)
        )

    def binary_fields(*names: str) -> str:
        return ", ".join(f"{name} binary" for name in names)

    probes = buckets.ask(
        build_probes, f"bucket long, shard long, {binary_fields('prints', 'flags')}"
    )
    anchors = parcels.apply_per_shard(
        probes, _find_anchors, f"bucket long, {binary_fields('keys')}"
    )
    request_fields = binary_fields("prints", "is_repeated", "doc_id", "text_at", "at")
    candidates = buckets.receive(
        anchors, extend_anchors, f"bucket long, shard long, {request_fields}"
    )
    response_fields = binary_fields("at", "is_source", "source_id", "source_start")
    sources = parcels.apply_per_shard(
        candidates, _find_first_occurrences, f"bucket long, {response_fields}"
    )
    return buckets.receive(sources, merge_windows, schema)


def _find_anchors(probes: pa.Table) -> pa.Table:
    """Index a shard's blocks, probe the index, and return the matching keys for each bucket."""
    fingerprints = unpack_values(probes, "prints", np.uint32)
    flags = unpack_values(probes, "flags", np.uint8)
    index = np.sort(fingerprints[flags & _IS_BLOCK > 0])
    hits, entries = lookup_sorted(index, fingerprints)
    # Every block matches itself once, so an anchor needs more than one occurrence.
    n_occurrences = np.bincount(entries, 1 + (flags[hits] & _IS_REPEATED > 0))
    hits = hits[n_occurrences[entries] > 1]
    keys = np.uint64(probes["shard"][0].as_py() << 32) | fingerprints[hits]
    return parcels.pack_messages(
        "bucket", parcels.get_sender_buckets(probes, "flags", np.uint8)[hits], keys=keys
    )


def _find_first_occurrences(windows: pa.Table) -> pa.Table:
    """Return the first occurrence of each duplicated window to the buckets that contain it."""
    fingerprints = unpack_values(windows, "prints", np.uint64)
    doc_ids = unpack_values(windows, "doc_id", np.int64)
    positions = unpack_values(windows, "at", np.uint32)
    buckets = parcels.get_sender_buckets(windows, "at", np.uint32)
    order = np.lexsort((buckets, doc_ids, fingerprints))
    run_offsets = find_run_offsets(fingerprints[order])
    source_indices = np.empty_like(order)
    source_indices[order] = np.repeat(order[run_offsets[:-1]], np.diff(run_offsets))
    is_shared = np.bincount(source_indices)[source_indices] > 1
    duplicates = np.flatnonzero(is_shared | unpack_values(windows, "is_repeated", bool))
    return parcels.pack_messages(
        "bucket",
        buckets[duplicates],
        at=positions[duplicates],
        is_source=source_indices[duplicates] == duplicates,
        source_id=doc_ids[source_indices[duplicates]],
        source_start=(positions - unpack_values(windows, "text_at", np.uint32))[
            source_indices[duplicates]
        ],
    )


def _find_maximal_repeats(words: WordSpans, sources: pa.Table, window: int) -> _Repeats:
    window_hashes = words.phrase_hashes(window)
    first_positions = unpack_values(sources, "at", np.uint32)
    order = np.argsort(window_hashes[first_positions])
    positions, entries = lookup_sorted(
        window_hashes[first_positions[order]], window_hashes
    )
    entries = order[entries]
    is_source = unpack_values(sources, "is_source", bool)[entries] & (
        positions == first_positions[entries]
    )
    is_repeat = ~is_source & (words.n_left[positions] >= window)
    positions = positions[is_repeat]
    entries = entries[is_repeat]
    source_id = unpack_values(sources, "source_id", np.int64)[entries]
    source_start = unpack_values(sources, "source_start", np.uint32)[entries].astype(
        np.int64
    )
    run_offsets = find_run_offsets(
        positions - np.arange(len(positions)),
        words.text_of[positions],
        source_id,
        source_start - positions,
    )
    run_starts = run_offsets[:-1]
    return _Repeats(
        positions[run_starts],
        np.diff(run_offsets) + window - 1,
        source_id[run_starts],
        source_start[run_starts],
    )


def _interval_mask(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``n`` marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(deltas[:n]) > 0


def _remove_words(words: WordSpans, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the words flagged in ``is_removed`` and their trailing whitespace."""
    removed_indices = np.flatnonzero(is_removed)
    next_start = np.append(words.starts, len(words.data))[removed_indices + 1]
    ends = np.minimum(next_start, words.byte_bounds[words.text_of[removed_indices] + 1])
    edges = np.hstack(
        [
            0,
            np.stack([words.starts[removed_indices], ends], axis=1).ravel(),
            len(words.data),
        ]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    bytes_removed_before = sizes_to_offsets(ends - words.starts[removed_indices])[
        np.searchsorted(removed_indices, words.bounds)
    ]
    return to_binary_array(
        words.data[keep_mask], words.byte_bounds - bytes_removed_before
    ).view(pa.string())
