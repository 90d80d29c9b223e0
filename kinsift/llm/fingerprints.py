"""Document fingerprinting with content-defined chunking, and containment scores between texts.

A rolling gear hash runs over a text's UTF-8 bytes, and a chunk ends where the masked hash bits are
zero. Cut points therefore depend on the preceding bytes rather than on their offset, so an
insertion only changes the chunks around it. A stricter mask applies up to the normal chunk size and
a looser one beyond it, which narrows the size distribution (Xia et al., "FastCDC", 2016).

A fingerprint is the sorted set of a text's chunk digests. Each digest is a 64-bit integer whose low
bits hold the chunk length, so Spark's built-in array functions can intersect fingerprints and
weight chunks by size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from kinsift.llm.arrays import (
    TextArray,
    to_list_array,
    find_run_offsets,
    segment_ids,
    split_batches,
    iter_text_slices,
    to_utf8_buffer,
)
from kinsift.llm.columns import select_id_and_text
from kinsift.llm.memory import releasing
from kinsift.llm.words import mix64
from kinsift.sources.shipping import ship_library

# The value each byte adds to the gear hash, which is shifted left by one bit before each addition.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)

_LENGTH_MASK = (1 << 13) - 1

# Hash this many bytes at a time so that the working set fits in the CPU cache.
_BYTES_PER_BLOCK = 1 << 16


class ChunkedTexts(NamedTuple):
    """The chunks of a batch of texts.

    Text ``i`` has chunks ``bounds[i]:bounds[i + 1]``; ``starts`` are byte offsets within that text.
    """

    bounds: np.ndarray
    starts: np.ndarray
    digests: np.ndarray


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of ``normal_size / 4`` to ``4 * normal_size`` bytes.

    The last chunk of a text may be shorter. Smaller chunks detect shorter shared passages but
    produce larger fingerprints.
    """

    normal_size: int = 64

    def __post_init__(self) -> None:
        if self.normal_size not in (32, 64, 128, 256, 512, 1024):
            raise ValueError("the normal size must be a power of two from 32 to 1024")

    @property
    def reach(self) -> int:
        """The number of hash bits used. Bit n depends on the last n + 1 bytes, all in the chunk."""
        return min(self.normal_size // 4, 32)

    @property
    def masks(self) -> tuple[int, ...]:
        """The cut-point masks: a strict one up to the normal size, and a loose one beyond it."""
        n_bits = self.normal_size.bit_length() - 1
        return tuple(
            ((1 << n) - 1) << (self.reach - n) for n in (n_bits + 1, n_bits - 1)
        )

    def cut(self, texts: TextArray) -> ChunkedTexts:
        data, text_bounds = to_utf8_buffer(texts)
        find_strict, find_loose = (
            flags.tobytes().find for flags in self._cut_flags(data)
        )
        min_size = self.normal_size // 4
        normal_size = self.normal_size
        max_size = 4 * self.normal_size
        cuts = [0]
        for start, end in pairwise(text_bounds.tolist()):
            while start < end:
                stop = (
                    find_strict(1, start + min_size - 1, start + normal_size) + 1
                    or find_loose(1, start + normal_size, start + max_size) + 1
                    or start + max_size
                )
                cuts.append(start := stop if stop < end else end)
        content, offsets = data.tobytes(), np.array(cuts)
        hashes = [
            xxhash.xxh3_64_intdigest(content[start:end])
            for start, end in pairwise(cuts)
        ]
        digests = np.array(hashes, np.uint64).view(np.int64) & ~_LENGTH_MASK | np.diff(
            offsets
        )
        bounds = np.searchsorted(offsets, text_bounds)
        return ChunkedTexts(
            bounds, offsets[:-1] - text_bounds[segment_ids(bounds)], digests
        )

    def fingerprints(self, texts: TextArray) -> pa.Array:
        bounds, _, digests = self.cut(texts)
        text_ids = segment_ids(bounds)
        digests = digests[np.lexsort((digests, text_ids))]
        distinct_indices = find_run_offsets(text_ids, digests)[:-1]
        return to_list_array(
            digests[distinct_indices], np.searchsorted(distinct_indices, bounds)
        )

    def _cut_flags(self, data: np.ndarray) -> np.ndarray:
        """Flag, for each mask, the bytes at which a chunk may end.

        The hash of the last 2n bytes equals the hash of the last n plus the hash n bytes earlier
        shifted left by n, so a few vectorised passes replace a byte-by-byte loop.
        """
        flags = np.zeros((2, len(data)), bool)
        for start in range(0, len(data), _BYTES_PER_BLOCK):
            overlap = min(start, self.reach)
            end = start + _BYTES_PER_BLOCK
            hashes = GEAR_TABLE.take(data[start - overlap : end])
            for step in range(self.reach.bit_length() - 1):
                n = 1 << step
                hashes[n:] += hashes[:-n] << n
            for mask_flags, mask in zip(flags, self.masks):
                mask_flags[start:end] = hashes[overlap:] & mask == 0
        return flags


def with_fingerprints(
    docs: DataFrame, normal_size: int = 64, **text_columns: str
) -> DataFrame:
    """Add fingerprint columns to ``docs``, without a shuffle.

    ``text_columns`` maps each output column to its source column; by default, ``fingerprint`` is
    computed from ``text``.

    Null or empty texts get an empty fingerprint, long texts are not truncated, and fingerprints are
    deterministic across runs. All rows are kept regardless of id. Other columns are preserved
    unless they share an output column's name. Empty input gives empty output.
    """
    chunker = Chunker(normal_size)
    ship_library(docs.sparkSession)

    @arrow_udf("array<long>")
    @releasing
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [
            chunker.fingerprints(texts[row_slice])
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(parts, pa.list_(pa.int64())).combine_chunks()

    column_map = text_columns or {"fingerprint": "text"}
    return docs.withColumns(
        {
            name: fingerprint(col(source).cast("string"))
            for name, source in column_map.items()
        }
    )


def compute_chunk_spans(docs: DataFrame, normal_size: int = 64) -> DataFrame:
    """Return one row per chunk, with ``doc_id``, ``start``, ``length`` and ``digest``.

    Spans are in bytes, and locate the passages that a text shares with another. Null or empty texts
    have no chunks. Duplicate rows and rows with null ids are chunked like any other. Other columns
    are ignored.
    """
    chunker = Chunker(normal_size)
    ship_library(docs.sparkSession)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bounds, starts, digests = chunker.cut(batch["text"])
            doc_ids = batch["doc_id"].take(segment_ids(bounds))
            columns = [doc_ids, starts, digests & _LENGTH_MASK, digests]
            yield pa.record_batch(columns, ["doc_id", "start", "length", "digest"])

    return select_id_and_text(docs).mapInArrow(
        chunk_batches, "doc_id long, start long, length long, digest long"
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction of ``query``'s distinct chunks found in ``reference``, weighted by bytes.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 lowercase hex digits per chunk."""
    hex_digests = transform(fingerprint, lambda digest: lpad(F.hex(digest), 16, "0"))
    return lower(array_join(hex_digests, ""))


def _total_chunk_bytes(fingerprint: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        fingerprint, zero, lambda acc, digest: acc + digest.bitwiseAND(_LENGTH_MASK)
    )
