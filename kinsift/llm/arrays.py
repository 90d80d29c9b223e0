"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kinsift.llm.memory import release_memory

TextArray = pa.Array | pa.ChunkedArray

# Intermediate arrays use roughly 20 times as much memory as the input text.
TEXT_BYTES_PER_SLICE = 4 << 20


def to_utf8_buffer(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def iter_text_slices(
    texts: TextArray, n_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``n_bytes`` of text each, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // n_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the size of their ``text`` column, freeing memory after each input batch."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], n_bytes):
            yield batch[row_slice]
        release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def lookup_sorted(
    sorted_hashes: np.ndarray, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes in ``query_hashes`` and in ``sorted_hashes``."""
    # Prefilter with a bitmap of the low bits, which rejects most misses far faster than binary search.
    mask = (1 << min((16 * len(sorted_hashes)).bit_length(), 26)) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[(sorted_hashes & mask).astype(np.intp)] = True
    candidates = np.flatnonzero(bitmap[(query_hashes & mask).astype(np.intp)])
    positions = np.searchsorted(sorted_hashes, query_hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[positions] == query_hashes[candidates]
    return candidates[is_match], positions[is_match]
