"""Split texts into chunks that tokenize independently, so each distinct chunk is tokenized once.

A chunk ends where a space or line feed follows a non-whitespace character. The usual
pre-tokenization patterns of BPE tokenizers never match across such a boundary.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from kinsift.llm.arrays import TextArray, to_binary_array, to_utf8_buffer

# Pre-tokenization pattern for byte-level vocabularies; each match is encoded independently.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Larger text slices contain more duplicate chunks, so dictionary encoding saves more work.
TEXT_BYTES_PER_DICTIONARY = 12 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DictionaryEncodedChunks:
    """Texts stored as indices into a dictionary of distinct chunks.

    Text ``i`` consists of ``distinct[n]`` for each n in ``numbers[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> DictionaryEncodedChunks:
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (
            data[:-1] > 0x20
        )
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(chunk_offsets, text_offsets),
        )


def decode_chunks(chunks: pa.Array) -> list[str]:
    """Decode binary ``chunks`` as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


class ChunkCache:
    """Caches the result of ``compute`` per chunk, in Arrow arrays totalling at most ``n_bytes``."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], n_bytes: int = 64 << 20
    ):
        self._compute, self._n_bytes = compute, n_bytes
        self._parts: list[pa.RecordBatch] = []

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the result for each of ``distinct_chunks``, computing only the cache misses."""
        # Build the hash table on the few requested chunks and probe it with the many cached ones.
        cached_chunks = pa.chunked_array(
            [part["chunk"] for part in self._parts], pa.binary()
        )
        request_indices = pc.index_in(cached_chunks, distinct_chunks)
        hit_indices = request_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_chunks)) == 0
        )
        new_chunks = distinct_chunks.take(miss_indices)
        new_results = self._compute(decode_chunks(new_chunks))
        cached_results = pa.chunked_array(
            [part["result"] for part in self._parts], new_results.type
        )
        results = pa.concat_arrays(
            [*cached_results.filter(request_indices.is_valid()).chunks, new_results]
        )

        # Frequent chunks tend to be cached early, so the oldest batch is evicted last.
        self._parts.append(
            pa.record_batch({"chunk": new_chunks, "result": new_results})
        )
        self._parts = [part for part in self._parts if len(part)]
        while sum(part.nbytes for part in self._parts) > self._n_bytes:
            self._parts.pop(len(self._parts) // 2)
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
