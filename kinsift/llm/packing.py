"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from kinsift.llm.arrays import (
    TextArray,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    segment_positions,
    split_batches,
)
from kinsift.llm.chunks import (
    TEXT_BYTES_PER_DICTIONARY,
    ChunkCache,
    DictionaryEncodedChunks,
)
from kinsift.llm.columns import select_id_and_text
from kinsift.sources.scratch import save
from kinsift.sources.shipping import ship_library

MAX_SEQUENCE_LENGTH = 4096

# Target number of pieces packed together. Each pool leaves about one sequence partially filled.
PIECES_PER_POOL = 4096

_CHUNKS_PER_CALL = 1000
_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into full-length pieces and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece. A null or
    empty text yields one piece containing only ``end_id``. Duplicate rows and rows with null ids
    are processed like any other; other columns are ignored, and empty input returns no rows.
    ``tokenizer_file`` must be a ``tokenizers`` library file whose tokens never span words.
    """
    tokenizer = _CachingTokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    ship_library(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tokenizer.require_separate_words()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_DICTIONARY):
            ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            piece_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
            doc_indices = segment_ids(piece_offsets)
            starts = segment_positions(piece_offsets) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        ids.astype(_TOKEN_ID_DTYPE, copy=False),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_pool: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece of ``length`` at most ``capacity``.

    Pieces are hash-partitioned evenly into pools, regardless of document or source, and each pool
    is packed in one task. Pieces of equal length are placed in input order. Sequence ids are unique
    but not consecutive. Existing ``sequence_id`` and ``offset`` columns are replaced, and all other
    columns are preserved. Empty input returns no rows.
    """
    ship_library(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id()
    saved = save(
        pieces.select(row_id.alias("serial"), "length", struct("*").alias("piece"))
    )
    n_pools = max(1, math.ceil(saved.n_rows / pieces_per_pool))

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        lengths = pool["length"].to_numpy()
        order = np.lexsort((pool["serial"].to_numpy(), -lengths))
        bin_id, offset = best_fit(lengths[order].tolist(), capacity)[
            np.argsort(order)
        ].T
        sequence_id = bin_id * n_pools + key[0].as_py()
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    schema = saved.rows.selectExpr(
        "piece", "serial AS sequence_id", "serial AS offset"
    ).schema
    pooled_df = saved.rows.withColumn("pool", pmod(xxhash64("serial"), lit(n_pools)))
    packed_df = pooled_df.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the ``doc_ids``, ``lengths`` and concatenated ``ids`` of each sequence's pieces.

    There is one row per ``sequence_id``. A sequence is padded to ``capacity`` unless its length is
    a power of two, which already batches well.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat(ids, padding).alias("ids"),
    )


def best_fit(lengths: list[int], capacity: int) -> np.ndarray:
    """Place each length, in order, in the tightest bin that fits; return bin ids and offsets."""
    open_bins = _CapacitySegmentTree(capacity)
    n_bins = 0
    placements = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of length {length} can't go into a window of {capacity}"
            )
        if best_bin := open_bins.take_tightest(length):
            bin_id, remaining = best_bin
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        placements.append((bin_id, capacity - remaining))
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
    return np.array(placements, np.int64).reshape(-1, 2)


class _CapacitySegmentTree:
    """A max segment tree over open bins, with one leaf per possible remaining capacity."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << (capacity - 1).bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the tightest bin that fits ``length``; return its id and remaining capacity."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._n_leaves
        bin_id = self._by_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def put(self, bin_id: int, remaining: int) -> None:
        self._by_room[remaining].append(bin_id)
        self._refresh(remaining)

    def _refresh(self, remaining: int) -> None:
        tree = self._largest
        node = self._n_leaves + remaining
        value = remaining if self._by_room[remaining] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


class _CachingTokenizer:
    """A tokenizer that is built once per worker and caches the encoding of each distinct chunk."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, with per-text offsets."""
        chunks = DictionaryEncodedChunks.of(texts)
        ids = self._memo(chunks.distinct).take(chunks.numbers)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[chunks.bounds].astype(
            np.int64
        )

    def require_separate_words(self) -> None:
        sample_text = (
            "One of the words,\nand  then 12 more.\n\nIn the end \n it's done. "
        )
        expected_ids = self._tokenizer.encode(sample_text, add_special_tokens=False).ids
        if self.encode(pa.array([sample_text]))[0].tolist() != expected_ids:
            raise ValueError("this tokenizer's tokens depend on neighbouring words")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        arrays = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            arrays.append(
                to_list_array(
                    np.array(encoding.ids, np.uint32), sizes_to_offsets(sizes)
                )
            )
        return pa.concat_arrays(arrays)
