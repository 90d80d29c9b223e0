"""Count byte-pair encoding (BPE) tokens without materialising them."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kinsift.llm.arrays import TextArray, segment_sums, split_batches
from kinsift.llm.chunks import (
    TEXT_BYTES_PER_DICTIONARY,
    WORD_PATTERN,
    ChunkCache,
    DictionaryEncodedChunks,
)
from kinsift.llm.columns import select_id_and_text
from kinsift.sources.shipping import ship_library

# Vocabulary files encode these bytes as the same code point, and the others from U+0100 upwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_SYMBOL = -1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass without a shuffle.

    ``tokenizer_file`` is a byte-level BPE file from the ``tokenizers`` library, and the counts match
    that library's: no special tokens are added, and one already in the text counts as one token.
    Null and empty texts have no tokens. Texts are never truncated. Duplicate rows and null ids each
    produce an output row; other columns are ignored, and empty input returns no rows.
    """
    counter = TokenCounter(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    ship_library(docs.sparkSession)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, TEXT_BYTES_PER_DICTIONARY):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"])
                    .fill_null(0)
                    .cast(pa.int64()),
                    "n_tokens": broadcast_counter.value.count_texts(batch["text"]),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_batches, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Count tokens using the merge table of a byte-level BPE tokenizer."""

    def __init__(self, tokenizer_config: dict):
        _validate_byte_level_bpe(tokenizer_config)
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        symbol_ids = {chr(byte): byte for byte in _VISIBLE_BYTES}
        symbol_ids |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(remapped_bytes)
        }
        self._merges: list[tuple[int, ...]] = []
        for merge in tokenizer_config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            tokens = (left, right, left + right)
            self._merges.append(
                tuple(symbol_ids.setdefault(s, len(symbol_ids)) for s in tokens)
            )

        # Merge ranks indexed by left and right symbol, shifted into the high bits of a heap entry.
        # The extra last row is for _NO_SYMBOL.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank << _POSITION_BITS
        special_tokens = sorted(
            (t["content"] for t in tokenizer_config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )

    def count_texts(self, texts: TextArray) -> pa.Array:
        chunks = DictionaryEncodedChunks.of(texts)
        counts = self._memo(chunks.distinct).to_numpy()
        return pa.array(segment_sums(counts[chunks.numbers], chunks.bounds))

    def count_word(self, word: bytes) -> int:
        """Count the tokens in ``word`` as its byte length minus its merges, in O(n log n) time.

        Symbols form a doubly linked list. A heap orders adjacent pairs by rank, then position;
        stale entries, whose pair has since changed, are skipped when popped.
        """
        ranks, merges, n_tokens = self._ranks, self._merges, len(word)
        symbols = [*word, _NO_SYMBOL]
        next_links = [*range(1, n_tokens + 2)]
        prev_links = [*range(-1, n_tokens)]
        heap = [
            rank | pos
            for pos in range(n_tokens - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & _POSITION_MASK
            left, right, merged = merges[entry >> _POSITION_BITS]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            n_tokens -= 1
            symbols[pos], symbols[right_pos] = merged, _NO_SYMBOL
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        return n_tokens

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(
            lambda chunks: pa.array(map(self._count_chunk, chunks), pa.int32())
        )

    def _count_chunk(self, chunk: str) -> int:
        if chunk.removeprefix(" ").isalpha() and not self._special.search(chunk):
            return self.count_word(chunk.encode())
        segments = self._special.split(chunk)
        words = (word for segment in segments for word in WORD_PATTERN.findall(segment))
        return len(segments) - 1 + sum(self.count_word(word.encode()) for word in words)


def _validate_byte_level_bpe(tokenizer_config: dict) -> None:
    model = tokenizer_config["model"]
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer_config.get("normalizer")
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in tokenizer_config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer can be counted"
        )
