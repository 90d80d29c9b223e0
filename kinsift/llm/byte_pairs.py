"""Byte-level BPE encoding and decoding as Spark higher-order functions.

A word is encoded by folding over the merges in rank order, each of which replaces every occurrence
of one symbol pair. A merge can only apply to a word that contains its token, so the fold runs over
about a dozen candidate ranks rather than all fifty thousand.
"""

from __future__ import annotations

import base64
import itertools
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    flatten,
    get,
    inline,
    replace,
    struct,
    transform,
)

from kinsift.llm.arrays import (
    to_list_array,
    find_run_offsets,
    split_batches,
    iter_text_slices,
    to_utf8_buffer,
)
from kinsift.llm.chunks import WORD_PATTERN, DictionaryEncodedChunks, decode_chunks
from kinsift.llm.columns import nested_literal, select_id_and_text, let
from kinsift.sources.shipping import ship_library

# During the fold each symbol is one character. A byte's code point is its value, and a merged
# token's code point is this offset plus its id.
_MERGED_MARKER = 0x10000

# Larger bundles deduplicate more words, but the JVM holds a whole bundle as boxed numbers.
_TEXT_BYTES_PER_BUNDLE = 7 << 20
_WORD_BYTES_PER_SEARCH = 1 << 18

_BUNDLE = """words array<struct<bytes: binary, ranks: array<int>>>,
    docs array<struct<doc_id: long, words: array<int>>>"""


class Vocabulary:
    """A BPE vocabulary of byte strings; a token's index is both its id and its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = tokens

    @classmethod
    def read(cls, rank_file: str) -> Vocabulary:
        """Read a ``tiktoken`` rank file, which has one base64 token and its rank per line."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)])

    def merge(self, word: Column, ranks: Column) -> Column:
        """Apply the merges in the ascending ``ranks`` to a binary ``word`` and return token ids."""
        pair_by_rank = nested_literal(self._pairs, "array<string>")
        symbol_by_rank = nested_literal(
            list(map(self._symbol, self.tokens)), "array<string>"
        )
        byte_ids = nested_literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

        def symbol_to_id(symbol: Column) -> Column:
            return coalesce(
                get(byte_ids, F.ascii(symbol)), F.ascii(symbol) - _MERGED_MARKER
            )

        return aggregate(
            ranks,
            F.decode(word, "ISO-8859-1"),
            lambda symbols, rank: replace(
                symbols, pair_by_rank[rank], symbol_by_rank[rank]
            ),
            lambda symbols: transform(F.split(symbols, ""), symbol_to_id),
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ``ids`` to bytes. Null input returns null; an unknown id raises an error."""
        return concat_pieces(ids, self.tokens)

    def ranks_within(self, words: pa.Array) -> pa.Array:
        """Return the sorted ranks of the merged tokens that occur as substrings of each word."""
        data, offsets = to_utf8_buffer(words)
        matches = self._token_finder.iter(data.tobytes().decode("latin-1"))
        end, rank = (
            np.fromiter(itertools.chain.from_iterable(matches), np.int64)
            .reshape(-1, 2)
            .T
        )
        word_idx = np.searchsorted(offsets, end, side="right") - 1
        keys = np.sort(
            (word_idx << 32 | rank)[end + 1 - self._lengths[rank] >= offsets[word_idx]]
        )
        keys = keys[find_run_offsets(keys)[:-1]]
        return to_list_array(
            keys.astype(np.int32), np.searchsorted(keys >> 32, range(len(words) + 1))
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.tokens)))

    @cached_property
    def _token_finder(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _pairs(self) -> list[str]:
        """The symbol pair merged at each rank, found by applying earlier merges to its token."""
        pairs = []
        for rank, token in enumerate(self.tokens):
            parts = [token[pos : pos + 1] for pos in range(len(token))]
            while len(parts) > 2:
                ranks = [self._ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
                pos = ranks.index(min(ranks))
                if ranks[pos] >= rank:
                    raise ValueError(
                        f"token {rank} is not the merge of two earlier ones"
                    )
                parts[pos] += parts.pop(pos + 1)
            pairs.append("".join(map(self._symbol, parts)))
        return pairs

    def _symbol(self, token: bytes) -> str:
        return chr(token[0] if len(token) == 1 else _MERGED_MARKER + self._ranks[token])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching ``tiktoken`` on ordinary text.

    Python splits texts into words and packs a few megabytes of documents into one bundle row, with
    their distinct words and each word's candidate merge ranks. The JVM applies the merges once per
    distinct word and concatenates the results. There is no shuffle, and memory use is independent
    of corpus size.

    Null or empty text produces no ids, and long texts are never truncated. Duplicate rows and rows
    with null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(vocabulary.tokens)
    )

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_BUNDLE):
            bundle = _build_bundle(batch, broadcast_vocab.value)
            # Release unused Arrow memory so the worker doesn't hold it while waiting for the JVM.
            pa.default_memory_pool().release_unused()
            yield bundle

    def assemble_docs(encoded_words: Column) -> Column:
        def lookup_ids(doc: Column) -> Column:
            return flatten(transform(doc["words"], lambda index: encoded_words[index]))

        return transform(
            "docs",
            lambda doc: struct(
                doc["doc_id"].alias("doc_id"), lookup_ids(doc).alias("ids")
            ),
        )

    encoded_words = transform(
        "words", lambda word: vocabulary.merge(word["bytes"], word["ranks"])
    )
    return (
        select_id_and_text(docs)
        .mapInArrow(build_bundles, _BUNDLE)
        .select(inline(let(encoded_words, assemble_docs)))
    )


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Look up ``ids`` in the binary ``pieces`` and concatenate the results.

    Pieces are joined as strings, whose bytes Spark copies without validation; folding ``concat``
    over them would take quadratic time.
    """
    lookup = nested_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    selected = transform(ids, lambda piece_id: lookup.cast("array<string>")[piece_id])
    return array_join(selected, "").cast("binary")


def _build_bundle(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Pack ``batch`` into one row holding its distinct words and each document's word indices."""
    chunks = DictionaryEncodedChunks.of(batch["text"])
    by_chunk = _split_into_words(chunks.distinct)
    dict_encoded = by_chunk.values.dictionary_encode()
    word_indices = to_list_array(
        dict_encoded.indices, by_chunk.offsets.to_numpy()
    ).take(chunks.numbers)
    by_doc = to_list_array(
        word_indices.values, word_indices.offsets.to_numpy()[chunks.bounds]
    )
    words = dict_encoded.dictionary
    slices = iter_text_slices(words, _WORD_BYTES_PER_SEARCH)
    ranks = pa.chunked_array(
        [vocabulary.ranks_within(words[s]) for s in slices], by_doc.type
    )
    columns = {
        "words": pa.StructArray.from_arrays(
            [words, ranks.combine_chunks()], ["bytes", "ranks"]
        ),
        "docs": pa.StructArray.from_arrays(
            [batch["doc_id"], by_doc], ["doc_id", "words"]
        ),
    }
    return pa.record_batch(
        {name: to_list_array(c, [0, len(c)]) for name, c in columns.items()}
    )


def _split_into_words(chunks: pa.Array) -> pa.Array:
    """Split each chunk into words. Most are a single run of letters and skip the slow regex."""
    is_word = pc.match_substring_regex(chunks.view(pa.string()), r"^ ?\pL+$")
    words = chunks.filter(is_word)
    others = chunks.filter(pc.invert(is_word))
    split = pa.array(
        map(WORD_PATTERN.findall, decode_chunks(others)), pa.list_(pa.binary())
    )
    word_lists = pa.concat_arrays(
        [split, to_list_array(words, np.arange(len(words) + 1))]
    )
    return word_lists.take(pc.sort_indices(pc.sort_indices(is_word)))
