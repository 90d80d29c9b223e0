"""Split batches of texts on ASCII whitespace, storing word offsets and hashes in flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import xxhash

from kinsift.llm.arrays import TextArray, segment_ids, to_utf8_buffer

# Multipliers of the SplitMix64 generator.
_ODD, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Hashing is vectorised, eight bytes at a time, up to this length; longer words are hashed individually.
_SHORT_WORD_BYTES = 64


class WordSpans:
    """Word ``w`` is ``data[starts[w]:ends[w]]``; text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: TextArray):
        self.data, self.byte_bounds = to_utf8_buffer(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        return segment_ids(self.bounds)

    @cached_property
    def n_left(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray((len(self.data),), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * _ODD
        hashes = mix64(
            hashes ^ (uint64_view[self.starts] & _PREFIX_MASKS[lengths.clip(max=8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_MASKS[remaining.clip(max=8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def phrase_hashes(self, n_words: int) -> np.ndarray:
        """Hash the n-gram starting at each word; invalid where its text has fewer than ``n_words`` left."""
        hashes = self.hashes.copy()
        for offset in range(1, min(n_words, len(self))):
            hashes *= _ODD
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def text_hashes(self, text_indices: np.ndarray) -> np.ndarray:
        """Hash the full word sequence of each selected text. Intended for short texts."""
        hashes = np.zeros(len(text_indices), np.uint64)
        for offset in range(self.counts[text_indices].max(initial=0)):
            has_word = self.counts[text_indices] > offset
            hashes[has_word] = (
                hashes[has_word] * _ODD
                + self.hashes[self.bounds[text_indices[has_word]] + offset]
            )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit ``values`` in place."""
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= factor
    values ^= values >> np.uint64(31)
    return values
