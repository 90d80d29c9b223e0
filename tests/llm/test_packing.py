import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kinsift.llm.chunks import resolve_vocabulary_path
from kinsift.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_pieces,
)
from kinsift.llm.queries import packing_plan
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    sorted_rows,
    with_clashing_columns,
)

TOKENIZER_PATH = resolve_vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()


def sequence_lengths(packed_pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_packs_entire_corpus_with_high_utilization(spark, corpus_dir, corpus_rows):
    packed_pieces = packing_plan(spark, corpus_dir).collect()
    expected = [
        (*p[:3], zlib.crc32(p[4]), p[3]) for p in expected_pieces(corpus_rows, 4096)
    ]
    assert sorted_rows(piece[:5] for piece in packed_pieces) == sorted_rows(expected)
    lengths = sequence_lengths(packed_pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.99 * 4096 * len(lengths)


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_packs_edge_case_inputs_across_multiple_pools(spark, rows):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), TOKENIZER_PATH, end_id=2, capacity=1000
    )
    packed_pieces = pack_pieces(pieces_df, capacity=1000, pieces_per_pool=20).collect()
    assert sorted_rows(piece[:5] for piece in packed_pieces) == sorted_rows(
        expected_pieces(rows, 1000)
    )
    assert all(length <= 1000 for length in sequence_lengths(packed_pieces))


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    rng, free_space = random.Random(capacity), {}
    lengths = [rng.randint(1, capacity) for _ in range(500)]
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, capacity)):
        tightest_fit = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert free_space.get(bin_id, capacity) == tightest_fit == capacity - offset
        free_space[bin_id] = tightest_fit - length


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, n, np.full(n, n, "<u4").tobytes()) for n in (2, 7, 8, 9)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long, ids binary")
    sequences = assemble_sequences(
        pack_pieces(with_clashing_columns(pieces_df), 12), pad_id=1, capacity=12
    ).collect()
    assert {
        tuple(s.doc_ids): np.frombuffer(s.ids, "<u4").tolist() for s in sequences
    } == {
        (9, 2): [9] * 9 + [2, 2, 1],
        (8,): [8] * 8,
        (7,): [7] * 7 + [1] * 5,
    }
