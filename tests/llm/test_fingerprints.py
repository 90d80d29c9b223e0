import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from kinsift.llm.fingerprints import (
    GEAR_TABLE,
    Chunker,
    fingerprint_to_hex,
    compute_chunk_spans,
    containment,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    make_documents_df,
    random_text,
    sorted_rows,
)


def rolling_hash_chunks(text, normal_size=64):
    """Split text into chunks with a byte-by-byte rolling hash that resets at each boundary."""
    (strict_mask, loose_mask), gear_table = (
        Chunker(normal_size).masks,
        GEAR_TABLE.tolist(),
    )
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**32
        is_cut_candidate = not rolling_hash & (
            strict_mask if len(chunk) <= normal_size else loose_mask
        )
        if (is_cut_candidate and len(chunk) >= normal_size // 4) or len(
            chunk
        ) == 4 * normal_size:
            chunks.append(bytes(chunk))
            chunk, rolling_hash = bytearray(), 0
    return chunks + [bytes(chunk)] * bool(chunk)


def brute_force_containment(part, whole):
    part_chunks = set(rolling_hash_chunks(part))
    whole_chunks = set(rolling_hash_chunks(whole))
    return (
        sum(map(len, part_chunks & whole_chunks)) / sum(map(len, part_chunks))
        if part_chunks
        else float(not whole_chunks)
    )


def compute_containment(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprinted_df = with_fingerprints(pairs_df, one="one", other="other")
    return [
        score
        for score, in fingerprinted_df.select(
            containment(col("one"), col("other"))
        ).collect()
    ]


@pytest.mark.parametrize("normal_size", [32, 64, 1024])
def test_chunk_boundaries_match_rolling_hash_regardless_of_preceding_text(normal_size):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(0), 30_000),
        "",
        random_text(random.Random(1), 300),
    ]
    bounds, starts, _ = Chunker(normal_size).cut(pa.array(texts))
    for text, actual_starts in zip(texts, np.split(starts, bounds[1:-1])):
        lengths = [len(chunk) for chunk in rolling_hash_chunks(text, normal_size)]
        assert actual_starts.tolist() == np.cumsum([0, *lengths])[:-1].tolist()


def test_normalized_chunking_keeps_sizes_near_target():
    lengths = np.diff(
        Chunker(256).cut(pa.array([random_text(random.Random(0), 50_000)])).starts
    )
    assert 256 <= lengths.mean() <= 384 and lengths.std() < 0.55 * lengths.mean()


def test_containment_matches_brute_force(spark):
    text_a, text_b = (random_text(random.Random(seed), 400) for seed in (1, 2))
    parts = (None, "", "x" * 999, text_a, text_a * 3)
    wholes = (None, text_a + text_b, text_b)
    pairs = [(part, whole) for part in parts for whole in wholes]
    assert compute_containment(spark, pairs) == [
        brute_force_containment(*pair) for pair in pairs
    ]


def test_containment_detects_shifted_and_quoted_but_not_unrelated_text(spark):
    text, other_text = (random_text(random.Random(seed), 2000) for seed in (1, 2))
    pairs = [
        (text, "!" + text),
        (text, other_text + text + other_text),
        (text + other_text, text),
        (text, other_text),
    ]
    shifted, quoted, half, unrelated = compute_containment(spark, pairs)
    assert min(shifted, quoted) > 0.97 and 0.45 < half < 0.52 and unrelated == 0


def test_edge_case_rows_preserve_columns_and_spans_cover_text(spark):
    rows = edge_case_rows()
    docs = make_documents_df(spark, rows).withColumn("fingerprint", lit("replaced"))
    fingerprinted_df = with_fingerprints(docs)
    assert fingerprinted_df.columns == docs.columns
    actual = fingerprinted_df.select(
        "doc_id", "text", "fingerprint", fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert [tuple(row[:2]) for row in actual] == rows
    spans = compute_chunk_spans(docs).collect()
    expected_spans = []
    for doc_id, text, digests, hex_fingerprint in actual:
        chunks = rolling_hash_chunks(text)
        assert digests == sorted(set(digests)) and len(digests) == len(set(chunks))
        assert hex_fingerprint == "".join(
            f"{digest % 2**64:016x}" for digest in digests
        )
        ends = np.cumsum(list(map(len, chunks))).tolist()
        expected_spans += [
            (doc_id, end - len(chunk), len(chunk)) for chunk, end in zip(chunks, ends)
        ]
    assert sorted_rows(span[:3] for span in spans) == sorted_rows(expected_spans)
    assert {span.digest for span in spans} == {
        digest for row in actual for digest in row[2]
    }


def test_handles_empty_input_and_rejects_invalid_chunk_size(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        with_fingerprints(empty_df).collect()
        == compute_chunk_spans(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        with_fingerprints(empty_df, normal_size=100)
