import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinsift.llm.chunks import ChunkCache, resolve_vocabulary_path
from kinsift.llm.queries import document_token_counts
from kinsift.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import edge_case_rows, make_documents_df, sorted_rows

TOKENIZER_PATH = resolve_vocabulary_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
COUNTER = TokenCounter(json.loads(Path(TOKENIZER_PATH).read_text()))
FRAGMENTS = [*" \n\t  　\x85\x1c'sat1.é汉🙂", "<|endoftext|>", "the", "'ll", "  "]


def expected_counts(rows):
    return [
        (i, len((t or "").encode()), len(REFERENCE_TOKENIZER.encode(t or "").ids))
        for i, t in rows
    ]


def test_corpus_counts_match_reference_tokenizer(spark, corpus_dir, corpus_rows):
    expected = [(*row, row[2] > 512) for row in expected_counts(corpus_rows)]
    assert sorted_rows(document_token_counts(spark, corpus_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["awkward", "null", "none"]
)
def test_counts_tokens_for_edge_case_inputs(spark, rows):
    assert sorted_rows(
        count_tokens(make_documents_df(spark, rows), TOKENIZER_PATH)
    ) == sorted_rows(expected_counts(rows))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_chunking_preserves_token_counts(texts):
    actual = COUNTER.count_texts(pa.array(texts, pa.string())).to_pylist()
    assert actual == [len(REFERENCE_TOKENIZER.encode(text).ids) for text in texts]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_vocabulary_path("word_bpe_49k.json")
        )


@pytest.mark.parametrize(("n_bytes", "n_computed"), [(1 << 20, 55), (0, 100)])
def test_chunk_cache_returns_correct_results_at_any_capacity(n_bytes, n_computed):
    cache_misses = []

    def parse(chunks):
        cache_misses.extend(chunks)
        return pa.array(map(int, chunks), pa.int32())

    cache = ChunkCache(parse, n_bytes)
    for start in range(0, 50, 5):
        numbers = list(range(start, start + 10))[::-1]
        assert (
            cache(pa.array([b"%d" % number for number in numbers])).to_pylist()
            == numbers
        )
    assert len(cache_misses) == n_computed
