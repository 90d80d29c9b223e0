import hashlib
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col

from kinsift.llm.byte_pairs import Vocabulary, encode
from kinsift.llm.chunks import WORD_PATTERN, resolve_vocabulary_path
from kinsift.llm.queries import encoding_round_trip
from tests.llm.corpus import edge_case_rows, make_documents_df, sorted_rows

ENGLISH_VOCAB = Vocabulary.read(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
MULTILINGUAL_VOCAB = Vocabulary.read(
    resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
)


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    pattern = WORD_PATTERN.pattern
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_corpus_encoding_matches_tiktoken(spark, corpus_dir, corpus_rows):
    reference_encode = make_reference_encoder(ENGLISH_VOCAB)
    expected = []
    for doc_id, text in corpus_rows:
        ids = reference_encode(text)
        digests = map(
            hashlib.sha256, (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert sorted_rows(encoding_round_trip(spark, corpus_dir)) == sorted_rows(expected)


@pytest.mark.parametrize(
    "vocabulary", [ENGLISH_VOCAB, MULTILINGUAL_VOCAB], ids=["english", "many"]
)
def test_round_trips_edge_cases_and_all_tokens(spark, vocabulary):
    all_tokens_text = "\n".join(
        token.decode(errors="ignore") for token in vocabulary.tokens
    )
    rows = [*edge_case_rows(), (99, all_tokens_text)]
    reference_encode = make_reference_encoder(vocabulary)
    encoded = encode(make_documents_df(spark, rows), vocabulary)
    actual = encoded.withColumn("decoded", vocabulary.decode(col("ids")))
    assert sorted_rows(actual) == sorted_rows(
        (i, reference_encode(t), (t or "").encode()) for i, t in rows
    )


def test_encode_handles_empty_input(spark):
    assert encode(make_documents_df(spark, []), ENGLISH_VOCAB).collect() == []
