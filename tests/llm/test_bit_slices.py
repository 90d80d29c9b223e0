import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from kinsift.llm.bit_slices import BitSlicedIndex, top_k
from kinsift.llm.queries import nearest_vectors
from tests.llm.corpus import make_embeddings_df, sorted_rows


def brute_force_top_k(vectors, query_ids, k):
    quantized = {
        i: [math.floor(64 * x) for x in vector] for i, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(quantized[query_id], v)), i)
            for i, v in quantized.items()
        ]
        neighbors = sorted(score for score in scores if score[1] != query_id)[:k]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(neighbors, 1)
        )


def test_nearest_vectors_matches_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert sorted_rows(nearest_vectors(spark, corpus_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("k", [3, 500])
def test_top_k_handles_ties_and_edge_cases_across_blocks(spark, k):
    coarse_vectors = np.random.default_rng(1).integers(-2, 3, (150, 3)) / 4
    vectors = dict(enumerate(coarse_vectors.tolist(), -20))
    vectors |= {200: [0.0] * 3, 201: [], 202: [1.0], 203: [4096.0, -65536.0, 0.5, 2.0]}
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-math.inf],
    ]
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (None, [1.0] * 3),
        *enumerate(invalid_vectors, 300),
    ]
    df = make_embeddings_df(spark, [(*row, None) for row in rows])
    actual = top_k(df, df, k, rows_per_block=40, queries_per_block=60)
    assert sorted_rows(actual) == sorted_rows(brute_force_top_k(vectors, vectors, k))


def test_top_k_returns_no_rows_for_empty_input_or_self_match(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(1, [1.0], 0)])
    assert [
        top_k(*inputs).count()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


@pytest.mark.parametrize("spread", [1, 2, 40, 100_000])
def test_index_top_k_matches_argsort(spread):
    rng = np.random.default_rng(spread)
    rows, weights = (rng.integers(-spread, spread, (n, 9)) for n in (333, 17))
    query_indices, row_indices = BitSlicedIndex(rows).best(
        weights * 4, np.ones((17, 333), bool), 10
    )
    expected = np.argsort(-(weights @ rows.T), axis=1, kind="stable")[:, :10]
    assert [sorted(row_indices[query_indices == n]) for n in range(17)] == np.sort(
        expected
    ).tolist()


def test_top_k_raises_on_64_bit_score_overflow(spark):
    df = make_embeddings_df(spark, [(1, [3e38], 0), (2, [3e38], 0)])
    with pytest.raises(Exception, match="could exceed 64 bits"):
        top_k(df, df).collect()
