import itertools
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from kinsift.llm.cap_filters import ProductCode, estimate_num_codes, cluster_by_cosine
from kinsift.llm.queries import near_duplicate_vectors
from kinsift.sources.scratch import Workspace
from tests.llm.corpus import brute_force_components, make_embeddings_df, sorted_rows


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector at the given cosine similarity to each of ``unit_vectors``."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(rows, threshold):
    unit_vectors = {
        row_index: normalize(np.array(vector, np.float32).astype(float))
        for row_index, (_, vector, label) in enumerate(rows)
        if label is not None
        and any(vector or [])
        and np.isfinite(np.array(vector, float)).all()
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(unit_vectors, 2)
        if rows[a][2] == rows[b][2] and len(unit_vectors[a]) == len(unit_vectors[b])
        if unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    ids = [row[0] for row in rows]
    return [
        (vec_id, *component)
        for vec_id, component in zip(ids, brute_force_components(ids, edges))
    ]


def test_corpus_clusters_match_brute_force(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"], table["label"]))
    expected = [(*row, row[0] == row[2]) for row in brute_force_duplicates(rows, 0.98)]
    assert sorted_rows(near_duplicate_vectors(spark, corpus_dir)) == sorted_rows(
        expected
    )


def test_handles_multi_tile_cluster_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    centres = normalize(rng.standard_normal((40, 64)))
    dense_cluster = random_vectors_at_cosine(rng, centres[[0] * 90], 0.997)
    vectors = [
        centres,
        dense_cluster,
        random_vectors_at_cosine(rng, centres, 0.99) * 7,
        random_vectors_at_cosine(rng, centres, 0.979),
    ]
    vectors = np.concatenate(vectors).tolist()
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [rows[3], (500, vectors[3], 1), (501, vectors[3], 2), (None, vectors[4], 1)]
    rows += [(502, vectors[3], None), (503, vectors[3], None)]
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [2.0],
        [3.0, 0.1],
    ]
    rows += [
        (*row, 1)
        for row in enumerate([*edge_cases, *edge_cases, [5.0], [3.0, 0.0]], 600)
    ]
    actual = cluster_by_cosine(make_embeddings_df(spark, rows), tile_side=32)
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicates(rows, 0.98))


def test_shuffle_volume_scales_linearly_with_cluster_size(spark, monkeypatch):
    saved_tables, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda *a, **k: saved_tables.append(original_save(*a, **k)) or saved_tables[-1],
    )
    for cluster_size in (500, 1000):
        rng = np.random.default_rng(0)
        centre = normalize(rng.standard_normal((1, 64)))
        boundary_vectors = [
            random_vectors_at_cosine(rng, centre[[0] * 6], cosine)
            for cosine in (0.99, 0.981, 0.97)
        ]
        vectors = np.concatenate(
            [
                *boundary_vectors,
                random_vectors_at_cosine(rng, centre[[0] * cluster_size], 0.998),
            ]
        ).tolist()
        # The codes depend on the row count, so pad with exact duplicates to give both runs the same filters.
        vectors += [vectors[-1]] * (1001 - cluster_size)
        rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
        actual = cluster_by_cosine(make_embeddings_df(spark, rows), tile_side=32)
        assert sorted_rows(actual) == sorted_rows(brute_force_duplicates(rows, 0.98))
    small_volume, large_volume = (
        table.figures["n_placed"]
        for table in saved_tables
        if "n_placed" in table.figures
    )
    assert large_volume < 2.5 * small_volume


@pytest.mark.parametrize(
    "dimension, n_rivals", [(3, 10**6), (64, 100), (64, 10**9), (384, 10**7)]
)
def test_filters_have_high_recall_at_threshold(dimension, n_rivals):
    rng = np.random.default_rng(1)
    matched_pairs = set()
    left = normalize(rng.standard_normal((500, dimension)))
    right = random_vectors_at_cosine(rng, left, 0.98)
    for seed in range(estimate_num_codes(n_rivals)):
        code = ProductCode(dimension, n_rivals, 0.98, seed)
        collisions = set(zip(*code.decode(left))) & set(zip(*code.decode(right)))
        matched_pairs |= {row for row, _ in collisions}
    assert len(matched_pairs) >= 0.95 * len(left)


def test_decode_returns_exactly_the_codewords_above_cap_height():
    code = ProductCode(12, 300, 0.999, seed=0)
    codewords = np.array(
        [np.sum(parts, axis=0) for parts in itertools.product(*code.blocks)]
    )
    unit_vectors = normalize(np.random.default_rng(2).standard_normal((30, 12)))
    scores = unit_vectors @ codewords.T
    expected = np.nonzero(
        (scores >= code.height) | (scores == scores.max(axis=1, keepdims=True))
    )
    assert len(code.blocks) == 3 and np.array_equal(code.decode(unit_vectors), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_cosine(make_embeddings_df(spark, [])).collect() == []
