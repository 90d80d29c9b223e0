import math
from fractions import Fraction

import numpy as np
import pytest

from kinsift.llm.hard_negatives import SortedListIndex, mine_negatives
from tests.llm.corpus import make_embeddings_df, sorted_rows

UNBOUNDED_MARGINS = (-(2**62), 2**62)


def brute_force_hard_negatives(
    rows, anchor_ids, n_positives=5, n_negatives=3, margins=("0.5", "0.95")
):
    quantized = {i: [math.floor(256 * x) for x in vector] for i, vector, _ in rows}
    labels, (low, high) = {i: label for i, _, label in rows}, map(Fraction, margins)
    for anchor in anchor_ids:
        scores = {
            i: sum(a * b for a, b in zip(quantized[anchor], quantized[i]))
            for i in quantized
        }
        ranked = sorted(set(quantized) - {anchor}, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if labels[i] != labels[anchor]]
        for positive in [i for i in ranked if labels[i] == labels[anchor]][
            :n_positives
        ]:
            positive_score = scores[positive]
            hard_negatives = [
                i
                for i in negatives
                if low * positive_score <= scores[i] <= high * positive_score
            ]
            for rank, negative in enumerate(hard_negatives[:n_negatives], 1):
                yield anchor, positive, rank, negative, positive_score, scores[negative]


def test_handles_ties_duplicates_and_edge_cases_across_blocks(spark, as_if_large):
    rng = np.random.default_rng(1)
    coarse_vectors = (rng.integers(-2, 3, (120, 3)) / 4).tolist() + [
        [0.5, 0.25, 0.0]
    ] * 40
    labels = rng.choice(4, len(coarse_vectors), p=[0.7, 0.2, 0.08, 0.02]).tolist()
    rows = [(n, *row) for n, row in enumerate(zip(coarse_vectors, labels), -20)]
    rows += [
        (200, [0.0] * 3, 0),
        (201, [], 1),
        (202, [1.0], 1),
        (203, [4096.0, -65536.0, 0.5], 1),
    ]
    rows += [(204, [1.0, 1.0], 8), (205, [-1.0, -1.0, 0.0, 9.0], 8), (206, [1.0], 9)]
    invalid_vectors = [
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0],
        [3e38, 1.0],
    ]
    ignored_rows = [
        rows[5],
        (6, [9.0], 99),
        (None, [1.0] * 3, 0),
        (299, [1.0] * 3, None),
    ]
    df = make_embeddings_df(
        spark,
        rows + ignored_rows + [(n, v, 0) for n, v in enumerate(invalid_vectors, 300)],
    )
    actual = mine_negatives(df, df, rows_per_block=30, anchors_per_block=50)
    expected = sorted_rows(brute_force_hard_negatives(rows, [row[0] for row in rows]))
    assert len(expected) > 1000 and sorted_rows(actual) == expected


def test_supports_custom_margins_and_string_labels(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 16)).astype(np.float32) / 4
    rows = [(n, vector, "ab"[n % 2]) for n, vector in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label string")
    actual = mine_negatives(df.filter("vec_id < 9"), df, 2, 7, margins=(0.9, 1.1))
    assert sorted_rows(actual) == sorted_rows(
        brute_force_hard_negatives(rows, range(9), 2, 7, ("0.9", "1.1"))
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0], 0)])
    assert [
        mine_negatives(*inputs).count()
        for inputs in [(empty_df, single_row_df), (single_row_df, empty_df)]
    ] == [0, 0]


@pytest.mark.parametrize("n_dimensions, spread", [(1, 3), (2, 2), (3, 1000), (20, 50)])
def test_sorted_list_index_matches_full_sort(n_dimensions, spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread, (500, n_dimensions))
    index = SortedListIndex(vectors)
    allowed_mask = rng.random(500) < 0.8
    for anchor in rng.integers(-spread, spread, (30, n_dimensions)):
        scores = vectors @ anchor
        score_ranges = [UNBOUNDED_MARGINS, *rng.choice(scores, (4, 2)).tolist()]
        ranked = [
            row for row in np.argsort(-scores, kind="stable") if allowed_mask[row]
        ]
        expected = [
            [n for n in ranked if low <= scores[n] <= high][:4]
            for low, high in score_ranges
        ]
        assert [
            top_rows.tolist()
            for top_rows in index.best(anchor, allowed_mask, score_ranges, 4).rows
        ] == expected


def test_search_stops_early_once_threshold_is_below_all_score_ranges():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    index = SortedListIndex(vectors)
    anchor = np.array([5, -3])
    all_allowed = np.ones(len(vectors), bool)
    assert (
        index.best(anchor, all_allowed, [UNBOUNDED_MARGINS], 3).n_scored
        < len(vectors) / 10
    )
    assert index.best(anchor, all_allowed, [(8001, 9000)], 3).n_scored <= 8
    assert (
        index.best(anchor, all_allowed, [UNBOUNDED_MARGINS, (0, 10)], 3).n_scored
        > len(vectors) / 2
    )
