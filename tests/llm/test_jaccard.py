import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from kinsift.llm import jaccard
from kinsift.llm.jaccard import (
    choose_min_prefix_matches,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from kinsift.llm.queries import near_duplicate_documents
from kinsift.operators.skew import MIN_HOT_ROWS, MIN_HOT_ROWS_CONF
from tests.llm.corpus import (
    edge_case_rows,
    brute_force_components,
    make_documents_df,
    apply_random_edits,
    random_text,
    sorted_rows,
    split_words,
)


def brute_force_duplicates(rows, shingle_words, threshold):
    """Compute ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` by comparing all pairs."""
    shingle_sets = []
    exact_threshold = Fraction(str(threshold))
    for _, text in rows:
        words = [word.lower() for word in split_words(text)]
        starts = range(max(1, len(words) - shingle_words + 1))
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_words]) for start in starts}
            - {b""}
        )

    def meets_threshold(a, b):
        overlap = len(a & b) if len(a) >= threshold * len(b) - 1 else 0
        return overlap and overlap >= exact_threshold * (len(a) + len(b) - overlap)

    pairs = itertools.combinations(
        sorted(range(len(rows)), key=lambda i: len(shingle_sets[i])), 2
    )
    edges = [
        (a, b) for a, b in pairs if meets_threshold(shingle_sets[a], shingle_sets[b])
    ]
    components = brute_force_components([doc_id for doc_id, _ in rows], edges)
    return [
        (row[0], len(s), component[1], component[0])
        for row, s, component in zip(rows, shingle_sets, components)
    ]


def near_duplicate_corpus():
    """Build a small-vocabulary corpus of duplicates and edited variants.

    The edits form chain- and star-shaped clusters, with similarities above and below any threshold.
    """
    rng, texts = random.Random(3), []
    for n_words in (1, 2, 4, 12, 40, 90, 200):
        original = chained_text = random_text(rng, n_words, 30)
        texts += [original, original.upper(), original.replace(" ", " \n")]
        for _ in range(25):
            texts.append(
                apply_random_edits(
                    rng, original, rng.randint(1, 6), rng.choice([30, 9999])
                )
            )
        texts += [
            chained_text := apply_random_edits(rng, chained_text, 1, 30)
            for _ in range(15)
        ]
    rng.shuffle(texts)
    return [*edge_case_rows(), (None, texts[0]), *enumerate(texts, 100)]


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = [row[:3] for row in brute_force_duplicates(corpus_rows, 3, 0.9)]
    assert sorted_rows(near_duplicate_documents(spark, corpus_dir)) == sorted_rows(
        expected
    )


@pytest.mark.parametrize("hot_rows", [MIN_HOT_ROWS, 1], ids=["plain", "salted"])
def test_edge_pruning_preserves_connected_components(spark, configure, hot_rows):
    configure(MIN_HOT_ROWS_CONF, hot_rows)
    rows = near_duplicate_corpus()
    expected = [row[:3] for row in brute_force_duplicates(rows, 3, 0.9)]
    assert sorted_rows(
        cluster_by_jaccard(make_documents_df(spark, rows), 3, 0.9)
    ) == sorted_rows(expected)


def test_counts_all_edges_when_posting_lists_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_TILE", 7)
    rows = near_duplicate_corpus()
    actual = cluster_by_jaccard(
        make_documents_df(spark, rows), 2, 0.8, count_links=True
    )
    assert sorted_rows(actual) == sorted_rows(brute_force_duplicates(rows, 2, 0.8))


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (7, "a b c d e"),
        (7, "other"),
        (6, "a b c x y"),
    ]
    rows += [(None, "a b c d"), (None, "alone"), (8, None), (9, None)]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        [rows[0], *rows[3:5], *rows[6:]]
    )


def test_extends_prefix_only_when_it_reduces_cost():
    assert (
        choose_min_prefix_matches(np.array([1, 1, 5000, 5000, 5000]), prefix=2, size=20)
        == 1
    )
    assert (
        choose_min_prefix_matches(
            np.array([40] * 12 + [90_000] * 5), prefix=10, size=100
        )
        == 3
    )
    assert (
        choose_min_prefix_matches(np.array([40] * 200), prefix=100, size=1000)
        == jaccard.MAX_MATCHES
    )
    assert choose_min_prefix_matches(np.array([40]), prefix=1, size=1) == 1
