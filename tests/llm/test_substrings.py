import hashlib
import random

import pytest

from kinsift.llm.parcels import BUCKET_BYTES_SETTING
from kinsift.llm.queries import repeated_passages
from kinsift.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpus import (
    edge_case_rows,
    make_documents_df,
    apply_random_edits,
    random_text,
    sorted_rows,
    split_words,
)


def brute_force_deduplicate(rows, window):
    """Yield ``doc_id``, ``n_words``, ``n_removed`` and the remaining words, tracking all n-grams in a set."""
    seen_ngrams = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def test_corpus_deduplication_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        (*doc_stats, hashlib.sha256(b" ".join(remaining_words)).hexdigest())
        for *doc_stats, remaining_words in brute_force_deduplicate(corpus_rows, 20)
    ]
    assert sorted_rows(repeated_passages(spark, corpus_dir)) == sorted_rows(expected)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_removes_repeats_at_every_offset_and_handles_edge_cases(
    spark, configure, window
):
    configure(BUCKET_BYTES_SETTING, 20_000)
    rng, texts = random.Random(window), []
    for length in (window - 1, window, window + 1, 3 * window):
        for offset in range(window):
            passage = random_text(rng, length)
            for n_prefix_words in (offset, offset * 7 % 11):
                texts.append(
                    f"{random_text(rng, n_prefix_words)} {passage}\n{random_text(rng, n_prefix_words % 3)}"
                )
    texts += [
        "ha " * 70,
        "tick tock " * 40,
        *(random_text(rng, 300, 2) for _ in range(5)),
    ]
    texts += [apply_random_edits(rng, texts[-1], 5) for _ in range(5)]
    rng.shuffle(texts)
    rows = [
        *edge_case_rows(),
        *enumerate(texts, -50),
        (None, texts[0]),
        (-49, texts[1]),
    ]
    actual = remove_repeats(make_documents_df(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in actual
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_deduplicate(rows, window))


def test_repeats_are_maximal_and_reference_first_occurrence(spark):
    rows = [(1, "x a b c d e f"), (2, "a b c d e y c d e f"), (3, "z z b c d e y c")]
    assert sorted_rows(find_repeats(make_documents_df(spark, rows), window=4)) == [
        (2, 0, 5, 1, 1),
        (2, 6, 4, 1, 3),
        (3, 2, 4, 1, 2),
        (3, 3, 5, 2, 2),
    ]


def test_preserves_whitespace_nulls_and_other_columns(spark):
    docs = make_documents_df(
        spark, [(1, " a  b c\n"), (2, "é\t\ta b\nc  d\n\ne "), (3, None)]
    )
    deduplicated_df = remove_repeats(docs, window=3)
    assert set(deduplicated_df.columns) == set(docs.columns)
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text", "bucket", "n_removed")
    ) == [
        (1, " a  b c\n", "extra", 0),
        (2, "é\t\td\n\ne ", "extra", 3),
        (3, None, "extra", 0),
    ]
