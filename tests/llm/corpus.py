"""Synthetic documents and embeddings for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two words",
    "It's 12,345.67 o'clock -- they'll've gone!\n\n\nNew   paragraph \n",
    "naïve café ÉCOLE straße İstanbul ΟΔΟΣ é ́x",
    "a  b  　c\u0085\nd \x1c e\x00f  ",
    "汉字没有空格。日本語 テキスト 🙂🙂 👩‍👩‍👧",
    "before <|endoftext|>after  <|endoftext|> <|startoftext|><|endoftext",
    "aaaaaaa " + "=" * 301 + " " * 77 + "abababababab",
    "x" * 30_000,
]

# Column names that the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = """
    bucket shard size node label_ row serial piece pool rest words docs ids hits score predicted
    n_words n_removed n_tokens n_shingles component_id n_links kept rank start offset n_entities
""".split()


def random_text(rng: random.Random, n_words: int, n_distinct: int = 5000) -> str:
    syllables = "ka lo mi nu pe ra si tu vé wo".split()
    word_ids = (str(rng.randrange(n_distinct)) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, n_distinct: int = 5000
) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), n_distinct
        ).split()
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(0), 60_000)]))
    return [*rows, rows[6], (4, "the same id again"), (None, "a row without an id")]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = "vec_id long, embedding array<float>, label int"
    return with_clashing_columns(spark.createDataFrame(list(rows), schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, lit("extra")))


def sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def brute_force_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each row's degree and the smallest ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in edges:
        degrees.update((a, b))
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    ids_by_row = (
        [ids[row] for row in component if ids[row] is not None]
        for component in components
    )
    return [
        (degrees[row], min(member_ids, default=None))
        for row, member_ids in enumerate(ids_by_row)
    ]
