"""Hard negative mining for contrastive training, using the threshold algorithm.

Each dimension has a list of candidates sorted by value. An anchor scans the lists of its positive
components in descending order and the others in ascending order, scoring each row it sees by random
access. No unseen row can score above the *threshold*, the inner product of the anchor with the last
values read. A top-``k`` search within a score window can therefore stop as soon as the threshold is
strictly below the k-th score, or below the window (Fagin, Lotem and Naor, "Optimal aggregation
algorithms for middleware", 2001).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from kinsift.llm.columns import is_finite_vector
from kinsift.llm.groups import frugal_workspace, save_key_summary
from kinsift.llm.memory import releasing
from kinsift.operators.dedupe import deduplicate_by_key, top_n_per_key
from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import save
from kinsift.sources.shipping import ship_library

# Blocks are large because each side is shuffled once per block of the other side.
ROWS_PER_BLOCK, ANCHORS_PER_BLOCK = 16_384, 8192

# With fewer anchors, sorting a block's lists would cost more than searching them.
_MIN_ANCHORS_PER_BLOCK = 64

# Scan depth before the first threshold check. The depth doubles after each check.
_INITIAL_DEPTH = 4

# The inner product of two vectors fits in 64 bits if both squared norms are below this.
_MAX_SCORE = 1 << 62

_WINDOW_SCHEMA = "struct<positive_id long, positive_score long, low long, high long>"


def mine_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    margins: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    rows_per_block: int = ROWS_PER_BLOCK,
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Mine training triplets from two DataFrames of ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantised to ``floor(scale * x)``. A row's score is its integer inner
    product with the anchor, with ties broken by the smaller ``vec_id``. An anchor's positives are
    the top ``n_positives`` other rows with the same label. Each positive gets the top
    ``n_negatives`` rows with a different label whose score lies within ``margins`` times its own:
    harder negatives are likely mislabelled, and easier ones give no training signal. A positive
    that scores below zero therefore gets no negatives. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Tasks search pairs of anchor and row blocks and emit only their local top results. A skewed
    label is split into blocks like any other.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its squared norm would reach 2**62. Rows are deduplicated by id, keeping the first by label and
    vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= margins[0] <= margins[1]:
        raise ValueError(
            "ask for at least one positive and negative, within ascending margins"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    with frugal_workspace(spark) as workspace:
        anchor_table, candidate_table = (
            workspace.save(_quantise_vectors(df, scale)) for df in (anchors, vectors)
        )
        # Tiles are small but compute-heavy, so create enough of them to keep all tasks busy.
        n_row_blocks = math.ceil(candidate_table.n_rows / rows_per_block)
        target_block_size = (
            anchor_table.n_rows * n_row_blocks // (2 * get_shuffle_partitions(spark))
        )
        anchors_per_block = min(
            anchors_per_block, max(target_block_size, _MIN_ANCHORS_PER_BLOCK)
        )
        search = _TiledSearch(anchors_per_block, rows_per_block)

        labels = anchor_table.rows.selectExpr(
            "label", "1L AS n_anchors", "0L AS n_rows"
        ).union(candidate_table.rows.selectExpr("label", "0L", "1L"))
        label_counts = labels.groupBy("label").agg(
            *(F.sum(c).alias(c) for c in ("n_anchors", "n_rows"))
        )
        label_stats = save_key_summary(
            workspace, label_counts.filter("n_anchors > 0 AND n_rows > 0"), "n_rows"
        )
        unbounded_windows = expr(f"array(struct(0, 0, -{_MAX_SCORE}, {_MAX_SCORE}))")
        unbounded_anchors = anchor_table.rows.withColumn(
            "windows", unbounded_windows.cast(f"array<{_WINDOW_SCHEMA}>")
        )
        positive_inputs = (
            label_stats.attach(df, ["label"], ["vec_id"])
            for df in (unbounded_anchors, candidate_table.rows)
        )
        positives = search.best(*positive_inputs, n_positives, same_label=True)

        low, high = (
            Fraction(margin).limit_denominator(1_000_000) for margin in margins
        )
        score = col("score")
        window = struct(
            "vec_id", score, -_floor_multiply(-score, low), _floor_multiply(score, high)
        )
        windows = positives.groupBy("anchor_id").agg(
            collect_list(window.cast(_WINDOW_SCHEMA))
        )
        bounded_anchors = anchor_table.rows.join(
            windows.toDF("vec_id", "windows"), "vec_id"
        )
        counts = {
            "n_anchors": lit(anchor_table.n_rows),
            "n_rows": lit(candidate_table.n_rows),
        }
        negative_inputs = (
            df.withColumns(counts) for df in (bounded_anchors, candidate_table.rows)
        )
        triplets = search.best(
            *negative_inputs, n_negatives, same_label=False
        ).selectExpr(
            "anchor_id",
            "window.positive_id",
            "rank",
            "vec_id AS negative_id",
            "window.positive_score",
            "score AS negative_score",
        )
        return save(triplets).rows


class SearchResult(NamedTuple):
    """The top rows and their scores for each window, and the total number of rows scored."""

    rows: list[np.ndarray]
    scores: list[np.ndarray]
    n_scored: int


class SortedListIndex:
    """An index of an integer matrix's rows, sorted descending and ascending in each dimension."""

    def __init__(self, rows: np.ndarray):
        self._rows = rows
        ascending = np.argsort(rows.T, axis=1).astype(np.int32)
        self._lists = np.stack([ascending[:, ::-1], ascending])

    def best(
        self,
        anchor: np.ndarray,
        allowed: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> SearchResult:
        """Return the top ``k`` ``allowed`` rows within each of the inclusive score ``windows``.

        Ties go to the lower row index. All windows share a single scan of the lists, which
        continues until every window's result is final.
        """
        # An all-zero anchor still needs one list to scan the rows from.
        dimensions = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.intp)
        weights = anchor[dimensions]
        directions = (weights < 0).astype(np.intp)
        rows, scores = ([np.zeros(0, np.int64)] * len(windows) for _ in range(2))
        min_scores = {n: low for n, (low, high) in enumerate(windows) if low <= high}
        unseen, depth = allowed.copy(), 0
        while min_scores and unseen.any():
            scanned = self._lists[
                directions, dimensions, depth : max(2 * depth, _INITIAL_DEPTH)
            ]
            depth += scanned.shape[1]
            prev_unseen = unseen.copy()
            unseen[scanned] = False
            new_rows = np.flatnonzero(prev_unseen != unseen)
            new_scores = self._rows[new_rows] @ anchor
            last_values = self._rows[scanned[:, -1], dimensions]
            threshold = sum(map(mul, weights.tolist(), last_values.tolist()))
            for n, min_score in min_scores.items():
                in_window = np.flatnonzero(
                    (new_scores >= min_score) & (new_scores <= windows[n][1])
                )
                if len(in_window):
                    candidates = np.append(rows[n], new_rows[in_window])
                    candidate_scores = np.append(scores[n], new_scores[in_window])
                    order = np.lexsort((candidates, -candidate_scores))[:k]
                    rows[n], scores[n] = candidates[order], candidate_scores[order]
                    min_scores[n] = int(scores[n][-1]) if len(order) == k else min_score
            # Keep scanning on equality: an unseen row could still win the tie-break by id.
            min_scores = {
                n: min_score
                for n, min_score in min_scores.items()
                if threshold >= min_score
            }
        return SearchResult(rows, scores, np.count_nonzero(allowed != unseen))


class _TiledSearch(NamedTuple):
    """A blockwise top-k search. Both inputs need the count columns ``n_anchors`` and ``n_rows``."""

    anchors_per_block: int
    rows_per_block: int

    def best(
        self, anchors: DataFrame, rows: DataFrame, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows for each ``window`` in each anchor's ``windows``."""
        n_blocks = {
            "anchor_block": ceil(
                greatest("n_anchors", lit(1)) / self.anchors_per_block
            ),
            "row_block": ceil(greatest("n_rows", lit(1)) / self.rows_per_block),
        }
        tile_keys = [*n_blocks, *["label"] * same_label]

        def group_by_tile(
            df: DataFrame, hash_column: str, replica_column: str
        ) -> GroupedData:
            block_ids = {
                hash_column: pmod(xxhash64("vec_id"), n_blocks[hash_column]),
                replica_column: explode(sequence(lit(0), n_blocks[replica_column] - 1)),
            }
            tiled = df.withColumns(block_ids).drop("n_anchors", "n_rows")
            return tiled.repartition(
                get_shuffle_partitions(df.sparkSession), *tile_keys
            ).groupBy(*tile_keys)

        def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _search_tile(
                anchor_block, row_block.sort_by("vec_id"), k, same_label
            )

        schema = f"anchor_id long, window {_WINDOW_SCHEMA}, vec_id long, score long"
        tile_results = (
            group_by_tile(anchors, "anchor_block", "row_block")
            .cogroup(group_by_tile(rows, "row_block", "anchor_block"))
            .applyInArrow(releasing(search), schema)
        )
        return top_n_per_key(
            tile_results, ["anchor_id", "window"], [desc("score"), "vec_id"], k, "rank"
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> pa.Table:
    lengths = [
        pc.max(pc.list_value_length(table["steps"])).as_py() or 1
        for table in (anchors, rows)
    ]
    index = SortedListIndex(_to_matrix(rows["steps"], max(lengths)))
    vec_ids = rows["vec_id"].to_numpy()
    anchor_records = anchors.select(["vec_id", "label", "windows"]).to_pylist()
    top_rows, scores = [], []
    for anchor, vector in zip(
        anchor_records, _to_matrix(anchors["steps"], max(lengths))
    ):
        allowed = vec_ids != anchor["vec_id"]
        if not same_label:
            allowed &= pc.not_equal(rows["label"], anchor["label"]).to_numpy()
        result = index.best(
            vector, allowed, [(w["low"], w["high"]) for w in anchor["windows"]], k
        )
        top_rows += result.rows
        scores += result.scores
    empty = np.zeros(0, np.int64)
    windows = anchors["windows"].combine_chunks()
    window_indices = np.repeat(
        np.arange(len(scores)), np.fromiter(map(len, scores), np.int64)
    )
    return pa.table(
        {
            "anchor_id": anchors["vec_id"].take(
                pc.list_parent_indices(windows).take(window_indices)
            ),
            "window": windows.flatten().take(window_indices),
            "vec_id": vec_ids[np.concatenate([empty, *top_rows])],
            "score": np.concatenate([empty, *scores]),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    non_null_df = vectors.select(
        col("vec_id").cast("long"), "label", "embedding"
    ).dropna()
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    squared_norm = aggregate("steps", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    finite_df = non_null_df.filter(is_finite_vector(col("embedding"))).withColumn(
        "steps", quantised
    )
    valid_df = finite_df.drop("embedding").filter(squared_norm < _MAX_SCORE)
    return deduplicate_by_key(valid_df, ["vec_id"], ["label", "steps"])


def _floor_multiply(score: Column, factor: Fraction) -> Column:
    """Compute ``floor(score * factor)`` in exact arithmetic, clamped to the valid score range."""
    scaled = score.cast("decimal(20, 0)") * factor.numerator
    denominator = lit(factor.denominator)
    quotient = (scaled - pmod(scaled, denominator)) / denominator
    return greatest(least(quotient, lit(_MAX_SCORE)), lit(-_MAX_SCORE)).cast("long")
