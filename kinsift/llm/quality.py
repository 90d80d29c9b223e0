"""Text quality scoring with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. The interaction between two
features is the inner product of their factors. All pairwise interactions are computed in one pass
over a document's features, as half of (the square of the sum minus the sum of the squares).
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    log2,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from kinsift.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    find_run_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
    split_batches,
    iter_text_slices,
)
from kinsift.llm.memory import releasing
from kinsift.llm.words import WordSpans
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.sources.filesystem import Folder
from kinsift.sources.shipping import ship_library

log = logging.getLogger(__name__)

# The model is trained on the driver, on at most this many labelled documents. Features take about
# 2 kB per document, and never more than 50 kB.
MAX_TRAINING_ROWS = 8000

N_FACTORS = 8

_MODEL_FILE = "quality_model.json"

# Byte classes whose relative frequencies describe a text's structure.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+=@\\^_`~<>{}",
    b"|\t",
    b"\n",
)

# Feature layout: hashed words and metadata, then a piecewise-linear encoding of each statistic over
# these knots, then a constant bias term.
_N_HASHED_FEATURES = 1 << 13
_KNOTS = np.array([0, 0.1, 0.2, 0.3, 0.45, 0.6, 0.8, 1])
_N_STATISTICS = len(_BYTE_CLASSES) + 5
_N_FEATURES = _N_HASHED_FEATURES + _N_STATISTICS * (len(_KNOTS) - 1) + 1

# Each epoch covers the full sample. Small samples run extra epochs to reach the minimum step count.
_MIN_EPOCHS, _MIN_STEPS = 3, 250
_ROWS_PER_STEP, _STEP_SIZE = 96, 0.03

# The many hashed features could overfit a small sample, so they get stronger L2 regularisation.
_PENALTY = np.where(np.arange(_N_FEATURES) < _N_HASHED_FEATURES, 1e-2, 1e-3)[
    :, None
].astype(np.float32)


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format: row ``i`` has entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> SparseFeatures:
        sizes = np.diff(self.bounds)[rows]
        offsets = sizes_to_offsets(sizes)
        entries = np.repeat(self.bounds[rows], sizes) + segment_positions(offsets)
        return SparseFeatures(offsets, self.index[entries], self.value[entries])


@dataclass(frozen=True)
class QualityModel:
    """Model parameters (per feature: weight, then factors) and the ``metadata`` input columns."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityModel:
        """Train on the ``quality`` column (0 or 1) of ``labels``, using at most ``max_rows`` documents.

        Documents are sampled by a hash of ``doc_id``, so training is reproducible. Null labels are
        skipped and multiple labels for an id are averaged. Documents are deduplicated by id, keeping
        the first in text order. If no document is labelled, every score is 0.5.
        """
        ship_library(docs.sparkSession)
        targets = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        targets = targets.agg(avg("quality").alias("target"))
        sampled_df = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_df = sampled_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
        input_df = docs.select(
            "doc_id", "text", _hash_metadata(docs, metadata).alias("tags")
        )
        train_df = deduplicate_by_key(
            input_df.join(broadcast(sampled_df), "doc_id"), ["doc_id"], ["text"]
        )
        schema = "doc_id long, target double, index array<smallint>, value array<float>"
        table = (
            train_df.mapInArrow(_build_training_rows, schema)
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(table):
            log.warning(
                "no document has a quality label, so all will get the same score"
            )
            return cls(
                np.zeros((_N_FEATURES, 1 + N_FACTORS), np.float32), tuple(metadata)
            )
        index = table["index"].combine_chunks()
        value = table["value"].combine_chunks()
        features = SparseFeatures(
            *(a.to_numpy() for a in (index.offsets, index.values, value.values))
        )
        return cls(
            fit_parameters(features, table["target"].to_numpy()), tuple(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model that ``save`` wrote to ``folder``."""
        payload = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
        parameters = np.array(payload["parameters"], np.float32)
        if len(parameters) != _N_FEATURES:
            raise ValueError(
                f"the model has {len(parameters)} features, not {_N_FEATURES}"
            )
        return cls(parameters, tuple(payload["metadata"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model so later crawls are scored consistently. Fails if one already exists."""
        payload = {"metadata": self.metadata, "parameters": self.parameters.tolist()}
        Folder(spark, folder).publish_text(_MODEL_FILE, json.dumps(payload))

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row of ``docs`` has quality 1, without a shuffle.

        Null text is treated as empty, and long texts are not truncated. Null metadata is its own
        category, and a metadata column missing from ``docs`` is treated as all null. Identical rows
        get identical scores, no other columns are read, and empty input produces empty output.
        """
        ship_library(docs.sparkSession)
        parameters = self.parameters

        @arrow_udf("double")
        @releasing
        def predict_proba(texts: pa.Array, tags: pa.Array) -> pa.Array:
            batches = (
                extract_features(texts[rows], tags[rows])
                for rows in iter_text_slices(texts)
            )
            scores = [
                _sigmoid(compute_logits(parameters, features)[0])
                for features in batches
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]))

        return predict_proba(
            col("text").cast("string"), _hash_metadata(docs, self.metadata)
        )


def extract_features(texts: pa.Array, tags: pa.Array) -> SparseFeatures:
    """Extract hashed words, hashed metadata ``tags`` and structural statistics for each text."""
    words, n_texts = WordSpans(texts), len(texts)
    word_buckets = (words.hashes % _N_HASHED_FEATURES).view(np.int64)
    keys = np.sort(words.text_of * np.int64(_N_HASHED_FEATURES) + word_buckets)
    run_offsets = find_run_offsets(keys)
    word_rows, word_cols = np.divmod(keys[run_offsets[:-1]], _N_HASHED_FEATURES)
    tag_buckets = tags.flatten().to_numpy().reshape(n_texts, -1) % _N_HASHED_FEATURES
    ramps = (
        (_compute_text_statistics(words)[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)
    ).clip(0, 1)
    dense = np.column_stack([ramps.reshape(n_texts, -1), np.ones(n_texts)])
    dense_rows, dense_cols = np.nonzero(dense)
    entries = (
        (word_rows, word_cols, np.sqrt(np.diff(run_offsets) / words.counts[word_rows])),
        (
            np.indices(tag_buckets.shape)[0].ravel(),
            tag_buckets.ravel(),
            np.ones(tag_buckets.size),
        ),
        (dense_rows, _N_HASHED_FEATURES + dense_cols, dense[dense_rows, dense_cols]),
    )
    row_ids, index, value = map(np.concatenate, zip(*entries))
    order = np.argsort(row_ids, kind="stable")
    offsets = sizes_to_offsets(np.bincount(row_ids, minlength=n_texts))
    return SparseFeatures(
        offsets, index[order].astype(np.int16), value[order].astype(np.float32)
    )


def compute_logits(
    parameters: np.ndarray, features: SparseFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the sums of its parameters weighted by feature value."""
    terms = parameters.take(features.index, axis=0) * features.value[:, None]
    sums = segment_sums(terms, features.bounds, np.float32)
    squares = np.square(parameters[:, 1:]).sum(axis=1)[features.index] * np.square(
        features.value
    )
    interactions = np.square(sums[:, 1:]).sum(axis=1) - segment_sums(
        squares, features.bounds, np.float64
    )
    return sums[:, 0] + interactions / 2, sums


def fit_parameters(features: SparseFeatures, targets: np.ndarray) -> np.ndarray:
    """Minimise logistic loss with Adam, running full epochs of shuffled mini-batches."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (_N_FEATURES, 1 + N_FACTORS)).astype(np.float32)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    n_batches = math.ceil(len(targets) / _ROWS_PER_STEP)
    n_epochs = max(_MIN_EPOCHS, math.ceil(_MIN_STEPS / n_batches))
    epochs = (
        np.array_split(rng.permutation(len(targets)), n_batches)
        for _ in range(n_epochs)
    )
    n_steps = n_epochs * n_batches
    for step, rows in enumerate(chain.from_iterable(epochs), start=1):
        batch = features.take(rows)
        logits, sums = compute_logits(parameters, batch)
        row_ids = segment_ids(batch.bounds)
        errors = (_sigmoid(logits) - targets[rows])[row_ids] * batch.value / len(rows)
        # The logit's derivative with respect to a weight is the feature value. For a factor, it is
        # that value times the factor's weighted sum over the row's other entries.
        sums[:, 0] = 1
        partials = [
            np.bincount(batch.index, errors * total[row_ids], _N_FEATURES)
            for total in sums.T
        ]
        gradient = np.stack(partials, axis=1, dtype=np.float32) + _PENALTY * parameters
        self_interaction = np.bincount(batch.index, errors * batch.value, _N_FEATURES)
        gradient[:, 1:] -= self_interaction[:, None] * parameters[:, 1:]

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (np.square(gradient) - second_moment)
        lr = (
            _STEP_SIZE
            * (1 - step / (n_steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        parameters -= lr * first_moment / (np.sqrt(second_moment) + 1e-4)
    return parameters


def _compute_text_statistics(words: WordSpans) -> np.ndarray:
    """Compute statistics on a 0-1 scale that separate prose from lists, all caps, noise and repeats."""
    n_bytes = np.maximum(np.diff(words.byte_bounds), 1)
    n_words = np.maximum(words.counts, 1)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    class_ids, offsets = class_ids[positions], np.searchsorted(
        positions, words.byte_bounds
    )
    ratios = [
        segment_sums(class_ids == n + 1, offsets) / n_bytes
        for n in range(len(_BYTE_CLASSES))
    ]

    equals_next_word = (words.hashes == np.roll(words.hashes, -1)) & (words.n_left > 1)
    ratios.append(segment_sums(equals_next_word, words.bounds) / n_words)
    for ngram_size in (1, 4):
        ngram_keys = (
            words.text_of.astype(np.uint64) << 40
            | words.phrase_hashes(ngram_size) >> 24
        )
        ngram_keys = np.sort(ngram_keys[words.n_left >= ngram_size])
        duplicate_rows = ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40
        ratios.append(
            np.bincount(duplicate_rows.view(np.int64), minlength=len(n_words)) / n_words
        )
    length_stats = [np.log1p(words.counts) / 10, np.log(n_bytes / n_words) / 5]
    return np.column_stack([*np.sqrt(ratios), *length_stats])


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value, first bucketing numeric values by sign and power of two."""

    def to_category(name: str) -> Column:
        if name not in docs.columns:
            return lit(None)
        if not isinstance(docs.schema[name].dataType, NumericType):
            return col(name)
        return signum(name) * rint(log2(1 + F.abs(col(name).cast("double"))))

    hashes = [xxhash64(lit(name), to_category(name)) for name in columns]
    return array(*hashes).cast("array<long>")


def _build_training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        features = extract_features(batch["text"], batch["tags"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "target": batch["target"],
                "index": to_list_array(features.index, features.bounds),
                "value": to_list_array(features.value, features.bounds),
            }
        )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
