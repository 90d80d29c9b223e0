import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinsift.llm.quality import (
    SparseFeatures,
    QualityModel,
    fit_parameters,
    extract_features,
    compute_logits,
)
from kinsift.llm.queries import train_quality_model, quality_scores
from tests.llm.corpus import edge_case_rows, make_documents_df, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_meets_minimum_per_class(spark, corpus_dir, corpus_rows):
    table = pq.read_table(f"{corpus_dir}/labels.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["quality"]))
    scored_rows = quality_scores(spark, corpus_dir).collect()
    assert len(scored_rows) == len(corpus_rows)
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.7), (1, 0.97)):
        class_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_linear_time_logits_match_pairwise_sum():
    features = extract_features(
        pa.array(["One two, two! 3", None]), pa.array([[5], [6]])
    )
    parameters = np.random.default_rng(0).normal(0, 0.3, (features.index.max() + 1, 4))
    for row_index, logit in enumerate(
        compute_logits(parameters.astype(np.float32), features)[0]
    ):
        row_features = features.take(np.array([row_index]))
        terms = parameters[row_features.index] * row_features.value[:, None]
        interaction_sum = sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert logit == pytest.approx(terms[:, 0].sum() + interaction_sum, abs=1e-4)


def test_learns_nonlinear_feature_interaction():
    feature_indices = np.array([0, 2, 0, 3, 1, 2, 1, 3])
    features = SparseFeatures(
        np.arange(0, 9, 2), feature_indices, np.ones(8, np.float32)
    )
    parameters = fit_parameters(features, np.array([1.0, 0.0, 0.0, 1.0]))
    assert (compute_logits(parameters, features)[0] * [1, -1, -1, 1] > 1).all()


def test_fit_on_edge_cases_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 60) if n % 2 else f"{random_text(rng, 1)}!! " * 60)
        for n in range(100, 200)
    ]
    label_rows = [(n, n % 2) for n in range(100, 180)] + [
        (0, 0),
        (4, 1),
        (4, 0),
        (6, None),
        (None, 1),
    ]
    docs = make_documents_df(spark, rows + edge_case_rows())
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    model = QualityModel.fit(docs, labels, ["bucket"], max_rows=60)
    repartitioned_model = QualityModel.fit(
        docs.repartition(3), labels.repartition(2), ["bucket"], max_rows=60
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)
    scores = docs.select("doc_id", model.score(docs)).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all((score > 0.5) == n % 2 for n, score in scores if (n or 0) >= 180)


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    model = QualityModel.fit(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert [score for score, in docs.select(model.score(docs)).collect()] == [0.5, 0.5]


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    features = extract_features(
        pa.array(["Good words.", "bad!! bad!!"]), pa.array([[5], [6]])
    )
    model = QualityModel(fit_parameters(features, np.array([1.0, 0.0])), ("n_chars",))
    model.save(spark, f"{tmp_path}/whole")
    loaded = QualityModel.load(spark, f"{tmp_path}/whole")
    assert np.array_equal(loaded.parameters, model.parameters) and loaded.metadata == (
        "n_chars",
    )
    with pytest.raises(FileExistsError):
        model.save(spark, f"{tmp_path}/whole")
    QualityModel(model.parameters[:10]).save(spark, f"{tmp_path}/other")
    with pytest.raises(ValueError, match="10 features"):
        QualityModel.load(spark, f"{tmp_path}/other")


def test_training_uses_every_row_of_large_sample_equally_often(monkeypatch):
    n_rows = 30_000
    batches = []
    original_take = SparseFeatures.take
    monkeypatch.setattr(
        SparseFeatures,
        "take",
        lambda self, rows: batches.append(rows) or original_take(self, rows),
    )
    features = SparseFeatures(
        np.arange(n_rows + 1), np.arange(n_rows) % 2, np.ones(n_rows, np.float32)
    )
    fit_parameters(features, np.arange(n_rows) % 2.0)
    assert np.bincount(np.concatenate(batches)).tolist() == [3] * n_rows


def test_job_scores_match_pairwise_sum_without_n_chars_column(spark, tmp_path):
    rng = random.Random(0)
    rows = [(n, random_text(rng, 20) if n % 2 else "BUY!! " * n) for n in range(40)] + [
        (40, None)
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)], LABELS_SCHEMA)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    model = train_quality_model(spark, str(tmp_path))
    for row in quality_scores(spark, str(tmp_path)).collect():
        text = pa.array([rows[row.doc_id][1]], pa.string())
        row_features = extract_features(text, pa.array([[]], pa.list_(pa.int64())))
        terms = (
            model.parameters[row_features.index].astype(float)
            * row_features.value[:, None]
        )
        logit = terms[:, 0].sum() + np.triu(terms[:, 1:] @ terms[:, 1:].T, 1).sum()
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)
    docs = make_documents_df(spark, rows)
    model_with_metadata = QualityModel(model.parameters, ("n_chars",))
    assert docs.select(model_with_metadata.score(docs)).dropna().count() == len(rows)
