"""End-to-end tests for the corpus pipeline. The email address in the test data is fictitious."""

import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from kinsift.llm.queries import read_table
from kinsift.session import run_concurrently
from kinsift.sources.filesystem import Folder
from kinsift.sources.scratch import save, get_shared_folder
from kinsift.sources.shipping import ship_library
from tests.llm.corpus import edge_case_rows, make_documents_df, random_text, sorted_rows

EMAIL_ADDRESS = "someone.12@mail.example.com"


def run_stages(spark, docs, corpus_dir):
    """Return each stage's output rows, asserting that all but the last stage preserve the schema."""
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = save(stage(spark, docs, corpus_dir)).rows
        results[name] = docs.collect()
    return results


@pytest.fixture
def good_texts(spark, corpus_dir):
    positive_labels = read_table(spark, corpus_dir, "labels").filter("quality = 1")
    good_docs = read_table(spark, corpus_dir, "documents").join(
        positive_labels, "doc_id"
    )
    good_docs = good_docs.filter("n_chars > 2500 AND NOT text RLIKE '[0-9|!]'").orderBy(
        "doc_id"
    )
    return [row.text for row in good_docs.take(3)]


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, good_texts):
    first, second, third = good_texts
    passage = " ".join(first.split()[100:160])
    texts_by_id = {
        100: first,
        101: f"{first} Again.",
        102: f"{second} {passage}",
        103: "BUY!! " * 200,
    }
    texts_by_id[104] = f"{third} {EMAIL_ADDRESS}"
    docs = make_documents_df(
        spark, [*edge_case_rows(), *texts_by_id.items(), (100, first)]
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    *cleaning_outputs, pieces = run_stages(spark, docs, corpus_dir).values()

    ids_per_stage = [
        sorted(row.doc_id for row in rows if row.doc_id in texts_by_id)
        for rows in cleaning_outputs
    ]
    assert ids_per_stage == [[100, 100, 101, 102, 104], *[[100, 102, 104]] * 3]
    final_docs = {row.doc_id: row for row in cleaning_outputs[-1]}
    assert final_docs[100].text == first and final_docs[102].text.strip() == second
    assert (
        final_docs[104].text.startswith(third)
        and EMAIL_ADDRESS not in final_docs[104].text
    )
    assert all(
        row.n_chars == len(row.text)
        for row in cleaning_outputs[-1]
        if row.text is not None
    )
    assert {row.n_words for row in cleaning_outputs[-1]} == {"extra"}
    assert {piece.doc_id for piece in pieces} == set(final_docs)


def test_every_stage_handles_edge_cases_and_20_mb_document(spark, corpus_dir):
    rng = random.Random(0)
    words = random_text(rng, 20_000, n_distinct=10**9).split()
    large_text = " ".join(rng.choices(words, k=1_100_000))
    rows = [*edge_case_rows(), (100, f"{large_text} {EMAIL_ADDRESS}")]
    docs = save(make_documents_df(spark, rows)).rows
    assert len(large_text.encode()) > 20 << 20

    def run_stage(stage):
        result_df = stage(spark, docs, corpus_dir)
        return result_df.columns, result_df.toArrow().to_pydict()

    tasks = [
        lambda stage=stage: run_stage(stage) for _, stage in corpus_pipeline.STAGES
    ]
    *cleaning_outputs, (_, pieces) = run_concurrently(spark, tasks)
    assert all(columns == docs.columns for columns, _ in cleaning_outputs)
    filtered, deduplicated, without_repeats, redacted = (
        sorted_rows(zip(t["doc_id"], t["text"])) for _, t in cleaning_outputs
    )
    assert set(filtered) <= set(rows) and filtered.count(rows[6]) in (0, 2)
    assert deduplicated == sorted_rows(set(rows)) and without_repeats == sorted_rows(
        rows
    )
    [(doc_id, text)] = set(redacted) - set(rows)
    assert (doc_id, len(redacted)) == (100, len(rows)) and text.startswith(large_text)
    first_piece_indices = [i for i, start in enumerate(pieces["start"]) if start == 0]
    assert len(first_piece_indices) == len(rows)
    assert sum(pieces["length"]) == sum(
        pieces["doc_tokens"][i] for i in first_piece_indices
    )


def test_run_leaves_only_final_output_in_shared_folder(spark, corpus_dir):
    ship_library(spark)
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    pieces_df = corpus_pipeline.run(spark, corpus_dir)
    assert set(shared_folder.names()) - names_before == {
        file.split("/")[-2] for file in pieces_df.inputFiles()
    }


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
