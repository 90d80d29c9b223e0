"""Test every job on empty tables and on tables with nulls, duplicates and extra columns."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, expr, length, lit

from kinsift.llm import queries, queries_sql
from kinsift.llm.substrings import remove_repeats
from kinsift.session import run_concurrently
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    make_embeddings_df,
    with_clashing_columns,
)

PASSTHROUGH_COLUMNS = {
    "a.b": "timestamp'2024-03-01 12:00:00'",
    "with space": "map('key', array(1.5, NULL))",
    "target": "named_struct('text', x'00ff', 'day', date'2024-03-01')",
    "Checksum": "bigint(NULL)",
}


def with_passthrough_columns(df):
    return df.select(
        "*",
        *(expr(sql_expr).alias(name) for name, sql_expr in PASSTHROUGH_COLUMNS.items()),
    )


def row_counts(spark, data_dir, n_rows):
    doc_rows = [
        (0, "some words"),
        (0, "some words"),
        (1, None),
        (None, "no id"),
        (None, None),
    ]
    embedding_rows = [
        (0, [1.0], 1),
        (0, [1.0], 1),
        (1, [0.5], None),
        (None, [1.0], 1),
        (2, None, 1),
    ]
    label_rows = [(0, 1), (1, 0), (1, None), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    turns = make_documents_df(spark, doc_rows).withColumns(
        {"conv_id": col("doc_id"), "turn": lit(0)}
    )
    tables = {
        "conversations": turns.withColumn("role", lit("user")),
        "documents": make_documents_df(spark, doc_rows).withColumn(
            "n_chars", length("text")
        ),
        "embeddings": make_embeddings_df(spark, embedding_rows),
        "labels": with_clashing_columns(labels).withColumn(
            "text", lit("not a document")
        ),
    }
    for name, df in tables.items():
        with_passthrough_columns(df).limit(n_rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    tasks = [
        lambda job=job: len(job(spark, str(data_dir)).collect()) for job in queries.JOBS
    ]
    return dict(zip(queries.JOBS, run_concurrently(spark, tasks)))


def test_edge_case_tables_return_expected_row_counts(spark, tmp_path):
    expected = dict.fromkeys(queries.JOBS, 5) | {queries.nearest_vectors: 1}
    expected |= {queries.training_triples: 0, queries.conversation_branchings: 3}
    assert row_counts(spark, tmp_path, 5) == expected


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert row_counts(spark, tmp_path, 0) == dict.fromkeys(queries.JOBS, 0)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.near_duplicate_documents, queries_sql.DOCUMENT_CLUSTERS_SQL),
        (queries.repeated_passages, queries_sql.DEDUPLICATED_WORDS_SQL),
        (queries.nearest_vectors, queries_sql.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["near duplicates", "repeats", "nearest vectors"],
)
def test_exact_jobs_match_reference_sql(spark, corpus_dir, job, statement):
    assert_same_rows(job(spark, corpus_dir), run_sql(corpus_dir, statement))


def test_columns_of_any_type_pass_through_python_unchanged(spark):
    docs = with_passthrough_columns(
        make_documents_df(spark, [(1, "text"), (2, None)]).select("doc_id", "text")
    )
    result_df = remove_repeats(docs).drop("n_words", "n_removed")
    assert result_df.sort("doc_id").collect() == docs.collect()


@pytest.mark.parametrize(
    "job, unwanted",
    [
        (queries.license_report, "Exchange|Python|Arrow|lang"),
        (queries.document_token_counts, "Exchange|lang"),
    ],
)
def test_scan_jobs_prune_columns_and_avoid_shuffles(spark, corpus_dir, job, unwanted):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        job(spark, corpus_dir).explain()
    assert not re.search(rf"({unwanted})\b", plan.getvalue())
