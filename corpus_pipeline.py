"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in the cluster's shared
directory before the next one starts. Run it with
``python corpus_pipeline.py <tables> <output> --key-file <file with the pseudonymisation key>``.
"""

from __future__ import annotations

import argparse
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from kinsift.llm.jaccard import drop_near_duplicates
from kinsift.llm.packing import pack_pieces
from kinsift.llm.queries import (
    MIN_QUALITY,
    SURROGATE_KEY_SETTING,
    train_quality_model,
    read_table,
    get_surrogate_key,
    build_training_pieces,
)
from kinsift.llm.substrings import remove_repeats
from kinsift.llm.surrogates import pseudonymise
from kinsift.session import build_session
from kinsift.sources.scratch import leaving_no_scratch

log = logging.getLogger("kinsift.corpus_pipeline")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty text, and duplicate rows get the same score.
    """
    return docs.filter(train_quality_model(spark, sf_dir).score(docs) >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents match at a Jaccard similarity of at least 0.8 on five-word shingles. Texts with no
    words never match and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 20 words or more.

    Documents that lose all their words are dropped; those with no words to begin with, or with null
    text, are kept. Ties on id are broken by text, so a duplicate row of 20 words or more is
    dropped. Null ids sort last.
    """
    deduped_df = remove_repeats(_nest_original_columns(docs), window=20)
    return _restore_original_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with surrogate values.

    All rows are kept, including those with a null id or text. Duplicate rows get the same
    replacements.
    """
    return _restore_original_columns(
        pseudonymise(_nest_original_columns(docs), get_surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ``ids`` and pack them into 4,096-token sequences.

    Null or empty text yields only the end-of-text token. Duplicate rows and rows with null ids each
    get their own pieces. Pieces of equal length are packed in input order.
    """
    return pack_pieces(build_training_pieces(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Every stage processes the full text and accepts an empty table, and all but the last preserve
    extra columns. A stage's intermediate tables are deleted once its output is written, and its
    output is deleted once the next stage's is, so no copy containing personal data is left behind.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        with leaving_no_scratch() as save_result:
            stage_output = save_result(stage(spark, docs, sf_dir))
        log.info("%s: %d rows", name, stage_output.n_rows)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _nest_original_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the input columns in a struct so they can't be overwritten."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("given")
    )


def _restore_original_columns(docs: DataFrame) -> DataFrame:
    """Unnest the original columns, updating ``text`` and, if present, ``n_chars``."""
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.schema["given"].dataType.names:
        n_chars = coalesce(length("text").cast("long"), "given.n_chars")
        row = row.withField("n_chars", n_chars)
    return docs.select(row.alias("row")).select("row.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--key-file", required=True, type=Path, help="holds the surrogates' key"
    )
    args = parser.parse_args()
    if not (key := args.key_file.read_text().strip()):
        parser.error(f"{args.key_file} is empty")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus pipeline", settings={SURROGATE_KEY_SETTING: key})
    run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
