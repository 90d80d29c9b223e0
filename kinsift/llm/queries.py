"""Jobs that run each operator with production settings on a directory of ``<table>.parquet``.

The tables are ``documents`` (``doc_id``, ``text``, ...), ``labels`` (``doc_id``, ``quality``),
``embeddings`` (``vec_id``, ``embedding``, ``label``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``). Where an operator's output is as large as the corpus, the job reports digests.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from kinsift.llm import bit_slices, byte_pairs, licenses, packing, token_counts
from kinsift.llm.cap_filters import cluster_by_cosine
from kinsift.llm.chunks import resolve_vocabulary_path
from kinsift.llm.fingerprints import with_fingerprints
from kinsift.llm.hard_negatives import mine_negatives
from kinsift.llm.jaccard import cluster_by_jaccard
from kinsift.llm.prefix_trie import build_prefix_trie
from kinsift.llm.quality import QualityModel
from kinsift.llm.substrings import remove_repeats
from kinsift.llm.surrogates import pseudonymise
from kinsift.sources.filesystem import read_parquet

log = logging.getLogger(__name__)

END_OF_DOCUMENT_ID = 2

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.3

# Plain names of the most common licences; the licence report counts their occurrences.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")

# Spark redacts config keys containing "secret" from its logs.
SURROGATE_KEY_SETTING = "spark.kinsift.llm.surrogateSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, None, f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return cluster_by_jaccard(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages; return word counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return remove_repeats(docs, window=20).select(
        "doc_id", "n_words", "n_removed", digest
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of ``BASE_PHRASES`` matches.

    ``score`` is the highest detection priority, scaled from 0 to 1.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_rule_ids = [
        i for i, rule in enumerate(licenses.RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rule_ids))
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(array_union(base_matches, "detections")).alias("labels"),
        (coalesce(array_max("detections.priority"), lit(0)) / 100).alias("score"),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` and split the ids into pieces that fit a sequence, each with a checksum."""
    tokenizer_file = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a packed sequence of 4,096 tokens."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"))


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    vocabulary = byte_pairs.Vocabulary.read(
        resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.tokens))
    ]
    ids = col("ids")
    return byte_pairs.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(byte_pairs.concat_pieces(ids, id_bytes), 256).alias("ids_sha256"),
        sha2(vocabulary.decode(ids), 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors per label at cosine similarity 0.98, marking each cluster's minimum id as kept."""
    vectors = read_table(spark, data_dir, "embeddings")
    clusters = cluster_by_cosine(vectors, threshold=0.98, within="label")
    return clusters.withColumn("kept", expr("vec_id <=> component_id"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return bit_slices.top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20, scale=64
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the configured surrogate key, or a public fallback that is only safe for testing."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return key
    log.warning(
        "set %s, or anyone can test guesses against the surrogates",
        SURROGATE_KEY_SETTING,
    )
    return "public"


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document's text with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, get_surrogate_key(spark))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents, excluding the 20% holdout set.

    The reported length ``n_chars`` is used as a metadata feature if the column exists.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return QualityModel.fit(
        docs, labels, metadata=["n_chars"] * ("n_chars" in docs.columns)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, data_dir).score(docs)
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five same-label positives per vector, with three hard negatives for each."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mine_negatives(vectors, vectors)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's chunk digests, for measuring its containment in a later version."""
    docs = read_table(spark, data_dir, "documents")
    return with_fingerprints(docs).select("doc_id", "fingerprint")


def conversation_branchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trie nodes where conversations branch or end, with bytes saved by prefix sharing."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


JOBS = (
    near_duplicate_documents,
    repeated_passages,
    document_token_counts,
    license_report,
    packing_plan,
    encoding_round_trip,
    near_duplicate_vectors,
    nearest_vectors,
    pseudonymised_documents,
    quality_scores,
    training_triples,
    document_fingerprints,
    conversation_branchings,
)
