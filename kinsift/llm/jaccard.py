"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Shingles are sorted by ascending corpus frequency. If two sets share ``a`` shingles, the first ``m``
of those lie among the first ``size - a + m`` of each set. A larger ``m`` reads more posting lists
but leaves fewer pairs to verify, and each document picks the ``m`` with the lowest estimated cost
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

Three optimizations avoid all-pairs comparison in large duplicate clusters. Documents that differ
only in shingles unique to them are collapsed into one equivalence class. Each class is first
compared only with the most typical member of each of its posting lists, and classes connected in
that pass are not compared again. Finally, postings carry an XOR bitmap sketch of their set: the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
difference, which prunes most false candidates early (Sandes et al., "Bitmap filter", 2020).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from kinsift.llm import parcels
from kinsift.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    find_run_offsets,
    segment_ids,
    segment_sums,
)
from kinsift.llm.columns import select_id_and_text
from kinsift.llm.groups import frugal_workspace, save_key_summary, with_component_ids
from kinsift.llm.parcels import DocumentBuckets, unpack_values
from kinsift.llm.words import WordSpans
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.operators.graph import connected_components
from kinsift.sources.scratch import Workspace, leaving_no_scratch

# Maximum number of prefix matches a document may require; the indexed prefix is extended to match.
MAX_MATCHES = 6

# Longer posting lists are split into tiles of this size to spread skewed keys across tasks.
POSTINGS_PER_TILE = 1000

# Cost of verifying one shingle of a pair, relative to joining one posting.
_VERIFICATION_COST = 0.25

# Frequencies are quantized to one byte on a log scale, where only a frequency of 1 maps to 0.
_LEVELS_PER_DOUBLING = 6

_SKETCH_WORDS = 4

_PROFILE_SCHEMA = """doc_id long, checksum long, size long, class_key binary, shared array<long>,
    sketch array<long>, matches long, typicality double"""


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's
    connected component.

    Each document is represented by the set of 64-bit hashes of its ASCII-lowercased shingles; a
    text shorter than ``shingle_words`` is a single shingle. Two rows are linked if their similarity
    is at least ``threshold``. ``count_links`` adds ``n_links``, which requires verifying every
    similar pair of classes and is quadratic in cluster size.

    A null or empty text has an empty set and no links, and long texts are not truncated. Each input
    row produces one output row, and duplicate rows are treated as copies. A row with a null id is
    linked like any other but never supplies the component id. Other columns are ignored, and empty
    input returns no rows.
    """
    clusters = _compute_clusters(docs, shingle_words, threshold, count_links)
    return clusters.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_by_jaccard`` cluster.

    All columns are preserved. Rows with the same id and text are deduplicated to one. These exact
    duplicates are detected by id and checksum, so only they are sorted with their full text.
    """
    # Null ids would not join; the checksum distinguishes them from a real id of 0.
    key_exprs = [coalesce(col("doc_id").cast("long"), lit(0)).alias("id"), "checksum"]
    join_keys = ["id", "checksum"]
    is_canonical = expr("doc_id <=> component_id").alias("stays")
    with leaving_no_scratch() as save_result:
        clusters = _compute_clusters(docs, shingle_words, threshold, count_links=False)
        key_counts = (
            clusters.groupBy(*key_exprs, is_canonical)
            .count()
            .filter("count > 1 OR NOT stays")
        )
        duplicate_keys = save_result(key_counts, n_repeated=count_if("stays"))
    keyed_df = docs.select("doc_id", _checksum(), struct("*").alias("row")).select(
        *key_exprs, "row"
    )
    deduped_df = keyed_df.join(duplicate_keys.rows, join_keys, "left_anti")
    if duplicate_keys.figures["n_repeated"]:
        exact_duplicates = keyed_df.join(
            duplicate_keys.rows.filter("stays"), join_keys, "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            deduplicate_by_key(exact_duplicates, join_keys, ["id"])
        )
    return deduped_df.select("row.*")


def choose_min_prefix_matches(list_lengths: np.ndarray, prefix: int, size: int) -> int:
    """Return the required number of prefix matches that minimizes cost for a set of ``size``.

    ``list_lengths`` holds the number of other documents containing each shingle, in prefix order,
    and ``prefix`` is the minimum prefix length. Requiring m matches reads m - 1 more posting lists,
    but each candidate then needs m postings, so at most postings / m candidates remain.
    """
    n_postings = np.cumsum(list_lengths[: prefix + MAX_MATCHES - 1])[prefix - 1 :]
    n_candidates = n_postings // np.arange(1, len(n_postings) + 1)
    return int(np.argmin(n_postings + n_candidates * size * _VERIFICATION_COST)) + 1


def _compute_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = select_id_and_text(docs).select("*", _checksum())
    with frugal_workspace(docs.sparkSession) as workspace:
        profiles = workspace.save(
            _build_profiles(docs, shingle_words, min_similarity)
        ).rows
        classes = workspace.save(_classes(profiles)).rows
        prefix_join = _PrefixJoin(classes, min_similarity, workspace)
        is_self_linked = F.size("shared") >= prefix_join.overlap_needed(
            col("size"), col("size")
        )
        n_links = when(is_self_linked, col("copies") - 1).otherwise(0)
        if count_links:
            edges = workspace.save(prefix_join.links_across(None)).rows
            endpoints = edges.selectExpr(
                "stack(2, a, b_copies, b, a_copies) AS (node, copies)"
            )
            neighbor_counts = endpoints.groupBy("node").agg(
                F.sum("copies").alias("n_partners")
            )
            classes = classes.join(neighbor_counts, "node", "left")
            n_links += coalesce("n_partners", lit(0))
            components = workspace.keep(connected_components(edges)).rows
        else:
            components = prefix_join.components()
        members = profiles.selectExpr(
            "doc_id", "checksum", "size AS n_shingles", "class_key"
        )
        return with_component_ids(
            members, classes.withColumn("n_links", n_links), components, "doc_id"
        )


def _checksum() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string")).alias(
        "checksum"
    )


class _PrefixJoin:
    """Generates and verifies candidate pairs among ``classes`` using prefix filtering."""

    def __init__(
        self, classes: DataFrame, min_similarity: Fraction, workspace: Workspace
    ):
        self._classes = classes
        self._similarity = min_similarity
        self._workspace = workspace
        size, position = col("size"), col("place")
        # A set probes for sets of equal or smaller size and is indexed for equal or larger ones.
        probe_length = size - _ceil_multiply(size, min_similarity) + col("matches")
        index_length = size - self.overlap_needed(size, size) + MAX_MATCHES
        self._probes = position < probe_length
        self._is_indexed = position < index_length
        n_unique = size - F.size("shared")
        prefix_length = greatest(probe_length, index_length) - n_unique
        prefix = posexplode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
            "place", "shingle"
        )
        self._postings = classes.select(
            "node",
            "size",
            "sketch",
            "matches",
            "typicality",
            n_unique.alias("n_unique"),
            prefix,
        ).withColumn("place", position + col("n_unique"))

    def overlap_needed(self, size: Column, other_size: Column) -> Column:
        return _ceil_multiply(
            size + other_size, self._similarity / (1 + self._similarity)
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every class with at least one edge."""

        def find_components(edges: DataFrame) -> DataFrame:
            return self._workspace.keep(
                connected_components(edges, point_to_hubs=True)
            ).rows

        initial = find_components(self.links_to_heads())
        cross_edges = self._workspace.save(self.links_across(initial).select("a", "b"))
        return (
            find_components(cross_edges.rows.union(initial))
            if cross_edges.n_rows
            else initial
        )

    def links_to_heads(self) -> DataFrame:
        """Return verified edges from each class to the most typical class in its posting lists."""
        head = struct("typicality", "node", "size", "n_unique", "sketch", "place")
        list_stats = self._postings.groupBy("shingle").agg(
            F.max(head).alias("b"), count("*").alias("length")
        )
        heads = save_key_summary(
            self._workspace, list_stats.filter("length > 1"), "length"
        )
        probes = self._postings.filter(self._probes).alias("a")
        candidates = heads.attach(probes, ["shingle"], spread_by=["node"])
        return self._verified(candidates.filter("a.node != b.node"))

    def links_across(self, components: DataFrame | None) -> DataFrame:
        """Return all edges between classes in different ``components``, or every edge if None."""
        postings = self._postings.withColumn("component", col("node"))
        if components is not None:
            postings = self._postings.join(components, "node", "left")
            postings = postings.withColumn("component", coalesce("component", "node"))
        component_counts = postings.groupBy("shingle", "component").count()
        list_stats = component_counts.groupBy("shingle").agg(
            max_by("component", "count").alias("main"),
            F.sum("count").alias("n_all"),
            (F.sum("count") - F.max("count")).alias("n_others"),
        )
        mixed_lists = save_key_summary(
            self._workspace, list_stats.filter("n_others > 0"), "n_all"
        )
        postings = mixed_lists.attach(postings, ["shingle"], spread_by=["node"])
        postings = self._workspace.save(postings).rows

        # Probes from a list's largest component join only to postings from other components.
        is_main = col("component") == col("main")
        for_main = col("for_main")
        n_postings = when(for_main, col("n_others")).otherwise(col("n_all"))
        n_tiles = ceil(n_postings / POSTINGS_PER_TILE)
        probes = postings.filter(self._probes).withColumn("for_main", is_main)
        probes = probes.withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        for_main_values = explode(array_distinct(array(lit(False), ~is_main)))
        index = postings.filter(self._is_indexed).withColumn(
            "for_main", for_main_values
        )
        index = index.withColumn("tile", pmod(xxhash64("node"), n_tiles))
        candidates = probes.alias("a").join(
            index.alias("b"), ["shingle", "for_main", "tile"]
        )
        pair_filter = (
            "a.component != b.component AND (a.size, a.node) > (b.size, b.node)"
        )
        return self._verified(candidates.filter(pair_filter))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the verified edges among probes ``a`` and postings ``b`` joined on a shingle."""
        a_size = col("a.size")
        b_size = col("b.size")
        min_matches = col("a.matches")
        min_overlap = self.overlap_needed(a_size, b_size)
        n_remaining = least(a_size - col("a.place"), b_size - col("b.place"))
        prefix_filtered = candidates.filter(
            (least(a_size, b_size) >= min_overlap)
            & (n_remaining + min_matches > min_overlap)
        )
        hamming_terms = (
            f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
        )
        min_distance = expr(" + ".join(["a.n_unique", "b.n_unique", *hamming_terms]))
        sketch_filtered = prefix_filtered.filter(
            min_distance <= a_size + b_size - 2 * min_overlap
        )
        match_counts = sketch_filtered.groupBy("a.node", "b.node", min_matches).count()
        pairs = match_counts.toDF("a", "b", "matches", "count").filter(
            "count >= matches"
        )
        for side in "ab":
            shingle_sets = self._classes.select("node", "size", "copies", "shared")
            pairs = pairs.join(
                shingle_sets.toDF(
                    side, f"{side}_size", f"{side}_copies", f"{side}_shared"
                ),
                side,
            )
        overlap = F.size(array_intersect("a_shared", "b_shared"))
        edges = pairs.filter(
            overlap >= self.overlap_needed(col("a_size"), col("b_size"))
        )
        return edges.select("a", "b", "a_copies", "b_copies")


def _ceil_multiply(size: Column, ratio: Fraction) -> Column:
    """Return ``ceil(size * ratio)`` using exact integer arithmetic."""
    dividend = size * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", dividend, lit(ratio.denominator))


def _classes(profiles: DataFrame) -> DataFrame:
    class_columns = ("size", "shared", "sketch", "matches", "typicality")
    return (
        profiles.filter("class_key IS NOT NULL")
        .groupBy("class_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            *(first(name, ignorenulls=True).alias(name) for name in class_columns),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _build_profiles(
    docs: DataFrame, shingle_words: int, min_similarity: Fraction
) -> DataFrame:
    """Return each document's set size and, if it can have a match, its sorted shared shingles."""
    buckets = DocumentBuckets.of(docs)
    n_shards = buckets.n_shards

    def count_shingles(bucket: pa.Table) -> pa.Table:
        shingles, _ = _compute_shingle_sets(bucket, shingle_words)
        keys = np.sort(parcels.make_shard_keys(shingles, n_shards))
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).clip(max=0xFFFF).astype(np.uint16)
        fingerprints = keys.astype(np.uint32)
        return parcels.pack_for_shards(
            bucket, keys >> 32, prints=fingerprints, counts=counts
        )

    def profile_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = _compute_shingle_sets(bucket, shingle_words)
        _, key_indices = np.unique(
            parcels.make_shard_keys(shingles, n_shards), return_inverse=True
        )
        levels = unpack_values(responses.sort_by("shard"), "levels", np.uint8)[
            key_indices
        ]
        return _build_bucket_profiles(
            bucket, shingles.view(np.int64), levels, offsets, min_similarity
        )

    requests = buckets.ask(
        count_shingles, "bucket long, shard long, prints binary, counts binary"
    )
    responses = parcels.apply_per_shard(
        requests, _compute_frequency_levels, "bucket long, shard long, levels binary"
    )
    return buckets.receive(responses, profile_bucket, _PROFILE_SCHEMA)


def _compute_shingle_sets(
    bucket: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as a flat array, with per-text offsets."""
    words = WordSpans(pc.ascii_lower(bucket["text"]))
    hashes = words.phrase_hashes(shingle_words)
    is_shingle = words.n_left >= shingle_words
    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    hashes[words.bounds[short_docs]], is_shingle[words.bounds[short_docs]] = (
        words.text_hashes(short_docs),
        True,
    )
    shingles = hashes[is_shingle]
    doc_indices = words.text_of[is_shingle]
    for doc_shingles in np.split(shingles, find_run_offsets(doc_indices)[1:-1]):
        doc_shingles.sort()
    distinct = find_run_offsets(doc_indices, shingles)[:-1]
    return shingles[distinct], np.searchsorted(
        doc_indices[distinct], np.arange(len(bucket) + 1)
    )


def _compute_frequency_levels(asked: pa.Table) -> pa.Table:
    """Return the corpus-wide frequency levels of the fingerprints in each request message.

    Shingles with colliding fingerprints are counted together. This can only overestimate a
    frequency, and does so consistently for all documents, so the join stays exact.
    """
    _, inverse = np.unique(
        unpack_values(asked, "prints", np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse, unpack_values(asked, "counts", np.uint16))
    levels = (
        (np.log2(totals) * _LEVELS_PER_DOUBLING).round().clip(max=255).astype(np.uint8)
    )
    payloads = to_binary_array(
        levels[inverse], parcels.get_value_offsets(asked, "prints", np.uint32)
    )
    return asked.select(["bucket", "shard"]).append_column("levels", payloads)


def _build_bucket_profiles(
    bucket: pa.Table,
    shingles: np.ndarray,
    levels: np.ndarray,
    offsets: np.ndarray,
    min_similarity: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_shared = segment_sums(levels > 0, offsets)
    min_overlap = np.maximum(
        1, -(-sizes * min_similarity.numerator // min_similarity.denominator)
    )
    class_keys: list[bytes | None] = [None] * len(sizes)
    min_matches = np.zeros(len(sizes), np.int64)
    typicality = np.zeros(len(sizes))
    shingles_by_class: dict[bytes, np.ndarray] = {}
    for doc in np.flatnonzero(n_shared >= min_overlap):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        order = np.argsort(levels[doc_slice], kind="stable")[-n_shared[doc] :]
        shared = shingles[doc_slice][order]
        shared_levels = levels[doc_slice][order]
        class_keys[doc] = xxhash.xxh3_128_digest(shared, seed=int(sizes[doc]))
        if class_keys[doc] not in shingles_by_class:
            shingles_by_class[class_keys[doc]] = shared
            prefix = n_shared[doc] - min_overlap[doc] + 1
            doc_freqs = np.exp2(
                shared_levels[: prefix + MAX_MATCHES] / _LEVELS_PER_DOUBLING
            ).round()
            min_matches[doc] = choose_min_prefix_matches(
                doc_freqs - 1, prefix, sizes[doc]
            )
            # Edits add rare shingles, so the original of many copies has the most frequent prefix.
            typicality[doc] = shared_levels[:prefix].sum() / (
                sizes[doc] - min_overlap[doc] + 1
            )
    null_mask = min_matches == 0
    values = np.concatenate([shingles[:0], *shingles_by_class.values()])
    value_offsets = sizes_to_offsets(np.where(null_mask, 0, n_shared))
    return pa.table(
        {
            "doc_id": bucket["doc_id"],
            "checksum": bucket["checksum"],
            "size": sizes,
            "class_key": pa.array(class_keys, pa.binary()),
            "shared": pc.if_else(null_mask, None, to_list_array(values, value_offsets)),
            "sketch": pc.if_else(
                null_mask, None, _compute_sketches(values, value_offsets)
            ),
            "matches": pa.array(min_matches, mask=null_mask),
            "typicality": pa.array(typicality, mask=null_mask),
        }
    )


def _compute_sketches(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an XOR bitmap sketch of each set, in which every shingle toggles one bit."""
    bitmaps = np.zeros((len(offsets) - 1, _SKETCH_WORDS), np.int64)
    word_indices = (shingles >> 6) % _SKETCH_WORDS
    np.bitwise_xor.at(
        bitmaps, (segment_ids(offsets), word_indices), 1 << (shingles & 63)
    )
    return to_list_array(bitmaps.ravel(), np.arange(len(offsets)) * _SKETCH_WORDS)
