"""Near-duplicate detection for embeddings using spherical-cap filters.

A filter is defined by a direction, and contains the unit vectors whose inner product with it
exceeds the cap height. The directions are the codewords of random product codes, so a vector's
filters can be found among billions by scoring a few hundred sub-codewords (Becker, Ducas, Gama and
Laarhoven, "New directions in nearest neighbor searching", 2016). Vectors that share a filter are
compared exactly, and are linked if their cosine similarity reaches the threshold.

A dense cluster of near duplicates would need an all-pairs comparison in each of its filters. To
avoid this, the vectors of an oversized filter that lie within half the threshold angle of their
centroid form a *ball*. By the triangle inequality any two of them are linked, so they are only
compared with vectors outside the ball.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kinsift.llm.arrays import to_list_array, find_run_offsets
from kinsift.llm.columns import is_finite_vector, let
from kinsift.llm.groups import frugal_workspace, save_key_summary, with_component_ids
from kinsift.llm.words import mix64
from kinsift.operators.graph import connected_components
from kinsift.operators.skew import KeyStats
from kinsift.session import get_shuffle_partitions
from kinsift.sources.scratch import Workspace
from kinsift.sources.shipping import ship_library

# Larger filters are split into tiles, each comparing two blocks of about this many vectors.
TILE_SIDE = 512

_FILTERS_PER_CODE = 2
_CODEWORDS_PER_VECTOR = 256
_MAX_SUBCODE_SIZE = 256
_DECODE_BATCH_SIZE = 1024
_ROWS_PER_POOL = 20_000

# Minimum cap radius as a multiple of the threshold angle. A narrower cap would rarely contain both
# vectors of a linked pair.
_CAP_WIDTH = 3

# Cosine margin by which a ball is shrunk, so that rounding errors can't create false links.
_BALL_MARGIN = 1e-9


def cluster_by_cosine(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    n_codes: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster vectors by cosine similarity, returning ``vec_id``, ``n_links`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Rows are compared only if
    they have the same ``within`` value and vector dimension. No link has a cosine below
    ``threshold``; increasing ``n_codes`` improves recall above it. Exact and very close duplicates
    need no pairwise comparisons among themselves. Counting the links in a cluster wider than the
    threshold angle takes matrix products quadratic in its size. These are distributed across
    tasks, and no pairs are shuffled.

    A row has no links if its ``within`` value is null, or its vector is null, zero, or has a null
    or non-finite component. Every input row produces an output row, and repeated rows count as
    exact duplicates. A row with a null id is linked like any other but never supplies the
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ship_library(vectors.sparkSession)
    scope = col(within) if within else lit(0)
    vector = col("embedding")
    is_valid = (
        scope.isNotNull() & is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    )
    hash_cols = (
        xxhash64(lit(half), scope, vector).alias(half) for half in ("high", "low")
    )
    keyed_df = vectors.select(
        col("vec_id").cast("long"),
        vector,
        xxhash64(scope, F.size(vector)).alias("scope"),
        when(is_valid, struct(*hash_cols)).alias("class_key"),
    )
    valid_df = keyed_df.filter("class_key IS NOT NULL")
    max_scope_size = (
        valid_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 1
    )
    n_codes = n_codes or estimate_num_codes(max_scope_size)

    @arrow_udf("array<long>")
    def filter_keys_udf(scopes: pa.Array, embeddings: pa.Array) -> pa.Array:
        return _compute_filter_keys(
            scopes.to_numpy(), embeddings, max_scope_size, threshold, n_codes
        )

    deduplicated = valid_df.groupBy("class_key").agg(
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("scope", "embedding")),
    )
    node_cols = {
        "node": monotonically_increasing_id(),
        "filters": filter_keys_udf("scope", "embedding"),
    }
    with frugal_workspace(vectors.sparkSession) as workspace:
        nodes = workspace.save(deduplicated.withColumns(node_cols)).rows
        filter_stats = save_key_summary(workspace, _find_shared_filters(nodes), "size")
        balls = _find_balls(nodes, filter_stats, threshold, tile_side, workspace)
        tile_matches = _compare_candidates(
            nodes, filter_stats, balls, threshold, tile_side, workspace
        )
        matches = workspace.save(tile_matches.unionByName(balls)).rows
        edges = matches.selectExpr("node AS a", "root AS b")
        components = workspace.keep(
            connected_components(edges, point_to_hubs=True)
        ).rows
        neighbour_counts = matches.groupBy("node").agg(
            F.sum("n_partners").alias("n_partners")
        )
        n_links = col("copies") - 1 + coalesce("n_partners", lit(0))
        nodes = nodes.join(neighbour_counts, "node", "left").withColumn(
            "n_links", n_links
        )
        return with_component_ids(
            keyed_df.select("vec_id", "class_key"), nodes, components, "vec_id"
        )


def estimate_num_codes(n_vectors: int) -> int:
    """Estimate the number of independent codes needed for about 99% recall at the threshold.

    More vectors require narrower caps, which lowers the recall of each code.
    """
    return max(10, math.ceil(math.log(_CODEWORDS_PER_VECTOR * n_vectors, 4)))


class ProductCode:
    """A random product code whose codewords have one sub-codeword per block of a random rotation."""

    def __init__(self, dimension: int, n_vectors: int, threshold: float, seed: int):
        # Fraction of the sphere covered by a cap of each angular radius.
        angles = np.linspace(0, math.pi, 4096, endpoint=False) + math.pi / 8192
        cap_areas = np.cumsum(np.sin(angles) ** max(dimension - 2, 0))
        cap_areas /= cap_areas[-1]
        target_radius = np.interp(
            _FILTERS_PER_CODE / (_CODEWORDS_PER_VECTOR * n_vectors), cap_areas, angles
        )
        radius = min(max(target_radius, _CAP_WIDTH * math.acos(threshold)), math.pi / 2)
        self.height = math.cos(radius)
        n_codewords = _FILTERS_PER_CODE / np.interp(radius, angles, cap_areas)

        n_blocks = min(
            dimension, max(2, math.ceil(math.log(n_codewords, _MAX_SUBCODE_SIZE)))
        )
        self.n_sub_words = math.ceil(n_codewords ** (1 / n_blocks))
        rng = np.random.default_rng([seed, dimension])
        rotation, _ = np.linalg.qr(rng.standard_normal((dimension, dimension)))
        self.blocks = [
            _normalise_rows(rng.standard_normal((self.n_sub_words, len(axes))))
            @ axes
            / math.sqrt(n_blocks)
            for axes in np.array_split(rotation, n_blocks)
        ]

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and codeword indices of all inner products above the cap height.

        A row with none falls back to its best codeword. Codewords are extended block by block, and
        a prefix is pruned if even the best remaining sub-codewords can't reach the height. The cost
        therefore scales with the number of results, not the size of the code.
        """
        scores = [unit_vectors @ block.T for block in self.blocks]
        max_scores = [block_scores.max(axis=1) for block_scores in scores]
        row = np.arange(len(unit_vectors))
        codeword = np.zeros(len(unit_vectors), np.int64)
        slack = np.maximum(np.sum(max_scores, axis=0) - self.height, 0)
        for block_scores, block_max in zip(scores, max_scores):
            remaining_slack = slack[:, None] - (block_max[:, None] - block_scores)[row]
            prefix, sub_codeword = np.nonzero(remaining_slack >= 0)
            row = row[prefix]
            codeword = codeword[prefix] * self.n_sub_words + sub_codeword
            slack = remaining_slack[prefix, sub_codeword]
        return row, codeword


_get_product_code = lru_cache(maxsize=64)(ProductCode)


def _compute_filter_keys(
    scopes: np.ndarray,
    embeddings: pa.Array,
    n_vectors: int,
    threshold: float,
    n_codes: int,
) -> pa.Array:
    """Return each vector's filter keys: a hash of its scope with each filter that contains it."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    row_batches = [np.zeros(0, np.int64)]
    filter_hashes = [np.zeros(0, np.uint64)]
    for dimension in np.unique(dimensions).tolist():
        same_dim_rows = np.flatnonzero(dimensions == dimension)
        for rows in np.array_split(
            same_dim_rows, math.ceil(len(same_dim_rows) / _DECODE_BATCH_SIZE)
        ):
            unit_vectors = _normalise_rows(
                embeddings.take(rows).flatten().to_numpy().reshape(len(rows), -1)
            )
            for seed in range(n_codes):
                row, codeword = _get_product_code(
                    dimension, n_vectors, threshold, seed
                ).decode(unit_vectors)
                row_batches.append(rows[row])
                filter_hashes.append(mix64((codeword * n_codes + seed).view(np.uint64)))
    row_idx = np.concatenate(row_batches)
    order = np.argsort(row_idx, kind="stable")
    keys = np.concatenate(filter_hashes).view(np.int64) ^ scopes[row_idx]
    return to_list_array(
        keys[order], np.searchsorted(row_idx[order], np.arange(len(scopes) + 1))
    )


def _postings(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select("node", *columns, explode("filters").alias("filter"))


def _find_shared_filters(nodes: DataFrame) -> DataFrame:
    """Return each ``filter`` that contains at least two nodes, with its ``size``."""
    fingerprint_aggs = [
        count("*").alias("size"),
        F.min("node"),
        bit_xor(xxhash64("node")),
    ]
    fingerprints = _postings(nodes).groupBy("filter").agg(*fingerprint_aggs)
    # Deduplicate filters with identical members: only the smallest key can be a pair's first
    # shared filter.
    deduplicated = (
        fingerprints.filter("size > 1").groupBy(fingerprints.columns[1:]).min("filter")
    )
    return deduplicated.select(col("min(filter)").alias("filter"), "size")


def _find_balls(
    nodes: DataFrame,
    filter_stats: KeyStats,
    threshold: float,
    tile_side: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``node`` in a ball, with its ``n_partners`` there and the ball's ``root``."""
    if (filter_stats.saved.figures["heaviest"] or 0) <= tile_side:
        return nodes.selectExpr("node", "copies AS n_partners", "node AS root").filter(
            "false"
        )
    oversized = filter_stats.attach(_postings(nodes), ["filter"], ["node"]).filter(
        col("size") > tile_side
    )
    largest_filter = F.max(struct("size", "filter"))["filter"]
    assignments = oversized.groupBy("node").agg(largest_filter.alias("filter"))
    group_keys = ["scope", "filter"]
    unit = _normalise_vector(col("embedding").cast("array<double>"))
    vectors = nodes.join(assignments, "node").select(
        *group_keys, "node", "copies", unit.alias("unit")
    )
    vectors = workspace.save(vectors).rows

    exploded = vectors.select(*group_keys, posexplode("unit").alias("axis", "part"))
    sums = exploded.groupBy(*group_keys, "axis").agg(
        F.sum("part").alias("total"), count("*").alias("n")
    )
    totals = sort_array(collect_list(struct("axis", "total")))["total"].alias("totals")
    centroids = (
        sums.groupBy(*group_keys, "n")
        .agg(totals)
        .withColumn("mean", _normalise_vector(col("totals")))
    )
    with_centroid = save_key_summary(workspace, centroids, "n").attach(
        vectors, group_keys, ["node"]
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _BALL_MARGIN
    in_ball = with_centroid.filter(
        _dot_product(col("unit"), col("mean")).between(min_cosine, 2)
    )
    members = workspace.save(in_ball.select(*group_keys, "node", "copies")).rows
    balls = members.groupBy(*group_keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    with_ball_size = save_key_summary(workspace, balls, "n").attach(
        members, group_keys, ["node"]
    )
    return with_ball_size.selectExpr("node", "n - copies AS n_partners", "root")


def _dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _normalise_vector(vector: Column) -> Column:
    norm = sqrt(_dot_product(vector, vector))
    return let(
        norm, lambda divisor: transform(vector, lambda x: try_divide(x, divisor))
    )


def _compare_candidates(
    nodes: DataFrame,
    filter_stats: KeyStats,
    balls: DataFrame,
    threshold: float,
    tile_side: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per tile and linked ``node``, with ``n_partners`` and a component ``root``."""
    postings = _postings(nodes)
    nodes = nodes.join(balls.selectExpr("node", "root AS ball"), "node", "left")
    ball_postings = _postings(nodes.filter("ball IS NOT NULL"), "ball")
    ball_counts = ball_postings.groupBy("filter", "ball").count()
    main_balls = ball_counts.groupBy("filter").agg(
        F.max(struct("count", "ball")).alias("main")
    )
    # The main (largest) ball of an oversized filter is assigned to the last blocks, which are only
    # compared with the regular blocks, never with each other.
    size = col("size")
    main_size = expr(f"if(size > {tile_side}, coalesce(main.count, 0), 0)")
    n_regular_blocks = ceil((size - main_size) / tile_side)
    n_ball_blocks = ceil(main_size / tile_side)
    mixed_filters = filter_stats.saved.rows.join(main_balls, "filter", "left").filter(
        "NOT size <=> main.count"
    )
    tiled_filters = workspace.save(
        mixed_filters,
        n_placed=F.sum(size * n_regular_blocks + (size - main_size) * n_ball_blocks),
    )

    n_tasks = get_shuffle_partitions(nodes.sparkSession)
    n_pools = max(
        4 * n_tasks, (tiled_filters.figures["n_placed"] or 0) // _ROWS_PER_POOL
    )
    block = col("block")
    partner = col("partner")
    node_hash = xxhash64("node")
    in_main_ball = (main_size > 0) & (col("ball") == col("main.ball"))
    block_id = when(
        in_main_ball, n_regular_blocks + pmod(node_hash, n_ball_blocks)
    ).otherwise(pmod(node_hash, n_regular_blocks))
    n_partner_blocks = n_regular_blocks + when(in_main_ball, 0).otherwise(n_ball_blocks)
    tile_cols = {"low": least(block, partner), "high": greatest(block, partner)}
    tile_rows = (
        postings.join(tiled_filters.rows, "filter")
        .join(nodes.withColumn("ball", coalesce("ball", "node")), "node")
        .withColumn("earlier", F.filter("filters", lambda key: key < col("filter")))
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_partner_blocks - 1)))
        .withColumns(tile_cols)
        .withColumn("pool", pmod(xxhash64("filter", *tile_cols), lit(n_pools)))
        .select(
            *"pool filter scope low high block node ball copies embedding earlier".split()
        )
    )

    def compare_pool(pool: pa.Table) -> pa.Table:
        matches = np.concatenate(
            [np.zeros((3, 0), np.int64), *_compare_tiles(pool, threshold)], 1
        )
        return pa.table(list(matches), ["node", "n_partners", "root"])

    pools = tile_rows.repartition(n_tasks, "pool").groupBy("pool")
    return pools.applyInArrow(compare_pool, "node long, n_partners long, root long")


def _compare_tiles(pool: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    tile_keys = ["filter", "scope", "low", "high"]
    pool = pool.sort_by([(name, "ascending") for name in [*tile_keys, "block"]])
    node, copies, block = (
        pool[name].to_numpy() for name in ("node", "copies", "block")
    )
    ball = pool["ball"].to_numpy()
    embeddings = pool["embedding"].combine_chunks()
    earlier_filters = pool["earlier"].combine_chunks()
    offsets = find_run_offsets(*(pool[name].to_numpy() for name in tile_keys)).tolist()
    is_diagonal = pc.equal(pool["low"], pool["high"]).to_numpy()
    for start, end in zip(offsets, offsets[1:]):
        n = end - start
        unit_vectors = _normalise_rows(
            embeddings[start:end].flatten().to_numpy().reshape(n, -1)
        )
        if is_diagonal[start]:
            a, b = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
        else:
            n_low = np.count_nonzero(block[start:end] == block[start])
            a, b = np.nonzero(
                unit_vectors[:n_low] @ unit_vectors[n_low:].T >= threshold
            )
            b = b + n_low
        if not len(a):
            continue
        # Count each pair only in its first shared filter, and skip pairs already counted in a ball.
        is_new = ~_pairwise_filter_overlap(earlier_filters[start:end])[a, b] & (
            ball[start + a] != ball[start + b]
        )
        a = a[is_new]
        b = b[is_new]
        weight = copies[start:end]
        n_partners = np.bincount(a, weight[b], n) + np.bincount(b, weight[a], n)
        roots = node[start + _connected_components(n, a, b)]
        yield np.stack([node[start:end], n_partners.astype(np.int64), roots])[
            :, n_partners > 0
        ]


def _pairwise_filter_overlap(filters: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking which pairs of filter lists have a key in common."""
    row_idx = pc.list_parent_indices(filters).to_numpy()
    _, col_idx, counts = np.unique(
        filters.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[col_idx]
    incidence = np.zeros((len(filters), np.count_nonzero(counts > 1)), np.float32)
    incidence[row_idx[is_shared], (np.cumsum(counts > 1) - 1)[col_idx[is_shared]]] = 1
    return incidence @ incidence.T > 0


def _connected_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given edges ``src`` to ``dst``."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(root[root] != root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    scaled = rows.astype(np.float64) / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
