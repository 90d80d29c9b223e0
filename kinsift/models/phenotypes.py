"""Cluster families by their gene-phenotype match scores."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    lit,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from kinsift.models.vectors import build_sparse_vectors
from kinsift.operators.skew import KeyStats
from kinsift.sources.scratch import ScratchTable, leaving_no_scratch, save
from kinsift.sources.store import Store

# Scores that would overflow when squared are scaled down by this exact power of two.
_SCALE_FACTOR = 2.0**-600

# Clustering has converged when at most this fraction of families is closer to another centroid.
_MAX_UNCONVERGED_FRACTION = 0.005
_DISTANCE_TOLERANCE = 5e-7


@leaving_no_scratch()
def phenotype_family_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_clusters: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on L2-normalised gene scores so that similar families can be studied together.

    Writes ``phenotype_clusters``, which is returned, and ``phenotype_cluster_means``. No cluster is
    empty unless there are fewer distinct vectors than clusters. Infinite and NaN scores count as 0.
    """
    scores = Store(spark, data_dir).table("genes_hpo").filter("gado_zscore IS NOT NULL")
    score = when(F.abs("gado_zscore") < math.inf, col("gado_zscore")).otherwise(0.0)
    norms = scores.groupBy("pid").agg(
        count("*").alias("n_genes"),
        sqrt(F.sum(score**2)).alias("length"),
        sqrt(F.sum((score * _SCALE_FACTOR) ** 2)).alias("shrunk_length"),
    )
    family_stats = KeyStats.of(norms, "n_genes")
    normalised_score = (
        when(col("length") == 0, 0.0)
        .when(col("length") < math.inf, score / col("length"))
        .otherwise(score * _SCALE_FACTOR / col("shrunk_length"))
    )
    scores_with_norms = family_stats.attach(scores, ["pid"], spread_by=["gene"])
    entries = scores_with_norms.select("pid", "gene", normalised_score.alias("value"))
    assignments = entries.selectExpr("pid", "0 AS cluster")
    if family_stats.saved.n_rows:
        assignments = _run_kmeans(entries, n_clusters, seed)

    centroids, evaluation = _refine_clusters(entries, assignments, n_clusters)
    nonempty_clusters = lit(sorted(evaluation.figures["in_use"])).cast("array<int>")
    cluster_id = (
        (array_position(nonempty_clusters, col("cluster")) - 1)
        .cast("int")
        .alias("cluster_id")
    )
    with Store(spark, out_dir).update() as update:
        update.replace(
            "phenotype_cluster_means", centroids.select(cluster_id, "gene", "mean")
        )
        members = evaluation.rows.select("pid", "n_genes", cluster_id, "distance")
        return update.replace("phenotype_clusters", members).rows


def _run_kmeans(entries: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Assign each family a ``cluster`` by k-means. Any cohort has only tens of thousands of genes."""
    feature_index = row_number().over(Window.orderBy("gene")) - 1
    genes = save(entries.select("gene").distinct().withColumn("slot", feature_index))
    nonzero_index = when(col("value") != 0, col("slot"))
    indexed_entries = entries.join(genes.rows, "gene").withColumn("slot", nonzero_index)
    vectors = build_sparse_vectors(indexed_entries, "pid", genes.n_rows)
    # On high-dimensional data, Spark's k-means fails if k exceeds the number of centroids it can find.
    k = vectors.select(xxhash64("features")).distinct().limit(n_clusters).count()
    if k == 1:
        return vectors.selectExpr("pid", "0 AS cluster")
    kmeans = KMeans(k=k, seed=seed, maxIter=100, solver="row", predictionCol="cluster")
    return kmeans.fit(vectors).transform(vectors).select("pid", "cluster")


def _refine_clusters(
    entries: DataFrame, assignments: DataFrame, n_clusters: int
) -> tuple[DataFrame, ScratchTable]:
    """Evaluate the assignments against their own centroids and refine them until they converge.

    The k-means output usually needs no changes. Otherwise, families are reassigned to their nearest
    centroid, and an empty cluster is reseeded with the family farthest from its own centroid.
    """
    while True:
        centroids, evaluation = _evaluate_clusters(entries, assignments, n_clusters)
        metrics = evaluation.figures
        empty_clusters = sorted(set(range(n_clusters)) - set(metrics["in_use"]))
        if metrics["n_unsettled"] > (
            0 if empty_clusters else _MAX_UNCONVERGED_FRACTION * evaluation.n_rows
        ):
            new_cluster = when(col("is_unsettled"), col("nearest"))
        elif (
            empty_clusters
            and evaluation.n_rows
            and metrics["farthest"].distance > 2 * _DISTANCE_TOLERANCE
        ):
            new_cluster = when(col("pid") == metrics["farthest"].pid, empty_clusters[0])
        else:
            return centroids, evaluation
        assignments = evaluation.rows.select(
            "pid", new_cluster.otherwise(col("cluster")).alias("cluster")
        )


def _evaluate_clusters(
    entries: DataFrame, assignments: DataFrame, n_clusters: int
) -> tuple[DataFrame, ScratchTable]:
    """Compute the centroids by gene, each family's distance to its own, and its nearest cluster."""

    def per_cluster_array(template: str) -> str:
        return (
            "array(" + ", ".join(template.format(k=k) for k in range(n_clusters)) + ")"
        )

    members = save(
        assignments, sizes=expr(per_cluster_array("count_if(cluster = {k})"))
    )
    cluster_size = get(lit(members.figures["sizes"]), col("cluster"))
    centroids = save(
        entries.join(members.rows, "pid")
        .groupBy("cluster", "gene")
        .agg((F.sum("value") / cluster_size).alias("mean")),
        squares=expr(
            per_cluster_array(
                "coalesce(sum(if(cluster = {k}, mean * mean, NULL)), 1e9)"
            )
        ),
    )
    dot_products = per_cluster_array("sum(if(cluster = {k}, value * mean, 0))")
    squared_norm = "sum(if(cluster = own, value * value, 0))"
    distances = (
        entries.join(members.rows.withColumnRenamed("cluster", "own"), "pid")
        .join(centroids.rows, "gene")
        .groupBy("pid", "own")
        .agg(
            expr("count_if(cluster = own) AS n_genes"),
            expr(f"{squared_norm} AS square"),
            expr(f"{dot_products} AS products"),
            lit(centroids.figures["squares"]).alias("squares"),
        )
        .withColumn(
            "distances",
            expr(
                "zip_with(products, squares, (p, s) -> sqrt(greatest(square - 2 * p + s, 0)))"
            ),
        )
    )
    evaluation = distances.selectExpr(
        "pid",
        "n_genes",
        "own AS cluster",
        "distances[own] AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
        f"distances[own] - array_min(distances) > {_DISTANCE_TOLERANCE} AS is_unsettled",
    )
    return centroids.rows, save(
        evaluation,
        n_unsettled=count_if("is_unsettled"),
        in_use=collect_set("cluster"),
        farthest=F.max(struct("distance", "pid")),
    )
