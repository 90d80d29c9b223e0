"""Connected components and path algorithms using a logarithmic number of join iterations.

Each iteration is checkpointed to a scratch table, which truncates lineage and limits the cost of a
lost executor to one iteration.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from kinsift.sources.scratch import ScratchTable, Workspace, save

_SALT_GRID_SIZE = 4


def connected_components(edges: DataFrame, point_to_hubs: bool = False) -> ScratchTable:
    """Return ``node`` and ``component`` for each node linked to another by ``edges`` (``a``, ``b``).

    ``component`` is a deterministically chosen node of the component. In each iteration, every node
    merges into the node with the smallest hash among itself and its neighbours. The graph shrinks by
    a constant factor per iteration, even for a long chain or a large star (randomised contraction:
    Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

    Set ``point_to_hubs`` if most edges point to hub nodes. The first iteration then merges only
    into ``b`` endpoints, which collapses a star in one step.
    """
    graph = save(edges.select("a", "b").filter("a != b"))
    if not graph.n_rows:
        return replace(graph, rows=graph.rows.toDF("node", "component"))
    mappings: list[ScratchTable] = []
    while graph.n_rows:
        a_key, b_key = (_hash_order_sql(endpoint, len(mappings)) for endpoint in "ab")
        merge_target = (
            b_key if point_to_hubs and not mappings else f"least({a_key}, {b_key})"
        )
        candidates = graph.rows.selectExpr(
            "explode(array(a, b)) AS node", f"{merge_target} AS choice"
        )
        mappings.append(
            save(candidates.groupBy("node").agg(F.min("choice").id.alias("component")))
        )
        relabelled = graph.rows
        for endpoint in "ab":
            relabelled = relabelled.join(
                mappings[-1].rows.toDF(endpoint, f"{endpoint}_merged"), endpoint
            )
        remaining_edges = relabelled.filter("a_merged != b_merged").selectExpr(
            "least(a_merged, b_merged) AS a", "greatest(a_merged, b_merged) AS b"
        )
        with graph:
            graph = save(remaining_edges.distinct())
    graph.discard()
    if len(mappings) == 1:
        return mappings[0]

    with Workspace() as workspace:
        labels, *earlier_mappings = (
            workspace.keep(mapping).rows for mapping in reversed(mappings)
        )
        for mapping in earlier_mappings:
            labels = mapping.join(
                labels.toDF("component", "later"), "component", "left"
            ).selectExpr("node", "coalesce(later, component) AS component")
        return save(labels)


def shortest_paths(edges: DataFrame, group_col: str) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to each reachable ``target``, per group.

    Cycles are allowed: a node on a cycle reaches itself. Uses path doubling: each iteration extends
    the paths of the current maximum length by every known path, which doubles the length covered.
    """
    path_key = (group_col, "source", "target")
    metrics = {"longest": F.max("distance")}
    paths = save(
        edges.select(*path_key).distinct().withColumn("distance", lit(1)), **metrics
    )
    max_length = 1
    while paths.figures["longest"] == max_length:
        frontier = paths.rows.filter(col("distance") == max_length)
        extended = _join_paths(
            frontier, paths.rows, group_col, "head.distance + tail.distance AS distance"
        )
        shortest = (
            paths.rows.union(extended)
            .groupBy(*path_key)
            .agg(F.min("distance").alias("distance"))
        )
        with paths:
            paths = save(shortest, **metrics)
        max_length *= 2
    return paths.rows


def sum_path_weights(edges: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
    """Sum the product of edge ``weight`` values over all paths from ``source`` to ``target``.

    Returns the sums for acyclic groups, and the groups that contain a cycle. Paths are aggregated
    by length so that path doubling (see ``shortest_paths``) counts each exactly once.
    """
    path_key = (group_col, "source", "target")
    total_weight = F.sum("weight").alias("weight")
    metrics = {"longest": F.max("length"), "n_loops": expr("count_if(source = target)")}
    paths = save(
        edges.groupBy(*path_key, lit(1).alias("length")).agg(total_weight), **metrics
    )
    cyclic_groups = paths.rows.select(group_col).filter("false")
    max_length = 1
    while True:
        known_paths = paths.rows
        if paths.figures["n_loops"]:
            new_cyclic = save(
                known_paths.filter("source = target").select(group_col).distinct()
            ).rows
            cyclic_groups = cyclic_groups.union(new_cyclic)
            known_paths = known_paths.join(new_cyclic, group_col, "left_anti")
        if paths.figures["longest"] != max_length:
            return (
                known_paths.groupBy(*path_key).agg(total_weight),
                cyclic_groups.distinct(),
            )
        extended = _join_paths(
            known_paths.filter(col("length") == max_length),
            known_paths,
            group_col,
            "head.length + tail.length AS length",
            "head.weight * tail.weight AS weight",
        )
        with paths:
            paths = save(
                known_paths.union(
                    extended.groupBy(*path_key, "length").agg(total_weight)
                ),
                **metrics,
            )
        max_length *= 2


def _hash_order_sql(node_col: str, iteration: int) -> str:
    """Return a pseudorandom node sort key that varies by iteration but is stable on task retry."""
    return f"struct(xxhash64({iteration}, {node_col}) AS hash, {node_col} AS id)"


def _join_paths(
    heads: DataFrame, tails: DataFrame, group_col: str, *measure_exprs: str
) -> DataFrame:
    """Extend each path in ``heads`` with every path in ``tails`` that starts at its target.

    Each node produces the cross product of its heads and tails, a skew that adaptive execution can't
    detect from input sizes. The join is therefore salted on a grid, by source and by target.
    """
    all_salts = explode(sequence(lit(0), lit(_SALT_GRID_SIZE - 1)))
    source_salt, target_salt = (
        pmod(F.hash(endpoint), lit(_SALT_GRID_SIZE))
        for endpoint in ("source", "target")
    )
    salted_heads = heads.withColumns(
        {"row": source_salt, "column": all_salts}
    ).withColumnRenamed("target", "middle")
    salted_tails = tails.withColumns(
        {"row": all_salts, "column": target_salt}
    ).withColumnRenamed("source", "middle")
    joined = salted_heads.alias("head").join(
        salted_tails.alias("tail"), [group_col, "middle", "row", "column"]
    )
    return joined.selectExpr(group_col, "source", "target", *measure_exprs)
