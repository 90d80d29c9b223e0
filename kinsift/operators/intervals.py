"""Range joins and clustering of genomic intervals using binned equi-joins. Bounds are inclusive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from kinsift.operators.graph import connected_components
from kinsift.sources.scratch import ScratchTable, save

# Two intervals have 80% reciprocal overlap if and only if left >= right for every entry, with left
# evaluated on one interval and right on the other, in both orders. ``stop`` is the end plus 1.
_OVERLAP_INEQUALITIES = (
    ("stop + 4 * start", "5 * start"),
    ("5 * stop", "4 * stop + start"),
    ("5 * (stop - start)", "4 * (stop - start)"),
)

# A grid cell is 2**-4 of its intervals' length scale wide, so any two intervals in it are linked.
_CELL_BITS = 4
_REFINE_BITS = 3


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    position: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the intervals with equal ``on`` columns that contain its ``position``.

    An interval's bin size is the smallest power of 16 that covers its length, so it spans at most
    two bins. Each point is probed at every scale in use for its ``on`` key.
    """
    scaled = intervals.filter(f"{start} <= {end}").withColumn(
        "_scale", F.expr(f"4 * length(hex({end} - {start}))")
    )
    bins_sql = f"explode(array_distinct(array(shiftright({start}, _scale), shiftright({end}, _scale))))"
    probes = points.join(scaled.select(*on, "_scale").distinct(), list(on))
    return (
        probes.withColumn("_bin", F.expr(f"shiftright({position}, _scale)"))
        .join(scaled.withColumn("_bin", F.expr(bins_sql)), [*on, "_scale", "_bin"])
        .filter(f"{position} BETWEEN {start} AND {end}")
        .drop("_scale", "_bin")
    )


def cluster_overlapping_intervals(
    intervals: DataFrame, on: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add a ``cluster`` id shared by intervals transitively linked by 80% reciprocal overlap.

    A recurrent event may be reported with millions of slightly different endpoints, so intervals are
    never compared pairwise. They are bucketed by start and end into grid cells, within which all are
    linked. Neighbouring cells are compared using the min and max of each ``_OVERLAP_INEQUALITIES``
    expression; if that is inconclusive, both cells are subdivided and compared again. The result is
    exact. ``intervals`` is scanned several times, so it should be materialized.
    """
    binned = intervals.selectExpr(
        "*",
        f"{start} AS start",
        f"{end} + 1 AS stop",
        f"length(bin({end} + 1 - {start})) - 1 AS scale",
    )
    cell_sql = f"struct({', '.join(on)}, scale, {_grid_cell_sql('start', 0)} AS x, {_grid_cell_sql('stop', 0)} AS y)"
    binned = binned.withColumn("cell", F.expr(cell_sql))

    cell_pairs = _evaluate_cell_pairs(_neighbouring_cell_pairs(_parts(binned, 0), on))
    checkpoints = [cell_pairs]
    while cell_pairs.figures["n_open"]:
        cell_pairs = _evaluate_cell_pairs(
            _refine_cell_pairs(binned, cell_pairs.rows, len(checkpoints))
        )
        checkpoints.append(cell_pairs)
    edges = [
        checkpoint.rows.filter("linked").select("a", "b") for checkpoint in checkpoints
    ]
    components = connected_components(reduce(DataFrame.union, edges)).rows.toDF(
        "cell", "component"
    )
    for checkpoint in checkpoints:
        checkpoint.discard()
    return binned.join(components, "cell", "left").select(
        *intervals.columns, coalesce("component", "cell").alias("cluster")
    )


def _grid_cell_sql(column: str, depth: int) -> str:
    return f"shiftright({column}, greatest(scale - {_CELL_BITS + depth * _REFINE_BITS}, 0))"


def _parts(binned: DataFrame, depth: int) -> DataFrame:
    """Subdivide cells ``depth`` times and return each overlap expression's min and max per subcell."""

    def subcell_sql(level: int) -> str:
        return f"struct({_grid_cell_sql('start', level)} AS x, {_grid_cell_sql('stop', level)} AS y)"

    bounds = [
        F.expr(f"{agg_func}({expr}) AS {agg_func}_{side}{i}")
        for i, inequality in enumerate(_OVERLAP_INEQUALITIES)
        for side, expr in zip(("left", "right"), inequality)
        for agg_func in ("min", "max")
    ]
    grouped = binned.groupBy(
        "cell",
        F.expr(f"{subcell_sql(max(depth - 1, 0))} AS parent"),
        F.expr(f"{subcell_sql(depth)} AS part"),
    )
    return grouped.agg(F.min("start").alias("start"), *bounds)


def _neighbouring_cell_pairs(cells: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the cell pairs (``one``, ``other``) close enough to contain linked intervals.

    Linked intervals differ by at most one in scale, and their starts by under ``2**(scale - 1)``.
    A bucket of that width has fewer than 150 cells per scale, regardless of the interval count.
    """
    key_sql = ", ".join(f"cell.{name} AS {name}" for name in on)

    def bucket_sql(scale_offset: int, bucket_offset: int) -> str:
        index_sql = f"shiftright(start, greatest(cell.scale + {scale_offset} - 1, 0)) + {bucket_offset}"
        return f"struct({key_sql}, cell.scale + {scale_offset} AS scale, {index_sql} AS at)"

    neighbours = [
        bucket_sql(0, 0),
        bucket_sql(0, 1),
        bucket_sql(1, -1),
        bucket_sql(1, 0),
        bucket_sql(1, 1),
    ]
    explode_sql = f"explode(array({', '.join(neighbours)}))"
    probes = cells.selectExpr("struct(*) AS one", f"{explode_sql} AS stretch")
    targets = cells.selectExpr("struct(*) AS other", f"{bucket_sql(0, 0)} AS stretch")
    return probes.join(targets, "stretch").filter("one.cell < other.cell")


def _refine_cell_pairs(
    binned: DataFrame, cell_pairs: DataFrame, depth: int
) -> DataFrame:
    """Split inconclusive pairs into subcell pairs, skipping cell pairs that are already linked."""
    inconclusive = cell_pairs.filter("NOT linked")
    linked = cell_pairs.filter("linked")
    unresolved = inconclusive.join(linked, ["a", "b"], "left_anti")
    cells_to_refine = inconclusive.selectExpr("explode(array(a, b)) AS cell")
    subcells = _parts(binned.join(cells_to_refine, "cell", "left_semi"), depth)
    for side, alias in (("a", "one"), ("b", "other")):
        side_df = subcells.selectExpr(
            f"cell AS {side}", f"parent AS {side}_part", f"struct(*) AS {alias}"
        )
        unresolved = unresolved.join(side_df, [side, f"{side}_part"])
    return unresolved


def _evaluate_cell_pairs(pairs: DataFrame) -> ScratchTable:
    """Save the subcell pairs that may contain a link, setting ``linked`` where one is guaranteed.

    A link is possible if each inequality holds for some pair of intervals. It is guaranteed if, in
    addition, all but at most one of the inequalities hold for every pair.
    """
    inequalities = [
        (left, right, i)
        for i in range(len(_OVERLAP_INEQUALITIES))
        for left, right in (("one", "other"), ("other", "one"))
    ]
    may_overlap = " AND ".join(
        f"{a}.max_left{i} >= {b}.min_right{i}" for a, b, i in inequalities
    )
    n_inconclusive = " + ".join(
        f"int({a}.min_left{i} < {b}.max_right{i})" for a, b, i in inequalities
    )
    candidates = pairs.filter(may_overlap).selectExpr(
        "one.cell AS a",
        "other.cell AS b",
        "one.part AS a_part",
        "other.part AS b_part",
        f"{n_inconclusive} <= 1 AS linked",
    )
    return save(candidates, n_open=F.expr("count_if(NOT linked)"))
