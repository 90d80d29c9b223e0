"""Helpers for inspecting a DataFrame's query plan without executing it."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

_CARTESIAN_JOIN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on the size of its source files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan, so materializing it wouldn't speed up reads."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def iter_plan_nodes(df: DataFrame) -> Iterator[JavaObject]:
    """Yield every node of the physical plan, including those of its subqueries."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        stack += [
            *_iter_scala_seq(node.children()),
            *_iter_scala_seq(node.subqueries()),
        ]
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())


def has_cartesian_join(df: DataFrame) -> bool:
    """Return whether any join lacks an equi-join key while both sides may have multiple rows."""

    def has_at_most_one_row(plan: JavaObject) -> bool:
        return plan.maxRows().isDefined() and plan.maxRows().get() <= 1

    def has_single_row_side(join: JavaObject) -> bool:
        return join.isDefined() and any(
            map(has_at_most_one_row, _iter_scala_seq(join.get().children()))
        )

    joins = (
        node for node in iter_plan_nodes(df) if node.nodeName() in _CARTESIAN_JOIN_NODES
    )
    return not all(has_single_row_side(node.logicalLink()) for node in joins)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))
