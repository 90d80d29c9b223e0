"""Assign each row to a duplicate group, given the links between equivalence classes.

Near-duplicate searches first collapse equivalent rows into classes and link only those classes. A
row with a million duplicates is therefore compared once, and no pairs are generated within a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from kinsift.operators.skew import KeyStats
from kinsift.session import unless_set
from kinsift.sources.scratch import Workspace, save

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def frugal_workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a scratch workspace that deletes a step's shuffle files once its table is written."""
    with unless_set(spark, _SHUFFLE_CLEANUP_SETTING, "true"), Workspace() as workspace:
        yield workspace


def save_key_summary(
    workspace: Workspace, summary: DataFrame, weight_column: str
) -> KeyStats:
    """Save ``summary`` in ``workspace``. Joins against it salt hot keys, by ``weight_column``."""
    key_stats = KeyStats.of(summary, weight_column)
    workspace.keep(key_stats.saved)
    return key_stats


def with_component_ids(
    members: DataFrame, classes: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Replace the ``class_key`` of ``members`` with ``n_links`` and ``component_id``.

    ``classes`` has ``class_key``, ``node``, the member count ``copies``, the smallest member id
    ``first_id`` and the per-member ``n_links``. ``components`` has the ``component`` of each
    ``node`` that is linked to another. Members of any other class form one group if they have
    links, and are singletons otherwise. Members with a null key are also singletons.

    Large classes and components are spread across tasks to avoid skew. The result is materialised
    as a separate table.
    """
    with Workspace() as workspace:
        linked_nodes = components.join(classes.select("node", "first_id"), "node")
        component_stats = linked_nodes.groupBy("component").agg(
            F.min("first_id").alias("least"), count("*").alias("n_classes")
        )
        node_groups = save_key_summary(workspace, component_stats, "n_classes").attach(
            components, ["component"], spread_by=["node"]
        )
        group_id = coalesce("least", when(col("n_links") > 0, col("first_id")))
        class_groups = classes.join(node_groups, "node", "left").select(
            "class_key", "copies", "n_links", group_id.alias("group")
        )
        keyed_members = save_key_summary(workspace, class_groups, "copies").attach(
            members, ["class_key"], spread_by=[id_column]
        )
        null_key_members = members.filter("class_key IS NULL")
        grouped = keyed_members.unionByName(
            null_key_members, allowMissingColumns=True
        ).select(
            *members.drop("class_key").columns,
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("group", id_column).alias("component_id"),
        )
        return save(grouped).rows
