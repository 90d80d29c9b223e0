"""Run all reports for selected families, at a cost that scales with them rather than the cohort.

Clinics need quick results for the families they have just submitted. Those families' rows are
extracted once, with partition pruning if the store is searchable, and all reports use that subset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from kinsift.arguments import ensure_list
from kinsift.functions import predicates as P
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.operators.joins import broadcast_if
from kinsift.operators.pairs import SIDES, explode_member_ids
from kinsift.plans.colocated import publish_all_reports
from kinsift.plans.loader import MAX_BROADCAST_IDS, load_delivery
from kinsift.plans.maintenance import ensure_working_copy
from kinsift.plans.screening import Cohort
from kinsift.schema import COMPHET, FAMILIES, GENES_HPO, GENOS, VARS
from kinsift.sources.delivery import Delivery
from kinsift.sources.scratch import leaving_no_scratch, save
from kinsift.sources.store import Store

# Distinguishes these reports from the cohort-wide ones, which may be in the same store.
CASE_PREFIX = "case_"


def build_family_cohort(
    store: Store, families: DataFrame, limits: Limits = DEFAULT_THRESHOLDS
) -> Cohort:
    """Extract the subset of a wide store needed to report on every ``pid`` in ``families``.

    A pair may reference another family's record, so pair members are also looked up by ID. Such a
    record appears only within that pair, since the subset has no gene scores for its family.
    """
    selected = save(families.select("pid").distinct())
    is_rare = P.is_rare(limits)
    pids = _broadcast_ids_if_small(selected.rows, selected.n_rows)

    def read_family_rows(table_name: str) -> DataFrame:
        return store.near(table_name, selected.rows, ["pid"]).join(
            pids, "pid", "left_semi"
        )

    pairs = save(read_family_rows(COMPHET.name).filter(P.all_affected_carry_pair()))
    members = pairs.rows.select(explode_member_ids().alias("var_dbid"))
    other_records = (
        store.near(VARS.name, members, VARS.key)
        .filter(is_rare)
        .join(pids, "pid", "left_anti")
    )
    # Members are numerous but rarely from other families, so join on IDs rather than full records.
    member_ids = _broadcast_ids_if_small(members, len(SIDES) * pairs.n_rows)
    foreign_ids = save(
        other_records.select("var_dbid").join(member_ids, "var_dbid", "left_semi")
    )
    records = read_family_rows(VARS.name).filter(is_rare)
    if foreign_ids.n_rows:
        foreign_records = other_records.join(
            _broadcast_ids_if_small(foreign_ids.rows, foreign_ids.n_rows),
            "var_dbid",
            "left_semi",
        )
        records = records.unionByName(foreign_records)
    family_sizes, gene_scores = (
        save(read_family_rows(table.name)).rows for table in (FAMILIES, GENES_HPO)
    )
    return Cohort(save(records).rows, pairs.rows, family_sizes, gene_scores, limits)


@leaving_no_scratch()
def publish_cases(
    source: Store,
    target: Store,
    families: DataFrame,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Overwrite the eleven ``case_`` reports with those for ``families``; return their variants."""
    with target.update() as update:
        return publish_all_reports(
            update, build_family_cohort(source, families, limits), CASE_PREFIX
        )


def publish_family_reports(
    source: Store,
    target: Store,
    pids: str | Sequence[str],
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run ``publish_cases`` for ``pids``. Unknown IDs raise ``ValueError``, not an empty report."""
    requested = source.spark.range(1).select(
        explode(lit(ensure_list(pids))).alias("pid")
    )
    unknown = requested.join(source.table(FAMILIES.name), "pid", "left_anti")
    if missing_pids := sorted(row.pid for row in unknown.collect()):
        raise ValueError(
            f"{source.folder.path} has no family {', '.join(missing_pids)}"
        )
    return publish_cases(source, target, requested, limits)


def delivered_family_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge a delivery and publish all eleven reports for its families; return their variants."""
    store = ensure_working_copy(spark, data_dir, out_dir)
    delivery = Delivery.from_tables(spark, data_dir)
    load_delivery(delivery, store, genotypes=store.has(GENOS.name))
    return publish_cases(
        store, store, delivery.manifest.selectExpr("pedigree AS pid"), limits
    )


def _broadcast_ids_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    return broadcast_if(n_rows <= MAX_BROADCAST_IDS, rows)
