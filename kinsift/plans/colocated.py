"""Shuffle-free screening, for analysts who rerun the reports with different thresholds.

Three tables are written once, bucketed identically by family and gene: the rare records, the rare
pairs with the member attributes that reports need, and the gene scores with their family size. Each
report then filters, deduplicates and joins within each bucket. The bucket key includes the gene, so
a large family is still spread across all buckets.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.plans import screening
from kinsift.plans.reports import panel_de_novo_records
from kinsift.plans.screening import (
    RANKED_GENE_COLUMNS,
    SCREENS,
    SITE_COLUMNS,
    SPLICE,
    Cohort,
)
from kinsift.schema import StorageLayout
from kinsift.session import run_concurrently
from kinsift.sources.store import Store, Update

RECORDS = "bucketed_rare_vars"
PAIRS = "bucketed_rare_pairs"
FAMILY_GENES = "bucketed_family_genes"
FAMILY_GENE_BUCKETING = StorageLayout(bucket_key=["pid", "gene"])

# Every pair member column that any screen filters on or outputs.
_MEMBER_COLUMNS = (*SPLICE.member_columns, "var_type")

_LINEAGE_KEY = "bucketed tables made from"


def build_bucketed_cohort(
    txn: Update, source: Store, limits: Limits = DEFAULT_THRESHOLDS
) -> Cohort:
    """Return the cohort of ``source`` backed by bucketed tables, rebuilding them if stale.

    The tables are up to date if they were built from the same directories with the same frequency
    thresholds. Files in an unversioned source can change at any time, so its tables are always
    rebuilt.
    """
    cohort = Cohort.of(source, limits)
    source_parts = [source.entry(name)["parts"] for name in screening.COHORT_TABLES]
    lineage = [source_parts, limits.population_frequency, limits.cohort_frequency]
    if not source.version or txn.notes.get(_LINEAGE_KEY) != lineage:
        records = txn.replace(
            RECORDS, cohort.rare_records(), filing=FAMILY_GENE_BUCKETING
        ).rows
        families = cohort.families.withColumn("has_family", lit(True))
        other_tables = {
            PAIRS: screening.get_pairs_with_members(
                cohort._replace(records=records), _MEMBER_COLUMNS
            ),
            FAMILY_GENES: cohort.gene_scores.join(families, "pid", "left"),
        }
        shared_layout = replace(
            FAMILY_GENE_BUCKETING, n_buckets=txn.filing(RECORDS).n_buckets
        )
        writes = [
            partial(txn.replace, *table, filing=shared_layout)
            for table in other_tables.items()
        ]
        run_concurrently(txn.spark, writes)
        txn.notes[_LINEAGE_KEY] = lineage
    records, pairs, gene_scores = map(txn.table, (RECORDS, PAIRS, FAMILY_GENES))
    return cohort._replace(records=records, pairs=pairs, gene_scores=gene_scores)


def build_all_reports(cohort: Cohort) -> dict[str, DataFrame]:
    """Build every screen's reports and the gene panel report, keyed by report name."""
    report_specs = [
        (report_type, screen)
        for screen in SCREENS
        for report_type in screening.get_report_types(screen)
    ]
    reports = {
        report_type.name(screen): report_type.build(screen, cohort)
        for report_type, screen in report_specs
    }
    return reports | {"denovo_panel_report": panel_de_novo_records(cohort)}


def publish_all_reports(txn: Update, cohort: Cohort, prefix: str = "") -> DataFrame:
    """Publish all reports with ``prefix`` prepended to their names and return their variants."""
    reports = build_all_reports(cohort.for_many_reports())
    publish = partial(screening.publish_report, txn)
    writes = [partial(publish, prefix + name, df) for name, df in reports.items()]
    variant_dfs = [
        report.rows.select(
            lit(name).alias("report"),
            *RANKED_GENE_COLUMNS,
            *SITE_COLUMNS,
            "consequence",
        )
        for name, report in zip(reports, run_concurrently(txn.spark, writes))
    ]
    return reduce(DataFrame.union, variant_dfs)


def colocated_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish all eleven reports from co-bucketed tables and return their variants."""
    with Store(spark, out_dir).update() as txn:
        return publish_all_reports(
            txn, build_bucketed_cohort(txn, Store(spark, data_dir), limits)
        )
