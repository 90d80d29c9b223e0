"""Look up records and calls in a wide store.

Each lookup is a filter pushed down to the Parquet scan and works on any wide store. A searchable
store serves all of them from a single copy of each table: family and sample lookups read only the
matching bucket, and the other filters use statistics to skip files and pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from kinsift.arguments import ensure_list
from kinsift.functions.genotypes import MIN_QUALITY
from kinsift.functions.predicates import explode_passed_filters
from kinsift.plans.loader import load_delivery
from kinsift.schema import GENOS, VARS
from kinsift.sources.delivery import Delivery
from kinsift.sources.store import Store

_RECORD_COLUMNS = (
    "var_dbid AS item",
    "var_uniqueid",
    "pid",
    "gene",
    "consequence",
    "max_pop_af",
)
_CALL_COLUMNS = ("sampleid AS item", "var_uniqueid", "pid", "gt", "gq")


@dataclass(frozen=True)
class Lookups:
    """Search criteria; each one that is set runs as a separate lookup.

    Records are matched by ``family``, ``gene``, ``consequence``, or a population frequency below
    ``frequency``. Calls are matched by ``genotype`` with a quality of at least ``min_quality``, by
    ``sample``, or by ``alleles``, which defaults to the alleles of the gene's records.
    """

    family: str | None = None
    gene: str | None = None
    consequence: str | None = None
    frequency: float | None = None
    genotype: int | None = None
    min_quality: int = MIN_QUALITY
    sample: str | None = None
    alleles: Sequence[str] | None = None


SPOT_CHECKS = Lookups(
    gene="VHL", consequence="exonic_sv", frequency=0.00001, genotype=2
)


def records_of_family(store: Store, pid: str) -> DataFrame:
    return _lookup_by_key(store, VARS.name, "pid", pid)


def calls_of_sample(store: Store, sampleid: str) -> DataFrame:
    return _lookup_by_key(store, GENOS.name, "sampleid", sampleid)


def get_calls_for_alleles(calls: DataFrame, records: DataFrame) -> DataFrame:
    """Return all samples' calls for the alleles in ``records``.

    Allele ids start with chromosome and position, so a gene's ids span a narrow range, which is
    pushed down to the scan of the calls.
    """
    min_id, max_id = records.agg(F.min("var_uniqueid"), F.max("var_uniqueid")).first()
    calls_in_range = calls.filter(col("var_uniqueid").between(min_id, max_id))
    return calls_in_range.join(records, "var_uniqueid", "left_semi")


def build_record_filters(lookups: Lookups) -> dict[str, Column]:
    """Return the record filters that apply across all buckets, keyed by lookup name."""
    filters = {}
    if lookups.gene is not None:
        filters["gene"] = col("gene") == lookups.gene
    if lookups.consequence is not None:
        filters["consequence"] = col("consequence") == lookups.consequence
    if lookups.frequency is not None:
        filters["frequency"] = col("max_pop_af") < lookups.frequency
    return filters


def search(store: Store, lookups: Lookups) -> dict[str, DataFrame]:
    """Return the matching ``vars`` or ``genos`` rows with all columns, keyed by lookup name."""
    records, results = store.table(VARS.name), {}
    if lookups.family is not None:
        results["family"] = records_of_family(store, lookups.family)
    results |= {
        name: records.filter(condition)
        for name, condition in build_record_filters(lookups).items()
    }
    if lookups.genotype is not None:
        genotype_filter = (col("gt") == lookups.genotype) & (
            col("gq") >= lookups.min_quality
        )
        results["genotype"] = store.table(GENOS.name).filter(genotype_filter)
    if lookups.sample is not None:
        results["sample"] = calls_of_sample(store, lookups.sample)
    if lookups.alleles is not None:
        allele_filter = col("var_uniqueid").isin(ensure_list(lookups.alleles))
        results["allele"] = store.table(GENOS.name).filter(allele_filter)
    elif "gene" in results and store.has(GENOS.name):
        results["allele"] = get_calls_for_alleles(
            store.table(GENOS.name), results["gene"]
        )
    return results


def search_store(
    spark: SparkSession, data_dir: str, lookups: Lookups = SPOT_CHECKS
) -> DataFrame:
    """Look up records by family, gene, consequence or frequency; calls by genotype, sample or allele.

    Returns one row per ``lookup`` and match, with the record id or the call's sample id as ``item``.
    The filters from ``build_record_filters`` share one scan, which skips the files and pages that
    cannot match any of them.
    """
    store = Store(spark, data_dir)
    filters = build_record_filters(lookups)
    empty_records = store.table(VARS.name).filter("false")
    null_call_columns = ("bigint(NULL) AS gt", "bigint(NULL) AS gq")
    result_dfs = [
        empty_records.selectExpr("'' AS lookup", *_RECORD_COLUMNS, *null_call_columns)
    ]
    if filters:
        matches = store.table(VARS.name).filter(reduce(or_, filters.values()))
        labelled = matches.withColumn("lookup", explode_passed_filters(filters))
        result_dfs.append(labelled.selectExpr("lookup", *_RECORD_COLUMNS))
    for name, rows in search(store, lookups).items():
        if name not in filters:
            columns = _CALL_COLUMNS if "sampleid" in rows.columns else _RECORD_COLUMNS
            result_dfs.append(rows.selectExpr(f"'{name}' AS lookup", *columns))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)


def load_searchable_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookups: Lookups | None = None,
) -> DataFrame:
    """Load a searchable wide store with genotypes and run ``lookups`` against it.

    The default lookups are ``SPOT_CHECKS``, the manifest's last family and the highest sample id.
    """
    store = Store(spark, out_dir)
    delivery = Delivery.from_tables(spark, data_dir)
    load_delivery(delivery, store, genotypes=True, searchable=True)
    if lookups is None:
        [family] = delivery.manifest.agg(max_by("pedigree", "entry_no")).first()
        [sample] = store.table(GENOS.name).agg(F.max("sampleid")).first()
        lookups = replace(SPOT_CHECKS, family=family, sample=sample)
    return search_store(spark, store.folder.path, lookups)


def _lookup_by_key(store: Store, name: str, column: str, value: str) -> DataFrame:
    key_df = store.spark.range(1, numPartitions=1).withColumn(column, lit(value))
    return store.near(name, key_df, [column]).filter(col(column) == value)
