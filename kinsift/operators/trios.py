"""Operators that identify trios and combine the genotypes of a child and both parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinsift.functions.genotypes import UNKNOWN_PARENT, is_confident_call

_ID_COLUMN_BY_ROLE = {
    "child": "sample_id",
    "father": "father_id",
    "mother": "mother_id",
}


def find_trios(samples: DataFrame) -> DataFrame:
    """Return samples with two known parent IDs that differ from each other and the sample ID."""
    return samples.filter(
        f"father_id NOT IN ('{UNKNOWN_PARENT}', sample_id, mother_id)"
        f" AND mother_id NOT IN ('{UNKNOWN_PARENT}', sample_id)"
    )


def get_trio_genotypes(calls: DataFrame, children: DataFrame) -> DataFrame:
    """Return one row per child and allele for which all three trio members have a confident call.

    The columns are ``pid``, ``sample_id``, ``affected`` and ``var_uniqueid``, the allele counts
    ``child``, ``father`` and ``mother``, and ``min_gq``. Calls are scanned once, tagged with their
    roles and grouped by child and allele, so no group has more than three rows.
    """
    role_structs = [
        f"struct('{role}' AS role, {column} AS sampleid)"
        for role, column in _ID_COLUMN_BY_ROLE.items()
    ]
    members = children.selectExpr(
        "pid", "sample_id", "affected", f"inline(array({', '.join(role_structs)}))"
    )
    genotype_aggs = [
        expr(f"max(if(role = '{role}', gt, NULL))").alias(role)
        for role in _ID_COLUMN_BY_ROLE
    ]
    return (
        calls.filter(is_confident_call())
        .join(members, ["pid", "sampleid"])
        .groupBy("pid", "sample_id", "affected", "var_uniqueid")
        .agg(*genotype_aggs, F.min("gq").alias("min_gq"))
        .dropna(subset=list(_ID_COLUMN_BY_ROLE))
    )
