"""Project samples onto the first two principal components of common genetic variation.

The genotype matrix is never materialised: it stays a sparse table of carried alleles. Centring
would make it dense, so it is applied to the projections instead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from kinsift.functions.genotypes import has_allele
from kinsift.operators.joins import broadcast_if
from kinsift.sources.scratch import ScratchTable, Workspace, save
from kinsift.sources.store import Store

COMPONENTS = ("pc1", "pc2")

# Subspace iteration refines a block of this many axes until the leading variances converge.
_BLOCK_SIZE = 12
_TOLERANCE = 1e-5
_MAX_STEPS = 200

# An axis with less than this fraction of the largest variance is treated as rounding error.
_NOISE_FLOOR = 1e-12

# Broadcasts pass through the driver in every iteration, so limit them to about a megabyte.
_MAX_BROADCAST_ROWS = 10_000


class ConvergenceError(ArithmeticError):
    """The leading variances did not converge, so the principal axes are unreliable."""


def genotype_principal_components(
    spark: SparkSession, data_dir: str, min_frequency: float = 0.05
) -> DataFrame:
    """Project every sample onto the first two principal axes of the standardized common alleles."""
    calls = Store(spark, data_dir).table("genos")
    with Workspace() as workspace:
        samples = workspace.save(calls.select("sampleid").distinct())
        carrier_calls = calls.filter(has_allele())
        allele_number = 2 * max(samples.n_rows, 1)
        markers = workspace.save(
            carrier_calls.groupBy("var_uniqueid")
            .agg(F.sum("gt").alias("copies"))
            .filter(
                f"least(copies, {allele_number} - copies) >= {min_frequency} * {allele_number}"
            )
            .selectExpr("var_uniqueid", f"copies / {allele_number} AS p")
            .selectExpr(
                "*", "sqrt(2 * p * (1 - p)) AS spread", "2 * p / spread AS centre"
            )
            .drop("p")
        )
        if markers.n_rows:
            entries = workspace.save(_build_matrix_entries(carrier_calls, markers)).rows
            projected = _project_samples(entries, samples, markers)
        else:
            projected = save(
                samples.rows.withColumns(dict.fromkeys(COMPONENTS, lit(0.0)))
            ).rows
    return projected.selectExpr(
        "sampleid", f"{markers.n_rows}L AS n_markers", *COMPONENTS
    )


def _build_matrix_entries(carrier_calls: DataFrame, markers: ScratchTable) -> DataFrame:
    """Return the non-zero entries of the scaled but uncentred genotype matrix."""
    entries = carrier_calls.join(
        _unique_key_join_side(markers, markers.rows), "var_uniqueid"
    )
    entries = entries.withColumn("value", expr("gt / spread"))
    return entries.drop("pid", "gt", "gq", "spread", "centre")


def _project_samples(
    entries: DataFrame, samples: ScratchTable, markers: ScratchTable
) -> DataFrame:
    """Run subspace iteration, using joins to multiply a block of axes by the matrix and its transpose.

    Both matrix dimensions stay distributed; only small aggregates such as Gram matrices are collected.
    """
    initial_block = expr(
        f"transform(sequence(1, {_BLOCK_SIZE}), axis -> xxhash64(var_uniqueid, axis) / 1e19)"
    )
    axes = markers.rows.withColumn("block", initial_block)
    previous_variances = np.zeros(1)
    scores = None
    for _ in range(_MAX_STEPS):
        with _save_block(axes, offset=_weighted_block_sum("centre")) as loadings:
            if scores:
                scores.discard()
            weighted = entries.join(
                _unique_key_join_side(markers, loadings.rows), "var_uniqueid"
            )
            uncentred = weighted.groupBy("sampleid").agg(
                _weighted_block_sum("value").alias("block")
            )
            centred = [
                coalesce(col("block")[axis], lit(0.0)) - offset
                for axis, offset in enumerate(loadings.figures["offset"])
            ]
            scores = _save_block(
                samples.rows.join(
                    _unique_key_join_side(samples, uncentred), "sampleid", "left"
                ).withColumn("block", array(*centred))
            )
        variances, rotation = _compute_principal_axes(
            loadings.figures["gram"], scores.figures["gram"]
        )
        leading_variances = variances[: len(COMPONENTS)]
        if np.allclose(leading_variances, previous_variances, rtol=_TOLERANCE):
            break
        previous_variances = leading_variances
        scaled_rotation = rotation / np.where(variances > 0, variances, np.inf)
        rotated = scores.rows.withColumn("block", _multiply_block(scaled_rotation))
        axes = (
            entries.join(_unique_key_join_side(samples, rotated), "sampleid")
            .groupBy("var_uniqueid")
            .agg(_weighted_block_sum("value").alias("block"))
            .join(_unique_key_join_side(markers, markers.rows), "var_uniqueid")
        )
    else:
        raise ConvergenceError(
            f"the principal axes were still moving after {_MAX_STEPS} steps"
        )
    projected = scores.rows.withColumn(
        "block", _multiply_block(rotation[:, : len(COMPONENTS)])
    )
    return projected.select(
        "sampleid",
        *[col("block")[axis].alias(name) for axis, name in enumerate(COMPONENTS)],
    )


def _unique_key_join_side(keys: ScratchTable, rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if ``keys`` is small. ``rows`` must have at most one row per key."""
    return broadcast_if(keys.n_rows <= _MAX_BROADCAST_ROWS, rows)


def _compute_principal_axes(
    axes_gram: list, scores_gram: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sums of squares and block coefficients of the best orthonormal axes (Rayleigh-Ritz)."""
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(axes_gram))
    whitening = eigenvectors / np.sqrt(
        np.where(eigenvalues > _NOISE_FLOOR * eigenvalues.max(), eigenvalues, np.inf)
    )
    variances, coefficients = np.linalg.eigh(
        whitening.T @ np.array(scores_gram) @ whitening
    )
    is_above_noise = variances > _NOISE_FLOOR * max(variances.max(), 1)
    return (variances * is_above_noise)[::-1], (
        whitening @ coefficients * is_above_noise
    )[:, ::-1]


def _save_block(rows: DataFrame, **metrics: Column) -> ScratchTable:
    gram = array(
        *[_weighted_block_sum(f"block[{axis}]") for axis in range(_BLOCK_SIZE)]
    )
    return save(rows, gram=gram, **metrics)


def _weighted_block_sum(weight: str) -> Column:
    """Sum the ``block`` arrays element-wise, scaling each by its row's ``weight``."""
    return expr(
        "array("
        + ", ".join(f"sum({weight} * block[{i}])" for i in range(_BLOCK_SIZE))
        + ")"
    )


def _multiply_block(matrix: np.ndarray) -> Column:
    """Multiply each row's ``block`` by a small matrix."""
    dot_products = [
        " + ".join(
            f"block[{axis}] * {weight:.17e}d" for axis, weight in enumerate(column)
        )
        for column in matrix.T
    ]
    return expr(f"array({', '.join(dot_products)})")
