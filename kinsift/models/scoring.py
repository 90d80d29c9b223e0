"""Train models that predict allele pathogenicity and impute missing CADD scores.

Whole chromosomes are held out of training, so neighbouring alleles can't leak into the evaluation.
Each job publishes a saved pipeline that accepts raw ``vars`` rows, along with its holdout metrics.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, desc_nulls_last, exp, lit

from kinsift.functions import vocabulary as terms
from kinsift.functions.predicates import has_type
from kinsift.operators.dedupe import deduplicate_by_key
from kinsift.schema import SCORES
from kinsift.session import run_concurrently
from kinsift.sources.scratch import save
from kinsift.sources.store import Store, read_tables

HELD_OUT_CHROMOSOMES = ("chr1", "chr2", "chr3")

_FREQUENCY_COLUMNS = ("max_pop_af", "cohort_af")
_NON_CADD_SCORES = tuple(name for name in SCORES if not name.startswith("cadd_"))

# Consequences that are one-hot encoded; all others are absorbed by the intercept.
_CONSEQUENCES = sorted(
    {
        *terms.PROTEIN_ALTERING,
        *terms.SPLICE_COMPATIBLE,
        *terms.REGULATORY_CONSEQUENCES,
        "3_prime_UTR_variant",
    }
)


def pathogenicity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the latest verdicts and predict each allele's pathogenicity probability.

    Exports the pipeline as ``pathogenicity_model`` and writes the holdout ROC AUC to
    ``pathogenicity_quality``. If the training set lacks either class, every allele scores 0.5.
    """
    records, reviews = read_tables(spark, data_dir, "vars", "variant_reviews")
    latest_first = [desc_nulls_last("reviewed_at"), desc("review_id")]
    labels = deduplicate_by_key(reviews, ["var_uniqueid"], latest_first).selectExpr(
        "var_uniqueid",
        "CASE verdict WHEN 'pathogenic' THEN 1 WHEN 'benign' THEN 0 END AS label",
    )
    annotations = _alleles(
        records, ["consequence", "var_type", *_FREQUENCY_COLUMNS, *SCORES]
    )
    alleles = save(
        annotations.join(labels, "var_uniqueid", "left"),
        trainable=F.expr(
            "any(NOT held_out AND label = 0) AND any(NOT held_out AND label = 1)"
        ),
        testable=F.expr("any(held_out AND label = 0) AND any(held_out AND label = 1)"),
    )

    model, log_odds = PipelineModel([]), lit(0.0)
    if alleles.figures["trainable"]:
        features = [
            *_one_hot_features("consequence", _CONSEQUENCES),
            *_one_hot_features("var_type", terms.SMALL_TYPES + terms.STRUCTURAL_TYPES),
            *_numeric_features(
                [
                    *SCORES,
                    *[f"log10(abs({name}) + 1e-6)" for name in _FREQUENCY_COLUMNS],
                ]
            ),
        ]
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        train_df = alleles.rows.filter("label IS NOT NULL AND NOT held_out")
        model, log_odds = _fit_linear_model(estimator, features, train_df)
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    predictions = alleles.rows.select("var_uniqueid", "label", "held_out", probability)

    def compute_metrics() -> DataFrame:
        test_df = predictions.filter("label IS NOT NULL AND held_out")
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(test_df) if alleles.figures["testable"] else None
        return test_df.agg(
            count("*").alias("n_held_out"),
            lit(auc).cast("double").alias("area_under_roc"),
        )

    _publish_model(Store(spark, out_dir), "pathogenicity", model, compute_metrics)
    return predictions


def impute_missing_cadd(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing CADD scores for small variants so that score filters don't drop them.

    Exports the pipeline as ``cadd_model`` and writes the holdout RMSE to ``cadd_quality``, along
    with the RMSE of a baseline that always predicts the training mean.
    """
    records = Store(spark, data_dir).table("vars").filter(has_type(terms.SMALL_TYPES))
    annotations = _alleles(
        records, ["consequence", "cadd_phredscore", *_NON_CADD_SCORES]
    )
    is_training = f"{_is_finite('observed')} AND NOT held_out"
    alleles = save(
        annotations.withColumnRenamed("cadd_phredscore", "observed"),
        mean=F.expr(f"avg(if({is_training}, observed, NULL))"),
    )

    model = PipelineModel([])
    predicted = lit(0.0)
    mean = alleles.figures["mean"]
    if mean is not None:
        features = _one_hot_features("consequence", _CONSEQUENCES) + _numeric_features(
            _NON_CADD_SCORES
        )
        estimator = LinearRegression(
            labelCol="observed", regParam=0.01, solver="normal"
        )
        model, predicted = _fit_linear_model(
            estimator, features, alleles.rows.filter(is_training)
        )
    predictions = alleles.rows.select(
        "var_uniqueid", "observed", "held_out", predicted.alias("predicted")
    )

    def compute_metrics() -> DataFrame:
        return predictions.filter("observed IS NOT NULL AND held_out").selectExpr(
            "count(*) AS n_held_out",
            "sqrt(avg(pow(predicted - observed, 2))) AS rmse",
            f"sqrt(avg(pow({mean or 0.0} - observed, 2))) AS rmse_of_mean",
        )

    _publish_model(Store(spark, out_dir), "cadd", model, compute_metrics)
    return predictions.withColumn("filled_score", coalesce("observed", "predicted"))


def _alleles(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by allele, keeping the record with the smallest id, and flag holdout alleles."""
    held_out = col("var_uniqueid").rlike(f"^(?:{'|'.join(HELD_OUT_CHROMOSOMES)})_")
    deduplicated = deduplicate_by_key(records, ["var_uniqueid"], ["var_dbid"])
    return deduplicated.select("var_uniqueid", held_out.alias("held_out"), *columns)


def _one_hot_features(column: str, values: Iterable[str]) -> list[str]:
    return [f"if({column} = '{value}', 1d, 0d)" for value in values]


def _numeric_features(exprs: Iterable[str]) -> list[str]:
    """Return two features per expression: its value (0 if null or non-finite) and a presence flag."""
    return [
        f"if({_is_finite(expr)}, {value}, 0d)"
        for expr in exprs
        for value in (expr, "1d")
    ]


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < 1e100"


def _fit_linear_model(
    estimator: Estimator, features: Sequence[str], train_df: DataFrame
) -> tuple[PipelineModel, Column]:
    """Fit a linear model on SQL ``features``; return the pipeline and its linear predictor column.

    Scoring with the column avoids a vector per row and is many times faster than the pipeline.
    """
    names = [f"feature_{i}" for i in range(len(features))]
    columns = ", ".join(
        f"{feature} AS {name}" for feature, name in zip(features, names)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="features"),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(train_df)
    weights = model.stages[-1].coefficients.toArray()
    intercept = model.stages[-1].intercept
    products = [
        f"{weight:.17e}d * {feature}" for weight, feature in zip(weights, features)
    ]
    return model, F.expr(" + ".join(products)) + intercept


def _publish_model(
    store: Store,
    name: str,
    model: PipelineModel,
    compute_metrics: Callable[[], DataFrame],
) -> None:
    with store.update() as update:
        run_concurrently(
            store.spark,
            [
                lambda: update.export(f"{name}_model", model.save),
                lambda: update.replace(f"{name}_quality", compute_metrics()),
            ],
        )
