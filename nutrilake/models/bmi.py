"""Predict the BMI-for-age z-score from age, weight and height.

The z-score is nearly linear in log BMI, with a baseline that is nonlinear in age, so a linear
regression on a few polynomial terms fits it well. A single aggregation computes the normal
equations for every fold; each fold is scored by a model fitted from the sums of the other folds.
"""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from nutrilake.functions.parsing import finite_or_null
from nutrilake.operators.reshape import prevent_inlining, summarise
from nutrilake.schemas import MEASURES, MEDICIONES
from nutrilake.sources.store import read_store

log = logging.getLogger(__name__)

FOLDS = 5
TERMS = ("1", "bmi", "bmi * bmi", "age", "age * age", "age * age * age", "bmi * age")

USABLE_CONDITION = "edad_meses IS NOT NULL AND peso > 0 AND talla > 0"
# Log BMI is centered on a typical BMI of 16 and log age on about 18 months. Weights in grams and
# heights in meters are converted, and values that remain out of range are clamped.
BMI_LIMIT = 1.0
LOG_BMI = "ln(IF(peso > 500, peso / 1000, peso)) - 2 * ln(IF(talla < 3, talla, talla / 100)) - ln(16)"
FEATURES = {
    "bmi": f"least(greatest({LOG_BMI}, -{BMI_LIMIT}), {BMI_LIMIT})",
    "age": "ln(1 + least(greatest(edad_meses, 0), 228)) - 3",
}
# Rows with sentinel values such as -99 or impossible measurements are scored but excluded from training.
TRAINING_CONDITION = f"abs(imc_z) <= 8 AND abs(bmi) < {BMI_LIMIT}"


def _held_out_coefficients(features: DataFrame) -> list[np.ndarray]:
    """Return the least-squares coefficients of ``TERMS`` for each fold, fitted on all other folds."""
    factors = [*TERMS, "imc_z"]
    pairs = list(combinations_with_replacement(range(len(factors)), 2))
    products = ", ".join(f"sum(double({factors[i]} * {factors[j]}))" for i, j in pairs)
    fold_sums = np.zeros((FOLDS, len(factors), len(factors)))
    for fold, values in summarise(
        features.filter(TRAINING_CONDITION), ["fold"], sums=f"array({products})"
    ).collect():
        for (i, j), value in zip(pairs, values):
            fold_sums[fold, i, j] = fold_sums[fold, j, i] = value
    training_sums = [
        np.delete(fold_sums, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    ]
    return [
        np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-12)[0]
        for gram in training_sums
    ]


def with_predicted_z(measurements: DataFrame) -> DataFrame:
    """Add the out-of-fold prediction ``predicted_z``, which is null if age, weight or height is missing or invalid."""
    features = measurements.withColumns(
        {measure: finite_or_null(col(measure)) for measure in MEASURES}
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(_id), {FOLDS})) AS fold",
        *[
            f"IF({USABLE_CONDITION}, {sql}, NULL) AS {name}"
            for name, sql in FEATURES.items()
        ],
    )
    coefs_by_term = np.transpose(_held_out_coefficients(features))
    coef_exprs = [
        f"array({', '.join(f'{coef:.17e}' for coef in coefs)})[fold]"
        for coefs in coefs_by_term
    ]
    prediction = " + ".join(f"{coef} * {term}" for coef, term in zip(coef_exprs, TERMS))
    return features.withColumn("predicted_z", prevent_inlining(expr(prediction))).drop(
        "fold", *FEATURES
    )


def held_out_errors(predictions: DataFrame) -> Row:
    """Return the approximate median absolute error of the ``model`` and of the ``median_fill`` baseline."""
    labeled = predictions.dropna(subset=["imc_z", "predicted_z"])
    median = (
        summarise(labeled, [], median="percentile_approx(imc_z, 0.5)").first().median
    )
    return summarise(
        labeled.withColumn("median", lit(median).cast("double")),
        [],
        model="percentile_approx(abs(imc_z - predicted_z), 0.5)",
        median_fill="percentile_approx(abs(imc_z - median), 0.5)",
    ).first()


def impute_bmi_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing BMI z-scores with a regression model instead of a global median."""
    predictions = with_predicted_z(read_store(spark, data_dir).read(MEDICIONES))
    log.info(
        "held-out median absolute error of the BMI z-score: model %s, median fill %s",
        *held_out_errors(predictions),
    )
    imputed = predictions.withColumn("filled_z", coalesce("imc_z", "predicted_z"))
    return imputed.selectExpr("_id AS medicion_id", "imc_z", "predicted_z", "filled_z")
