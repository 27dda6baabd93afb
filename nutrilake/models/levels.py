"""Predict the malnutrition level from body measurements.

Visits are binned into a grid over the four measures, and decision trees are trained on the cells,
weighted by visit count. Every visit contributes, while the grid bounds the size of the training set.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.classify import LEVELS, UNSPECIFIED_LEVEL
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.plans.visits import read_visits, filter_visits
from nutrilake.schemas import MEASURES
from nutrilake.sources.scratch import materialize

log = logging.getLogger(__name__)

FOLDS = 2
TREE_DEPTH = 4
# The first class is also the default prediction when the training set is empty.
CLASSES = (UNSPECIFIED_LEVEL, *LEVELS.values())
# (min, max, bin width) for each measure. Out-of-range values are clamped.
GRID = {
    "edad_meses": (0, 228, 12),
    "peso": (0, 60, 2),
    "talla": (30, 200, 10),
    "imc_z": (-8, 8, 0.1),
}

Scorer = Callable[[DataFrame], DataFrame]


def _prepare_examples(visits: DataFrame) -> DataFrame:
    """Return complete visits with their grid cell, class index and fold. All visits of a child share a fold."""
    complete = filter_visits(
        visits,
        " AND ".join(f"{column} IS NOT NULL" for column in ("nino_id", *MEASURES)),
    )
    bins = [
        f"floor(least(greatest({m}, {low}), {high}) / {step}D) AS {m}"
        for m, (low, high, step) in GRID.items()
    ]
    return complete.selectExpr(
        "archivo_id",
        "fila",
        "nino_id",
        "nivel",
        *bins,
        f"array_position(array{CLASSES}, nivel) - 1 AS label",
        f"pmod(xxhash64(nino_id), {FOLDS}) AS fold",
    )


def _train_scorer(cells: DataFrame) -> Scorer:
    if cells.isEmpty():
        return lambda df: df.withColumn("prediction", lit(0.0))
    assemble = VectorAssembler(inputCols=list(GRID), outputCol="features").transform
    tree = DecisionTreeClassifier(
        maxDepth=TREE_DEPTH,
        maxBins=128,
        minWeightFractionPerNode=0.02,
        weightCol="weight",
        seed=0,
    )
    model = tree.fit(assemble(cells))
    return lambda df: model.transform(assemble(df)).select(*df.columns, "prediction")


def _score_held_out(df: DataFrame, scorers: list[Scorer]) -> DataFrame:
    return union_all(
        score(df.filter(f"fold = {fold}")) for fold, score in enumerate(scorers)
    )


def with_predicted_level(visits: DataFrame) -> tuple[DataFrame, float | None]:
    """Return complete visits with an out-of-fold ``predicted_level``, and its accuracy. Folds are grouped by child."""
    examples = materialize(_prepare_examples(visits), "examples")
    cells = materialize(
        summarise(examples, [*GRID, "label", "fold"], weight="count(*)"), "cells"
    )
    scorers = run_concurrently(
        visits.sparkSession,
        [
            partial(_train_scorer, cells.filter(f"fold != {fold}"))
            for fold in range(FOLDS)
        ],
    )
    scored_cells = _score_held_out(cells, scorers)
    accuracy = (
        summarise(
            scored_cells,
            [],
            share="sum(IF(prediction = label, weight, 0)) / sum(weight)",
        )
        .first()
        .share
    )
    predictions = _score_held_out(examples, scorers).selectExpr(
        "archivo_id",
        "fila",
        "nino_id",
        "nivel",
        f"array{CLASSES}[int(prediction)] AS predicted_level",
    )
    return predictions, accuracy


def predict_visit_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely malnutrition cases that the load drops because their diagnosis does not specify a level."""
    predictions, accuracy = with_predicted_level(read_visits(spark, data_dir))
    log.info("held-out accuracy of the level model: %s", accuracy)
    is_missed = (
        f"nivel = '{UNSPECIFIED_LEVEL}' AND predicted_level != '{UNSPECIFIED_LEVEL}'"
    )
    return predictions.withColumn("likely_missed", expr(is_missed))
