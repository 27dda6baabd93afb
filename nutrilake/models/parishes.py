"""Cluster parishes by their proportions of children with severe, moderate and mild malnutrition."""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from nutrilake.concurrency import run_concurrently
from nutrilake.functions.classify import LEVEL_IDS
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import top_n
from nutrilake.operators.reshape import summarise
from nutrilake.plans.snowflake import with_child_attributes
from nutrilake.schemas import MEDICIONES
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import Snapshot, read_store

NUM_CLUSTERS = 4
KMEANS_RUNS = 3
MAX_KMEANS_RUNS = 30
SHARE_COLUMNS = tuple(f"{level}_share" for level in LEVEL_IDS)


def level_distribution(store: Snapshot) -> DataFrame:
    """Return the number of children with a known level in each parish, and the share at each level."""
    parish_children = store.read(MEDICIONES).select("parroquia_id", "nino_id").dropna()
    classified = (
        with_child_attributes(parish_children, store, "idnivel")
        .filter(f"idnivel IN {tuple(LEVEL_IDS.values())}")
        .distinct()
    )
    shares = {
        column: f"count_if(idnivel = '{level}') / count(*)"
        for column, level in zip(SHARE_COLUMNS, LEVEL_IDS.values())
    }
    return summarise(classified, ["parroquia_id"], children="count(*)", **shares)


def _fit_best_kmeans(points: DataFrame) -> KMeansModel:
    """Return the lowest-cost model of several converged k-means runs, allowing empty clusters only as a fallback."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_CLUSTERS,
            initMode="random",
            tol=1e-9,
            maxIter=1000,
            weightCol="weight",
            seed=seed,
        ).fit(points)

    for seeds in batched(range(MAX_KMEANS_RUNS), KMEANS_RUNS):
        models = run_concurrently(
            points.sparkSession, [partial(fit, seed) for seed in seeds]
        )
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            break
    return min(valid_models or models, key=lambda model: model.summary.trainingCost)


def with_cluster_id(parishes: DataFrame) -> DataFrame:
    """Add ``cluster_id``. With at most ``NUM_CLUSTERS`` distinct level distributions, each gets its own cluster."""
    points = summarise(parishes, SHARE_COLUMNS, weight="count(*)")
    if points.count() <= NUM_CLUSTERS:
        clusters = top_n(points, NUM_CLUSTERS, SHARE_COLUMNS).selectExpr(
            *SHARE_COLUMNS, "posicion - 1 AS cluster_id"
        )
        return lookup_join(parishes, clusters, SHARE_COLUMNS).select(
            *parishes.columns, "cluster_id"
        )
    assemble = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform
    model = _fit_best_kmeans(assemble(points))
    return model.transform(assemble(parishes)).selectExpr(
        *parishes.columns, "prediction AS cluster_id"
    )


def cluster_parishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each parish to one of four malnutrition clusters for intervention planning."""
    return with_cluster_id(
        materialize(level_distribution(read_store(spark, data_dir)), "level-mix")
    )
