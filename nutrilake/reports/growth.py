"""Child growth reports: level transitions, growth velocity and percentiles by age.

Visits are deduplicated to one per child and day before consecutive visits are compared. This bounds
each window partition by the number of days, however many rows share a child id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from nutrilake.functions.classify import level_from_rank, severity_rank
from nutrilake.functions.parsing import finite_or_null, is_finite, round_down
from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.reshape import unpivot_measures, summarise
from nutrilake.plans.snowflake import with_child_attributes
from nutrilake.plans.visits import filter_graded_visits, read_visits, filter_visits
from nutrilake.schemas import BODY_MEASURES, MEDICIONES
from nutrilake.sources.store import read_store

CHILD_VISIT_WINDOW = "OVER (PARTITION BY nino_id ORDER BY atemed_fecha)"

# The percentiles of a standard growth chart.
PERCENTILES = {"p03": 0.03, "p15": 0.15, "p50": 0.5, "p85": 0.85, "p97": 0.97}
PERCENTILE_ACCURACY = 1000


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malnutrition level transitions between consecutive graded visits, with the mean days elapsed."""
    graded = filter_graded_visits(read_visits(spark, data_dir)).withColumn(
        "rank", severity_rank(col("nivel"))
    )
    daily_ranks = summarise(graded, ["nino_id", "atemed_fecha"], to_rank="min(rank)")
    visit_pairs = daily_ranks.selectExpr(
        "*",
        f"lag(to_rank) {CHILD_VISIT_WINDOW} AS from_rank",
        f"datediff(atemed_fecha, lag(atemed_fecha) {CHILD_VISIT_WINDOW}) AS days",
    ).filter("from_rank IS NOT NULL")
    transitions = summarise(
        visit_pairs,
        ["from_rank", "to_rank"],
        transitions="count(*)",
        children="count(DISTINCT nino_id)",
        mean_days="avg(days)",
    )
    labelled = transitions.withColumns(
        {
            f"{prefix}_level": level_from_rank(col(f"{prefix}_rank"))
            for prefix in ("from", "to")
        }
    )
    share_sql = "transitions / sum(transitions) OVER (PARTITION BY from_level) AS share"
    return labelled.selectExpr(
        "from_level", "to_level", "transitions", "children", "mean_days", share_sql
    )


def child_growth_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each child's daily gain in weight and height between consecutive visits."""
    dated_visits = read_visits(spark, data_dir).dropna(
        subset=["pcte_ide", "atemed_fecha"]
    )
    measured_visits = filter_visits(dated_visits, "peso > 0 AND talla > 0")
    daily_visits = keep_last(
        measured_visits, ["nino_id", "atemed_fecha"], ["archivo_id", "fila"]
    )
    visit_pairs = daily_visits.withColumn(
        "earlier", expr(f"lag(struct(atemed_fecha, peso, talla)) {CHILD_VISIT_WINDOW}")
    )
    return visit_pairs.filter("earlier IS NOT NULL").selectExpr(
        "nino_id",
        "atemed_fecha",
        "earlier.atemed_fecha AS previous_fecha",
        "datediff(atemed_fecha, earlier.atemed_fecha) AS days_between",
        "1000 * (peso - earlier.peso) / days_between AS grams_per_day",
        "(talla - earlier.talla) / days_between AS cm_per_day",
        "peso < earlier.peso AS lost_weight",
    )


def approx_growth_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight, height and BMI z-score percentiles by sex and age in months, using quantile sketches."""
    store = read_store(spark, data_dir)
    age = col("edad_meses")
    measurements = with_child_attributes(
        store.read(MEDICIONES).filter(is_finite(age)), store, "sexo"
    ).withColumns(
        {"age_month": round_down(age)}
        | {measure: finite_or_null(col(measure)) for measure in BODY_MEASURES}
    )
    percentiles_sql = f"array{tuple(PERCENTILES.values())}"
    count_aggs = {f"{m}_count": f"count({m})" for m in BODY_MEASURES}
    percentile_aggs = {
        f"{m}_curve": f"percentile_approx({m}, {percentiles_sql}, {PERCENTILE_ACCURACY})"
        for m in BODY_MEASURES
    }
    group_cols = ["sexo", "age_month"]
    aggregated = summarise(measurements, group_cols, **count_aggs, **percentile_aggs)
    unpivoted = unpivot_measures(
        aggregated, group_cols, BODY_MEASURES, n_values="count", curve="curve"
    )
    percentile_exprs = [
        f"curve[{index}] AS {name}" for index, name in enumerate(PERCENTILES)
    ]
    return unpivoted.filter("n_values > 0").selectExpr(
        *group_cols, "measure", "n_values", *percentile_exprs
    )
