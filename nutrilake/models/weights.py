"""Weight outlier detection and weight-for-height regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.functions.parsing import is_finite, round_down
from nutrilake.operators.clipping import sigma_clip
from nutrilake.operators.reshape import summarise
from nutrilake.plans.snowflake import with_child_attributes
from nutrilake.schemas import MEDICIONES, PLAUSIBLE_BODY_CONDITION
from nutrilake.sources.store import read_store


def trim_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weight outliers per month of age.

    Clipping is iterative because large errors (weights in grams) mask smaller ones (weights in pounds).
    ``removed_round`` is the pass that clipped the row, or null if the row is retained.
    """
    age = col("edad_meses")
    measurements = (
        read_store(spark, data_dir)
        .read(MEDICIONES)
        .filter(is_finite(age) & is_finite(col("peso")))
    )
    flagged = sigma_clip(
        measurements.withColumn("age_month", round_down(age)),
        "age_month",
        "peso",
        "removed_round",
    )
    return flagged.selectExpr(
        "_id AS medicion_id", "age_month", "peso", "removed_round"
    )


def fit_weight_for_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of log weight on log height per sex and level. The fit is null if either is constant."""
    store = read_store(spark, data_dir)
    measurements = with_child_attributes(
        store.read(MEDICIONES).filter(PLAUSIBLE_BODY_CONDITION),
        store,
        "sexo",
        "idnivel",
    )
    has_variance = "min(peso) < max(peso) AND min(talla) < max(talla)"
    regr_funcs = {
        "intercept": "regr_intercept",
        "slope": "regr_slope",
        "r_squared": "regr_r2",
    }
    aggregates = {
        name: f"IF({has_variance}, {func}(ln(peso), ln(talla)), NULL)"
        for name, func in regr_funcs.items()
    }
    return summarise(
        measurements, ["sexo", "idnivel"], n_mediciones="count(*)", **aggregates
    )
