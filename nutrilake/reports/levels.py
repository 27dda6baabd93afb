"""Child counts, measurement counts and anthropometric statistics by malnutrition level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.functions.classify import LEVELS
from nutrilake.functions.parsing import finite_or_null
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.medians import exact_medians
from nutrilake.operators.reshape import (
    unpivot_measures,
    summarise,
    summarise_grouping_sets,
)
from nutrilake.plans.cleaning import read_validated, drop_invalid_visits
from nutrilake.plans.snowflake import (
    read_child_attributes,
    with_child_attributes,
    with_measurement_age_band,
)
from nutrilake.schemas import BODY_MEASURES, CATEGORY_COLUMNS, CENTROS_SALUD, MEDICIONES
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import read_store


def level_age_sex_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count children and measurements by level, age band and sex, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for level, 2 for age band and 1 for sex.
    Each child has one level and one sex, so child counts are additive across those dimensions. Only the
    age band requires deduplicating children, which takes two grouping sets instead of eight.
    """
    store = read_store(spark, data_dir)
    band_grouping_sets = {0: ["intervalo_edad_grupo"], 2: []}
    per_child = summarise_grouping_sets(
        with_measurement_age_band(store.read(MEDICIONES)),
        ["nino_id"],
        "band_bits",
        band_grouping_sets,
        n="count(*)",
    )
    cube = summarise_grouping_sets(
        per_child.join(
            read_child_attributes(store, "idnivel", "sexo"), "nino_id", "left"
        ),
        ["band_bits", "intervalo_edad_grupo"],
        "child_bits",
        {0: ["idnivel", "sexo"], 1: ["idnivel"], 4: ["sexo"], 5: []},
        n_mediciones="sum(n)",
        children="count(nino_id)",
    )
    return cube.selectExpr(
        "band_bits + child_bits AS rolled_up",
        "idnivel",
        "intervalo_edad_grupo",
        "sexo",
        "n_mediciones",
        "children",
    )


def anthropometry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, range, median and mean of weight, height and BMI z-score by level and age band."""
    store = read_store(spark, data_dir)
    group_keys = ["idnivel", "intervalo_edad_grupo"]
    measurements = with_measurement_age_band(
        with_child_attributes(store.read(MEDICIONES), store, "idnivel")
    )
    finite_values = materialize(
        measurements.select(
            *group_keys,
            *[finite_or_null(col(name)).alias(name) for name in BODY_MEASURES],
        ),
        "values",
    )
    statistics = {
        "n_values": "count",
        "min_value": "min",
        "mean_value": "avg",
        "max_value": "max",
    }
    aggregations = {
        f"{name}_{function}": f"{function}({name})"
        for name in BODY_MEASURES
        for function in statistics.values()
    }
    summary = exact_medians(finite_values, group_keys, BODY_MEASURES, **aggregations)
    return unpivot_measures(
        summary, group_keys, BODY_MEASURES, **statistics, median_value="median"
    ).select(
        *group_keys,
        "measure",
        "n_values",
        "min_value",
        "median_value",
        "mean_value",
        "max_value",
    )


def measurements_by_centre_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count centres, children and measurements by health centre type and level."""
    store = read_store(spark, data_dir)
    centres = store.read(CENTROS_SALUD).selectExpr(
        "_id AS centro_id", "simbolo_tipo", "descripcion_tipo"
    )
    return summarise(
        lookup_join(
            with_child_attributes(store.read(MEDICIONES), store, "idnivel"),
            centres,
            ["centro_id"],
        ),
        ["simbolo_tipo", "descripcion_tipo", "idnivel"],
        centres="count(DISTINCT centro_id)",
        children="count(DISTINCT nino_id)",
        n_mediciones="count(*)",
    )


def category_level_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the three nutrition categories, which are not persisted in the store, by diagnosis level."""
    visits = drop_invalid_visits(*read_validated(spark, data_dir))
    categories = visits.unpivot("nivel", CATEGORY_COLUMNS, "indicador", "categoria")
    level_count_exprs = {
        name: f"count_if(nivel = '{level}')" for name, level in LEVELS.items()
    }
    return summarise(
        categories, ["indicador", "categoria"], **level_count_exprs, n_rows="count(*)"
    )
