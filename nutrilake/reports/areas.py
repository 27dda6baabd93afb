"""Child counts and malnutrition metrics by parish, canton and province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from nutrilake.functions.classify import LEVEL_IDS, LEVELS, severity_rank
from nutrilake.operators.reshape import summarise, summarise_grouping_sets
from nutrilake.plans.snowflake import with_child_attributes, with_geography
from nutrilake.plans.visits import read_visits
from nutrilake.schemas import MEDICIONES, Table
from nutrilake.sources.store import Snapshot, create_output_store, read_store

PARISHES_PER_PROVINCE = 5

# 2 ** 14 registers keep a sketch near 8 kB, with a standard error below one percent.
SKETCH_LG_REGISTERS = 14
SKETCHES = Table(
    "ninos_por_canton",
    {"canton_id": "string", "anio": "int", "n_rows": "bigint", "children": "binary"},
    key=("canton_id", "anio"),
)


def _read_measurements_with_geography(store: Snapshot) -> DataFrame:
    measurements = with_child_attributes(
        store.read(MEDICIONES), store, f"idnivel = '{LEVEL_IDS['severe']}' AS severe"
    )
    return with_geography(measurements, store)


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of measurements, children and severe cases by parish, canton, province and overall.

    A child seen in several areas is counted in each, but only once in a shared parent area.
    """
    area_cols = ["provincia_id", "canton_id", "parroquia_id"]
    grouping_sets = {
        "parroquia": area_cols,
        "canton": area_cols[:2],
        "provincia": area_cols[:1],
        "total": [],
    }
    per_child = summarise_grouping_sets(
        _read_measurements_with_geography(read_store(spark, data_dir)),
        ["nino_id", "severe"],
        "area_level",
        grouping_sets,
        n="count(*)",
    )
    return summarise(
        per_child,
        ["area_level", *area_cols],
        n_mediciones="sum(n)",
        children="count(nino_id)",
        severe_children="count_if(severe)",
    )


def top_parishes_by_severe_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five parishes in each province by number of severely malnourished children."""
    parish_cols = ["provincia_id", "parroquia_id", "nombre_parroquia"]
    measurements = _read_measurements_with_geography(
        read_store(spark, data_dir)
    ).filter("provincia_id IS NOT NULL")
    parishes = summarise(
        measurements.select(*parish_cols, "nino_id", "severe").distinct(),
        parish_cols,
        children="count(nino_id)",
        severe_children="count_if(severe)",
    )
    ranked = parishes.filter("severe_children > 0").selectExpr(
        "provincia_id",
        "row_number() OVER (PARTITION BY provincia_id ORDER BY severe_children DESC, parroquia_id) AS posicion",
        "* EXCEPT (provincia_id)",
        "severe_children / children AS severe_share",
    )
    return ranked.filter(f"posicion <= {PARISHES_PER_PROVINCE}")


def parish_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of children seen in each parish and year who had a graded diagnosis.

    The denominator needs the visits that the load drops, so this reads the landed rows. Each child
    is counted once per parish and year, at their most severe level in that group.
    """
    visits = read_visits(spark, data_dir).dropna(
        subset=["pcte_ide", "ent_cod_parr", "atemed_fecha"]
    )
    ranked = visits.withColumns(
        {"anio": year("atemed_fecha"), "rank": severity_rank(col("nivel"))}
    )
    children = summarise(ranked, ["parroquia_id", "anio", "nino_id"], worst="min(rank)")
    level_counts = {
        name: f"count_if(worst = {rank})" for rank, name in enumerate(LEVELS, start=1)
    }
    return summarise(
        children,
        ["parroquia_id", "anio"],
        children="count(*)",
        **level_counts,
        prevalence="count(worst) / count(*)",
    )


def build_child_sketches(visits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of child ids for each canton and year."""
    child_visits = visits.filter("pcte_ide IS NOT NULL").withColumn(
        "anio", year("atemed_fecha")
    )
    # Hash the id first because the sketch would skip an empty string.
    return summarise(
        child_visits,
        SKETCHES.key,
        n_rows="count(*)",
        children=f"hll_sketch_agg(xxhash64(nino_id), {SKETCH_LG_REGISTERS})",
    )


def estimate_distinct_children(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates per canton and year, per canton, per year and in total."""
    grouping_sets = {
        "canton_year": ["canton_id", "anio"],
        "canton": ["canton_id"],
        "year": ["anio"],
        "total": [],
    }
    estimate = "hll_sketch_estimate(hll_union_agg(children))"
    return summarise_grouping_sets(
        sketches,
        [],
        "grain",
        grouping_sets,
        n_rows="sum(n_rows)",
        children_estimate=estimate,
    )


def approx_children_by_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of child ids per canton and year, and estimate distinct counts at every grain from them."""
    draft = create_output_store(spark, output_dir).draft()
    draft.replace(SKETCHES, build_child_sketches(read_visits(spark, data_dir)))
    return estimate_distinct_children(draft.publish().read(SKETCHES))
