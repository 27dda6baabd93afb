"""Group-level metrics, computed from group sizes rather than detail arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.ordering import number_rows, top_n
from nutrilake.operators.reshape import summarise
from nutrilake.plans.groups import group_entries, aggregate_groups
from nutrilake.plans.snowflake import join_dimension
from nutrilake.schemas import GROUP_IDS, NIVELES
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import read_store

TOP_LEVELS = 5
TOP_GROUPS = 3


def group_sizes(entries_df: DataFrame) -> DataFrame:
    """Count the measurements in each group."""
    return summarise(entries_df, GROUP_IDS, n_mediciones="count(*)")


def totals(groups_df: DataFrame) -> DataFrame:
    """Return a single row with the group count and mean group size."""
    return summarise(
        groups_df,
        [],
        total_agrupaciones="count(*)",
        promedio_mediciones_por_grupo="avg(n_mediciones)",
    )


def group_count_order(tie_breaker: str) -> list[Column]:
    return [desc("agrupaciones"), asc_nulls_last(tie_breaker)]


def top_levels(groups_df: DataFrame) -> DataFrame:
    """Return the top malnutrition levels, ranked by group count."""
    level_counts_df = summarise(
        groups_df,
        ["idnivel", "descripcion_nivel_desnutricion"],
        agrupaciones="count(*)",
    )
    return top_n(level_counts_df, TOP_LEVELS, group_count_order("idnivel"))


def groups_by_sex(groups_df: DataFrame) -> DataFrame:
    """Count groups and measurements per ``sexo`` value. Different spellings are counted separately."""
    return summarise(
        groups_df, ["sexo"], agrupaciones="count(*)", n_mediciones="sum(n_mediciones)"
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group count and the mean number of measurements per group."""
    return totals(group_sizes(group_entries(read_store(spark, data_dir))))


def top_levels_by_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five malnutrition levels by group count, treating unknown levels as one category."""
    store = read_store(spark, data_dir)
    groups_df = group_sizes(group_entries(store))
    return top_levels(
        join_dimension(
            groups_df,
            store,
            NIVELES,
            "idnivel",
            descripcion_nivel_desnutricion="descripcion",
        )
    )


def sex_distribution_by_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ``sexo`` values by group count. Different spellings are ranked separately."""
    sex_counts_df = groups_by_sex(
        group_sizes(group_entries(read_store(spark, data_dir)))
    )
    ranked_df = number_rows(sex_counts_df, group_count_order("sexo"), "posicion")
    return ranked_df.selectExpr("int(posicion) AS posicion", "sexo", "agrupaciones")


def largest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three groups with the most measurements, building detail arrays only for those groups."""
    entries_df = group_entries(read_store(spark, data_dir))
    order_by = [desc("n_mediciones"), *map(asc_nulls_last, GROUP_IDS)]
    top_groups_df = materialize(
        top_n(group_sizes(entries_df), TOP_GROUPS, order_by).drop("n_mediciones"),
        "largest",
    )
    groups_df = aggregate_groups(
        lookup_join(entries_df, top_groups_df, GROUP_IDS, "left_semi", null_safe=True)
    )
    return lookup_join(groups_df, top_groups_df, GROUP_IDS, null_safe=True).select(
        "posicion",
        *GROUP_IDS,
        "n_mediciones",
        "total_ninos_unicos",
        "mediciones_detalle",
    )
