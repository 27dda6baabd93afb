"""Group measurements by malnutrition level, location, centre, sex and age band.

The shuffle uses only the six IDs in the grouping key. The eight names and parent codes are
determined by those IDs, so they are joined after aggregation, once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nutrilake.operators.nesting import nest_paginated, nest_unpaginated
from nutrilake.operators.sizing import is_small
from nutrilake.plans.snowflake import (
    join_dimension,
    with_band_and_level,
    with_child_attributes,
    with_measurement_age_band,
    with_geography,
)
from nutrilake.schemas import (
    AGRUPADAS,
    CANTONES,
    DETAIL_FIELDS,
    GROUP_COLUMNS,
    GROUP_IDS,
    INTERVALOS,
    MEDICIONES,
    NIVELES,
    PAGINADAS,
    PARROQUIAS,
    PROVINCIAS,
    Table,
)
from nutrilake.sources.tables import TableReader

CHILD_IDS = ("sexo", "idintervalo", "idnivel")

_LIST_COLUMNS = {
    "n_distinct": "total_ninos_unicos",
    "n_entries": "n_mediciones",
    "page": "pagina",
    "pages": "paginas",
    "entries": "mediciones_detalle",
}


def with_group_ids(measurements_df: DataFrame, store: TableReader) -> DataFrame:
    """Return the group IDs and detail fields of each measurement. Also supports streaming DataFrames."""
    return with_group_ids_from_enriched(
        with_child_attributes(measurements_df, store, *CHILD_IDS), store
    )


def with_group_ids_from_enriched(
    enriched_df: DataFrame, store: TableReader
) -> DataFrame:
    """Return the group IDs and detail fields of measurements already enriched with ``CHILD_IDS``."""
    for table, join_key in (
        (PARROQUIAS, "parroquia_id"),
        (INTERVALOS, "idintervalo"),
        (NIVELES, "idnivel"),
    ):
        enriched_df = join_dimension(enriched_df, store, table, join_key)
    return with_measurement_age_band(enriched_df).select(*GROUP_IDS, *DETAIL_FIELDS)


def group_entries(store: TableReader) -> DataFrame:
    """Return all stored measurements with their group IDs."""
    return with_group_ids(store.read(MEDICIONES), store)


def with_group_names(groups_df: DataFrame, store: TableReader) -> DataFrame:
    """Join dimension attributes onto the groups and place the 14 ``GROUP_COLUMNS`` first."""
    other_cols = [column for column in groups_df.columns if column not in GROUP_COLUMNS]
    enriched_df = with_band_and_level(
        with_geography(groups_df.select(*GROUP_IDS, *other_cols), store), store
    )
    return enriched_df.select(*GROUP_COLUMNS, *other_cols)


def can_broadcast_names(store: TableReader) -> bool:
    """Return whether the dimension tables can be broadcast, so that joining names preserves group partitioning."""
    return all(
        is_small(store.read(table))
        for table in (PARROQUIAS, CANTONES, PROVINCIAS, INTERVALOS, NIVELES)
    )


def aggregate_groups(entries_df: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Aggregate to exactly one row per group, with a distinct child count and a sorted detail array."""
    return nest_unpaginated(
        entries_df, GROUP_IDS, DETAIL_FIELDS, "nino_id", num_tasks
    ).withColumnsRenamed(_LIST_COLUMNS)


def aggregate_paginated_groups(entries_df: DataFrame, page_size: int) -> DataFrame:
    """Aggregate to one row per page of each group's detail array. Supports groups of any size."""
    return nest_paginated(
        entries_df, GROUP_IDS, DETAIL_FIELDS, "nino_id", page_size
    ).withColumnsRenamed(_LIST_COLUMNS)


def build_grouped_table(
    store: TableReader, page_size: int | None = None
) -> tuple[Table, DataFrame]:
    """Return the target table and the groups with their dimension attributes, paginated if ``page_size`` is set."""
    entries_df = group_entries(store)
    if page_size is None:
        return AGRUPADAS, with_group_names(aggregate_groups(entries_df), store)
    return PAGINADAS, with_group_names(
        aggregate_paginated_groups(entries_df, page_size), store
    )
