"""K-anonymous counts for external release: every cell covers at least ``k`` children."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.plans.snowflake import build_denormalized_view
from nutrilake.schemas import Table, typed_fields
from nutrilake.sources.scratch import materialize, scratch_scope
from nutrilake.sources.store import create_output_store, read_store
from nutrilake.sources.tables import TableReader

CLASS_COLUMNS = ("idnivel", "sexo", "idintervalo")
# Geographic levels that have an id, from finest to coarsest. The national total follows them.
AREA_LEVELS = ("parroquia", "canton", "provincia")

PROTEGIDOS = Table(
    "conteos_protegidos",
    typed_fields("string", "area_level", "area_id", *CLASS_COLUMNS)
    | typed_fields("bigint", "children", "n_mediciones"),
)


def compute_k_anonymous_counts(store: TableReader, k: int) -> DataFrame:
    """Return counts by class and area for the cells with at least ``k`` distinct children.

    Measurements in a cell below ``k``, or with a null area id, roll up to the next geographic level. None is counted
    twice, so small cells cannot be recovered by differencing. Any left after the national total are suppressed.
    """
    area_id_columns = [f"{area}_id" for area in AREA_LEVELS]
    measurements = build_denormalized_view(store).filter("nino_id IS NOT NULL")
    remaining = materialize(
        summarise(
            measurements,
            [*CLASS_COLUMNS, *area_id_columns, "nino_id"],
            measured="count(*)",
        ),
        "children",
    )
    released = []
    for area_level, area_keys in [
        *zip(AREA_LEVELS, zip(area_id_columns)),
        ("total", ()),
    ]:
        group_keys = [*area_keys, *CLASS_COLUMNS]
        eligible = remaining.dropna(subset=area_keys) if area_keys else remaining
        counts = summarise(
            eligible,
            group_keys,
            children="count(DISTINCT nino_id)",
            n_mediciones="sum(measured)",
        )
        releasable_cells = materialize(counts.filter(col("children") >= k), "cells")
        remaining = lookup_join(
            remaining,
            releasable_cells.select(*group_keys),
            group_keys,
            "left_anti",
            null_safe=True,
        )
        released.append(
            releasable_cells.withColumnsRenamed(
                dict.fromkeys(area_keys, "area_id")
            ).withColumn("area_level", lit(area_level))
        )
    return union_all(released)


def publish_protected_counts(
    spark: SparkSession, data_dir: str, result_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Publish counts by level, sex, age band and area, rolling cells with fewer than ``k`` children up to wider areas."""
    draft = create_output_store(spark, result_dir).draft()
    with scratch_scope(spark):
        draft.replace(
            PROTEGIDOS, compute_k_anonymous_counts(read_store(spark, data_dir), k)
        )
    return draft.publish().read(PROTEGIDOS)
