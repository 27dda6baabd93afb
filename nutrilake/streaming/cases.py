"""Track malnutrition cases from a stream of raw visits, including late and duplicate rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from nutrilake.functions.classify import LEVELS
from nutrilake.operators.reshape import summarise
from nutrilake.plans.visits import filter_graded_visits, parse_visits
from nutrilake.schemas import ATENCIONES, Table, typed_fields
from nutrilake.sources.landing import read_table
from nutrilake.sources.store import Draft, Snapshot, Store, create_output_store
from nutrilake.streaming.distinct import RunningCounts
from nutrilake.streaming.replay import assign_waves_by_hash, replay
from nutrilake.streaming.runner import process_available, read_inbox

CHILD_STATUS = Table(
    "estado_por_nino",
    {"nino_id": "string"}
    | typed_fields("date", "first_visit", "first_severe", "last_visit")
    | {"nivel": "string", "centro_id": "string", "peso": "double"},
    key=("nino_id",),
)
MONTHLY_CASES = Table(
    "casos_por_mes",
    {
        "mes": "date",
        "provincia_id": "string",
        "nivel": "string",
        "visits": "bigint",
        "children": "bigint",
    },
    key=("mes", "provincia_id", "nivel"),
)

# Raw input columns required by these jobs.
CASE_COLUMNS = (
    "archivo_id",
    "fila",
    "pcte_ide",
    "pcte_peso",
    "atemed_fecha",
    "atemed_des_cie10",
    "ent_cod_prov",
    "ent_id",
)


def _read_case_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return filter_graded_visits(parse_visits(read_inbox(spark, inbox, ATENCIONES)))


def update_child_status(inbox: str, output: Store) -> None:
    """Update each child's status with the rows added to ``inbox`` since the last call.

    The state holds only min and max aggregates, so the result is independent of arrival order.
    """
    status_df = summarise(
        _read_case_stream(output.spark, inbox),
        CHILD_STATUS.key,
        first_visit="min(atemed_fecha)",
        first_severe=f"min(IF(nivel = '{LEVELS['severe']}', atemed_fecha, NULL))",
        latest="max(struct(atemed_fecha AS last_visit, archivo_id, fila, nivel, centro_id, peso))",
    )
    process_available(
        status_df.select("*", "latest.*"),
        output,
        lambda draft, batch_df: draft.upsert(CHILD_STATUS, batch_df),
    )


def update_monthly_cases(inbox: str, output: Store) -> None:
    """Update the counts per visit month with the rows added to ``inbox`` since the last call."""
    visit_key_expr = "concat(day(atemed_fecha), ':', nino_id)"
    counts = RunningCounts(
        MONTHLY_CASES.key, {"visits": visit_key_expr, "children": "nino_id"}
    )

    def upsert_counts(draft: Draft, batch_df: DataFrame) -> None:
        draft.upsert(
            MONTHLY_CASES, counts.totals(batch_df, draft.read_or_empty(MONTHLY_CASES))
        )

    cases_df = _read_case_stream(output.spark, inbox).withColumn(
        "mes", trunc("atemed_fecha", "month")
    )
    process_available(counts.track(cases_df), output, upsert_counts)


def _backfill(
    data_dir: str, job: Callable[[str, Store], None], output: Store
) -> Snapshot:
    visits_df = read_table(output.spark, data_dir, ATENCIONES).select(*CASE_COLUMNS)
    replay(
        visits_df, assign_waves_by_hash("archivo_id"), lambda inbox: job(inbox, output)
    )
    return output.snapshot()


def stream_latest_child_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed rows and return each child's first visit, first severe diagnosis date and latest status."""
    return _backfill(
        data_dir, update_child_status, create_output_store(spark, output_dir)
    ).read_or_empty(CHILD_STATUS)


def stream_monthly_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed rows and return distinct visit and child counts per month, province and level."""
    return _backfill(
        data_dir, update_monthly_cases, create_output_store(spark, output_dir)
    ).read_or_empty(MONTHLY_CASES)
