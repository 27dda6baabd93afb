"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from nutrilake.schemas import MEDICIONES, STORE_TABLES
from nutrilake.sources.tables import TableReader
from nutrilake.specs import expand_specs

PLACES = "${upsert_geography} WHERE tabla ="
CLASSES = "${upsert_bands_and_levels} WHERE tabla ="
EXPECTED_TABLE_SQL = {
    "mediciones": "SELECT * EXCLUDE (stored_id, outcome) FROM ${upsert_measurements}",
    "ninos": "SELECT * EXCLUDE (outcome) FROM ${upsert_children}",
    "centros_salud": "SELECT * EXCLUDE (outcome) FROM ${upsert_centres}",
    "parroquias": f"SELECT member_id, nombre, tipo, parent_id FROM {PLACES} 'parroquias'",
    "cantones": f"SELECT member_id, nombre, parent_id FROM {PLACES} 'cantones'",
    "provincias": f"SELECT member_id, nombre FROM {PLACES} 'provincias'",
    "intervalos": f"SELECT member_id, etiqueta FROM {CLASSES} 'intervalos'",
    "niveles": f"SELECT member_id, simbolo, etiqueta FROM {CLASSES} 'niveles'",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Expand ``${specs}``, run the SQL in DuckDB over the tables in ``data_dir``, and return its columns and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(expand_specs(sql))
        return result.columns, result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.7e}")
    return (0, 0) if value is None else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, within floating-point tolerance. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_fully_loaded(store: TableReader, data_dir: str) -> None:
    """Assert that all eight store tables match a single load of ``data_dir``, ignoring measurement IDs."""
    for table in STORE_TABLES:
        df = store.read(table)
        expected = sql_rows(data_dir, EXPECTED_TABLE_SQL[table.name])
        assert_same_rows(df.drop("_id") if table is MEDICIONES else df, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
