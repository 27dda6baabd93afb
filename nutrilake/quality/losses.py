"""Data loss caused by the strict load rules: cases missing from the store and recoverable rejected rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, regexp_replace, translate, when

from nutrilake.functions.classify import (
    UNSPECIFIED_LEVEL,
    level_from_rank,
    severity_rank,
    completed_months_between,
)
from nutrilake.functions.parsing import parse_date, parse_number
from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.reshape import summarise
from nutrilake.plans.cleaning import (
    DEDUP_KEY,
    audit_raw_rows,
    read_validated,
    deduplicate_and_validate,
    with_rejection_reason,
)
from nutrilake.plans.snowflake import read_child_attributes
from nutrilake.plans.visits import PARSED_FIELDS, filter_visits
from nutrilake.schemas import MEASURES
from nutrilake.sources.store import read_store

# A unit suffix after a number.
UNIT_PATTERN = r"(?i) ?(?:kg|cm|meses)\z"
DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})\z"
# A spreadsheet serial date: the number of days since SPREADSHEET_EPOCH.
SERIAL_DATE_PATTERN = r"\A\d{5}\z"
SPREADSHEET_EPOCH = date(1899, 12, 30)

REPAIRABLE_REASONS = ("null_key", "null_measure", "null_age_band")


def missed_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children with a graded diagnosis in the landed rows who would be missing from the store after the load.

    ``reasons`` lists the rules that rejected their graded rows. Most often, deduplication drops
    the graded visit in favour of a later, healthy visit in the same file.
    """
    rows = audit_raw_rows(*read_validated(spark, data_dir))
    graded = filter_visits(
        rows, f"nino_id IS NOT NULL AND nivel != '{UNSPECIFIED_LEVEL}'"
    )
    children = summarise(
        graded.withColumn("rank", severity_rank(col("nivel"))),
        ["nino_id"],
        worst_level="min(rank)",
        last_visit="max(atemed_fecha)",
        graded_rows="count(*)",
        reasons="array_join(sort_array(collect_set(reason)), ',')",
        loaded="bool_or(reason IS NULL)",
    )
    missed = children.filter("NOT loaded").join(
        read_child_attributes(read_store(spark, data_dir)), "nino_id", "left_anti"
    )
    return missed.withColumn("worst_level", level_from_rank(col("worst_level"))).drop(
        "loaded"
    )


def _repair_number(raw_col: str) -> Column:
    return regexp_replace(translate(raw_col, ",", "."), UNIT_PATTERN, "")


def _repair_date(raw_col: str) -> Column:
    from_serial_date = date_add(
        lit(SPREADSHEET_EPOCH), col(raw_col).try_cast("int")
    ).cast("string")
    from_day_first = regexp_replace(raw_col, DAY_FIRST_PATTERN, "$3-$2-$1")
    return when(col(raw_col).rlike(SERIAL_DATE_PATTERN), from_serial_date).otherwise(
        from_day_first
    )


def repair_cells(rows: DataFrame) -> DataFrame:
    """Normalize decimal commas, unit suffixes and date formats for loading, and derive missing ages."""
    number_repairs = {
        raw_col: _repair_number(raw_col)
        for parser, raw_col in PARSED_FIELDS.values()
        if parser is parse_number
    }
    repaired = rows.withColumns(
        number_repairs | {"pcte_fec_nac": _repair_date("pcte_fec_nac")}
    )
    reported_age = col("pcte_anios_en_meses")
    birth_date = parse_date(col("pcte_fec_nac"))
    visit_date = col("atemed_fecha")
    should_derive_age = parse_number(reported_age).isNull() & (visit_date >= birth_date)
    age = when(
        should_derive_age,
        completed_months_between(birth_date, visit_date).cast("string"),
    ).otherwise(reported_age)
    return repaired.withColumn("pcte_anios_en_meses", age)


def salvage_rejected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows that would load after repair, with their proposed values.

    Repairs rely on assumptions, such as day-first dates, so the rows are listed for review and not loaded.
    A repaired birth date can make a row a duplicate of a later one in its file; such rows are excluded.
    """
    repaired = repair_cells(
        deduplicate_and_validate(*read_validated(spark, data_dir)).withColumnRenamed(
            "reason", "rejected_for"
        )
    )
    rejected = keep_last(repaired, DEDUP_KEY, ["fila"]).filter(
        f"rejected_for IN {REPAIRABLE_REASONS}"
    )
    return (
        with_rejection_reason(rejected)
        .filter("reason IS NULL")
        .select(
            "archivo_id",
            "fila",
            "rejected_for",
            "nino_id",
            "nivel",
            "fecha_nacimiento",
            *MEASURES,
        )
    )
