"""Reporting completeness and measurement quality checks for each health centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from nutrilake.operators.reshape import summarise
from nutrilake.plans.visits import read_visits
from nutrilake.schemas import MEDICIONES, PLAUSIBLE_BODY_CONDITION
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import read_store


def centre_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of calendar months with no visits after a month in which a centre reported.

    A gap usually indicates a missing file and leads to undercounting cases in the centre's area. If the
    centre has not resumed reporting, the gap is flagged ``is_open`` and ends at the last month in the data.
    """
    months = read_visits(spark, data_dir).selectExpr(
        "centro_id", "trunc(atemed_fecha, 'month') AS month"
    )
    reported_months = materialize(months.distinct(), "months")
    max_month = reported_months.selectExpr("unix_date(max(month))").first()[0] or 0
    month_pairs = reported_months.dropna().selectExpr(
        "*", "lead(month) OVER (PARTITION BY centro_id ORDER BY month) AS resumed"
    )
    intervals = month_pairs.withColumn(
        "last_month",
        expr(f"coalesce(add_months(resumed, -1), date_from_unix_date({max_month}))"),
    )
    gaps = intervals.selectExpr(
        "centro_id",
        "add_months(month, 1) AS first_month",
        "last_month",
        "int(months_between(last_month, month)) AS months",
        "resumed IS NULL AS is_open",
    )
    return gaps.filter("months > 0")


def centre_digit_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score first-decimal digit preference in each centre's weights and heights, a sign of imprecise measurement.

    ``score`` is the digit preference score of Kuulasmaa et al. (1998), which scales the chi-squared
    statistic of the ten digits from 0 (uniform) to 100 (only one digit occurs). Small samples
    also inflate it by chance. ``rounded_share`` is the share of the digits 0 and 5.
    """
    measurements = (
        read_store(spark, data_dir)
        .read(MEDICIONES)
        .filter(f"centro_id IS NOT NULL AND {PLAUSIBLE_BODY_CONDITION}")
    )
    values = measurements.unpivot("centro_id", ["peso", "talla"], "measure", "value")
    digits = values.selectExpr(
        "centro_id", "measure", "floor(value * 10 + 0.5) % 10 AS digit"
    )
    return summarise(
        summarise(digits, digits.columns, n="count(*)"),
        ["centro_id", "measure"],
        n_values="sum(n)",
        rounded_share="sum(IF(digit IN (0, 5), n, 0)) / sum(n)",
        score="100 * sqrt(greatest(10 * sum(pow(n, 2)) / pow(sum(n), 2) - 1, 0) / 9)",
    )
