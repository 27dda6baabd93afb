"""Report on malnourished children who are overdue for a follow-up visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nutrilake.functions.classify import LEVELS, severity_rank
from nutrilake.operators.dedupe import keep_last
from nutrilake.operators.lookup import lookup_join
from nutrilake.operators.reshape import summarise
from nutrilake.plans.visits import read_visits
from nutrilake.sources.scratch import materialize


def overdue_follow_ups(
    spark: SparkSession, data_dir: str, severe_days: int = 30, moderate_days: int = 60
) -> DataFrame:
    """List children for outreach whose latest visit anywhere was severe or moderate and whose follow-up is overdue.

    Days are counted up to the latest date reported by the child's centre, so late-arriving files
    do not cause false positives. If the centre id is missing or unparseable, the latest date in the
    data is used. Among visits on the same day, the most severe takes precedence.
    """
    dated_visits = read_visits(spark, data_dir).filter("atemed_fecha IS NOT NULL")
    centre_cutoffs = materialize(
        summarise(dated_visits, ["centro_id"], reported_until="max(atemed_fecha)"),
        "centres",
    )
    ranked = dated_visits.filter("pcte_ide IS NOT NULL").withColumn(
        "urgency", -severity_rank(col("nivel"))
    )
    latest_visits = keep_last(
        ranked, ["nino_id"], ["atemed_fecha", "urgency", "archivo_id", "fila"]
    )
    allowed_days_sql = f"map('{LEVELS['severe']}', {severe_days}, '{LEVELS['moderate']}', {moderate_days})[nivel]"
    last_day = (
        centre_cutoffs.selectExpr("unix_date(max(reported_until))").first()[0] or 0
    )
    cutoff_sql = f"coalesce(reported_until, date_from_unix_date({last_day}))"
    follow_ups = lookup_join(latest_visits, centre_cutoffs, ["centro_id"]).selectExpr(
        "nino_id",
        "centro_id",
        "nivel",
        "atemed_fecha AS last_visit",
        f"datediff({cutoff_sql}, atemed_fecha) - {allowed_days_sql} AS days_overdue",
    )
    return follow_ups.filter("days_overdue > 0")
