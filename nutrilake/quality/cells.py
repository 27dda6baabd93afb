"""Value-level quality checks: parse failures, diagnoses and conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, upper

from nutrilake.functions.classify import malnutrition_level
from nutrilake.functions.parsing import parse_code
from nutrilake.functions.text import strip
from nutrilake.operators.reshape import summarise
from nutrilake.plans.cleaning import (
    exclude_quarantined,
    read_validated,
    drop_invalid_visits,
)
from nutrilake.plans.visits import (
    PARSED_FIELDS,
    parse_visits,
    read_visits,
    with_clean_names,
)
from nutrilake.schemas import ATENCIONES
from nutrilake.sources.landing import read_table

# Maps each dimension table to its key column in the visits and the attributes that the key should determine.
DIMENSION_ATTRIBUTES = {
    "provincias": ("provincia_id", ["ent_des_prov"]),
    "cantones": ("canton_id", ["ent_des_cant", "provincia_id"]),
    "parroquias": ("parroquia_id", ["ent_des_parr", "canton_id"]),
    "centros_salud": ("centro_id", ["ent_nom", "parroquia_id"]),
}


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that parse to null, with row and file counts and their share of the column's non-null rows."""
    checked_fields = {
        raw_col: field
        for field, (parser, raw_col) in PARSED_FIELDS.items()
        if parser is not parse_code
    }
    visits = read_visits(spark, data_dir)
    failure_exprs = [
        f"IF({field} IS NULL, {raw_col}, NULL) AS {raw_col}"
        for raw_col, field in checked_fields.items()
    ]
    failed_values = visits.selectExpr("archivo_id", *failure_exprs)
    stack_args = ", ".join(f"'{raw_col}', {raw_col}" for raw_col in checked_fields)
    failures = summarise(
        failed_values.selectExpr(
            "archivo_id",
            f"stack({len(checked_fields)}, {stack_args}) AS (column_name, raw_value)",
        ).dropna(),
        ["column_name", "raw_value"],
        n_rows="count(*)",
        n_files="count(DISTINCT archivo_id)",
    )
    non_null_counts = summarise(
        visits, [], **{raw_col: f"count({raw_col})" for raw_col in checked_fields}
    ).unpivot([], list(checked_fields), "column_name", "filled")
    return failures.join(broadcast(non_null_counts), "column_name").selectExpr(
        *failures.columns, "n_rows / filled AS share"
    )


def diagnosis_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cleaned diagnosis with its level, to show which ones the keyword rule matches and which it drops."""
    visits = parse_visits(
        read_table(spark, data_dir, ATENCIONES).withColumn(
            "spelling", col("atemed_des_cie10")
        )
    )
    catalog = summarise(
        visits,
        ["atemed_cie10", "atemed_des_cie10"],
        n_rows="count(*)",
        children="count(DISTINCT nino_id)",
        spellings="count(DISTINCT spelling)",
    )
    return catalog.withColumn(
        "nivel", malnutrition_level(col("atemed_des_cie10"))
    ).select(
        "atemed_cie10", "atemed_des_cie10", "nivel", "n_rows", "children", "spellings"
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and centres whose loadable rows have conflicting names or parents, which a merge would hide."""
    attribute_structs = ", ".join(
        f"struct('{table}' AS tabla, {key_col} AS member_id, '{attribute}' AS attribute, {attribute} AS value)"
        for table, (key_col, attributes) in DIMENSION_ATTRIBUTES.items()
        for attribute in attributes
    )
    columns = sorted(
        {
            column
            for key_col, attributes in DIMENSION_ATTRIBUTES.values()
            for column in (key_col, *attributes)
        }
    )
    variant_counts = summarise(
        exclude_quarantined(drop_invalid_visits(*read_validated(spark, data_dir))),
        columns,
        n="count(*)",
    )
    attribute_values = with_clean_names(variant_counts).selectExpr(
        "n", f"inline(array({attribute_structs}))"
    )
    group_cols = ["tabla", "member_id", "attribute"]
    conflicts = summarise(
        summarise(
            attribute_values.filter("member_id IS NOT NULL AND value != ''"),
            [*group_cols, "value"],
            n="sum(n)",
        ),
        group_cols,
        variants="count(*)",
        n_rows="sum(n)",
        top_value="min_by(value, struct(-n, value))",
        top_rows="max(n)",
    )
    return conflicts.filter("variants > 1")


def conflicting_child_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child ids with multiple birth dates or sexes, such as placeholder ids, which distort child counts."""
    visits = read_visits(spark, data_dir).filter("pcte_ide IS NOT NULL")
    children = summarise(
        visits.withColumn("sex", upper(strip(col("sexo")))),
        ["nino_id"],
        birth_dates="count(DISTINCT fecha_nacimiento)",
        sexes="count(DISTINCT nullif(sex, ''))",
        earliest_birth="min(fecha_nacimiento)",
        latest_birth="max(fecha_nacimiento)",
        n_rows="count(*)",
        n_files="count(DISTINCT archivo_id)",
    )
    return children.filter("birth_dates > 1 OR sexes > 1")
