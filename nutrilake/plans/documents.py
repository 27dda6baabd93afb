"""Run the load and aggregation jobs against document collections instead of Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nutrilake.concurrency import run_concurrently
from nutrilake.operators.reshape import summarise, union_all
from nutrilake.plans.groups import build_grouped_table
from nutrilake.plans.load import apply_files, log_report
from nutrilake.plans.merging import read_with_outcome
from nutrilake.plans.validation import validate
from nutrilake.schemas import AGRUPADAS, CARGAS, STORE_TABLES, Table
from nutrilake.sources.landing import Landing, read_landing
from nutrilake.sources.mongodb import MongoDatabase
from nutrilake.sources.scratch import new_scratch_path, scratch_scope
from nutrilake.sources.store import Store, read_store
from nutrilake.sources.tables import TableReader, TableWriter, with_empty_lineage

DATABASE_SETTING = "spark.nutrilake.mongodb.database"


def copy_store(spark: SparkSession, source: TableReader, target: TableWriter) -> None:
    """Upsert all eight ``source`` tables into ``target`` with empty lineage, so the rows predate its own loads."""

    def copy_table(table: Table) -> None:
        target.upsert(table, with_empty_lineage(source.read(table), table))

    run_concurrently(spark, [partial(copy_table, table) for table in STORE_TABLES])


def sync_collections(
    landing: Landing, database: TableWriter, page_size: int | None = None
) -> None:
    """Upsert the landed files into the eight collections, then rebuild the grouped collection from them.

    The grouped collection has one document per group. Set ``page_size`` to write the paginated collection
    instead when a group would exceed the document size limit.
    """
    with scratch_scope(landing.rows.sparkSession):
        apply_files(database, landing.rows, validate(landing), run=database.version)
        log_report(database.read(CARGAS).filter(f"version = {database.version}"))
        database.replace(*build_grouped_table(database, page_size))


def collection_report(database: TableReader) -> DataFrame:
    """Count the documents in each non-empty collection, in total and by outcome of the last sync."""
    previous_version = database.version - 1
    outcome_dfs = [
        read_with_outcome(database, table, previous_version).selectExpr(
            f"'{table.name}' AS collection", "outcome"
        )
        for table in STORE_TABLES
    ]
    outcome_dfs.append(
        database.read(AGRUPADAS).selectExpr(
            f"'{AGRUPADAS.name}' AS collection", "'inserted' AS outcome"
        )
    )
    count_exprs = {
        outcome: f"count_if(outcome = '{outcome}')"
        for outcome in ("inserted", "updated", "kept")
    }
    return summarise(
        union_all(outcome_dfs), ["collection"], documents="count(*)", **count_exprs
    )


def sync_document_store(
    spark: SparkSession, data_dir: str, documents_dir: str | None = None
) -> DataFrame:
    """Load the landed workbooks into document collections, aggregate them, and return document counts.

    An empty target is first seeded from the store in ``data_dir``; a non-empty target keeps its data.
    The target is the MongoDB database named by ``DATABASE_SETTING``. If that is unset, collections are
    written as directories of gzipped JSON under ``documents_dir``, ready for ``zcat | mongoimport``.
    """
    database_name = spark.conf.get(DATABASE_SETTING, None)
    if database_name:
        database = MongoDatabase(spark, database_name)
    else:
        output_dir = documents_dir or new_scratch_path(spark, "documents")
        database = Store(
            spark, output_dir, file_format="json", compression="gzip"
        ).draft()
    if all(database.read_or_empty(table).isEmpty() for table in STORE_TABLES):
        copy_store(spark, read_store(spark, data_dir), database)
    sync_collections(read_landing(spark, data_dir), database)
    return collection_report(database if database_name else database.publish())
