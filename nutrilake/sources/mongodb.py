"""Read and write the store tables as MongoDB collections, using version 10 of the MongoDB Spark connector."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nutrilake.functions.compare import row_digest
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.schemas import CARGAS, Table, to_ddl
from nutrilake.sources.scratch import materialize
from nutrilake.sources.tables import conform_to_schema, nan_to_null

CONNECTOR_FORMAT = "mongodb"
UPSERT_OPTIONS = {
    "operationType": "replace",
    "idFieldList": "_id",
    "upsertDocument": "true",
}


class MongoDatabase:
    """A job-scoped handle to a database with one collection per table and string ``_id`` values.

    The connector must be on the classpath, with its connection URIs set in the session. Writes
    take effect immediately and are not atomic across collections. They are keyed upserts, so a failed
    load can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name

    @cached_property
    def version(self) -> int:
        """The next load version: the latest version in the ledger plus one."""
        return self.read(CARGAS).selectExpr("coalesce(max(version), 0) + 1").first()[0]

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        fields = table.stored_fields if lineage else table.fields
        return nan_to_null(
            self._spark.read.load(schema=to_ddl(fields), **self._collection(table)),
            fields,
        )

    read_or_empty = read

    def read_near(self, table: Table, wanted: DataFrame) -> DataFrame:
        return split_by_key_bitmap(
            self.read(table, lineage=True), wanted, table.match_key
        ).possible

    def written_since(self, table: Table, version: int) -> DataFrame:
        return self.read(table, lineage=True).filter(f"write_version > {version}")

    def upsert(self, table: Table, changes: DataFrame) -> None:
        # The changes are derived from the target collection, so materialize them before writing to it.
        self._write(table, materialize(changes, "changes"), "append")

    def append(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, "append")

    def replace(self, table: Table, rows: DataFrame) -> None:
        self._write(table, rows, "overwrite")

    def _write(self, table: Table, rows: DataFrame, mode: str) -> None:
        """Upsert by ``_id``. If the table has no ``_id``, hash its key or content so that retries are idempotent."""
        documents = conform_to_schema(rows, table)
        if "_id" not in table.fields:
            documents = documents.withColumn(
                "_id", row_digest(*(table.key or table.columns))
            )
        documents.write.save(mode=mode, **self._collection(table), **UPSERT_OPTIONS)

    def _collection(self, table: Table) -> dict[str, str]:
        return {
            "format": CONNECTOR_FORMAT,
            "database": self._name,
            "collection": table.name,
        }
