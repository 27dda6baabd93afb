"""Reader and writer interfaces for table storage backends, with shared schema helpers."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nutrilake.schemas import Table


class TableReader(Protocol):
    """Read access to tables at one version, backed by a ``Store`` snapshot or a document database."""

    version: int

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read the table with its declared schema, optionally including lineage columns."""

    def read_or_empty(self, table: Table, lineage: bool = False) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""

    def read_near(self, table: Table, wanted: DataFrame) -> DataFrame:
        """Read rows, with lineage, whose match key is in ``wanted``. May include other rows that are cheap to read."""

    def written_since(self, table: Table, version: int) -> DataFrame:
        """Read rows, with lineage, that were inserted or updated after ``version``."""


class TableWriter(TableReader, Protocol):
    """Write access to tables for the in-progress ``version``. Reads see the writes made so far."""

    def upsert(self, table: Table, changes_df: DataFrame) -> None:
        """Insert or replace complete rows by key. Expects one row per key."""

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table that has no key."""

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select only the table's stored columns and cast them to their declared types."""
    return rows.selectExpr(
        *[
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.stored_fields.items()
        ]
    )


def nan_to_null(rows: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Replace NaN with null in double columns, since other tools store missing numbers as NaN."""
    double_cols = [name for name, dtype in fields.items() if dtype == "double"]
    return (
        rows.withColumns({name: expr(f"nanvl({name}, NULL)") for name in double_cols})
        if double_cols
        else rows
    )


def with_empty_lineage(rows: DataFrame, table: Table) -> DataFrame:
    """Add null lineage columns, marking the rows as older than any load into the target store."""
    return rows.selectExpr(
        "*",
        *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.lineage.items()],
    )
