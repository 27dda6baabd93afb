"""A versioned store with atomic commits across multiple tables.

A job writes new data folders first, then commits by publishing a small manifest, ``_versions/<n>.json``,
that lists the folders of every table. Readers use the latest manifest, so partial writes from a failed
job are never visible. Published folders are immutable and never deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators.reshape import union_all
from nutrilake.operators.sieve import split_by_key_bitmap
from nutrilake.operators.sizing import is_small
from nutrilake.schemas import STORE_TABLES, Table, to_ddl
from nutrilake.sources import partitions
from nutrilake.sources.filesystem import Location
from nutrilake.sources.scratch import materialize, new_scratch_path
from nutrilake.sources.tables import nan_to_null


@dataclass(frozen=True)
class Store:
    """A set of versioned tables under ``root``.

    Unversioned ``<table>.parquet`` tables in ``root`` are treated as version 0. If ``base`` is set, the
    store instead starts from the latest version of the store in that folder, which is never modified.
    ``compression`` applies only to new files; existing files are readable regardless of their codec.
    """

    spark: SparkSession
    root: str
    base: str | None = None
    file_format: str = "parquet"
    compression: str | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of a published version, defaulting to the latest."""
        published_versions = self._published_versions()
        version = max(published_versions, default=None) if version is None else version
        if version in published_versions:
            return Snapshot(
                self, version, **json.loads(self.manifest(version).read_text())
            )
        if self.base:
            return self._from_base(version)
        if version:
            raise FileNotFoundError(
                f"the store at {self.root} has no version {version}"
            )
        return Snapshot(self, 0, self._plain_tables(), {}, {})

    def draft(self) -> Draft:
        """Start a draft of the next version from the latest snapshot."""
        latest = self.snapshot()
        return Draft(
            self, latest.version + 1, latest.folders, latest.counts, latest.notes
        )

    def manifest(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def path_of(self, folder: str) -> str:
        """Resolve a manifest entry. The store's own folders are relative to its root so it can be moved."""
        return folder if ":/" in folder else f"{self.root}/{folder}"

    def _published_versions(self) -> list[int]:
        names = Location(self.spark, f"{self.root}/_versions").names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _plain_tables(self) -> dict[str, list[str]]:
        existing_names = Location(self.spark, self.root).names()
        return {
            table.name: [table.file_name]
            for table in STORE_TABLES
            if table.file_name in existing_names
        }

    def _from_base(self, version: int | None) -> Snapshot:
        location = Location(self.spark, self.base)
        if not location.exists():
            raise FileNotFoundError(f"no store at {self.base}")
        base = Store(self.spark, str(location))
        base_snapshot = base.snapshot(version)
        folders = {
            name: list(map(base.path_of, folders))
            for name, folders in base_snapshot.folders.items()
        }
        return Snapshot(
            self,
            base_snapshot.version,
            folders,
            base_snapshot.counts,
            base_snapshot.notes,
        )


@dataclass
class Snapshot:
    """One version of a store: each table's folders and partition count, plus job metadata in ``notes``."""

    store: Store
    version: int
    folders: dict[str, list[str]]
    counts: dict[str, int]
    notes: dict[str, Any]

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read the full table with its declared schema, converting NaN to null."""
        if not self.has(table):
            raise FileNotFoundError(
                f"the store at {self.store.root} has no table {table.name}"
            )
        return self.read_or_empty(table, lineage)

    def read_or_empty(self, table: Table, lineage: bool = False) -> DataFrame:
        return self._scan(table, self.folders.get(table.name, []), lineage)

    def read_near(self, table: Table, wanted: DataFrame) -> DataFrame:
        if self.counts.get(table.name, 1) == 1 and is_small(
            full_df := self.read_or_empty(table, lineage=True)
        ):
            return full_df
        return split_by_key_bitmap(
            self._scan(table, self._touched(table, wanted)), wanted, table.match_key
        ).possible

    def read_apart_from(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the partitions not shared with the ``other`` snapshot, including lineage columns."""
        shared = set(map(other.store.path_of, other.folders.get(table.name, [])))
        return self._scan(
            table,
            [
                f
                for f in self.folders.get(table.name, [])
                if self.store.path_of(f) not in shared
            ],
        )

    def written_since(self, table: Table, version: int) -> DataFrame:
        return self.read_apart_from(table, self.store.snapshot(version)).filter(
            f"write_version > {version}"
        )

    def _touched(self, table: Table, keys_df: DataFrame) -> list[str]:
        return partitions.find_affected_folders(
            self.folders.get(table.name, []),
            keys_df,
            table,
            self.counts.get(table.name, 1),
        )

    def _scan(
        self, table: Table, folders: list[str], lineage: bool = True
    ) -> DataFrame:
        fields = table.stored_fields if lineage else table.fields
        paths = list(map(self.store.path_of, folders))
        return nan_to_null(
            self.store.spark.read.load(paths, self.store.file_format, to_ddl(fields)),
            fields,
        )


class Draft(Snapshot):
    """An uncommitted version. Tables may be written concurrently; others see the writes only after ``publish``."""

    def replace(self, table: Table, rows: DataFrame) -> None:
        num_partitions = partitions.choose_partition_count(rows, table)
        self.replace_clustered(
            table,
            partitions.cluster_by_partition(rows, table, num_partitions),
            num_partitions,
        )

    def replace_clustered(
        self, table: Table, rows: DataFrame, num_partitions: int
    ) -> None:
        """Overwrite the table without a shuffle. Rows must already be clustered into its ``num_partitions``."""
        self.counts[table.name] = num_partitions
        self.folders[table.name] = self._write(table, rows)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.folders[table.name] = self.folders.get(table.name, []) + self._write(
            table, rows
        )

    def upsert(
        self, table: Table, changes_df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then upsert the changes, rewriting only the affected partitions."""
        if not self.has(table):
            return self.replace(table, changes_df)
        tombstones = (
            [] if removed is None else [removed.selectExpr("*", "true AS _removed")]
        )
        changes_df = union_all(
            [changes_df.selectExpr("*", "false AS _removed"), *tombstones]
        )
        existing_df = self.read(table, lineage=True)
        num_partitions = self.counts.get(table.name, 1)
        if num_partitions > 1 or not is_small(existing_df):
            changes_df = materialize(changes_df, "changes", **table.options)
        affected = self._touched(table, changes_df)
        if partitions.choose_partition_count(existing_df, table) > 2 * num_partitions:
            return self.replace(
                table,
                partitions.merge_changes(
                    existing_df, changes_df, table, 1, num_partitions
                ),
            )
        rows = partitions.merge_changes(
            self._scan(table, affected),
            changes_df,
            table,
            num_partitions,
            len(affected),
        )
        self.folders[table.name] = sorted(
            set(self.folders[table.name]) - set(affected)
        ) + self._write(table, rows)

    def publish(self, **notes: Any) -> Snapshot:
        """Commit all writes atomically. Fails if another job has already published this version."""
        manifest = {
            "folders": self.folders,
            "counts": self.counts,
            "notes": self.notes | notes,
        }
        pending_file = Location(
            self.store.spark, f"{self.store.root}/_versions/{uuid.uuid4().hex}.pending"
        )
        pending_file.create_text(json.dumps(manifest, indent=2))
        pending_file.move_to(self.store.manifest(self.version))
        return self.store.snapshot(self.version)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        folder = f"{table.name}/v{self.version}-{uuid.uuid4().hex[:12]}"
        path = self.store.path_of(folder)
        num_partitions = self.counts.get(table.name, 1)
        options = (
            {"compression": self.store.compression} if self.store.compression else {}
        )
        return [
            folder + part
            for part in partitions.write(
                rows, table, num_partitions, path, self.store.file_format, **options
            )
        ]


def read_store(spark: SparkSession, folder: str) -> Snapshot:
    """Return the latest snapshot of the store in ``folder``."""
    return Store(spark, folder).snapshot()


def create_output_store(
    spark: SparkSession, output_dir: str | None, base: str | None = None
) -> Store:
    """Create a store in ``output_dir`` (scratch space if unset) that starts from the store in ``base``."""
    return Store(spark, output_dir or new_scratch_path(spark, "store"), base)
