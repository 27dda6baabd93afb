"""Tests for the MongoDB store using an in-memory fake connector. No database is required."""

from __future__ import annotations

import gzip
import json
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.types import StructType

from nutrilake.plans.documents import (
    DATABASE_SETTING,
    copy_store,
    sync_collections,
    sync_document_store,
)
from nutrilake.schemas import AGRUPADAS, MEDICIONES
from nutrilake.session import session_settings
from nutrilake.sources.landing import read_landing
from nutrilake.sources.mongodb import MongoDatabase
from nutrilake.sources.scratch import materialize
from nutrilake.sources.store import Store, read_store
from nutrilake.specs import load_spec_sql
from tests.handmade import make_file, make_measurement, make_visit, write_tables
from tests.support import assert_fully_loaded, assert_matches_sql, assert_same_rows


@pytest.fixture
def collections(spark, monkeypatch) -> dict[str, dict]:
    """Patch 'mongodb' reads and writes to use in-memory dictionaries of documents keyed by ``_id``."""
    fake_db = defaultdict(dict)
    original_load = DataFrameReader.load
    original_save = DataFrameWriter.save

    def fake_load(reader, *paths, **options):
        if options.get("format") != "mongodb":
            return original_load(reader, *paths, **options)
        schema = StructType.fromDDL(options["schema"])
        rows = [
            [*map(document.get, schema.names)]
            for document in fake_db[options["collection"]].values()
        ]
        return materialize(spark.createDataFrame(rows, schema))

    def fake_save(writer, *paths, **options):
        if options.get("format") != "mongodb":
            return original_save(writer, *paths, **options)
        assert (
            options.items()
            >= {
                "operationType": "replace",
                "idFieldList": "_id",
                "upsertDocument": "true",
            }.items()
        )
        existing_docs = (
            fake_db[options["collection"]] if options["mode"] == "append" else {}
        )
        fake_db[options["collection"]] = existing_docs | {
            row["_id"]: row.asDict() for row in writer._df.collect()
        }

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return fake_db


def test_sync_writes_to_mongodb_when_database_is_configured(
    spark, odd_dir, collections
):
    with session_settings(spark, {DATABASE_SETTING: "nutricion"}):
        report_df = sync_document_store(spark, odd_dir)
    assert collections["mediciones"]
    assert_matches_sql(report_df, odd_dir, load_spec_sql("sync_document_store"))


def test_repeated_sync_upserts_and_overwrites_grouped_collection(
    spark, odd_dir, collections
):
    collections[AGRUPADAS.name]["stale"] = {"_id": "stale"}
    copy_store(spark, read_store(spark, odd_dir), MongoDatabase(spark, "nutricion"))
    for version in (1, 2):
        database = MongoDatabase(spark, "nutricion")
        sync_collections(read_landing(spark, odd_dir), database)
        assert database.version == version

    assert_fully_loaded(database, odd_dir)
    assert_matches_sql(
        database.read(AGRUPADAS).drop("n_mediciones"),
        odd_dir,
        load_spec_sql("load_and_group"),
    )
    assert not any(
        entry["inserted"]
        for entry in collections["cargas"].values()
        if entry["version"] == 2
    )


@pytest.mark.parametrize(
    "settings", [{}, {DATABASE_SETTING: "nutricion"}], ids=["json", "database"]
)
def test_second_sync_preserves_previous_updates(spark, tmp_path, collections, settings):
    seed_rows = [
        make_measurement("m1", "101", peso=1.0),
        make_measurement("m2", "102", peso=1.0),
    ]
    target_dir = str(tmp_path / "documents")
    for file_id, (child_id, weight) in enumerate({"101": "8", "102": "9"}.items()):
        visits = [make_visit(file_id, 2, pcte_ide=child_id, pcte_peso=weight)]
        tables = {"archivos": [make_file(file_id, "a.xlsx")], "atenciones": visits}
        with session_settings(spark, settings):
            sync_document_store(
                spark,
                write_tables(tmp_path / child_id, mediciones=seed_rows, **tables),
                target_dir,
            )
    synced = (
        MongoDatabase(spark, "nutricion")
        if settings
        else Store(spark, target_dir, file_format="json").snapshot()
    )
    assert_same_rows(
        synced.read(MEDICIONES).select("_id", "peso"), [("m1", 8.0), ("m2", 9.0)]
    )


def test_json_documents_are_gzip_compressed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        archivos=[make_file(1, "a.xlsx")],
        atenciones=[make_visit(1, 2)],
    )
    sync_document_store(spark, data_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*/v*/**/*.json"))
    (group,) = b"".join(
        gzip.decompress(p.read_bytes()) for p in tmp_path.glob("out/*_agrupadas/*/*.gz")
    ).splitlines()
    assert json.loads(group)["mediciones_detalle"][0]["peso"] == 9.5
