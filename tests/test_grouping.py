"""Tests for the grain, report and incremental refresh of the published grouped output. All rows are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from nutrilake.plans.compaction import run_compaction
from nutrilake.plans.grouping import (
    page_grouped_detail,
    read_groups,
    build_grouping_report,
    run_grouping,
    unnest_grouped_detail,
)
from nutrilake.plans.load import run_load
from nutrilake.plans.refresh import apply_changes, diff_groups, run_refresh
from nutrilake.plans.snowflake import build_denormalized_view
from nutrilake.schemas import AGRUPADAS, PAGINADAS, POR_SEXO
from nutrilake.sources.landing import read_landing
from nutrilake.sources.store import Store, read_store
from nutrilake.specs import load_spec_sql
from tests.handmade import make_file, make_measurement, make_visit, write_tables
from tests.support import assert_matches_sql, assert_same_rows, sql_rows


def assert_matches_full_rebuild(result, snapshot, output_dir: Path) -> None:
    rebuilt = run_grouping(snapshot, Store(snapshot.store.spark, str(output_dir)))
    for table in (AGRUPADAS, POR_SEXO):
        assert_same_rows(result.read(table), rebuilt.read(table))


@pytest.mark.parametrize("page_size", [None, 3])
def test_report_is_identical_with_and_without_pagination(
    spark, odd_dir, tmp_path, page_size
):
    store = read_store(spark, odd_dir)
    report = build_grouping_report(
        run_grouping(store, Store(spark, str(tmp_path)), page_size)
    )
    assert len(report.samples) == 3
    assert (
        report.joined_schema.simpleString()
        == build_denormalized_view(store).schema.simpleString()
    )
    assert_same_rows([report.totals], sql_rows(odd_dir, load_spec_sql("group_totals")))
    assert_same_rows(
        report.by_level, sql_rows(odd_dir, load_spec_sql("top_levels_by_groups"))
    )
    assert_same_rows(
        report.by_sex, sql_rows(odd_dir, load_spec_sql("sex_distribution_by_groups"))
    )
    assert "Groups by sex (all are in" in str(report)


def test_report_indicates_truncation_and_full_result_is_published(spark, tmp_path):
    children = [{"_id": str(n), "sexo": f"spelling {n}"} for n in range(25)]
    measurements = [make_measurement(str(n), str(n)) for n in range(25)]
    data_dir = write_tables(tmp_path / "in", ninos=children, mediciones=measurements)
    result = run_grouping(
        read_store(spark, data_dir), Store(spark, str(tmp_path / "out"))
    )
    report_text = str(build_grouping_report(result))
    assert "lists cut to the first 5" in report_text
    assert (
        f"cut to the first 20; all are in file://{tmp_path}/out/grupos_por_sexo/"
        in report_text
    )
    assert_same_rows(
        result.read(POR_SEXO), [(f"spelling {n}", 1, 1) for n in range(25)]
    )


def test_large_group_is_one_row_and_one_document_unless_paginated(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        mediciones=[make_measurement(str(n), f"{n:05d}") for n in range(20_001)],
    )
    groups_df = run_grouping(
        read_store(spark, data_dir), Store(spark, str(tmp_path / "out"))
    ).read(AGRUPADAS)
    assert_same_rows(
        groups_df.selectExpr("total_ninos_unicos", "size(mediciones_detalle)"),
        [(20_001, 20_001)],
    )

    detail_df = unnest_grouped_detail(spark, data_dir, str(tmp_path / "json"))
    assert_same_rows(
        detail_df.select("posicion", "nino_id"),
        [(n + 1, f"{n:05d}") for n in range(20_001)],
    )
    (document,) = [
        line
        for path in tmp_path.glob("json/mediciones_agrupadas/*/*.json")
        for line in path.open()
    ]
    assert len(json.loads(document)["mediciones_detalle"]) == 20_001

    page_grouped_detail(spark, data_dir, str(tmp_path / "out"), page_size=20_000)
    snapshot = read_store(spark, str(tmp_path / "out"))
    pages_df = snapshot.read(PAGINADAS).selectExpr(
        "pagina", "paginas", "mediciones_detalle[0].nino_id", "n_mediciones"
    )
    assert_same_rows(pages_df, [(1, 2, "00000", 20_001), (2, 2, "20000", 20_001)])
    assert not snapshot.has(AGRUPADAS)


def test_grouping_overwrites_previous_result(spark, odd_dir, empty_dir, tmp_path):
    target = Store(spark, str(tmp_path))
    run_grouping(read_store(spark, odd_dir), target)
    run_grouping(read_store(spark, empty_dir), target)
    assert target.snapshot().read(AGRUPADAS).isEmpty()


def test_refresh_matches_full_rebuild_after_load_and_compaction(
    spark, odd_dir, tmp_path
):
    source = Store(spark, str(tmp_path / "store"), base=odd_dir)
    target = Store(spark, str(tmp_path / "results"))
    before = run_grouping(source.snapshot(), target)

    loaded = run_load(read_landing(spark, odd_dir), source)
    after = apply_changes(loaded, target)
    assert_matches_sql(read_groups(after), odd_dir, load_spec_sql("load_and_group"))
    assert_matches_sql(
        diff_groups(before, after), odd_dir, load_spec_sql("refresh_changed_groups")
    )

    assert not run_compaction(source).filter("copies > 1").isEmpty()
    compacted = source.snapshot()
    assert_matches_full_rebuild(
        apply_changes(compacted, target), compacted, tmp_path / "rebuilt"
    )

    assert run_compaction(source).filter("copies > 1").isEmpty()
    with pytest.raises(ValueError, match="later than"):
        run_refresh(loaded, target)


def load_visits(store: Store, landing_dir: Path, visits: list[dict]):
    files = [make_file(visits[0]["archivo_id"], "a.xlsx")]
    return run_load(
        read_landing(
            store.spark, write_tables(landing_dir, archivos=files, atenciones=visits)
        ),
        store,
    )


def test_refresh_of_one_child_does_not_read_or_rewrite_other_partitions(
    large_spark, tmp_path
):
    source = Store(large_spark, str(tmp_path / "store"))
    target = Store(large_spark, str(tmp_path / "results"))
    visits = [
        make_visit(1, n + 2, pcte_ide=str(n), ent_id=str(n % 40)) for n in range(2000)
    ]
    before = run_grouping(load_visits(source, tmp_path / "first", visits), target)
    affected_file = (
        before.read(AGRUPADAS)
        .filter("centro_id = '7'")
        .selectExpr("input_file_name()")
        .first()[0]
    )
    other_dirs = [
        folder
        for folder in before.folders[AGRUPADAS.name]
        if f"{folder}/" not in affected_file
    ]
    contents = {
        path: path.read_bytes()
        for folder in other_dirs
        for path in Path(target.root, folder).glob("*.parquet")
    }
    assert contents

    updated = load_visits(
        source, tmp_path / "second", [make_visit(2, 2, pcte_ide="7", pcte_peso="3")]
    )
    for path in contents:
        path.write_text("damaged on purpose")
    after = run_refresh(updated, target)
    assert_same_rows(
        diff_groups(before, after).select("centro_id", "outcome"), [("7", "changed")]
    )
    for path, content in contents.items():
        path.write_bytes(content)
    assert set(after.folders[AGRUPADAS.name]) > set(other_dirs)
    assert_matches_full_rebuild(after, updated, tmp_path / "rebuilt")


def test_dimension_rename_propagates_to_groups_with_unchanged_children(spark, tmp_path):
    source = Store(spark, str(tmp_path / "store"))
    target = Store(spark, str(tmp_path / "results"))
    run_grouping(load_visits(source, tmp_path / "first", [make_visit(1, 2)]), target)
    updated = load_visits(
        source,
        tmp_path / "second",
        [make_visit(2, 2, pcte_ide="102", ent_id="8", ent_des_prov="Sur")],
    )
    groups_df = apply_changes(updated, target).read(AGRUPADAS)
    assert_same_rows(
        groups_df.select("centro_id", "nombre_provincia"), [("7", "SUR"), ("8", "SUR")]
    )
