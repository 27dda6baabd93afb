"""The workbook reader on XLSX files that are put together by hand. Some are damaged on purpose."""

from __future__ import annotations

from datetime import date
from xml.etree.ElementTree import ParseError
from zipfile import ZipFile

import pytest

from nutrilake.plans.load import read_load_report, run_load
from nutrilake.sources import xlsx
from nutrilake.sources.filesystem import Location
from nutrilake.sources.folders import unpacked_id
from nutrilake.sources.store import Store
from nutrilake.sources.workbooks import BATCH_ROWS, read_workbook_folder
from tests.handmade import VALID_CELLS, HEADER
from tests.handmade_workbooks import make_text_rows_xml, write_workbook
from tests.support import assert_same_rows

SHARED_STRINGS_XML = "<si><t>plain</t></si><si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
CELL_CASES = {
    '<c t="s"><v>0</v></c>': "plain",
    '<c t="s"><v>1</v></c>': "rich\r",
    '<c t="s"><v>2</v></c>': "",
    '<c t="inlineStr"><is><t> a &amp; ñ </t></is></c>': " a & ñ ",
    '<c t="str"><f>A1</f><v>result</v></c>': "result",
    "<c><v>12.5</v></c>": "12.5",
    "<c><v>1.160000000001E+12</v></c>": "1160000000001",
    '<c s="1"><v>44259</v></c>': "2021-03-04 00:00:00",
    '<c s="2"><v>44259.5</v></c>': "2021-03-04 12:00:00",
    '<c s="3"><v>44259</v></c>': "44259",
    '<c s="1"><v>99999999</v></c>': "99999999",
    '<c t="d"><v>2021-03-04T10:00:00Z</v></c>': "2021-03-04 10:00:00",
    '<c t="b"><v>1</v></c>': "True",
    '<c t="e"><v>#N/A</v></c>': None,
    '<c s="1"/>': None,
}


def read_sheet_rows(path) -> list:
    with ZipFile(path) as archive:
        return list(xlsx.iter_sheet_rows(archive))


@pytest.mark.parametrize("cell", CELL_CASES)
def test_decodes_each_cell_type_to_text(tmp_path, cell):
    ((_, cells),) = read_sheet_rows(
        write_workbook(tmp_path / "a.xlsx", f"<row>{cell}</row>", SHARED_STRINGS_XML)
    )
    assert cells.get(0) == CELL_CASES[cell]


def test_supports_1904_date_system(tmp_path):
    path = write_workbook(
        tmp_path / "a.xlsx", '<row><c s="1"><v>1</v></c></row>', from_1904=True
    )
    assert read_sheet_rows(path) == [(1, {0: "1904-01-02 00:00:00"})]


@pytest.mark.parametrize("chunk_bytes", [1, 50, xlsx.CHUNK_BYTES])
def test_preserves_row_and_column_positions(tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(xlsx, "CHUNK_BYTES", chunk_bytes)
    sheet_xml = '<row r="3"><c r="AB3" t="s"><v>1</v></c><c><v>2</v></c></row><row/><row r="9"><c r="A9"><v>3</v></c></row>'
    expected = [(3, {27: "rich\r", 28: "2"}), (4, {}), (9, {0: "3"})]
    assert (
        read_sheet_rows(
            write_workbook(tmp_path / "a.xlsx", sheet_xml, SHARED_STRINGS_XML)
        )
        == expected
    )


def make_date_rows_xml(row_numbers) -> str:
    return "".join(
        f'<row r="{n}"><c r="A{n}" s="1"><v>44259</v></c><c r="B{n}" s="1"/></row>'
        for n in row_numbers
    )


def test_identical_cells_are_decoded_once(tmp_path, monkeypatch):
    decode_calls = []
    original_date_text = xlsx._date_text
    monkeypatch.setattr(
        xlsx,
        "_date_text",
        lambda *args: decode_calls.append(args) or original_date_text(*args),
    )
    rows = read_sheet_rows(
        write_workbook(tmp_path / "a.xlsx", make_date_rows_xml(range(1, 3000)))
    )
    assert rows == [(n, {0: "2021-03-04 00:00:00"}) for n in range(1, 3000)]
    assert len(decode_calls) == 1


@pytest.mark.parametrize("cell", CELL_CASES)
@pytest.mark.parametrize(
    "between",
    ["", "\n", f"<!--{make_date_rows_xml([9])}-->"],
    ids=["nothing", "space", "comment"],
)
def test_parses_mixed_markup_after_simple_rows(tmp_path, cell, between):
    cell_with_ref = cell.replace("<c", '<c r="C2"', 1)
    sheet_xml = f'{make_date_rows_xml([1])}<row r="2">{cell_with_ref}</row>{between}{make_date_rows_xml([3])}<row/>'
    date_cells = {0: "2021-03-04 00:00:00"}
    middle_row_cells = {} if CELL_CASES[cell] is None else {2: CELL_CASES[cell]}
    rows = read_sheet_rows(
        write_workbook(tmp_path / "a.xlsx", sheet_xml, SHARED_STRINGS_XML)
    )
    assert rows == [(1, date_cells), (2, middle_row_cells), (3, date_cells), (4, {})]


@pytest.mark.parametrize(
    "damage", ['<row r="2"><c r="A2">', '<row r="2" r="3"></row>', "</sheetData>"]
)
def test_malformed_xml_after_simple_rows_raises_parse_error(tmp_path, damage):
    with pytest.raises(ParseError):
        read_sheet_rows(
            write_workbook(tmp_path / "a.xlsx", make_date_rows_xml([1]) + damage)
        )


def test_read_fails_when_file_is_not_visible_to_jvm(spark, tmp_path, monkeypatch):
    write_workbook(tmp_path / "Última.xlsx", "")
    monkeypatch.setattr(Location, "exists", lambda location: str(location).isascii())
    with pytest.raises(FileNotFoundError, match="Última.xlsx"):
        read_workbook_folder(spark, str(tmp_path))


def test_maps_columns_by_header_and_marks_corrupt_files_unreadable(spark, tmp_path):
    long_sheet = [
        ["PCTE_IDE", "PCTE_PESO"],
        *[[str(n), "9"] for n in range(BATCH_ROWS + 1)],
    ]
    reordered_sheet = [
        [],
        [" PCTE_PESO ", None, "ATEMED_FECHA", "OTRA", "PCTE_IDE"],
        ["8", "x", "2022-09-01", "y", "101"],
    ]
    write_workbook(tmp_path / "1-long.xlsx", make_text_rows_xml(long_sheet))
    write_workbook(tmp_path / "2-año 50%.xlsx", make_text_rows_xml(reordered_sheet))
    write_workbook(
        tmp_path / "3-cut.xlsx", make_text_rows_xml(reordered_sheet) + "<row><c>"
    )
    (tmp_path / "4-text.xlsx").write_text("not a workbook")
    write_workbook(tmp_path / "5-other.XLSX", make_text_rows_xml(reordered_sheet))

    landing = read_workbook_folder(spark, str(tmp_path), file_id=unpacked_id)
    headers = {
        "1-long.xlsx": long_sheet[0],
        "2-año 50%.xlsx": reordered_sheet[1],
        "3-cut.xlsx": None,
        "4-text.xlsx": None,
    }
    assert_same_rows(
        landing.files.selectExpr("substring_index(ruta, '/', -1)", "encabezado"),
        headers.items(),
    )
    long_sheet_rows = [
        (1, n + 2, str(n), "9", None, None) for n in range(BATCH_ROWS + 1)
    ]
    assert_same_rows(
        landing.rows.select(
            "archivo_id", "fila", "pcte_ide", "pcte_peso", "pcte_talla", "atemed_fecha"
        ),
        [*long_sheet_rows, (2, 3, "101", "8", None, date(2022, 9, 1))],
    )


def test_loads_underscore_prefixed_file_and_reports_empty_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    write_workbook(
        tmp_path / "in" / "_x.xlsx",
        make_text_rows_xml([HEADER, [VALID_CELLS[name.lower()] for name in HEADER]]),
    )
    (tmp_path / "in" / "empty.xlsx").touch()
    snapshot = run_load(
        read_workbook_folder(spark, str(tmp_path / "in")),
        Store(spark, str(tmp_path / "store")),
    )
    assert_same_rows(
        read_load_report(snapshot).selectExpr(
            "substring_index(ruta, '/', -1)", "status", "detail", "inserted"
        ),
        [
            ("_x.xlsx", "ok", None, 1),
            ("empty.xlsx", "unreadable", "BadZipFile: File is not a zip file", 0),
        ],
    )
