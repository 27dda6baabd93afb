"""Helpers for building minimal XLSX test files."""

from __future__ import annotations

from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell style 0 is general, 1 a built-in date, 2 a custom date, and 3 a number with a unit.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def make_text_rows_xml(rows: list[list[str | None]]) -> str:
    def make_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def write_workbook(
    path: Path, rows_xml: str, shared_strings_xml: str = "", from_1904: bool = False
) -> Path:
    """Write a workbook with ``rows_xml`` in its first sheet, which is not the first sheet by file name."""
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("sharedStrings", "sharedStrings.xml"),
        ("styles", "styles.xml"),
    ]
    relationships = [
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    ]
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="Datos" r:id="r1"/><sheet name="Notas" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{make_text_rows_xml([['notes']])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData><pageMargins/></worksheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>",
    }
    with ZipFile(path, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return path
