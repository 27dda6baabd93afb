"""Stream the cells of a workbook's first sheet as text. Runs on executors, one workbook at a time."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import cache, lru_cache, reduce
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat
from zipfile import ZipFile

# Built-in ECMA-376 number formats for dates.
DATE_FORMAT_IDS = ("14", "15", "16", "17", "22")
# Epochs of Excel's two date systems.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)

CHUNK_BYTES = 16 * 1024
# Most cell values in a sheet are repeated, so cache up to this many decoded cells.
CELL_CACHE_SIZE = 1 << 16
# Fall back to the XML parser if the sheet preamble or a row exceeds this size.
MAX_PLAIN_BYTES = 64 * 1024

_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Ca-cE-Fe-f][0-9A-Fa-f]{3})_")

# Fast-path patterns for the markup that spreadsheet programs write for shared strings, numbers and dates.
_PLAIN_OPENING = re.compile(
    rb'(?:<\?xml version="1\.0"(?: encoding="(?i:utf-8)")?(?: standalone="\w+")?\?>\s*)?'
    rb"<worksheet (?:[^<]|<(?![!?]|sheetData))*+<sheetData>"
)
_PLAIN_ROW = re.compile(rb'<row r="(\d+)"(?: (?!xmlns)[\w:]+="[^"]*")*>')
_CELL_ADDRESS = re.compile(rb'<c r="([A-Z]++)\d++"')
_PLAIN_CELL = re.compile(
    r'(?: s="(\d+)")?(?: t="([snb])")?(?:/>|><v>([\w.+-]*)</v></c>)', re.ASCII
)

Row = tuple[int, dict[int, str]]


class _UnsupportedMarkupError(Exception):
    """Raised when the sheet contains markup that requires the full XML parser."""


def iter_sheet_rows(archive: ZipFile) -> Iterator[Row]:
    """Yield each row of the first sheet as its row number and non-empty cells, keyed by zero-based column index.

    Dates are formatted as 'yyyy-MM-dd HH:mm:ss'. Only the shared strings are held in memory.
    """
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    namespace = workbook.tag.removesuffix("workbook")
    value_tag = f"{namespace}v"
    parts = _get_part_paths(archive)
    sheet_id = next(
        value
        for name, value in workbook.find("{*}sheets/{*}sheet").items()
        if name.endswith("}id")
    )
    items = (
        _iter_child_elements(archive, parts["sharedStrings"], "{*}sst")
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_extract_rich_text(item) for item in items]
    date_styles = (
        _find_date_styles(ElementTree.fromstring(archive.read(parts["styles"])))
        if "styles" in parts
        else set()
    )
    from_1904 = any(
        settings.get("date1904") in ("1", "true")
        for settings in workbook.iterfind("{*}workbookPr")
    )

    def decode_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.iterfind(f"{namespace}is")))
        return decode_value(cell.get("s", "0"), cell_type, cell.findtext(value_tag))

    def decode_value(style: str, cell_type: str, value: str | None) -> str | None:
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "n":
            return (
                _date_text(value, from_1904)
                if style in date_styles
                else _format_number(value)
            )
        return {"b": str(value == "1"), "d": value[:19].replace("T", " ")}.get(
            cell_type, value
        )

    rows_yielded = 0
    try:
        for row in _iter_plain_rows(archive, parts[sheet_id], decode_value):
            yield row
            rows_yielded += 1
    except (_UnsupportedMarkupError, expat.ExpatError):
        yield from islice(
            _iter_xml_rows(archive, parts[sheet_id], decode_cell), rows_yielded, None
        )


def _iter_plain_rows(
    archive: ZipFile, part: str, decode_value: Callable[..., str | None]
) -> Iterator[Row]:
    """Yield rows using regexes until the markup is unsupported. Builds no elements and caches decoded cells."""

    @lru_cache(CELL_CACHE_SIZE)
    def decode_cell(markup: bytes) -> str | None:
        style, cell_type, value = _require_match(
            _PLAIN_CELL.fullmatch(markup.decode("latin-1"))
        ).groups()
        return decode_value(style or "0", cell_type or "n", value)

    column_index = cache(lambda letters: _column_index(letters.decode()))
    # The regexes validate the cells; this parser checks that the surrounding XML is well-formed.
    validator = expat.ParserCreate(namespace_separator="}")
    with archive.open(part) as stream:
        chunk = stream.read(MAX_PLAIN_BYTES)
        preamble = _require_match(_PLAIN_OPENING.match(chunk))[0]
        validator.Parse(preamble)
        buffer = chunk.removeprefix(preamble)
        while chunk:
            chunk = stream.read(CHUNK_BYTES)
            *rows, buffer = (buffer + chunk).split(b"</row>")
            for row in rows:
                tokens = _CELL_ADDRESS.split(row)
                row_num = int(_require_match(_PLAIN_ROW.fullmatch(tokens[0]))[1])
                validator.Parse(tokens[0] + b"</row>")
                texts = list(map(decode_cell, tokens[2::2]))
                cells = zip(map(column_index, tokens[1::2]), texts)
                yield row_num, (
                    dict(cells)
                    if all(texts)
                    else {index: text for index, text in cells if text is not None}
                )
            if len(buffer) > MAX_PLAIN_BYTES:
                raise _UnsupportedMarkupError
    if not buffer.startswith(b"</sheetData>"):
        raise _UnsupportedMarkupError
    validator.Parse(buffer, True)


def _require_match(match: re.Match | None) -> re.Match:
    if match is None:
        raise _UnsupportedMarkupError
    return match


def _iter_xml_rows(
    archive: ZipFile, part: str, decode_cell: Callable[[Element], str | None]
) -> Iterator[Row]:
    """Yield rows using the full XML parser, which handles any markup."""
    row_num, column_index = 0, cache(_column_index)
    for row in _iter_child_elements(archive, part, "{*}worksheet/{*}sheetData"):
        row_num = int(row.get("r", row_num + 1))
        column = -1
        cells = {}
        for cell in row:
            address = cell.get("r")
            column = (
                column_index(address.rstrip("0123456789")) if address else column + 1
            )
            if (text := decode_cell(cell)) is not None:
                cells[column] = text
        yield row_num, cells


def _get_part_paths(archive: ZipFile) -> dict[str, str]:
    """Return the paths of the workbook's parts, keyed by both relationship ID and relationship type."""
    parts = {}
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        path = posixpath.normpath(
            posixpath.join("xl", relationship.get("Target"))
        ).lstrip("/")
        parts[relationship.get("Id")] = parts[
            posixpath.basename(relationship.get("Type"))
        ] = path
    return parts


def _iter_child_elements(archive: ZipFile, part: str, path: str) -> Iterator[Element]:
    """Stream the children of the element at ``path``, removing each from the tree once it is fully parsed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            parser.feed(chunk)
            if (parent := document.find(path)) is not None:
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _extract_rich_text(item: Element) -> str:
    """Return the text of a string item, concatenating rich text runs and skipping phonetic hints."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        nodes = (
            node
            for child in item
            for node in (child if child.tag.endswith("}r") else [child])
        )
        text = "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of cell styles whose number format includes a day or a year."""
    date_format_ids = set(DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dy]",
            _FORMAT_LITERAL.sub("", custom_format.get("formatCode")),
            re.IGNORECASE,
        ):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_styles)
        if style.get("numFmtId") in date_format_ids
    }


def _date_text(days: str, from_1904: bool) -> str:
    try:
        timestamp = (EPOCH_1904 if from_1904 else EPOCH_1900) + timedelta(
            seconds=round(float(days) * 86400)
        )
    except OverflowError:
        return days
    return timestamp.isoformat(" ")


def _format_number(value: str) -> str:
    """Expand integers written in scientific notation, which some programs use for long IDs."""
    return (
        f"{float(value):.0f}" if "E" in value and float(value).is_integer() else value
    )


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index, e.g. A to 0 and AA to 26."""
    return (
        reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)
        - 1
    )
