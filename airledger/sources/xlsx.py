"""Read cell values from the first sheet of an .xlsx file. Spark has no reader for the format."""

import io
import posixpath
import re
import zipfile
import zlib
from xml.etree import ElementTree

from airledger.workspace import register_module_by_value

register_module_by_value(__name__)

CellValue = str | float

_RELATIONSHIP_ID = re.compile(r"\{.*relationships\}id")
_COLUMN_LETTERS = re.compile(r"[A-Z]+")
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbook(ValueError):
    """Raised when the content is not a complete, valid .xlsx file."""


def read_first_sheet(content: bytes) -> dict[int, dict[int, CellValue]]:
    """Return the first sheet's non-blank cells, keyed by 1-based row and column number. Empty rows are omitted."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _locate_parts(archive)
            shared_strings = (
                [_join_text_runs(item) for item in _read_xml(archive, strings_part)]
                if strings_part
                else []
            )
            return _parse_cells(_read_xml(archive, sheet_part), shared_strings)
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbook(f"{type(error).__name__}: {error}") from error


def _read_xml(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet and the shared strings. File names do not indicate sheet order."""
    first_sheet = _read_xml(archive, "xl/workbook.xml").findall("{*}sheets/{*}sheet")[0]
    relationship_ids = [
        value
        for name, value in first_sheet.attrib.items()
        if _RELATIONSHIP_ID.fullmatch(name)
    ]
    parts_by_id, strings_part = {}, None
    for relationship in _read_xml(archive, "xl/_rels/workbook.xml.rels"):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    return parts_by_id[relationship_ids[0]], strings_part


def _parse_cells(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> dict[int, dict[int, CellValue]]:
    rows: dict[int, dict[int, CellValue]] = {}
    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        for cell in row:
            column_match = _COLUMN_LETTERS.match(cell.get("r", ""))
            column_number = (
                _column_number(column_match.group())
                if column_match
                else column_number + 1
            )
            value = _parse_cell_value(cell, shared_strings)
            if value != "":
                rows.setdefault(row_number, {})[column_number] = value
    return rows


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> CellValue:
    """Return a cell's numeric or text value, or an empty string if it is blank."""
    cell_type = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}is"):
            return _join_text_runs(child)
        if child.tag.endswith("}v") and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return float(child.text) if cell_type == "n" else child.text
    return ""


def _join_text_runs(element: ElementTree.Element) -> str:
    """Concatenate a string's rich text runs, excluding phonetic hints."""
    text = "".join(
        run.text or "" for run in element.findall("{*}t") + element.findall("{*}r/{*}t")
    )
    unescaped = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
