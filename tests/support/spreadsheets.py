"""Helpers for building minimal .xlsx files."""

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_population_workbook(
    header: Sequence, *rows: Sequence, shared_strings: bool = True
) -> bytes:
    """Build a workbook with title rows, a header, data rows and a footer in its first tab. ``None`` is a blank cell."""
    return make_workbook(
        [
            ["Residents"],
            ["Final figures"],
            [],
            header,
            *rows,
            ["Source"],
            [None, "Total"],
        ],
        shared_strings,
    )


def make_workbook(rows: Sequence[Sequence], shared_strings: bool = True) -> bytes:
    """Build a workbook whose first tab is stored as ``sheet2.xml``, with each string split into two rich text runs."""
    strings: list[str] = []

    def render_cell(address: str, value: str | float) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f'<r><t xml:space="preserve">{escape(part)}</t></r>'
            for part in (value[:2], value[2:])
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    sheet_xml = ""
    for row_number, values in enumerate(rows, start=1):
        cells = [
            render_cell(f"{_column_letters(col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
            if value is not None
        ]
        sheet_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    parts = {
        "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>
            <sheet name="Data" sheetId="2" r:id="first"/><sheet name="Scratch" sheetId="1" r:id="second"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="second" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="first" Type="{_RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="texts" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _column_letters(col_index: int) -> str:
    return (_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )
