"""A small XLSX writer for tests: inline or shared strings, numbers, dates and booleans."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def _cell(value, col: int, row: int, shared: dict[str, int] | None, epoch: dt.datetime) -> str:
    ref = _ref(col, row)
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value!r}</v></c>'
    if isinstance(value, dt.datetime):
        days = (value - epoch).total_seconds() / 86400
        return f'<c r="{ref}" s="1"><v>{days!r}</v></c>'
    text = escape(str(value))
    space = ' xml:space="preserve"' if str(value) != str(value).strip() else ""
    if shared is not None:
        idx = shared.setdefault(str(value), len(shared))
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t{space}>{text}</t></is></c>'


def workbook_bytes(sheets, shared_strings: bool = False, date1904: bool = False) -> bytes:
    """``sheets`` is a list of (name, rows); each row a list of cell values (None for no cell)."""
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    shared: dict[str, int] | None = {} if shared_strings else None
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        sheet_entries, rels = [], []
        for i, (name, rows) in enumerate(sheets, start=1):
            body = "".join(
                f'<row r="{r}">' + "".join(_cell(v, c, r, shared, epoch) for c, v in enumerate(row)) + "</row>"
                for r, row in enumerate(rows, start=1)
            )
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{_NS}"><sheetData>{body}</sheetData></worksheet>')
            sheet_entries.append(f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(
                f'<Relationship Id="rId{i}" Type="{_R}/worksheet" Target="worksheets/sheet{i}.xml"/>'
            )
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_NS}" xmlns:r="{_R}">{pr}<sheets>{"".join(sheet_entries)}</sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(rels)
            + "</Relationships>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{_NS}"><numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/>'
            '</numFmts><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        if shared is not None:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_NS}">{items}</sst>')
    return buf.getvalue()
