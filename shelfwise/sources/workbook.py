"""Reading the first sheet of an .xlsx workbook with ``zipfile`` and ``xml.etree``.

Returns the sheet's rows as cell text; what the cells mean is decided by
Spark expressions in the ingest plan.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"^([A-Z]+)")


def _column_index(ref: str | None, fallback: int) -> int:
    m = _COL.match(ref or "")
    if not m:
        return fallback
    n = 0
    for ch in m.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else \
                    posixpath.normpath(posixpath.join("xl", target))
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def sheet_rows(data: bytes | None) -> list[tuple[int, list[str | None]]] | None:
    """``[(sheet_row_number, [cell text or None by column])]``, or None when
    the bytes are not a readable workbook."""
    if not data:
        return None
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    except (zipfile.BadZipFile, KeyError, ET.ParseError, OSError):
        return None
    out = []
    for i, row in enumerate(sheet.iter(f"{{{_NS['m']}}}row")):
        number = int(row.get("r") or i + 1)
        cells: dict[int, str | None] = {}
        for j, c in enumerate(row.findall("m:c", _NS)):
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)] if int(value) < len(shared) else None
            cells[_column_index(c.get("r"), j)] = value
        width = max(cells) + 1 if cells else 0
        out.append((number, [cells.get(k) for k in range(width)]))
    return out
