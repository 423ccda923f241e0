"""Picking one table out of an HTML report and splitting it into rows.

Tables are numbered in document order with nested tables counted.  A row
belongs to the innermost table that is open when its ``<tr>`` starts, so
rows of nested tables never leak into the report table; ``<tr>``, ``<td>``
and ``<th>`` may be left unclosed, as report generators often do.

Most reports are plain markup, which one regular expression splits into tags and
text several times faster than ``HTMLParser``; all others go through the parser.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

_WS = re.compile(r"\s+")

# A tag whose attributes are all in double quotes, and such an attribute.
_TAG = re.compile(r'<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\r\n\f]+[a-zA-Z-]+="[^"<>]*")*)[ \t\r\n\f]*>')
_ATTRIBUTE = re.compile(r'([a-zA-Z-]+)="([^"]*)"')
_TABLE_TAGS = {"table", "tr", "td", "th"}
# Elements whose content is not read as markup.
_RAW_TAGS = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes", "noscript",
             "plaintext", "svg", "math"}


def clean_cell(text: str) -> str:
    """Collapse runs of any Unicode white space (no-break space too) and trim."""
    return _WS.sub(" ", text).strip()


class _TableScanner(HTMLParser):
    def __init__(self, position: int | None, table_id: str | None, table_class: str | None):
        super().__init__(convert_charrefs=True)
        self.position, self.table_id, self.table_class = position, table_id, table_class
        self.count = 0
        self.stack: list[dict] = []
        self.rows: list | None = None

    def _wanted(self, index: int, attrs: dict) -> bool:
        if self.rows is not None:
            return False
        if self.position is not None:
            return index == self.position
        return (attrs.get("id") == self.table_id
                and clean_cell(attrs.get("class") or "") == self.table_class)

    @staticmethod
    def _close_cell(t: dict) -> None:
        if t["cell"] is not None:
            parts, cls = t["cell"]
            t["row"].append((clean_cell("".join(parts)), cls))
            t["cell"] = None

    def _close_row(self, t: dict) -> None:
        self._close_cell(t)
        if t["row"] is not None:
            t["rows"].append(t["row"])
            t["row"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            wanted = self._wanted(self.count, dict(attrs))
            self.stack.append({"wanted": wanted, "rows": [], "row": None, "cell": None})
            self.count += 1
            return
        if not self.stack or not self.stack[-1]["wanted"]:
            return
        t = self.stack[-1]
        if tag == "tr":
            self._close_row(t)
            t["row"] = []
        elif tag in ("td", "th"):
            if t["row"] is None:
                t["row"] = []
            self._close_cell(t)
            t["cell"] = ([], dict(attrs).get("class"))

    def handle_endtag(self, tag):
        if not self.stack:
            return
        t = self.stack[-1]
        if tag == "table":
            self.stack.pop()
            if t["wanted"]:
                self._close_row(t)
                self.rows = t["rows"]
        elif t["wanted"] and tag in ("td", "th"):
            self._close_cell(t)
        elif t["wanted"] and tag == "tr":
            self._close_row(t)

    def handle_data(self, data):
        for t in self.stack:
            if t["wanted"] and t["cell"] is not None:
                t["cell"][0].append(data)

    def read(self, html: str) -> None:
        parts = _TAG.split(html)
        names = [name.lower() for name in parts[2::4]]
        if len(names) != html.count("<") or not _RAW_TAGS.isdisjoint(names):
            self.feed(html)
            return
        for slash, name, attributes, text in zip(parts[1::4], names, parts[3::4], parts[4::4]):
            if name in _TABLE_TAGS:
                if slash:
                    self.handle_endtag(name)
                else:
                    self.handle_starttag(name, [(k.lower(), unescape(v)) for k, v in _ATTRIBUTE.findall(attributes)]
                                         if attributes else [])
            if text and self.stack:
                self.handle_data(unescape(text) if "&" in text else text)

    def finish(self):
        self.close()
        while self.stack:
            t = self.stack.pop()
            if t["wanted"]:
                self._close_row(t)
                self.rows = t["rows"]


def report_table(html: str | None, position: int | None = None, table_id: str | None = None,
                 table_class: str | None = None) -> tuple[int, list | None]:
    """Count all tables and return the wanted table's rows.

    The wanted table is the one at 0-based ``position`` in document order, or
    else the first with the given ``id`` and ``class``.  Returns
    ``(table_count, rows)`` where ``rows`` is ``None`` when there is no such
    table, else a list of rows, each a list of ``(cell_text, class)``.
    """
    if html is None:
        return 0, None
    scanner = _TableScanner(position, table_id, table_class)
    try:
        scanner.read(html)
        scanner.finish()
    except Exception:
        return scanner.count, scanner.rows
    return scanner.count, scanner.rows
