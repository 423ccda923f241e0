"""Render sale lines as the report documents shops send (mail with HTML
tables or workbooks, portal pages), so ingestion can be tested by round
trip.  All shops, products and addresses here are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from email.mime.application import MIMEApplication
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText


def mail_bytes(sender: str, subject: str, html: str | None,
               attachments: list[tuple[str, bytes]] = (), charset: str = "utf-8") -> bytes:
    msg = MIMEMultipart("mixed")
    msg["From"] = f"Shop <{sender}>"
    msg["To"] = "inbox@example.test"
    msg["Subject"] = subject
    if html is not None:
        msg.attach(MIMEText(html, "html", charset))
    for name, content in attachments:
        part = MIMEApplication(content)
        part.add_header("Content-Disposition", "attachment", filename=("utf-8", "", name))
        msg.attach(part)
    return msg.as_bytes()


def filler_tables(n: int, nested_every: int = 2) -> str:
    out = []
    count = 0
    i = 0
    while count < n:
        if i % nested_every == 0 and count + 2 <= n:
            out.append(f"<table class='layout'><tr><td>Block {i}<table><tr><td>&nbsp;</td>"
                       "</tr></table></td></tr></table>")
            count += 2
        else:
            out.append(f"<table class='layout'><tr><td>Block {i}</td></tr></table>")
            count += 1
        i += 1
    return "\n".join(out)


def row(*cells: str, cls: str | None = None) -> str:
    attr = f' class="{cls}"' if cls else ""
    return "<tr>\n" + "\n".join(f"<td{attr}>{c}</td>" for c in cells) + "\n</tr>"


def sectioned_html(body_rows: list[str], tables_before: int = 9) -> str:
    header = [row("Report"), row("Period"), row("Item", "Code", "Qty", "Sum"), row("")]
    return ("<html><body>" + filler_tables(tables_before) + "\n<table class='report'>\n"
            + "\n".join(header + body_rows + [row("Total")]) + "\n</table></body></html>")


def daily_html(date_text: str, body_rows: list[str]) -> str:
    header = [row("Report"), row("Agent"), row("Store"), row("Item", "Qty", "Price", "Sum")]
    return ("<html><body>" + filler_tables(3, nested_every=99) + "\n<table class='report'>\n"
            + "\n".join(header + [row(date_text, cls="R7C0")] + body_rows + [row("Total")])
            + "\n</table></body></html>")


def daily_item(name: str, cells: list[str], marker: str | None) -> str:
    tds = [f'<td class="R8C0">{name}</td>'] + [
        f'<td class="{marker}">{c}</td>' if marker else f"<td>{c}</td>" for c in cells]
    return "<tr>\n" + "\n".join(tds) + "\n</tr>"


def portal_html(items: list[list[str]]) -> str:
    rows = ["<tr><th>No</th><th>Code</th><th>Item</th><th>Qty</th><th>Price</th><th>Sum</th>"]
    rows += ["<tr>\n" + "\n".join(f"<td>{c}</td>" for c in it) for it in items]
    rows += ["<tr>\n<td>Total</td>\n<td></td>"]
    return ("<html><body><nav><table><tr><td>menu</td></tr></table></nav>\n"
            '<table class="table table-bordered" id="rows">\n' + "\n".join(rows)
            + "\n</table></body></html>")


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def xlsx_bytes(rows: list[list]) -> bytes:
    """A one-sheet workbook; ``rows`` start at sheet row 1, column A."""
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values))
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Type="t" '
                   'Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>{"".join(sheet_rows)}</sheetData>'
                   "</worksheet>")
    return buf.getvalue()
