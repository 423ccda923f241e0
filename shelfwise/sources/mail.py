"""Decoding landed mail (RFC 822 bytes) on executors with the stdlib ``email``.

Only per-message decoding runs in Python; selecting, joining and parsing
the decoded reports is done by Spark.  The fast ``compat32`` parser is used
and encoded words, transfer encodings and charsets are decoded explicitly.
A malformed message never fails the job: it decodes to a row with null HTML
and no attachments.
"""

from __future__ import annotations

import email
import email.policy
from email.header import decode_header, make_header
from email.utils import parseaddr


def _message(raw: bytes):
    return email.message_from_bytes(raw, policy=email.policy.compat32)


def _decoded(value) -> str | None:
    if value is None:
        return None
    try:
        return str(make_header(decode_header(str(value))))
    except Exception:
        return str(value)


def _attachment_name(part) -> str | None:
    try:
        return _decoded(part.get_filename())
    except Exception:
        return None


def header_fields(raw: bytes | None) -> tuple[str | None, str | None, bool]:
    """(sender address lower-cased, decoded subject, has an attachment)."""
    if raw is None:
        return None, None, False
    try:
        msg = _message(raw)
        from_header = msg.get("From")
        sender = parseaddr(str(from_header))[1].lower() if from_header else ""
        subject = _decoded(msg.get("Subject"))
        has_attachment = any(not p.is_multipart() and _attachment_name(p)
                             for p in msg.walk())
        return sender or None, subject, has_attachment
    except Exception:
        return None, None, False


def _part_text(part) -> str:
    payload = part.get_payload(decode=True) or b""
    charset = part.get_content_charset() or "utf-8"
    try:
        return payload.decode(charset, errors="replace")
    except LookupError:
        return payload.decode("utf-8", errors="replace")


def body_fields(raw: bytes | None) -> tuple[str | None, list[tuple[str, bytes]]]:
    """(first text/html part as text or None, [(filename, bytes)] in message order)."""
    if raw is None:
        return None, []
    try:
        msg = _message(raw)
        html = None
        attachments = []
        for part in msg.walk():
            if part.is_multipart():
                continue
            if html is None and part.get_content_type() == "text/html":
                html = _part_text(part)
            filename = _attachment_name(part)
            if filename:
                attachments.append((filename, part.get_payload(decode=True) or b""))
        return html, attachments
    except Exception:
        return None, []
