"""Per-record decoding of archived WARC records (runs inside Arrow batches).

One stored record is one gzip member holding a WARC record: a ``WARC/1.x``
version line, headers, a blank line and a block. For ``response`` records the
block is an HTTP message whose body may use chunked transfer coding and gzip
content coding. Nothing here raises: every failure is reported in the result
so that the calling job turns it into a row.
"""

from __future__ import annotations

import contextlib
import re
import zlib

_STATUS_RE = re.compile(rb"^HTTP/\d(?:\.\d)?\s+(\d{3})")


class DecodeError(Exception):
    pass


def gunzip_member(raw: bytes, allow_trailing: bool = False) -> bytes:
    """Decompress exactly one complete gzip member."""
    d = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        out = d.decompress(raw)
    except zlib.error as e:
        raise DecodeError(f"gzip: {e}") from None
    if not d.eof:
        raise DecodeError("truncated gzip member")
    if d.unused_data and not allow_trailing:
        raise DecodeError("bytes after the gzip member")
    return out


def split_head(data: bytes) -> tuple[bytes, bytes] | None:
    """Split a message at the first blank line (CRLF or bare LF)."""
    i = data.find(b"\r\n\r\n")
    j = data.find(b"\n\n")
    if i < 0 and j < 0:
        return None
    if i >= 0 and (j < 0 or i <= j):
        return data[:i], data[i + 4:]
    return data[:j], data[j + 2:]


def parse_headers(head: bytes) -> tuple[bytes, dict[str, str]]:
    """First line and a dict of headers with lower-cased names (first value wins)."""
    lines = head.replace(b"\r\n", b"\n").split(b"\n")
    headers: dict[str, str] = {}
    for line in lines[1:]:
        name, sep, value = line.partition(b":")
        if not sep:
            continue
        key = name.strip().decode("latin-1").lower()
        if key not in headers:
            headers[key] = value.strip().decode("utf-8", "replace")
    return lines[0], headers


def dechunk(body: bytes) -> bytes:
    """Undo chunked transfer coding; stops at the last chunk or at a malformed size line."""
    out = bytearray()
    pos = 0
    n = len(body)
    while pos < n:
        eol = body.find(b"\n", pos)
        if eol < 0:
            break
        size_text = body[pos:eol].split(b";", 1)[0].strip()
        try:
            size = int(size_text, 16)
        except ValueError:
            raise DecodeError("malformed chunk size") from None
        pos = eol + 1
        if size == 0:
            break
        out += body[pos:pos + size]
        pos += size
        if body[pos:pos + 2] == b"\r\n":
            pos += 2
        elif body[pos:pos + 1] == b"\n":
            pos += 1
    return bytes(out)


_NOTHING = dict.fromkeys(("warc_type", "target_uri", "status", "content_type", "payload", "error", "detail"))


def _decode(data: bytes) -> dict:
    """Decode an uncompressed WARC record."""
    parts = split_head(data)
    if parts is None or not data.startswith(b"WARC/1."):
        raise DecodeError("no WARC header")
    head, block = parts
    first, headers = parse_headers(head)
    if not re.match(rb"^WARC/1\.\d+\s*$", first):
        raise DecodeError("no WARC version line")
    length = headers.get("content-length")
    if length is not None and length.strip().isdigit():
        block = block[: int(length)]
    wtype = headers.get("warc-type")
    out = _NOTHING | {"warc_type": wtype, "target_uri": headers.get("warc-target-uri")}
    if wtype is not None and wtype.lower() == "response":
        http_head, body = split_head(block) or (block, b"")
        status_line, http_headers = parse_headers(http_head)
        m = _STATUS_RE.match(status_line)
        out |= {"status": int(m.group(1)) if m else None, "content_type": http_headers.get("content-type"),
                "payload": plain_body(body, http_headers)}
    return out


def decode_record(raw: bytes | None) -> dict:
    """Decode one stored record.

    Returns ``warc_type``, ``target_uri``, ``status``, ``content_type``,
    ``payload`` and ``error`` (``None`` on success). A member that does not
    decompress completely or lacks the WARC version line gives ``error =
    'decode'``, the reason in ``detail`` and ``None`` elsewhere.
    """
    if raw is None:
        return _NOTHING | {"error": "decode", "detail": "no record bytes"}
    try:
        return _decode(gunzip_member(raw))
    except Exception as e:  # a damaged record must become a row, never a failed task
        detail = str(e) if isinstance(e, DecodeError) else f"{type(e).__name__}: {e}"
        return _NOTHING | {"error": "decode", "detail": detail[:500]}


def decode_range(raw: bytes | None) -> dict:
    """Decode the first response among the records in a byte range, else its first record.

    What follows a whole record does no harm, so a range may end within the next record.
    """
    first = None
    while raw:
        member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            data = member.decompress(raw)
            if not member.eof:
                break
            found = _decode(data)
        except (zlib.error, DecodeError, ValueError):
            break
        if (found["warc_type"] or "").lower() == "response":
            return found
        first, raw = first or found, member.unused_data
    return first or decode_record(raw or None)


def plain_body(body: bytes, headers: dict[str, str]) -> bytes:
    """The body without its codings; archives often keep the headers of a body they stored plain."""
    chunked = "chunked" in (headers.get("transfer-encoding") or "").lower()
    if chunked and re.match(rb"[0-9a-fA-F]+[ \t]*(;[^\n]*)?\r?\n", body):
        with contextlib.suppress(DecodeError):
            body = dechunk(body)
    coding = (headers.get("content-encoding") or "").lower().strip()
    if coding in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
        with contextlib.suppress(DecodeError):
            body = gunzip_member(body, allow_trailing=True)
    return body


def inspect_record(raw: bytes | None) -> tuple[str | None, bool]:
    """WARC-Type of a stored record and whether it is damaged.

    Damaged means the gzip member does not decompress completely or the
    record does not start with a ``WARC/1.x`` version line.
    """
    if raw is None:
        return None, True
    try:
        data = gunzip_member(raw)
    except DecodeError:
        return None, True
    parts = split_head(data)
    if parts is None:
        return None, True
    first, headers = parse_headers(parts[0])
    if not re.match(rb"^WARC/1\.\d+\s*$", first):
        return None, True
    return headers.get("warc-type"), False
