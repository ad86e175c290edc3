"""Metadata and plain-text records derived from archived web responses.

Every response gives a ``metadata`` record that refers to it, with the headers
it came with and its digest.  Responses that hold text also give a
``conversion`` record with the text of their page; the encodings that the
headers name are undone first.  Record ids follow from the response's id, so a task that runs again
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_SCHEMA = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
                 "content_type string, block_digest string, source_digest string, block binary, record binary")

# Where parts that a browser doesn't show begin and end.
_HIDDEN = re.compile(r"<(!--|(?:script|style|template|noscript|head)\b)", re.I)
_SHOWN = re.compile(r"(--)>|</(script|style|template|noscript|head)\s*>", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|header|footer|nav|main|"
                    r"blockquote|pre|title|hr|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
# Bytes that text doesn't hold.
_BINARY = re.compile(rb"[\x00-\x08\x0b\x0e-\x1a\x1c-\x1f]")
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """A WARC digest field: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, white space collapsed.

    The time grows with the page's length only, however many tags are left open.
    """
    page = _without_hidden(page)
    end = page.rfind(">") + 1  # no tag can begin behind the last one's end
    page = _TAG.sub("", _BREAK.sub("\n", page[:end])) + page[end:]
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def _without_hidden(page: str) -> str:
    """A page without comments, scripts and the like; parts that never end stay."""
    ends: dict[str, list[tuple[int, int]]] = {}
    for end in _SHOWN.finditer(page):
        ends.setdefault((end[1] or end[2]).lower(), []).append(end.span())
    out, at = [], 0
    for start in _HIDDEN.finditer(page):
        own = ends.get(start[1].lower().removeprefix("!"), [])
        after = bisect_left(own, (start.end(),))
        if start.start() >= at and after < len(own):
            out += [page[at:start.start()], " "]
            at = own[after][1]
    return "".join([*out, page[at:]])


def split_response(block: bytes) -> tuple[str, bytes]:
    """HTTP headers and payload of a response; without an empty line, all is payload."""
    head, found, payload = block.partition(b"\r\n\r\n")
    return (head.decode("latin-1"), payload) if found else ("", block)


def header_values(headers: str, name: str) -> list[str]:
    """The values of a header field in lower case, split at commas."""
    lines = re.findall(rf"^{name}[ \t]*:([^\r\n]*)", headers, re.I | re.M)
    return [v for line in lines for x in line.split(",") if (v := x.strip().lower())]


def join_chunks(data: bytes) -> bytes:
    """The payload of a chunked transfer, as far as it goes; data that isn't chunked stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(data[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) or data


def _inflate(data: bytes, wbits: int) -> bytes:
    out = []
    while data:
        reader = zlib.decompressobj(wbits)
        try:
            for at in range(0, len(data), 4096):
                out.append(reader.decompress(data[at:at + 4096]))
                if reader.eof:
                    break
        except zlib.error:
            break
        data = reader.unused_data + data[at + 4096:] if reader.eof else b""
    return b"".join(out)


def decompress(data: bytes, coding: str) -> bytes:
    """Data without one content coding, as far as it can be read; empty if it can't."""
    if coding in ("gzip", "x-gzip"):
        return _inflate(data, zlib.MAX_WBITS | 16)
    if coding == "deflate":  # with the header of zlib, or without as some servers send it
        return _inflate(data, zlib.MAX_WBITS) or _inflate(data, -zlib.MAX_WBITS)
    out = b""
    if coding in ("br", "zstd"):
        for step in (4096, 1):  # the end of a broken stream can only be read in single bytes
            got = []
            try:
                with pa.CompressedInputStream(pa.BufferReader(data), "brotli" if coding == "br" else coding) as stream:
                    got.append(stream.read(len(out)))
                    while piece := stream.read(step):
                        got.append(piece)
                return b"".join(got)
            except OSError:
                out = b"".join(got)
    return out


def response_text(headers: str, payload: bytes) -> str | None:
    """The text of a response, or None if it holds none.

    Chunks are joined and gzip, deflate, br and zstd are unpacked.  Payload
    that isn't encoded as its headers say is taken as it stands.  Tags are
    removed from HTML and XML, also where no type is given; other text types
    and JSON stay as they are.  Every other type holds no text, nor does
    payload with control bytes that has no type or can't be unpacked.
    """
    codings = [*header_values(headers, "Content-Encoding"), *header_values(headers, "Transfer-Encoding")]
    kind = (header_values(headers, "Content-Type") or [""])[0].split(";")[0].strip()
    sure = bool(kind)
    for coding in reversed(codings):
        if coding == "chunked":
            payload = join_chunks(payload)
        elif coding != "identity" and payload:
            plain = decompress(payload, coding)
            sure, payload = sure and bool(plain), plain or payload
    markup = not kind or kind.endswith(("html", "xml"))
    if not (markup or kind.startswith("text/") or kind.endswith(("json", "javascript"))):
        return None
    if not sure and _BINARY.search(payload[:1024]):
        return None
    charset = _CHARSET.search(headers) or markup and _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return page_text(text) if markup else text


def record_bytes(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC 1.1 record as it stands in a file; fields without a value are left out."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _derived(source: dict, kind: str, content_type: str, block: bytes, payload: str) -> dict:
    own = uuid.uuid5(uuid.NAMESPACE_URL, f"{source['record_id']} {source['target_uri']} {payload} {kind}")
    row = {"record_id": f"<urn:uuid:{own}>", "warc_type": kind, "refers_to": source["record_id"],
           "target_uri": source["target_uri"], "warc_date": source["warc_date"], "content_type": content_type,
           "block_digest": digest(block), "source_digest": payload, "block": block}
    row["record"] = record_bytes({
        "WARC-Type": kind, "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"],
        "WARC-Target-URI": row["target_uri"], "WARC-Date": row["warc_date"], "Content-Type": content_type,
        "WARC-Block-Digest": row["block_digest"], "Content-Length": str(len(block))}, block)
    return row


def derive(source: dict) -> Iterator[dict]:
    """The metadata record of one response, and its conversion record if it holds text."""
    headers, payload = split_response(source["block"] or b"")
    own = digest(payload)
    fields = [f"source-payload-digest: {own}", f"source-length: {len(payload)}",
              *(f"source-header: {line}" for line in headers.split("\r\n") if line)]
    yield _derived(source, "metadata", "application/warc-fields", "".join(f"{x}\r\n" for x in fields).encode(), own)
    text = response_text(headers, payload)
    if text is not None:
        yield _derived(source, "conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"), own)


def derivative_records(responses: DataFrame) -> DataFrame:
    """The records of every response, in the columns of ``RECORD_SCHEMA``.

    Responses with text give two, ``metadata`` and ``conversion``.  Images and
    other types without text give ``metadata`` only; ``response_text`` tells
    which these are.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (all text)
    and ``block``, the HTTP response in full.  A NULL or empty block gives
    records of an empty page, and fields that are NULL are left out of the
    record.  Repeated responses give repeated records.  ``record`` holds the
    bytes to append to a WARC file.
    """
    schema = pa.schema([(n, pa.binary() if n in ("block", "record") else pa.string())
                        for n in (x.split()[0] for x in RECORD_SCHEMA.split(", "))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500).to_pylist()
                yield pa.RecordBatch.from_pylist([r for row in rows for r in derive(row)], schema)

    return responses.select(*(F.col(c).cast("string") for c in ("record_id", "target_uri", "warc_date")),
                            F.col("block").cast("binary")).mapInArrow(convert, RECORD_SCHEMA)
