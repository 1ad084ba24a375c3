"""Derived WARC records: linked metadata and plain text for archived HTTP responses."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.llm.html import Page

_SCHEMA = pa.schema({name: pa.string() for name in ("record_id", "warc_type", "refers_to", "target_uri", "warc_date", "content_type")}
                    | {"source_headers": pa.map_(pa.string(), pa.string()), "source_digest": pa.string(), "block_digest": pa.string(),
                       "content_length": pa.int64(), "header": pa.string(), "block": pa.string()})


#: The line before each chunk of a body.
CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
#: Window bits by which zlib reads a coding: gzip and zlib headers, then bare deflate data, which some servers send.
WINDOWS = {"gzip": (47,), "x-gzip": (47,), "deflate": (47, -15)}


def digest(data: bytes) -> str:
    """A digest as WARC headers state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(payload: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, header fields (names in lower case, repeated ones joined by commas) and body of an HTTP response."""
    if not payload.startswith(b"HTTP/"):
        return "", {}, payload
    head, _, body = payload.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            key = name.strip().lower()
            fields[key] = f"{fields[key]}, {value.strip()}" if key in fields else value.strip()
    return status, fields, body


def unchunked(body: bytes) -> bytes:
    """The data of a body in chunks; archives may hold it joined already, and then it stays as it is."""
    at, data = 0, []
    while size := CHUNK.match(body, at):
        start, length = size.end(), int(size[1], 16)
        if not length:
            return b"".join(data)
        data.append(body[start:start + length])
        at = start + length + 2
    return b"".join(data) if data and at >= len(body) else body


def inflated(body: bytes, windows: tuple[int, ...]) -> bytes:
    """Data of gzip members or a zlib or bare deflate stream, as far as it is whole; other bytes stay as they are."""
    for window in windows:
        data, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                data.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            if not data:
                continue
        return b"".join(data)
    return body


def plain_body(fields: dict[str, str], body: bytes) -> bytes | None:
    """The body without its transfer and content codings; None where one of them can't be read."""
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding") for c in fields.get(name, "").split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in WINDOWS:
            body = inflated(body, WINDOWS[coding])
        elif coding == "zstd":
            try:
                body = zstandard.ZstdDecompressor().decompressobj(read_across_frames=True).decompress(body)
            except zstandard.ZstdError:
                return None
        elif coding not in ("", "identity"):
            return None
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The text of a body: by its byte order mark, the charset of its content type, the one a page names at its start, or UTF-8."""
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type, re.I)
    inside = re.search(rb"<(?:meta|\?xml)[^>]*?(?:charset|encoding)\s*=\s*[\"']?\s*([\w.:-]+)", body[:4096], re.I)
    marks = {b"\xef\xbb\xbf": "utf-8-sig", b"\xff\xfe": "utf-16", b"\xfe\xff": "utf-16"}
    marked = next((charset for mark, charset in marks.items() if body.startswith(mark)), None)
    try:
        return body.decode(marked or (named[1] if named else inside[1].decode("latin-1") if inside else "utf-8"), "replace")
    except (LookupError, ValueError):  # no such charset, or none for texts
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict, content_type: str, fields: dict[str, str], source_digest: str, block: str) -> dict:
    data = block.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>"
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": source["record_id"], "WARC-Target-URI": source["target_uri"],
             "WARC-Date": source["warc_date"], "WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": len(data)}
    header = "WARC/1.0\r\n" + "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in named.items() if v is not None) + "\r\n"
    return {"record_id": record_id, "warc_type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "warc_date": source["warc_date"], "content_type": content_type, "source_headers": list(fields.items()), "source_digest": source_digest,
            "block_digest": named["WARC-Block-Digest"], "content_length": len(data), "header": header, "block": block}


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 200):
            out = []
            for source in batch.slice(at, 200).to_pylist():
                status, fields, body = http_parts(source["payload"] or b"")
                content_type = fields.get("content-type", "text/html")
                kind, plain = content_type.partition(";")[0].strip().lower(), plain_body(fields, body)
                text = None if plain is None else decoded(plain, content_type)
                page = Page(text) if text is not None and "html" in kind else None
                found = digest(body)
                facts = {"status": status, "headers": fields, "payload_digest": found, "payload_length": len(body),
                         "title": page.title if page else None, "links": page.links if page else []}
                out.append(_record("metadata", source, "application/json", fields, found, json.dumps(facts, ensure_ascii=False)))
                if page or (text is not None and kind.startswith("text/")):
                    out.append(_record("conversion", source, "text/plain", fields, found, "\n".join(t for _, t in page.blocks) if page else text))
            yield pa.RecordBatch.from_pylist(out, _SCHEMA)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata record for each archived response, and a plain-text conversion record where it is text.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (strings) and
    ``payload`` (binary: the HTTP response). Both records refer to the response
    by its id and carry its HTTP header fields and the digest of its body;
    their own ids follow from the source's, so a repeated run or row gives the
    same records. ``header`` and ``block`` together are the record as written to
    a WARC file. A null or empty payload gives an empty text; a payload without
    an HTTP header is all body; other columns are left out. Chunked bodies and
    those packed by gzip, deflate or zstd are unpacked for the text, while the
    digest is that of the body as archived; a body in another coding gets no
    conversion record.
    """
    rows = responses.select("record_id", "target_uri", "warc_date", F.col("payload").cast("binary").alias("payload"))
    return rows.mapInArrow(_derive, from_arrow_schema(_SCHEMA))
