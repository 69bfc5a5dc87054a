"""Decode HTML from archived HTTP responses, which crawlers store as sent: chunked, compressed and in any charset."""

import codecs
import gzip
import re
import zlib
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract,
    when,
)

from tallylake.functions.columns import named
from tallylake.llm.arrays import CHUNK_BYTES, ROW_OVERHEAD_BYTES, iter_row_chunks
from tallylake.sources.shipping import ship_package

PAGE_FIELDS = ("capture_id", "url", "html", "problem")
HTML_TYPES = ("text/html", "application/xhtml+xml")

BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode pages that declare one of these charsets using its superset.
ENCODING_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}

_CHUNK_HEADER = re.compile(rb"\s*([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_PRESCAN_BYTES = 1024
_GZIP_MAGIC = b"\x1f\x8b"


class UnreadableBodyError(ValueError):
    """Raised when a response body cannot be decoded. The message is written to the ``problem`` column."""


def extract_html_pages(captures: DataFrame, max_bytes: int = 256 << 20) -> DataFrame:
    """Decode the captures that have a 2xx status and an HTML or missing content type.

    Returns only ``capture_id``, ``url``, ``html`` and ``problem``. Pages are never truncated: if one cannot be fully
    decoded, ``html`` is null and ``problem`` is ``no_payload``, ``damaged``, ``unknown_encoding`` or ``too_large``
    (the decompressed size exceeds ``max_bytes``). Duplicate rows are preserved, and no shuffle is required.
    """
    ship_package(captures.sparkSession)
    schema = pa.schema([(name, pa.string()) for name in PAGE_FIELDS])

    def decode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_row_chunks(batch, "body", CHUNK_BYTES)
        )
        pages, buffered_size = [], 0
        for page in (page for chunk in chunks for page in chunk.to_pylist()):
            body = page.pop("body")
            try:
                if not page["problem"]:
                    page["html"] = decode_text(
                        decode_body(body, page["codings"], max_bytes),
                        page["content_type"],
                    )
            except UnreadableBodyError as error:
                page["problem"] = str(error)
            pages.append(page)
            buffered_size += ROW_OVERHEAD_BYTES + len(page.get("html", ""))
            if buffered_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    media_type = lower(regexp_extract(_get_header("content-type"), r"^[^\s;,]*", 0))
    html_df = captures.filter(
        col("response.first_line").rlike(r"^\S+ +2\d\d\b")
        & media_type.isin("", *HTML_TYPES)
    )
    columns = named(
        url="target_uri",
        body=coalesce("response.payload", lit(b"")),
        problem=when(isnull("response.payload"), "no_payload"),
        codings=concat_ws(
            ",", _get_header("content-encoding"), _get_header("transfer-encoding")
        ),
        content_type=_get_header("content-type"),
    )
    schema_ddl = ", ".join(f"{name} string" for name in PAGE_FIELDS)
    return html_df.select("capture_id", *columns).mapInArrow(decode_pages, schema_ddl)


def decode_body(body: bytes, encodings: str, max_bytes: int) -> bytes:
    """Decode the listed content and transfer encodings in reverse order.

    Some crawlers store the decoded body with the original headers, so an encoding is skipped if the body does not
    start with the expected magic bytes or chunk header.
    """
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if encoding == "chunked":
            body = _decode_chunked(body) if _CHUNK_HEADER.match(body) else body
        elif body and encoding not in ("identity", "none"):
            try:
                body = _decompress(body, encoding, max_bytes + 1)
            except (
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
                zstandard.ZstdError,
            ) as error:
                raise UnreadableBodyError("damaged") from error
            if len(body) > max_bytes:
                raise UnreadableBodyError("too_large")
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the first usable charset of: BOM, header, ``meta`` tag, UTF-8. Invalid bytes become U+FFFD."""
    bom_charsets = [
        charset for bom, charset in BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    meta_charsets = re.findall(
        rf"<meta\s[^>]*?{_CHARSET_PATTERN}",
        body[:_PRESCAN_BYTES].decode("latin-1"),
        re.IGNORECASE,
    )
    # If the meta tag is readable as single-byte text, the page cannot actually be UTF-16 or UTF-32.
    meta_charsets = [
        label
        for label in meta_charsets
        if not re.match("utf-?(16|32)", label, re.IGNORECASE)
    ]
    for label in (
        *bom_charsets,
        *re.findall(_CHARSET_PATTERN, content_type, re.IGNORECASE),
        *meta_charsets,
    ):
        try:
            charset = codecs.lookup(label).name
            # Some codecs can produce lone surrogates, which are invalid in Spark strings.
            return (
                body.decode(ENCODING_SUPERSETS.get(charset, charset), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace")


def _get_header(name: str) -> Column:
    """Return the comma-separated values of a response header, or an empty string if it is missing."""
    return concat_ws(
        ",", F.filter("response.fields", lambda field: field["name"] == name)["value"]
    )


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        size = int(header[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = header.end() + size
        chunks.append(body[header.end() : position])
    raise UnreadableBodyError("damaged")


def _decompress(body: bytes, encoding: str, limit: int) -> bytes:
    """Decompress the body, stopping after ``limit`` bytes of output."""
    if encoding in ("gzip", "x-gzip"):
        return (
            gzip.open(BytesIO(body)).read(limit)
            if body.startswith(_GZIP_MAGIC)
            else body
        )
    if encoding == "deflate":
        # Servers send deflate both with and without the zlib wrapper.
        has_zlib_header = (
            body[0] & 15 == zlib.DEFLATED and int.from_bytes(body[:2]) % 31 == 0
        )
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
        )
        decompressed = decompressor.decompress(body, limit)
    elif encoding == "zstd":
        if not body.startswith(zstandard.FRAME_HEADER):
            return body
        # The zstd decompressor has no output limit, so feed it small slices that each expand to a few MB at most.
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        decompressed = bytearray()
        for start in range(0, len(body), 128):
            if decompressor.eof or len(decompressed) >= limit:
                break
            decompressed += decompressor.decompress(body[start : start + 128])
    else:
        raise UnreadableBodyError("unknown_encoding")
    if not decompressor.eof and len(decompressed) < limit:
        raise UnreadableBodyError("damaged")
    return bytes(decompressed[:limit])
