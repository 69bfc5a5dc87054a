"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import Any
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f<>]")
_HEADER_FIELD = re.compile(
    r"^([^:\s]+):[ \t]*([^\r\n]*(?:\r?\n[ \t][^\r\n]*)*)", re.MULTILINE
)
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def escape_header_uri(url: str) -> str:
    """Percent-encode the URL characters that would break a header line."""
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def format_fields(fields: dict[str, Any]) -> bytes:
    """Serialize fields as ``name: value`` lines, omitting None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def format_record(header: dict[str, Any], block: bytes) -> bytes:
    return (
        b"WARC/1.1\r\n"
        + format_fields(header | {"Content-Length": len(block)})
        + b"\r\n"
        + block
        + RECORD_END
    )


def parse_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse ``name: value`` lines, lowercasing names and unfolding continuation lines."""
    fields = _HEADER_FIELD.findall(lines.decode(errors="replace"))
    return [
        (
            name.lower(),
            (_LINE_CONTINUATION.sub(" ", value) if "\n" in value else value).rstrip(
                " \t"
            ),
        )
        for name, value in fields
    ]


def parse_records(chunks: Iterable[bytes]) -> Iterator[dict[str, Any]]:
    """Parse the records of one archive that has been split into chunks on ``RECORD_END``.

    A content block can contain the delimiter, so it is reassembled using its ``Content-Length``. Malformed bytes
    and truncated records yield a row of type ``damaged``, and parsing resumes at the next header.
    """
    chunk_iter, was_damaged = iter(chunks), False
    chunk = next(chunk_iter, None)
    while chunk is not None:
        fields = parse_fields(chunk) if chunk.lstrip().startswith(b"WARC/") else []
        raw_length = dict(fields).get("content-length", "")
        length = int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None
        block = b"" if length is None else _read_block(chunk_iter, length)
        is_blank = not chunk.strip()
        chunk = next(chunk_iter, None)
        lookahead = b"" if chunk is None else chunk[:2] + RECORD_END
        if block and (block[length:] + lookahead).startswith(RECORD_END):
            yield _build_record(fields, block[:length])
            was_damaged = False
        elif fields or not (was_damaged or is_blank):
            yield {
                "record_type": "damaged",
                "record_id": dict(fields).get("warc-record-id"),
                "concurrent_to": [],
            }
            was_damaged = True


def _read_block(chunks: Iterator[bytes], length: int) -> bytes:
    """Read a content block and at least half of its delimiter, which matches two bytes early after a trailing CRLF."""
    parts, remaining_bytes = [], length + 2
    while remaining_bytes > 0 and (chunk := next(chunks, None)) is not None:
        parts += chunk, RECORD_END
        remaining_bytes -= len(chunk) + len(RECORD_END)
    return b"".join(parts)


def _build_record(fields: list[tuple[str, str]], block: bytes) -> dict[str, Any]:
    header = dict(fields)
    record = {
        "record_type": header.get("warc-type"),
        "record_id": header.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "target_uri": header.get("warc-target-uri", "").strip("<>") or None,
        "date": header.get("warc-date"),
    }
    content_type = header.get("content-type", "")
    if content_type.startswith("application/warc-fields"):
        return record | {"fields": parse_fields(block)}
    if content_type.startswith("application/http"):
        http_head, _, block = block.partition(RECORD_END)
        first_line, _, header_lines = http_head.partition(b"\r\n")
        record |= {
            "first_line": first_line.decode(errors="replace"),
            "fields": parse_fields(header_lines),
        }
    if not block and record["record_type"] in ("request", "revisit"):
        return record
    return record | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": payload_digest(block),
    }
