"""Response bodies by their round trip. The pages, and the damage done to some, are made up for the tests."""

import codecs
import gzip
import zlib

import pytest
import zstandard

from tallylake.llm.http_bodies import (
    UnreadableBodyError,
    decode_text,
    extract_html_pages,
    decode_body,
)
from tallylake.llm.warc_format import format_fields, format_record
from tallylake.llm.warc_reader import assemble_captures, read_records
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import with_conflicting_columns

PAGE = "".join(f"<p>café “{number}”</p>\r\n\r\n" for number in range(300))
BODY = PAGE.encode()


def chunked(body: bytes, size: int = 100) -> bytes:
    parts = [body[start : start + size] for start in range(0, len(body), size)]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(part), part) for part in parts)
        + b"0\r\nTrailer: x\r\n\r\n"
    )


ENCODED_BODIES = [
    ("chunked", chunked(BODY)),
    ("GZip", gzip.compress(BODY)),
    ("gzip", gzip.compress(BODY[:9]) + gzip.compress(BODY[9:])),
    ("gzip, chunked", chunked(gzip.compress(BODY))),
    ("deflate", zlib.compress(BODY)),
    ("deflate", zlib.compress(BODY, wbits=-15)),
    ("zstd", zstandard.compress(BODY)),
]


@pytest.mark.parametrize(
    ("codings", "packed"),
    ENCODED_BODIES,
    ids=[codings for codings, _ in ENCODED_BODIES],
)
def test_a_body_comes_back_whole_or_not_at_all(codings, packed):
    assert decode_body(packed, codings, len(BODY)) == BODY
    assert decode_body(b"", codings, len(BODY)) == b""
    with pytest.raises(UnreadableBodyError, match="damaged"):
        decode_body(packed[: len(packed) // 2], codings, len(BODY))
    if codings != "chunked":
        with pytest.raises(UnreadableBodyError, match="too_large"):
            decode_body(packed, codings, len(BODY) - 1)


@pytest.mark.parametrize("codings", ["", "identity", "gzip,chunked", "zstd"])
def test_a_body_that_the_crawler_has_unpacked_stays(codings):
    assert decode_body(BODY, codings, len(BODY)) == BODY


@pytest.mark.parametrize(
    ("text", "charset", "content_type"),
    [
        ("“é”", "utf-8", ""),
        ("“é”", "utf-8-sig", "text/html; charset=koi8-r"),
        ("“é”", "utf-16", "text/html"),
        ("“é”", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        (
            "<meta charset=shift_jis>日本語",
            "shift_jis",
            "text/html; charset=unheard-of",
        ),
        ("<meta charset=utf-8>да", "koi8-r", "text/html; charset=koi8-r"),
        ("<meta charset='utf-16'>é", "utf-8", "text/html; charset=hex"),
    ],
)
def test_the_mark_goes_before_the_header_and_the_header_before_the_tag(
    text, charset, content_type
):
    assert decode_text(codecs.encode(text, charset), content_type) == text


def test_pages_of_a_crawl(spark, tmp_path):
    def capture(name, body, headers=None, status="200 OK", record_type="response"):
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": name,
            "Content-Type": "application/http",
        }
        return format_record(
            header,
            f"HTTP/1.1 {status}\r\n".encode()
            + format_fields(headers or {})
            + b"\r\n"
            + body,
        )

    sent = {
        "Content-Type": "Text/HTML; charset=latin1",
        "Content-Encoding": "gzip",
        "Transfer-Encoding": "chunked",
    }
    records = [
        capture("packed", chunked(gzip.compress(PAGE.encode("cp1252"))), sent),
        capture("long", BODY * 300),
        *[capture("twice", b"\xff")] * 2,
        capture("empty", b""),
        capture("other coding", b"?", {"Content-Encoding": "br"}),
        capture("orphan", b"", record_type="revisit"),
        capture("absent", BODY, status="404 Not Found"),
        capture("picture", BODY, {"Content-Type": "image/png"}),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    captures = with_conflicting_columns(
        assemble_captures(read_records(spark, str(tmp_path))), "url body problem html"
    )
    read = [
        ("packed", PAGE),
        ("long", PAGE * 300),
        ("twice", "�"),
        ("twice", "�"),
        ("empty", ""),
    ]
    unread = [
        ("other coding", None, "unknown_encoding"),
        ("orphan", None, "no_payload"),
    ]
    assert_rows_equal(
        collect_rows(extract_html_pages(captures).drop("url")),
        [(*row, None) for row in read] + unread,
    )
    assert extract_html_pages(captures.limit(0)).count() == 0
