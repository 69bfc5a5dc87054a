"""Write web pages as WARC archives with deduplicated payloads."""

import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
)

from tallylake.functions.columns import named
from tallylake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    format_fields,
    format_record,
    escape_header_uri,
)
from tallylake.operators.lookup import lookup_join
from tallylake.sources import storage
from tallylake.sources.scratch import materialize
from tallylake.sources.shipping import ship_package

_URL_PARTS = re.compile(r"(?:[^/?#]*//(?:[^/?#]*@)?(?P<host>[^/?#]*))?(?P<path>[^#]*)")
_GZIP_WBITS = 31
_CAPTURES_PER_BATCH = 512


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    captures_per_file: int = 50_000,
    gzip_level: int = 1,
) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of ``page_id``, ``url``, ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes the
    response and the rest become revisits. Null ids sort last, ties are broken by the smaller URL, and only one of a
    set of duplicate rows becomes the response. Null html is written as an empty payload and a null URL as
    ``about:blank``. Other columns are ignored. ``folder`` must not already exist. The output is ``.warc.gz`` files
    with one gzip member per record; empty input produces no archives.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress_captures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CAPTURES_PER_BATCH):
                captures = batch.slice(start, _CAPTURES_PER_BATCH).to_pylist()
                yield pa.record_batch(
                    {
                        "value": [
                            _compress_as_line(
                                _format_capture_records(capture, date), gzip_level
                            )
                            for capture in captures
                        ]
                    }
                )

    lines_df = _plan_captures(pages, min_revisit_bytes).mapInArrow(
        compress_captures, "value binary"
    )
    writer = lines_df.select(col("value").cast("string")).write.option(
        "maxRecordsPerFile", captures_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    for name in storage.list_dir(spark, folder):
        if name.endswith(".txt") and storage.size(
            spark, storage.join_path(folder, name)
        ):
            storage.move(
                spark,
                storage.join_path(folder, name),
                storage.join_path(folder, name[: -len("txt")] + "warc.gz"),
            )


def _plan_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return responses with their ``payload`` and revisits with their ``original``.

    ``serial`` distinguishes duplicate rows. Duplicates are detected by digest alone, and revisit payloads are never
    shuffled to their original.
    """
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(
        col("page_id").isNull().alias("is_last"),
        col("page_id").cast("long").alias("page_id"),
        "url",
    )
    hashed_df = pages.select(
        *named(page=page, digest=unhex(sha1(payload)), payload=payload)
    )
    eligible_df = hashed_df.filter(length("payload") >= min_revisit_bytes)
    digests_df = materialize(
        eligible_df.select(
            "page", "digest", monotonically_increasing_id().alias("serial")
        ),
        "digests",
    )
    groups_df = digests_df.groupBy("digest").agg(
        *named(first=F.min(struct("page", "serial")), pages=count("*"))
    )
    duplicate_lookup = {
        "digest": materialize(groups_df.filter("pages > 1").drop("pages"), "repeated")
    }

    unique_df = lookup_join(hashed_df, duplicate_lookup, "anti", digests_df).withColumn(
        "serial", monotonically_increasing_id()
    )
    originals_df = (
        lookup_join(hashed_df, duplicate_lookup, "semi", digests_df)
        .groupBy("digest", "payload")
        .agg(F.min("page").alias("page"))
    )
    duplicates_df = lookup_join(digests_df, duplicate_lookup, "inner").filter(
        col("serial") != col("first.serial")
    )
    revisits_df = duplicates_df.select(
        "page", "digest", "serial", col("first.page").alias("original")
    )
    return unique_df.unionByName(originals_df, allowMissingColumns=True).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _format_capture_records(capture: dict[str, Any], date: str) -> list[bytes]:
    page = capture["page"]
    original = capture["original"]
    digest = b32encode(capture["digest"]).decode()

    def make_record_id(*key_parts: Any) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((date, digest, key_parts))).urn}>"

    def build_header(
        record_type: str, record_id: str, content_type: str
    ) -> dict[str, str]:
        common_fields = {
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return {"WARC-Type": record_type, "WARC-Record-ID": record_id} | common_fields

    uri = escape_header_uri(page["url"] or "about:blank")
    response_id = make_record_id(page, capture["serial"])
    concurrent_to = {"WARC-Concurrent-To": response_id}
    request = (
        build_header(
            "request",
            make_record_id(response_id, "request"),
            "application/http; msgtype=request",
        )
        | concurrent_to
    )
    metadata = (
        build_header(
            "metadata",
            make_record_id(response_id, "metadata"),
            "application/warc-fields",
        )
        | concurrent_to
    )
    response = build_header(
        "revisit" if original else "response",
        response_id,
        "application/http; msgtype=response",
    )
    response["WARC-Payload-Digest"] = f"sha1:{digest}"
    http_response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original:
        response["WARC-Profile"], response["WARC-Refers-To"] = (
            IDENTICAL_PAYLOAD_PROFILE,
            make_record_id(original, None),
        )
        response["WARC-Refers-To-Target-URI"] = escape_header_uri(
            original["url"] or "about:blank"
        )
        response["WARC-Refers-To-Date"] = date
        http_response += b"\r\n"
    else:
        http_response += b"Content-Length: %d\r\n\r\n%b" % (
            len(capture["payload"]),
            capture["payload"],
        )

    url_parts = _URL_PARTS.match(uri)
    http_request = f"GET /{url_parts['path'].removeprefix('/')} HTTP/1.1\r\nHost: {url_parts['host'] or ''}\r\n\r\n"
    metadata_block = format_fields(
        {"page": json.dumps({"page_id": page["page_id"], "url": page["url"]})}
    )
    return [
        format_record(request, http_request.encode()),
        format_record(response, http_response),
        format_record(metadata, metadata_block),
    ]


def _compress_as_line(records: list[bytes], gzip_level: int) -> bytes:
    """Compress each record as a gzip member and drop the final NUL byte, which the line separator restores on write.

    This allows using Spark's text writer, with its commit protocol, on any file system. A gzip member ends with the
    most significant byte of its uncompressed size, which is nonzero from 16 MB, so an empty member is appended in
    that case.
    """
    members = b"".join(
        zlib.compress(record, gzip_level, _GZIP_WBITS) for record in records
    )
    return (
        members + zlib.compress(b"", gzip_level, _GZIP_WBITS)
        if members[-1]
        else members
    )[:-1]
