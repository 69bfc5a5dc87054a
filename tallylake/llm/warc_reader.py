"""Read WARC archives and assemble their records into one nested row per capture."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    get,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.columns import named
from tallylake.llm.warc_format import RECORD_END, parse_records
from tallylake.operators.lookup import lookup_join
from tallylake.session import session_settings
from tallylake.sources.scratch import materialize
from tallylake.sources.shipping import ship_package

WARC_RECORD_SCHEMA = """
    record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string,
    date string, first_line string, fields array<struct<name: string, value: string>>,
    payload binary, payload_bytes long, payload_digest string, archive string
"""
# Each record of these types is the primary record of one capture.
CAPTURED_TYPES = ("response", "revisit", "resource")

_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 1024
# Force one task per file, since Spark would otherwise split uncompressed files mid-record.
_NO_FILE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in a directory as one row per record, using ``WARC_RECORD_SCHEMA``.

    ``first_line`` and ``fields`` hold the HTTP start line and headers, or the fields of a metadata block. The payload
    length and base32 SHA-1 are computed from the bytes read, even when ``payloads`` is False and the bytes are dropped.
    Corrupt data yields a row of type ``damaged``. Each file is streamed by a single task that buffers only a few
    records at a time. Records from uncompressed files are eagerly materialized to scratch storage.
    """
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["archive"].to_pylist(), batch["content"].to_pylist())
        )
        records, buffered_bytes = [], 0
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            for record in parse_records(
                chunk
                for _, content in archive_rows
                for chunk in content.split(RECORD_END)
            ):
                records.append(
                    record
                    | {
                        "archive": archive,
                        "payload": record.get("payload") if payloads else None,
                    }
                )
                buffered_bytes += _RECORD_BYTES + len(records[-1]["payload"] or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    def read_matching_files(glob_pattern: str) -> DataFrame:
        chunks_df = spark.read.text(
            input_dir, lineSep=RECORD_END.decode(), pathGlobFilter=glob_pattern
        )
        columns = named(
            archive="_metadata.file_name", content=col("value").cast("binary")
        )
        return chunks_df.select(*columns).mapInArrow(parse_archives, WARC_RECORD_SCHEMA)

    compressed_df = read_matching_files("*.warc.gz")
    uncompressed_df = read_matching_files("*.warc")
    if not uncompressed_df.inputFiles():
        return compressed_df
    with session_settings(spark, _NO_FILE_SPLIT_CONF):
        return compressed_df.union(materialize(uncompressed_df, "plain-records"))


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource record, with the ``requests`` and ``metadata`` of that fetch.

    Records are matched, across files, if one references the other in ``WARC-Concurrent-To`` or a request links them.
    ``response`` holds the status line, headers and payload. For a revisit, the payload comes from the referenced
    record, and ``original`` holds that record's identifiers and metadata. Both are null if that record is missing.

    ``requests`` and ``metadata`` are deduplicated, sorted by record id, and empty if nothing matches. Duplicate
    responses produce duplicate rows. Request and metadata records that match no capture are dropped.
    """
    records_df = materialize(records_df, "records")
    captures_df = records_df.where(
        col("record_type").isin(*CAPTURED_TYPES)
    ).withColumnRenamed("record_id", "capture_id")
    concurrent_df = materialize(
        _collect_concurrent_records(records_df, captures_df), "companions"
    )

    revisited_ids_df = (
        captures_df.select(col("refers_to").alias("capture_id")).dropna().distinct()
    )
    originals_df = captures_df.join(
        revisited_ids_df, "capture_id", "semi"
    ).dropDuplicates(["capture_id"])
    original_struct = struct(
        "capture_id", "target_uri", "date", _coalesce_empty_array("metadata")
    )
    originals_df = originals_df.join(concurrent_df, "capture_id", "left").select(
        *named(
            refers_to="capture_id",
            original=original_struct,
            stored=struct(*_PAYLOAD_COLUMNS),
        )
    )
    resolved_df = lookup_join(
        captures_df,
        {
            "refers_to": materialize(originals_df, "originals"),
            "capture_id": concurrent_df,
        },
    )

    payload_cols = (
        coalesce(col("stored")[name], name).alias(name) for name in _PAYLOAD_COLUMNS
    )
    response = struct("first_line", "fields", *payload_cols).alias("response")
    transaction_cols = (
        _coalesce_empty_array("requests"),
        response,
        _coalesce_empty_array("metadata"),
    )
    return resolved_df.select(
        "capture_id", "record_type", "target_uri", "date", *transaction_cols, "original"
    )


def extract_archived_pages(captures_df: DataFrame) -> DataFrame:
    """Extract pages from captures written by ``write_archives``. Revisits include the id of the original page."""

    def parse_page_metadata(metadata_col: str) -> Column:
        page_fields = F.filter(
            flatten(col(metadata_col)["fields"]), lambda field: field["name"] == "page"
        )
        return from_json(get(page_fields, 0)["value"], "page_id long, url string")

    return captures_df.select(
        parse_page_metadata("metadata")["page_id"].alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        parse_page_metadata("original.metadata")["page_id"].alias("refers_to"),
        parse_page_metadata("metadata")["url"].alias("url"),
        col("response.payload").cast("string").alias("html"),
    )


def _collect_concurrent_records(
    records_df: DataFrame, captures_df: DataFrame
) -> DataFrame:
    """Aggregate the request and metadata records that share an identifier with each capture, by ``capture_id``."""

    def explode_join_keys(id_col: str) -> Column:
        return explode(array_append("concurrent_to", col(id_col))).alias("link")

    def collect_sorted_set(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("content"))))

    is_request = col("record_type") == "request"
    request_links_df = records_df.where(is_request).select(
        explode("concurrent_to"), "record_id"
    )
    capture_links_df = (
        captures_df.select("capture_id", explode_join_keys("capture_id"))
        .union(request_links_df)
        .distinct()
    )
    content = struct("record_id", "first_line", "fields", "payload").alias("content")
    candidates_df = records_df.where(col("record_type").isin("request", "metadata"))
    matched_df = candidates_df.select(
        "record_type", content, explode_join_keys("record_id")
    ).join(capture_links_df, "link")
    return matched_df.groupBy("capture_id").agg(
        *named(
            requests=collect_sorted_set(is_request),
            metadata=collect_sorted_set(~is_request),
        )
    )


def _coalesce_empty_array(col_name: str) -> Column:
    return coalesce(col_name, array()).alias(col_name)
