"""Tests for WARC write/read round trips and capture assembly across the record linking styles of other crawlers."""

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from random import Random

import pytest

from tallylake.llm.tables import CORPUS_SCHEMAS
from tallylake.llm.warc_format import RECORD_END, format_record, parse_records
from tallylake.llm.warc_reader import (
    extract_archived_pages,
    assemble_captures,
    read_records,
)
from tallylake.llm.warc_writer import write_archives
from tallylake.session import session_settings
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.support import with_conflicting_columns
from tests.support import fail_first_task_attempt, create_df

PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]


def make_warc_record(
    record_type: str,
    record_id: str,
    *concurrent_to: str,
    body: bytes = b"",
    refers_to: str | None = None,
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
    }
    # WARC field names are case-insensitive, so varying the case lets a dict hold a repeated field.
    header |= dict(zip(("WARC-Concurrent-To", "warc-concurrent-to"), concurrent_to))
    if record_type == "metadata":
        return format_record(
            header | {"Content-Type": "application/warc-fields"}, b"via: a\r\n  b\r\n"
        )
    return format_record(
        header | {"Content-Type": "application/http"},
        b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body,
    )


def expected_page(page_id, url, html, record_type="response", refers_to=None) -> tuple:
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        b32encode(sha1(payload).digest()).decode(),
        record_type,
        refers_to,
        url,
        html or "",
    )


def round_trip(spark, pages_df, output_dir, **options) -> list[tuple]:
    write_archives(pages_df, str(output_dir), **options)
    return collect_rows(
        extract_archived_pages(assemble_captures(read_records(spark, str(output_dir))))
    )


def test_parses_payloads_with_arbitrary_line_endings():
    rng = Random(0)
    bodies = [
        b"".join(
            rng.choices([b"\r\n", b"\r\n", b"\r", b"\n", b"x"], k=rng.randrange(8))
        )
        for _ in range(500)
    ]
    archive = b"".join(
        format_record({"WARC-Type": "resource"}, body) for body in bodies
    )
    assert [
        record["payload"] for record in parse_records(archive.split(RECORD_END))
    ] == bodies


def test_round_trip_preserves_edge_case_pages(spark, at_any_size, tmp_path):
    nested_record = make_warc_record("response", "<inner>", body=b"inner").decode()
    responses = [
        (1, "https://example.org/a?b#c", "same"),
        (2, None, None),
        (
            3,
            "http://é.example/ x\r\nWARC-Type: x",
            f"\ufeff\x00\r\n\r\n{nested_record}\U0001f600\r\n",
        ),
        (4, "", "long " * 500_000),
        (None, "u", "without an id"),
    ]
    revisits = [(*responses[0], 1), (None, "v", "same", 1), (5, "w", "", 2)]
    revisits += [(page_id, "x", "same", 1) for page_id in range(6, 99)]
    pages_df = with_conflicting_columns(
        create_df(spark, responses + [row[:3] for row in revisits], PAGES_SCHEMA),
        "page digest serial",
    )
    expected = [expected_page(*row) for row in responses]
    expected += [
        expected_page(*page, "revisit", original_id) for *page, original_id in revisits
    ]
    assert_rows_equal(
        round_trip(
            spark, pages_df.repartition(3), tmp_path / "archives", captures_per_file=20
        ),
        expected,
    )


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    rows = [(page_id, "u", f"page {page_id}") for page_id in range(20)]
    actual = round_trip(
        spark,
        fail_first_task_attempt(create_df(spark, rows, PAGES_SCHEMA).coalesce(2)),
        tmp_path / "archives",
    )
    assert_rows_equal(actual, [expected_page(*row) for row in rows])


def test_writes_one_gzip_member_per_record_and_no_revisits_for_small_payloads(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        [
            (1, "a", "tiny"),
            (1, "a", "tiny"),
            (2, "b", "tiny"),
            (3, "c", "x" * (17 << 20)),
        ],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path / "archives"), min_revisit_bytes=5)
    members = []
    for path in (tmp_path / "archives").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    records_per_member = [
        list(parse_records(member.split(RECORD_END))) for member in members if member
    ]
    assert [record["record_type"] for (record,) in records_per_member] == [
        "request",
        "response",
        "metadata",
    ] * 4
    assert len({record["record_id"] for (record,) in records_per_member}) == 12


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    response_records = [
        make_warc_record("response", "<r1>", body=b"one"),
        make_warc_record("response", "<r2>", "<q2>", body=b"two"),
        make_warc_record("revisit", "<r3>", "<q3>", refers_to="<r1>"),
        make_warc_record("revisit", "<r4>", refers_to="<elsewhere>"),
    ]
    linked_records = [
        make_warc_record("request", "<q1>", "<r1>"),
        make_warc_record("metadata", "<m1>", "<q1>"),
        make_warc_record("request", "<q2>"),
        *[make_warc_record("metadata", "<m2>", "<q2>", "<r2>")] * 2,
        make_warc_record("metadata", "<m3>", "<r2>"),
        make_warc_record("request", "<q3>", "<r3>"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(response_records))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(linked_records)))
    captures = sorted(assemble_captures(read_records(spark, str(tmp_path))).collect())
    assert [
        (
            row.capture_id,
            [record.record_id for record in row.requests + row.metadata],
            row.response.payload,
        )
        for row in captures
    ] == [
        ("<r1>", ["<q1>", "<m1>"], b"one"),
        ("<r2>", ["<q2>", "<m2>", "<m3>"], b"two"),
        ("<r3>", ["<q3>"], b"one"),
        ("<r4>", [], None),
    ]
    assert (
        captures[0].metadata[0].fields == [("via", "a b")]
        and captures[2].original.capture_id == "<r1>"
    )


def test_reads_all_records_from_uncompressed_files_with_multiple_splits(
    spark, tmp_path
):
    nested_records = make_warc_record("response", "<inner>", body=b"\xff\x00" * 40) * 3
    expected = [
        (f"<{stem}{index}>", nested_records + b"%d" % index)
        for stem in "ab"
        for index in range(300)
    ]
    for stem, rows in (("a", expected[:300]), ("b", expected[300:])):
        (tmp_path / f"{stem}.warc").write_bytes(
            b"".join(
                make_warc_record("response", record_id, body=body)
                for record_id, body in rows
            )
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert_rows_equal(
            collect_rows(
                read_records(spark, str(tmp_path)).select("record_id", "payload")
            ),
            expected,
        )


@pytest.mark.parametrize("cut", [6, 30])
def test_parser_reports_corrupt_records_and_continues(cut):
    # Deliberately corrupt input: garbage bytes between two records, and a truncated final record.
    valid_record = make_warc_record("response", "<r>", body=b"x" * 50)
    archive = (
        valid_record
        + b"stray\r\n\r\nbytes\r\n\r\n"
        + valid_record
        + valid_record[:-cut]
    )
    record_types = [
        record["record_type"] for record in parse_records(archive.split(RECORD_END))
    ]
    assert record_types == ["response", "damaged", "response", "damaged"]


def test_empty_input_produces_no_captures(spark, tmp_path):
    assert (
        round_trip(spark, create_df(spark, [], PAGES_SCHEMA), tmp_path / "archives")
        == []
    )
