import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

from feedforge.llm.queries import archive_round_trip
from feedforge.llm.warc_captures import assemble_captures, metadata_field
from feedforge.llm.warc_files import read_records, write_archives
from feedforge.runtime import dataframe_from_rows, materialize
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: str = ""
) -> str:
    """Build a synthetic WARC record."""
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return f"{header}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"


def test_edge_case_pages_round_trip_byte_for_byte(spark, output):
    payloads = [
        None,
        "",
        "é😀\0\r\n\r\n",
        make_warc_record("response", "inner"),
        "WARC/1." * 500_000,
    ]
    pages = [
        (n, f"http://example.com/{n} \r\nx", html) for n, html in enumerate(payloads)
    ]
    pages_df = dataframe_from_rows(
        spark, [*pages, pages[2], (None, None, "no id")], PAGE_SCHEMA
    )
    write_archives(with_conflicting_columns(pages_df), output, NOON)
    captures = assemble_captures(materialize(read_records(spark, output), "records"))
    captures_by_page = {
        row.page: row
        for row in captures.withColumn("page", metadata_field("page-id")).collect()
    }
    assert (
        captures.count() == len(captures_by_page) == len(pages) + 1
        and captures_by_page[None].url == "about:blank"
    )
    for n, _, html in pages:
        capture = captures_by_page[str(n)]
        assert capture.url == f"http://example.com/{n}%20%0D%0Ax"
        assert capture.date.astimezone(UTC) == NOON
        assert capture.response.payload == (html or "").encode()
        assert capture.response.stated_digest == capture.response.payload_digest
        assert [request.http_head[:6] for request in capture.requests] == [f"GET /{n}"]


def test_each_record_is_written_as_separate_gzip_member(spark, output):
    write_archives(
        dataframe_from_rows(spark, [(1, "a:b", "x"), (2, "a:c", "y")], PAGE_SCHEMA),
        output,
        NOON,
    )
    remaining = b"".join(path.read_bytes() for path in Path(output).glob("*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert len(members) == 6
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_duplicate_large_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, None, large_html) for n in range(-1, 200)] + [
        (300, "a:b", small_html),
        (301, "a:b", small_html),
    ]
    dataframe_from_rows(spark, pages, PAGE_SCHEMA).repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (n, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        + (("revisit", 199) if n < 199 else ("response", None))
        for n, _, html in pages
    ]
    assert collect_sorted_tuples(archive_round_trip(spark, str(tmp_path))) == expected


def test_concurrent_records_are_joined_across_files_in_either_direction(
    spark, tmp_path
):
    archive_a = (
        make_warc_record("warcinfo", "info")
        + make_warc_record("request", "q1")
        + make_warc_record("metadata", "m1", "q1")
    )
    archive_a += (
        "junk\r\n"
        + make_warc_record("request", "q2", "r2", "r3")
        + make_warc_record("request", "lost", "nowhere")
    )
    archive_b = make_warc_record("response", "r1", "q1") + make_warc_record(
        "revisit", "r2"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(archive_a.encode()))
    # The last record is deliberately truncated.
    archive_b += (
        make_warc_record("request", "q2", "r2")
        + make_warc_record("resource", "r3", block="0123456789")[:-9]
    )
    (tmp_path / "b.warc").write_bytes(archive_b.encode())
    captures = assemble_captures(
        materialize(read_records(spark, str(tmp_path)), "records")
    )
    columns = (
        "capture_id",
        "response.truncated",
        "requests.record_id",
        "metadata.record_id",
    )
    assert collect_sorted_tuples(captures, *columns) == [
        ("lost", None, ["lost"], []),
        ("r1", False, ["q1"], ["m1"]),
        ("r2", False, ["q2"], []),
        ("r3", True, [], []),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_records = "".join(
        make_warc_record("metadata", f"m{n}", "r") for n in range(100)
    )
    (tmp_path / "a.warc").write_bytes(
        (make_warc_record("response", "r") + metadata_records).encode()
    )
    rows = assemble_captures(
        materialize(read_records(spark, str(tmp_path)), "records"), 25
    ).collect()
    assert sum(len(row.metadata) for row in rows) == 100 and len(rows) == 4
    assert [row.part for row in rows if row.response] == [0]


def test_empty_input_produces_no_captures(spark, tmp_path):
    dataframe_from_rows(spark, [], PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert archive_round_trip(spark, str(tmp_path)).isEmpty()
