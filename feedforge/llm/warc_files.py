"""Write pages as WARC 1.1 archives and read archives into a DataFrame of records.

Both use Spark's built-in text source, so archives can be on any Hadoop-compatible file system and
a failed task leaves no partial output. Python only handles record framing and compression.
"""

import base64
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    sha1,
    struct,
)

from feedforge.llm import arrays
from feedforge.llm.frames import salted_left_join, sanitize_text
from feedforge.runtime import run_concurrently, materialize
from feedforge.sources import filesystem

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = b"WARC/1."
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r?$")
_HTTP_CONTENT_TYPE_RE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n|\Z")
_SHA1_DIGEST_RE = re.compile(
    rb"(?im)^warc-payload-digest:[ \t]*sha-?1:(?:([0-9a-f]{40})|([a-z2-7]{32}))"
)
_UNSAFE_URL_CHAR_RE = re.compile(r"[\s\x00-\x1f\x7f-\x9f<>]")
_HOST_AND_PATH_RE = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?/?([^#]*)")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "place": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "stated_digest": pa.string(),
        "truncated": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 1,
) -> None:
    """Write pages (`page_id`, `url`, `html`) to a new directory as `.warc.gz` files.

    Each page produces a response plus concurrent request and metadata records, one gzip member
    each. Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id`
    keeps the response and the others become revisits of it. A null html becomes an empty payload,
    a null url becomes `about:blank`, and a null id sorts lowest. Record ids are derived from the
    content, so duplicate rows produce duplicate records that form a single capture.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed_pages = (
        pages.select(
            col("page_id").cast("long").alias("page_id"),
            coalesce(nullif(sanitize_text("url"), lit("")), lit(PLACEHOLDER_URL)).alias(
                "url"
            ),
            sanitize_text("html").cast("binary").alias("payload"),
        )
        .withColumn("digest", sha1("payload"))
        .withColumn("key", md5(concat_ws(" ", lit(date), "page_id", "digest", "url")))
        .withColumn(
            "content", expr(f"IF(length(payload) < {min_revisit_bytes}, key, digest)")
        )
    )
    content_groups = keyed_pages.groupBy("content").agg(
        F.max(struct("page_id", "key", "url")).alias("original"),
        count("*").alias("n_rows"),
    )
    pages_with_originals = salted_left_join(
        keyed_pages,
        materialize(content_groups.filter("n_rows > 1"), "originals"),
        "content",
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "payload"):
            lines = [
                _encode_gzip_line(_build_capture_records(date, **page), gzip_level)
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": lines})

    lines = pages_with_originals.drop("content", "n_rows").mapInArrow(
        serialize_pages, "line BINARY"
    )
    lines.select(col("line").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    spark = pages.sparkSession

    def rename_to_warc_gz(file: filesystem.FileEntry) -> None:
        filesystem.rename(spark, file.path, file.path.removesuffix("txt") + "warc.gz")

    run_concurrently(
        spark,
        rename_to_warc_gz,
        filesystem.find(spark, output_dir, "part-*.txt"),
        at_once=16,
    )


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `input_dir`, returning one row per record.

    Gzip files are streamed and uncompressed files are read whole. Bytes between records are
    skipped. A record that ends early or has no Content-Length is marked `truncated`. `payload` is
    the raw body for HTTP messages and the whole content block otherwise. Digests are hex-encoded
    SHA-1. Missing fields are null.
    """

    def scan_files(pattern: str, **options) -> DataFrame:
        text = spark.read.text(
            input_dir, pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return text.selectExpr(
            "_metadata.file_path AS archive", "CAST(value AS BINARY) AS bytes"
        )

    def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_batches = arrays.split_batches(batches, "bytes")
        fragments = (
            row for batch in small_batches for row in zip(*batch.to_pydict().values())
        )
        rows, buffered_bytes = [], 0
        for archive, archive_fragments in groupby(fragments, itemgetter(0)):
            stream = io.BufferedReader(
                _FragmentReader(map(itemgetter(1), archive_fragments)), 2**16
            )
            for record_index, record in enumerate(_read_stream(stream)):
                rows.append((archive, record_index, *record))
                buffered_bytes += arrays.ROW_BYTES + len(record[2])
                if buffered_bytes > arrays.SLICE_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RAW_RECORD_SCHEMA)

    gzip_fragments = scan_files("*.warc.gz", lineSep=_RECORD_START.decode())
    raw_records = gzip_fragments.union(scan_files("*.warc", wholetext=True)).mapInArrow(
        parse_records,
        "archive STRING, place LONG, warc_head STRING, http_head STRING, payload BINARY,"
        " stated_digest STRING, truncated BOOLEAN",
    )
    fallback_id = concat_ws("#", "archive", "place")
    return raw_records.select(
        coalesce(_first_header_value("WARC-Record-ID"), fallback_id).alias("record_id"),
        lower(_first_header_value("WARC-Type")).alias("record_type"),
        _first_header_value("WARC-Target-URI").alias("url"),
        _first_header_value("WARC-Date").try_cast("timestamp").alias("date"),
        _header_values("WARC-Concurrent-To").alias("concurrent_to"),
        _first_header_value("WARC-Refers-To").alias("refers_to"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        *raw_records.columns,
    )


def _header_values(name: str) -> Column:
    """Return all values of the named header field, stripping the angle brackets around ids."""
    return regexp_extract_all("warc_head", lit(rf"\n(?i){name}:[ \t]*<?([^\s>]+)"))


def _first_header_value(name: str) -> Column:
    return get(_header_values(name), 0)


def _make_record_id(key: str, type_code: int = 0) -> str:
    """Build a version 8 UUID from a capture's key. The last digit distinguishes its records."""
    return f"<urn:uuid:{key[:8]}-{key[8:12]}-8{key[12:15]}-8{key[15:18]}-{key[18:29]}{type_code}>"


def _build_capture_records(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    key: str,
    original: dict | None,
) -> Iterator[bytes]:
    url, main_id = _escape_url(url), _make_record_id(key)

    def build_record(
        record_type: str, record_id: str, content_type: str, fields: str, block: bytes
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {url}\r\n{fields}Content-Type: application/{content_type}\r\n"
            f"Content-Length: {len(block)}\r\n\r\n"
        )
        return header.encode() + block + _BLANK_LINE

    concurrent_to = f"WARC-Concurrent-To: {main_id}\r\n"
    host, path = _HOST_AND_PATH_RE.match(url).groups("")
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request",
        _make_record_id(key, 1),
        "http;msgtype=request",
        concurrent_to,
        request,
    )

    fields = f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}\r\n"
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += b"Content-Length: %d\r\n\r\n" % len(payload)
    if original and original["key"] != key:
        fields += (
            f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: {_make_record_id(original['key'])}\r\n"
            f"WARC-Refers-To-Target-URI: {_escape_url(original['url'])}\r\n"
            f"WARC-Refers-To-Date: {date}\r\n"
        )
        yield build_record(
            "revisit", main_id, "http;msgtype=response", fields, http_header
        )
    else:
        yield build_record(
            "response", main_id, "http;msgtype=response", fields, http_header + payload
        )

    metadata = b"" if page_id is None else b"page-id: %d\r\n" % page_id
    yield build_record(
        "metadata", _make_record_id(key, 2), "warc-fields", concurrent_to, metadata
    )


def _escape_url(url: str) -> str:
    return _UNSAFE_URL_CHAR_RE.sub(lambda match: quote(match[0]), url)


def _encode_gzip_line(records: Iterable[bytes], level: int) -> bytes:
    """Gzip each record and drop the final zero byte, which the writer adds as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. The last record is
    small, so that byte is zero unless the URL is huge, in which case an empty member is appended.
    """
    members = b"".join(zlib.compress(record, level, wbits=31) for record in records)
    return (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]


class _FragmentReader(io.RawIOBase):
    """Reassembles a file that was split on its line separator, which can also occur in payloads."""

    def __init__(self, fragments: Iterator[bytes]):
        self._fragments = fragments
        self._rest = memoryview(next(fragments))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (fragment := next(self._fragments, None)) is not None:
            self._rest = memoryview(_RECORD_START + fragment)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _read_stream(stream: io.BufferedReader) -> Iterator[tuple]:
    """Yield (WARC header, HTTP header, payload, declared digest, truncated) for each record."""
    for header in stream:
        if not header.startswith(b"WARC/"):
            continue
        while (line := stream.readline()).strip(b"\r\n"):
            header = header.rstrip() + line if line[0] in b" \t" else header + line
        length_match = _CONTENT_LENGTH_RE.search(header)
        remaining_bytes = int(length_match[1]) if length_match else 0
        chunks = []
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, arrays.SLICE_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        payload, http_header = b"".join(chunks), None
        if _HTTP_CONTENT_TYPE_RE.search(header):
            header_end = _HEADER_END_RE.search(payload)
            http_header = payload[: header_end.start()].decode("latin-1")
            payload = payload[header_end.end() :]
        truncated = bool(remaining_bytes or not length_match)
        yield header.decode(
            errors="replace"
        ), http_header, payload, _parse_payload_digest(header), truncated


def _parse_payload_digest(header: bytes) -> str | None:
    if not (match := _SHA1_DIGEST_RE.search(header)):
        return None
    return (
        match[1].decode().lower()
        if match[1]
        else base64.b32decode(match[2].upper()).hex()
    )
