"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, which allows random access by offset. Each task attempt
streams to uniquely named files. The `archives` manifest, committed by Spark, lists the valid
files, so failed or retried tasks do not produce duplicate records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.llm.arrays import bounded_batches
from settlebook.llm.frames import NULL_ID, aggregate_per_key, stored
from settlebook.sources.storage import SharedPath
from settlebook.sources.task_files import TaskFolder

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_UNKNOWN_URL = "urn:x-unknown"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 14
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    date: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive `page_id`, `url` and `html` in a new folder; return the `file`, `records` manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest ID gets a
    response record and the rest get revisit records. Null IDs sort last, and rows tied for the
    smallest are all responses. Null HTML is written as empty, null URLs round-trip, and spaces and
    control characters in URLs are percent-encoded. `date` is the capture time, or `UNKNOWN_DATE`
    if null or omitted. Other columns are ignored, and empty input produces no archive.
    """
    spark = pages.sparkSession
    capture_ts = (lit(None) if date is None else date).cast("timestamp")
    utc_ts = timestamp_add(
        "SECOND", unix_seconds(capture_ts), expr("timestamp_ntz'1970-01-01'")
    )
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        regexp_replace(utc_ts.cast("string"), "(.*) (.*)", "$1T$2Z").alias("date"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    df = df.fillna({"date": UNKNOWN_DATE}).withColumn("digest", sha2("payload", 256))

    page = struct(
        coalesce("page_id", lit(NULL_ID)).alias("id"), "page_id", "url", "date"
    )
    candidates = df.where(f"length(payload) >= {min_revisit_bytes}")
    originals = aggregate_per_key(
        candidates, ["digest"], F.min(page).alias("original"), F.count("*").alias("n")
    )
    originals = stored(originals.where("n > 1").drop("n"), "originals")
    records = df.join(originals, "digest", "left").withColumn(
        "original", expr("if(original.page_id <=> page_id, null, original)")
    )
    target = SharedPath(spark, f"{folder}/warc")
    target.make_folder()
    write = partial(_write_archives, target.uri(), archive_bytes)
    records.mapInArrow(write, "file string, records long").write.parquet(
        f"{folder}/archives"
    )
    return _read_archive_manifest(spark, folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a row per response or revisit record, with `file`, `offset` and compressed `length`.

    `payload_bytes` and `payload_digest` describe the full payload. They are computed for responses
    and read from the headers for revisits. A truncated or corrupt archive raises an error.
    """
    archives = _read_archive_manifest(spark, folder).select("file")
    partitioned_by_file = archives.repartitionByRange(max(archives.count(), 1), "file")
    scan = partial(_scan_archives, SharedPath(spark, f"{folder}/warc").uri())
    return partitioned_by_file.mapInArrow(scan, from_arrow_schema(_CAPTURE_SCHEMA))


def fetch_pages(captures: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Fetch `page_id`, `url` and `html` for `captures`, using `index` to resolve revisit records."""
    responses = index.where("record_type = 'response'")
    locations = aggregate_per_key(
        responses, ["payload_digest"], F.min(struct("file", "offset")).alias("at")
    )
    to_fetch = captures.select("page_id", "url", "payload_digest").join(
        locations, "payload_digest"
    )
    fetch = partial(
        _fetch_payloads, SharedPath(captures.sparkSession, f"{folder}/warc").uri()
    )
    in_file_order = to_fetch.select("page_id", "url", "at.*").sortWithinPartitions(
        "file", "offset"
    )
    pages = in_file_order.mapInArrow(fetch, "page_id long, url string, html binary")
    return pages.withColumn("html", col("html").cast("string"))


def _read_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("file string, records long").parquet(f"{folder}/archives")


def _write_archives(
    uri: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    small_batches = bounded_batches(batches, 1 << 22, "payload")
    pages = chain.from_iterable(batch.to_pylist() for batch in small_batches)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with folder.create(filename) as archive:
            bytes_written = archive.write(
                _build_info_record(filename, first_page["date"])
            )
            for count, page in enumerate(chain([first_page], pages), 1):
                bytes_written += archive.write(_build_page_record(page))
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"file": [filename], "records": [count]})


def _build_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(_BLANK_LINE.join([head, block, b""]), 1, _GZIP_WBITS)


def _build_info_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: settlebook\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict) -> bytes:
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return _build_record(
        headers,
        http_template % len(payload) + _BLANK_LINE + (b"" if original else payload),
    )


def _record_id(page: dict, digest: str) -> str:
    record_key = ascii([page["page_id"], page["url"], page["date"], digest])
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _escape_header_url(url: str | None) -> str:
    if url is None:
        return _UNKNOWN_URL
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, from the current position."""
    start, consumed, pending = 0, 0, b""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    while pending := pending or archive.read(_READ_BYTES):
        chunks.append(decompressor.decompress(pending))
        consumed += len(pending) - len(decompressor.unused_data)
        pending = decompressor.unused_data
        if decompressor.eof:
            yield start, consumed - start, b"".join(chunks)
            start = consumed
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            chunks = []
    if chunks:
        raise ValueError(f"the archive ends within the record at offset {start}")


def _parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into WARC headers, HTTP headers and payload. Header names are lowercased."""

    def parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
        head, _, body = message.partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in head.decode(errors="replace").split("\r\n")[1:]
        )
        return {name.lower(): value.strip(" \t") for name, _, value in lines}, body

    headers, block = parse_message(record)
    return headers, *parse_message(block[: int(headers["content-length"])])


def _iter_captures(folder: TaskFolder, filename: str) -> Iterator[tuple]:
    with pa.input_stream(
        folder.open(filename), compression=None, buffer_size=1 << 22
    ) as archive:
        for offset, length, record in _iter_gzip_members(archive):
            headers, http_headers, payload = _parse_record(record)
            if (record_type := headers["warc-type"]) == "response":
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            elif record_type == "revisit":
                size = int(http_headers["content-length"])
                digest = headers["warc-payload-digest"].removeprefix("sha256:")
            else:
                continue
            page_id, refers_to = (
                int(headers[key]) if key in headers else None
                for key in ("page-id", "refers-to-page-id")
            )
            url = (
                None
                if headers["warc-target-uri"] == _UNKNOWN_URL
                else headers["warc-target-uri"]
            )
            page = page_id, url, headers["warc-date"]
            yield *page, record_type, refers_to, size, digest, filename, offset, length


def _scan_archives(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)
    for filename in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        for rows in batched(_iter_captures(folder, filename), 10_000):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_CAPTURE_SCHEMA))
            )


def _fetch_payloads(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(uri)

    def read_payload(filename: str, offset: int) -> bytes:
        with folder.open(filename) as archive:
            archive.seek(offset)
            return _parse_record(next(_iter_gzip_members(archive))[2])[2]

    for batch in batches:
        for start in range(0, len(batch), 100):
            rows = batch.slice(start, 100)
            payloads = map(
                read_payload, rows["file"].to_pylist(), rows["offset"].to_pylist()
            )
            html = pa.array(payloads, pa.binary())
            yield rows.select(["page_id", "url"]).append_column("html", html)
