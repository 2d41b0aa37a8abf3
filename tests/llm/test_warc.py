"""Test page round trips through WARC archives and the capture index. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from settlebook.llm.capture_index import (
    capture_history,
    loser_tree_merge,
    read_index,
    url_key,
    write_index,
)
from settlebook.llm.queries import warc_captures
from settlebook.llm.warc import fetch_pages, read_captures, write_warc
from settlebook.plain_sql import load_plain_sql
from tests.llm.corpus import prose, run_reference_sql, add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp"
HOT_URL = "https://www.example.org/news"


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    rng = random.Random(11)
    crawl_dir = tmp_path_factory.mktemp("crawl")
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        embedded_headers,
        *(prose(rng, 80) for _ in range(60)),
    ]
    start = datetime(2024, 4, 6, 12, tzinfo=UTC)
    rows = [
        (
            n,
            HOT_URL if n % 3 else f"http://example.com/{n % 40}",
            rng.choice(bodies),
            fetched_at,
        )
        for n in range(400)
        for fetched_at in [start + timedelta(minutes=rng.randrange(200))]
    ]
    rows += [(None, None, bodies[3], None), (-1, "", prose(rng, 400_000), start)]
    rows += [rows[0], rows[399]]
    pages_df = add_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA).repartition(3)
    )
    write_warc(pages_df, str(crawl_dir), col("fetched"), archive_bytes=30_000)
    write_index(read_captures(spark, str(crawl_dir)), str(crawl_dir), range_rows=40)
    return crawl_dir, rows


def test_duplicate_payloads_become_revisit_records(spark, crawl):
    crawl_dir, rows = crawl
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        first_page_id = min(
            row[0] for row in rows if row[2] == html and row[0] is not None
        )
        is_revisit = len(payload) >= 100 and first_page_id != page_id
        record_fields = ("revisit", first_page_id) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(read_index(spark, str(crawl_dir)).select(*columns), expected)


def test_fetches_every_page_by_offset(spark, crawl):
    crawl_dir, rows = crawl
    index_df = read_index(spark, str(crawl_dir))
    expected = [(page_id, url, html or "") for page_id, url, html, _ in rows]
    assert_same_rows(fetch_pages(index_df, index_df, str(crawl_dir)), expected)


def test_index_is_globally_sorted(spark, crawl):
    crawl_dir, rows = crawl
    sort_columns = "position", "url_key", "timestamp", "file", "offset"
    entries = sorted(collect_rows(read_index(spark, str(crawl_dir)), *sort_columns))
    assert [entry[0] for entry in entries] == list(range(len(rows)))
    assert [entry[1:] for entry in entries] == sorted(entry[1:] for entry in entries)
    expected_timestamps = sorted(
        (row[3].strftime("%Y%m%d%H%M%S"),) for row in rows if row[1] == HOT_URL
    )
    history_df = capture_history(spark, str(crawl_dir), "http://EXAMPLE.org/news#top")
    assert collect_rows(history_df, "timestamp") == expected_timestamps


def test_archives_are_standard_gzipped_warc(crawl):
    files = list((crawl[0] / "warc").glob("*.warc.gz"))
    assert len(files) > 3
    content = gzip.decompress(files[0].read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert content.endswith(b"\r\n\r\n")


def test_prevents_url_header_injection_and_detects_truncated_archive(spark, tmp_path):
    pages_df = make_df(
        spark, [(1, "http://a/ b\r\nWARC-Type: revisit", "x", None)], PAGES_SCHEMA
    )
    ((file_name, _),) = write_warc(pages_df, str(tmp_path)).collect()
    captures_df = read_captures(spark, str(tmp_path))
    expected = [("http://a/%20b%0D%0AWARC-Type:%20revisit", "response")]
    assert collect_rows(captures_df, "url", "record_type") == expected
    archive = tmp_path / "warc" / file_name
    archive.write_bytes(archive.read_bytes()[:-5])
    with pytest.raises(PythonException, match="ends within the record"):
        captures_df.collect()


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A/b?y=2&x=1#top": "com,example)/a/b?x=1&y=2",
        "http://blog.example.com:8080": "com,example,blog:8080)/",
        "example.com?q": "com,example)/?q",
        None: "",
    }
    urls_df = make_df(spark, [(url,) for url in expected_keys], "url string")
    assert_same_rows(urls_df.select("url", url_key("url")), expected_keys.items())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_empty_input(spark, tmp_path):
    write_warc(make_df(spark, [], PAGES_SCHEMA), str(tmp_path))
    write_index(read_captures(spark, str(tmp_path)), str(tmp_path))
    assert read_index(spark, str(tmp_path)).count() == 0


def test_sample_corpus(spark, small_dir):
    captures_df = warc_captures(spark, small_dir)
    expected = run_reference_sql(load_plain_sql("warc_record_types"), small_dir)
    assert_same_rows(captures_df.select(*captures_df.columns[:5]), expected)
