"""Test writing token IDs to ORC files and reading them back."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyarrow import orc

from settlebook.llm.queries import token_files
from settlebook.llm.token_store import read_tokens, write_tokens
from tests.llm.corpus import documents, assign_random_ids, prose, run_reference_sql
from tests.llm.test_bpe import EDGE_CASE_TEXTS, library_ids
from tests.support import assert_same_rows


def expected_token_layout(rows):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        token_ids = [*library_ids(text), 1]
        yield doc_id, offset, len(token_ids), token_ids
        offset += len(token_ids)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rng = random.Random(10)
    store_dir = tmp_path_factory.mktemp("tokens")
    rows = assign_random_ids(
        rng, EDGE_CASE_TEXTS + [prose(rng, 3) for _ in range(24_000)]
    )
    rows += [(None, "last"), (7, "b"), (7, "a"), (7, "a")]
    writer_session = spark.newSession()
    writer_session.conf.set("spark.sql.shuffle.partitions", 3)
    writer_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_tokens(
        documents(writer_session, rows), str(store_dir), 1, stripe_bytes=1 << 12
    )
    return store_dir, rows


def test_token_ids_round_trip_in_document_order(spark, store):
    store_dir, rows = store
    assert_same_rows(read_tokens(spark, str(store_dir)), expected_token_layout(rows))


def test_orc_stripes_are_sorted_by_doc_id(store):
    files = [orc.ORCFile(path) for path in sorted((store[0] / "tokens").glob("*.orc"))]
    assert len(files) > 1 and max(file.nstripes for file in files) > 1
    assert {file.row_index_stride for file in files} == {1000}
    doc_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert doc_ids[:-1] == sorted(doc_ids[:-1]) and doc_ids[-1] is None


def test_indexes_and_bloom_filters_prune_lookups(spark, store):
    store_dir, rows = store

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(store_dir / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    missing_id = min(set(range(5000, 6000)) - {doc_id for doc_id, _ in rows})
    assert 0 < count_scanned_rows(rows[0][0]) <= 1000
    assert count_scanned_rows(missing_id) == 0


def test_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), 1)
    assert read_tokens(spark, str(tmp_path)).count() == 0


def test_sample_corpus(spark, small_dir):
    reference_rows = expected_token_layout(
        run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    )
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in reference_rows
    ]
    assert_same_rows(token_files(spark, small_dir), expected)
