"""Test the pipeline end to end on the sample corpus plus synthetic documents."""

from __future__ import annotations

import random
import re
import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from settlebook.llm import tokenizing
from settlebook.llm.arrays import bounded_batches
from tests.llm.corpus import documents, prose, run_reference_sql
from tests.llm.test_bpe import library_ids

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_applies_every_filter_and_tokenizes_clean_documents(
    spark, sample_dir, tmp_path
):
    rng = random.Random(16)
    clean_text = prose(rng, 300)
    footer = prose(rng, 12)
    unique_text = prose(rng, 80)
    ((benchmark_text,),) = run_reference_sql(
        "SELECT arg_max(text, length(text)) FROM benchmark", sample_dir
    )
    synthetic_texts = {
        -6: f"{clean_text}\n{footer}",
        -5: f"{unique_text}\n{footer.upper()}",
        -4: clean_text.replace(" ba", "\nba"),
        -3: f"{prose(rng, 200)} {' '.join(benchmark_text.split())} {prose(rng, 200)}",
        -2: "You stupid idiot, you worthless moron, you pathetic loser.",
        -1: None,
    }
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    synthetic_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(synthetic_rows, docs.schema)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{name}.parquet", tmp_path)

    encoded = {
        row.doc_id: row.ids
        for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    encoded_synthetic = {doc_id: ids for doc_id, ids in encoded.items() if doc_id < 0}
    assert encoded_synthetic == {
        -6: library_ids(synthetic_texts[-6]),
        -5: library_ids(unique_text),
        -1: [],
    }
    assert 0.7 * len(docs) < len(encoded) < 0.9 * len(docs)


@pytest.mark.parametrize(
    ("chosen", "most_bytes"), [(None, 4_300_000), ("1m", 1_100_000)]
)
def test_limits_arrow_batch_size_for_long_texts(spark, sample_dir, chosen, most_bytes):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    docs_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id as doc_id", "repeat('ba ', 10000) as text"
    )
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    if chosen:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, chosen)
    try:
        corpus_pipeline.tokenize(spark, docs_df, sample_dir)
        batch_sizes = [
            row.bytes
            for row in docs_df.mapInArrow(get_batch_sizes, "bytes long").collect()
        ]
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    assert max(batch_sizes) < most_bytes
    assert sum(batch_sizes) > 30_000_000


def test_releases_unused_arrow_memory_after_each_batch(monkeypatch):
    batch = pa.record_batch({"text": ["ba", "ke", "li"]})
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [len(chunk) for chunk in bounded_batches([batch, batch], 4)] == [2, 1, 2, 1]
    assert pool.release_unused.call_count == 2


def test_stage_returns_previously_freed_jvm_memory_to_os(spark, tmp_path):
    def get_jvm_rss_mb():
        status = Path(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/status"
        ).read_text()
        return int(re.search(r"VmRSS:\s+(\d+)", status)[1]) / 1000

    docs_df = documents(spark, [])
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    blocks = [platform.allocateMemory(100_000) for _ in range(3000)]
    for i, block in enumerate(blocks):
        platform.setMemory(block, 1, 100_000)
        # Keep a few blocks allocated so the allocator does not return the rest to the OS itself.
        if i % 20:
            platform.freeMemory(block)
    rss_before = get_jvm_rss_mb()
    corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    rss_after = get_jvm_rss_mb()
    for block in blocks[::20]:
        platform.freeMemory(block)
    assert rss_before - rss_after > 150


def test_only_workers_build_the_vocabulary(spark, tmp_path, monkeypatch):
    tokenizer_spy = Mock(wraps=tokenizing.Tokenizer)
    monkeypatch.setattr(tokenizing, "Tokenizer", tokenizer_spy)
    encoded_df = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, "ba ke")]), str(tmp_path)
    )
    assert encoded_df.first().ids == library_ids("ba ke")
    assert (
        max(len(call.args[0]) for call in tokenizer_spy.from_str.call_args_list)
        < 10_000
    )
