"""Test streaming exact deduplication against a reference that groups the texts directly."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from settlebook.llm.exact_dedup import (
    exact_duplicates,
    read_dedup_log,
    start_exact_dedup,
)
from settlebook.llm.queries import exact_dedup
from settlebook.plain_sql import load_plain_sql
from tests.llm.corpus import prose, run_reference_sql
from tests.support import make_arrow_table, assert_same_rows


def write_input_file(folder, filename, rows):
    folder.mkdir(exist_ok=True)
    schema = "doc_id long, text string, digest string, place string, n_chars long"
    pq.write_table(
        make_arrow_table([(*row, "x", "y", 0) for row in rows], schema),
        folder / filename,
    )


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized_text = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[normalized_text].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for text, members in groups.items():
        ids, digest = [m[-1] for m in sorted(members)], hashlib.sha256(
            text.encode()
        ).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = [prose(rng, 5) for _ in range(300)]
    long_text = prose(rng, 200_000)
    early_rows = [
        *enumerate(texts, 100),
        (1, "a b"),
        (2, None),
        (3, long_text),
        (4, "tie"),
        (9, "x\xa0y"),
    ]
    late_rows = [(n, f" {text}\r\n") for n, text in enumerate(texts[::2], 1000)]
    late_rows += [
        (5, "a\t\x0b\x0cb"),
        (6, ""),
        (7, " "),
        (8, long_text),
        (0, "tie"),
        (None, "tie"),
    ]
    late_rows += [(10, "xy"), (11, "twice"), (11, "twice"), (None, "alone")]
    source = tmp_path / "in [1]"
    output = str(tmp_path / "out")
    for filename, rows in (
        ("early.parquet", early_rows),
        ("late one.parquet", late_rows),
    ):
        write_input_file(source, filename, rows)
        query = start_exact_dedup(spark, str(source), output, digest_bytes=1)
        query.awaitTermination()

    assert_same_rows(
        exact_duplicates(spark, output),
        expected_duplicate_groups(early_rows + late_rows),
    )
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal <= 256 and "rocksdbSstFileSize" in state.customMetrics
    log_rows = read_dedup_log(spark, output).filter("doc_id >= 1000").collect()
    assert all(row.first_id < 1000 for row in log_rows)
    assert {row.is_copy for row in log_rows} == {True, False}


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_input_file(tmp_path, "documents.parquet", [])
    assert exact_dedup(spark, str(tmp_path)).count() == 0


def test_sample_corpus_matches_reference(spark, small_dir):
    assert_same_rows(
        exact_dedup(spark, small_dir),
        run_reference_sql(load_plain_sql("exact_dedup"), small_dir),
    )
