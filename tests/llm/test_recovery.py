"""Test that results are unchanged when executors lose shuffle output mid-job."""

from __future__ import annotations

from settlebook.llm.near_dedup import near_duplicates
from settlebook.llm.queries import corpus_table
from settlebook.llm.substring_dedup import dedup_substrings
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_rows
from tests.test_restarts import losing_shuffle_output


def test_recovers_from_lost_shuffle_output(spark, small_dir):
    docs_df = corpus_table(spark, small_dir, "documents")
    rows = run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    with losing_shuffle_output(spark, times=15):
        assert_same_rows(
            dedup_substrings(docs_df), test_substring_dedup.brute_force(rows)
        )
    with losing_shuffle_output(spark, times=15):
        assert_same_rows(near_duplicates(docs_df), test_near_dedup.brute_force(rows))
