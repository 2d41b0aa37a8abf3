"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.queries import substring_dedup
from settlebook.llm.substring_dedup import dedup_substrings
from settlebook.llm.suffixes import longest_previous_factors
from tests.llm.corpus import (
    documents,
    replace_random_words,
    distinct_sorted_by_id,
    assign_random_ids,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows


def brute_force(rows, window_size=100):
    seen, results = set(), {}
    for doc_id, text in distinct_sorted_by_id(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(duplicate_mask),
            spans,
            deduped_bytes,
        )
    return [results[row] for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=60), st.randoms())
def test_longest_previous_factors(values, rng):
    data, depth = bytes(values), 6
    starts = range(len(data) - depth + 1)
    positions = rng.sample(starts, len(starts))

    def common_prefix_length(a, b):
        return len(os.path.commonprefix([data[a : a + depth], data[b : b + depth]]))

    expected = [
        max(
            (common_prefix_length(a, b) for b in starts if positions[b] < positions[a]),
            default=0,
        )
        for a in starts
    ]
    args = np.frombuffer(data, np.uint8), np.array(starts), np.array(positions)
    assert longest_previous_factors(*args, depth).tolist() == expected


def test_removes_later_occurrences_with_skewed_anchors(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    long_text = prose(rng, 100_000)
    window_text = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 100,
        "b" * 101,
        "ñ" * 3000,
        "xyz\0" * 500,
    ]
    texts += [
        window_text,
        f"<{window_text}>",
        f"[{window_text[:99]}]",
        window_text + window_text,
        window_text[:50],
    ]
    texts += [
        window_text[50:],
        long_text,
        replace_random_words(rng, long_text, 50),
        f"{passage} - {passage}",
    ]
    texts += [
        prose(rng, 9) + passage[: rng.randint(60, 300)] + prose(rng, 9)
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, passage, 2) for _ in range(60)] + [passage] * 60
    rows = assign_random_ids(rng, texts)
    rows += [rows[8], (None, passage + prose(rng, 40)), *[(10**12, prose(rng, 50))] * 2]
    assert_same_rows(
        dedup_substrings(documents(spark, rows), group_pieces=3), brute_force(rows)
    )


def test_custom_window_size_with_binary_alphabet(spark):
    rng = random.Random(4)
    rows = assign_random_ids(
        rng, ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(100)]
    )
    assert_same_rows(
        dedup_substrings(documents(spark, rows), 12, 20), brute_force(rows, 12)
    )


def test_empty_input(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0


def test_sample_corpus(spark, small_dir):
    reference_rows = brute_force(
        run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_rows
    ]
    assert_same_rows(substring_dedup(spark, small_dir), expected)
