"""Tests for fuzzy matching of numbered branch names that differ only in a short substring."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa

from settlebook.operators.similar import find_candidate_pairs, find_similar_texts
from tests.support import assert_same_rows


def test_candidate_count_scales_with_matches_not_cross_product(spark):
    numbers = random.Random(1).sample(range(100_000), 2400)
    names = [f"cocina central sucursal no {number:05}" for number in numbers]
    misspelt = [name[:-3] + name[-2:] for name in names[:50]] + [
        n + "77" for n in names[:50]
    ]
    typed = pa.table({"a": names[1200:] + misspelt})
    known = pa.table({"b": names[:1200]})
    expected_pairs = duckdb.sql(
        "SELECT a, b, levenshtein(a, b) AS distance FROM typed, known WHERE distance <= 2"
    ).fetchall()
    input_dfs = spark.createDataFrame(typed), spark.createDataFrame(known)
    assert_same_rows(find_similar_texts(*input_dfs), expected_pairs)
    assert (
        find_candidate_pairs(*input_dfs).count()
        < 25 * (len(names) + len(expected_pairs))
        < 1200 * 1300 / 2
    )
