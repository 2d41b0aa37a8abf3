"""Test near-duplicate clustering against all-pairs Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from settlebook.llm.components import find_component_roots
from settlebook.llm.near_dedup import (
    drop_near_duplicates,
    min_max_signatures,
    near_duplicates,
)
from settlebook.llm.queries import near_dedup
from tests.llm.corpus import (
    documents,
    replace_random_words,
    distinct_sorted_by_id,
    assign_random_ids,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, make_df


def connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    sorted_rows = distinct_sorted_by_id(rows)
    shingle_sets = [shingles(text) for _, text in sorted_rows]
    edges = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 7 * overlap >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    roots = connected_components(len(shingle_sets), edges)
    results = {
        row: (row[0], len(shingle_sets[i]), sorted_rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(sorted_rows)
    }
    return [results[row] for row in rows]


def test_clusters_near_similarity_threshold(spark):
    rng = random.Random(5)
    base = prose(rng, 120)
    passage = prose(rng, 100)
    long_text = prose(rng, 100_000)
    chain_words = prose(rng, 400).split()
    eight_words = "a b c d e f g h"
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        eight_words,
        eight_words[:-2],
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        "la " * 50,
        "la " * 5,
        "la la",
    ]
    texts += [
        replace_random_words(rng, base, rng.randint(2, 5)) for _ in range(150)
    ] + [prose(rng, 30)] * 80
    texts += [f"{passage} {prose(rng, rng.randint(10, 45))}" for _ in range(80)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    rows = assign_random_ids(rng, texts)
    rows += [rows[20], rows[0], (None, eight_words)]
    assert_same_rows(near_duplicates(documents(spark, rows)), brute_force(rows))


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (2, None),
        (4, None),
        (None, "other"),
    ]
    input_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[2:])


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, signature_length = 4000, 64
    unions = (
        np.random.default_rng(1).integers(0, 2**63, (num_pairs, 6)).astype(np.uint64)
    )
    offsets = 5 * np.arange(num_pairs + 1)
    left, right = (
        min_max_signatures(sets.ravel(), offsets, signature_length)
        for sets in (unions[:, :5], unions[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(4 / 6, abs=0.004)
    assert estimates.var() < 0.9 * (4 / 6) * (2 / 6) / signature_length


def test_connected_components_of_chain_and_star_graphs(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(600), 600)
    edges = [
        *zip(nodes[:100], nodes[1:101]),
        *((nodes[200], neighbor) for neighbor in nodes[200:400]),
    ]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(80)]
    roots = connected_components(600, edges)
    expected = [(node, root) for node, root in enumerate(roots) if node != root]
    assert_same_rows(
        find_component_roots(make_df(spark, edges * 2, "a long, b long")), expected
    )


def test_sample_corpus(spark, small_dir):
    rows = run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    assert_same_rows(near_dedup(spark, small_dir), brute_force(rows))
