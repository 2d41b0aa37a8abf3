"""Tests comparing running totals, connected components and the similarity join with pure Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from settlebook.operators.components import connected_components
from settlebook.operators.ordered import (
    has_hot_group,
    mutual_best_pairs,
    running_totals,
)
from settlebook.operators.similar import find_similar_texts
from tests.support import assert_same_rows, make_df, collect_rows


def test_running_totals_with_null_and_hot_keys(spark, any_group_size):
    rng = random.Random(1)
    keys = [None, None, "hot", "hot", "hot", "hot", *"abc"]
    rows = [
        (rng.choice(keys), rng.choice([None, 1]), n, rng.randint(-5, 9))
        for n in range(900)
    ]
    totals, expected = Counter(), []
    for row in rows:
        totals[row[:2]] += row[3]
        expected.append((*row, totals[row[:2]]))
    rng.shuffle(rows)
    df = make_df(spark, rows, "name string, part int, step int, value int")
    result_df = running_totals(df, ["name", "part"], ["step"], {"total": col("value")})
    assert_same_rows(result_df, expected)


def test_has_hot_group_detects_skew_from_sample(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id) as skewed", "id % 100 as even"
    )
    assert has_hot_group(df, ["skewed"])
    assert not has_hot_group(df, ["even"])


def test_mutual_best_pairs_does_not_fall_back_to_second_best(spark):
    candidates = [(1, "a", 1), (2, "a", 2), (2, "b", 3), (3, None, 4), (4, None, 5)]
    candidates_df = make_df(spark, candidates, "deposit int, payout string, gap int")
    result_df = mutual_best_pairs(candidates_df, ["deposit"], ["payout"], ["gap"])
    assert_same_rows(result_df, [(1, "a", 1), (3, None, 4)])


def test_connected_components_on_chains_stars_cycles_and_singletons(
    spark, any_group_size
):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    star = range(200, 300)
    cycle = range(300, 310)
    edges = [*zip(chain, chain[1:]), *((200, n) for n in star), (400, 400)]
    edges += [(n, 300 + (n + 1) % 10) for n in cycle] * 2
    rng.shuffle(edges)
    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, edges, "a long, b long"))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        [*star],
        [*cycle],
        [400],
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_find_similar_texts_returns_all_pairs_within_edit_distance(spark):
    rng = random.Random(3)
    alphabet = "ab ñ😀"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text)), len(text) // 2])
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [1, 2, 3, 5, 8, 9, 20, 31] * 4 + [90]
    references = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    queries = {
        apply_random_edits(text) for text in sorted(references) for _ in range(25)
    } - {""}
    expected_pairs = [
        (query, reference, distance)
        for query in queries
        for reference in references
        if abs(len(query) - len(reference)) <= 2
        and (distance := edit_distance(query, reference)) <= 2
    ]
    result_df = find_similar_texts(
        make_df(spark, zip(queries), "typed string"),
        make_df(spark, zip(references), "known string"),
    )
    assert_same_rows(result_df, expected_pairs)
