"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import random
import re

import pytest

from settlebook.llm.decontamination import detect_contamination, drop_contaminated
from settlebook.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    documents,
    replace_random_words,
    assign_random_ids,
    prose,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, nulls_first

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def shingles(tokens, width):
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def brute_force(docs, items):
    item_features = [(item_id, words(text)) for item_id, text in items if words(text)]
    item_features = [
        (item_id, min(5, len(w)), shingles(w, min(5, len(w))))
        for item_id, w in item_features
    ]
    for doc_id, text in docs:
        doc_shingles = {
            width: shingles(words(text), width)
            for width in {item[1] for item in item_features}
        }
        scores = [
            (item_id, len(item_shingles & doc_shingles[width]) / len(item_shingles))
            for item_id, width, item_shingles in item_features
        ]
        matches = [(item_id, score) for item_id, score in scores if score >= 0.75]
        ids = sorted(
            {item_id for item_id, _ in matches}, key=lambda value: nulls_first([value])
        )
        yield doc_id, bool(matches), ids, max(
            (score for _, score in matches), default=0.0
        )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(2)
    texts = [prose(rng, size) for size in (5, 6, 8, 12, 20, 21, 36, 44, 68, 200, 900)]
    items = [
        *enumerate(texts),
        (3, texts[3]),
        (50, None),
        (51, " ? "),
        (52, "Quux frob"),
    ]
    items.append((None, prose(rng, 30)))
    docs = [
        None,
        "",
        "quux",
        "a QUUX, frob!",
        prose(rng, 150_000) + " " + texts[0],
        items[-1][1],
    ]
    for text in texts:
        tokens = text.split()
        scattered_shingles = " | gap | ".join(
            " ".join(tokens[i : i + 5]) for i in range(len(tokens) - 4)
        )
        prefixes = (
            " ".join(tokens[: 4 + round(fraction * (len(tokens) - 4))])
            for fraction in (0.7, 0.75, 0.8)
        )
        for variant in (
            text,
            text.upper(),
            replace_random_words(rng, text, 1),
            scattered_shingles,
            *prefixes,
        ):
            docs.append(
                f"{prose(rng, rng.randrange(900))} ({variant}) {prose(rng, 40)}"
            )
    docs = assign_random_ids(rng, docs + [prose(rng, 300) for _ in range(20)])
    return [*docs, docs[7], (None, texts[1] + "\n" + texts[2])], items


@pytest.mark.parametrize("shard_bytes", [1 << 20, 4000])
def test_detect_contamination_matches_brute_force(spark, planted, shard_bytes):
    docs, items = planted
    benchmark_df = add_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    result_df = detect_contamination(
        documents(spark, docs), benchmark_df, shard_bytes=shard_bytes
    )
    assert_same_rows(result_df, brute_force(docs, items))


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark, planted):
    docs, items = planted
    input_df = documents(spark, docs)
    clean_df = drop_contaminated(input_df, make_df(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == input_df.columns
    expected = [
        row for row, result in zip(docs, brute_force(docs, items)) if not result[1]
    ]
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_tables_and_null_text(spark):
    single_row = [(1, "some words")]
    assert (
        detect_contamination(
            documents(spark, []), make_df(spark, single_row, ITEMS_SCHEMA)
        ).count()
        == 0
    )
    empty_benchmark_result = detect_contamination(
        documents(spark, single_row), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_same_rows(empty_benchmark_result, [(1, False, [], 0.0)])
    null_text_result = detect_contamination(
        documents(spark, [(1, None)]), make_df(spark, single_row, ITEMS_SCHEMA)
    )
    assert_same_rows(null_text_result, [(1, False, [], 0.0)])


def test_sample_corpus_matches_reference(spark, small_dir):
    docs = run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    expected = list(brute_force(docs, run_reference_sql("FROM benchmark", small_dir)))
    assert any(row[1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, small_dir), expected)
