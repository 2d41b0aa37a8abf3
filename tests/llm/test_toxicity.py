"""Test the toxicity model on held-out texts. The insults are made-up words."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm import kneser_ney
from settlebook.llm.queries import toxicity_scores
from settlebook.llm.toxicity import fit_toxicity
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_words,
    prose,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(rng, count, endings=("a", "on", "ish")):
    words = random_words(rng, count)
    for pos in rng.sample(range(count), 1 + count // 40):
        words[pos] = rng.choice(["grawl", "snurk"]) + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    base_text = insulting(rng, 200)
    toxic_texts = [insulting(rng, 100) for _ in range(60)] + [
        replace_random_words(rng, base_text, 1) for _ in range(200)
    ]
    examples = [(text, 1) for text in toxic_texts] + [
        (prose(rng, 100), 0) for _ in range(600)
    ]
    examples += [(None, 1), ("", 0), (prose(rng, 9), None), (prose(rng, 9), 7)]
    labels = [(n, label) for n, (_, label) in enumerate(examples)] + [
        (0, 0),
        (1, 1),
        (None, 1),
    ]
    docs_df = documents(
        spark, [(n, text) for n, (text, _) in enumerate(examples)] + [(None, "x")]
    )
    return fit_toxicity(
        docs_df, add_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))
    )


def test_detects_unseen_inflections_and_keeps_clean_texts(spark, model):
    rng = random.Random(14)
    clean_texts = [
        None,
        "",
        " ",
        "日本語",
        *(prose(rng, size) for size in [3, 50, 500, 200_000] * 3),
    ]
    toxic_texts = [
        insulting(rng, size, ["ery", "ette"]) for size in [10, 100, 1000, 50_000] * 3
    ]
    clean_rows = [*enumerate(clean_texts), (None, clean_texts[5]), (4, clean_texts[4])]
    input_df = documents(spark, [*clean_rows, *enumerate(toxic_texts, 100)])
    scores = collect_rows(model.score(input_df), "score")
    assert len(scores) == len(clean_rows) + len(toxic_texts) and all(
        0 <= score <= 1 for (score,) in scores
    )
    assert model.drop_toxic(input_df).columns == input_df.columns
    assert_same_rows(model.drop_toxic(input_df).select("doc_id", "text"), clean_rows)
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_scores_are_zero_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    scores_df = fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA)).score(
        docs_df
    )
    assert collect_rows(scores_df, "score") == [(0.0,), (0.0,)]


@pytest.mark.parametrize("context", [b" graw", b"ba ke", b"zzzba", b"\xff" * 5])
def test_both_language_models_give_valid_probability_distributions(context):
    rng = random.Random(15)
    partial_counts = [
        (*columns, label)
        for label, generate_text in enumerate((prose, insulting))
        for columns in kneser_ney.count(
            pa.array([generate_text(rng, 100) for _ in range(40)])
        )
    ]
    ngrams = np.unique(np.concatenate([part[0] for part in partial_counts]))
    totals = np.zeros((2, len(ngrams), 2), int)
    for part_ngrams, counts, doc_frequencies, label in partial_counts:
        totals[:, ngrams.searchsorted(part_ngrams), label] = counts, doc_frequencies
    continuations = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    probabilities = kneser_ney.probabilities(
        kneser_ney.fit(ngrams, *totals), continuations
    )
    assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-5
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, sample_dir):
    labels = dict(run_reference_sql("SELECT doc_id, toxic FROM labels", sample_dir))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    num_errors = sum(row.predicted != labels[row.doc_id] for row in held_out_rows)
    assert num_errors <= sum(labels[row.doc_id] for row in held_out_rows) / 2
