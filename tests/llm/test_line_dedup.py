"""Test line deduplication against a brute-force comparison of all line pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from settlebook.llm import line_dedup as operator
from settlebook.llm.line_dedup import dedup_lines, drop_repeated_lines
from settlebook.llm.queries import line_dedup
from tests.llm.corpus import (
    documents,
    replace_random_words,
    distinct_sorted_by_id,
    assign_random_ids,
    prose,
    run_reference_sql,
)
from tests.llm.test_near_dedup import connected_components
from tests.support import assert_same_rows


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def brute_force(rows, min_percent=80):
    def tokenize(line):
        return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))

    lines_by_row = {
        row: [] if row[1] is None else row[1].split("\n")
        for row in distinct_sorted_by_id(rows)
    }
    distinct_lines = list(
        dict.fromkeys(
            w for lines in lines_by_row.values() for w in map(tokenize, lines) if w
        )
    )
    word_bags = [
        {(word, k) for word, n in Counter(w).items() for k in range(n)}
        for w in distinct_lines
    ]

    def is_similar(a, b):
        max_length = max(len(distinct_lines[a]), len(distinct_lines[b]))
        max_edits = (100 - min_percent) * max_length // 100
        min_edits = max_length - len(word_bags[a] & word_bags[b])
        return (
            min_edits <= max_edits
            and edit_distance(distinct_lines[a], distinct_lines[b]) <= max_edits
        )

    edges = (
        pair
        for pair in combinations(range(len(distinct_lines)), 2)
        if is_similar(*pair)
    )
    cluster_by_line = dict(
        zip(distinct_lines, connected_components(len(distinct_lines), edges))
    )
    seen = set()
    results = {}
    for row, lines in lines_by_row.items():
        removed = []
        for line_index, line in enumerate(map(tokenize, lines)):
            if line and cluster_by_line[line] in seen:
                removed.append(line_index)
            seen.add(cluster_by_line.get(line))
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        results[row] = row[0], row[1] and deduped_text, len(lines), removed
    return [results[row] for row in rows]


def test_keeps_only_first_line_per_cluster(spark):
    rng = random.Random(7)
    bases = [prose(rng, size) for size in (10, 40, 60)]
    lines = [
        replace_random_words(rng, base, rng.randint(0, 2))
        for base in bases
        for _ in range(60)
    ]
    lines += [" ".join(rng.sample(bases[1].split(), 40)) for _ in range(5)]
    lines += [f"Updated on {day} May by the staff of the site." for day in range(1, 30)]
    lines += ["", "", "---", "---", "Menu", " MENU! \r", "menú", "日本語", "日本語"]
    lines += [prose(rng, 20) for _ in range(100)] + [prose(rng, 20_000)] * 2
    around_5000_bytes = prose(rng, 900)
    lines += [around_5000_bytes[:length] for length in range(4650, 4850, 10)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    rows = assign_random_ids(rng, [*texts, None, "", "\n\n", "same\nsame\n"])
    rows += [*[rows[3]] * 200, (None, "menu\nof no id")]
    expected = brute_force(rows)
    assert (
        sum("Updated" in (row[1] or "") for row in {row[:2] for row in expected}) == 1
    )
    assert_same_rows(dedup_lines(documents(spark, rows)), expected)


def test_drops_emptied_documents_and_preserves_columns(spark):
    input_df = documents(
        spark, [(1, "top\nbody"), (2, "Top\n"), (3, "top\nown"), (4, None), (5, " ")]
    )
    deduped_df = drop_repeated_lines(input_df)
    assert deduped_df.columns == input_df.columns
    expected = [(1, "top\nbody"), (3, "own"), (4, None), (5, " ")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


@pytest.mark.parametrize("min_percent", [40, 60, 80, 100])
def test_matches_exactly_the_pairs_within_threshold(spark, min_percent):
    rng, texts = random.Random(8), []
    for size in range(1, 32):
        max_edits = (100 - min_percent) * size // 100
        for num_edits in (max_edits, max_edits + 1):
            for num_deleted, num_inserted in ((1, 1), (1, 0), (0, 1)):
                base = prose(rng, size).split()
                variant = list(base)
                # Evenly spaced edits leave the fewest word n-grams intact.
                for edit in reversed(range(num_edits)):
                    pos = (2 * edit + 1) * size // (2 * num_edits)
                    variant[pos : pos + num_deleted] = prose(rng, num_inserted).split()
                texts.append(f"{' '.join(base)}\n{' '.join(variant)}")
    rows = assign_random_ids(rng, texts)
    result_df = dedup_lines(documents(spark, rows), min_percent=min_percent)
    assert_same_rows(result_df, brute_force(rows, min_percent))


def test_finds_near_duplicates_among_many_lines_sharing_a_passage(spark):
    rng = random.Random(9)
    passage = prose(rng, 20)
    lines = [f"{passage} {prose(rng, rng.randint(4, 9))}" for _ in range(80)]
    lines += [replace_random_words(rng, line, rng.randint(4, 6)) for line in lines]
    lines += [
        " ".join(rng.choices(["ba", "ke"], k=rng.randint(4, 24))) for _ in range(80)
    ]
    rows = assign_random_ids(rng, lines)
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))


def spy_on_input_sizes(monkeypatch, func_name):
    """Patch `func_name` and return a list recording its first argument's row count per call."""
    row_counts = []
    original = getattr(operator, func_name)

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(operator, func_name, spy)
    return row_counts


def test_shared_phrase_does_not_create_oversized_buckets(spark, monkeypatch):
    rng = random.Random(10)
    common_words = [f"word{n}" for n in range(60)]
    lines = [" ".join(rng.choices(common_words, k=40)) for _ in range(200)]
    lines = [f"{line} rare{n % 10}" for n, line in enumerate(lines)]
    rows = assign_random_ids(rng, [*lines, replace_random_words(rng, lines[0], 8)])
    oversized_row_counts = spy_on_input_sizes(monkeypatch, "_by_rarest_words")
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))
    assert oversized_row_counts == [0]


def test_prunes_oversized_bucket_pairs_sharing_one_rare_word(spark, monkeypatch):
    rng = random.Random(11)
    passage = prose(rng, 24)
    rare_words = [f"word{n}" for n in range(1500)]
    lines = [f"{passage} {' '.join(rng.sample(rare_words, 16))}" for _ in range(300)]
    rows = assign_random_ids(rng, [*lines, replace_random_words(rng, lines[0], 8)])
    candidate_counts = spy_on_input_sizes(monkeypatch, "with_contents")
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))
    assert 0 < sum(candidate_counts) < 10


def test_repetition_within_a_line_does_not_create_oversized_buckets(spark, monkeypatch):
    rng = random.Random(12)
    lines = [" ".join([f"first{n} second{n} third{n}"] * 30) for n in range(20)]
    lines += [" ".join(["ba ke li mo"] * repeats) for repeats in (4, 5, 7)]
    rows = assign_random_ids(rng, lines)
    oversized_row_counts = spy_on_input_sizes(monkeypatch, "_by_rarest_words")
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))
    assert oversized_row_counts == [0]


def test_prunes_long_line_pairs_sharing_only_boilerplate(spark, monkeypatch):
    rng = random.Random(13)
    common_words = [f"word{n}" for n in range(100)]
    phrases = [" ".join(f"phrase{n}part{k}" for k in range(5)) for n in range(20)]
    lines = [
        " ".join(
            f"{' '.join(rng.choices(common_words, k=15))} {phrase}"
            for phrase in rng.sample(phrases, 4)
        )
        for _ in range(150)
    ]
    rows = assign_random_ids(
        rng,
        [*lines, replace_random_words(rng, lines[0], 16), lines[1].split(" ", 16)[-1]],
    )
    oversized_row_counts = spy_on_input_sizes(monkeypatch, "_by_rarest_words")
    candidate_counts = spy_on_input_sizes(monkeypatch, "with_contents")
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))
    assert (oversized_row_counts, sum(candidate_counts)) == ([0], 2)


def test_lines_sharing_only_first_and_last_word_are_not_candidates(spark, monkeypatch):
    lines = [
        f"first{n % 9} one{n} two{n} three{n} four{n} last{n % 2}" for n in range(90)
    ]
    rows = list(enumerate(lines))
    group_counts = spy_on_input_sizes(monkeypatch, "_sharing_a_run")
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))
    assert group_counts == [0]


def test_matches_short_lines_with_two_edits_at_any_positions(spark):
    texts = []
    for n, positions in enumerate(combinations(range(10), 2)):
        for edit_type, replacement in (("changed", ["other"]), ("dropped", [])):
            base = [f"{edit_type}{n}word{pos}" for pos in range(10)]
            variant = list(base)
            for pos in reversed(positions):
                variant[pos : pos + 1] = replacement
            texts.append(f"{' '.join(base)}\n{' '.join(variant)}")
    result_df = dedup_lines(documents(spark, enumerate(texts)))
    assert_same_rows(
        result_df.select("doc_id", "removed"), [(n, [1]) for n in range(len(texts))]
    )


def test_ignores_punctuation_and_whitespace_between_words(spark):
    lines = ["ba ké 7", "Ba, Ké. 7.", " ba  ké , 7 ", "ba,ké.7", "ba\tké\xa07!"]
    rows = list(enumerate([*lines, "baké 7", ". ", ". "]))
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))


def test_counts_edits_between_common_prefix_and_suffix(spark):
    rng, texts = random.Random(14), []
    for n in range(150):
        words = [f"one{n}", f"two{n}"]
        base = rng.choices(words, k=rng.randint(4, 20))
        variant = list(base)
        for _ in range(rng.randint(1, 5)):
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                words, k=rng.randint(0, 2)
            )
        texts.append(f"{' '.join(base)}\n{' '.join(variant)}")
    rows = assign_random_ids(rng, texts)
    assert_same_rows(dedup_lines(documents(spark, rows)), brute_force(rows))


def test_matches_very_long_lines_within_threshold(spark):
    words = [f"word{n}" for n in range(10_000)]
    lines = [words, words[2000:], words[:-2001]]
    result_df = dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert_same_rows(
        result_df.select("doc_id", "removed"), [(0, []), (1, [0]), (2, [])]
    )


def test_shuffles_far_fewer_records_than_words(spark):
    def count_shuffle_records():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(
            tracker.getJobInfo, context.statusTracker().getJobIdsForTag("long-lines")
        )
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
            for n in stages
        )

    rng = random.Random(15)
    lines = [prose(rng, 200) for _ in range(500)]
    docs_df = documents(
        spark, enumerate([*lines, replace_random_words(rng, lines[0], 40)])
    )
    spark.sparkContext.addJobTag("long-lines")
    try:
        assert_same_rows(
            dedup_lines(docs_df).filter("size(removed) > 0").select("doc_id"), [(500,)]
        )
    finally:
        spark.sparkContext.removeJobTag("long-lines")
    assert 0 < count_shuffle_records() < 200 * len(lines) // 10


def test_sample_corpus(spark, small_dir):
    reference_rows = brute_force(
        run_reference_sql("SELECT doc_id, text FROM documents", small_dir)
    )
    expected = [
        (doc_id, num_lines, len(removed), text)
        for doc_id, text, num_lines, removed in reference_rows
    ]
    assert_same_rows(line_dedup(spark, small_dir), expected)
