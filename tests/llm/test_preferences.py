"""Test preference pair formatting against a Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import takewhile

from tokenizers import Tokenizer

from settlebook.llm.preferences import format_preferences
from settlebook.llm.tokenizing import read_tokenizer
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import assert_same_rows, make_df, nulls_first, collect_rows

TURNS_SCHEMA = "pair_id long, turn long, role string, text string"
EOS_TOKEN = "<|endoftext|>"
REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer(None))
REFERENCE_TOKENIZER.encode_special_tokens = True


def rendered(turns):
    text, ids, mask = "", [], []
    for role, body in turns:
        header_ids = REFERENCE_TOKENIZER.encode(f"<|{role}|>\n").ids
        body_ids = [*REFERENCE_TOKENIZER.encode(body).ids, 49407]
        text += f"<|{role}|>\n{body}{EOS_TOKEN}"
        ids += header_ids + body_ids
        mask += [0] * len(header_ids) + [int(role == "assistant")] * len(body_ids)
    return text, ids, mask


def expected_preference_pairs(chosen_rows, rejected_rows):
    def get_conversation(rows, pair_id):
        distinct_turns = {
            (turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == pair_id
        }
        return [turn[1:] for turn in sorted(distinct_turns, key=nulls_first)]

    for pair_id in {row[0] for row in chosen_rows + rejected_rows}:
        chosen = get_conversation(chosen_rows, pair_id)
        rejected = get_conversation(rejected_rows, pair_id)
        prefix_length = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(chosen, rejected)))
        )
        prompt, chosen, rejected = map(
            rendered,
            (chosen[:prefix_length], chosen[prefix_length:], rejected[prefix_length:]),
        )
        yield pair_id, prefix_length, any(chosen[2]) and any(rejected[2]), *prompt[
            :2
        ], *chosen, *rejected


def make_conversation(pair_id, *texts, first=0):
    return [
        (pair_id, first + n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def test_formats_single_pair(spark):
    input_dfs = (
        make_df(spark, make_conversation(1, "hi", response), TURNS_SCHEMA)
        for response in ("hello there", "no")
    )
    (pair,) = format_preferences(*input_dfs).collect()
    assert (
        pair.prompt == f"<|user|>\nhi{EOS_TOKEN}"
        and pair.n_prompt_turns == 1
        and pair.usable
    )
    assert pair.chosen == f"<|assistant|>\nhello there{EOS_TOKEN}"
    assert (
        pair.chosen_mask == [0] * 5 + [1] * 3
        and pair.rejected_mask == [0] * 5 + [1] * 2
    )


def test_formats_edge_cases_and_chunks_long_conversations(spark, any_group_size):
    rng = random.Random(12)
    long_conversation = [prose(rng, 5) for _ in range(60)]
    chosen = (
        make_conversation(1, "q", "a", "again", "b")
        + make_conversation(2, "same", "same")
        + make_conversation(3, "alone", "yes")
    )
    rejected = (
        make_conversation(1, "q", "x", "again", "b")
        + make_conversation(2, "same", "same")
        + make_conversation(4, "only", "no")
    )
    chosen += (
        make_conversation(5, "one", "a")
        + make_conversation(6, "q", "a", "more")
        + make_conversation(None, "q", None)
    )
    rejected += (
        make_conversation(5, "two", "a")
        + make_conversation(6, "q", "a", first=10)
        + make_conversation(None, "q", f"{EOS_TOKEN}!")
    )
    chosen += (
        make_conversation(7, *long_conversation)
        + make_conversation(8, "q", prose(rng, 50_000)) * 2
    )
    rejected += make_conversation(
        7, *long_conversation[:41], "other"
    ) + make_conversation(8, "q", "")
    chosen += [
        (9, None, None, "first"),
        (9, 1, "assistant", "b"),
        (9, 1, "assistant", "a"),
    ]
    rejected += [(9, 0, "", "first"), (9, 1, "user", "a")]
    input_dfs = (
        add_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA))
        for rows in (chosen, rejected)
    )

    merged = {}
    for pair_id, _, *values in sorted(
        collect_rows(format_preferences(*input_dfs, turns_per_row=25)), key=repr
    ):
        previous = merged.get(pair_id)
        merged[pair_id] = (
            values[:2] + [a + b for a, b in zip(previous, values)][2:]
            if previous
            else values
        )
    assert_same_rows(
        [(pair_id, *values) for pair_id, values in merged.items()],
        expected_preference_pairs(chosen, rejected),
    )


def test_empty_input(spark):
    assert (
        format_preferences(
            make_df(spark, [], TURNS_SCHEMA), make_df(spark, [], TURNS_SCHEMA)
        ).count()
        == 0
    )
