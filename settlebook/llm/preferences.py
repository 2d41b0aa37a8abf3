"""Preference pairs for training: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from settlebook.llm import arrays
from settlebook.llm.frames import aggregate_per_key, stored, text_or_empty
from settlebook.llm.tokenizing import (
    Encoder,
    BroadcastTokenizer,
    library_encoder,
    read_tokenizer,
    append_end_id,
)
from settlebook.operators.ordered import occurrence_rank

_PARTS = ("prompt", "chosen", "rejected")
_BATCH_ROWS = 500
_RESULT_SCHEMA = (
    "pair_id long, piece long, n_prompt_turns long, usable boolean, "
    "prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<tinyint>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: the role between two delimiters, the text, then `end_token` from the vocabulary."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_token: str = "<|endoftext|>"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
    turns_per_row: int = 1000,
) -> DataFrame:
    """Render pairs of conversations, each given as rows of `pair_id`, `turn`, `role` and `text`.

    The longest common prefix of turns, compared by role and text, is the `prompt`. The remaining
    turns form `chosen` and `rejected`. All three have an `_ids` column, and the completions have a
    loss `_mask` that is 1 for the text and end token of the trained role. A pair is `usable` if
    both completions have a turn by that role, which excludes identical and unpaired conversations.
    Pairs longer than `turns_per_row` turns are split across rows, numbered from 0 in `piece`.

    Null roles and texts are treated as empty, and special tokens in a text are encoded as plain
    text. Turns are ordered by number (nulls first), then by role and text. Rows are deduplicated,
    null ids form one pair, other columns are ignored, and empty inputs produce no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    end_id = Tokenizer.from_str(tokenizer_json).token_to_id(template.end_token)
    if end_id is None:
        raise ValueError(f"{template.end_token} is not a token of the vocabulary")
    turns = stored(
        _tag_side(chosen, "chosen").union(_tag_side(rejected, "rejected")).distinct(),
        "turns",
    )
    turns = occurrence_rank(turns, ["pair", "side"], ["turn", "role", "text"])
    turns = stored(turns, "turns")

    part = expr("if(occurrence <= n_prompt_turns, 'prompt', side)")
    turn = struct("occurrence", "role", "text")
    grouped_turns = (
        turns.join(_prompt_lengths(turns, template), "pair")
        .filter("side = 'chosen' or occurrence > n_prompt_turns")
        .withColumn("piece", expr(f"(occurrence - 1) div {turns_per_row}"))
        .groupBy(
            col("pair.pair_id").alias("pair_id"), "piece", "n_prompt_turns", "usable"
        )
        .agg(
            *(sort_array(collect_list(when(part == p, turn))).alias(p) for p in _PARTS)
        )
    )
    encoder_factory = partial(library_encoder, plain_specials=True)
    encoder = BroadcastTokenizer(chosen.sparkSession, tokenizer_json, encoder_factory)
    return grouped_turns.mapInArrow(
        partial(_render, encoder, template, end_id), _RESULT_SCHEMA
    )


def _tag_side(turns: DataFrame, side: str) -> DataFrame:
    return turns.select(
        struct(col("pair_id").cast("long").alias("pair_id")).alias("pair"),
        lit(side).alias("side"),
        col("turn").cast("long"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )


def _prompt_lengths(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute `n_prompt_turns` and `usable` per `pair`, shuffling only the turns' digests."""
    digest = struct("role", sha2("text", 256))
    sides = _PARTS[1:]
    aligned_turns = turns.groupBy("pair", "occurrence").agg(
        *(F.max(when(col("side") == side, digest)).alias(side) for side in sides)
    )
    first_mismatch = expr("min(occurrence) filter (where not chosen <=> rejected)")
    prompt_length = coalesce(first_mismatch - 1, F.max("occurrence"))
    last_trained_chosen, last_trained_rejected = (
        F.max(when(col(side)["role"] == template.trained_role, col("occurrence")))
        for side in sides
    )
    usable = coalesce(
        (last_trained_chosen > prompt_length) & (last_trained_rejected > prompt_length),
        lit(False),
    )
    return aggregate_per_key(
        aligned_turns,
        ["pair"],
        prompt_length.alias("n_prompt_turns"),
        usable.alias("usable"),
    )


def _render(
    encoder: BroadcastTokenizer,
    template: ChatTemplate,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            rendered = rows.drop_columns(list(_PARTS))
            for part in _PARTS:
                columns = _render_part(rows[part], encoder.get(), template, end_id)
                for suffix, column in zip(("", "_ids", "_mask"), columns):
                    rendered = rendered.append_column(part + suffix, column)
            yield rendered.drop_columns("prompt_mask")


def _render_part(
    turn_lists: pa.Array, encode: Encoder, template: ChatTemplate, end_id: int
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Render lists of turns as text, token ids and loss masks.

    Role headers are encoded separately so that no token straddles a mask boundary.
    """
    turns = turn_lists.flatten()
    offsets = arrays.lengths_to_offsets(pc.list_value_length(turn_lists).to_numpy())
    roles, bodies = (turns.field(name).cast(pa.string()) for name in ("role", "text"))
    headers = pc.binary_join_element_wise(
        template.before_role, roles, template.after_role, ""
    )
    texts = pc.binary_join_element_wise(headers, bodies, template.end_token, "")

    interleaved_indices = np.arange(2 * len(turns)).reshape(2, -1).T.ravel()
    encoded = pa.concat_arrays([encode(headers), append_end_id(encode(bodies), end_id)])
    ids, id_offsets = arrays.flatten_lists(encoded.take(interleaved_indices))
    segment_mask = np.zeros(2 * len(turns), np.int8)
    segment_mask[1::2] = pc.equal(roles, template.trained_role).to_numpy(
        zero_copy_only=False
    )
    return (
        pc.binary_join(arrays.list_array(texts, offsets), ""),
        arrays.list_array(ids, id_offsets[2 * offsets]),
        arrays.list_array(
            np.repeat(segment_mask, np.diff(id_offsets)), id_offsets[2 * offsets]
        ),
    )
