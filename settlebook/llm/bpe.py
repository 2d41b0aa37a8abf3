"""Backtracking byte-pair encoding (BPE), with decoding via an offset table.

A word's BPE encoding is its only tokenization in which all adjacent tokens are compatible,
meaning that applying the merges would leave each pair unchanged. Instead of replaying merges,
the encoder uses an Aho-Corasick automaton to find the longest token at each position and
backtracks to shorter tokens when a pair is incompatible. Failed positions are never revisited,
so the running time is linear in the word length.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col
from tokenizers import Tokenizer

from settlebook.llm.arrays import (
    binary_array,
    bounded_batches,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from settlebook.llm.frames import select_texts
from settlebook.llm.tokenizing import (
    BATCH_BYTES,
    BroadcastTokenizer,
    ignores_white_space,
    read_tokenizer,
    tokenizer_rules,
    word_encoder,
)

# Code point offset that distinguishes a word-final character from the same character mid-word.
_END_OF_WORD_OFFSET = 0x1000
_PAIR_CACHE_SIZE = 500_000
_NONE = -1


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning `doc_id`, `n_tokens` and `ids`.

    Null, empty and blank texts produce no tokens. Null document IDs and duplicate rows are
    preserved, and other columns are ignored. Special token strings are encoded as those tokens.
    Set `with_decoded` to add a `decoded` column with the text decoded from the token IDs.
    """
    map_fn = partial(
        _encode, _broadcast_codec(docs.sparkSession, tokenizer_file), with_decoded
    )
    schema = (
        "doc_id long, n_tokens long, ids array<int>" + ", decoded string" * with_decoded
    )
    return select_texts(docs).mapInArrow(map_fn, schema)


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode each row's `ids` into space-separated tokens, returning `doc_id` and `text`.

    Null and out-of-vocabulary token IDs are skipped. A null list decodes to an empty string.
    """
    ids = array_compact(col("ids").cast("array<long>")).alias("ids")
    map_fn = partial(_decode, _broadcast_codec(encoded.sparkSession, tokenizer_file))
    input_df = encoded.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(map_fn, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    Token IDs are packed as little-endian unsigned 32-bit integers. Edge cases are handled as in
    `encode_documents`.
    """
    map_fn = partial(_round_trip, _broadcast_codec(docs.sparkSession, tokenizer_file))
    schema = "doc_id long, n_tokens long, packed_ids binary, decoded string"
    return select_texts(docs).mapInArrow(map_fn, schema)


class BacktrackingEncoder:
    """Single-word encoder for a BPE model that uses an end-of-word suffix."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        id_to_symbols = {
            token_id: token if len(token) == 1 else _mark_word_end(token[0])
            for token, token_id in vocabulary.items()
            if token[1:] in ("", suffix)
        }
        self._rank = dict.fromkeys(id_to_symbols, _NONE)
        self._parts = {}
        self._merge_rank = {}
        self._compatible = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocabulary[left], vocabulary[right])
            merged = vocabulary[left + right]
            # Skip unreachable tokens, whose parts are never adjacent in any encoding.
            if (
                pair[0] in id_to_symbols
                and pair[1] in id_to_symbols
                and self._stays_apart(*pair)
            ):
                id_to_symbols[merged] = id_to_symbols[pair[0]] + id_to_symbols[pair[1]]
                self._parts[merged], self._rank[merged], self._merge_rank[pair] = (
                    pair,
                    rank,
                    rank,
                )

        self._automaton = ahocorasick.Automaton()
        for token_id, symbols in id_to_symbols.items():
            self._automaton.add_word(symbols, (token_id, len(symbols) - 1))
        self._automaton.make_automaton()
        token_ids = {symbols: token_id for token_id, symbols in id_to_symbols.items()}
        self._size = max(id_to_symbols) + 1
        self._length, self._shorter = [0] * self._size, [_NONE] * self._size
        for token_id, symbols in id_to_symbols.items():
            prefixes = (symbols[:n] for n in range(len(symbols) - 1, 0, -1))
            self._length[token_id] = len(symbols)
            self._shorter[token_id] = next(
                (token_ids[p] for p in prefixes if p in token_ids), _NONE
            )

    def encode(self, word: str) -> list[int]:
        """Return the token IDs for `word`, equivalent to applying the merges in rank order."""
        vocab_size = self._size
        lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._compatible
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        longest_match = [_NONE] * len(word)
        for end_index, (token, offset) in self._automaton.iter(_mark_word_end(word)):
            longest_match[end_index - offset] = token

        tokens = []
        failed_positions = set()
        position = 0
        token = longest_match[0]
        while True:
            if token == _NONE:
                failed_positions.add(position)
                position -= lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = end not in failed_positions
            if is_valid and tokens:
                is_valid = pair_cache.get(pair_key := tokens[-1] * vocab_size + token)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stays_apart(
                        tokens[-1], token
                    )
            if not is_valid:
                token = next_prefix[token]
                continue
            tokens.append(token)
            if end == len(word):
                return tokens
            position, token = end, longest_match[end]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens at any stage of encoding.

        Undoes their merges in reverse rank order. For equal ranks, the left merge applies first.
        """
        rank_limit = float("inf")
        while self._merge_rank.get((left, right), rank_limit) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] != _NONE:
                rank_limit = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class _Codec:
    """Batch encoder and decoder that uses the tokenizer file's normalizer and pre-tokenizer."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._backtracker = BacktrackingEncoder(config["model"])
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encode = word_encoder(definition, self._encode_words)

        # An Arrow string array serves as the offset table: token bytes plus their start offsets.
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._table = pa.array(
            map(tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._exists = np.append(
            self._table.is_valid().to_numpy(zero_copy_only=False), False
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(ids)
        in_vocab = self._exists[np.clip(values, -1, len(self._table))]
        if not in_vocab.all():
            values = values[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(list_array(self._table.take(values), offsets), " ")

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encoded = self._encode_plain(words)
        for i, word in enumerate(words):
            if self._special.search(word):
                parts = self._special.split(word)
                encoded[i], *rest = self._encode_plain(parts[::2])
                for special, ids in zip(parts[1::2], rest):
                    encoded[i] += [self._specials[special], *ids]
        return encoded

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        if self._normalizer:
            words = list(map(self._normalizer.normalize_str, words))
        ends = list(accumulate(len(word) + 1 for word in words))
        encoded = [[] for _ in words]
        for piece, (start, _) in self._splitter.pre_tokenize_str(" ".join(words)):
            encoded[bisect_right(ends, start)] += self._backtracker.encode(piece)
        return encoded


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _END_OF_WORD_OFFSET)


def _broadcast_codec(
    spark: SparkSession, tokenizer_file: str | None
) -> BroadcastTokenizer[_Codec]:
    definition = read_tokenizer(tokenizer_file)
    config = tokenizer_rules(definition)
    is_byte_level = '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
    if not is_byte_level or config["decoder"] or not ignores_white_space(definition):
        raise ValueError(
            "expected a byte-level BPE tokenizer with word ends and without a decoder"
        )
    return BroadcastTokenizer(spark, definition, _Codec)


def _encode(
    codec: BroadcastTokenizer[_Codec],
    with_decoded: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        ids = codec.get().encode(batch["text"])
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        result = pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
        )
        yield (
            result.append_column("decoded", codec.get().decode(ids))
            if with_decoded
            else result
        )


def _decode(
    codec: BroadcastTokenizer[_Codec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.get().decode(batch["ids"])}
        )


def _round_trip(
    codec: BroadcastTokenizer[_Codec], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _encode(codec, True, batches):
        values, offsets = flatten_lists(batch["ids"])
        yield batch.set_column(
            2, "packed_ids", binary_array(values.astype("<u4"), 4 * offsets)
        )
