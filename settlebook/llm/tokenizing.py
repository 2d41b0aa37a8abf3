"""Batch tokenization with a word-level cache, so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from settlebook.llm.arrays import (
    WHITE_SPACE,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
BATCH_BYTES = 4 << 20

_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 2_000
# Suffix of a pre-tokenizer regex that separates letters, digits and punctuation.
_PRE_TOKENIZER_PATTERN_SUFFIX = r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Maps an array of texts to an array of token ID lists.
type Encoder = Callable[[pa.Array], pa.Array]


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer JSON file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def tokenizer_rules(definition: str) -> dict:
    """Parse a tokenizer definition and clear its vocabulary and merges, which dominate its size."""
    config = json.loads(definition)
    config["model"].update(vocab={}, merges=[])
    return config


def ignores_white_space(definition: str) -> bool:
    """Return whether the tokenizer encodes words independently and discards whitespace."""
    config = tokenizer_rules(definition)
    if not config["model"].get("end_of_word_suffix"):
        return False
    tokenizer = Tokenizer.from_str(json.dumps(config))
    return (
        all(len(token["content"].split()) == 1 for token in config["added_tokens"])
        and tokenizer.pre_tokenizer is not None
        and [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a \n! ?")]
        == [*"a!?"]
    )


class BroadcastTokenizer[T]:
    """Broadcasts a tokenizer definition and lazily builds from it once per Python worker."""

    def __init__(self, spark: SparkSession, definition: str, build: Callable[[str], T]):
        self._shared = spark.sparkContext.broadcast({"definition": definition})
        self._build = build

    def get(self) -> T:
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(worker_state["definition"])
        return worker_state["built"]


class CachedWordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token IDs."""

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = to_id_array([])
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs for each text."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        values, word_offsets = flatten_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return list_array(
            values,
            word_offsets[
                lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
            ],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        chunks = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = pa.concat_arrays(
            [self._ids, *(to_id_array(self._encode_words([*c])) for c in chunks)]
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        self._uses = np.concatenate(
            [self._uses + (input_indices >= 0), np.ones(len(new_words), np.int64)]
        )
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            most_used = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        return ids.take(cache_indices)


def word_encoder(
    definition: str, encode_words: Callable[[list[str]], list[list[int]]]
) -> Encoder:
    """Build an encoder backed by `CachedWordEncoder`, for a tokenizer that `ignores_white_space`."""
    encoder = CachedWordEncoder(encode_words)
    config = json.loads(definition)
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = config["pre_tokenizer"].get("pretokenizers", [{}])
    if (
        {"type": "Lowercase"} in normalizers
        and pre_tokenizers[0]
        .get("pattern", {})
        .get("Regex", "")
        .endswith(_PRE_TOKENIZER_PATTERN_SUFFIX)
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        return lambda texts: encoder.encode(_normalize_ascii(texts))
    return encoder.encode


def _normalize_ascii(texts: pa.Array) -> pa.Array:
    """Normalize 'Word,' to 'word ,' as the tokenizer would, for ASCII characters only."""
    data, offsets = flatten_bytes(texts)
    data = np.concatenate([data, [np.uint8(ord(" "))]])
    capitals = np.flatnonzero(data - np.uint8(ord("A")) < 26)
    starts_word = np.isin(data[capitals - 1], list(WHITE_SPACE)) & (
        data[capitals + 1] < 128
    )
    data[capitals[starts_word]] |= 32
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[(data[punctuation - 1] | 32) - np.uint8(ord("a")) < 26]
    return binary_array(
        np.insert(data, punctuation, ord(" ")),
        offsets + np.searchsorted(punctuation, offsets),
    )


def library_encoder(definition: str, plain_specials: bool = False) -> Encoder:
    """Build a `tokenizers` encoder with no padding, truncation or added special tokens.

    With `plain_specials`, special token strings in the input are encoded as ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if ignores_white_space(definition):
        return word_encoder(definition, encode_batch)
    return lambda texts: to_id_array(encode_batch(texts.to_pylist()))


def to_id_array(id_lists: Sequence[Sequence[int]]) -> pa.Array:
    """Convert lists of token IDs to an Arrow list array."""
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return list_array(
        np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
    )


def append_end_id(ids: pa.Array, end_id: int) -> pa.Array:
    """Append `end_id` to each list of token IDs."""
    values, offsets = flatten_lists(ids)
    return list_array(
        np.insert(values, offsets[1:], end_id), offsets + np.arange(len(offsets))
    )
