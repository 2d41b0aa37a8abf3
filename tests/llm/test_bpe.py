"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from settlebook.llm import tokenizing
from settlebook.llm.bpe import BacktrackingEncoder, decode_documents, encode_documents
from settlebook.llm.queries import bpe_round_trip
from settlebook.llm.tokenizing import CachedWordEncoder, library_encoder, read_tokenizer
from tests.llm.corpus import documents, prose, run_reference_sql
from tests.support import assert_same_rows, make_df

REFERENCE_TOKENIZER = Tokenizer.from_str(read_tokenizer(None))
MODEL = json.loads(read_tokenizer(None))["model"]
BACKTRACKER = BacktrackingEncoder(MODEL)
BYTE_BPE_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's 2024: we'll DON'T 'sup!!'s",
    ". A, b.c,, D.'s e.) J\u030c. Z",
    "ΟΔΟΣ İstanbul é ́a ǅ ẞ ﬁ",
    "a\xa0b c\x1cd\x85e​f\0g",
    "日本語のテキスト 👩‍👩‍👧 ½²",
    "x<|endoftext|>y <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|≯",
    "a" * 50_000 + " " + "ab" * 9_999 + "!" * 1001,
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def merged(word):
    return [token.id for token in REFERENCE_TOKENIZER.model.tokenize(word)]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.sampled_from(["ab", "aehnst", "!.-", "loÃ©"]).flatmap(
        lambda alphabet: st.text(alphabet, min_size=1)
    )
)
def test_backtracking_matches_reference_bpe(word):
    assert BACKTRACKER.encode(word) == merged(word)


def test_vocab_tokens_and_token_pairs_match_reference():
    words = [token.removesuffix("</w>") for token in MODEL["vocab"]]
    words += [a + b for a, b in zip(words, random.Random(1).sample(words, len(words)))]
    assert [word for word in words if BACKTRACKER.encode(word) != merged(word)] == []


def test_edge_case_encoding_and_decoding_match_reference(spark):
    rng = random.Random(8)
    random_unicode = "".join(
        chr(rng.choice([32, rng.randrange(0xD800)])) for _ in range(20_000)
    )
    rows = [*enumerate([*EDGE_CASE_TEXTS, random_unicode, prose(rng, 100_000)])]
    rows += [(None, "x"), (3, "y"), (3, "y")]
    expected = [(doc_id, library_ids(text)) for doc_id, text in rows]
    encoded_df = encode_documents(documents(spark, rows))
    assert_same_rows(encoded_df, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    expected_decoded = [
        (doc_id, REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert_same_rows(decode_documents(encoded_df), expected_decoded)


def test_decoding_skips_invalid_token_ids(spark):
    df = make_df(
        spark, [(1, None), (2, [-5, 0, None, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert_same_rows(decode_documents(df.coalesce(1)), [(1, ""), (2, '! "')])


def test_accepts_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert encode_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="word ends"):
        encode_documents(documents(spark, []), BYTE_BPE_PATH)


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    rng = random.Random(9)
    encoder = CachedWordEncoder(lambda words: list(map(library_ids, words)))
    for _ in range(5):
        texts = [prose(rng, 30) for _ in range(3)]
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(library_ids, texts)
        )


def test_whitespace_preserving_tokenizers_receive_unsplit_text():
    text = "two  blanks\nand a line"
    ids = library_encoder(read_tokenizer(BYTE_BPE_PATH))(pa.array([text])).to_pylist()
    assert ids == [Tokenizer.from_file(BYTE_BPE_PATH).encode(text).ids]


def test_sample_corpus_matches_reference(spark, small_dir):
    expected = []
    for doc_id, text in run_reference_sql(
        "SELECT doc_id, text FROM documents", small_dir
    ):
        ids = library_ids(text)
        buffers = (
            np.array(ids, "<u4"),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(buf).hexdigest() for buf in buffers))
        )
    assert_same_rows(bpe_round_trip(spark, small_dir), expected)
