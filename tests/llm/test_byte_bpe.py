"""Tests for byte-level BPE against the tiktoken and tokenizers reference libraries."""

from __future__ import annotations

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from gigledger.llm import byte_bpe, queries
from gigledger.llm.byte_bpe import DEFAULT_VOCABULARY, Vocabulary, decode, encode
from tests.llm.brute_force import sha256, encode_utf8
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    generate_text,
    sample_texts,
    table,
)
from tests.support import data_dir

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [*"    \n\t\r\xa0　\x1f\x85'sé語😀1²_.", "'ll", "the", "<|endoftext|>"]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40)) for seed in range(500)
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *RANDOM_TEXTS,
                generate_text(0, 100_000),
                "ab" * 4001,
                " " * 999,
            ]
        )
    )
    rows += [(None, "no id"), rows[4]]
    result = decode(encode(table(spark, rows), vocabulary, offsets=False), vocabulary)
    assert_rows_equal(
        result,
        [
            (doc_id, expected_ids(text), encode_utf8(text), text or "")
            for doc_id, text in rows
        ],
    )


def test_offsets_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    texts = [*EDGE_CASE_TEXTS[2:], *RANDOM_TEXTS[:50]]
    expected = [
        (doc_id, encoding.ids, *map(list, zip(*encoding.offsets)))
        for doc_id, encoding in enumerate(map(tokenizer.encode, texts))
    ]
    docs = table(spark, list(enumerate(texts)))
    assert_rows_equal(encode(docs, Vocabulary.load("byte_bpe_50k.json")), expected)


def test_decode_handles_partial_utf8_and_unknown_ids(spark, vocabulary):
    lead, trail = map(vocabulary.token_bytes.to_pylist().index, [b"\xc3", b"\xa9"])
    id_lists = [
        [lead, trail],
        [lead],
        [trail, lead, trail],
        [],
        None,
        [lead, None],
        [-1],
        [10**6],
    ]
    result = decode(
        spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>"), vocabulary
    )
    expected = [(0, b"\xc3\xa9", "é"), (1, b"\xc3", "�"), (2, b"\xa9\xc3\xa9", "�é")]
    expected += [(3, b"", ""), *((n, None, None) for n in range(4, 8))]
    assert_rows_equal(result.drop("ids"), expected)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_cache_size_does_not_affect_encoding(
    monkeypatch, vocabulary, expected_ids, limit
):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", limit)
    encoder = byte_bpe._Encoder(vocabulary)
    for texts in (RANDOM_TEXTS[:30], [""], RANDOM_TEXTS[20:60], RANDOM_TEXTS[:5]):
        [(_, ids)] = encoder.encode(pa.record_batch({"text": texts}))
        assert ids.to_pylist() == list(map(expected_ids, texts))


def test_trailing_whitespace_is_not_split_at_document_boundary():
    pieces, bounds = byte_bpe._split_at_whitespace(pa.array(["a \n\n", "b  c"]))
    assert pieces.to_pylist() == [b"a", b" \n\n", b"b", b" ", b" c"]
    assert bounds.tolist() == [0, 2, 5]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError):
        Vocabulary.load("word_bpe_49k.json")


def test_query_returns_digests_of_token_ids_and_text(spark, expected_ids):
    encoded = [
        (doc_id, expected_ids(text), encode_utf8(text))
        for doc_id, text in sample_texts()
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids)).encode()), sha256(data))
        for doc_id, ids, data in encoded
    ]
    assert_rows_equal(queries.token_round_trip(spark, data_dir("sf0.01")), expected)
