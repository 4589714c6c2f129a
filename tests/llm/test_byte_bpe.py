"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import hashlib
import os
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.byte_bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from orderloom.sources.parquet import load_table
from tests.llm.corpus import (
    collect_by_id,
    prose,
    create_text_df,
    add_conflicting_columns,
)
from tests.support import table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("aab ")),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, texts):
    ranks = BYTE_RANKS | {token.encode(): 300 + 2 * n for n, token in enumerate(tokens)}
    texts = [*texts, "".join(texts).replace(" ", "") * 40, "a" * 600]
    assert Vocabulary(ranks).encode(pa.array(texts)).to_pylist() == [
        *map(build_reference_encoder(ranks), texts)
    ]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, expected_ids):
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 97)]
    chars = [
        c for c in map(chr, code_points) if unicodedata.category(c) not in ("Cs", "Cn")
    ]
    texts = [f"a{c}'s  {c}{c}1\n\n{c}" for c in chars]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_round_trips_sample_documents(spark, sample_dir, expected_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            len(ids := expected_ids(text)),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )
        for text in collect_by_id(load_table(spark, sample_dir, "documents"), "text")
    ]
    result_df = queries.byte_bpe_round_trip(spark, sample_dir)
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_handles_edge_case_rows(spark, draw, vocabulary, expected_ids):
    long_word = prose(draw, 6_000, "bb").replace(" ", "")
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\0",
        "\0",
        " " * 5_000,
        long_word,
        "I'll go " * 300_000,
    ]
    docs_df = add_conflicting_columns(
        create_text_df(spark, texts), "token_ids", "decoded"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert collect_by_id(decoded_df, "token_ids", "decoded") == [
        (expected_ids(text or ""), (text or "").encode()) for text in texts
    ]


def test_decode_accepts_null_lists_and_rejects_unknown_ids(spark):
    vocabulary = Vocabulary(BYTE_RANKS | {b"ab": 300})
    tokens_df = table(
        spark, "n int, token_ids array<int>", [(0, None), (1, [300, 195])]
    )
    assert collect_by_id(decode_tokens(tokens_df, vocabulary), "decoded") == [
        b"",
        b"ab\xc3",
    ]
    for unknown_id in (-1, 299, 301, None):
        with pytest.raises(ValueError, match="unknown token id"):
            vocabulary.decode(pa.array([[97, unknown_id]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
