"""Tests that vectorized byte-level BPE matches tiktoken and round-trips exactly."""

import base64
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockscout.llm import queries
from dockscout.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_to_bytes,
    encode_texts,
)
from dockscout.llm.inputs import resolve_tokenizer_path
from dockscout.llm.text import all_unicode_chars
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    documents,
    get_executed_plan,
    deterministic_settings,
    sha256,
    read_rows,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load(resolve_tokenizer_path(queries.ENCODING_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(queries.ENCODING_VOCABULARY))
        .read_bytes()
        .splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@deterministic_settings
@given(st.lists(st.text() | st.text("ab '\n1.é"), min_size=1))
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, library, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(library, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_all_code_points_match_tiktoken_next_to_letter_digit_and_contraction(
    codec, library
):
    characters = all_unicode_chars()
    for start in range(0, len(characters), 1 << 16):
        text = "".join(
            f"a{char}1{char}'s " for char in characters[start : start + (1 << 16)]
        )
        assert codec.encode(pa.array([text])).values.equals(
            pa.array(library(text), pa.int32())
        )


def test_pieces_match_tiktoken_within_and_above_length_buckets(codec, library):
    rng = random.Random(1)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 3000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab", "=-", "é東", " ")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_ties_merge_leftmost_first_and_exact_token_match_skips_merging():
    codec = BytePairCodec(
        BYTE_VOCABULARY | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 259}
    )
    expected = [[256, 97], [97, 257], [259], [120, 121, 122, 122]]
    assert codec.encode(pa.array(["aaa", "abc", "xyz", "xyzz"])).to_pylist() == expected
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_unknown_ids_decode_to_null():
    token_ids = pa.array(
        [[104, 105], None, [], [104, 256], [-1], [None]], pa.list_(pa.int32())
    )
    assert BytePairCodec(BYTE_VOCABULARY).decode(token_ids).to_pylist() == [
        b"hi",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_edge_case_rows_in_small_batches_are_encoded_once(spark, codec, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (98, generate_text(1, 150_000)),
        (99, "ha" * 20_000),
    ]
    encoded_df = encode_texts(
        documents(spark, rows).selectExpr("*", "'old' AS token_ids"),
        codec,
        batch_bytes=100,
    )
    round_trip_df = encoded_df.select(
        "doc_id",
        "token_ids",
        decode_to_bytes(F.col("token_ids"), codec).cast("string").alias("back"),
    )
    assert (
        get_executed_plan(round_trip_df).count("make_valid_utf8")
        + get_executed_plan(round_trip_df).count("makeValid")
        == 1
    )
    assert_same_rows(
        round_trip_df,
        [(doc_id, library(text or ""), text or "") for doc_id, text in rows],
    )
    assert encode_texts(documents(spark, []), codec).isEmpty()


def test_document_encodings_query_matches_tiktoken(spark, data_dir, library):
    expected = []
    for row in read_rows(data_dir, "documents"):
        token_ids = library(row["text"] or "")
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(row["text"] or ""),
            )
        )
    assert_same_rows(queries.document_encodings(spark, data_dir), expected)
