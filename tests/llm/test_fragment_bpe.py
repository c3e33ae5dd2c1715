"""Tests comparing BPE that splits at forced token boundaries with the tokenizers library. All inline texts are synthetic."""

import base64
import hashlib
import json
import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockscout.llm.fragment_bpe import FragmentCodec, decode_to_text, encode_texts
from dockscout.llm.inputs import resolve_tokenizer_path
from dockscout.llm.pretokenizer import ByteLevelSplitter
from dockscout.llm.queries import fragment_encodings
from dockscout.llm.text import all_unicode_chars
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    deterministic_settings,
    sha256,
    read_rows,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t 　'strevmldS1²é東🙂!<|",
    "  ",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def codec():
    return FragmentCodec.load(resolve_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def assert_encoding_matches_library(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == encode_with_library(tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_sample_documents_match_library(spark, data_dir, library):
    rows = read_rows(data_dir, "documents")
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
        )
        + (sha256(library.decode(ids, skip_special_tokens=False)),)
        for row, ids in zip(
            rows, encode_with_library(library, [row["text"] or "" for row in rows])
        )
    ]
    assert_same_rows(fragment_encodings(spark, data_dir), expected)


@deterministic_settings
@given(texts=st.lists(edge_case_texts | st.text(), max_size=30))
def test_arbitrary_text_batches_match_library(codec, library, texts):
    assert_encoding_matches_library(codec, library, texts)


def test_every_code_point_next_to_letter_digit_and_contraction(codec, library):
    characters = all_unicode_chars()
    blocks = (
        characters[start : start + 4096] for start in range(0, len(characters), 4096)
    )
    assert_encoding_matches_library(
        codec,
        library,
        ["".join(f"a{char}1{char}'s " for char in block) for block in blocks],
    )


def test_very_long_texts_without_word_breaks(codec, library):
    rng = random.Random(0)
    repeated_texts = ["a" * 300_001, "=" * 100_003, " " * 100_000 + "x", "'s" * 50_000]
    random_texts = [
        "".join(rng.choices(alphabet, k=200_000))
        for alphabet in ("acgt", "0123456789", "的一是不了人我在有他")
    ]
    assert_encoding_matches_library(
        codec,
        library,
        [
            *repeated_texts,
            *random_texts,
            base64.b64encode(rng.randbytes(300_000)).decode(),
        ],
    )


def test_forced_boundaries_split_within_pre_tokenizer_pieces(codec, library):
    texts = ["abqjcd", "東京都の天気予報です" * 50]
    assert [len(library.pre_tokenizer.pre_tokenize_str(text)) for text in texts] == [
        1,
        1,
    ]
    latin_fragments, japanese_fragments = codec.fragments(pa.array(texts)).to_pylist()
    assert b"".join(latin_fragments) == b"abqjcd" and len(latin_fragments) > 1
    assert len(set(japanese_fragments)) < 20 and max(map(len, japanese_fragments)) < 16


def test_pre_tokenization_is_independent_of_chunk_size(library):
    text = "".join(random.Random(1).choices(EDGE_CASE_FRAGMENTS[:-3], k=3000))
    pieces = library.pre_tokenizer.pre_tokenize_str(text)
    data = np.frombuffer(text.encode(), np.uint8)
    for chunk_bytes in (1, 7, 1000):
        start_mask = ByteLevelSplitter(chunk_bytes).piece_starts(
            data, np.arange(len(data)) == 0
        )
        assert np.flatnonzero(start_mask).tolist() == [
            len(text[:start].encode()) for _, (start, _) in pieces
        ]


@deterministic_settings
@given(
    ids=st.lists(
        st.integers(94, 255) | st.integers(0, 50_300) | st.just(50_256), max_size=12
    )
)
def test_decoding_arbitrary_ids_matches_library(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip_in_small_batches(spark, codec, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x"), (3, "x")]
    docs_df = documents(spark, rows, clashing=True).withColumn(
        "token_ids", F.lit("stale")
    )
    encoded_df = encode_texts(docs_df, codec, batch_bytes=100)
    assert encoded_df.columns == docs_df.columns
    result_df = encoded_df.select(
        "doc_id",
        "token_ids",
        decode_to_text(F.col("token_ids"), codec, batch_bytes=200),
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *encode_with_library(library, [text or ""]), text or "")
            for doc_id, text in rows
        ],
    )


def test_handles_null_arrays_null_ids_and_empty_input(spark, codec):
    ids_df = frame(spark, "ids array<int>", [(None,), ([],), ([64, None, -1, 65],)])
    assert [
        row[0] for row in ids_df.select(decode_to_text(F.col("ids"), codec)).collect()
    ] == [None, "", "ab"]
    assert encode_texts(documents(spark, []), codec).isEmpty()


def test_supports_extra_added_tokens_and_string_format_merges(tmp_path, library):
    extended_tokenizer = Tokenizer.from_str(library.to_str())
    extended_tokenizer.add_special_tokens(["<a>", "<a><b>", "東 京", "he"])
    config = json.loads(extended_tokenizer.to_str())
    config["model"]["merges"] = [" ".join(pair) for pair in config["model"]["merges"]]
    (tmp_path / "extended.json").write_text(json.dumps(config))
    texts = ["x<a><b> <a>y  <a", "><b>東 京's there"]
    assert_encoding_matches_library(
        FragmentCodec.load(str(tmp_path / "extended.json")), extended_tokenizer, texts
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="normalizer, pre_tokenizer"):
        FragmentCodec.load(resolve_tokenizer_path("word_bpe_49k.json"))
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        b"ab": 256,
        b"abc": 257,
    }
    with pytest.raises(ValueError, match="two halves"):
        FragmentCodec(vocabulary, [(b"ab", b"c"), (b"a", b"b")], {})
