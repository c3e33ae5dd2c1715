"""Test that token counts computed on split texts match the tokenizer libraries' counts for the full texts."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from dockscout.llm import queries
from dockscout.llm.inputs import resolve_tokenizer_path
from dockscout.llm.token_counts import TokenCounter, TokenizersCounter, count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    documents,
    deterministic_settings,
    read_rows,
)

fragments = [*" \n\t  ▁\x1c'.1aé東🙂́", " ", " ", "'s", "the", "<|endoftext|>", "</s>"]
edge_case_texts = (
    st.lists(st.sampled_from(fragments), max_size=30).map("".join) | st.text()
)


def make_library_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_preserves_token_counts(name):
    counter = TokenCounter.load(resolve_tokenizer_path(name))
    library_counter = make_library_counter(name)
    assert counter.separators == (b" " if name.endswith(".model") else b" \n")

    @deterministic_settings
    @given(st.lists(edge_case_texts, min_size=1, max_size=20))
    def assert_counts_match(texts):
        assert counter.count(
            pa.array(["sliced off", *texts]).slice(1)
        ).to_pylist() == list(map(library_counter, texts))

    assert_counts_match()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_long_texts_without_spaces_are_tokenized_in_bounded_windows(name, monkeypatch):
    rng = random.Random(0)
    words = generate_text(1, 50_000).split()
    texts = [
        "".join(rng.choices([*"的一是不了人我在有他这中大来上国", "。\n"], k=100_000)),
        "\r\n".join(words),
        json.dumps(
            [{word: [i, "it's<|endoftext|>"]} for i, word in enumerate(words[:9000])],
            separators=",:",
        ),
        "".join(rng.choices("acgt", k=270_000)),
        "x" + "=" * 140_001 + "a" * 130_000,
    ]
    counter = TokenCounter.load(resolve_tokenizer_path(name))
    input_sizes = []
    original_ids = counter.ids
    original_lengths = counter.lengths
    monkeypatch.setattr(
        counter, "ids", lambda text: input_sizes.append(len(text)) or original_ids(text)
    )
    monkeypatch.setattr(
        counter,
        "lengths",
        lambda pieces: input_sizes.extend(map(len, pieces)) or original_lengths(pieces),
    )
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(make_library_counter(name), texts)
    )
    assert max(input_sizes) <= 32 << 10


def test_text_is_not_split_when_tokens_span_word_boundaries():
    counter = TokenizersCounter(
        Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    )
    assert counter.count(pa.array(["e e e"])).to_pylist() == [3]


def test_counts_edge_case_rows_in_small_batches(spark):
    counter = TokenCounter.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    library_counter = make_library_counter("piece_bpe_32k.model")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 50_000)),
    ]
    input_df = documents(spark, rows).selectExpr("doc_id", "text", "'old' AS n_tokens")
    counts_df = count_tokens(input_df, counter, batch_bytes=100).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), library_counter(text))
            for doc_id, text in rows
        ],
    )
    assert count_tokens(documents(spark, []), counter).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    counter = TokenCounter.load(resolve_tokenizer_path("byte_bpe_50k.json"))
    counts_df = count_tokens(
        spark.sql("SELECT string(x'61ff') AS text"), counter
    ).select("n_bytes", "n_tokens")
    assert_same_rows(counts_df, [(2, make_library_counter("byte_bpe_50k.json")("a�"))])


def test_document_token_counts_match_tokenizer_library(spark, data_dir):
    library_counter = make_library_counter("byte_bpe_50k.json")
    expected = []
    for row in read_rows(data_dir, "documents"):
        n_tokens = library_counter(row["text"])
        expected.append(
            (row["doc_id"], len((row["text"] or "").encode()), n_tokens, n_tokens > 512)
        )
    assert_same_rows(queries.document_token_counts(spark, data_dir), expected)
