"""Tests for formatting conversations and parsing them back. All inline turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockscout.llm import queries, queries_sql
from dockscout.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    MediaTokenRates,
    TranscriptBuilder,
    format_conversations,
    text_to_parts,
)
from dockscout.llm.chat_audit import audit_formatting
from dockscout.llm.inputs import resolve_tokenizer_path
from dockscout.llm.token_counts import TokenCounter
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    deterministic_settings,
    run_sql,
    sha256,
)

TEMPLATE = ChatTemplate()
adversarial_texts = st.lists(
    st.sampled_from([*TEMPLATE.controls, *"<[\\/|>s\n ", "</", "s>", "é"]), max_size=8
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def make_text_turns(spark, rows):
    turns_df = frame(spark, "conv_id long, turn long, role string, text string", rows)
    return turns_df.withColumns(
        {
            "parts": text_to_parts(F.col("text")),
            "segment": F.lit("x"),
            "conversation": F.lit("x"),
        }
    )


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            adversarial_texts | st.just("assistant"),
            st.lists(adversarial_texts, max_size=3),
        ),
        max_size=4,
    )
)
def test_escaping_prevents_control_string_injection(turns):
    builder = TranscriptBuilder(TEMPLATE, MediaTokenRates())
    for role, texts in turns:
        builder.visit_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = "".join(builder.chunks)
    assert list(TEMPLATE.parse(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert sum(map(formatted.count, TEMPLATE.controls)) == 3 * len(turns)
    loss_text = "".join(
        TEMPLATE.unescape(formatted[start:stop]) for start, stop in builder.loss_spans
    )
    assert loss_text == "".join(
        text for role, texts in turns if role == "assistant" for text in texts
    )


def test_rejects_template_whose_control_strings_could_overlap():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="<<END>>")


def test_attachments_become_ordered_placeholders(spark, counter):
    user_parts = [
        {"type": "text", "text": "🙂 <|image|>?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 2.01},
        {"type": "spreadsheet", "uri": "food.ods"},
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "!"},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    turns_df = frame(
        spark,
        f"conv_id long, turn int, role string, parts array<struct<{PART_FIELDS}>>",
        rows,
    )
    [row] = format_conversations(turns_df, counter).collect()

    expected_chunks = [
        "<|role|>user<|content|>🙂 <\\|image|>?",
        "<|image|><|audio|><|document|>",
        "</s><|role|>assistant<|content|>See ",
        "<|document|>",
        "!</s><|role|>user<|content|></s>",
    ]
    assert (row.text, row.n_turns) == ("".join(expected_chunks), 3)
    user_attachments = [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 51),
        ("document", "food.ods", 256),
    ]
    assert [attachment[1:] for attachment in row.attachments] == [
        *user_attachments,
        ("document", "cats.pdf", 768),
    ]
    assert all(
        row.text.startswith(f"<|{attachment.type}|>", attachment.position)
        for attachment in row.attachments
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["See ", "!"]
    assert (
        row.n_tokens
        == counter.lengths(["".join(expected_chunks[::2])])[0] + 3 + 51 + 256 + 768
    )


def test_conversation_is_one_row_regardless_of_turn_numbers_and_length(spark, counter):
    turns = [
        (-5, "system", "Be brief. " * 120_000),
        (1000, "user", "Why?"),
        (2000, "assistant", "So."),
        (None, "", ""),
    ]
    [row] = format_conversations(
        make_text_turns(spark, [(1, *turn) for turn in turns]), counter
    ).collect()
    assert list(TEMPLATE.parse(row.text)) == [turn[1:] for turn in turns]


def test_sample_conversations_match_reference_sql(spark, data_dir):
    actual = [
        row[:5] for row in queries.formatted_conversations(spark, data_dir).collect()
    ]
    assert_same_rows(
        actual, run_sql(queries_sql.CONVERSATION_DIGESTS, data_dir, ["conversations"])
    )


def test_long_conversation_is_split_at_turn_boundaries(spark, counter):
    turns_df = make_text_turns(
        spark, [(1, turn, "user", f"turn {turn}") for turn in reversed(range(50))]
    )
    rows = sorted(
        format_conversations(
            turns_df, counter, turns_per_segment=20, piece_chars=300
        ).collect()
    )
    assert {row.segment for row in rows} == {0, 1, 2} and max(
        len(row.text) for row in rows
    ) < 340
    assert [text for row in rows for _, text in TEMPLATE.parse(row.text)] == [
        f"turn {turn}" for turn in range(50)
    ]


def test_edge_case_conversations_round_trip(spark, counter):
    sorted_turns_by_id = {
        1: [(turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (-1, None, "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (None, "assistant", "c"),
        ],
        3: [
            (0, "assistant", "b"),
            (0, "assistant", "c"),
            (1, "assistant", generate_text(1, 300_000)),
            (2, "user", "bye"),
        ],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(3000)
        ],
        None: [(0, "user", "nobody's")],
    }
    turns_df = make_text_turns(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in sorted_turns_by_id.items()
            for turn in reversed(turns)
        ],
    )
    expected = []
    for conv_id, turns in sorted_turns_by_id.items():
        turns_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(turns_text), len(loss_text), sha256(loss_text))
        )
    audit_df = audit_formatting(turns_df, counter)
    assert_same_rows(
        audit_df.select(
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        ),
        expected,
    )
    assert audit_formatting(make_text_turns(spark, []), counter).isEmpty()
