"""End-to-end tests for the corpus CLI commands. All texts, conversations and secrets are synthetic."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dockscout.llm.inputs import resolve_tokenizer_path
from dockscout.llm.jobs import main
from dockscout.llm.secret_scan import MASK
from tests.llm.corpus import generate_text, sha256

ENGLISH = ("th", "ing", "er", "ou", "sh", "ly")
FRENCH = ("eau", "que", "é", "ment", "oi", "ç")
TEXTS = [
    generate_text(1, 80, ENGLISH),
    generate_text(1, 80, ENGLISH).upper(),
    generate_text(2, 80, FRENCH),
    "hello world",
    None,
]


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def corpus(stored):
    return stored(
        "corpus",
        doc_id=range(len(TEXTS)),
        text=TEXTS,
        url=["https://a.example/page"] * len(TEXTS),
    )


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a command and returns its output as a dict of columns, sorted by the first column."""

    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *options])
        table = pq.read_table(tmp_path / command)
        assert json.loads(capsys.readouterr().out)["rows"] == table.num_rows
        return table.sort_by(table.column_names[0]).to_pydict()

    return run_command


def test_extracts_text_and_does_not_overwrite_output(run, stored):
    pages_path = stored(
        "pages", page_id=[1], html=["<nav>Home</nav><p>Fish &amp; chips</p>"]
    )
    assert run("extract-text", pages_path) == {"page_id": [1], "text": ["Fish & chips"]}
    with pytest.raises(AnalysisException, match="exists"):
        run("extract-text", pages_path)


def test_identify_languages_trains_on_separate_labelled_table(run, stored, corpus):
    texts = [generate_text(3, 200, ENGLISH), generate_text(4, 200, FRENCH)]
    labelled_path = stored("labelled", doc_id=[1, 2], text=texts, lang=["en", "fr"])
    assert run("identify-languages", corpus, "--labelled", labelled_path)["lang_pred"][
        :3
    ] == ["en", "en", "fr"]


def test_filter_commands(run, stored, corpus):
    benchmark_path = stored("benchmark", item_id=["q1"], text=["Say: Hello, world!"])
    assert run(
        "drop-contaminated", corpus, "--benchmark", benchmark_path, "--span", "2"
    )["doc_id"] == [0, 1, 2, 4]
    assert run("drop-near-duplicates", corpus)["doc_id"] == [0, 2, 3, 4]
    assert run("judge-quality", corpus, "--origin", "url")["kept"] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_mask_secrets_trains_on_list_secrets_output(run, stored, tmp_path):
    texts = [
        f'{name} = "{sha256(name + str(i))}"'
        for i in range(15)
        for name in ("token", "sha256")
    ]
    input_path = stored(
        "leaky", doc_id=range(30), text=texts, source=["app/main.py"] * 30
    )
    assert run("list-secrets", input_path)["is_secret"] == [True, False] * 15
    masked_texts = run(
        "mask-secrets", input_path, "--findings", str(tmp_path / "list-secrets")
    )["text"]
    assert (
        masked_texts[::2] == [f'token = "{MASK}"'] * 15
        and masked_texts[1::2] == texts[1::2]
    )


def test_token_counts_match_encoded_lengths(run, corpus):
    counts = run(
        "count-tokens",
        corpus,
        "--tokenizer",
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )["n_tokens"]
    ids = run(
        "encode", corpus, "--ranks", resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )["token_ids"]
    assert counts == list(map(len, ids)) and counts[3:] == [2, 0]


def test_format_chats_accepts_plain_text_turns(run, stored):
    turns_path = stored(
        "turns",
        conv_id=[1, 1],
        turn=[1, 0],
        role=["assistant", "user"],
        text=["Yes", "Ready?"],
    )
    formatted = run(
        "format-chats",
        turns_path,
        "--tokenizer",
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    assert formatted["text"] == [
        "<|role|>user<|content|>Ready?</s><|role|>assistant<|content|>Yes</s>"
    ]


def test_sharding_preserves_all_texts(run, corpus):
    sharded = run("shard", corpus, "--shards", "2")
    assert sharded["text"] == TEXTS and set(sharded["shard"]) == {0, 1}


def test_tokenize_detokenize_round_trip(run, corpus, tmp_path):
    vocabulary_args = ("--vocabulary", resolve_tokenizer_path("byte_bpe_50k.json"))
    assert run("tokenize", corpus, *vocabulary_args)["token_ids"][3:] == [
        [31373, 995],
        [],
    ]
    assert run("detokenize", str(tmp_path / "tokenize"), *vocabulary_args)["text"] == [
        *TEXTS[:-1],
        "",
    ]


def test_audit_filters_groups_by_custom_column(run, stored, corpus):
    labels_path = stored("labels", doc_id=[3], quality=[1], toxic=[0])
    audit = run("audit-filters", corpus, "--labels", labels_path, "--part", "url")
    assert len(audit["part"]) == 600 and sum(audit["good_lost"]) == 120


def test_verify_manifest_reports_changed_removed_and_added_documents(
    run, stored, tmp_path, capsys
):
    common_columns = {"source": ["web"] * 3, "lang": ["en"] * 3, "n_chars": [1] * 3}
    main(
        [
            "build-manifest",
            stored("before", doc_id=[1, 2, 3], text=list("abc"), **common_columns),
            str(tmp_path / "manifest"),
        ]
    )
    assert json.loads(capsys.readouterr().out)["rows"] == 3
    modified_path = stored(
        "after", doc_id=[1, 2, 4], text=list("aBd"), **common_columns
    )
    findings = run(
        "verify-manifest", modified_path, "--manifest", str(tmp_path / "manifest")
    )
    assert dict(zip(findings["doc_id"], findings["finding"])) == {
        2: "changed",
        3: "removed",
        4: "added",
    }
