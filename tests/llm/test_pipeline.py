"""Test the pipeline end to end on a synthetic corpus with one case per stage. The secret token in it is fake."""

import pytest

import corpus_pipeline
from dockscout.llm.secret_scan import MASK
from tests.helpers import assert_same_rows, frame
from tests.llm.corpus import generate_text, documents, sha256

SYLLABLES = {
    "en": ("th", "ing", "er", "ou", "sh", "ly"),
    "fr": ("eau", "que", "é", "ment", "oi", "ç"),
}


def prose(seed, num_words=200):
    lang = ("en", "fr")[seed % 2]
    return generate_text(seed, num_words, SYLLABLES[lang]), lang


def run_pipeline(spark, input_dir, document_rows, benchmark_rows):
    documents(spark, document_rows, clashing=True).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    frame(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir))


@pytest.fixture
def columns_seen(monkeypatch):
    """Record the input schema (``dtypes``) of each pipeline stage."""
    schemas = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: schemas.append(docs.dtypes) or stage(
            spark, docs, sf_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return schemas


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, columns_seen
):
    clean_rows = [(i, *prose(i)) for i in range(40)] + [
        (40, *prose(40, 60_000)),
        (None, prose(41)[0], None),
    ]
    question = prose(50, 15)[0]
    token = sha256("made up")[:40]
    secret_text = f'{prose(52)[0]} token = "{token}" {prose(54)[0]}'
    dropped_rows = [
        (100, None, "en"),
        (101, "", None),
        (102, "12345 !!!", "fr"),
        (103, clean_rows[0][1].upper(), "en"),
        (104, f"{clean_rows[40][1]} thing", "en"),
        clean_rows[2],
        (105, f"{prose(56)[0]} {question}", "en"),
    ]
    encoded_df = run_pipeline(
        spark,
        tmp_path,
        [*dropped_rows, *clean_rows, (106, secret_text, "en")],
        [(1, question), (2, None)],
    )
    expected = [(doc_id, sha256(text)) for doc_id, text, _ in clean_rows] + [
        (106, sha256(secret_text.replace(token, MASK)))
    ]
    assert_same_rows(
        encoded_df.where("n_tokens = size(token_ids)").select(
            "doc_id", "decoded_sha256"
        ),
        expected,
    )
    assert columns_seen == [documents(spark, [], clashing=True).dtypes] * 5


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
