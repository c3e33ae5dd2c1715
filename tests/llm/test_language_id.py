"""Tests for language identification on held-out texts. The small cases use synthetic languages built from syllables."""

import zlib
from collections import defaultdict
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import regex

from dockscout.llm import language_id, queries
from dockscout.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    ngram_vectors,
    train_language_model,
)
from dockscout.llm.svm import OneVersusOne
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_text, documents, read_rows

NORTHERN = ("sk", "en", "ar", "et", "li", "gt")
SOUTHERN = ("co", "la", "ri", "mo", "te", "na")
SYLLABLES = {
    "da": (*NORTHERN, "øj"),
    "no": (*NORTHERN, "kj"),
    "sv": (*NORTHERN, "äx"),
    "es": (*SOUTHERN, "ñe"),
    "pt": (*SOUTHERN, "ão"),
    "zz": ("жи", "ду", "ла"),
}


def labelled(first_id, docs_per_language):
    languages = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, generate_text(doc_id, 40, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (None, None, "xx"),
        (None, "123", "xx"),
        (None, "words without label", None),
    ]
    return train_language_model(
        documents(
            spark, labelled(0, 25) + unusable_rows + labelled(0, 1) * 5, clashing=True
        )
    )


def test_trains_pairwise_classifiers_within_each_family(model):
    summary_by_family = {
        family: (classifier.classes, len(classifier.weights))
        for family, classifier in model.languages.items()
    }
    assert summary_by_family == {
        "Germanic": (["da", "no", "sv"], 3),
        "Romance": (["es", "pt"], 1),
        "zz": (["zz"], 0),
    }


def test_regional_variants_map_to_same_family():
    labels = ["pt-BR", "PT_pt", "zh-Hans", "zh-Hant", ""]
    assert list(map(language_id.family_of, labels)) == [
        "Romance",
        "Romance",
        "zh",
        "zh",
        "",
    ]


def test_unrelated_languages_need_one_classifier_each(spark):
    alphabets = {
        f"x{i}": [chr(0x4E00 + 3 * i + offset) for offset in range(6)]
        for i in range(40)
    }
    rows = [
        (doc_id, generate_text(doc_id, 30, alphabets[lang]), lang)
        for doc_id, lang in enumerate(list(alphabets) * 3)
    ]
    model = train_language_model(documents(spark, rows))
    assert (
        len(model.families.weights)
        + sum(len(classifier.weights) for classifier in model.languages.values())
        == 40
    )
    predictions = model.predict(
        pa.array([generate_text(1000, 30, letters) for letters in alphabets.values()])
    )
    assert predictions.field("lang_pred").to_pylist() == list(alphabets)
    assert min(predictions.field("score").to_pylist()) > language_id.MIN_SCORE


def test_distinguishes_closely_related_languages(spark, model):
    rows = identify_languages(documents(spark, labelled(1000, 30)), model).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_foreign_quotation_does_not_change_prediction(model):
    pairs = list(permutations(SYLLABLES, 2))
    texts = [
        f"{generate_text(1, 240, SYLLABLES[main_lang])} {generate_text(2, 60, SYLLABLES[quoted_lang])}"
        for main_lang, quoted_lang in pairs
    ]
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == [
        main_lang for main_lang, _ in pairs
    ]


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{generate_text(1, 100_000, SYLLABLES['es'])} {generate_text(2, 600_000, SYLLABLES['sv'])}"
    docs_df = documents(
        spark, [(1, text), (2, None), (3, ""), (4, "12 + 3 = 15 🙂")]
    ).selectExpr("*", "'old' AS score")
    rows = sorted(
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert rows[0].lang_pred == "sv" and rows[1:] == [
        (2, "und", 0),
        (3, "und", 0),
        (4, "und", 0),
    ]


def test_filter_drops_documents_in_unknown_languages(spark, model):
    known_language_rows = [(None, text, None) for _, text, _ in labelled(2000, 1)] * 2
    docs_df = documents(
        spark,
        [*known_language_rows, (1, None), (2, "..."), (3, "東京は日本の首都です")],
        clashing=True,
    )
    assert_same_rows(
        filter_by_language_score(docs_df, model),
        documents(spark, known_language_rows, clashing=True),
    )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    untrained_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, "1"), (3, None)])
    assert {
        tuple(row)
        for row in identify_languages(docs_df, untrained_model)[
            "lang_pred", "score"
        ].collect()
    } == {("und", 0)}
    assert_same_rows(
        filter_by_language_score(docs_df, untrained_model).select("doc_id"), [(1,)]
    )


def test_sample_size_limit_retains_rare_language(spark):
    common_rows = [
        (doc_id, generate_text(doc_id, 20, SYLLABLES["es"]), "es")
        for doc_id in range(2000)
    ]
    rare_rows = [
        (doc_id, generate_text(doc_id, 20, SYLLABLES["sv"]), "sv")
        for doc_id in range(2000, 2003)
    ]
    model = train_language_model(
        documents(spark, common_rows + rare_rows), max_documents=40
    )
    assert model.families.classes == ["Germanic", "Romance"]


def test_ngram_vectors_are_independent_of_batching(monkeypatch):
    single = ngram_vectors(["Ab, ab! Çé"])
    batched = ngram_vectors(["xyz", "", "ab ab çé", "q"])
    assert len(single.value) == 2 * (
        2 + 3 + 2
    ) and single.value @ single.value == pytest.approx(1)
    np.testing.assert_array_equal(single.value, batched.value[batched.row == 2])
    for batch_bytes in range(1, 12):
        monkeypatch.setattr(language_id, "_BATCH_BYTES", batch_bytes)
        chunked = ngram_vectors(["xyz", "", "ab ab çé", "q"])
        np.testing.assert_allclose(
            [chunked.row, chunked.column, chunked.value],
            [batched.row, batched.column, batched.value],
        )


def plain_vector(text):
    counts = np.zeros(1 << 16)
    for word in regex.findall(r"[\p{L}\p{M}]+", text.lower()):
        for ngram in (
            f" {word} "[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(word) + 3 - size)
        ):
            counts[
                reduce(
                    lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, ngram, 0
                )
                >> 16
            ] += (ngram != " ")
    return np.sqrt(counts / counts.sum())


def test_predictions_match_naive_ngram_counting_and_pairwise_voting(model):
    texts = [
        generate_text(seed, 2, NORTHERN + SOUTHERN + ("äx", "ão", "жи", "İ́"))
        for seed in range(150)
    ]
    expected = []
    for vector in map(plain_vector, texts):
        family = model.families.classes[
            np.argmax([weights @ vector for weights in model.families.weights])
        ]
        classifier, margins_by_class = model.languages[family], defaultdict(list)
        for (first, second), weights in classifier.weights.items():
            margins_by_class[first].append(weights @ vector)
            margins_by_class[second].append(-weights @ vector)
        ranking = {
            class_index: (sum(margin > 0 for margin in margins), min(margins))
            for class_index, margins in margins_by_class.items()
        }
        expected.append(classifier.classes[max(ranking, key=ranking.get, default=0)])
    assert model.predict(pa.array(texts)).field("lang_pred").to_pylist() == expected


def test_distinguishes_languages_by_vowel_signs_within_byte_limit(spark, monkeypatch):
    syllables = {"hi": ("का", "की", "के"), "mr": ("को", "कु", "कै")}
    captured_examples = []
    rows = [
        (doc_id, generate_text(doc_id, 20, syllables[lang]), lang)
        for doc_id, lang in enumerate(list(syllables) * 100)
    ]
    original_fit = OneVersusOne.fit
    monkeypatch.setattr(
        OneVersusOne,
        "fit",
        lambda examples, *args: captured_examples.append(examples)
        or original_fit(examples, *args),
    )
    model = train_language_model(documents(spark, rows), max_bytes=10_000)
    assert (
        9000
        < sum(
            array.nbytes
            for class_examples in captured_examples[0].values()
            for example in class_examples
            for array in example
        )
        <= 10_000
    )
    assert model.predict(pa.array(map(" ".join, syllables.values()))).field(
        "lang_pred"
    ).to_pylist() == list(syllables)


def test_handles_tied_margins_and_empty_input(spark, model):
    assert model.predict(pa.array(["ǂ"])).to_pylist() == [
        {"lang_pred": "da", "score": 0.5}
    ]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_svm_finds_maximum_margin_hyperplane():
    points = {"a": [[2.0, 0.0], [5.0, 1.0]], "b": [[0.0, 2.0], [1.0, 7.0]]}
    examples = {
        label: [(np.arange(2), np.array(point)) for point in class_points]
        for label, class_points in points.items()
    }
    classifier = OneVersusOne.fit(examples, dimensions=2, cost=1000)
    np.testing.assert_allclose(classifier.weights[0, 1], [0.5, -0.5], atol=0.03)


def test_query_is_accurate_on_held_out_split(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["text"] and row["lang"]
        for row in read_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in rows
                if row.held_out and true_labels[row.doc_id]
            ]
        )
        > 0.98
    )
