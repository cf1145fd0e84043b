"""Test language identification on held-out data and against a naive Bayes reference."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import rows, read_table_rows
from tidepress.llm.language import fit_language_model, identify_languages
from tidepress.llm.queries import document_languages
from tidepress.session import create_local_df

EXAMPLES = [
    ("aa", "Abba baab"),
    ("aa", "aaab"),
    ("zz", "zyzzy az"),
    (None, "abab"),
    ("zz", None),
]


def fit_model(spark, examples):
    return fit_language_model(
        create_local_df(spark, "lang string, text string", examples)
    )


def predict_languages(spark, model, texts):
    predictions_df = identify_languages(documents(spark, texts), model)
    return [
        row[1:] for row in sorted(rows(predictions_df["doc_id", "lang_pred", "score"]))
    ]


def char_ngrams(text):
    padded = f" {text.lower()} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row[0]: row[2] for row in read_table_rows(sample_dir, "documents")}
    predictions = rows(document_languages(spark, sample_dir))
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, is_held_out, _, _ in predictions
    )
    is_correct = [
        labels[doc_id] == language
        for doc_id, is_held_out, language, _ in predictions
        if is_held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        0 <= row[3] <= 1 for row in predictions
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark, any_size):
    texts, expected = ["ab", "AZ", "zy b", "q"], []
    for text in texts:
        scores = {}
        for language in ("aa", "zz"):
            train_texts = [
                example for label, example in EXAMPLES if label == language and example
            ]
            counts = Counter(
                ngram for example in train_texts for ngram in char_ngrams(example)
            )
            likelihoods = [
                (counts[g] + 0.1) / (counts.total() + 0.1 * 2**17)
                for g in char_ngrams(text)
            ]
            scores[language] = len(train_texts) * math.prod(likelihoods) ** (1 / 3)
        best_language = max(scores, key=scores.get)
        expected.append(
            (
                best_language,
                pytest.approx(scores[best_language] / sum(scores.values()), rel=1e-4),
            )
        )
    assert predict_languages(spark, fit_model(spark, EXAMPLES), texts) == expected


def test_texts_without_letters_are_undetermined(spark):
    texts = [None, "", " \n", "12 ?! 🙂"]
    assert (
        predict_languages(spark, fit_model(spark, EXAMPLES), texts)
        == [("und", 0.0)] * 4
    )


def test_unseen_language_has_low_familiarity(spark):
    predictions_df = identify_languages(
        documents(spark, ["abba", "привет"]), fit_model(spark, EXAMPLES)
    )
    assert dict(rows(predictions_df["text", "familiarity"])) == {
        "abba": 1,
        "привет": pytest.approx(2 / 21),
    }


def test_long_text_is_not_truncated(spark):
    text = "abba " * 20_000 + "zyzzy " * 200_000
    assert (
        predict_languages(spark, fit_model(spark, EXAMPLES), [text, text])
        == [("zz", 1.0)] * 2
    )


def test_breaks_ties_alphabetically(spark):
    assert predict_languages(
        spark, fit_model(spark, [("b", "x"), ("a", "x")]), ["x"]
    ) == [("a", 0.5)]


def test_handles_empty_inputs_and_preserves_columns(spark):
    assert predict_languages(spark, fit_model(spark, []), ["text"]) == [("und", 0.0)]
    model = fit_model(spark, EXAMPLES)
    assert predict_languages(spark, model, []) == []
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, [(None, "ab")])), model
    )
    assert_conflicting_columns_preserved(predictions_df)
    assert rows(identify_languages(predictions_df, model)) == rows(predictions_df)
