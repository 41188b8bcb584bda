"""Test the language classifier's held-out accuracy, calibration and individual components."""

import random
from collections import Counter
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import row_multiset, documents, edge_case_rows
from tracemend.llm import char_ngrams, jobs
from tracemend.llm.char_ngrams import count_ngrams
from tracemend.llm.ftrl import Ftrl, fit_temperature, softmax
from tracemend.llm.language_id import keep_identified, train_classifier, with_language

# Syllables for two synthetic test languages.
SYLLABLES = {"ka": ["ka", "ki", "ta", "na"], "or": ["or", "ul", "om", "öl"]}


def random_sentence(rng: random.Random, language: str, n_words: int = 12) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (n, random_sentence(rng, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    rows += [
        (None, None, "xx"),
        (1, "123", "xx"),
        (2, "unlabelled", None),
        *[rows[0]] * 50,
    ]
    return train_classifier(documents(spark, rows, "lang string"))


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    texts = ["Abab", "", "größe 😀"]
    batched = count_ngrams(texts)
    for row, text in enumerate(texts):
        single, padded = count_ngrams([text]), f"  {text.lower()}  "
        expected = Counter(
            padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3)
        )
        assert sorted(single.values) == sorted(expected.values())
        assert np.array_equal(batched.columns[batched.rows == row], single.columns)


def test_chunked_counting_preserves_all_ngrams(monkeypatch):
    texts = ["Abab" * 9, "", "größe 😀 " * 5]
    expected = count_ngrams(texts)
    monkeypatch.setattr(char_ngrams, "_STRETCH_CHARACTERS", 7)
    assert np.array_equal(astuple(count_ngrams(texts)), astuple(expected))


def test_tie_resolves_to_first_language(classifier):
    zero_weight_classifier = replace(
        classifier, weights=np.zeros_like(classifier.weights)
    )
    assert zero_weight_classifier.predict(["or"]) == [("ka", 0.5)]


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    learner = Ftrl(l1=1.0)
    state = np.zeros((2, 203, 3))
    for label in rng.integers(3, size=600):
        learner.learn(state, np.array([label, rng.integers(3, 203)]), np.ones(2), label)
    weights = learner.weights(state)
    assert (
        list(weights[:3].argmax(axis=1)) == [0, 1, 2]
        and np.mean(weights[3:] == 0) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, (5_000, 3))
    labels = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_archive, tmp_path
):
    docs = jobs.read_corpus(spark, medium_archive)
    predictions = jobs.document_languages(spark, medium_archive).collect()
    labels = dict(docs.select("doc_id", "lang").collect())
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(predictions) == len(labels) and accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)

    mislabelled = docs.withColumn(
        "lang", F.when(jobs.held_out(), "xx").otherwise(F.col("lang"))
    )
    mislabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(jobs.document_languages(spark, str(tmp_path)).collect()) == sorted(
        predictions
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, classifier
):
    rng = random.Random(3)
    long_text = f"{random_sentence(rng, 'ka', 2)} {'. ' * 100_000} {random_sentence(rng, 'or', 5_000)}"
    rows = [*edge_case_rows(), (20, long_text), (21, "12 + 3 = ½ 😀")]
    predictions = with_language(documents(spark, rows), classifier).collect()
    assert classifier.languages == ("ka", "or") and len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in (["or"] if row.doc_id == 20 else SYLLABLES)
            assert 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_high_confidence_rows_with_all_columns(spark, classifier):
    ka_text = random_sentence(random.Random(4), "ka")
    docs = documents(
        spark, [(1, ka_text), (1, ka_text), (2, "qqq"), (3, "42"), (None, None)]
    )
    filtered = keep_identified(docs, classifier, min_score=0.8)
    assert filtered.dtypes == docs.dtypes
    assert row_multiset(filtered, "doc_id", "text", "score") == Counter(
        {(1, ka_text, "score"): 2}
    )


def test_classifier_without_training_data_predicts_undetermined(spark):
    untrained = train_classifier(documents(spark, [], "lang string"))
    predictions = with_language(documents(spark, [(1, "text")]), untrained)
    assert row_multiset(predictions, "lang_pred", "score") == Counter([("und", 0)])
    assert with_language(documents(spark, []), untrained).collect() == []
    filtered = keep_identified(
        documents(spark, [(1, "text"), (2, "42"), (3, None)]), untrained
    )
    assert row_multiset(filtered, "doc_id") == Counter([(1,)])
