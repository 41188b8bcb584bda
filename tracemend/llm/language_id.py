"""Identify languages by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. Weights are trained on a bounded
sample: in each epoch, tasks run FTRL on their shard from the same initial state, and the resulting
states are averaged. A fifth of the sample is held out to calibrate scores by temperature scaling.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemend.llm.char_ngrams import TfIdf, text_slices
from tracemend.llm.documents import doc_id, text_or_empty, use_small_batches
from tracemend.llm.ftrl import Ftrl, fit_temperature, softmax
from tracemend.shipping import ship_package
from tracemend.sources.folders import Steps

UNDETERMINED = "und"

_CALIBRATION_STRIDE = 5
_EXAMPLES_PER_LEARNER = 2_000
_MAX_LEARNERS = 8


@dataclass(frozen=True)
class LanguageClassifier:
    """Linear classifier whose ``weights`` have one row per feature and one column per language."""

    languages: tuple[str, ...]
    features: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        vectors = self.features.transform(texts)
        terms = self.weights[vectors.columns].T * vectors.values
        return np.column_stack(
            [np.bincount(vectors.rows, term, len(texts)) for term in terms]
        )

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's most likely language and its probability, breaking ties by name."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = softmax(self.logits(texts) / self.temperature)
        return [
            (
                (self.languages[label], prob)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, label, prob in zip(texts, probs.argmax(axis=1), probs.max(axis=1))
        ]


def train_classifier(
    docs: DataFrame, sample_size: int = 16_000, epochs: int = 3, learner: Ftrl = Ftrl()
) -> LanguageClassifier:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in their text.

    The weights and temperature are fitted on at most ``sample_size`` distinct, untruncated texts,
    balanced across languages as far as the data allows. With no eligible rows, the classifier has
    no languages and predicts every text as undetermined.
    """
    ship_package(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    labelled = docs.select(
        doc_id(), text_or_empty(), F.col("lang").cast("string")
    ).filter(F.isnotnull("lang") & _has_letter())
    lang_counts = dict(labelled.groupBy("lang").count().collect())
    features = TfIdf.fit(labelled, sum(lang_counts.values()))
    initial_weights = np.zeros((len(features.idf), len(lang_counts)), np.float32)
    classifier = LanguageClassifier(
        tuple(sorted(lang_counts)), features, initial_weights
    )
    if not lang_counts:
        return classifier
    with Steps() as steps:
        sample = steps.keep(
            _sample_per_language(
                labelled, lang_counts, max(1, sample_size // len(lang_counts))
            )
        )
        is_calibration = F.col("turn") % _CALIBRATION_STRIDE == 0
        classifier = _fit_weights(
            classifier, sample.filter(~is_calibration), epochs, learner
        )
        return _calibrate(classifier, sample.filter(is_calibration))


def with_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add or replace the lang_pred (predicted language) and score (its probability) columns.

    Predictions depend only on the full text, so duplicate rows get the same result and nulls in
    other columns have no effect. Text that is null or has no letters gets ``und`` with a score of
    0. Ties resolve to the first language by name. Empty input gives an empty result.
    """
    row = F.struct("*").alias("row")
    predictions = docs.drop("lang_pred", "score").select(
        row, _predict_language(docs.sparkSession, classifier)
    )
    return predictions.select("row.*", "verdict.*")


def keep_identified(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, with columns unchanged.

    Rows whose text is null or has no letters are always dropped. If the classifier has no
    languages, all other rows are kept.
    """
    if not classifier.languages:
        return docs.filter(_has_letter())
    predictions = docs.select(
        F.struct("*").alias("row"), _predict_language(docs.sparkSession, classifier)
    )
    is_identified = (F.col("verdict.lang_pred") != UNDETERMINED) & (
        F.col("verdict.score") >= min_score
    )
    return predictions.filter(is_identified).select("row.*")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, classifier: LanguageClassifier) -> Column:
    ship_package(spark)
    use_small_batches(spark)
    classifier_bc = spark.sparkContext.broadcast(classifier)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        chunks = text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            [pred for chunk in chunks for pred in classifier_bc.value.predict(chunk)],
            result_type,
        )

    return predict_batch(text_or_empty()).alias("verdict")


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Take a stratified random sample of up to ``quota`` texts per language.

    Returns text, label and turn (row number within the language). Only sampled rows are shuffled.
    """
    languages = sorted(lang_counts)
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    population = F.get(
        F.lit([lang_counts[language] for language in languages]), F.col("label")
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"))
    )
    return (
        labelled.withColumn("label", label)
        .filter(F.pmod(F.xxhash64("doc_id", "text"), population) < quota)
        .select("text", "label")
        .distinct()
        .withColumn("turn", row_number)
        .filter(F.col("turn") <= quota)
    )


def _fit_weights(
    classifier: LanguageClassifier, examples: DataFrame, epochs: int, learner: Ftrl
) -> LanguageClassifier:
    sc = examples.sparkSession.sparkContext
    num_learners = min(_MAX_LEARNERS, examples.count() // _EXAMPLES_PER_LEARNER + 1)
    shards = examples.groupBy(
        F.pmod(F.xxhash64("turn"), F.lit(num_learners)).alias("share")
    )
    state = np.zeros((2, *classifier.weights.shape), np.float32)
    for _ in range(epochs):
        model_bc = sc.broadcast((classifier.features, state))
        train_shard = partial(_run_epoch, learner, model_bc)
        results = shards.applyInArrow(
            lambda share: train_shard(share), "state binary"
        ).collect()
        model_bc.destroy()
        states = [np.frombuffer(row.state, np.float32) for row in sorted(results)]
        state = np.mean(states, axis=0).reshape(state.shape)
    return replace(classifier, weights=learner.weights(state))


def _run_epoch(learner: Ftrl, start: Broadcast, share: pa.Table) -> pa.Table:
    features = start.value[0]
    state = start.value[1].copy()
    share = share.sort_by([("turn", "ascending"), ("label", "ascending")])
    labels = iter(share["label"].to_pylist())
    for texts in text_slices(share.to_batches()):
        vectors = features.transform(texts)
        for row_start, row_end in pairwise(
            np.searchsorted(vectors.rows, np.arange(len(texts) + 1))
        ):
            row_slice = slice(row_start, row_end)
            learner.learn(
                state,
                vectors.columns[row_slice],
                vectors.values[row_slice],
                next(labels),
            )
    return pa.table({"state": [state.tobytes()]})


def _calibrate(
    classifier: LanguageClassifier, examples: DataFrame
) -> LanguageClassifier:
    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        chunks = text_slices([pa.record_batch({"text": texts})])
        return pa.array([row for chunk in chunks for row in classifier.logits(chunk)])

    scored = sorted(
        examples.select("label", compute_logits("text").alias("logits")).collect()
    )
    logits = np.reshape([row.logits for row in scored], (-1, len(classifier.languages)))
    labels = np.array([row.label for row in scored], int)
    return replace(classifier, temperature=fit_temperature(logits, labels))
