"""Train on staff labels to classify errors by cause, including errors that match no rule."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.functions.text import word_set
from tracemend.operators.frames import cached

_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.1


def train_cause_model(train_df: DataFrame, path: str) -> bool:
    """Fit a classifier on the error and cause columns and save it to the new directory ``path``.

    Uses complement naive Bayes (Rennie et al., 2003) on the words of the full text. It trains in
    one pass, has a fixed size regardless of vocabulary, and is robust to class imbalance. Returns
    False without saving if there are no training rows.
    """
    stages = [
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=_NUM_FEATURES),
        StringIndexer(
            inputCol="_cause", outputCol="_label", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            smoothing=_SMOOTHING,
            modelType="complement",
        ),
    ]
    examples = train_df.select(
        word_set("error").alias("_words"), F.col("cause").alias("_cause")
    )
    with cached(examples):
        if examples.count() == 0:
            return False
        Pipeline(stages=stages).fit(examples).save(path)
    return True


def load_cause_model(path: str) -> PipelineModel:
    """Load a model saved by ``train_cause_model``."""
    return PipelineModel.load(path)


def predict_causes(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add predicted_cause and confidence for the error column, or nulls if there is no model."""
    if model is None:
        null_col = F.lit(None)
        return df.withColumns(
            {
                "predicted_cause": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    hasher, indexer, classifier = model.stages
    predictions = classifier.transform(
        hasher.transform(df.withColumn("_words", word_set("error")))
    )
    return predictions.select(
        *df.columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_cause"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def cause_accuracy(labelled_predictions: DataFrame) -> float | None:
    """Return the fraction of rows where predicted_cause equals cause, or None for empty input."""
    is_correct = F.col("predicted_cause") == F.col("cause")
    return labelled_predictions.agg(F.avg(is_correct.cast("int"))).first()[0]
