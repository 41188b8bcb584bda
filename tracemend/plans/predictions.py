"""Jobs that train on archived data before a cutoff time and predict on the data after it."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.learning import call_times, causes, demand, timeouts
from tracemend.operators.labels import with_cause
from tracemend.sources.archive import read_archived_requests, read_table
from tracemend.sources.folders import materialize, resolve_output_folder
from tracemend.sources.tables import VersionedTable

log = logging.getLogger(__name__)

# Default end of the training period (exclusive).
DEFAULT_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)


def predict_cause(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict error causes using the triage labels assigned by support staff.

    Trains a text classifier on labelled requests before ``cut`` and saves it to ``output``. The
    saved model predicts a cause and confidence for each later request, and its accuracy is logged.
    """
    train_df, test_df = _split_by_time(
        read_archived_requests(spark, archive), "sent_at", cut
    )
    labels = read_table(spark, archive, "triage_labels")
    folder = resolve_output_folder(spark, output)
    model_path = f"{folder.path}/model-{uuid.uuid4().hex}"
    is_trained = causes.train_cause_model(with_cause(train_df, labels), model_path)
    scored = causes.predict_causes(
        test_df, causes.load_cause_model(model_path) if is_trained else None
    )
    predictions = VersionedTable(folder / "predictions").replace(
        scored.select("request_offset", "request_id", "predicted_cause", "confidence")
    )
    if is_trained:
        accuracy = causes.cause_accuracy(with_cause(predictions, labels))
        log.info(
            "cause model at %s: accuracy on the later labelled requests %s",
            model_path,
            accuracy,
        )
    return predictions.drop("request_id").withColumnRenamed("predicted_cause", "cause")


def predict_timeouts(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    cut: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the risk of a 30-second timeout from features available to the sender.

    Fits a scorecard on requests before ``cut`` and saves it to ``output``. Returns the risk score
    and actual outcome of each later request, and logs the ROC AUC.
    """
    responses = read_table(spark, archive, "responses")
    examples = materialize(
        timeouts.timeout_examples(read_archived_requests(spark, archive), responses)
    )
    train_df, test_df = _split_by_time(examples, "sent_at", cut)
    scorecard = VersionedTable(resolve_output_folder(spark, output))
    scored = timeouts.with_risk(
        test_df, scorecard.replace(timeouts.fit_scorecard(train_df))
    )
    log.info(
        "timeout model: area under the ROC curve %s", timeouts.area_under_roc(scored)
    )
    return scored.select("request_offset", "timed_out", "risk")


def predict_model_time(
    spark: SparkSession, archive: str, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the inference time of a prompt, for load balancing across model workers.

    Trains on warm, successful calls before ``cut``. Returns predicted_ms and the actual duration
    of each later such call, and logs the relative squared error.
    """
    calls = read_table(spark, archive, "model_calls")
    examples = materialize(
        call_times.filter_warm_calls(calls, read_archived_requests(spark, archive))
    )
    train_df, test_df = _split_by_time(examples, "started_at", cut)
    coefficients = materialize(call_times.fit_call_times(train_df))
    predictions = call_times.with_predicted_time(test_df, coefficients)
    relative_error = call_times.relative_squared_error(predictions, train_df)
    log.info(
        "call time model: squared error relative to predicting the mean %s",
        relative_error,
    )
    return predictions.select("call_id", "duration_ms", "predicted_ms")


def forecast_hourly_requests(
    spark: SparkSession, archive: str, cut: datetime = DEFAULT_CUTOFF, hours: int = 96
) -> DataFrame:
    """Forecast hourly request volume from the daily seasonality before ``cut``.

    Returns the forecast and actual request counts for ``hours`` hours, starting at the cutoff.
    """
    hourly_counts = materialize(
        demand.hourly_requests(read_archived_requests(spark, archive))
    )
    return demand.forecast_requests(hourly_counts, cut, hours)


def _split_by_time(
    rows: DataFrame, time_col: str, cut: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before ``cut`` and those at or after it, dropping null timestamps."""
    return rows.filter(F.col(time_col) < F.lit(cut)), rows.filter(
        F.col(time_col) >= F.lit(cut)
    )
