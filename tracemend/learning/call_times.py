"""Predict model call duration so that slow prompts can be balanced across workers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.prompts import excerpt
from tracemend.operators.answer_cache import with_request_details
from tracemend.operators.skew import find_hot_keys, lookup_join

# Call count at which a worker's own regression has the same weight as the global regression.
_MIN_CALLS = 30


def filter_warm_calls(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Return distinct timed calls with prompt_length, excluding failures and cold starts."""
    warm_calls = calls.filter(
        F.col("duration_ms").isNotNull()
        & F.col("failure").isNull()
        & F.col("load_ms").isNull()
    ).select("call_id", "request_id", "worker", "started_at", "duration_ms")
    prompt_length = F.length(excerpt("error")).alias("prompt_length")
    return (
        with_request_details(warm_calls, requests, prompt_length)
        .drop("request_id")
        .distinct()
    )


def fit_call_times(calls: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on prompt length per worker, in one pass.

    The row with a null worker holds the global fit across all workers.
    """
    duration = F.col("duration_ms")
    length = F.col("prompt_length")
    slope = F.coalesce(F.regr_slope(duration, length), F.lit(0.0))
    fit = F.struct(
        (F.avg(duration) - slope * F.avg(length)).alias("base"), slope.alias("slope")
    )
    return calls.rollup("worker").agg(fit.alias("line"), F.count("*").alias("calls"))


def with_predicted_time(calls: DataFrame, fits: DataFrame) -> DataFrame:
    """Add predicted_ms from worker and prompt_length. Unseen workers use the global fit."""

    def predict(fit: Column) -> Column:
        return F.coalesce(
            fit["base"] + fit["slope"] * F.col("prompt_length"), F.lit(0.0)
        )

    global_fit = fits.filter(F.col("worker").isNull()).select("line").scalar()
    worker_weight = F.coalesce(
        F.col("calls") / (F.col("calls") + _MIN_CALLS), F.lit(0.0)
    )
    prediction = worker_weight * predict(F.col("line")) + (1 - worker_weight) * predict(
        global_fit
    )
    return lookup_join(
        calls, fits, "worker", hot=find_hot_keys(calls, "worker")
    ).select(*calls.columns, F.greatest(prediction, F.lit(0.0)).alias("predicted_ms"))


def relative_squared_error(predictions: DataFrame, train_df: DataFrame) -> float | None:
    """Return the squared error relative to a baseline that always predicts the training mean."""
    duration = F.col("duration_ms")
    squared_errors = predictions.select(
        ((duration - F.col("predicted_ms")) ** 2).alias("model"),
        ((duration - train_df.agg(F.avg(duration)).scalar()) ** 2).alias("mean"),
    )
    return squared_errors.agg(F.try_divide(F.sum("model"), F.sum("mean"))).first()[0]
