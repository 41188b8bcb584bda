"""Predict at send time whether a request will miss its deadline, so the sender can be warned.

The model is a scorecard: each feature value contributes to the log-odds of a timeout. It trains in
one pass and produces a table that operators can inspect to find high-risk hosts and hours.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.clock import HOUR, period_index
from tracemend.functions.diagnosis import matched_rule
from tracemend.functions.prompts import EXCERPT_LENGTH
from tracemend.functions.text import or_empty
from tracemend.operators.correlation import is_within_deadline, with_first_response
from tracemend.operators.skew import lookup_join
from tracemend.rules import BUILTIN_RULES, Rules

FEATURES = ("host", "hour", "workload")
INTERCEPT = "base"

_SIZE_BUCKET_WIDTH = 100

# Request count at which a feature value's own timeout rate has the same weight as the global rate.
_PRIOR_REQUESTS = 50


def with_features(requests: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Add the hour and workload features, which, like host, are known at send time.

    All three affect latency: a host may have clock skew or a slow connection, some hours are busy,
    and errors that match no rule fall back to the model, which is slower on longer prompts.
    """
    size_bucket = F.floor(
        F.least(F.length(or_empty("error")), F.lit(EXCERPT_LENGTH)) / _SIZE_BUCKET_WIDTH
    )
    tier = F.when(matched_rule("error", rules).isNull(), "model").otherwise("rule")
    return requests.withColumns(
        {
            "hour": F.pmod(period_index("sent_at", HOUR), 24).cast("string"),
            "workload": F.concat_ws(" ", tier, size_bucket * _SIZE_BUCKET_WIDTH),
        }
    )


def timeout_examples(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return request_offset, sent_at, the features and the timed_out label per archived request."""
    outcomes = with_first_response(with_features(requests), responses)
    return outcomes.select(
        "request_offset",
        "sent_at",
        *FEATURES,
        (~is_within_deadline()).alias("timed_out")
    )


def fit_scorecard(examples: DataFrame) -> DataFrame:
    """Fit a scorecard (trait, value, requests, points). ``INTERCEPT`` holds the global log-odds."""
    global_rate = examples.agg(
        (F.count_if("timed_out") + 1) / (F.count("*") + 2)
    ).first()[0]
    smoothed_rate = (F.count_if("timed_out") + _PRIOR_REQUESTS * global_rate) / (
        F.count("*") + _PRIOR_REQUESTS
    )
    intercept = _log_odds(F.lit(global_rate))
    points = F.when(F.col("trait") == INTERCEPT, intercept).otherwise(
        _log_odds(smoothed_rate) - intercept
    )
    return (
        examples.withColumn(INTERCEPT, F.lit(INTERCEPT))
        .unpivot("timed_out", [INTERCEPT, *FEATURES], "trait", "value")
        .groupBy("trait", "value")
        .agg(F.count("*").alias("requests"), points.alias("points"))
    )


def with_risk(df: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add risk, the timeout probability, to a batch or streaming DataFrame with the features.

    Null or unseen feature values contribute nothing to the score.
    """
    intercept = (
        scorecard.filter(F.col("trait") == INTERCEPT).agg(F.sum("points")).first()[0]
    )
    scored = df.withColumn("_score", F.lit(intercept or 0.0))
    for feature in FEATURES:
        entries = scorecard.filter(F.col("trait") == feature)
        points = entries.select(F.col("value").alias(feature), "points")
        total = F.col("_score") + F.coalesce("points", F.lit(0.0))
        scored = (
            lookup_join(scored, points, feature)
            .withColumn("_score", total)
            .drop("points")
        )
    return scored.select(*df.columns, (1 / (1 + F.exp(-F.col("_score")))).alias("risk"))


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of risk against timed_out: 0.5 is random and 1 is perfect."""
    label_counts = scored.groupBy(
        "risk", F.col("timed_out").cast("double").alias("label")
    ).count()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count"
    )
    return evaluator.evaluate(label_counts)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
