"""Cost reports for the language model tier: demand, usage and prompt truncation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import utc_date
from tracemend.functions.diagnosis import error_type
from tracemend.functions.prompts import EXCERPT_LENGTH, excerpt
from tracemend.functions.text import digest, or_empty
from tracemend.operators.answer_cache import first_choice
from tracemend.operators.diagnosis import filter_rule_misses, with_rule
from tracemend.rules import BUILTIN_RULES, Rules


def daily_demand(requests: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Count daily demand for model calls as rule misses, distinct prompts and new prompts."""
    day = F.col("day")
    is_miss = F.col("prompt").isNotNull()
    prompt_hash = F.when(F.col("rule_id").isNull(), digest(excerpt("error")))
    return (
        with_rule(requests.filter(F.col("sent_at").isNotNull()), rules)
        .groupBy(utc_date("sent_at").alias("day"), prompt_hash.alias("prompt"))
        .count()
        # After aggregation, each prompt has one row per day regardless of how often it was sent.
        .withColumn("first_day", F.min(day).over(Window.partitionBy("prompt")))
        .groupBy(day)
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.when(is_miss, F.col("count")).otherwise(0)).alias("misses"),
            F.count_if(is_miss).alias("distinct_prompts"),
            F.count_if(is_miss & (day == F.col("first_day"))).alias("new_prompts"),
        )
    )


def truncation_loss(requests: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Count rule misses per error type, and how many prompts are truncated or lose the type."""
    excess_chars = F.greatest(F.length(or_empty("error")) - EXCERPT_LENGTH, F.lit(0))
    is_truncated = F.col("excess") > 0
    excerpt_type = error_type(F.substring("error", 1, EXCERPT_LENGTH))
    return (
        filter_rule_misses(requests, rules)
        .withColumns({"error_type": error_type("error"), "excess": excess_chars})
        .groupBy("error_type")
        .agg(
            F.count("*").alias("misses"),
            F.count_if(is_truncated).alias("truncated"),
            F.sum("excess").alias("characters_cut"),
            F.count_if(is_truncated & (excerpt_type != F.col("error_type"))).alias(
                "type_hidden"
            ),
        )
    )


def daily_usage(calls: DataFrame) -> DataFrame:
    """Summarize calls, failures, cold starts, tokens and warm latency per model worker and day."""
    token_counts = [
        F.coalesce(F.col("token_usage")[field].cast("bigint"), F.lit(0))
        for field in ("prompt_tokens", "completion_tokens")
    ]
    call_metrics = calls.select(
        "call_id",
        "worker",
        utc_date("started_at").alias("day"),
        "duration_ms",
        F.col("failure").isNotNull().alias("failed"),
        F.col("load_ms").isNotNull().alias("cold"),
        (first_choice()["finish_reason"] == "length").alias("cut"),
        (token_counts[0] + token_counts[1]).alias("tokens"),
    )
    is_warm_success = ~F.col("failed") & ~F.col("cold")
    return (
        call_metrics.distinct()
        .groupBy("worker", "day")
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failures"),
            F.count_if("cold").alias("cold_starts"),
            F.count_if("cut").alias("cut_off"),
            F.sum("tokens").alias("tokens"),
            F.avg(F.when(is_warm_success, F.col("duration_ms"))).alias("warm_mean_ms"),
        )
    )
