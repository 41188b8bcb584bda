"""Worker performance reports: latency, service level, backlog and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_divide,
    period_index,
    period_start,
    utc_date,
)
from tracemend.functions.prompts import is_model_fix
from tracemend.operators.correlation import (
    is_within_deadline,
    get_requests_with_response,
    with_first_response,
)
from tracemend.operators.neighbours import with_neighbours
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.reports.measures import (
    account_count,
    exact_percentiles,
    current_period_value,
    request_count,
    explode_trailing_windows,
)
from tracemend.sources.folders import materialize

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def daily_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per day and response tier (model or other)."""
    tier = F.when(F.col("reply.from_model"), "model").otherwise("other")
    answered = get_requests_with_response(
        requests, responses, is_model_fix("fix").alias("from_model")
    )
    wait_times = answered.select(
        utc_date("sent_at").alias("day"), tier.alias("tier"), "wait_us"
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    latency = exact_percentiles(
        materialize(wait_times), ["day", "tier"], "wait_us", percentiles
    )
    return latency.withColumnRenamed("total", "requests")


def latency_quantiles_by_host(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate median and tail latency per host using bounded-size quantile sketches."""
    levels = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    quantiles = F.percentile_approx(
        "wait_us", list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        get_requests_with_response(requests, responses)
        .groupBy("host")
        .agg(
            request_count(),
            *(quantiles[index].alias(name) for index, name in enumerate(levels)),
        )
    )


def hourly_service_level(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the share of requests answered on time, per hour and over the trailing 24 hours."""
    hourly_counts = (
        with_first_response(requests, responses)
        .groupBy(period_index("sent_at", HOUR).alias("hour"))
        .agg(request_count(), F.count_if(is_within_deadline()).alias("answered"))
    )
    return (
        explode_trailing_windows(hourly_counts, "hour", 24)
        .groupBy("hour")
        .agg(
            (F.sum("answered") / F.sum("requests")).alias("share_24h"),
            current_period_value("requests"),
            current_period_value("answered"),
        )
        .filter(F.col("requests").isNotNull())
        .select(
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            "requests",
            "answered",
            (F.col("answered") / F.col("requests")).alias("share"),
            "share_24h",
        )
    )


def backlog_by_minute(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the requests started and finished in each minute, and those pending at its end.

    The running total is partitioned by day and added to the backlog carried over from earlier
    days. Only that carry-over, one row per day, is computed in a single task.
    """
    sent_us = F.unix_micros("sent_at")
    is_end = F.col("is_end") == 1
    per_minute = materialize(
        get_requests_with_response(requests, responses)
        .select(
            F.posexplode(F.array(sent_us, sent_us + F.col("wait_us"))).alias(
                "is_end", "time_us"
            )
        )
        .groupBy(floor_divide(F.col("time_us"), MINUTE).alias("minute"))
        .agg(F.count_if(~is_end).alias("started"), F.count_if(is_end).alias("finished"))
        .withColumn("day", floor_divide(F.col("minute"), DAY // MINUTE))
        .withColumn("change", F.col("started") - F.col("finished"))
    )
    per_day = per_minute.groupBy("day").agg(F.sum("change").alias("change"))
    carry_over = F.sum("change").over(Window.orderBy("day")) - F.col("change")
    intraday_change = F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    return per_minute.join(
        per_day.select("day", carry_over.alias("left_open")), "day"
    ).select(
        period_start(F.col("minute"), MINUTE).alias("minute_start"),
        "started",
        "finished",
        (F.col("left_open") + intraday_change).alias("waiting"),
    )


def worker_outages(
    requests: DataFrame,
    responses: DataFrame,
    gap_us: int = 5 * MINUTE,
    min_requests: int = 3,
) -> DataFrame:
    """Find gaps longer than ``gap_us`` between responses during which requests kept arriving.

    Such a gap cannot fit inside a time bucket of width ``gap_us``, so gaps are detected between
    buckets, and each request is compared only with the two gaps that can overlap its own bucket.
    """
    sent_us = F.unix_micros("sent_at")
    bucketed = requests.filter(sent_us.isNotNull()).withColumn(
        "slot", floor_divide(sent_us, gap_us)
    )
    # Materialize the gaps so Spark knows their size and can avoid shuffling the requests.
    gaps = materialize(_response_gaps_by_slot(bucketed, responses, gap_us))
    gap_start = F.col("from_us")
    gap_end = F.col("until_us")
    return (
        lookup_join(
            bucketed, gaps, "slot", how="inner", hot=find_hot_keys(bucketed, "slot")
        )
        .filter((sent_us > gap_start) & (sent_us < gap_end))
        .groupBy(
            F.timestamp_micros(gap_start).alias("silent_from"),
            F.timestamp_micros(gap_end).alias("silent_until"),
        )
        .agg(request_count(), account_count())
        .filter(F.col("requests") >= min_requests)
    )


def _response_gaps_by_slot(
    requests: DataFrame, responses: DataFrame, gap_us: int
) -> DataFrame:
    """Return the response gaps (from_us, until_us) at either end of each non-empty time bucket."""
    received_us = F.unix_micros("received_at")
    first, last = F.col("first_us"), F.col("last_us")
    buckets = materialize(
        responses.select(floor_divide(received_us, gap_us).alias("slot"), "received_at")
        .unionByName(requests.select("slot"), allowMissingColumns=True)
        .groupBy("slot")
        .agg(F.min(received_us).alias("first_us"), F.max(received_us).alias("last_us"))
    )

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("from_us"), end.alias("until_us"))

    next_first = F.col("next.first_us")
    gaps = [
        make_gap(F.col("previous.last_us"), F.coalesce(first, next_first)),
        make_gap(last, next_first),
    ]
    return (
        with_neighbours(
            buckets, [], ["slot"], F.when(first.isNotNull(), F.struct(first, last))
        )
        .select("slot", F.inline(F.array(*gaps)))
        .filter(F.col("until_us") - F.col("from_us") > gap_us)
    )
