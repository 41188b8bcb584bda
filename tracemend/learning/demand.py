"""Forecast hourly request volume for worker capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.functions.clock import (
    HOUR,
    floor_divide,
    period_index,
    period_start,
    utc_date,
)
from tracemend.reports.measures import request_count

_HALF_LIFE_DAYS = 14
# Bits of precision in the integer weights. A day's weight decays to 0 after about 14 months.
_WEIGHT_BITS = 30
_SATURDAY = 5


def hourly_requests(requests: DataFrame) -> DataFrame:
    """Count requests per hour, indexed from the epoch. Hours without requests are omitted."""
    timestamped = requests.filter(F.col("sent_at").isNotNull())
    return timestamped.groupBy(period_index("sent_at", HOUR).alias("hour")).agg(
        request_count()
    )


def forecast_requests(
    hourly: DataFrame, cutoff: datetime, horizon_hours: int
) -> DataFrame:
    """Return hour_start, forecast and actual requests for ``horizon_hours`` from the cutoff hour.

    The forecast is the weighted historical median for the same hour of day and day type (weekday
    or weekend). Unlike the mean, the median is robust to spikes caused by incidents. Hours without
    requests count as 0, and recent days have more weight.
    """
    first_hour = period_index(F.lit(cutoff), HOUR)
    history = _with_calendar_features(
        _weighted_hours(hourly.filter(F.col("hour") < first_hour), first_hour)
    )
    median = F.percentile("requests", 0.5, F.col("weight"))
    day_type_medians = history.groupBy("hour_of_day", "weekend").agg(
        median.alias("by_kind")
    )
    hourly_medians = history.groupBy("hour_of_day").agg(median.alias("by_hour"))
    hour_offsets = hourly.sparkSession.range(horizon_hours, numPartitions=1)
    forecast_hours = hour_offsets.select((first_hour + F.col("id")).alias("hour"))
    return (
        _with_calendar_features(forecast_hours)
        .join(day_type_medians, ["hour_of_day", "weekend"], "left")
        .join(hourly_medians, "hour_of_day", "left")
        .join(hourly, "hour", "left")
        .select(
            period_start(F.col("hour"), HOUR).alias("hour_start"),
            F.coalesce("requests", F.lit(0)).alias("requests"),
            F.coalesce("by_kind", "by_hour", F.lit(0.0)).alias("forecast"),
        )
    )


def _weighted_hours(hourly: DataFrame, end_hour: Column) -> DataFrame:
    """Return a gap-filled series of hour, requests and weight for the hours before ``end_hour``.

    Daily weights decay with a two-week half-life. They also ramp up with the cumulative request
    count until it reaches a typical day's volume. Days before the service launched, which only
    contain requests with skewed clocks, get almost no weight, while later low-traffic days are
    not penalized.
    """
    age = floor_divide(end_hour - 1 - F.col("hour"), 24).alias("age")
    daily_totals = hourly.groupBy(age).agg(F.sum("requests").alias("total"))
    median_total = daily_totals.orderBy("age").limit(7).agg(F.median("total")).scalar()
    ramp_up = F.least(
        F.sum("total").over(Window.orderBy(F.desc("age"))) / median_total, F.lit(1.0)
    )
    weight = F.floor(
        ramp_up**2 * F.pow(F.lit(2), _WEIGHT_BITS - F.col("age") / _HALF_LIFE_DAYS)
    )
    day_end = end_hour - 24 * F.col("age")
    day_offsets = hourly.sparkSession.range(
        _WEIGHT_BITS * _HALF_LIFE_DAYS + 1, numPartitions=1
    )
    return (
        day_offsets.toDF("age")
        .join(daily_totals, "age", "left")
        .fillna(0)
        .withColumn("weight", weight)
        .select(
            F.explode(F.sequence(day_end - 24, day_end - 1)).alias("hour"), "weight"
        )
        .join(hourly, "hour", "left")
        .fillna(0)
    )


def _with_calendar_features(df: DataFrame) -> DataFrame:
    is_weekend = F.weekday(utc_date(period_start(F.col("hour"), HOUR))) >= _SATURDAY
    return df.withColumns({"hour_of_day": F.pmod("hour", 24), "weekend": is_weekend})
