"""Join requests to the cause labels assigned by support staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.operators.bloom import apply_bloom_filter
from tracemend.operators.frames import keep_first
from tracemend.operators.skew import find_hot_keys, lookup_join


def with_cause(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled requests with the cause from the latest label for their id.

    Ties are broken by the lowest cause. A Bloom filter drops most unlabelled requests at scan time.
    """
    labels_with_age = labels.select(
        "request_id", "cause", (-F.unix_micros("labeled_at")).alias("age")
    )
    latest_causes = keep_first(labels_with_age, "request_id", "age", "cause").drop(
        "age"
    )
    hot_keys = find_hot_keys(requests, "request_id")
    candidates = apply_bloom_filter(requests, labels, "request_id")
    return lookup_join(
        candidates, latest_causes, "request_id", how="inner", hot=hot_keys
    )
