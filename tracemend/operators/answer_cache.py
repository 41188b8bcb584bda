"""Read the model call log and cache the latest answers for reuse."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.functions.prompts import excerpt, model_fix, clean_completion
from tracemend.operators.correlation import filter_by_request_ids
from tracemend.operators.diagnosis import SOURCE_CACHE, SOURCE_DEFAULT, SOURCE_MODEL
from tracemend.operators.frames import cached, keep_first, keep_last
from tracemend.operators.inference import ModelFallback
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.rules import DEFAULT_FIX
from tracemend.sources.folders import Folder, Steps
from tracemend.sources.tables import AppendTable, KeyedTable, MergeRule

_CACHE_SCHEMA = (
    "excerpt string, started_at timestamp, call_id bigint, answer string, model string"
)
_CALL_LOG = "call log"


def first_choice() -> Column:
    """Return a logged call's first completion choice, or null if it has none."""
    return F.get("choices", 0)


def call_answer() -> Column:
    """Return a logged call's cleaned answer, or null if the call failed or the answer is empty."""
    return F.when(F.col("failure").isNull(), clean_completion(first_choice()["text"]))


def clean_completions(calls: DataFrame) -> DataFrame:
    """Return the user-facing fix for each logged call, deduplicating repeated log entries."""
    answers = calls.select(
        "call_id", "request_id", call_answer().alias("answer")
    ).distinct()
    source = F.when(F.col("answer").isNotNull(), SOURCE_MODEL).otherwise(SOURCE_DEFAULT)
    fix = F.coalesce(model_fix("answer"), F.lit(DEFAULT_FIX))
    return answers.select(
        "call_id", "request_id", source.alias("fix_source"), fix.alias("fix")
    )


def with_request_details(
    calls: DataFrame, requests: DataFrame, *detail_cols: Column | str
) -> DataFrame:
    """Add ``detail_cols`` from the first request with each call's id, dropping unmatched calls."""
    matched = filter_by_request_ids(
        requests.select("request_id", "request_offset", *detail_cols), calls
    )
    first_requests = keep_first(matched, "request_id", "request_offset").drop(
        "request_offset"
    )
    return lookup_join(
        calls,
        first_requests,
        "request_id",
        how="inner",
        hot=find_hot_keys(calls, "request_id"),
    )


def filter_answered_calls(calls: DataFrame) -> DataFrame:
    """Return call_id, request_id, started_at and answer for each log entry with an answer."""
    answers = calls.select(
        "call_id", "request_id", "started_at", call_answer().alias("answer")
    )
    return answers.filter(F.col("answer").isNotNull())


def get_latest_answers(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest answered call per request id, with the excerpt sent to the model."""
    latest_calls = keep_last(
        filter_answered_calls(calls), "request_id", "started_at", "call_id"
    )
    answers = with_request_details(
        latest_calls, requests, excerpt("error").alias("excerpt")
    )
    return answers.select("excerpt", "started_at", "call_id", "answer")


def requests_that_failed(requests: DataFrame, calls: DataFrame) -> DataFrame:
    """Return request_id and error of the first request per id whose logged calls all failed."""
    outcomes = calls.groupBy("request_id").agg(
        F.every(F.isnotnull("failure")).alias("failed")
    )
    return with_request_details(
        outcomes.filter("failed").select("request_id"), requests, "error"
    )


class AnswerCache(KeyedTable):
    """Cache of the latest answer per excerpt and model.

    Results of ``get_latest_answers`` can be merged in any order. The cache can replace the model as
    the fallback for a worker or a backfill. Answers from the call log are shared by all models,
    while answers stored under a model name are only returned for that model.
    """

    def __init__(self, folder: Folder):
        merge_rule = MergeRule(
            ["excerpt", "model"], highest=["started_at", "call_id", "answer"]
        )
        super().__init__(folder, merge_rule, _CACHE_SCHEMA)

    def merge(
        self, rows: DataFrame, load: str | None = None, model: str = _CALL_LOG
    ) -> bool:
        return super().merge(rows.withColumn("model", F.lit(model)), load)

    def answers(self, excerpts: DataFrame, model: str = _CALL_LOG) -> DataFrame:
        cache_hits = self.find(excerpts).filter(F.col("model").isin(_CALL_LOG, model))
        return keep_last(cache_hits, "excerpt", "started_at").select(
            "excerpt",
            "answer",
            F.lit(SOURCE_CACHE).alias("answer_source"),
            F.lit(None).cast("string").alias("model_error"),
        )


class CachingFallback:
    """Read-through cache that calls ``model`` only on cache misses.

    Every model result is logged in ``calls``, and usable answers are cached under the model's name,
    so an error that recurs in a later batch or run does not trigger another call.

    Each ``answers`` call queries the cache once, and its result is valid until the next call.
    """

    def __init__(self, cache: AnswerCache, model: ModelFallback):
        self.cache = cache
        self.calls = AppendTable(cache.folder / "calls")
        self._model = model
        self._found = Steps()

    def answers(self, excerpts: DataFrame) -> DataFrame:
        model_name = str(self._model.model)
        part_id = uuid.uuid4().hex
        self._found.release_all()
        cache_hits = self._found.keep(self.cache.answers(excerpts, model_name))
        with cached(excerpts.join(cache_hits, "excerpt", "left_anti")) as cache_misses:
            if cache_misses.isEmpty():
                return cache_hits
            new_calls = self._model.answers(cache_misses).withColumn(
                "started_at", F.current_timestamp()
            )
            self.calls.append(new_calls, part_id)
        outcomes = self.calls.read(part_id)
        null_call_id = F.lit(None).cast("bigint").alias("call_id")
        answered = outcomes.filter(F.col("answer").isNotNull())
        self.cache.merge(
            answered.select("excerpt", "started_at", null_call_id, "answer"),
            part_id,
            model_name,
        )
        self.cache.tidy()
        return cache_hits.unionByName(outcomes.drop("started_at"))
