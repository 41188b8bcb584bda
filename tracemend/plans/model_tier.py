"""Jobs for the language model fallback, which handles requests that match no rule.

Jobs that accept a ``model`` do a dry run with the stub when none is given, and retain no output.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracemend.functions.text import strip
from tracemend.language_models import (
    GenerationConfig,
    GgufModel,
    LanguageModel,
    model_or_stub,
)
from tracemend.operators import answer_cache
from tracemend.operators.inference import (
    Fallback,
    ModelFallback,
    diagnose_with_fallback,
    build_miss_prompts,
)
from tracemend.reports import model_tier
from tracemend.reports.measures import request_count
from tracemend.sources.archive import read_archived_requests, read_table
from tracemend.sources.folders import Folder, materialize, resolve_output_folder
from tracemend.sources.tables import VersionedTable
from tracemend.streaming.replay import split_by_range

log = logging.getLogger(__name__)

WEIGHTS_CONF_KEY = "spark.tracemend.model.weights"

_DEFAULT_WEIGHTS = "model.gguf"
_UNAVAILABLE_FALLBACK = ModelFallback(GgufModel("absent.gguf"))


def build_prompts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the exact prompts that would be sent to a language model.

    Every request that matches no built-in rule, including blank ones, gets a single-line prompt.
    """
    return build_miss_prompts(read_archived_requests(spark, archive)).select(
        "request_offset", "prompt"
    )


def infer_fixes(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: LanguageModel | None = None,
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Run model inference on the archive's rule misses, with one call per distinct prompt.

    Returns each distinct excerpt with its request count, stripped completion and failure flag.
    Raw completions and failure reasons are written to ``output``.
    """
    fallback = ModelFallback(model_or_stub(model, output), generation)
    misses = build_miss_prompts(read_archived_requests(spark, archive))
    excerpts = materialize(misses.groupBy("excerpt").agg(request_count()))
    return (
        VersionedTable(resolve_output_folder(spark, output))
        .replace(fallback.complete(excerpts))
        .select(
            "excerpt",
            "requests",
            strip("completion").alias("completion"),
            F.col("model_error").isNotNull().alias("failed"),
        )
    )


def resolve_fixes(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: LanguageModel | None = None,
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Resolve the best available fix for each archived request and write diagnoses to ``output``.

    fix_source identifies the tier: 'rule', then 'llm' for rule misses, then 'default' if the model
    failed or returned an empty completion.
    """
    fallback = ModelFallback(model_or_stub(model, output), generation)
    diagnoses = _backfill(archive, resolve_output_folder(spark, output), fallback)
    return diagnoses.select("request_offset", "fix_source", "fix")


def model_unavailable(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Simulate a broken model installation to check that the backfill completes with rules alone.

    Requests that needed the model get the default fix and model_failed=true. Their failure reason
    and excerpt are also written to ``output``, so ``apply_fallback`` can retry them later.
    """
    diagnoses = _backfill(
        archive, resolve_output_folder(spark, output), _UNAVAILABLE_FALLBACK
    )
    model_failed = F.col("model_error").isNotNull().alias("model_failed")
    return diagnoses.select("request_offset", "fix", model_failed)


def redo_model_failures(
    spark: SparkSession,
    archive: str,
    output: str | None = None,
    model: LanguageModel | None = None,
    generation: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Retry inference for requests whose logged model calls all failed.

    These requests only received the default fix. Rows that fail again have model_failed=true.
    """
    fallback = ModelFallback(model_or_stub(model, output), generation)
    calls = read_table(spark, archive, "model_calls")
    requests = answer_cache.requests_that_failed(
        read_archived_requests(spark, archive), calls
    )
    diagnoses = diagnose_with_fallback(requests, fallback)
    model_failed = F.col("model_error").isNotNull().alias("model_failed")
    stored = _write_diagnoses(diagnoses, resolve_output_folder(spark, output))
    return stored.select("request_id", "fix_source", "fix", model_failed)


def generate_model_fixes(
    spark: SparkSession, archive: str, output: str | None = None
) -> DataFrame:
    """Generate fixes with a local GGUF model for requests that match no built-in rule.

    ``spark.tracemend.model.weights`` sets the weights file, by default ``model.gguf`` distributed
    with ``--files``. Returns one row per rule miss. If the weights or runtime are missing, rows
    keep the default fix and model_error gives the reason. Answers are cached in ``output``, so a
    rerun only calls the model for new errors and previous failures.
    """
    folder = resolve_output_folder(spark, output)
    model = ModelFallback(GgufModel(spark.conf.get(WEIGHTS_CONF_KEY, _DEFAULT_WEIGHTS)))
    fallback = answer_cache.CachingFallback(
        answer_cache.AnswerCache(folder / "answers"), model
    )
    diagnoses = _backfill(archive, folder / "diagnoses", fallback)
    return diagnoses.filter(F.col("rule_id").isNull()).drop("rule_id", "excerpt")


def clean_completions(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct the fix returned to the user for each logged model call.

    The fix is '[LLM] ' followed by the stripped first choice, or the default fix if the call failed
    or returned an empty completion. Calls logged more than once are deduplicated.
    """
    return answer_cache.clean_completions(read_table(spark, archive, "model_calls"))


def merge_answer_cache(
    spark: SparkSession, archive: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Populate an ``AnswerCache`` from the call log so that past answers can be reused.

    The log is merged in ``loads`` batches, simulating daily loads. Each excerpt keeps the answer
    and call_id of its most recently started usable call.
    """
    calls = read_table(spark, archive, "model_calls")
    requests = read_archived_requests(spark, archive)
    answers = materialize(answer_cache.get_latest_answers(calls, requests))
    cache = answer_cache.AnswerCache(resolve_output_folder(spark, output))
    for batch in split_by_range(answers, "call_id", loads):
        cache.merge(batch)
    return cache.read().select("excerpt", "call_id", "answer")


def model_demand_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Report how many model calls caching would save, for capacity planning.

    Daily call counts are misses (no cache), distinct_prompts (a cache that resets daily) and
    new_prompts (a cache with no eviction).
    """
    return model_tier.daily_demand(read_archived_requests(spark, archive))


def prompt_truncation_loss(spark: SparkSession, archive: str) -> DataFrame:
    """Measure how much error text is lost to the 600-character prompt limit.

    For each error type among the rule misses, reports the number of truncated errors, the total
    characters dropped and how often truncation changes the error type.
    """
    return model_tier.truncation_loss(read_archived_requests(spark, archive))


def model_usage_daily(spark: SparkSession, archive: str) -> DataFrame:
    """Report daily health metrics for each model process.

    Counts calls, failures, cold starts, completions truncated by the token limit, and tokens.
    warm_mean_ms excludes failed calls and cold starts.
    """
    return model_tier.daily_usage(read_table(spark, archive, "model_calls"))


def _backfill(archive: str, folder: Folder, fallback: Fallback) -> DataFrame:
    columns = ("request_offset", "request_id", "error")
    requests = read_archived_requests(folder.spark, archive).select(*columns)
    return _write_diagnoses(diagnose_with_fallback(requests, fallback), folder)


def _write_diagnoses(diagnoses: DataFrame, folder: Folder) -> DataFrame:
    """Write the diagnoses and log any model failures observed during the write."""
    observation = Observation()
    failure_aggs = (
        F.count("model_error").alias("count"),
        F.max("model_error").alias("example"),
    )
    stored = VersionedTable(folder).replace(
        diagnoses.observe(observation, *failure_aggs)
    )
    if (metrics := observation.get).get("count"):
        log.warning(
            "the model failed for %(count)d request(s), such as: %(example)s", metrics
        )
    return stored
