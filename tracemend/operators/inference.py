"""Second tier of the cascade: run language model inference on errors that no rule matched.

A Python UDF inside ``when`` would run for every row, so rule hits are filtered out of the DataFrame
before inference. This also keeps them out of the shuffle.
"""

import logging
import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemend.functions.prompts import (
    excerpt,
    model_fix,
    build_prompt,
    clean_completion,
)
from tracemend.language_models import Completer, GenerationConfig, LanguageModel
from tracemend.operators.diagnosis import (
    SOURCE_DEFAULT,
    SOURCE_MODEL,
    diagnose,
    filter_rule_misses,
)
from tracemend.operators.frames import create_local_dataframe
from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.rules import BUILTIN_RULES, Rules
from tracemend.shipping import ship_package
from tracemend.sources.folders import materialize

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = StructType().add("completion", "string").add("model_error", "string")


class Fallback(Protocol):
    """Provider of answers for errors that no rule matches."""

    def answers(self, excerpts: DataFrame) -> DataFrame:
        """Return excerpt, answer, answer_source and model_error, with at most one row per excerpt.

        ``excerpts`` holds the distinct excerpts that need an answer. The result may include others.
        """


@dataclass(frozen=True)
class ModelFallback:
    """Fallback that generates answers with a language model.

    Prompts are small but slow to process, so they are partitioned by row count rather than by size.
    They are spread across all cores with at most ``prompts_per_task`` per task, which limits the
    work a task repeats after executor loss. Set ``tasks`` to use a fixed number of tasks instead.
    """

    model: LanguageModel
    generation: GenerationConfig = GenerationConfig()
    tasks: int | None = None
    prompts_per_task: int = 2_000

    def complete(self, excerpts: DataFrame) -> DataFrame:
        """Add the model's raw completion for each row's excerpt, or a model_error on failure.

        Model load errors and failed calls do not fail the job. The input is counted first, so it
        should be cached or materialized.
        """
        spark = excerpts.sparkSession
        schema = StructType([*excerpts.schema, *_OUTCOME_SCHEMA])
        num_tasks = self.tasks or self._tasks_for(excerpts)
        if num_tasks == 0:
            return create_local_dataframe(spark, [], schema.toDDL())
        ship_package(spark)
        prompts = excerpts.repartition(num_tasks).withColumn(
            "_prompt", build_prompt("excerpt")
        )
        return prompts.mapInArrow(
            partial(_complete_batches, self.model, self.generation), schema
        )

    def answers(self, excerpts: DataFrame) -> DataFrame:
        return self.complete(excerpts).select(
            "excerpt",
            clean_completion("completion").alias("answer"),
            F.lit(SOURCE_MODEL).alias("answer_source"),
            "model_error",
        )

    def _tasks_for(self, excerpts: DataFrame) -> int:
        num_prompts = excerpts.count()
        num_cores = excerpts.sparkSession.sparkContext.defaultParallelism
        return max(
            min(num_prompts, num_cores), math.ceil(num_prompts / self.prompts_per_task)
        )


def build_miss_prompts(df: DataFrame, rules: Rules = BUILTIN_RULES) -> DataFrame:
    """Return the rows that match no rule, including blank errors, with their excerpt and prompt."""
    misses = filter_rule_misses(df, rules).withColumn("excerpt", excerpt("error"))
    return misses.withColumn("prompt", build_prompt("excerpt"))


def with_unresolved_excerpt(diagnoses: DataFrame, text: str = "error") -> DataFrame:
    """Add an excerpt column, populated for diagnoses with the default fix and null otherwise."""
    is_unresolved = F.col("fix_source") == SOURCE_DEFAULT
    return diagnoses.withColumn("excerpt", F.when(is_unresolved, excerpt(text)))


def get_unresolved_excerpts(diagnoses: DataFrame) -> DataFrame:
    """Return the distinct non-null excerpts to send to a fallback."""
    return diagnoses.select("excerpt").dropna().distinct()


def apply_answers(diagnoses: DataFrame, answers: DataFrame) -> DataFrame:
    """Replace default fixes in the output of ``with_unresolved_excerpt`` with fallback answers.

    Rows without a usable answer keep the default fix. If the model failed, model_error holds the
    reason and the row keeps its excerpt so that it can be retried later.
    """
    resolved = diagnoses.filter(F.col("excerpt").isNull())
    unresolved = diagnoses.filter(F.col("excerpt").isNotNull()).drop("model_error")
    source = F.when(F.col("answer").isNotNull(), F.col("answer_source"))
    hot_keys = find_hot_keys(unresolved, "excerpt")
    answered = lookup_join(unresolved, answers, "excerpt", hot=hot_keys).withColumns(
        {
            "fix": F.coalesce(model_fix("answer"), "fix"),
            "fix_source": F.coalesce(source, "fix_source"),
            "excerpt": F.when(F.col("model_error").isNotNull(), F.col("excerpt")),
        }
    )
    return resolved.unionByName(
        answered.drop("answer", "answer_source"), allowMissingColumns=True
    )


def apply_fallback(materialized_diagnoses: DataFrame, fallback: Fallback) -> DataFrame:
    """Eagerly query the fallback for all diagnoses that have an excerpt, and apply its answers.

    The answers are materialized before the join, so a downstream failure never repeats a model call.
    """
    answers = materialize(
        fallback.answers(get_unresolved_excerpts(materialized_diagnoses))
    )
    return apply_answers(materialized_diagnoses, answers)


def diagnose_with_fallback(
    df: DataFrame, fallback: Fallback, rules: Rules = BUILTIN_RULES, text: str = "error"
) -> DataFrame:
    """Run the full cascade on a batch DataFrame: rules, then the fallback, then the default fix.

    The ``text`` column is replaced by the output columns of ``diagnose`` and ``apply_answers``. The
    rules are evaluated once, eagerly, and their results are materialized without the error text.
    """
    rule_diagnoses = with_unresolved_excerpt(diagnose(df, rules, text), text).drop(text)
    return apply_fallback(materialize(rule_diagnoses), fallback)


@lru_cache(maxsize=1)
def _get_or_load_model(model: LanguageModel) -> Completer:
    """Load the model once per Python worker, which Spark reuses across tasks and micro-batches."""
    start_time = time.monotonic()
    completer = model.load()
    # Loading delays answers by many seconds. Log a warning, since executor logs omit lower levels.
    log.warning("loaded the model %s in %.1f s", model, time.monotonic() - start_time)
    return completer


class _TaskModel:
    """Per-task model wrapper. A failed load is not retried until the next task."""

    def __init__(self, model: LanguageModel, generation: GenerationConfig):
        self._model = model
        self._generation = generation
        self._complete: Completer | None = None
        self._load_error: str | None = None

    def ask(self, prompt_text: str) -> tuple[str | None, str | None]:
        """Return (completion, error), of which at most one is set."""
        if self._load_error is not None:
            return None, self._load_error
        try:
            self._complete = self._complete or _get_or_load_model(self._model)
            return self._complete(prompt_text, self._generation), None
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
            if self._complete is None:
                self._load_error = error_message
            return None, error_message


def _complete_batches(
    model: LanguageModel,
    generation: GenerationConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    task_model = _TaskModel(model, generation)
    for batch in batches:
        prompts = batch["_prompt"]
        outcomes = [task_model.ask(text) for text in prompts.to_pylist()]
        yield (
            batch.drop_columns("_prompt")
            .append_column(
                "completion", pa.array([text for text, _ in outcomes], prompts.type)
            )
            .append_column(
                "model_error", pa.array([error for _, error in outcomes], prompts.type)
            )
        )
