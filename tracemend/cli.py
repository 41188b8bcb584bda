"""Command-line interface for the streaming services, the backfill and the built-in batch jobs.

Configure the master, memory, connectors and shared checkpoint directory with ``spark-submit``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.functions.clock import SECOND
from tracemend.language_models import (
    GenerationConfig,
    GgufModel,
    LanguageModel,
    StubModel,
)
from tracemend.operators.answer_cache import AnswerCache, CachingFallback
from tracemend.operators.correlation import DEADLINE_US
from tracemend.operators.diagnosis import diagnose
from tracemend.operators.inference import (
    Fallback,
    ModelFallback,
    diagnose_with_fallback,
)
from tracemend.operators.submission import Outbox
from tracemend.plans.catalog import discover_jobs
from tracemend.rules import BUILTIN_RULES, LIVE, Rules, read_rules
from tracemend.sources.archive import SCHEMAS
from tracemend.sources.captures import stream_captures, read_captures, report_unfollowed
from tracemend.sources.folders import Folder
from tracemend.sources.tables import (
    AppendTable,
    VersionedTable,
    read_current_rows,
    superseded,
)
from tracemend.sources.topics import EARLIEST, LATEST, FolderTopic, Topic, open_topic
from tracemend.streaming.client import (
    CaptureSender,
    ResponseDeduplicator,
    ResponseLoader,
    TopicMirror,
)
from tracemend.streaming.job import StreamJob
from tracemend.streaming.monitors import (
    ErrorRegistry,
    WindowedErrorCounter,
    MissRateMonitor,
)
from tracemend.streaming.storms import RetryStormDetector
from tracemend.streaming.waiting import ResponseAwaiter
from tracemend.streaming.worker import Worker

Arguments = argparse.Namespace

_TOPIC_HELP = "kafka://host:port/topic, or a shared folder"
_MONITORS = {
    "windows": WindowedErrorCounter,
    "registry": ErrorRegistry,
    "storms": RetryStormDetector,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tracemend").setLevel(logging.INFO)
    arguments.action(SparkSession.builder.appName("tracemend").getOrCreate(), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracemend", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *topics: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        _add_topic_args(subparser, topics)
        return subparser

    worker = add_command("worker", _worker, "requests", "responses")
    worker.add_argument(
        "--checkpoint", required=True, help="folder for the saved progress"
    )
    worker.add_argument(
        "--journal", help="folder of a table that logs each message and its answer"
    )
    worker.add_argument("--default-id", help="id to answer with if a request has none")
    _add_rules_arg(worker)
    _add_fallback_args(worker)
    _add_stream_args(worker)

    backfill = add_command("diagnose", _diagnose)
    backfill.add_argument("--input", required=True, help="table with a text column")
    backfill.add_argument(
        "--format", default="parquet", help="any format that Spark reads"
    )
    backfill.add_argument("--text-column", default="error")
    backfill.add_argument(
        "--output", required=True, help="folder of the table that a run replaces"
    )
    _add_rules_arg(backfill)
    _add_fallback_args(backfill)

    submit = add_command("submit", _submit, "requests")
    submit.add_argument(
        "--captures", required=True, help="folder with one output per file"
    )
    submit.add_argument(
        "--outbox", required=True, help="folder that records each file's id"
    )
    submit.add_argument(
        "--checkpoint", help="follow the folder as a stream, saving progress here"
    )
    _add_stream_args(submit, has_start=False)

    wait = add_command("await", _await, "requests", "responses")
    _add_duration_arg(wait, "--deadline", DEADLINE_US, "how long a sender waits")
    _add_duration_arg(
        wait, "--disorder", SECOND, "how far a partition may be out of time order"
    )
    _add_duration_arg(
        wait, "--max-lag", None, "give up on a partition that trails by more than this"
    )
    wait.add_argument(
        "--live", action="store_true", help="measure that lag by the wall clock too"
    )
    wait.add_argument(
        "--partitions", type=int, help="of each Kafka topic; saves an initial scan"
    )

    collect = add_command("collect", _collect, "responses")
    collect.add_argument(
        "--first-only", action="store_true", help="leave redeliveries out"
    )

    mirror = add_command("mirror", _mirror, "topic")

    alerts = add_command("miss-alerts", _miss_alerts, "requests")
    _add_rules_arg(alerts)

    monitor = add_command("monitor", _monitor)
    monitor.add_argument("kind", choices=_MONITORS)
    monitor.add_argument(
        "--input", required=True, help="growing Parquet folder of requests"
    )

    for service in (wait, collect, mirror, alerts, monitor):
        service.add_argument(
            "--output", required=True, help="folder for results and progress"
        )
        _add_stream_args(service, has_start=service is not monitor)

    _add_job_subcommands(add_command("run", _run))

    show = add_command("show", _show)
    show.add_argument(
        "table", help="folder of a table that a command or job has written"
    )
    _add_result_arg(show)

    add_command("superseded", _superseded).add_argument(
        "table", help="folder of a stored table"
    )
    return parser


def _worker(spark: SparkSession, arguments: Arguments) -> None:
    """Consume the request topic and publish a response for each message."""
    worker = Worker(
        _topic_from_args(spark, arguments, "requests"),
        _topic_from_args(spark, arguments, "responses"),
        Folder(spark, arguments.checkpoint),
        start_at=arguments.start_at,
        rules=_rules(spark, arguments),
        fallback=_fallback(spark, arguments),
        default_id=arguments.default_id,
        journal=(
            AppendTable(Folder(spark, arguments.journal)) if arguments.journal else None
        ),
    )
    _run_streaming_job(worker, arguments)


def _diagnose(spark: SparkSession, arguments: Arguments) -> None:
    """Add an error type and a fix to every row of a table, and write the result."""
    df = spark.read.format(arguments.format).load(arguments.input)
    rules = _rules(spark, arguments)
    fallback = _fallback(spark, arguments)
    if fallback is None:
        diagnoses = diagnose(df, rules, arguments.text_column)
    else:
        diagnoses = diagnose_with_fallback(df, fallback, rules, arguments.text_column)
    VersionedTable(Folder(spark, arguments.output)).replace(diagnoses)


def _submit(spark: SparkSession, arguments: Arguments) -> None:
    """Publish a request for each non-blank file of captured output."""
    outbox = Outbox(
        Folder(spark, arguments.outbox), _topic_from_args(spark, arguments, "requests")
    )
    if arguments.checkpoint is None:
        outbox.submit(read_captures(spark, arguments.captures))
    else:
        captures = stream_captures(spark, arguments.captures)
        report = partial(report_unfollowed, spark, arguments.captures)
        checkpoint = Folder(spark, arguments.checkpoint)
        _run_streaming_job(
            CaptureSender(captures, outbox, checkpoint, report), arguments
        )


def _await(spark: SparkSession, arguments: Arguments) -> None:
    """Consume both topics and record each request's response or timeout."""
    awaiter = ResponseAwaiter(
        _topic_from_args(spark, arguments, "requests"),
        _topic_from_args(spark, arguments, "responses"),
        Folder(spark, arguments.output),
        start_at=arguments.start_at,
        deadline_us=arguments.deadline,
        disorder_us=arguments.disorder,
        max_lag_us=arguments.max_lag,
        live=arguments.live,
        partitions=arguments.partitions,
    )
    _run_streaming_job(awaiter, arguments)


def _collect(spark: SparkSession, arguments: Arguments) -> None:
    """Load the response topic into a table for lookups and reports."""
    job_class = ResponseDeduplicator if arguments.first_only else ResponseLoader
    topic = _topic_from_args(spark, arguments, "responses")
    _run_streaming_job(
        job_class(topic, Folder(spark, arguments.output), arguments.start_at), arguments
    )


def _mirror(spark: SparkSession, arguments: Arguments) -> None:
    """Mirror a topic's raw messages to a directory."""
    output_dir = Folder(spark, arguments.output)
    source = _topic_from_args(spark, arguments, "topic")
    sink = FolderTopic(output_dir / "messages")
    _run_streaming_job(
        TopicMirror(source, sink, output_dir / "checkpoint", arguments.start_at),
        arguments,
    )


def _miss_alerts(spark: SparkSession, arguments: Arguments) -> None:
    """Monitor the fraction of live messages that match no rule."""
    topic = _topic_from_args(spark, arguments, "requests")
    output_dir = Folder(spark, arguments.output)
    monitor = MissRateMonitor(
        topic, output_dir, _rules(spark, arguments), start_at=arguments.start_at
    )
    _run_streaming_job(monitor, arguments)


def _monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Count errors by type and window, maintain an error registry, or detect retry storms."""
    requests = AppendTable(Folder(spark, arguments.input), SCHEMAS["requests"]).follow()
    _run_streaming_job(
        _MONITORS[arguments.kind](requests, Folder(spark, arguments.output)), arguments
    )


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Run a built-in job on an archive, and show or write its result."""
    parameters = inspect.signature(arguments.job).parameters
    job_kwargs = {
        name: value for name, value in vars(arguments).items() if name in parameters
    }
    if "model" in parameters:
        job_kwargs |= {
            "model": _model(arguments),
            "generation": GenerationConfig(arguments.max_tokens),
        }
    _show_or_write(arguments.job(spark, **job_kwargs), arguments)


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Show the current rows of a stored table, or export them as plain Parquet."""
    _show_or_write(read_current_rows(Folder(spark, arguments.table)), arguments)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the directories of superseded table versions, which a retention job may delete."""
    for path in superseded(Folder(spark, arguments.table)):
        print(path)


def _show_or_write(df: DataFrame, arguments: Arguments) -> None:
    if arguments.result is None:
        df.show(truncate=80)
    else:
        df.write.parquet(arguments.result)


def _add_job_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per job, with an option for each parameter parsable from a string."""
    converters = {str | None: str, int: int, datetime: _parse_utc_time}
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("archive", help="folder of the archive's tables")
        _add_result_arg(subparser)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "model":
                _add_model_args(subparser, required=True)
            elif converter := converters.get(parameter.annotation):
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, type=converter, default=parameter.default
                )


def _add_topic_args(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        parser.add_argument(f"--{name}", required=True, help=_TOPIC_HELP)
    if names:
        parser.add_argument(
            "--option",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="option of the Kafka connector or the file source, such as maxOffsetsPerTrigger",
        )


def _add_result_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="new Parquet folder for all rows, instead of showing some"
    )


def _add_rules_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rules", help="Parquet rule table to use in place of the built-in rules"
    )


def _add_fallback_args(parser: argparse.ArgumentParser) -> None:
    _add_model_args(parser, required=False)
    parser.add_argument(
        "--answer-cache", help="folder of stored answers, tried before the model"
    )
    parser.add_argument(
        "--model-tasks", type=int, help="tasks to spread the prompts over"
    )


def _add_model_args(parser: argparse.ArgumentParser, required: bool) -> None:
    model_group = parser.add_mutually_exclusive_group(required=required)
    model_group.add_argument(
        "--model", help="GGUF weights that answer what no rule matches"
    )
    model_group.add_argument(
        "--stand-in", action="store_true", help="rehearse with made-up answers"
    )
    parser.add_argument("--model-threads", type=int, default=GgufModel.threads)
    parser.add_argument("--context-tokens", type=int, default=GgufModel.context_tokens)
    parser.add_argument(
        "--max-tokens", type=int, default=GenerationConfig.max_tokens, help="per answer"
    )


def _add_duration_arg(
    parser: argparse.ArgumentParser, option: str, default_us: int | None, help_text: str
) -> None:
    def seconds(text: str) -> int:
        return round(float(text) * SECOND)

    parser.add_argument(
        option, type=seconds, default=default_us, metavar="SECONDS", help=help_text
    )


def _add_stream_args(parser: argparse.ArgumentParser, has_start: bool = True) -> None:
    parser.add_argument(
        "--drain", action="store_true", help="handle what is waiting, then stop"
    )
    parser.add_argument(
        "--interval", help="time between micro-batches, such as '1 second'"
    )
    if has_start:
        parser.add_argument(
            "--start-at",
            choices=[LATEST, EARLIEST],
            default=LATEST,
            help="where to begin if there is no saved progress",
        )


def _topic_from_args(spark: SparkSession, arguments: Arguments, name: str) -> Topic:
    return open_topic(spark, getattr(arguments, name), dict(arguments.option))


def _rules(spark: SparkSession, arguments: Arguments) -> Rules:
    if arguments.rules is None:
        return BUILTIN_RULES
    rules_df = spark.read.parquet(arguments.rules)
    return read_rules(
        rules_df.filter(F.col("stage") == LIVE)
        if "stage" in rules_df.columns
        else rules_df
    )


def _model(arguments: Arguments) -> LanguageModel | None:
    if arguments.model is not None:
        return GgufModel(
            arguments.model, arguments.context_tokens, arguments.model_threads
        )
    return StubModel() if arguments.stand_in else None


def _fallback(spark: SparkSession, arguments: Arguments) -> Fallback | None:
    model_fallback = cache = None
    if (model := _model(arguments)) is not None:
        model_fallback = ModelFallback(
            model, GenerationConfig(arguments.max_tokens), arguments.model_tasks
        )
    if arguments.answer_cache is not None:
        cache = AnswerCache(Folder(spark, arguments.answer_cache))
    return (
        CachingFallback(cache, model_fallback)
        if cache and model_fallback
        else cache or model_fallback
    )


def _run_streaming_job(job: StreamJob, arguments: Arguments) -> None:
    if arguments.drain:
        job.drain()
    else:
        job.start(arguments.interval).awaitTermination()


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
