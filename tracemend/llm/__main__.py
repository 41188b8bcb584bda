"""Run a corpus job and write its report: ``python -m tracemend.llm JOB CORPUS RESULT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tracemend.llm import jobs

JOBS = (
    jobs.main_texts,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.common_lines,
    jobs.repeated_passages,
    jobs.token_counts,
    jobs.source_mix,
    jobs.packed_sequences,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tracemend.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="folder of the corpus's tables")
        subparser.add_argument("result", help="new Parquet folder for the report")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tracemend").getOrCreate()
    arguments.job(spark, arguments.corpus).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
