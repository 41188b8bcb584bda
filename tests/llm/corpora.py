"""Small synthetic corpora and helpers for comparing results."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemend.llm import sql
from tracemend.operators.frames import create_local_dataframe

# Column names that collide with those the operators create.
CLASHING_NAMES = (
    "row digest key block size lot origin shard epoch score verdict kept place touched content "
    "keep_id node part item rank n_tokens lang_pred Page"
).split()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(n_changes, len(words))):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering edge cases.

    Includes nulls, blanks, special characters, duplicate rows and IDs, extreme IDs and a very
    long text.
    """
    rng = random.Random(0)
    passage = random_text(rng, 80)
    long_text = random_text(rng, 60_000)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c"),
        (3, "one"),
        (4, "ONE"),
        (5, " one\n"),
        (6, "größe\xa0Größe \x85 日本語 😀\x00"),
        (7, passage),
        (7, passage),
        (7, f"{passage} and more"),
        (None, passage),
        (None, "nobody's text"),
        (None, "nobody's text"),
        (None, None),
        (-(2**63), f"first {passage}"),
        (2**63 - 2, passage.replace(" ", "\n\t")),
        (8, long_text),
        (9, f"{long_text} end"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text and the ``extra_schema`` columns.

    Also adds columns whose names collide with those the operators create.
    """
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    passthrough_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    passthrough_columns["tags"] = F.create_map(F.lit("id"), F.col("doc_id"))
    return create_local_dataframe(spark, list(rows), schema).withColumns(
        passthrough_columns
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_statement(job_name: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(corpus_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return connection.sql(sql.load_reference_sql(job_name)).to_arrow_table()
