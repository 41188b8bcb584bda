"""Test that Arrow batches sent to Python stay within a few megabytes at any partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracemend.llm import packing
from tracemend.llm.documents import BATCH_BYTES_CONFIG_KEY
from tracemend.llm.language_id import train_classifier, with_language
from tracemend.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture
def docs(spark, configure):
    """Return 20 MB of synthetic text in one partition, with the session's batch size unset."""
    configure({BATCH_BYTES_CONFIG_KEY: "64m"})
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text = F.repeat(F.lit("word "), 2_000)
    lang = F.lit(None).cast("string")
    return (
        spark.range(0, 2_000, 1, 1)
        .toDF("doc_id")
        .withColumns({"text": text, "lang": lang})
    )


def test_tokenizer_receives_all_texts_in_small_batches(docs, monkeypatch):
    def report_sizes(tokenizer, end_id, capacity, batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    monkeypatch.setattr(packing, "_cut_batches", report_sizes)
    monkeypatch.setattr(packing, "_PIECES", "size bigint")
    sizes = [
        size
        for (size,) in packing.tokenize_into_pieces(
            docs, resolve_tokenizer_path(), 1
        ).collect()
    ]
    assert sum(sizes) == 20_000_000 and max(sizes) < 3_000_000


def test_training_and_prediction_set_small_batch_size(spark, docs):
    classifier = train_classifier(docs)
    assert int(spark.conf.get(BATCH_BYTES_CONFIG_KEY)) < 3_000_000
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    with_language(docs, classifier)
    assert int(spark.conf.get(BATCH_BYTES_CONFIG_KEY)) < 3_000_000


def test_configured_batch_size_is_not_overridden(spark, docs, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "16m"})
    packing.tokenize_into_pieces(docs, resolve_tokenizer_path(), 1)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "16m"
