"""Count tokens per document without encoding the full text.

Each distinct pre-token in the corpus is encoded once, and only its subword token count is kept.
That table is joined to the documents' pre-token frequencies, and the products are summed. Because
pre-token frequencies are heavily skewed, the join is split in two: a bounded number of the most
common pre-tokens is broadcast for a map-side join, and only the long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.arrays import count_pairs, segment_ids, slice_batches
from tracemend.llm.documents import doc_id, text_digest, text_or_empty
from tracemend.llm.tokenizer import load, broadcast_tokenizer
from tracemend.operators.skew import lookup_join
from tracemend.sources.folders import materialize

_SLICE_BYTES = 8 << 20
_MAX_BROADCAST_TOKEN_LENGTH = 128
_FREQUENCY_SCHEMA = (
    "doc_id bigint, digest bigint, pre_token binary, frequency bigint, "
    "n_bytes bigint, common_tokens bigint"
)


def count_tokens(
    docs: DataFrame, tokenizer: str, broadcast_rows: int = 1 << 18
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens per row, given the path of a tokenizer file.

    Counts match the ``tokenizers`` library with no added special tokens, truncation or padding.
    Special tokens already in the text are counted. A null or empty text has 0 bytes and 0 tokens,
    and rows with a duplicate or null doc_id are all preserved. Other columns are ignored, and empty
    input produces an empty result.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    input_df = docs.select(doc_id(), text_digest(), text_or_empty())
    vocabulary = materialize(
        input_df.select("text")
        .mapInArrow(
            partial(_list_pre_tokens, tokenizer_bc), "pre_token binary, uses bigint"
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_subword_tokens, tokenizer_bc),
            "pre_token binary, uses bigint, pieces bigint",
        )
    )
    common_bc = docs.sparkSession.sparkContext.broadcast(
        _most_common_pre_tokens(vocabulary, broadcast_rows)
    )
    frequencies = input_df.mapInArrow(
        partial(_compute_frequencies, tokenizer_bc, common_bc), _FREQUENCY_SCHEMA
    )
    # Salt the summary rows' null join key to avoid skew. They have no frequency, so any key is safe.
    join_key = F.coalesce(
        "pre_token", F.xxhash64("doc_id", "digest").cast("string").cast("binary")
    )
    joined = lookup_join(
        frequencies.withColumn("pre_token", join_key), vocabulary, "pre_token"
    )
    totals = joined.groupBy("doc_id", "digest").agg(
        F.count("n_bytes").alias("copies"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.coalesce("common_tokens", F.col("frequency") * F.col("pieces"))).alias(
            "tokens"
        ),
    )
    return totals.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc_id", "n_bytes", F.expr("tokens div copies").alias("n_tokens")
    )


def _most_common_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short pre-tokens, using a histogram cutoff."""
    short_pre_tokens = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    binned = short_pre_tokens.withColumn("grade", F.floor(8 * F.log2("uses")))
    running_total = F.sum("count").over(Window.orderBy(F.desc("grade")))
    top_bins = (
        binned.groupBy("grade")
        .count()
        .withColumn("fits", running_total <= limit)
        .filter("fits")
    )
    min_bin = top_bins.agg(F.min("grade")).first()[0]
    return (
        binned.filter(F.col("grade") >= min_bin).select("pre_token", "pieces").toArrow()
    )


def _list_pre_tokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        pre_tokens, _ = load(tokenizer.value).cut(batch["text"])
        counts = np.bincount(pre_tokens.indices.to_numpy())
        yield pa.record_batch({"pre_token": pre_tokens.dictionary, "uses": counts})


def _count_subword_tokens(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = map(load(tokenizer.value).encode, batch["pre_token"].to_pylist())
        subword_counts = (
            np.fromiter(map(len, encoded), np.int64) // np.uint32().itemsize
        )
        yield batch.append_column("pieces", pa.array(subword_counts))


def _compute_frequencies(
    tokenizer: Broadcast, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row per document and a frequency row for each of its rare pre-tokens.

    The summary row holds the document's size and the token count of its common pre-tokens.
    """
    common_vocab = common.value["pre_token"].combine_chunks()
    subword_counts = np.append(common.value["pieces"].to_numpy(), 0)
    for batch in slice_batches(batches, _SLICE_BYTES):
        pre_tokens, bounds = load(tokenizer.value).cut(batch["text"])
        doc_idx, codes, frequencies = count_pairs(
            segment_ids(bounds), pre_tokens.indices.to_numpy()
        )
        vocab_idx = (
            pc.index_in(pre_tokens.dictionary, common_vocab)
            .fill_null(len(common_vocab))
            .to_numpy()[codes]
        )
        totals = np.bincount(
            doc_idx, frequencies * subword_counts[vocab_idx], len(batch)
        ).astype(np.int64)
        is_rare = vocab_idx == len(common_vocab)
        keys = pa.table(batch.drop_columns("text"))
        rare_rows = (
            keys.take(doc_idx[is_rare])
            .append_column("pre_token", pre_tokens.dictionary.take(codes[is_rare]))
            .append_column("frequency", pa.array(frequencies[is_rare]))
        )
        sizes = pc.binary_length(batch["text"]).cast(pa.int64())
        summary_rows = keys.append_column("n_bytes", sizes).append_column(
            "common_tokens", pa.array(totals)
        )
        yield from pa.concat_tables(
            [rare_rows, summary_rows], promote_options="default"
        ).to_batches()
