"""Remove boilerplate lines by probing a sharded minimal perfect hash of all distinct lines.

Each index shard is one row holding the perfect hash of its lines, a fingerprint array and a count
array, totalling under 9 bytes per distinct line. Lines are never joined, and the index is neither
broadcast nor collected because it grows with the corpus. Each block of documents sends its distinct
line hashes to the shards as packed probes, and only the common lines' hashes are returned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    find,
    segment_ids,
    records,
    slice_batches,
)
from tracemend.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tracemend.llm.documents import text_or_empty
from tracemend.llm.perfect_hash import NOT_FOUND, PerfectHash
from tracemend.shipping import ship_package
from tracemend.sources.folders import Steps, materialize

_SHARD_SCHEMA = "shard int, words binary, level_words array<bigint>, fingerprints binary, counts binary"
_RESULT_SCHEMA = "doc_id bigint, text string, n_lines bigint, n_dropped bigint"
_LINE_HASH_DTYPE = np.dtype([("key", "<u8"), ("check", "<u8")])
_COMMON_LINE_DTYPE = np.dtype([("key", "u8")])
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of each line in a corpus, partitioned into ``shard_count`` hash ranges."""

    shards: DataFrame
    shard_count: int


def index_lines(docs: DataFrame, lines_per_shard: int = 1_000_000) -> LineIndex:
    """Compute each line's document frequency and store the counts in a perfect hash index.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Empty keys are
    skipped, and counts are capped at about 4 billion. Shards are sized for the probes generated by
    ``docs``, so each receives at most roughly ``lines_per_shard`` of them.
    """
    ship_package(docs.sparkSession)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    with Steps() as steps:
        counts = steps.keep(
            docs.select(text_or_empty())
            .mapInArrow(_count_lines, "key bigint, check bigint, documents bigint")
            .groupBy("key", "check")
            .agg(F.sum("documents").alias("documents"))
        )
        probe_count = counts.agg(F.sum("documents")).first()[0] or 0
        shard_count = max(2 * parallelism, math.ceil(probe_count / lines_per_shard))
        shard_id = F.shiftright(F.shiftrightunsigned("key", 32) * shard_count, 32).cast(
            "int"
        )
        by_shard = counts.withColumn("shard", shard_id).groupBy("shard")
        return LineIndex(
            materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)), shard_count
        )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_documents`` documents.

    Returns doc_id, the remaining text, n_lines and n_dropped for each row. Lines are split on line
    feeds only, null or empty text counts as one empty line, and blank lines are always kept. A line
    is counted once per row, so duplicate rows each add to its count. Ids do not affect the result
    and may be null. Texts are read in full, other columns are ignored, and empty input gives an
    empty result.

    Pass another corpus's ``index`` to filter by that corpus's document frequencies instead.
    """
    index = index or index_lines(docs)
    blocks = DocumentBlocks(docs, block_bytes)
    probes = blocks.ask(_build_probes, _LINE_HASH_DTYPE, index.shard_count)
    common_lines = probes.answer(
        partial(_probe_shard, min_documents), _COMMON_LINE_DTYPE, index.shards
    )
    return blocks.visit(_remove_lines, _RESULT_SCHEMA, common_lines)


class _Lines:
    """Dictionary-encoded lines of text. ``codes`` maps each line to its key's index in ``hashes``."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self.values = lines.flatten()
        self.bounds = lines.offsets.to_numpy()
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.values)).cast(pa.binary())
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.codes = encoded.indices.to_numpy()
        self.hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, distinct_keys)), _LINE_HASH_DTYPE
        )
        self.filled = pc.binary_length(encoded.dictionary).to_numpy() > 0


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, BLOCK_BYTES):
        lines = _Lines(batch["text"])
        codes, _, _ = count_pairs(lines.codes, segment_ids(lines.bounds))
        hashes = lines.hashes[lines.filled]
        yield pa.record_batch(
            {
                "key": hashes["key"].astype(np.int64),
                "check": hashes["check"].astype(np.int64),
                "documents": np.bincount(codes)[lines.filled],
            }
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys, checks = (
        lines[name].to_numpy().astype(np.uint64) for name in ("key", "check")
    )
    perfect_hash = PerfectHash.build(keys, checks)
    slot_order = np.argsort(perfect_hash.slots(keys, checks))
    counts = np.minimum(lines["documents"].to_numpy(), _MAX_COUNT)
    return pa.table(
        {
            "shard": lines["shard"].slice(0, 1),
            "words": [perfect_hash.words.tobytes()],
            "level_words": [perfect_hash.level_words],
            "fingerprints": [checks[slot_order].astype("<u4").tobytes()],
            "counts": [counts[slot_order].astype("<u4").tobytes()],
        }
    )


def _build_probes(docs: pa.Table) -> np.ndarray:
    lines = _Lines(docs["text"].combine_chunks())
    return lines.hashes[lines.filled]


def _probe_shard(
    min_documents: int, probes: np.ndarray, stored: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    is_common = np.zeros(len(probes), bool)
    for shard in stored.to_pylist():
        perfect_hash = PerfectHash(
            np.frombuffer(shard["words"], "<u8"), tuple(shard["level_words"])
        )
        slots = perfect_hash.slots(probes["key"], probes["check"])
        fingerprints = np.frombuffer(shard["fingerprints"], "<u4")[slots]
        is_indexed = (slots != NOT_FOUND) & (
            fingerprints == probes["check"].astype(np.uint32)
        )
        is_common = is_indexed & (
            np.frombuffer(shard["counts"], "<u4")[slots] >= min_documents
        )
    return is_common, records(_COMMON_LINE_DTYPE, probes["key"][is_common])


def _remove_lines(docs: pa.Table, common: np.ndarray) -> pa.Table:
    lines = _Lines(docs["text"].combine_chunks())
    keep_mask = ~find(common["key"], lines.hashes["key"])[0][lines.codes]
    kept_offsets = lengths_to_offsets(keep_mask)[lines.bounds]
    kept_lines = pa.ListArray.from_arrays(kept_offsets, lines.values.filter(keep_mask))
    n_lines = np.diff(lines.bounds).astype(np.int64)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": pc.binary_join(kept_lines, "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - np.diff(kept_offsets),
        }
    )
