"""Batched request/response lookups on hashed keys, without creating a row per key.

Documents are partitioned into blocks of a few megabytes. A block requests each of its keys once,
sending one message per shard of the key range. Each shard's task handles all of its messages, and
the block is then processed again with the responses. A hot key found in a third of all documents
therefore costs its shard only one record per block, and keys with no result need no response.
Messages shrink as the number of shards grows, but they never outnumber the keys.

All passes within a query reuse the same shuffle of the texts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemend.llm.arrays import (
    ROW_BYTES,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)
from tracemend.llm.documents import doc_id, text_digest, text_or_empty
from tracemend.shipping import ship_package

BLOCK_BYTES = 4 << 20

_MESSAGE_SCHEMA = "recipient int, sender int, records binary"


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Assign each uint64 key to one of ``shards`` equal-width key ranges."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int32)


@dataclass(frozen=True)
class Parcels:
    """Messages of packed records with structured dtype ``kind``, which has a uint64 ``key``."""

    rows: DataFrame
    kind: np.dtype

    def answer(
        self, respond: Callable, kind: np.dtype, held: DataFrame | None = None
    ) -> "Parcels":
        """Call ``respond(requests)`` on each shard and return responses of dtype ``kind``.

        ``respond`` returns a mask of the answered requests and their responses in the same order.
        If given, ``held`` needs a ``shard`` column, and ``respond`` also gets its shard's rows.
        """
        handler = partial(_handle_shard_requests, respond, self.kind)
        grouped = self.rows.groupBy("recipient")
        if held is None:
            responses = grouped.applyInArrow(
                lambda key, parcels: handler(key, parcels), _MESSAGE_SCHEMA
            )
        else:
            cogrouped = grouped.cogroup(held.groupBy("shard"))
            responses = cogrouped.applyInArrow(
                lambda key, parcels, shard_rows: handler(key, parcels, shard_rows),
                _MESSAGE_SCHEMA,
            )
        return Parcels(responses, kind)


class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks of about ``block_bytes`` of text each.

    Duplicates are distributed like any other rows. The constructor eagerly scans the texts once to
    compute their total size.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        ship_package(docs.sparkSession)
        df = docs.select(doc_id(), text_digest(), text_or_empty())
        total_bytes = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self.count = max(2 * parallelism, math.ceil(total_bytes / block_bytes))
        row_hash = F.xxhash64("doc_id", "digest", F.spark_partition_id())
        self._rows = df.withColumn(
            "block", F.pmod(row_hash, F.lit(self.count)).cast("int")
        )

    def ask(
        self,
        questions: Callable,
        kind: np.dtype,
        shards: int,
        responses: Parcels | None = None,
    ) -> Parcels:
        """Build requests per block with ``questions(docs[, responses])`` and route to shards."""
        build_requests = partial(_build_shard_requests, questions, shards)
        return Parcels(self._apply(build_requests, _MESSAGE_SCHEMA, responses), kind)

    def visit(self, func: Callable, schema: str, responses: Parcels) -> DataFrame:
        """Apply ``func(docs, responses)``, which returns an Arrow table, to each block.

        ``docs`` has doc_id, digest and text columns. The block's responses are sorted by key.
        """
        return self._apply(
            lambda block, docs, records: func(docs, records), schema, responses
        )

    def _apply(
        self, func: Callable, schema: str, responses: Parcels | None
    ) -> DataFrame:
        blocks = self._rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(
                lambda key, docs: func(key[0].as_py(), docs), schema
            )
        kind = responses.kind

        def apply_with_responses(key, docs, parcels):
            return func(
                key[0].as_py(), docs, _sort_by_key(_unpack_messages(parcels, kind)[0])
            )

        return blocks.cogroup(responses.rows.groupBy("recipient")).applyInArrow(
            apply_with_responses, schema
        )


def _sort_by_key(content: np.ndarray) -> np.ndarray:
    return content.take(np.argsort(content["key"], kind="stable"))


def _build_shard_requests(
    questions: Callable, shards: int, block: int, *content
) -> pa.Table:
    requests = _sort_by_key(questions(*content))
    recipients, counts = np.unique(
        assign_shards(requests["key"], shards), return_counts=True
    )
    return _pack_messages(requests, lengths_to_offsets(counts), recipients, block)


def _handle_shard_requests(
    respond: Callable, kind: np.dtype, key: tuple, parcels: pa.Table, *held: pa.Table
) -> pa.Table:
    requests, offsets = _unpack_messages(parcels, kind)
    has_response, responses = respond(requests, *held)
    return _pack_messages(
        responses,
        lengths_to_offsets(has_response)[offsets],
        parcels["sender"].to_numpy(),
        key[0].as_py(),
    )


def _pack_messages(
    content: np.ndarray, offsets: np.ndarray, recipients: np.ndarray, sender: int
) -> pa.Table:
    """Serialize each non-empty segment of records into one message."""
    itemsize = content.itemsize
    non_empty = np.diff(offsets) > 0
    packed = np.empty(content.nbytes, np.uint8)
    for plane, indices in zip(
        content.view(np.uint8).reshape(-1, itemsize).T,
        _byte_plane_indices(offsets, itemsize),
    ):
        packed[indices] = plane
    return pa.table(
        {
            "recipient": recipients[non_empty],
            "sender": np.full(np.count_nonzero(non_empty), sender, np.int32),
            "records": to_binary_array(packed, offsets * itemsize).filter(non_empty),
        }
    )


def _unpack_messages(
    parcels: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into one record array and the offsets of each message within it."""
    packed, byte_offsets = raw_bytes(parcels["records"])
    offsets = byte_offsets // kind.itemsize
    record_bytes = np.column_stack(
        [packed[indices] for indices in _byte_plane_indices(offsets, kind.itemsize)]
    )
    return record_bytes.view(kind).ravel(), offsets


def _byte_plane_indices(offsets: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """Yield the packed-buffer indices of every record's first byte, then second byte, and so on.

    Messages are byte-transposed: all first bytes are stored, then all second bytes. The high-order
    bytes of sorted keys and small integers then form runs that compress well in the shuffle.
    """
    lengths = np.diff(offsets)
    indices = concat_ranges(offsets[:-1] * itemsize, lengths)
    strides = np.repeat(lengths, lengths)
    for _ in range(itemsize):
        yield indices
        indices += strides
