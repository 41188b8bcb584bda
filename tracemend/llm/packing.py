"""Pack tokenized documents into training sequences with bulk-synchronous best-fit bin packing.

Each pass sorts the unassigned pieces together with the gaps (remaining capacity) of the open
sequences, largest first, in ranges distributed across tasks. Each piece is assigned to the smallest
gap that fits it. When pieces compete for a gap, the highest-ranked one gets it and the others take
the next free gaps. This is equivalent to bracket matching, with gaps as opening brackets and pieces
as closing brackets. A prefix sum of the nesting depth, which needs only one offset per range,
therefore finds all matches at once: matched entries are adjacent at the same depth. The gaps are
then updated, and unmatched pieces carry over to the next pass.

New sequences are opened only when a lower bound shows that they are needed, and a gap that fits
several of the longest pieces can receive several in one pass. A corpus takes about ten passes.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    slice_batches,
)
from tracemend.llm.documents import (
    doc_id,
    text_or_empty,
    use_small_batches,
    with_exclusive_prefix_sums,
)
from tracemend.llm.tokenizer import PreTokenizer, load, broadcast_tokenizer
from tracemend.operators.frames import compact_partitions
from tracemend.sources.folders import Steps, materialize

CAPACITY = 4096

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 1 << 20
_MIN_RANGE_ROWS = 256
_RANGES = 8192
_PLACEMENTS_TYPE = "array<struct<item bigint, length bigint>>"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces every ``capacity`` tokens.

    Each row has doc_id, the piece index, its start and length in tokens, and its token ids as
    little-endian uint32 values. Null or empty text produces one piece containing only the end id.
    Rows with duplicate or null ids each produce their own pieces. Other columns are ignored, and
    empty input produces no pieces.
    """
    use_small_batches(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    tokenize_batches = partial(_cut_batches, tokenizer_broadcast, end_id, capacity)
    return docs.select(doc_id(), text_or_empty()).mapInArrow(tokenize_batches, _PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the sequence_id and offset columns.

    Pieces in a sequence are contiguous from offset 0, longest first, with ties broken by input
    order. A length that is null, below 1 or above the capacity raises ValueError. The packing
    passes use only ids and lengths; the full rows are joined back at the end.
    """
    row = F.struct("*").alias("row")
    item_id = F.monotonically_increasing_id().alias("item")
    indexed = materialize(pieces.drop("sequence_id", "offset").select(row, item_id))
    with Steps() as steps:
        lengths = indexed.select(
            "item", F.col("row.length").cast("bigint").alias("length")
        )
        sequence_window = Window.partitionBy("sequence_id").orderBy(
            F.desc("length"), "item"
        )
        offset = (F.sum("length").over(sequence_window) - F.col("length")).alias(
            "offset"
        )
        placements = _assign_sequences(lengths, capacity, steps).select(
            "item", "sequence_id", offset
        )
        placements = materialize(compact_partitions(placements, indexed.count()))
    return indexed.join(placements, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence_id with its token ids and each piece's offset and doc_id."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


class _SizeHistogram:
    """Counts of unassigned pieces and open gaps for each size up to the capacity."""

    def __init__(self, state: DataFrame, capacity: int):
        self.capacity = capacity
        self.gaps, self.pieces = counts = np.zeros((2, capacity + 1), np.int64)
        size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
        for is_piece, size, count in state.groupBy("is_piece", size).count().collect():
            counts[int(is_piece), size] = count
        if self.pieces[0]:
            raise ValueError(
                f"{self.pieces[0]} pieces have no length from 1 to {capacity}"
            )
        self.lengths = np.flatnonzero(self.pieces).tolist()

    @property
    def rows(self) -> int:
        return int(self.pieces.sum() + self.gaps[self.lengths[0] :].sum())

    def sequences_lacking(self) -> int:
        """Return a lower bound on the number of additional sequences needed.

        For every size, the pieces at least that large must fit into gaps at least that large.
        """
        surplus = (self.pieces - self.gaps)[::-1]
        excess_tokens = np.cumsum(surplus * np.arange(self.capacity, -1, -1)).max()
        excess_large_pieces = np.cumsum(surplus)[: (self.capacity + 1) // 2].max()
        return int(max(0, -(-excess_tokens // self.capacity), excess_large_pieces))

    def lane(self) -> Column:
        """Return a salt that splits frequent sizes across ranges, keeping ranges few and balanced."""
        slot_counts = self.gaps * np.maximum(
            np.arange(self.capacity + 1) // self.lengths[-1], 1
        )
        row_counts = np.concatenate([slot_counts, self.pieces])
        salt_counts = (
            row_counts // max(_MIN_RANGE_ROWS, row_counts.sum() // _RANGES) + 1
        )
        lookup = F.from_json(F.lit(json.dumps(salt_counts.tolist())), "array<bigint>")
        index = F.col("size") + F.when(F.col("is_piece"), self.capacity + 1).otherwise(
            0
        )
        return F.pmod(F.xxhash64("id"), F.get(lookup, index.cast("int")))


def _assign_sequences(lengths: DataFrame, capacity: int, steps: Steps) -> DataFrame:
    """Assign every piece to a sequence, returning sequence_id, item and length.

    The state of each pass has one row per unassigned piece and per open sequence, with columns
    is_piece, id, size and placed. For a sequence, placed lists the pieces assigned in that pass.
    """
    null_placements = F.lit(None).cast(_PLACEMENTS_TYPE).alias("placed")
    columns = ("is_piece", "id", "size", "placed")
    states = [
        lengths.select(F.lit(True), "item", "length", null_placements).toDF(*columns)
    ]
    num_opened = 0
    while (histogram := _SizeHistogram(states[-1], capacity)).lengths:
        num_needed = histogram.sequences_lacking()
        new_ids = lengths.sparkSession.range(num_opened, num_opened + num_needed)
        new_sequences = new_ids.select(
            F.lit(False), "id", F.lit(capacity).cast("bigint"), null_placements
        )
        num_opened += num_needed
        histogram.gaps[capacity] += num_needed
        active = (
            states[-1]
            .union(new_sequences)
            .filter(F.col("size") >= histogram.lengths[0])
        )
        updated = _update_gaps(
            _match_pieces_to_slots(_build_match_entries(active, histogram))
        )
        states.append(steps.keep(compact_partitions(updated, histogram.rows)))
    return reduce(DataFrame.union, states).select(
        F.col("id").alias("sequence_id"), F.inline("placed")
    )


def _build_match_entries(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Return one entry per piece and per slot.

    Each gap is split into slots sized for the longest piece. The first slot gets the remainder.
    """
    max_length = histogram.lengths[-1]
    extra_slots = F.greatest(F.expr(f"size div {max_length} - 1"), F.lit(0))
    slot_size = F.when(
        F.col("slot") == 0, F.col("size") - extra_slots * max_length
    ).otherwise(max_length)
    return state.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), extra_slots))
    ).select(
        (-slot_size).alias("rank"),
        "is_piece",
        "size",
        histogram.lane().alias("lane"),
        "id",
        "slot",
    )


def _match_pieces_to_slots(entries: DataFrame) -> DataFrame:
    """Return all slots, with any matched piece in ``takes``, plus the unmatched pieces."""
    depth_delta = F.when(F.col("is_piece"), -1).otherwise(1)
    with_depth = with_exclusive_prefix_sums(
        entries,
        {"depth": depth_delta},
        [],
        ["rank", "is_piece", "size", "lane"],
        ["id", "slot"],
    )
    # Each size opens and closes a given depth at most once, so the window partitions are small.
    depth_window = Window.partitionBy(
        F.col("depth") + F.greatest(depth_delta, F.lit(0))
    )
    match_window = depth_window.orderBy("rank", "is_piece")
    piece = F.struct(F.col("id").alias("item"), F.col("size").alias("length"))
    return with_depth.withColumns(
        {
            "takes": F.when(~F.col("is_piece"), F.lead(piece).over(match_window)),
            "is_placed": F.col("is_piece") & F.lag("id").over(match_window).isNotNull(),
        }
    ).filter(~F.col("is_placed"))


def _update_gaps(matched: DataFrame) -> DataFrame:
    remaining = F.max("size") - F.coalesce(F.sum("takes.length"), F.lit(0))
    placed = F.sort_array(F.collect_list("takes"))
    return matched.groupBy("is_piece", "id").agg(
        remaining.alias("size"), placed.alias("placed")
    )


def _cut_batches(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = _encode(load(tokenizer.value), batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ),
            }
        )


def _encode(tokenizer: PreTokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    pre_tokens, text_offsets = tokenizer.cut(texts)
    encoded = tokenizer.encode_all(pre_tokens.dictionary).cast(pa.large_binary())
    id_bytes, byte_offsets = raw_bytes(encoded.take(pre_tokens.indices))
    ids = id_bytes.view(np.uint32)
    return ids, byte_offsets[text_offsets] // ids.itemsize
