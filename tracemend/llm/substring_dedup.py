"""Deduplicate substrings across documents, using difference-cover anchors to find candidates.

A difference cover modulo ``period`` is a set of residues whose differences take every value. For
any two positions there is then a shift below the period that moves both onto the cover. So if two
documents share a window, they share an anchor inside it: ``window - period + 1`` words that start
at a cover position in both. Only anchors are hashed and shuffled for the whole corpus. Anchors
found in multiple documents are expanded to the surrounding windows to confirm the duplicates.
There is no pairwise document comparison, so very common passages do not cause quadratic work.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracemend.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine_hashes,
    coverage_mask,
    find,
    records,
)
from tracemend.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tracemend.llm.words import Words, window_hashes, window_starts

_RESULT_SCHEMA = (
    "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
    "removed array<struct<start bigint, length bigint>>"
)
_MAX_DOC_ID = np.iinfo(np.int64).max

# Per-block record for an anchor or window: its hash, the lowest doc_id containing it, and whether
# a higher doc_id does too. Windows carry 32 extra hash bits because a collision would delete text.
_ANCHOR_DTYPE = np.dtype([("key", "u8"), ("first", "i8"), ("repeated", "?")])
_WINDOW_DTYPE = np.dtype(
    [("key", "u8"), ("check", "u4"), ("first", "i8"), ("repeated", "?")]
)
_SHARED_ANCHOR_DTYPE = np.dtype([("key", "u8")])
_FIRST_OCCURRENCE_DTYPE = np.dtype([("key", "u8"), ("first", "i8")])


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose differences take every value modulo the period.

    The default is a perfect difference set, which puts an anchor at 6 of every 31 words.
    """

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self):
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not set(self.residues) <= set(
            range(self.period)
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DifferenceCover(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a lower doc_id.

    Text is split on ASCII whitespace without normalization, and windows are compared by a 96-bit
    hash. Duplicates are detected against the original input. Returns doc_id, the remaining text,
    n_words, n_removed and the removed spans as word offsets. Removing a word also removes its
    trailing whitespace.

    Duplicates within a document or between rows with the same doc_id are kept. A null doc_id sorts
    last. Null texts and texts shorter than the window have nothing removed, and long texts are
    searched in full. Other columns are ignored, and empty input produces an empty result.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words needs a cover of at most that period"
        )
    blocks = DocumentBlocks(docs, block_bytes)
    anchor_shards = blocks.count * len(cover.residues) // cover.period + 1
    anchors = blocks.ask(
        partial(_emit_anchors, window, cover), _ANCHOR_DTYPE, anchor_shards
    )
    shared = anchors.answer(_find_shared_anchors, _SHARED_ANCHOR_DTYPE)
    windows = blocks.ask(
        partial(_emit_candidate_windows, window, cover),
        _WINDOW_DTYPE,
        blocks.count,
        shared,
    )
    first_occurrences = windows.answer(_find_first_occurrences, _FIRST_OCCURRENCE_DTYPE)
    result = blocks.visit(
        partial(_remove_duplicate_spans, window), _RESULT_SCHEMA, first_occurrences
    )
    return result.withColumn("text", result["text"].cast("string"))


def _get_doc_ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _compute_anchors(
    words: Words, window: int, cover: DifferenceCover
) -> tuple[np.ndarray, ...]:
    """Return the hash, starting word index and document index of each anchor."""
    length = window - cover.period + 1
    starts, doc_idx = window_starts(words.bounds, length)
    is_anchor = cover.holds(starts - words.bounds[doc_idx])
    starts = starts[is_anchor]
    hashes = words.hashes[starts]
    for offset in range(1, length):
        hashes = combine_hashes(hashes, words.hashes[starts + offset])
    return hashes, starts, doc_idx[is_anchor]


def _emit_anchors(window: int, cover: DifferenceCover, docs: pa.Table) -> np.ndarray:
    hashes, _, doc_idx = _compute_anchors(Words(docs["text"]), window, cover)
    unique_idx, min_ids, repeated = _aggregate_by_key(
        hashes, _get_doc_ids(docs)[doc_idx]
    )
    return records(_ANCHOR_DTYPE, hashes[unique_idx], min_ids, repeated)


def _emit_candidate_windows(
    window: int, cover: DifferenceCover, docs: pa.Table, shared: np.ndarray
) -> np.ndarray:
    """Emit a record for each distinct window containing an anchor shared with another document."""
    words = Words(docs["text"])
    hashes, anchor_starts, _ = _compute_anchors(words, window, cover)
    ends = anchor_starts[find(shared["key"], hashes)[0]] + 1
    is_candidate = coverage_mask(
        len(words.hashes), np.maximum(ends - cover.period, 0), ends
    )
    starts, doc_idx = window_starts(words.bounds, window)
    starts, doc_idx = starts[is_candidate[starts]], doc_idx[is_candidate[starts]]
    keys = window_hashes(words.hashes, window)[starts]
    unique_idx, min_ids, repeated = _aggregate_by_key(keys, _get_doc_ids(docs)[doc_idx])
    check_hashes = window_hashes(combine_hashes(words.hashes, 1), window)[
        starts[unique_idx]
    ]
    return records(
        _WINDOW_DTYPE, keys[unique_idx], check_hashes >> 32, min_ids, repeated
    )


def _aggregate_by_key(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct key's first index, its minimum id and whether it has multiple ids."""
    _, unique_idx, groups = np.unique(keys, return_index=True, return_inverse=True)
    min_ids = _min_id_per_group(ids, groups)
    return (
        unique_idx,
        min_ids[unique_idx],
        np.bincount(groups[ids > min_ids], minlength=len(unique_idx)) > 0,
    )


def _min_id_per_group(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the minimum id of each element's group."""
    min_ids = np.full(len(ids), _MAX_DOC_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids[groups]


def _find_shared_anchors(reports: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    groups = np.unique(reports["key"], return_inverse=True)[1]
    has_duplicate = reports["repeated"] | (
        reports["first"] > _min_id_per_group(reports["first"], groups)
    )
    is_shared = np.bincount(groups, has_duplicate)[groups] > 0
    return is_shared, records(_SHARED_ANCHOR_DTYPE, reports["key"][is_shared])


def _find_first_occurrences(reports: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each window's lowest doc_id for the blocks that contain a later duplicate of it."""
    key_groups = np.unique(reports["key"], return_inverse=True)[1]
    groups = np.unique(key_groups << 32 | reports["check"], return_inverse=True)[1]
    min_ids = _min_id_per_group(reports["first"], groups)
    has_duplicate = reports["repeated"] | (reports["first"] > min_ids)
    return has_duplicate, records(
        _FIRST_OCCURRENCE_DTYPE, reports["key"][has_duplicate], min_ids[has_duplicate]
    )


def _remove_duplicate_spans(
    window: int, docs: pa.Table, owners: np.ndarray
) -> pa.Table:
    words = Words(docs["text"])
    starts, doc_idx = window_starts(words.bounds, window)
    matched, owner_idx = find(
        owners["key"], window_hashes(words.hashes, window)[starts]
    )
    is_duplicate = owners["first"][owner_idx] < _get_doc_ids(docs)[doc_idx[matched]]
    starts, ends, doc_idx = _merge_windows(
        starts[matched][is_duplicate], doc_idx[matched][is_duplicate], window
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_idx], ends - starts], ["start", "length"]
    )
    span_bounds = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": _remove_spans(words, starts, ends, doc_idx, span_bounds),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_bounds]),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
        }
    )


def _merge_windows(
    starts: np.ndarray, doc_idx: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent windows and return span starts, ends and document indices."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(doc_idx) > 0)
    return (
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + window,
        doc_idx[is_boundary[:-1]],
    )


def _remove_spans(
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    doc_idx: np.ndarray,
    span_bounds: np.ndarray,
) -> pa.Array:
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.text_bounds[doc_idx + 1])
    segments = np.split(words.data, np.column_stack([byte_starts, byte_ends]).ravel())
    cumulative_removed = lengths_to_offsets(byte_ends - byte_starts)[span_bounds]
    return to_binary_array(
        np.concatenate(segments[::2]), words.text_bounds - cumulative_removed
    )
