"""Vectorized word splitting and sliding-window hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from tracemend.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    concat_ranges,
    raw_bytes,
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the batch.

    ``data`` holds the concatenated bytes and ``text_bounds`` each text's byte offsets. ``starts``
    holds each word's byte offset, ``hashes`` its hash, and ``bounds`` each text's word offsets.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_bounds = raw_bytes(texts)
        non_space = ~is_space(self.data)
        continues_word = np.zeros(len(non_space) + 1, bool)
        continues_word[1:-1] = non_space[:-1] & non_space[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(non_space & ~continues_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        lengths = np.flatnonzero(non_space & ~continues_word[1:]) + 1 - self.starts
        self.hashes = _hash_runs(self.data, self.starts, lengths)


def _hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte range to 64 bits by summing position-dependent hashes of its 8-byte chunks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = (lengths + 7) // 8
    offsets = 8 * concat_ranges(0, counts)
    bytes_left = (np.repeat(lengths, counts) - offsets).view(np.uint64)
    chunks = chunk_view[np.repeat(starts, counts) + offsets] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    return np.add.reduceat(
        combine_hashes(bytes_left, chunks), lengths_to_offsets(counts)[:-1]
    )


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and text index of each ``length``-word window in a text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for each full sliding window of ``length`` hashes."""
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span += step
    return hashes
