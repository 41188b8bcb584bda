"""NumPy and Arrow helpers used inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Estimated per-row overhead, so that large numbers of empty texts are also split up.
ROW_BYTES = 100

# SplitMix64 generator constants.
_GOLDEN, _FIRST_MULTIPLIER, _SECOND_MULTIPLIER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of uint64 values."""
    mixed = left * _GOLDEN + right
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position before the final offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in ``sorted_keys`` and their indices in that array."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of small integers, with their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field."""
    return np.asarray(np.rec.fromarrays(columns, dtype=dtype))


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offset_buf, data = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` of text, not counting each slice's last row."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )[:-1]
        split_indices = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1))
        for start, end in pairwise([*split_indices, len(batch)]):
            yield batch.slice(start, end - start)
        release_free_memory()


def release_free_memory() -> None:
    """Release unused pool memory to the OS, since Spark keeps idle Python workers alive."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
