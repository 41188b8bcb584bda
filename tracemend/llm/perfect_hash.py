"""A minimal perfect hash function mapping n known keys to 0..n - 1 using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit, and
colliding keys are rehashed into a smaller array at the next level. A key's index is the rank of its
bit, i.e. the number of set bits before it (Limasset et al., "Fast and scalable minimal perfect
hashing for massive key sets", 2017). Keys are 128 bits, passed as arrays of high and low halves.
"""

from dataclasses import dataclass

import numpy as np

from tracemend.llm.arrays import lengths_to_offsets, combine_hashes

NOT_FOUND = -1

_KEYS_PER_WORD = 32
_MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """``words`` holds the bit arrays of all levels, and ``level_words`` their lengths in words."""

    words: np.ndarray
    level_words: tuple[int, ...]

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_words = len(high) // _KEYS_PER_WORD + 1
            positions = _bit_positions(high, low, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls(
            np.frombuffer(b"".join(levels), "<u8"),
            tuple(len(bits) // 8 for bits in levels),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's index. Unknown keys get ``NOT_FOUND`` or the index of a known key."""
        rank_offsets = lengths_to_offsets(np.bitwise_count(self.words))
        level_offsets = lengths_to_offsets(self.level_words)
        slots = np.full(len(high), NOT_FOUND)
        pending = np.arange(len(high))
        for level, num_words in enumerate(self.level_words):
            positions = _bit_positions(high[pending], low[pending], level, num_words)
            word_indices = level_offsets[level] + positions // 64
            bit_masks = np.uint64(1) << (positions % 64).astype(np.uint64)
            words = self.words[word_indices]
            is_set = (words & bit_masks) != 0
            ranks = rank_offsets[word_indices] + np.bitwise_count(
                words & (bit_masks - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_words: int
) -> np.ndarray:
    return (
        combine_hashes(combine_hashes(high, level), low) % np.uint64(64 * num_words)
    ).astype(np.int64)
