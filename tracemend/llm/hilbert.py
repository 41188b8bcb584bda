"""Hilbert curve sort keys for randomly projected and shifted vectors."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63
_MAX_AXIS_BITS = 16
# Maximum shift of a curve's grid along each axis, in standard deviations.
_MAX_SHIFT = 0.3
# The logistic function with this slope approximates the standard normal CDF.
_SLOPE = 1.7


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2**bits``.

    Uses Skilling's algorithm ("Programming the Hilbert curve", 2004): undo the axis reflections and
    swaps from the coarsest level down, interleave the bits, and decode the Gray code.
    """
    axes = np.array(coords.T, np.int64, order="C")
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | (((axis >> level) ^ index) & 1)
    return index


@dataclass(frozen=True)
class Curves:
    """A set of space-filling curves, each with its own projection and shifted grid."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> "Curves":
        """Fit random orthogonal projections biased toward the sample's high-variance directions.

        Each axis is scaled by a robust estimate of the sample's standard deviation along it.
        """
        rng = np.random.default_rng(seed)
        num_axes = min(num_axes, sample.shape[1], _KEY_BITS)
        centre = np.median(sample, axis=0)
        centred = sample - centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        directions = centred / np.where(norms > 0, norms, 1)
        bases = np.linalg.qr(
            directions.T @ rng.normal(size=(num_curves, len(sample), num_axes))
        ).Q
        # About two thirds of a normal distribution lies within one standard deviation.
        scales = np.quantile(np.abs(centred @ bases), 2 / 3, axis=1, keepdims=True)
        shifts = rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (num_curves, num_axes))
        return cls(centre, bases / np.where(scales > 0, scales, 1), shifts)

    def __len__(self) -> int:
        return len(self.shifts)

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        """Return each vector's Hilbert index on one curve. The grid is finest in dense regions."""
        bits = min(_KEY_BITS // self.shifts.shape[1], _MAX_AXIS_BITS)
        projected = (vectors - self.centre) @ self.projections[curve] + self.shifts[
            curve
        ]
        cdf = (1 + np.tanh(_SLOPE / 2 * projected)) / 2
        return hilbert_index(np.minimum(cdf * (1 << bits), (1 << bits) - 1), bits)
