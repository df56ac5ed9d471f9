"""Sort keys from shifted Hilbert curves over random projections of a vector space."""

from typing import NamedTuple

import numpy as np

AXES = 16
BITS = 8
# Maximum random shift of each curve's grid, as a fraction of the axis length.
SHIFT_RANGE = 0.25


class Curves(NamedTuple):
    """Per curve: orthogonal ``directions``, the data's ``centre`` and ``spread`` along them, and a grid ``shift``."""

    directions: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> "Curves":
        """Generate ``num_curves`` random curves and scale their grids so that the sample fills them evenly."""
        rng = np.random.default_rng(seed)
        dimensions = sample.shape[1]
        directions = np.linalg.qr(
            rng.standard_normal((num_curves, dimensions, min(AXES, dimensions)))
        ).Q.T
        projected = np.tensordot(directions, sample, (1, 1))
        q1, centre, q3 = np.quantile(
            projected, [0.25, 0.5, 0.75], axis=2, keepdims=True
        )
        spread = np.where(q3 > q1, q3 - q1, projected.std(axis=2, keepdims=True))
        return cls(
            directions,
            centre,
            np.where(spread > 0, spread, 1.0),
            rng.random(centre.shape) * SHIFT_RANGE,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of key bytes per curve and vector, grouped by curve. Keys sort in Hilbert curve order."""
        standardized = (
            np.tensordot(self.directions, vectors, (1, 1)) - self.centre
        ) / self.spread
        unit_coords = (np.tanh(standardized) + 1) / 2 * (1 - SHIFT_RANGE) + self.shift
        return hilbert_keys(
            (unit_coords * (1 << BITS)).astype(np.uint8).reshape(len(unit_coords), -1)
        )


def hilbert_keys(coords: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index of each column of grid coordinates as a row of bytes, most significant bit first.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's rotations, then decode the Gray code.
    """
    coords = coords.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in coords:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (coords[0] ^ axis) & (low_mask ^ invert_mask)
            coords[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray = np.concatenate([coords >> level & 1 for level in range(bits - 1, -1, -1)])
    for prev_bit, bit in zip(gray, gray[1:]):
        bit ^= prev_bit
    return np.packbits(np.ascontiguousarray(gray.T), axis=1)
