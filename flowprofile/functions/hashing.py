"""Vectorized hashing of NumPy arrays on executors."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 1) -> np.ndarray:
    """Hash 64-bit values with SplitMix64. Each salt gives a different bijection."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed
