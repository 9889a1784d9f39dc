"""Stateless pseudorandom bits that depend only on the input value, so are reproducible across passes and executors."""

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014) to each value."""
    bits = values.astype(np.uint64)
    bits = (bits ^ bits >> 30) * 0xBF58476D1CE4E5B9
    bits = (bits ^ bits >> 27) * 0x94D049BB133111EB
    return bits ^ bits >> 31
