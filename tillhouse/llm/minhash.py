"""Circulant MinHash (Li and Li, 2022), which computes a full signature from only two permutations.

The first permutation removes any structure in the set. The second is reused for every coordinate, circularly shifted
by one more position each time. An element's values for all coordinates are therefore contiguous in one lookup table.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64

# Elements are hashed to this many bits, and both permutations cover that entire range.
UNIVERSE_BITS = 22
_ELEMENTS_PER_STEP = 1024


@lru_cache(maxsize=1)
def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate both permutations with ``RandomState``, whose output is stable across NumPy versions."""
    rng = np.random.RandomState(seed)
    first, second = np.tile(np.arange(2**UNIVERSE_BITS, dtype=np.int32), (2, 1))
    rng.shuffle(first)
    rng.shuffle(second)
    return first, second


@lru_cache(maxsize=1)
def _build_shifted_permutations(seed: int, length: int) -> np.ndarray:
    """Build a lookup table whose row ``i`` maps ``i`` through the second permutation at shifts 1 to ``length``."""
    second = permutations(seed)[1]
    return sliding_window_view(np.concatenate([second[1:], second[:length]]), length)


def compute_signatures(
    hashes: np.ndarray, bounds: np.ndarray, length: int, seed: int = 0
) -> np.ndarray:
    """Compute a ``length``-value signature per set of 64-bit hashes. Empty sets get a sentinel above all values."""
    indices = permutations(seed)[0][(hashes >> 64 - UNIVERSE_BITS).view(np.int64)]
    lookup = _build_shifted_permutations(seed, length)
    signatures = np.full((len(bounds) - 1, length), 2**UNIVERSE_BITS, np.int32)
    for signature, (start, end) in zip(signatures, pairwise(bounds.tolist())):
        for chunk_start in range(start, end, _ELEMENTS_PER_STEP):
            chunk_min = lookup[
                indices[chunk_start : min(chunk_start + _ELEMENTS_PER_STEP, end)]
            ].min(axis=0)
            np.minimum(signature, chunk_min, out=signature)
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key. Different bands produce different keys."""
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for coordinates in np.split(
        signatures.astype(np.uint64), signatures.shape[1] // n_bands, axis=1
    ):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)
