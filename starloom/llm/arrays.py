"""Hashing and index arithmetic on NumPy arrays. All hashes are computed modulo 2**64."""

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def powers(base: int, count: int) -> np.ndarray:
    """Return `base**1` through `base**count`."""
    return np.full(count, base, np.uint64).cumprod()


def inverse_powers(base: int, count: int) -> np.ndarray:
    """Return the modular inverses of `powers`. The base must be odd."""
    return powers(pow(base, -1, 1 << 64), count)


def prefix_hashes(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of every prefix, empty prefix first, given a base's `powers`."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * weights[: len(values)], out=sums[1:])
    return sums


def window_hashes(values: np.ndarray, width: int, base: int = HASH_BASE) -> np.ndarray:
    """Return a position-independent rolling hash of each window of `width` values."""
    sums = prefix_hashes(values, powers(base, len(values)))
    window_sums = sums[width:] - sums[:-width]
    return window_sums * inverse_powers(base, len(window_sums))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and each one that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def offsets_within_runs(is_start: np.ndarray) -> np.ndarray:
    """Return the offset of each position within its run, given a mask of run starts."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)
