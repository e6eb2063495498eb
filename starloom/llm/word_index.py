"""Exact lookup of many short sections in a long text, both encoded by `fingerprint_words`.

An index may return false positives but never false negatives, however many sections it holds. Its
`find` method yields arrays of section ids and text positions in batches of bounded size.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from starloom.llm.arrays import run_start_mask, concat_ranges, window_hashes

Hits = Iterator[tuple[np.ndarray, np.ndarray]]

_HITS_AT_ONCE = 1 << 18
_SLOTS = 1 << 11
_ROUNDING = 1e-4


class NgramIndex:
    """Inverted index that matches a text to sections on hashed n-grams of `size` words."""

    def __init__(self, sections: Sequence[np.ndarray], size: int):
        hashes = [np.unique(window_hashes(section, size)) for section in sections]
        self._size = size
        self._hashes = np.concatenate(hashes)
        self._numbers = np.repeat(np.arange(len(sections)), list(map(len, hashes)))
        self._postings = _Postings(_leading_bytes(self._hashes))

    def find(self, words: np.ndarray) -> Hits:
        """Yield the section ids and start positions of matching n-grams."""
        hashes = window_hashes(words, self._size)
        for entries, positions in self._postings.hits(_leading_bytes(hashes)):
            is_match = self._hashes[entries] == hashes[positions]
            yield self._numbers[entries[is_match]], positions[is_match]


class WeightIndex:
    """Inverted index that finds text windows holding at least `share` of a section's IDF weight.

    `window_sizes` gives the window length for each section, and each distinct word counts once.
    A section's lowest-weight words, up to half of `share`, are assumed to be present so that
    common words need no lookup.
    """

    def __init__(
        self,
        sections: Sequence[np.ndarray],
        window_sizes: Sequence[int],
        idf: np.ndarray,
        share: float,
    ):
        indexed_words = []
        thresholds = []
        assumed_weights = []
        self._slots = np.zeros((len(sections), _SLOTS), np.uint16)
        for slots, words in zip(self._slots, map(np.unique, sections)):
            words = words[np.argsort(idf[words % len(idf)])]
            cum_weights = np.append(0, idf[words % len(idf)].cumsum())
            num_common = np.count_nonzero(cum_weights[1:] < share * cum_weights[-1] / 2)
            rare_words = words[num_common:]
            slots[:] = np.ceil(
                np.bincount(rare_words % _SLOTS, idf[rare_words % len(idf)], _SLOTS)
            )
            indexed_words.append(rare_words)
            thresholds.append(share * cum_weights[-1] - _ROUNDING)
            assumed_weights.append(cum_weights[num_common])
        words = np.concatenate(indexed_words)
        self._reaches, self._enough, self._granted = map(
            np.array, (window_sizes, thresholds, assumed_weights)
        )
        self._numbers = np.repeat(
            np.arange(len(sections)), list(map(len, indexed_words))
        )
        self._weights = idf[words % len(idf)]
        self._postings = _Postings(words)

    def find(self, words: np.ndarray) -> Hits:
        """Yield the section id and first indexed word's position for each candidate window."""
        gaps = _previous_occurrence_distances(words)
        for entries, positions in self._postings.hits(words, self._reaches.max()):
            keys = self._numbers[entries] * len(words) + positions
            order = np.argsort(keys)
            keys = keys[order]
            entries = entries[order]
            positions = positions[order]
            section_ids = self._numbers[entries]
            weights = self._weights[entries]
            # A hit counts in windows that contain it and start after its word last occurred.
            first_windows = keys.searchsorted(
                keys + 1 - np.minimum(gaps[positions], self._reaches[section_ids])
            )
            window_weights = (
                np.bincount(first_windows, weights, len(keys)) - weights
            ).cumsum() + weights
            is_candidate = (
                window_weights + self._granted[section_ids] >= self._enough[section_ids]
            )
            yield section_ids[is_candidate], positions[is_candidate]

    def may_hold(
        self,
        section_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return a mask that is False for text ranges that cannot contain a candidate window.

        Ranges must be non-empty. Repeated words and slot collisions can only overestimate a
        range's weight.
        """
        range_weights = np.zeros(len(section_ids))
        for start, end in _iter_batch_bounds(sizes):
            batch = slice(start, end)
            slots = words[concat_ranges(starts[batch], sizes[batch])] & (_SLOTS - 1)
            weights = self._slots.take(
                (section_ids[batch] * _SLOTS).repeat(sizes[batch]) + slots
            )
            range_weights[batch] = np.add.reduceat(
                weights, sizes[batch].cumsum() - sizes[batch], dtype=int
            )
        return range_weights + self._granted[section_ids] >= self._enough[section_ids]


class _Postings:
    """Posting lists that map each 16-bit key to the indices of its entries."""

    def __init__(self, keys: np.ndarray):
        self._entries = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=1 << 16)
        self._starts = self._sizes.cumsum() - self._sizes

    def hits(self, keys: np.ndarray, overlap: int = 0) -> Hits:
        """Yield matching entries and positions in `keys`. Batches share `overlap` positions."""
        sizes = self._sizes[keys]
        for start, end in _iter_batch_bounds(sizes):
            positions = start + np.flatnonzero(sizes[start : end + overlap])
            entries = self._entries[
                concat_ranges(self._starts[keys[positions]], sizes[positions])
            ]
            yield entries, positions.repeat(sizes[positions])


def _iter_batch_bounds(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of batches whose sizes sum to about `_HITS_AT_ONCE`."""
    return pairwise(
        [*np.flatnonzero(run_start_mask(sizes.cumsum() // _HITS_AT_ONCE)), len(sizes)]
    )


def _leading_bytes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.uint16)


def _previous_occurrence_distances(words: np.ndarray) -> np.ndarray:
    """Return each word's distance to its previous occurrence, or to position -1 if it has none."""
    order = np.argsort(words, kind="stable")
    gaps = np.empty_like(order)
    gaps[order] = np.where(
        run_start_mask(words[order]), order + 1, np.diff(order, prepend=0)
    )
    return gaps
