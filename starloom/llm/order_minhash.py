"""Order MinHash sketching and order-sensitive text comparison (Marçais et al., 2019).

A text is represented as a sequence of lowercased word shingles. Similarity is one minus the edit
distance normalized by the longer sequence's length. A sketch labels each shingle with its
occurrence number, selects the first few under a random permutation, and keeps them in text order.
It can therefore distinguish a text from a reordered or repeated version of it.
"""

import math
from dataclasses import dataclass, field

import numpy as np

from starloom.llm.alignment import is_within_edit_distance
from starloom.llm.arrays import (
    HASH_BASE,
    run_start_mask,
    offsets_within_runs,
    powers,
    splitmix64_finalize,
    window_hashes,
    word_hashes,
)

_CELLS_PER_BATCH = 1 << 20
_MAX_RANK = np.iinfo(np.uint64).max


@dataclass
class OrderMinHash:
    """A similarity measure and the sketch parameters used to generate candidate pairs for it.

    With the defaults, the false negative rate (no shared sketch) is about 1 in 70,000 for a pair
    at the threshold, and 1 in 10 billion for shingle sets with a Jaccard similarity of 0.8.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 32
    _rankings: np.ndarray = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "The similarity must lie in (0, 1], and all counts be positive"
            )
        self._rankings = splitmix64_finalize(
            powers(HASH_BASE, self.sketches)
        ) | np.uint64(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle hashes in text order, padding short texts to one full shingle."""
        words = text.decode(errors="replace").lower().encode().split()
        words += [b""] * (self.shingle_words - len(words))
        return window_hashes(word_hashes(words), self.shingle_words)

    def sketch(self, labelled: np.ndarray) -> np.ndarray:
        """Compute one hash per sketch from a text's `occurrence_labelled` shingles."""
        sketch_size = min(self.picks, len(labelled))
        batch_size = max(_CELLS_PER_BATCH // len(labelled), 1)
        positions = np.empty((self.sketches, sketch_size), np.int64)
        for start in range(0, self.sketches, batch_size):
            ranks = self._rankings[start : start + batch_size, None] * labelled
            for slot in range(sketch_size):
                positions[start : start + batch_size, slot] = min_positions = (
                    ranks.argmin(axis=1)
                )
                ranks[np.arange(len(ranks)), min_positions] = _MAX_RANK
        positions.sort(axis=1)
        return (
            labelled[positions] @ powers(HASH_BASE, sketch_size) + self._rankings
        ).view(np.int64)

    def edits_allowed(self, shingles: int) -> int:
        """Return the maximum edit distance for a match, given the longer text's shingle count."""
        return math.floor(round((1 - self.similarity) * shingles, 6))

    def classes(self, texts: list[bytes], cluster_ids: list[int]) -> list[int]:
        """Merge the `cluster_ids` of a small batch of texts wherever two share a sketch and align.

        The most promising pairs are checked first. Pairs are skipped if they are already in the
        same cluster or share too few shingles for an alignment to succeed.
        """
        sequences = list(map(self.shingles, texts))
        labelled = list(map(occurrence_labelled, sequences))
        lengths = list(map(len, sequences))
        max_edits = list(map(self.edits_allowed, lengths))
        min_edits = np.maximum.outer(lengths, lengths) - _count_pairwise_overlaps(
            labelled
        )
        slack = np.maximum.outer(max_edits, max_edits) - min_edits
        pairs = np.argwhere(
            np.triu((slack >= 0) & np.not_equal.outer(cluster_ids, cluster_ids))
        )
        sketches = {
            index: self.sketch(labelled[index]) for index in np.unique(pairs).tolist()
        }
        for left, right in pairs[
            np.argsort(-slack[tuple(pairs.T)], kind="stable")
        ].tolist():
            if (
                cluster_ids[left] == cluster_ids[right]
                or not (sketches[left] == sketches[right]).any()
            ):
                continue
            sequence_pair = sequences[left].tolist(), sequences[right].tolist()
            max_distance = max(max_edits[left], max_edits[right])
            if is_within_edit_distance(
                *sequence_pair, max_distance, int(min_edits[left, right])
            ):
                target_id, source_id = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = [
                    target_id if cluster_id == source_id else cluster_id
                    for cluster_id in cluster_ids
                ]
        return cluster_ids


def occurrence_labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with the number of its earlier occurrences in the text."""
    order = np.argsort(shingles, kind="stable")
    occurrences = np.empty(len(shingles), np.uint64)
    occurrences[order] = offsets_within_runs(run_start_mask(shingles[order]))
    return splitmix64_finalize(shingles + occurrences)


def _count_pairwise_overlaps(labelled: list[np.ndarray]) -> np.ndarray:
    """Count the labelled shingles shared by each pair of different texts."""
    values = np.concatenate(labelled)
    order = np.argsort(values)
    text_indices = np.repeat(np.arange(len(labelled)), list(map(len, labelled)))[order]
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    text_indices = text_indices[is_shared]
    columns = is_run_start[is_shared].cumsum() - 1
    overlaps = np.zeros((len(labelled), len(labelled)), np.int64)
    batch_size = _CELLS_PER_BATCH // len(labelled)
    for first_col in range(0, columns.max(initial=-1) + 1, batch_size):
        start, end = np.searchsorted(columns, (first_col, first_col + batch_size))
        incidence = np.zeros(
            (len(labelled), columns[end - 1] - first_col + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] - first_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
