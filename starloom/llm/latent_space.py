"""Fit a latent semantic space with a distributed randomised SVD of the passage TF-IDF matrix.

Passages are 32-word windows with a stride of 16. Terms are hashed into a fixed number of columns,
so only the row count grows with the corpus, and rows are never shuffled or collected. The
decomposition takes two passes over all rows (Halko, Martinsson and Tropp, 2011): the first
multiplies the matrix by sparse random signs to find a basis, and the second projects the matrix
onto that basis.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm.arrays import (
    HASH_BASE,
    offsets_within_runs,
    splitmix64_finalize,
    word_hashes,
)
from starloom.llm.tasks import Rows, sum_partition_arrays, batch_by_weight

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERMS = 1 << 14

_BATCH_WORDS = 1 << 15
_OVERSAMPLING = 8
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
# Matches Latin-1, general Unicode and CJK punctuation. Also captures Chinese and Japanese
# characters, each of which is tokenized as one word.
_UNICODE_SEPARATORS = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f]|([\u3040-\u9fff])"
)
_NON_SEPARATOR_LEAD_BYTES = bytes(code for code in range(0xE2) if code != 0xC2)


def fingerprint_words(text: bytes) -> np.ndarray:
    """Return a 16-bit hash of each word in the text, ignoring case and punctuation."""
    lowered = text.decode(errors="replace").lower()
    if text.translate(None, _NON_SEPARATOR_LEAD_BYTES):
        lowered = _UNICODE_SEPARATORS.sub(r" \1 ", lowered)
    return word_hashes(
        lowered.encode().translate(_SEPARATORS_TO_SPACES).split()
    ).astype(np.uint16)


@dataclass(frozen=True)
class PassageBatch:
    """A batch of passages. Passage i starts at word `offsets[i]` of `rows[owners[i]]`.

    Its terms are in rows `firsts[i]` and `firsts[i] + 1` of `halves`. Each half-passage holds its
    distinct terms, with `TERMS` as the padding value.
    """

    rows: Sequence[tuple]
    owners: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray
    halves: np.ndarray

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply passage term counts by a matrix with one row per term plus a padding row."""
        sums = term_matrix.take(self.halves[:, 0], axis=0)
        for terms in self.halves.T[1:]:
            sums += term_matrix.take(terms, axis=0)
        return (sums[:-1] + sums[1:])[self.firsts]

    def directions(self, space: np.ndarray) -> np.ndarray:
        """Embed the passages as unit vectors in a space from `fit_latent_space`."""
        vectors = self.times(space)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors / np.maximum(norms, np.finfo(np.float32).tiny)[:, None]


def iter_passage_batches(rows: Iterable[tuple]) -> Iterator[PassageBatch]:
    """Yield passage batches from rows whose last field is `fingerprint_words` output as bytes."""
    for batch in batch_by_weight(
        _pieces(rows), lambda chunk: len(chunk[2]) + PASSAGE_WORDS, _BATCH_WORDS
    ):
        source_rows, starts, chunks = zip(*batch)
        half_counts = np.array([max(-(-len(words) // STRIDE), 2) for words in chunks])
        first_halves = half_counts.cumsum() - half_counts
        halves = np.full((half_counts.sum(), STRIDE), TERMS, np.int32)
        for start, words in zip((first_halves * STRIDE).tolist(), chunks):
            halves.ravel()[start : start + len(words)] = words & (TERMS - 1)
        halves.sort(axis=1)
        halves[:, 1:][halves[:, 1:] == halves[:, :-1]] = TERMS
        row_ids = np.repeat(np.arange(len(batch)), half_counts - 1)
        positions = offsets_within_runs(np.diff(row_ids, prepend=-1) > 0)
        offsets = np.array(starts)[row_ids] + positions * STRIDE
        yield PassageBatch(
            source_rows, row_ids, offsets, first_halves[row_ids] + positions, halves
        )


@dataclass(frozen=True)
class Collection:
    """Rows of (hash seed, fingerprinted words), weighted by `share` in the TF-IDF matrix.

    `signs` is the number of random signs per passage in the sketch. One is enough for very large
    collections.
    """

    rows: DataFrame
    share: float
    signs: int = 1


def fit_latent_space(
    collections: Sequence[Collection], rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a latent space on all passages and return the IDF vector and projection matrix.

    The projection maps term counts to latent coordinates: it is the IDF times the singular vectors.
    The vectors are divided by their singular values so that common words don't dominate. The values
    are first regularized by adding their mean, to avoid amplifying the weakest components.
    """
    sketch_dim = rank + _OVERSAMPLING
    sketch, frequencies, weights = 0, 0, []
    for collection in collections:
        sums = sum_partition_arrays(
            collection.rows,
            partial(_sketch_rows, collection.signs),
            (sketch_dim + 1, TERMS + 1),
        )
        weights.append(collection.share / max(float(sums[-1, -1]), 1))
        sketch += (weights[-1] / collection.signs) ** 0.5 * sums[:-1].T
        frequencies += sums[-1].astype(float)
    idf = np.log((frequencies[-1] + 2) / (frequencies + 1))
    idf[-1] = 0
    sketch *= idf[:, None]
    basis = _orthonormalize(sketch)
    basis *= idf[:, None]
    broadcast_basis = collections[0].rows.sparkSession.sparkContext.broadcast(basis)

    def accumulate_gram(rows: Rows, total: np.ndarray) -> None:
        for batch in iter_passage_batches(rows):
            projected = batch.times(broadcast_basis.value)
            total += projected.T @ projected

    gram_matrix = sum(
        weight
        * sum_partition_arrays(
            collection.rows, accumulate_gram, (sketch_dim, sketch_dim)
        ).astype(float)
        for collection, weight in zip(collections, weights)
    )
    broadcast_basis.destroy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    scales = np.sqrt(eigenvalues[-rank:] + eigenvalues.mean() + 1e-12)
    return idf, basis @ (eigenvectors[:, -rank:] / scales).astype(np.float32)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a zero-padded orthonormal basis for the columns of a tall matrix.

    Uses the Gram matrix because QR decomposition would make several copies of the input.
    """
    chunks = (chunk.astype(float) for chunk in np.array_split(matrix, 16))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    norms = np.sqrt(np.where(eigenvalues > 1e-8 * eigenvalues[-1], eigenvalues, np.inf))
    return matrix @ (eigenvectors / norms).astype(np.float32)


def _pieces(rows: Iterable[tuple]) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """Split each row's words into chunks of bounded size that overlap by half a passage."""
    for row in rows:
        words = np.frombuffer(row[-1], np.uint16)
        if len(words):
            for start in range(0, max(len(words) - STRIDE, 1), _BATCH_WORDS):
                yield row, start, words[start : start + _BATCH_WORDS + STRIDE]


def _sketch_rows(signs_each: int, rows: Rows, total: np.ndarray) -> None:
    """Add each passage's term counts, with random signs, to random rows of `total`.

    The last row counts the half-passages containing each term. Its padding column holds the total
    number of half-passages.
    """
    for batch in iter_passage_batches(rows):
        seeds = np.array([row[0] for row in batch.rows]).view(np.uint64)[batch.owners]
        hashes = seeds + batch.offsets.astype(np.uint64) * np.uint64(HASH_BASE)
        terms = np.hstack([batch.halves[batch.firsts], batch.halves[batch.firsts + 1]])
        for _ in range(signs_each):
            hashes = splitmix64_finalize(hashes)
            buckets = (hashes % np.uint64(len(total) - 1)).view(np.int64)
            signs = np.where(hashes.view(np.int64) < 0, -1.0, 1.0).repeat(PASSAGE_WORDS)
            np.add.at(
                total.ravel(), (terms + buckets[:, None] * (TERMS + 1)).ravel(), signs
            )
        total[-1, :-1] += np.bincount(batch.halves.ravel(), minlength=TERMS + 1)[:-1]
        total[-1, -1] += len(batch.halves)
