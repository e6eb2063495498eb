"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

The corpus is indexed into reference blocks (see `anchors`), and each document is factorized against
every block that could contain a long match. The parse is greedy: each factor is the longest run of
words found in the block's earlier documents (Kuruppu, Puglisi and Zobel, 2010). A sufficiently long
factor is a duplicate span. Greedy parsing can split a long match across two factors, but never
three, so windows that cross a factor boundary are also checked. Matching compares the actual
words, never their hashes.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby, pairwise
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.anchors import WORD_TOKENIZER, Excerpt, find_spans, remove_spans

_INVERT_MASK_TABLE = bytes.maketrans(b"\x00\x01", b"\x01\x00")


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, block_size: int = 256
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared without normalization. Runs are matched against
    the original input, and repeats within a document are ignored. Returns one row per input row,
    with doc_id, n_words, n_removed, the removed word `spans`, and `text` containing the remaining
    words joined by single spaces.

    Null and empty texts have no words. A null doc_id sorts last, and rows with the same id don't
    affect each other. `block_size` tunes the size of the blocks and doesn't change the result.
    """
    spans = find_spans(
        docs,
        WORD_TOKENIZER,
        min_words,
        partial(_factorize_blocks, min_words),
        block_size,
    )
    return remove_spans(docs, spans, WORD_TOKENIZER).select(
        "doc_id",
        F.col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


class ReferenceBlock:
    """Texts indexed by a suffix array, with one character per word for fast comparison."""

    def __init__(self) -> None:
        self._codes = defaultdict(map(chr, count()).__next__)
        self._texts: set[bytes] = set()
        self._unindexed: list[bytes] = []
        self._suffixes: list[str] = []

    def add(self, text: bytes) -> None:
        """Add a reference text to factorize later texts against. It is indexed lazily."""
        if text not in self._texts:
            self._texts.add(text)
            self._unindexed.append(text)

    def matched_windows(self, text: bytes, width: int) -> bytes:
        """Return a mask over the windows of a single-spaced text: 1 if in the block, else 0."""
        n_windows = text.count(b" ") + 2 - width
        if not self._texts or text in self._texts:
            return bytes([text in self._texts]) * n_windows
        self._index()
        words = self._coded(text)
        mask = bytearray(n_windows)
        factors = list(self._factors(words))
        for start, end in factors:
            if (n_contained := end - start - width + 1) > 0:
                mask[start : start + n_contained] = b"\x01" * n_contained
        for (start, boundary), (_, end) in pairwise(factors):
            for pos in range(
                max(start + 1, boundary - width + 1), min(boundary, end - width + 1)
            ):
                mask[pos] = self._has(words[pos : pos + width])
        return bytes(mask)

    def _factors(self, words: str) -> Iterator[tuple[int, int]]:
        """Yield (start, end) for each greedy factor, skipping words that are not in the block."""
        start = 0
        while start < len(words):
            length = self._longest_match(words[start:])
            if length:
                yield start, start + length
            start += length or 1

    def _longest_match(self, words: str) -> int:
        pos = bisect_left(self._suffixes, words)
        longest = 0
        for suffix in self._suffixes[max(pos - 1, 0) : pos + 1]:
            if suffix.startswith(words[: longest + 1]):
                max_length = min(len(words), len(suffix))
                while longest < max_length and words[longest] == suffix[longest]:
                    longest += 1
        return longest

    def _has(self, words: str) -> bool:
        pos = bisect_left(self._suffixes, words)
        return pos < len(self._suffixes) and self._suffixes[pos].startswith(words)

    def _coded(self, text: bytes) -> str:
        return "".join(map(self._codes.__getitem__, text.split()))

    def _index(self) -> None:
        while self._unindexed:
            words = self._coded(self._unindexed.pop())
            for start in range(len(words)):
                insort(self._suffixes, words[start:])


def _factorize_blocks(
    width: int, blocks: list[list[Excerpt]]
) -> Iterator[tuple[bytes, bytes]]:
    """Factorize each excerpt against earlier documents, yielding its match mask and the inverse.

    Excerpts with unmatched windows are then added to the reference block.
    """
    for block in blocks:
        reference = ReferenceBlock()
        for _, excerpts in groupby(block, attrgetter("doc_id")):
            parsed = [
                (excerpt.text, reference.matched_windows(excerpt.text, width))
                for excerpt in excerpts
            ]
            for text, mask in parsed:
                if 0 in mask:
                    reference.add(text)
                yield mask, mask.translate(_INVERT_MASK_TABLE)
