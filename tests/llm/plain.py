"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version doc spans origin origins words keys root site weight rank measures kept gaps rest row "
    "start end kind owner domain leaf uses epoch n_tokens tokens position file offset label _block "
    "_hash _on_doc_id"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, n_words: int) -> str:
    """Generate text with a skewed word distribution. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "new") -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def edit_distance(source: Sequence, target: Sequence, substitution: int = 1) -> int:
    costs = list(range(len(target) + 1))
    for row, source_item in enumerate(source, 1):
        diagonal, costs[0] = costs[0], row
        for column, target_item in enumerate(target, 1):
            replace_cost = diagonal + substitution * (source_item != target_item)
            diagonal = costs[column]
            costs[column] = min(replace_cost, diagonal + 1, costs[column - 1] + 1)
    return costs[-1]


def windows(items: Sequence, width: int) -> list[Sequence]:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def covered(window_flags: Iterable[bool], width: int) -> set[int]:
    """Return the positions covered by any flagged window."""
    return {
        start + offset
        for start, flagged in enumerate(window_flags)
        if flagged
        for offset in range(width)
    }


def remove_duplicate_passages(rows: Sequence[tuple], width: int) -> list[tuple]:
    """Deduplicate passages and return (doc_id, word count, removed word count, remaining text) rows."""
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ranks = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    min_ranks: dict[Sequence, float] = {}
    for rank, words in sorted(zip(ranks, tokenized_docs)):
        for window in windows(words, width):
            min_ranks.setdefault(window, rank)
    result = []
    for (doc_id, _), rank, words in zip(rows, ranks, tokenized_docs):
        removed = covered(
            (min_ranks[window] < rank for window in windows(words, width)), width
        )
        remaining = b" ".join(word for i, word in enumerate(words) if i not in removed)
        result.append((doc_id, len(words), len(removed), remaining.decode()))
    return result


def remove_duplicate_bytes(rows: Sequence[tuple], width: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed span count, remaining bytes) rows."""
    encoded_docs = [(text or "").encode() for _, text in rows]
    counts = Counter(window for data in encoded_docs for window in windows(data, width))
    result = []
    for (doc_id, _), data in zip(rows, encoded_docs):
        removed = covered(
            (counts[window] > 1 for window in windows(data, width)), width
        )
        remaining = bytes(byte for i, byte in enumerate(data) if i not in removed)
        result.append(
            (
                doc_id,
                len(data),
                len(removed),
                sum(i - 1 not in removed for i in removed),
                remaining,
            )
        )
    return result
