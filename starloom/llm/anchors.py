"""Group all occurrences of a repeated text window into one block, without shuffling other text.

A window's anchor is the minimum hash of its k-grams, so identical windows have identical anchors
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor and form
one excerpt. Only anchors are counted across the corpus, and only excerpts with a recurring anchor
are extracted and shuffled to that anchor's block, where the caller's detector compares their text.

A hot anchor, one with too many excerpts, is salted across several blocks. Each block then forwards
one copy of every distinct window to another pass, which uses longer, more selective anchors. This
repeats until no anchor is hot, which keeps every block small without missing any duplicates.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    HASH_BASE,
    run_start_mask,
    offsets_within_runs,
    window_hashes,
    word_hashes,
)
from starloom.llm.corpus import KEY, keyed, stored_result, encode_utf8
from starloom.llm.tasks import Rows, batch_by_weight, map_rows
from starloom.operators.joins import lookup
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize, materialize_observed

_KEY_SCHEMA = "doc_id long, version int"
_CHUNK_KEY = [*KEY, "origin"]
_SLICE_WINDOWS = 1 << 18
_BATCH_BYTES = 1 << 19
_NARROWING = 16
_RUN_PATTERN = re.compile(b"\x01+")


@dataclass(frozen=True)
class Tokenizer:
    """Defines how to split UTF-8 text into tokens, join them and encode them as integers."""

    split: Callable[[bytes], Sequence]
    separator: bytes
    join: Callable[[Sequence], bytes]
    numbers: Callable[[Sequence], np.ndarray]


WORD_TOKENIZER = Tokenizer(bytes.split, b" ", b" ".join, word_hashes)
BYTE_TOKENIZER = Tokenizer(bytes, b"", bytes, partial(np.frombuffer, dtype=np.uint8))


class Excerpt(NamedTuple):
    """Consecutive windows of a document. Their `text` occurs at each token offset in `origins`."""

    block: int
    crowded: bool
    doc_id: int | None
    version: int
    origins: list[int]
    text: bytes


# Takes blocks, each sorted by doc_id. Returns two masks per excerpt, with one byte per window:
# the duplicate windows, and the windows that represent their text outside the block.
DuplicateDetector = Callable[[list[list[Excerpt]]], Iterable[tuple[bytes, bytes]]]


@stored_result
def find_spans(
    docs: DataFrame, units: Tokenizer, width: int, judge: DuplicateDetector, crowd: int
) -> DataFrame:
    """Return the `KEY` of each document with windows flagged by `judge`, and their `spans`.

    A span has a start and an exclusive end, in tokens; spans may overlap. `crowd` is the
    approximate maximum number of excerpts per block and doesn't affect the result.
    """
    if not 1 <= width <= 1000 or not 2 <= crowd <= 512:
        raise ValueError(
            "Windows must hold 1 to 1000 units, and blocks 2 to 512 excerpts"
        )
    chunks = keyed(
        docs, F.array(F.lit(0).cast("long")).alias("origins"), encode_utf8("text")
    )
    schema = f"{_KEY_SCHEMA}, origins array<long>, size int, text binary"
    num_kgrams = max(2 * width // 3, 1)
    duplicate_dfs = []
    for iteration in count():
        excerpts = _find_recurring_excerpts(
            chunks, units, width, num_kgrams, HASH_BASE + 2 * iteration, crowd
        )
        by_block = excerpts.repartition("block")
        by_block = by_block.sortWithinPartitions("block", F.asc_nulls_last("doc_id"))
        result = map_rows(
            by_block, partial(_detect_block_duplicates, units, width, judge), schema
        )
        result, metrics = materialize_observed(
            result, F.count("text").alias("passed_on")
        )
        duplicate_dfs.append(result.filter("text IS NULL"))
        if not metrics.passed_on:
            break
        chunks = result.filter("text IS NOT NULL").drop("size")
        num_kgrams = max(num_kgrams // _NARROWING, 1)
    starts = union_by_name(duplicate_dfs).select(
        *KEY, "size", F.explode("origins").alias("start")
    )
    return starts.groupBy(*KEY).agg(
        F.expr("collect_set((start, start + size AS end)) AS spans")
    )


def remove_spans(docs: DataFrame, spans: DataFrame, units: Tokenizer) -> DataFrame:
    """Return doc_id, n_units, n_removed, the sorted, merged `spans` and `kept` bytes per row."""

    def strip_spans(rows: Rows) -> Rows:
        for doc_id, text, doc_spans in rows:
            tokens, merged = units.split(text), _merge_spans(doc_spans)
            bounds = [0, *chain.from_iterable(merged), len(tokens)]
            gaps = [
                (start, end)
                for start, end in zip(bounds[::2], bounds[1::2])
                if start < end
            ]
            cleaned = units.separator.join(
                units.join(tokens[start:end]) for start, end in gaps
            )
            yield doc_id, len(tokens), sum(
                end - start for start, end in merged
            ), merged, cleaned

    docs_with_spans = lookup(
        keyed(docs, encode_utf8("text")), spans, KEY, match_nulls=True
    )
    schema = (
        "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, "
        "kept binary"
    )
    return map_rows(
        docs_with_spans.select("doc_id", "text", "spans"), strip_spans, schema
    )


def find_anchor_runs(
    token_ids: np.ndarray, width: int, num_kgrams: int, base: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, first window index and window count of each excerpt of a sequence.

    Each window picks its anchor from `num_kgrams` k-grams, and an excerpt has at most that many
    windows. An anchor whose k-gram recurs gets at least two excerpts, since a single excerpt
    could contain duplicate windows.
    """
    min_hashes = kgram_hashes = window_hashes(token_ids, width - num_kgrams + 1, base)
    covered = 1
    while covered < num_kgrams:
        step = min(covered, num_kgrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_start = run_start_mask(min_hashes)
    candidates = np.sort(kgram_hashes[kgram_hashes <= min_hashes.max()])
    if len(recurring := candidates[1:][candidates[1:] == candidates[:-1]]):
        anchors, run_counts = np.unique(min_hashes[is_start], return_counts=True)
        to_split = np.intersect1d(anchors[run_counts == 1], recurring)
        offsets = offsets_within_runs(is_start)
        is_start = (offsets % num_kgrams == 0) | (
            (offsets == 1) & np.isin(min_hashes, to_split)
        )
    bounds = np.append(is_start, True).nonzero()[0]
    return min_hashes[bounds[:-1]].view(np.int64), bounds[:-1], bounds[1:] - bounds[:-1]


def _find_recurring_excerpts(
    chunks: DataFrame,
    units: Tokenizer,
    width: int,
    num_kgrams: int,
    base: int,
    crowd: int,
) -> DataFrame:
    """Return `Excerpt` rows for all anchors that occur more than once across the chunks."""

    def compute_anchors(rows: Rows) -> Rows:
        for doc_id, version, origins, text in rows:
            tokens = units.split(text)
            for offset in range(0, len(tokens) - width + 1, _SLICE_WINDOWS):
                token_ids = units.numbers(
                    tokens[offset : offset + _SLICE_WINDOWS + width - 1]
                )
                anchors, starts, n_windows = find_anchor_runs(
                    token_ids, width, num_kgrams, base
                )
                yield doc_id, version, origins[0], anchors, starts + offset, n_windows

    def extract_excerpts(rows: Rows) -> Rows:
        for doc_id, version, origins, text, locations in rows:
            tokens = units.split(text)
            for block, is_hot, start, n_windows in locations:
                excerpt = units.join(tokens[start : start + n_windows + width - 1])
                yield block, is_hot, doc_id, version, [
                    pos + start for pos in origins
                ], excerpt

    runs_schema = "anchor array<long>, start array<long>, windows array<long>"
    anchors = materialize(
        map_rows(chunks, compute_anchors, f"{_KEY_SCHEMA}, origin long, {runs_schema}")
    )
    anchors = anchors.select(
        *_CHUNK_KEY, F.inline(F.arrays_zip("anchor", "start", "windows"))
    )
    recurring = anchors.groupBy("anchor").count().filter("count > 1")
    num_blocks = [F.ceil(F.col("count") / crowd).alias("blocks")]
    block = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*_CHUNK_KEY, "start"), F.col("blocks"))
    )
    location = F.struct(block, F.col("blocks") > 1, "start", "windows")
    chunk_locations = lookup(
        anchors, recurring, ["anchor"], num_blocks, how="inner"
    ).groupBy(*_CHUNK_KEY)
    chunk_locations = materialize(
        chunk_locations.agg(F.collect_set(location).alias("places"))
    )
    keyed_chunks = chunks.withColumn("origin", F.col("origins")[0])
    matched = lookup(
        keyed_chunks, chunk_locations, _CHUNK_KEY, how="inner", match_nulls=True
    ).drop("origin")
    schema = (
        f"block long, crowded boolean, {_KEY_SCHEMA}, origins array<long>, text binary"
    )
    return map_rows(matched, extract_excerpts, schema)


def _detect_block_duplicates(
    units: Tokenizer, width: int, judge: DuplicateDetector, rows: Rows
) -> Rows:
    """Yield a row with a size per duplicate run, and one with text per run for the next pass."""

    def estimate_bytes(block: list[Excerpt]) -> int:
        return sum(len(excerpt.text) + 64 for excerpt in block)

    blocks = (
        list(block)
        for _, block in groupby(map(Excerpt._make, rows), attrgetter("block"))
    )
    for batch in batch_by_weight(blocks, estimate_bytes, _BATCH_BYTES):
        forwarded = defaultdict(set)
        for excerpt, (duplicates, representatives) in zip(
            chain.from_iterable(batch), judge(batch)
        ):
            _, is_hot, doc_id, version, origins, text = excerpt
            for start, end in _find_runs(duplicates):
                yield doc_id, version, [
                    pos + start for pos in origins
                ], end - start + width - 1, None
            for start, end in _find_runs(representatives) if is_hot else ():
                run = units.join(units.split(text)[start : end + width - 1])
                forwarded[doc_id, version, run].update(pos + start for pos in origins)
        for (doc_id, version, run), origins in forwarded.items():
            yield doc_id, version, sorted(origins), 0, run


def _find_runs(mask: bytes) -> Iterator[tuple[int, int]]:
    return (run.span() for run in _RUN_PATTERN.finditer(mask))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
