"""Remove long duplicate substrings from a corpus, using a suffix sort with hashed comparisons.

Suffixes that may share a prefix are grouped into a block (see `anchors`), then merge sorted by
their first `depth` bytes. Each comparison finds the longest common prefix (LCP) by binary search
over polynomial prefix hashes, which takes logarithmic time. Suffixes that compare equal start a
duplicate substring. The result is verified against the bytes, so a hash collision only costs time.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starloom.llm.anchors import BYTE_TOKENIZER, Excerpt, find_spans, remove_spans
from starloom.llm.arrays import (
    HASH_BASE,
    run_start_mask,
    inverse_powers,
    offsets_within_runs,
    powers,
    prefix_hashes,
    concat_ranges,
)

# Maps pairs of positions to their longest common prefix length, capped at the sort depth.
LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_RADIX_BYTES = 6


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, block_size: int = 256
) -> DataFrame:
    """Remove every substring of length `min_bytes` that occurs more than once in the corpus.

    All occurrences are removed, including the first. They are detected on the original input and
    may overlap or share a document, but never span two. Returns doc_id, n_bytes, n_removed, the
    maximal removed `spans` and the `kept` bytes for each row. `kept` is binary because a span
    boundary may split a multibyte character.

    Null and empty texts have no bytes. Ids are ignored, so a duplicate row counts as duplicate
    text. `block_size` tunes the size of the blocks and does not affect the result.
    """
    spans = find_spans(
        docs, BYTE_TOKENIZER, min_bytes, partial(_sort_blocks, min_bytes), block_size
    )
    return remove_spans(docs, spans, BYTE_TOKENIZER).withColumnRenamed(
        "n_units", "n_bytes"
    )


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    blocks: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by block id (below 65,536), then by their first `depth` bytes.

    Returns the sorted positions, keeping only the first of each group of equal suffixes, and an
    array mapping each position in `data` to an earlier equal suffix, or -1 if there is none.
    """
    padded = data + bytes(8)
    prefixes = np.ndarray(len(data), ">u8", padded, strides=1)[starts]
    radix = prefixes >> np.uint64(64 - 8 * min(depth, _RADIX_BYTES))
    radix |= blocks.astype(np.uint64) << np.uint64(8 * _RADIX_BYTES)
    by_radix = np.argsort(radix, kind="stable")
    starts = starts[by_radix]
    is_bucket_start = run_start_mask(radix[by_radix])

    text = np.frombuffer(padded, np.uint8)
    lcp = _build_hashed_lcp(text, depth, base)
    order, buckets, duplicate_of = _merge_sort(
        text, starts, is_bucket_start, lcp, depth
    )
    if not _verify_suffix_order(padded, order, buckets, duplicate_of, lcp, depth):
        order, _, duplicate_of = _merge_sort(
            text, starts, is_bucket_start, _build_exact_lcp(text, depth), depth
        )
    return order, duplicate_of


def _sort_blocks(
    depth: int, blocks: list[list[Excerpt]]
) -> Iterator[tuple[bytes, bytes]]:
    """Sort the suffixes of many blocks in one batch to amortize NumPy call overhead."""
    texts = [excerpt.text for block in blocks for excerpt in block]
    sizes = np.fromiter(map(len, texts), np.int64)
    offsets = sizes.cumsum() - sizes
    window_counts = sizes - depth + 1
    block_ids = np.repeat(np.arange(len(blocks)), list(map(len, blocks))).repeat(
        window_counts
    )
    order, duplicate_of = sort_suffixes(
        b"".join(texts), concat_ranges(offsets, window_counts), block_ids, depth
    )
    is_duplicate = duplicate_of >= 0
    is_representative = np.zeros(len(duplicate_of), bool)
    is_duplicate[duplicate_of[is_duplicate]] = True
    is_representative[order] = True
    duplicate_mask = is_duplicate.tobytes()
    representative_mask = is_representative.tobytes()
    for start, end in zip(offsets.tolist(), (offsets + window_counts).tolist()):
        yield duplicate_mask[start:end], representative_mask[start:end]


def _build_hashed_lcp(text: np.ndarray, depth: int, base: int) -> LcpFunction:
    weights = powers(base, len(text))
    inverses = inverse_powers(base, len(text))
    hashes = prefix_hashes(text, weights)

    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Scale the left hash to the right one's powers so matching bytes leave the delta unchanged.
        scale = weights[right] * inverses[left]
        delta = hashes[left] * scale - hashes[right]
        lengths = np.full(len(left), depth)
        unequal = np.flatnonzero(
            hashes[left + depth] * scale - hashes[right + depth] != delta
        )
        left = left[unequal]
        right = right[unequal]
        scale = scale[unequal]
        delta = delta[unequal]
        match_lengths = np.zeros(len(unequal), np.int64)
        search_width = depth
        while search_width > 1 and len(unequal):
            half = search_width // 2
            mid = match_lengths + half
            match_lengths += half * (
                hashes[left + mid] * scale - hashes[right + mid] == delta
            )
            search_width -= half
        lengths[unequal] = match_lengths
        return lengths

    return compute_lcp


def _build_exact_lcp(text: np.ndarray, depth: int) -> LcpFunction:
    def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        equal = np.arange(len(left))
        for offset in range(depth):
            equal = equal[text[left[equal] + offset] == text[right[equal] + offset]]
            lengths[equal] += 1
        return lengths

    return compute_lcp


def _merge_sort(
    text: np.ndarray,
    order: np.ndarray,
    is_bucket_start: np.ndarray,
    lcp: LcpFunction,
    depth: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a bottom-up merge sort within each bucket. Returns (order, buckets, duplicate_of)."""

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = lcp(left, right)
        return (text[left + lengths].astype(np.int16) - text[right + lengths]) * (
            lengths < depth
        )

    buckets = is_bucket_start.cumsum() - 1
    runs = offsets_within_runs(is_bucket_start)
    duplicate_of = np.full(len(text), -1)
    finished = []
    while True:
        has_more_runs = np.zeros(len(is_bucket_start), bool)
        has_more_runs[buckets[runs > 0]] = True
        needs_merge = has_more_runs[buckets]
        finished.append((order[~needs_merge], buckets[~needs_merge]))
        if not needs_merge.any():
            break
        order = order[needs_merge]
        buckets = buckets[needs_merge]
        runs = runs[needs_merge]
        is_right_run = runs & 1 == 1
        left_idx = np.flatnonzero(~is_right_run)
        right_idx = np.flatnonzero(is_right_run)
        left_counts = (~is_right_run).cumsum()
        low = np.maximum.accumulate(
            (left_counts - 1) * run_start_mask(buckets, runs >> 1)
        )[right_idx]
        ranks, tied = _find_merge_ranks(
            order[right_idx], order[left_idx], low, left_counts[right_idx], compare
        )
        duplicate_of[order[right_idx[tied]]] = order[left_idx[ranks[tied]]]
        merged = np.insert(left_idx, ranks[~tied], right_idx[~tied])
        order = order[merged]
        buckets = buckets[merged]
        runs = runs[merged] >> 1
    order, buckets = map(np.concatenate, zip(*finished))
    by_bucket = np.argsort(buckets, kind="stable")
    return order[by_bucket], buckets[by_bucket], duplicate_of


def _find_merge_ranks(
    right: np.ndarray,
    left: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    compare: Callable,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each right-run suffix's insertion point in `left[low:high]`, and whether it ties.

    The midpoint of a run is ranked first, then its quarter points, and so on. Each binary search
    is bounded by neighbours already ranked, so a merge takes a linear number of comparisons.
    """
    run_positions = offsets_within_runs(run_start_mask(low)) + 1
    strides = run_positions & -run_positions
    tied = np.zeros(len(right), bool)
    for power in reversed(range(int(strides.max()).bit_length())):
        stride = 1 << power
        active = np.flatnonzero(strides == stride)
        with_prev = active[run_positions[active] > stride]
        low[with_prev] = low[with_prev - stride]
        with_next = active[active + stride < len(right)]
        with_next = with_next[
            run_positions[with_next + stride] == run_positions[with_next] + stride
        ]
        high[with_next] = low[with_next + stride]
        while len(active := active[low[active] < high[active]]):
            lows, highs = low[active], high[active]
            mids = (lows + highs) >> 1
            signs = compare(right[active], left[mids])
            low[active] = np.where(signs < 0, lows, mids + (signs > 0))
            high[active] = np.where(signs > 0, highs, mids)
            tied[active] = signs == 0
    return low, tied


def _verify_suffix_order(
    data: bytes,
    order: np.ndarray,
    buckets: np.ndarray,
    duplicate_of: np.ndarray,
    lcp: LcpFunction,
    depth: int,
) -> bool:
    """Check against the raw bytes that all duplicates match and each bucket strictly increases."""
    text = np.frombuffer(data, np.uint8)
    with_prev = np.flatnonzero(~run_start_mask(buckets))
    lower = order[with_prev - 1]
    upper = order[with_prev]
    lcp_lengths = lcp(lower, upper)
    if (
        (lcp_lengths == depth)
        | (text[lower + lcp_lengths] >= text[upper + lcp_lengths])
    ).any():
        return False
    match_targets = duplicate_of.copy()
    lengths = np.full(len(duplicate_of), depth)
    match_targets[upper], lengths[upper] = lower, lcp_lengths
    # Matches at consecutive positions usually share a shift, so compare them as a single range.
    positions = np.flatnonzero(match_targets >= 0)
    shifts = match_targets[positions] - positions
    run_starts = np.flatnonzero(
        run_start_mask(shifts, positions - np.arange(len(positions)))
    )
    ends = np.maximum.reduceat(positions + lengths[positions], run_starts)
    ranges = zip(
        positions[run_starts].tolist(), ends.tolist(), shifts[run_starts].tolist()
    )
    return all(
        data[start:end] == data[start + shift : end + shift]
        for start, end, shift in ranges
    )
