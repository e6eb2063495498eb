"""Bit-parallel edit distance and longest common subsequence (LCS) algorithms."""

from collections.abc import Hashable, Sequence


def is_within_edit_distance(
    first: Sequence, second: Sequence, limit: int, lower_bound: int = 0
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most `limit`.

    The band starts near the known `lower_bound` and doubles, so similar pairs are cheap to check.
    """
    shorter, longer = sorted((first, second), key=len)
    band = max(lower_bound, len(longer) - len(shorter))
    while band <= limit:
        band = min(2 * band + 16, limit)
        if _is_within_banded_distance(shorter, longer, band):
            return True
        band += 1
    return False


def lcs_length(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the length of the longest common subsequence (Crochemore et al., 2001)."""
    match_masks: dict[Hashable, int] = {}
    for pos, item in enumerate(pattern):
        match_masks[item] = match_masks.get(item, 0) | 1 << pos
    unmatched = full_mask = (1 << len(pattern)) - 1
    for matches in filter(None, map(match_masks.get, text)):
        unmatched = (unmatched + (unmatched & matches)) | (unmatched & ~matches)
    return len(pattern) - (unmatched & full_mask).bit_count()


def _is_within_banded_distance(
    shorter: Sequence, longer: Sequence, max_edits: int
) -> bool:
    """Run Myers's algorithm on only the diagonals reachable within `max_edits` (Hyyrö, 2003).

    Bit i represents position `top + i` of the longer sequence, and `top` advances with each
    column. The distance is tracked along the diagonal that ends in the last cell of the DP matrix.
    As in the paper, `vp`/`vn` and `hp`/`hn` mark positive/negative vertical and horizontal deltas,
    and `d0` marks zero diagonal deltas.
    """
    distance = len(longer) - len(shorter)
    slack = (max_edits - distance) // 2
    width = distance + 2 * slack + 1
    diagonal_bit = 1 << (distance + slack)
    band_mask = (1 << width) - 1
    vn = (1 << slack) - 1
    vp = band_mask ^ vn
    # Maps each item to an offset and a bitmask of its occurrences from that offset on.
    occurrences: dict[Hashable, tuple[int, int]] = {}
    for bottom in range(len(shorter) + width - 1 - slack):
        top = bottom - width + 1
        if bottom < len(longer):
            offset, bits = occurrences.get(longer[bottom], (bottom, 0))
            if offset < top:
                offset, bits = top, bits >> (top - offset)
            occurrences[longer[bottom]] = offset, bits | 1 << (bottom - offset)
        if top < -slack:
            continue
        offset, bits = occurrences.get(shorter[top + slack], (top, 0))
        matches = bits << (offset - top) if offset >= top else bits >> (top - offset)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        if not d0 & diagonal_bit and (distance := distance + 1) > max_edits:
            return False
        hp, hn = vn | (band_mask ^ (d0 | vp)), vp & d0
        d0 >>= 1
        vp, vn = hn | (band_mask ^ (d0 | hp)), d0 & hp
    return True
