"""The algorithms that run inside tasks, against their plainest versions."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.alignment import lcs_length, is_within_edit_distance
from starloom.llm.anchors import find_anchor_runs
from starloom.llm.arrays import HASH_BASE
from starloom.llm.lempel_ziv import ReferenceBlock
from starloom.llm.order_minhash import OrderMinHash, occurrence_labelled
from starloom.llm.suffix_sort import sort_suffixes
from tests.llm.plain import edit_distance

HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def text_strategy(longest: int, alphabet: str = "abc") -> st.SearchStrategy[str]:
    return st.integers(0, longest).flatmap(
        lambda n: st.text(alphabet, min_size=n, max_size=n)
    )


@HYPOTHESIS_SETTINGS
@given(text_strategy(70), text_strategy(70))
def test_the_band_admits_exactly_the_edit_distance(first, second):
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, distance) and is_within_edit_distance(
        first, second, distance + 9
    )
    assert not is_within_edit_distance(first, second, distance - 1)


@HYPOTHESIS_SETTINGS
@given(text_strategy(40), text_strategy(40))
def test_the_common_subsequence_is_what_insertions_and_deletions_leave(first, second):
    without_substitutions = edit_distance(first, second, substitution=2)
    assert 2 * lcs_length(first, second) == len(first + second) - without_substitutions


@HYPOTHESIS_SETTINGS
@given(text_strategy(200, "ab"), st.integers(1, 12), st.data())
def test_equal_windows_get_one_anchor_that_recurs(text, width, data):
    text = (text + "a" * width).encode()
    reach = data.draw(st.integers(1, width))
    anchors, starts, windows = find_anchor_runs(
        np.frombuffer(text, np.uint8), width, reach, HASH_BASE
    )
    assert windows.max() <= reach and windows.sum() == len(text) - width + 1
    chosen = {}
    for start, anchor in enumerate(anchors.repeat(windows)):
        window = text[start : start + width]
        assert window not in chosen or (anchors == anchor).sum() > 1
        assert chosen.setdefault(window, anchor) == anchor


@HYPOTHESIS_SETTINGS
@given(
    st.lists(text_strategy(25, "ab"), max_size=4), text_strategy(40), st.integers(1, 6)
)
def test_factors_and_their_boundaries_give_all_matching_windows(earlier, text, width):
    text += "a" * width
    block = ReferenceBlock()
    for words in earlier:
        block.add(" ".join(words).encode())
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    expected = bytes(any(window in words for words in earlier) for window in windows)
    assert block.matched_windows(" ".join(text).encode(), width) == expected


def test_a_match_that_the_greedy_parse_cuts_in_two_is_found():
    block = ReferenceBlock()
    block.add(b"a b c x")
    block.add(b"b c d e")
    assert block.matched_windows(b"a b c d e", 4) == b"\x00\x01"


@HYPOTHESIS_SETTINGS
@given(
    text_strategy(300, "aaaaaab\x00"),
    st.integers(1, 30),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffixes_sort_rightly_even_when_hashes_collide(text, depth, base):
    """With base 1, any two strings of the same bytes in another order have the same hash."""
    data = (text.replace("a", "aaa") + "a" * depth).encode()
    starts = np.arange(len(data) - depth + 1)
    order, twins = sort_suffixes(data, starts, starts // 400, depth, base)
    firsts = {}
    for start in starts.tolist():
        firsts.setdefault((start // 400, data[start : start + depth]), start)
    assert order.tolist() == [start for _, start in sorted(firsts.items())]
    assert sorted([*order, *np.flatnonzero(twins >= 0)]) == starts.tolist()
    for start in np.flatnonzero(twins >= 0):
        assert data[start : start + depth] == data[twins[start] : twins[start] + depth]


def test_sketches_notice_order_and_repetition():
    measure = OrderMinHash(shingle_words=1, sketches=600)

    def agreement(first: list[int], second: list[int]) -> float:
        texts = (" ".join(map(str, words)).encode() for words in (first, second))
        one, other = (
            measure.sketch(occurrence_labelled(measure.shingles(t))) for t in texts
        )
        return (one == other).mean()

    words = list(range(300))
    assert agreement(words, words) == 1
    assert agreement(words, words[::-1]) == 0
    assert abs(agreement(words, words[:270]) - 0.9**3) < 0.06
    assert abs(agreement(words, words * 2) - 0.5**3) < 0.06
