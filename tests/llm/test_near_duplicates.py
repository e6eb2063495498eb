import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.llm.near_duplicates import duplicate_classes, keep_class_representatives
from starloom.llm.order_minhash import OrderMinHash
from tests.llm.plain import (
    documents,
    edit_distance,
    generate_text,
    replace_words,
    windows,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Cluster all pairs of texts whose normalized shingle edit distance is at most 0.2."""
    words = {doc_id: tuple((text or "").lower().split()) for doc_id, text in rows}
    shingles = {
        doc_id: windows(tokens, 5) or [tokens] for doc_id, tokens in words.items()
    }
    clusters = {doc_id: doc_id for doc_id in words}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        target, source = sorted((clusters[left_id], clusters[right_id]))
        if target != source and set(left) & set(right):
            if 5 * edit_distance(left, right) <= max(len(left), len(right)):
                clusters = {
                    key: target if label == source else label
                    for key, label in clusters.items()
                }
    sizes = Counter(clusters.values())
    return sorted((doc_id, label, sizes[label]) for doc_id, label in clusters.items())


@pytest.fixture(scope="module")
def families() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    base = generate_text(1, 64)
    passage = generate_text(2, 40)
    chain_base = generate_text(3, 64)
    texts = [None, "", " ", "Too short", "too  SHORT", "too brief"]
    texts += ["la " * repeats for repeats in (40, 44, 90)]
    texts += [
        replace_words(base, rng.sample(range(64), 1 + n % 3), f"n{n}")
        for n in range(25)
    ]
    texts += [
        replace_words(chain_base, range(0, 6 * steps, 6)) for steps in range(0, 11, 2)
    ]
    overlapping = [f"{generate_text(seed, 12)} {passage}" for seed in range(10, 25)]
    texts += [
        *overlapping,
        replace_words(overlapping[0], [30]),
        overlapping[1],
        overlapping[1].upper(),
    ]
    texts += [
        f"{generate_text(4, 40)} {generate_text(5, 40)}",
        f"{generate_text(5, 40)} {generate_text(4, 40)}",
        generate_text(6, 50),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return rows, brute_force_clusters(rows)


@pytest.mark.parametrize("crowd", [256, 4])
def test_clusters_match_brute_force(spark, families, crowd):
    rows, expected = families
    assert (
        collect_sorted_rows(duplicate_classes(documents(spark, rows), crowd=crowd))
        == expected
    )


def test_skewed_buckets_are_split_and_scale_linearly(spark):
    compared_count = spark.sparkContext.accumulator(0)

    class CountingMinHash(OrderMinHash):
        def classes(self, texts, known):
            assert len(texts) < 100
            compared_count.add(len(texts))
            return super().classes(texts, known)

    base = generate_text(1, 120)
    passage = generate_text(2, 70)
    near_duplicates = [replace_words(base, [i % 120], f"n{i}") for i in range(1_000)]
    overlapping = [f"{passage} {generate_text(seed, 40)}" for seed in range(10, 1_010)]
    docs = documents(spark, enumerate(near_duplicates + overlapping))
    actual = collect_sorted_rows(
        duplicate_classes(docs, CountingMinHash(), crowd=50), "doc_id", "class_id"
    )
    assert actual == [(doc_id, doc_id * (doc_id >= 1_000)) for doc_id in range(2_000)]
    # Comparing all pairs of 50-document tiles would process each document 20 times.
    assert compared_count.value < 4 * len(near_duplicates)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 50)
    other_text = generate_text(3, 50)
    rows = [
        (1, long_text),
        (2, replace_words(long_text, range(0, 200_000, 5_000))),
        (3, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (4, short_text),
        (4, short_text),
        (5, short_text),
        (5, other_text),
        (6, other_text),
        (None, short_text),
        (7, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = keep_class_representatives(docs, duplicate_classes(docs))
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "rank") for doc_id in (None, 1, 3, 4, 7)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert duplicate_classes(documents(spark, [])).isEmpty()
