import random
from types import SimpleNamespace

import numpy as np
import pytest

from starloom.llm import decontamination, queries, word_index
from starloom.llm.decontamination import Thresholds, drop_leaks, find_leaks
from starloom.llm.latent_space import (
    TERMS,
    Collection,
    fingerprint_words,
    fit_latent_space,
    iter_passage_batches,
)
from tests.llm.plain import (
    documents,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows, run_sql

ITEM_SCHEMA = "item_id long, text string, answer string"


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(item_id, rng.randint(15, 60))) for item_id in range(100)
    ]
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(1_000, 1_500)]
    for item_id, text in items:
        n_words = len(text.split())
        paraphrase = replace_words(text, rng.sample(range(n_words), n_words // 4))
        for doc_id, leaked_text in (
            (item_id, text.upper().replace(" ", ", ")),
            (100 + item_id, paraphrase),
        ):
            prefix = generate_text(2_000 + doc_id, rng.randrange(60))
            suffix = generate_text(3_000 + doc_id, 25)
            rows.append((doc_id, f"{prefix} “{leaked_text}” {suffix}"))

    leaks_df = find_leaks(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    actual = collect_sorted_rows(leaks_df, "doc_id", "item_id", "overlap")
    assert actual[:100] == [(item_id, item_id, 1.0) for item_id in range(100)]
    assert all(doc_id == 100 + item_id for doc_id, item_id, _ in actual[100:])
    assert len(actual[100:]) >= 97


def test_detects_short_quotations_from_large_benchmark(spark):
    rng = random.Random(4)
    items = [
        (item_id, generate_text(item_id, rng.randint(14, 60)))
        for item_id in range(3_000)
    ]
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(10_000, 10_500)]
    for item_id, text in items[:400]:
        words = text.split()
        start = rng.randint(0, len(words) - 13)
        prefix = generate_text(20_000 + item_id, rng.randint(32, 63))
        suffix = generate_text(30_000 + item_id, 40)
        rows.append((item_id, " ".join([prefix, *words[start : start + 13], suffix])))

    leaks_df = find_leaks(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    actual = collect_sorted_rows(leaks_df, "doc_id", "item_id")
    assert all(doc_id == item_id for doc_id, item_id in actual)
    assert len(actual) == 400


def test_detects_all_paraphrases_with_answers_from_large_benchmark(spark):
    rng = random.Random(5)
    items = [
        (item_id, generate_text(item_id, rng.randint(14, 60)))
        for item_id in range(200, 3_000)
    ]
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(10_000, 10_200)]
    for item_id in range(200):
        # Synthetic item of equally rare words; the paraphrase replaces two in every five.
        n_words, answer = rng.randint(35, 60), f"answer{item_id} unit{item_id}"
        text = " ".join(
            f"w{word_id}" for word_id in rng.sample(range(1_000, 3_000), n_words)
        )
        paraphrase = replace_words(text, [i for i in range(n_words) if i % 5 > 2])
        items.append((item_id, text, answer))
        prefix = generate_text(20_000 + item_id, rng.randrange(64))
        suffix = generate_text(30_000 + item_id, 40)
        rows += [
            (item_id, f"{prefix} {paraphrase} {answer} {suffix}"),
            (1_000 + item_id, paraphrase),
        ]

    leaks_df = find_leaks(
        documents(spark, rows), create_dataframe(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "answered") == [
        (n, n, True) for n in range(200)
    ]


@pytest.mark.parametrize(
    "least", [Thresholds(), Thresholds(answered_overlap=0.3, quoted_words=9)]
)
def test_search_matches_brute_force_with_all_zero_latent_space(least, monkeypatch):
    monkeypatch.setattr(word_index, "_HITS_AT_ONCE", 50)
    rng = np.random.default_rng(6)
    idf = rng.uniform(0.1, 9, TERMS + 1)
    projection = np.zeros((TERMS + 1, 4), np.float32)

    def sample_words(max_words: int) -> np.ndarray:
        return rng.integers(0, 400, rng.integers(1, max_words + 1), np.uint16) * 163

    items = [(item_id, sample_words(4), sample_words(64)) for item_id in range(30)]
    rows = [(-1, 0, b"")]
    for doc_id in range(120):
        _, answer, text = items[doc_id % len(items)]
        retained = text[rng.random(len(text)) < rng.uniform(0.4, 1)]
        padded = np.insert(
            retained, rng.integers(0, len(retained) + 1, rng.integers(len(text))), 1
        )
        leaked_words = (
            padded
            if doc_id % 4
            else text[rng.integers(len(text)) :][: least.quoted_words]
        )
        parts = [sample_words(70)[1:], leaked_words, sample_words(70)[1:], answer][
            : rng.integers(2, 5)
        ]
        rows.append((doc_id, 0, np.concatenate(parts).tobytes()))

    expected = set()
    for batch in iter_passage_batches(rows):
        for row_index, offset in zip(batch.owners, batch.offsets):
            doc_id, version, encoded_words = batch.rows[row_index]
            doc_words = np.frombuffer(encoded_words, np.uint16).tolist()
            for item_id, answer, text in items:
                margin = len(text) + len(answer)
                region = doc_words[max(offset - margin, 0) : offset + 32 + margin]
                leak = decontamination._verify_leak(
                    text.tolist(), answer.tolist(), region, idf, least
                )
                if leak:
                    expected.add((doc_id, version, item_id, *leak))
    sections = [
        (item_id, answer.tobytes(), text.tobytes()) for item_id, answer, text in items
    ]
    broadcast_stub = SimpleNamespace(value=(sections, idf, projection))
    assert len(expected) > 50
    assert (
        set(decontamination._find_partition_leaks(broadcast_stub, least, iter(rows)))
        == expected
    )


def test_requires_answer_for_low_overlap_paraphrases_and_handles_edge_cases(spark):
    question = generate_text(1, 40)
    answer = "forty two"
    long_text = generate_text(2, 500)
    short_text = generate_text(3, 9)
    paraphrase = replace_words(question, [i for i in range(40) if i % 5 < 2])
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, long_text),
        (None, short_text),
        (3, ""),
        (4,),
    ]
    rows = [
        (1, f"{paraphrase} so {answer}"),
        (2, paraphrase),
        (3, None),
        (4, ""),
        (5, answer),
    ]
    rows += [
        (6, f"{generate_text(4, 100_000)} {question}"),
        (7, " ".join(long_text.split()[100:260])),
    ]
    rows += [
        (8, question),
        (8, question),
        (8, "clean"),
        (None, f"{generate_text(5, 37)} {short_text} and on"),
    ]
    rows += [
        (9, " ".join(reversed(question.split()))),
        (10, " ".join(question.split()[5:19])),
    ]
    docs_df = documents(spark, rows)

    leaks_df = find_leaks(
        docs_df,
        with_conflicting_columns(create_dataframe(spark, ITEM_SCHEMA, items)),
        block_bytes=1_000,
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "overlap", "answered"
    ) == [
        (None, None, 1.0, True),
        (1, 1, 0.6, True),
        (6, 1, 1.0, False),
        (7, 2, 1.0, True),
        (8, 1, 1.0, False),
        (10, 1, 0.35, False),
    ]
    clean_df = drop_leaks(docs_df, leaks_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(clean_df, "doc_id")] == [
        2,
        3,
        4,
        5,
        8,
        9,
    ]


def test_weight_index_prunes_only_ranges_below_weight_threshold():
    section = np.arange(20, dtype=np.uint16)
    index = word_index.WeightIndex([section], [30], np.ones(TERMS), 0.5)
    words = np.concatenate([section + 100, section])
    is_candidate = index.may_hold(
        np.zeros(3, int), words, np.array([0, 20, 30]), np.array([20, 10, 10])
    )
    assert is_candidate.tolist() == [False, True, True]


def test_empty_benchmark_produces_no_leaks(spark):
    assert find_leaks(
        documents(spark, [(1, generate_text(1, 50))]),
        create_dataframe(spark, ITEM_SCHEMA, []),
    ).isEmpty()


def test_latent_space_matches_exact_svd(spark):
    topics = [
        fingerprint_words(generate_text(seed, 32).encode()).tobytes()
        for seed in range(10)
    ]
    rows = list(
        enumerate(words for n, words in enumerate(topics) for _ in range(3 * n + 1))
    )
    collection = Collection(
        create_dataframe(spark, "seed long, words binary", rows).repartition(3), 1, 8
    )
    idf, projection = fit_latent_space([collection], rank=6)

    (batch,) = iter_passage_batches(rows)
    term_counts = np.zeros((len(rows), TERMS + 1))
    np.add.at(
        term_counts,
        (np.arange(len(rows))[:, None], batch.halves.reshape(len(rows), -1)),
        1,
    )
    u, sigma, _ = np.linalg.svd(term_counts * idf, full_matrices=False)
    expected = (u * sigma / np.sqrt(sigma**2 + (sigma**2).sum() / (6 + 8)))[:, :6]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    actual = batch.directions(projection)
    assert np.allclose(actual @ actual.T, expected @ expected.T, atol=0.01)


def test_flags_exactly_the_sample_documents_quoting_benchmark_items(spark, medium_dir):
    expected_sql = "SELECT DISTINCT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    actual = collect_sorted_rows(
        queries.benchmark_contamination(spark, medium_dir), "doc_id", "contaminated"
    )
    assert len(actual) == run_sql("SELECT count(*) FROM documents", medium_dir)[1][0][0]
    assert [row[:1] for row in actual if row[1]] == sorted(
        run_sql(expected_sql, medium_dir)[1]
    )
