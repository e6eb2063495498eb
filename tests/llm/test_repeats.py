"""Test passage-level and byte-level deduplication against brute-force sliding-window references."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.definitions import build_definition_sql
from starloom.llm import queries
from starloom.llm.anchors import WORD_TOKENIZER, find_spans
from starloom.llm.lempel_ziv import deduplicate_passages
from starloom.llm.suffix_sort import remove_repeated_bytes
from tests.llm.plain import (
    documents,
    generate_text,
    replace_words,
    windows,
    remove_duplicate_passages,
    remove_duplicate_bytes,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows, run_sql


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(1, 110)
    base = generate_text(2, 400)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "é" * 700,
        "ab " * 400,
        "ab\x0b" * 300,
        "\x00" * 401,
    ]
    texts += [base] * 9 + [
        base.replace(" ", " \r\n"),
        base.upper(),
        base.replace(" ", "\xa0"),
    ]
    texts += [replace_words(base, rng.sample(range(400), 4), "ñ😀") for _ in range(12)]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 99, 20)}"
        for seed in range(10, 24)
    ]
    texts += [" ".join(passage.split()[:size]) for size in (49, 50, 51)]
    texts += [
        passage[:399],
        passage[1:401],
        f"{generate_text(3, 120)} and {generate_text(3, 120)}",
        generate_text(4, 99),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    duplicate_row = (900, generate_text(5, 120))
    null_id_row = (None, generate_text(6, 120))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (900, base),
        null_id_row,
        (901, null_id_row[1]),
        (None, None),
    ]


def collect_with_span_counts(df) -> list[tuple]:
    return collect_sorted_rows(df.withColumn("spans", F.size("spans")))


@pytest.mark.parametrize("width, crowd", [(50, 256), (50, 5), (2, 40)])
def test_removes_duplicate_passages_regardless_of_block_size(spark, width, crowd):
    rows = make_edge_case_rows()
    result = deduplicate_passages(documents(spark, rows), width, crowd)
    assert collect_sorted_rows(result.drop("spans")) == sort_rows(
        remove_duplicate_passages(rows, width)
    )


@pytest.mark.parametrize("width, crowd", [(400, 256), (400, 8), (5, 200)])
def test_removes_repeated_bytes_regardless_of_block_size(spark, width, crowd):
    rows = make_edge_case_rows()
    result = remove_repeated_bytes(documents(spark, rows), width, crowd)
    assert collect_with_span_counts(result) == sort_rows(
        remove_duplicate_bytes(rows, width)
    )


def test_long_texts_are_scanned_without_truncation(spark):
    long_text = generate_text(7, 300_000)
    words = long_text.split()
    encoded = long_text.encode()
    excerpts = " ".join([*words[262_100:262_200], "|", *words[-60:]])
    docs = documents(spark, [(1, excerpts), (2, long_text)])
    assert collect_sorted_rows(deduplicate_passages(docs), "doc_id", "spans") == [
        (1, []),
        (2, [(262_100, 262_200), (299_940, 300_000)]),
    ]
    docs = documents(
        spark, [(1, f"{long_text[262_000:262_600]}|{long_text[-400:]}"), (2, long_text)]
    )
    assert collect_sorted_rows(remove_repeated_bytes(docs), "doc_id", "spans") == [
        (1, [(0, 600), (601, 1001)]),
        (2, [(262_000, 262_600), (len(encoded) - 400, len(encoded))]),
    ]


def test_block_size_stays_bounded_with_many_duplicates(spark):
    def mark_first_occurrences(blocks):
        for block in blocks:
            assert len(block) < 150
            first_seen = {}
            for excerpt in block:
                ngrams = windows(tuple(excerpt.text.split()), 50)
                is_first = [
                    first_seen.setdefault(ngram, excerpt) is excerpt for ngram in ngrams
                ]
                yield bytes(not flag for flag in is_first), bytes(is_first)

    duplicates_df = documents(
        spark, [(doc_id, generate_text(8, 60)) for doc_id in range(2_000)]
    )
    assert (
        find_spans(
            duplicates_df, WORD_TOKENIZER, 50, mark_first_occurrences, crowd=100
        ).count()
        == 1_999
    )


def test_empty_input_returns_empty_output(spark):
    assert deduplicate_passages(documents(spark, [])).isEmpty()
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()


def test_queries_match_reference_on_sample_corpus(spark, small_dir):
    deduplicated_df = queries.earlier_passage_removal(spark, small_dir)
    assert_matches_sql(
        deduplicated_df, build_definition_sql("earlier_passage_removal"), small_dir
    )
    _, rows = run_sql("SELECT doc_id, text FROM documents", small_dir)
    reference_rows = remove_duplicate_bytes(rows, 400)
    expected = [
        (*counts, sha256(remaining).hexdigest())
        for *counts, remaining in reference_rows
    ]
    assert collect_sorted_rows(
        queries.repeated_byte_removal(spark, small_dir)
    ) == sort_rows(expected)
