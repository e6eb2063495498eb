import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starloom.llm.mixing import Recipe, choose_mixture, allocate_leaf_budgets, mix
from tests.llm.plain import documents, generate_text
from tests.support import (
    NO_COALESCE_CONF,
    create_dataframe,
    collect_sorted_rows,
    settings,
)

LEAVES = [
    ("books", "en", "a", 10),
    ("books", "en", "b", 100),
    ("books", "fr", "c", 200),
    ("web", "en", "d", 1_000),
    ("web", None, None, 1_000),
    ("spam", "en", "e", 5_000),
]


@pytest.mark.parametrize(
    "tokens, expected",
    [
        (80, [15, 15, 10, 30, 10]),
        (400, [20, 130, 50, 150, 50]),
        (1_000, [20, 200, 280, 375, 125]),
        (2_000, [20, 200, 400, 1_035, 345]),
        (10**15, [20, 200, 400, 2_000, 2_000]),
    ],
    ids=["no shortage", "of a source", "of a language", "of a domain", "of the corpus"],
)
def test_reallocates_token_shortfall_to_nearest_leaves_with_capacity(
    spark, tokens, expected
):
    token_counts_df = create_dataframe(
        spark, "domain string, lang string, source string, n_tokens long", LEAVES
    )
    weights = dict(domain_weights={"spam": 0}, language_weights={"en": 3})
    budgets_df = allocate_leaf_budgets(
        token_counts_df, Recipe(**weights, tokens=tokens, max_epochs=2)
    )
    assert dict(collect_sorted_rows(budgets_df, "source", "budget")) == dict(
        zip([*"abcd", None], expected)
    )


def test_samples_full_epochs_then_seeded_shuffle_prefix_per_leaf(spark):
    token_counts = {doc_id: 1 + doc_id % 7 for doc_id in range(600)}
    rows = [
        (doc_id, "w " * n_tokens, "en", "hot" if doc_id >= 21 else "rare")
        for doc_id, n_tokens in token_counts.items()
    ]
    docs_df = documents(spark, rows)
    recipe = Recipe(source_weights={"hot": 4}, tokens=1_000)
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            choose_mixture(docs_df, recipe), "source", "epoch", "shuffle_key", "doc_id"
        )

    full_mixture_df = choose_mixture(docs_df.coalesce(1), replace(recipe, tokens=10**6))
    expected = []
    remaining_budget = {"hot": 800, "rare": 200}
    for row in collect_sorted_rows(
        full_mixture_df, "source", "epoch", "shuffle_key", "doc_id"
    ):
        if remaining_budget[row[0]] > 0:
            remaining_budget[row[0]] -= token_counts[row[-1]]
            expected.append(row)
    assert actual == expected
    assert {row[:2] for row in actual} == {
        ("hot", 0),
        ("rare", 0),
        ("rare", 1),
        ("rare", 2),
    }
    reseeded_rows = collect_sorted_rows(
        choose_mixture(docs_df, replace(recipe, seed=1)), "doc_id"
    )
    assert Counter(reseeded_rows) != Counter(row[-1:] for row in actual)


def test_emits_distinct_nonblank_rows_intact_once_per_epoch(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "a"),
        (None, "x", None, None),
        (3, "y", "en", "a"),
    ]
    rows += [
        (3, "y", "en", "a"),
        (3, "z", "en", "a"),
        (4, generate_text(1, 200_000), None, "a"),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix(docs_df, Recipe(share=2, max_epochs=2))
    valid_df = docs_df.filter("trim(text) != ''").distinct().drop("epoch")
    expected_df = valid_df.withColumn("epoch", F.explode(F.lit([0, 1])))
    assert collect_sorted_rows(mixed_df.drop("shuffle_key")) == collect_sorted_rows(
        expected_df
    )


def test_deduplicates_rows_map_side_before_shuffling_text(spark, capsys):
    docs_df = documents(
        spark, [(None, "again", "en", "a")] * 3_000 + [(1, "once", "en", "a")]
    )
    mixed_df = mix(docs_df, Recipe())
    mixed_df.explain()
    partial_limit_pattern = (
        r"Exchange hashpartitioning\(doc_id.*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(partial_limit_pattern, capsys.readouterr().out)
    assert collect_sorted_rows(mixed_df, "doc_id", "text") == [
        (None, "again"),
        (1, "once"),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Recipe(language_weights={"en": -1})
