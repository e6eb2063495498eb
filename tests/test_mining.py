import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.mining import baskets, identity, queries
from starloom.sources.extracts import read_extract
from tests.support import create_dataframe, collect_sorted_rows


def create_sales_lines(spark, transactions: list[set[int]]):
    rows = [
        (sales_id, product)
        for sales_id, basket in enumerate(transactions)
        for product in basket
    ]
    return create_dataframe(
        spark, "sales_id bigint, product_id bigint", rows + rows[:9]
    )


@pytest.mark.parametrize("wide_above", [0, 4, 30, 1_000])
def test_top_copurchases_are_exact_for_any_wide_basket_threshold(spark, wide_above):
    rng = random.Random(2)
    transactions = [
        set(rng.sample(range(-3, 30), rng.randint(1, 4))) for _ in range(40)
    ]
    transactions += [set(rng.sample(range(60), 20)) for _ in range(4)] + [
        set(range(10, 80))
    ]
    pair_counts = Counter(
        pair for basket in transactions for pair in permutations(basket, 2)
    )
    expected = []
    for product in sorted({product for product, _ in pair_counts}):
        ranked = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == product
        )
        expected += [
            (product, rank, p, -n) for rank, (n, p) in enumerate(ranked[:5], start=1)
        ]

    result_df = baskets.find_top_copurchases(
        create_sales_lines(spark, transactions), wide_above=wide_above
    )
    assert collect_sorted_rows(result_df.drop("confidence", "lift")) == expected


@pytest.mark.parametrize(
    "min_baskets, wide_above", [(1, 256), (4, 256), (4, 2), (6, 4), (100, 9)]
)
def test_frequent_itemsets_match_brute_force_counts(spark, min_baskets, wide_above):
    rng = random.Random(3)
    transactions = [
        set(rng.sample(range(-1, 11), rng.randint(1, 5))) for _ in range(40)
    ]
    transactions += [{-1, 2, 3, 5, 9, 10}] * 4
    counts = Counter(
        itemset
        for basket in transactions
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(transactions))
        for itemset, count in counts.items()
        if count >= min_baskets
    ]
    result_df = baskets.find_frequent_itemsets(
        create_sales_lines(spark, transactions), min_baskets, wide_above
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_very_wide_basket_is_counted_without_generating_all_pairs(spark):
    lines_df = create_sales_lines(spark, [set(range(100_000)), {7, 8}, {7, 8}])
    assert collect_sorted_rows(baskets.find_frequent_itemsets(lines_df, 3)) == [
        ("7,8", 2, 3, 1.0)
    ]
    copurchases_df = baskets.find_top_copurchases(lines_df, 2).filter(
        "product_id IN (0, 7)"
    )
    assert collect_sorted_rows(
        copurchases_df, "product_id", "place", "partner_id", "shared_baskets"
    ) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (7, 1, 8, 3),
        (7, 2, 0, 1),
    ]


def test_pair_generation_splits_each_wide_basket_across_tasks(spark, monkeypatch):
    # Sixteen baskets of over 2,000 products each, with random overlap in the first 1,500 product IDs.
    membership = np.arange(32_000) % 16 == np.arange(16)[:, None]
    membership[:, :1_500] |= np.random.default_rng(1).random((16, 1_500)) < 0.2
    membership[:, :2] = True
    lines_df = create_sales_lines(
        spark, [set(np.flatnonzero(basket).tolist()) for basket in membership]
    )
    tile_dfs, build_tiles = [], baskets.meeting_tiles
    monkeypatch.setattr(
        baskets,
        "meeting_tiles",
        lambda df: tile_dfs.append(build_tiles(df)) or tile_dfs[0],
    )

    result_df = baskets.find_top_copurchases(lines_df, 2).filter("product_id < 1600")
    cooccurrence = membership.T[:1_600].astype(np.float32) @ membership
    np.fill_diagonal(cooccurrence, 0)
    top_partners = np.argsort(-cooccurrence.astype(np.int8), axis=1, kind="stable")[
        :, :2
    ]
    expected = [
        (product, i + 1, top_partners[product, i])
        for product in range(1_600)
        for i in range(2)
    ]
    assert (
        collect_sorted_rows(result_df, "product_id", "place", "partner_id") == expected
    )

    grouped_tiles = (
        tile_dfs[0]
        .withColumn("task", F.spark_partition_id())
        .groupBy("sales_id", "task")
    )
    task_pairs_df = grouped_tiles.agg(
        F.expr("sum(size(profiles) * size(partners)) AS n")
    )
    assert (
        max(
            collect_sorted_rows(
                task_pairs_df.groupBy("sales_id").agg(F.expr("max(n) / sum(n) s")), "s"
            )
        )[0]
        < 0.3
    )
    assert collect_sorted_rows(baskets.find_frequent_itemsets(lines_df, 14)) == [
        ("0,1", 2, 16, 1.0)
    ]


def test_task_count_scales_with_pair_count(spark, monkeypatch):
    captured_dfs = []
    count_pairs = baskets._pair_counts
    monkeypatch.setattr(baskets, "_PAIRS_PER_TASK", 1_000)
    monkeypatch.setattr(
        baskets,
        "_pair_counts",
        lambda *args: captured_dfs.append(count_pairs(*args)) or captured_dfs[0],
    )
    lines_df = spark.range(4_000).selectExpr(
        "id DIV 10 AS sales_id", "id AS product_id"
    )
    assert baskets.find_top_copurchases(lines_df).count() == 5 * 4_000
    pairs_per_task = collect_sorted_rows(
        captured_dfs[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(count for (count,) in pairs_per_task) == 9 * 4_000 and max(
        pairs_per_task
    ) < (1_500,)


def test_prefix_tiles_of_wide_baskets_are_small_and_spread_across_tasks(spark):
    columns = (
        "id % 16 AS sales_id",
        "id DIV 16 AS product_id",
        "16 AS blocks",
        "array(0) AS prefix",
    )
    tiles_df = baskets.build_prefix_tiles(spark.range(16 * 4_000).selectExpr(*columns))
    tiles_df = tiles_df.selectExpr(
        "sales_id", "size(lasts) AS size", "spark_partition_id() AS task"
    )
    stats_df = tiles_df.groupBy("sales_id").agg(F.max("size"), F.count_distinct("task"))
    assert all(
        max_size < 700 and task_count == 8
        for _, max_size, task_count in collect_sorted_rows(stats_df)
    )


def test_singleton_match_keys_are_not_sorted(spark, monkeypatch):
    # Synthetic accounts; only the last two share both name and street address.
    accounts_df = spark.range(1_000).selectExpr(
        "'shop:' || id AS account",
        "'eva' AS firstname",
        "'holt' AS lastname",
        "least(id, 998) || ' Elm St' AS address",
        *(f"string(NULL) AS {name}" for name in ("email", "phone", "city")),
    )
    captured_dfs = []
    build_edges = identity.star_edges
    monkeypatch.setattr(
        identity,
        "star_edges",
        lambda *args: captured_dfs.append(args[0]) or build_edges(*args),
    )
    matches_df = identity.find_fuzzy_matches(accounts_df)
    assert collect_sorted_rows(matches_df) == [
        ("shop:999", "shop:998", "name_and_street", "shop:998")
    ]
    assert captured_dfs[0].count() < 10


def test_each_fuzzy_rule_matches_only_expected_accounts(spark):
    # All personal data here is synthetic.
    people = {
        "A": (
            "Éva",
            "Holt",
            "eva.h@one.example",
            "555 0100",
            '"Mill", 7 Elm St, Flat 2',
            "Porto",
        ),
        "misspelt": ("eva", "Hlot", None, None, "7 elm st.", None),
        "renamed": ("EVA", "Marsh", None, None, "7 Elm St", "porto "),
        "redialled": ("Eva", "Reis", None, "555-0109", "1 Oak Way", "Leeds"),
        "moved": ("Eva", "Holt", "eva.h@two.example", None, "9 Fir Quay", "York"),
        "same contact": ("Eva", "Holt", "EVA.H@one.example", None, "7 Elm St", "Porto"),
        "spouse": ("Tom", "Holt", None, "555 0101", "7 Elm St", "Porto"),
        "namesake": ("Eva", "Holt", None, None, "8 Elm St", "Porto"),
        "blank": (),
        "blank too": (),
    }
    rows = [
        (row_label, customer_id, *person)
        for row_label, (customer_id, person) in enumerate(people.items())
    ]
    customers_df = create_dataframe(spark, "retail_customers", rows)
    users_df = create_dataframe(spark, "shop_users", [])
    assert collect_sorted_rows(
        identity.find_fuzzy_matches(identity.union_accounts(customers_df, users_df))
    ) == [
        ("retail:misspelt", "retail:A", "name_and_street", "retail:A"),
        ("retail:moved", "retail:A", "name_and_mailbox", "retail:A"),
        ("retail:redialled", "retail:A", "first_name_and_phone", "retail:A"),
        ("retail:renamed", "retail:A", "first_name_and_address", "retail:A"),
    ]


def test_fuzzy_matching_recall_and_precision_without_email_or_phone(spark, medium_dir):
    source_dfs = [
        read_extract(spark, medium_dir, name)
        for name in ("retail_customers", "shop_users")
    ]
    redacted_dfs = [df.drop("email", "phone").to(df.schema) for df in source_dfs]
    matches = collect_sorted_rows(
        identity.find_fuzzy_matches(identity.union_accounts(*redacted_dfs))
    )
    entity_ids = {account: row[3] for row in matches for account in row[:2]}
    clusters = collect_sorted_rows(
        queries.customer_identity_clusters(spark, medium_dir)
    )
    known_pairs = [
        (account, root)
        for account, root, size in clusters
        if size == 2 and account != root
    ]
    recalled_count = sum(
        entity_ids.get(account, account) == entity_ids.get(root)
        for account, root in known_pairs
    )
    assert recalled_count >= 0.85 * len(known_pairs)

    # Some true matches never shared an email or phone, so this underestimates precision.
    cluster_ids = {account: root for account, root, _ in clusters}
    confirmed_count = sum(
        cluster_ids[account] == cluster_ids[other] for account, other, _, _ in matches
    )
    assert confirmed_count >= 0.75 * len(matches)
