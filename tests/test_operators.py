import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.operators.clean import coerce_types, fill_defaults, mask
from starloom.operators.components import connected_components
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup, update_from
from starloom.operators.ordered import (
    BLOCK_COLUMN,
    as_of_join,
    assign_range_blocks,
    max_before,
    min_after,
    sum_before,
    with_block_running_aggregates,
)
from starloom.operators.reshape import explode_records, flatten
from tests.support import (
    NO_COALESCE_CONF,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    settings,
)


def test_keep_first_keeps_whole_rows_and_treats_null_as_a_key(spark):
    rows = [("a", 2, "late"), ("a", 1, None), (None, 4, "late"), (None, 3, "early")]
    df = create_dataframe(spark, "key string, place int, value string", rows)
    deduplicated_df = keep_first(df, ["key"], ["place"])
    assert collect_sorted_rows(deduplicated_df) == [(None, 3, "early"), ("a", 1, None)]


@pytest.mark.parametrize("match_nulls, for_null", [(False, None), (True, "none")])
def test_lookup_is_null_safe_only_when_enabled(spark, match_nulls, for_null):
    df = create_dataframe(spark, "id bigint", [(None,), (0,), (1,)])
    source_df = create_dataframe(
        spark, "id bigint, name string", [(None, "none"), (1, "one")]
    )
    result_df = lookup(df, source_df, ["id"], match_nulls=match_nulls)
    assert collect_sorted_rows(result_df) == [(None, for_null), (0, None), (1, "one")]


def test_update_copies_nulls_and_preserves_unmatched_rows(spark):
    target_df = create_dataframe(
        spark, "id int, key string", [(1, "old"), (2, "old"), (3, "old"), (None, "old")]
    )
    source_df = create_dataframe(
        spark, "id int, key string", [(1, "new"), (2, None), (None, "x"), (9,), (9,)]
    )
    updated_df = update_from(target_df, source_df, ["id"], ["key"])
    assert collect_sorted_rows(updated_df) == [
        (None, "old"),
        (1, "new"),
        (2, None),
        (3, "old"),
    ]


def test_update_fails_on_multiple_source_matches(spark):
    df = create_dataframe(spark, "id int, key string", [(1, "a"), (1, "b")])
    with pytest.raises(Exception, match='Several source rows match {"id":1}'):
        update_from(df, df, ["id"], ["key"]).collect()


def test_flatten_names_columns_by_relative_field_path(spark):
    schema = "id int, home struct<city string, geo struct<lat string>>"
    flat_df = flatten(
        create_dataframe(spark, schema, [(1, ("Porto", ("41",))), (2, None)]), "home"
    )
    assert flat_df.columns == ["id", "city", "geo_lat"]
    assert collect_sorted_rows(flat_df) == [(1, "Porto", "41"), (2, None, None)]


def test_flatten_rejects_column_name_collision(spark):
    with pytest.raises(ValueError, match="two columns named id"):
        flatten(create_dataframe(spark, "id int, inner struct<id int>", []), "inner")


def test_explode_keeps_rows_with_empty_or_null_arrays(spark):
    carts_df = create_dataframe(
        spark, "id int, items array<struct<n int>>", [(1, [(7,), None]), (2, []), (3,)]
    )
    assert collect_sorted_rows(explode_records(carts_df, "items")) == [
        (1, None),
        (1, 7),
        (2, None),
        (3, None),
    ]


def test_coerce_fill_and_mask(spark):
    schema = "whole double, real string, day string, rate double, flag boolean, secret string"
    df = create_dataframe(
        spark, schema, [(3.0, " 1e1 ", "2024-01-02", 1.5, True, "x"), (2.5, "?", "?")]
    )
    typed_df = coerce_types(df, dict(whole="bigint", real="double", day="date"))
    assert collect_sorted_rows(mask(fill_defaults(typed_df), ["secret"])) == [
        (0, 0.0, None, 0.0, False, "***Masked***"),
        (3, 10.0, date(2024, 1, 2), 1.5, True, "***Masked***"),
    ]


def test_running_aggregates_split_hot_key_and_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            position,
            rng.choice([None, *range(9)]),
        )
        for position in range(400)
    ]
    value_col = F.col("value")
    df = create_dataframe(spark, "key string, place int, value int", rows)
    with settings(spark, NO_COALESCE_CONF):
        blocks_df = assign_range_blocks(df, ["key"], ["place"])
        aggregates = dict(
            total=sum_before(value_col),
            top=max_before(value_col),
            low=min_after(value_col),
        )
        actual = collect_sorted_rows(
            with_block_running_aggregates(
                blocks_df, ["key"], ["place"], **aggregates
            ).drop(BLOCK_COLUMN)
        )

    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        running_values = (
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, position, value, *running_values))
    assert actual == sort_rows(expected)
    assert (
        len(set(collect_sorted_rows(blocks_df.filter("key = 'hot'"), BLOCK_COLUMN)))
        >= 4
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "cold", None]
    timestamps = [None, *(datetime(2024, 1, day) for day in range(1, 6))]
    rows = [(i, rng.choice(keys), rng.choice(timestamps)) for i in range(300)]
    states = [(rng.choice(keys), rng.choice(timestamps[2:]), i) for i in range(40)]
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_sorted_rows(
            as_of_join(
                create_dataframe(
                    spark, "number int, key string, time timestamp_ntz", rows
                ),
                create_dataframe(
                    spark, "key string, since timestamp_ntz, state int", states * 2
                ),
                "key",
                "time",
                since=["since", "state"],
                take=["state"],
            )
        )

    def get_state_as_of(key, timestamp):
        if key is None or timestamp is None:
            return None
        candidates = [
            (valid_from, state)
            for k, valid_from, state in states
            if k == key and valid_from <= timestamp
        ]
        return max(candidates)[1] if candidates else None

    assert actual == [(*row, get_state_as_of(*row[1:])) for row in rows]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(500, node) for node in range(400, 500)]
    edges_df = create_dataframe(
        spark, "a bigint, b bigint", chain_edges + star_edges + [(350, 350), (1, 0)]
    )
    expected = [
        (
            (node, 0, 300)
            if node < 300
            else (node, 400, 101) if node >= 400 else (node, node, 1)
        )
        for node in range(501)
    ]
    assert (
        collect_sorted_rows(connected_components(spark.range(501), edges_df))
        == expected
    )
