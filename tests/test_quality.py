from collections import Counter

import pytest

from starloom.definitions import build_definition_sql
from starloom.plans import queries as tables
from starloom.quality import queries
from starloom.quality.cleaning import find_masking_leaks
from starloom.quality.extracts import find_hot_keys, profile_columns
from starloom.sources.extracts import read_extract
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
)


def test_column_profile(spark):
    rows = [(1, "🙂a", 1.5), (2, "🙂a", None), (3, "", 1.5), (4, None, 2.0)]
    df = create_dataframe(spark, "row_label bigint, name string, price double", rows)
    assert collect_sorted_rows(profile_columns({"things": df})) == [
        ("things", "name", 4, 1, 2, 4),
        ("things", "price", 4, 1, 2, None),
    ]


@pytest.mark.parametrize("crowded_above", [0, 3])
def test_masking_leaks_found_by_substring_lookup_match_sql_definition(
    spark, awkward_dir, crowded_above
):
    users_df = read_extract(spark, awkward_dir, "shop_users")
    leaks_df = find_masking_leaks(
        users_df, tables.junction_dim_customer(spark, awkward_dir), crowded_above
    )
    assert not leaks_df.isEmpty()
    assert_matches_sql(leaks_df, build_definition_sql("masking_leak_scan"), awkward_dir)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id < 1900 THEN 'warm' ELSE string(id) END AS id"
    references_df = spark.range(400_000, numPartitions=4).selectExpr(
        "'key' AS key_name", id_expr
    )
    ((_, value, total, estimate),) = collect_sorted_rows(find_hot_keys(references_df))
    assert (value, total) == ("hot", 400_000)
    assert abs(estimate - 4_000) <= 0.0025 * total


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_approx_hot_keys_are_complete_and_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, references = run_sql(build_definition_sql("mentioned_ids"), data_dir)
    exact_counts = Counter(reference[:2] for reference in references)
    totals = Counter(reference[0] for reference in references)
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= hot_keys.keys()
    for key, (total, estimate) in hot_keys.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])
