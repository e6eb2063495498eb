"""Check that query plans retain the optimizations needed for large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup, update_from
from starloom.operators.merge import find_new_rows
from starloom.plans import previews, shop
from starloom.plans.shop import Sides
from starloom.reports import queries as reports
from starloom.sources.extracts import ShopExtracts
from tests.support import NO_COALESCE_CONF, settings

# Simulate large tables: disable auto-broadcast joins and lower the AQE skew threshold to a few KB.
LARGE_SCALE_CONF = NO_COALESCE_CONF | {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


def get_executed_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.collect()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> DataFrame:
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("join", [lookup, update_from])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, skewed, capsys, join
):
    source_df = skewed.groupBy("key").agg(F.max("id").alias("value"))
    target_df = (
        skewed.withColumn("value", F.col("id")) if join is update_from else skewed
    )
    with settings(spark, LARGE_SCALE_CONF):
        result_df = (
            join(target_df, source_df, ["key"], ["value"])
            .groupBy("key")
            .sum("id", "value")
        )
        assert "skew=true" in get_executed_plan(result_df, capsys)


def test_skew_join_applies_to_nested_lookup(spark, skewed, capsys):
    keys_df = spark.range(30_000).toDF("key")
    source_df = lookup(keys_df, keys_df.withColumn("value", F.col("key")), ["key"])
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            lookup(skewed, source_df, ["key"]), capsys
        )


def test_keep_first_applies_partial_group_limit_before_shuffle(skewed, capsys):
    plan = get_executed_plan(keep_first(skewed, ["key"], ["id"]), capsys)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_combined_staging_uses_skew_join_for_hot_user_id(spark, medium_dir, capsys):
    extracts = ShopExtracts.read(spark, medium_dir)
    carts_df = extracts.carts.withColumn(
        "userid", F.expr("if(id % 2 = 0, 1, userid)")
    ).repartition(8)
    with settings(spark, LARGE_SCALE_CONF):
        join_inputs = Sides.of(
            ShopExtracts(extracts.products, carts_df, extracts.users)
        )
        plan = get_executed_plan(
            shop.build_combined_staging(join_inputs).select("sales_id", "city"), capsys
        )
    assert re.search(r"skew=true\) \[coalesce\(userid", plan)
    assert "FullOuter" not in plan


def test_report_prunes_unused_columns(spark, small_dir, capsys):
    plan = get_executed_plan(
        reports.sales_by_demographic(spark, small_dir), capsys, "formatted"
    )
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    assert (
        "gender" in read_schemas
        and "address" not in read_schemas
        and "productname" not in read_schemas
    )


def test_previews_avoid_python_udfs_and_nested_loop_joins(spark, small_dir, capsys):
    for preview in (previews.star_sales, previews.snowflake_sales, previews.sale_lines):
        plan = get_executed_plan(preview(spark, small_dir), capsys)
        assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_merge_pushes_down_batch_key_range_to_target_scan(spark, warehouse, capsys):
    warehouse.create("numbers", spark.range(1_000))
    new_rows_df = find_new_rows(
        warehouse, "numbers", spark.range(990, 1_010), ["id"], rising="id"
    )
    plan = get_executed_plan(new_rows_df, capsys, "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,.*LessThanOrEqual\(id,", plan
    )
