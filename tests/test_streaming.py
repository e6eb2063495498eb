"""Streaming tests that feed rows in random order over three micro-batches, with one mid-batch failure."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starloom.definitions import build_definition_sql
from starloom.plans import retail, snowflake
from starloom.plans.loading import Load
from starloom.sources.extracts import SCHEMAS, read_extract
from starloom.streaming import retail as retail_streams
from starloom.streaming.batches import read_stream
from tests.awkward import make_edge_case_extracts
from tests.samples import write_retail_files
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    reopen_warehouse,
    collect_sorted_rows,
    run_sql,
    with_failing_writes,
)


@pytest.fixture
def stream(spark, warehouse, tmp_path):
    def run_with_restart(start_query, extract_name: str, failing_table: str) -> None:
        rows = make_edge_case_extracts()[extract_name]
        random.Random(0).shuffle(rows)
        for part in range(3):
            batch_table = create_arrow_table(SCHEMAS[extract_name], rows[part::3])
            pq.write_table(batch_table, tmp_path / f"{part}.parquet")
        source_df = read_stream(spark, extract_name, str(tmp_path), files_per_batch=1)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            start_query(
                with_failing_writes(warehouse, failing_table, after_writes=1), source_df
            ).awaitTermination()
        start_query(reopen_warehouse(warehouse), source_df).awaitTermination()

    return run_with_restart


@pytest.fixture
def load(spark, warehouse, awkward_dir) -> Load:
    """Return a load with the retail product dimension already written."""
    load = Load.begin(warehouse, targets=snowflake.DIMENSIONS)
    retail.load_dim_product(load, read_extract(spark, awkward_dir, "retail_products"))
    return load


def test_streamed_transactions_match_batch_migration(
    spark, warehouse, load, stream, awkward_dir
):
    snowflake.load_customers(load, read_extract(spark, awkward_dir, "retail_customers"))
    stream(
        retail_streams.follow_transactions, "retail_transactions", "fact_transaction"
    )
    assert_matches_sql(
        snowflake.read_sales(warehouse),
        build_definition_sql("snowflake_sales"),
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.read("dim_date"),
        build_definition_sql("snowflake_dim_date"),
        awkward_dir,
    )


def test_out_of_order_product_updates_keep_latest_version(
    warehouse, load, stream, awkward_dir
):
    grain = ("product_id", "product_name")
    before_df = warehouse.read("dim_product")
    original_keys = set(collect_sorted_rows(before_df, "product_key", *grain))
    expected = {
        row[:2]: (*row, None, None)
        for row in collect_sorted_rows(before_df, *grain, "category", "price")
    }
    _, changes = run_sql(build_definition_sql("product_changes"), awkward_dir)
    for update_id, changed_at, *attributes in sorted(
        changes, key=lambda change: change[1::-1]
    ):
        expected[tuple(attributes[:2])] = (*attributes, update_id, changed_at)

    stream(
        retail_streams.follow_product_changes, "retail_product_updates", "dim_product"
    )
    after_df = warehouse.read("dim_product")
    assert_same_rows(
        collect_sorted_rows(after_df.drop("product_key", "is_primary")),
        expected.values(),
    )
    assert original_keys < set(collect_sorted_rows(after_df, "product_key", *grain))
    primary_ids = collect_sorted_rows(after_df.filter("is_primary"), "product_id")
    assert primary_ids == collect_sorted_rows(after_df.select("product_id").distinct())


def test_daily_totals_count_each_distinct_row_once(
    warehouse, load, stream, awkward_dir
):
    _, rows = run_sql(
        f"""SELECT transaction_date, category, l.quantity, sales
            FROM ({build_definition_sql("linked_transactions")}) l
            JOIN retail_transactions t USING (row_label)
            QUALIFY row_label = min(row_label) OVER (
                PARTITION BY transactionid, t.customerid, t.productid, timestamp, t.quantity
            )""",
        awkward_dir,
    )
    totals = defaultdict(lambda: (0, 0, 0.0))
    for day, category, quantity, sales in rows:
        count, units, amount = totals[day, category]
        totals[day, category] = (
            count + 1,
            units + (quantity or 0),
            amount + (sales or 0),
        )

    stream(
        retail_streams.follow_daily_sales, "retail_transactions", "daily_category_sales"
    )
    actual_df = warehouse.read("daily_category_sales").drop("total_key", "last_batch")
    assert_same_rows(
        collect_sorted_rows(actual_df),
        (group_key + metrics for group_key, metrics in totals.items()),
    )


def test_replayed_batch_is_not_double_counted(spark, warehouse, load):
    for batch_id in (0, 0, 1, 1):
        rows = [(batch_id, f"T{batch_id}", None, None, "2024-01-01", 2)]
        retail_streams.add_daily_sales(
            warehouse, create_dataframe(spark, "retail_transactions", rows), batch_id
        )
    assert collect_sorted_rows(
        warehouse.read("daily_category_sales"), "row_count", "quantity"
    ) == [(2, 4)]
