from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from starloom.definitions import build_definition_sql
from starloom.plans import junction, previews, queries, shop
from starloom.plans.loading import AUDIT_TABLE, Load, StepFailed
from starloom.plans.shop import Sides
from starloom.sources.extracts import ShopExtracts
from starloom.sources.warehouse import TableExistsError
from tests.samples import write_shop_files
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
)


def test_warehouse_from_json(warehouse, tmp_path):
    junction.migrate(write_shop_files(tmp_path), warehouse)
    customers_df = junction.read_customers(warehouse)
    assert collect_sorted_rows(
        customers_df, *junction.CUSTOMER_GRAIN, "street", "latitude", "city"
    ) == [
        (0, "Na", "Na", "Na", 0.0, "NA"),
        (1, "Mary-Jane", "O'Neil", "3Rd Ave", 41.15, "porto"),
        (2, "Bo", "Hale", "Elm St", 0.0, "leeds"),
    ]
    lines_df = junction.read_sale_lines(warehouse)
    assert collect_sorted_rows(
        lines_df, "sales_id", "customer_id", "product_name", "stock", "total_sale"
    ) == [
        (1, 1, "Kettle", 120, 40.0),
        (1, 1, "Kettle", 120, 60.0),
        (1, 1, "Lamp", 8, 30.0),
        (2, 0, "Lamp", 8, 7.5),
    ]
    assert dict(
        collect_sorted_rows(warehouse.read(AUDIT_TABLE), "table_name", "row_count")
    ) == {
        "stg_table_final": 7,
        "dim_product": 4,
        "dim_customer": 3,
        "dim_city": 3,
        "dim_date": 4,
        "fact_sale": 2,
        "fact_sale_product": 4,
    }
    parquet_files = Path(urlparse(warehouse.folder.path).path).rglob("*.parquet")
    assert not any(
        "made-up-secret" in str(pq.read_table(path).to_pylist())
        for path in parquet_files
    )

    with pytest.raises(TableExistsError):
        junction.migrate(write_shop_files(tmp_path), warehouse)
    junction.migrate(write_shop_files(tmp_path), warehouse, "append")
    nonempty_writes_df = warehouse.read(AUDIT_TABLE).filter("row_count > 0")
    assert collect_sorted_rows(nonempty_writes_df, "table_name") == [
        (shop.FINAL_STAGING_TABLE,)
    ]


def test_ingest_supports_inferred_fields_and_custom_timestamp_format(
    warehouse, tmp_path
):
    files = replace(
        write_shop_files(tmp_path), detect_schema=True, time_format="yyyy-MM-dd HH:mm"
    )
    cart_json = '{"date":"2024-01-06 10:00","coupon":"A","products":[{"productId":2,"gift":true}]}'
    Path(files.carts).write_text(cart_json)
    clean_df = shop.ingest_feed(Load.begin(warehouse), "carts", files)
    actual = collect_sorted_rows(
        clean_df, "userid", "productid", "date", "coupon", "gift"
    )
    assert actual == [(None, 2, date(2024, 1, 6), "A", True)]
    assert collect_sorted_rows(warehouse.read("sales_data_nested"), "date") == [
        ("2024-01-06 10:00",)
    ]


def test_unmasked_layers_are_stored_when_enabled(warehouse, tmp_path):
    junction.migrate(write_shop_files(tmp_path), warehouse, keep_unmasked=True)
    expected_counts = {
        "sales_data_nested": 5,
        "sales_data_clean": 8,
        shop.COMBINED_STAGING_TABLE: 8,
        shop.FINAL_STAGING_TABLE: 7,
    }
    assert {
        name: warehouse.read(name).count() for name in expected_counts
    } == expected_counts


def test_ingesting_feed_twice_fails(warehouse, tmp_path):
    files = write_shop_files(tmp_path)
    assert shop.ingest_feed(Load.begin(warehouse), "products", files).count() == 3
    with pytest.raises(StepFailed, match="prod_data_nested already exists"):
        shop.ingest_feed(Load.begin(warehouse), "products", files)


def test_invalid_date_fails_clean_table_load(warehouse, tmp_path):
    files = write_shop_files(tmp_path)
    Path(files.carts).write_text('{"id":1,"date":"soon"}')
    with pytest.raises(
        StepFailed, match="(?s)sales_data_clean.*Unreadable timestamp: soon"
    ):
        shop.ingest_feed(Load.begin(warehouse), "carts", files)


def test_clean_tables_match_sql_definitions(spark, awkward_dir):
    extracts = ShopExtracts.read(spark, awkward_dir)
    for clean_fn, raw_df in (
        (shop.clean_products, extracts.products),
        (shop.clean_cart_lines, extracts.carts),
        (shop.clean_users, extracts.users),
    ):
        assert_matches_sql(
            clean_fn(raw_df), build_definition_sql(clean_fn.__name__), awkward_dir
        )


def test_combined_staging_matches_naive_outer_joins(spark, awkward_dir):
    join_inputs = Sides.of(ShopExtracts.read(spark, awkward_dir))
    product_lines_df = join_inputs.lines.join(
        join_inputs.products, "productid", "right"
    )
    expected_df = product_lines_df.join(join_inputs.users, "userid", "full")
    assert collect_sorted_rows(
        shop.build_combined_staging(join_inputs)
    ) == collect_sorted_rows(expected_df, *shop.COMBINED_COLUMNS)


def test_final_staging_matches_cleaned_and_deduplicated_combined_staging(
    spark, awkward_dir
):
    join_inputs = Sides.of(ShopExtracts.read(spark, awkward_dir))
    expected_df = shop.tidy(shop.build_combined_staging(join_inputs)).distinct()
    assert collect_sorted_rows(
        shop.build_final_staging(join_inputs.tidy()), *shop.FINAL_COLUMNS
    ) == collect_sorted_rows(expected_df)


def test_stored_sale_lines_and_surrogate_keys_are_consistent(
    spark, warehouse, awkward_dir
):
    junction.load_extracts(ShopExtracts.read(spark, awkward_dir), warehouse)
    lines_df = junction.read_sale_lines(warehouse)
    assert_matches_sql(
        lines_df.drop("product_sale_key"),
        build_definition_sql("sale_lines"),
        awkward_dir,
    )
    preview_df = previews.sale_lines(spark, awkward_dir)
    assert collect_sorted_rows(lines_df, *junction.LINE_COLUMNS) == collect_sorted_rows(
        preview_df
    )
    purchases_df = junction.preview_purchases(ShopExtracts.read(spark, awkward_dir))
    known_customer_lines_df = lines_df.filter("customer_id != 0")
    assert set(
        collect_sorted_rows(known_customer_lines_df, *purchases_df.columns)
    ) == set(collect_sorted_rows(purchases_df))
    keys = collect_sorted_rows(lines_df, "product_sale_key")
    assert len(set(keys)) == len(keys)

    staging_df = warehouse.read(shop.FINAL_STAGING_TABLE)
    sale_keys_df = (
        staging_df.filter("sale_key IS NOT NULL")
        .select("sale_key", "sales_id")
        .distinct()
    )
    assert collect_sorted_rows(sale_keys_df) == collect_sorted_rows(
        warehouse.read("fact_sale"), "sale_key", "sales_id"
    )
    expected_staging_rows = collect_sorted_rows(staging_df)
    warehouse.replace(shop.FINAL_STAGING_TABLE, staging_df.drop(*junction.STAGING_KEYS))
    junction.backfill_staging_keys(warehouse)
    assert (
        collect_sorted_rows(warehouse.read(shop.FINAL_STAGING_TABLE))
        == expected_staging_rows
    )

    warehouse.append("dim_date", warehouse.read("dim_date"))
    with pytest.raises(Exception, match="Several source rows match"):
        junction.backfill_staging_keys(warehouse)


def test_audit_row_counts_match_sql_definitions(spark, small_dir):
    definition_by_table = {
        shop.FINAL_STAGING_TABLE: "shop_final_staging",
        "fact_sale_product": "sale_lines",
    }
    audit_rows = collect_sorted_rows(queries.junction_load_audit(spark, small_dir))
    assert len(audit_rows) == 1 + len(junction.TARGET_TABLES)
    for table, row_count, seconds in audit_rows:
        _, expected_rows = run_sql(
            build_definition_sql(definition_by_table.get(table, f"junction_{table}")),
            small_dir,
        )
        assert row_count == len(expected_rows) and seconds >= 0
