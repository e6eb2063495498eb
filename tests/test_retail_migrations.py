from dataclasses import replace
from datetime import date, datetime

import pytest

from starloom.definitions import build_definition_sql
from starloom.plans import previews, retail, snowflake, star
from starloom.plans.loading import Load, StepFailed
from starloom.sources.extracts import RetailExtracts, RetailFiles
from starloom.sources.warehouse import TableExistsError
from tests.samples import (
    CUSTOMERS_CSV,
    PRODUCTS_CSV,
    TRANSACTION_HEADER,
    TRANSACTIONS_CSV,
    write_retail_files,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def test_star_from_csv(warehouse, tmp_path):
    star.migrate(write_retail_files(tmp_path), warehouse)
    assert collect_sorted_rows(
        warehouse.read("dim_product"), "product_name", "price"
    ) == [
        ("Kettle", 20.0),
        ("Lamp", 7.5),
        ("Lamp XL", 9.0),
    ]
    customers = collect_sorted_rows(
        warehouse.read("dim_customer"), "email", "phone_number", "age"
    )
    assert customers[:2] == [
        ("ana@example.com", "0101", 34),
        ("bo@example.com", "0102", 41),
    ]
    sales_df = star.read_sales(warehouse)
    assert collect_sorted_rows(
        sales_df, "transaction_id", "transaction_date", "sales", "city", "product_id"
    ) == [
        ("X1", date(2024, 1, 6), 40.0, "Porto", "P1"),
        ("X2", date(2024, 1, 6), 30.0, "London", "P2"),
        ("X3", date(2024, 6, 30), None, "London", None),
        ("X4", date(2024, 7, 1), 60.0, None, "P1"),
    ]


def test_snowflake_from_csv(warehouse, tmp_path):
    snowflake.migrate(write_retail_files(tmp_path), warehouse)
    assert collect_sorted_rows(
        snowflake.read_cities(warehouse), "city", "linked_country"
    ) == [
        (None, None),
        ("London", "Canada"),
        ("London", "UK"),
        ("Porto", "Portugal"),
    ]
    sales_df = snowflake.read_sales(warehouse)
    assert collect_sorted_rows(
        sales_df, "transaction_date", "is_weekend", "half_year", "country"
    ) == [
        (datetime(2024, 1, 6, 10), True, 1, "Portugal"),
        (datetime(2024, 1, 6, 18, 30), True, 1, "UK"),
        (datetime(2024, 6, 30, 23, 59, 59), True, 1, "Canada"),
        (datetime(2024, 7, 1), False, 2, None),
    ]


@pytest.mark.parametrize(
    "model, preview",
    [(star, previews.star_sales), (snowflake, previews.snowflake_sales)],
)
def test_stored_sales_match_sql_definition_and_preview(
    spark, warehouse, awkward_dir, model, preview
):
    model.load_extracts(RetailExtracts.read(spark, awkward_dir), warehouse)
    sales_df = model.read_sales(warehouse)
    assert_matches_sql(sales_df, build_definition_sql(preview.__name__), awkward_dir)
    assert collect_sorted_rows(preview(spark, awkward_dir)) == collect_sorted_rows(
        sales_df.drop("transaction_key")
    )


def test_supports_custom_timestamp_format_and_null_values(warehouse, tmp_path):
    transactions_csv = (
        f"{TRANSACTION_HEADER}\n0,X1,C1,P1,10/03/2024 02:30,N/A\n1,X2,C1,P1,N/A,1\n"
    )
    files = write_retail_files(tmp_path, transactions=transactions_csv)
    files = replace(files, time_format="dd/MM/yyyy HH:mm", missing=("N/A",))
    snowflake.migrate(files, warehouse, by_month=True)
    assert collect_sorted_rows(
        snowflake.read_sales(warehouse), "transaction_date", "quantity"
    ) == [
        (None, 1),
        (datetime(2024, 3, 10, 2, 30), None),
    ]


def test_trial_row_limit_applies_before_deduplication(warehouse, tmp_path):
    transactions_csv = f"{TRANSACTION_HEADER}\n9,X3,,,,\n1,X1,,,,\n2,X1,,,,\n3,X2,,,,\n"
    star.migrate(
        write_retail_files(tmp_path, transactions=transactions_csv),
        warehouse,
        trial_rows=3,
    )
    assert collect_sorted_rows(star.read_sales(warehouse), "transaction_id") == [
        ("X1",),
        ("X2",),
    ]


@pytest.mark.parametrize("by_month", [False, True])
def test_second_load_requires_append_or_overwrite_mode(warehouse, tmp_path, by_month):
    star.migrate(write_retail_files(tmp_path / "first"), warehouse, by_month=by_month)
    initial_rows = collect_sorted_rows(star.read_sales(warehouse))
    second_batch = write_retail_files(
        tmp_path / "later",
        customers=CUSTOMERS_CSV.replace("Reis", "Lima"),
        transactions=f"{TRANSACTION_HEADER}\n0,X1,C2,P1,2024-08-01,9\n1,X5,C1,P1,2024-08-01,1\n",
    )
    with pytest.raises(
        TableExistsError, match="raw_stg_dim_customer.*fact_transaction"
    ):
        star.migrate(second_batch, warehouse)

    star.migrate(second_batch, warehouse, "append")
    sales_df = star.read_sales(warehouse)
    assert (
        collect_sorted_rows(sales_df.filter("transaction_id != 'X5'")) == initial_rows
    )
    assert collect_sorted_rows(
        sales_df.filter("transaction_id = 'X5'"), "last_name"
    ) == [("Reis",)]
    assert warehouse.read("dim_customer").count() == 5

    star.migrate(second_batch, warehouse, "overwrite")
    sales_df = star.read_sales(warehouse)
    assert collect_sorted_rows(sales_df, "transaction_id", "last_name") == [
        ("X1", "Hale"),
        ("X5", "Lima"),
    ]


def test_duplicate_row_labels_across_files_yield_one_primary_dimension_row(
    warehouse, tmp_path
):
    write_retail_files(tmp_path / "a")
    write_retail_files(
        tmp_path / "b",
        products=PRODUCTS_CSV.replace("Kettle,Home,20", "Boiler,Home,99"),
        transactions=TRANSACTIONS_CSV.replace(":00,2", ":00,7"),
    )
    paths = (f"{tmp_path}/*/{name}.csv" for name in ("customers", "products", "sales"))
    star.migrate(RetailFiles(*paths), warehouse)
    sales = collect_sorted_rows(star.read_sales(warehouse), "transaction_id", "sales")
    assert sales == [("X1", 40.0), ("X2", 30.0), ("X3", None), ("X4", 60.0)]


def test_failed_step_blocks_subsequent_steps(warehouse):
    load = Load.begin(warehouse)
    for step_name, write_fn in (
        ("first", lambda: 1 // 0),
        ("second", lambda: pytest.fail("started")),
    ):
        with pytest.raises(StepFailed, match="Step first failed"):
            load.step(step_name, write_fn)


def test_staging_stops_at_the_first_missing_file(warehouse, tmp_path):
    files = replace(write_retail_files(tmp_path), products=str(tmp_path / "absent.csv"))
    with pytest.raises(StepFailed) as exc_info:
        star.migrate(files, warehouse)
    assert exc_info.value.step == retail.RAW_PRODUCTS
    assert [warehouse.exists(name) for name in retail.RAW_TABLES] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("model", [star, snowflake])
def test_invalid_timestamp_fails_load_even_in_dropped_duplicate(
    warehouse, tmp_path, model
):
    files = write_retail_files(
        tmp_path, transactions=TRANSACTIONS_CSV + "5,X1,C1,P1,yesterday,1\n"
    )
    with pytest.raises(StepFailed, match="Unreadable timestamp: yesterday"):
        model.migrate(files, warehouse)
    assert not warehouse.is_filled("fact_transaction")


def test_direct_load_fails_if_fact_table_exists(spark, warehouse, awkward_dir):
    warehouse.define(star.FACT)
    with pytest.raises(TableExistsError):
        star.load_direct(RetailExtracts.read(spark, awkward_dir), warehouse)
