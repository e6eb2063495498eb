"""Streaming loads for the shop warehouse: nested carts and raw JSON lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.ingest import json_landing
from starloom.operators.joins import lookup
from starloom.operators.merge import Precedence, insert_missing, upsert
from starloom.plans import junction, shop
from starloom.plans.junction import DIM_DATE, FACT_SALE, FACT_SALE_PRODUCT
from starloom.plans.loading import Load, Mode
from starloom.plans.shop import Sides
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import start

# Staging tables for the cleaned, masked products and users that streamed carts are joined to.
PRODUCTS_STAGING_TABLE = "stg_products"
USERS_STAGING_TABLE = "stg_users"

# Denormalize the sale ID onto streamed junction rows so each batch can skip older files.
_SALE_ID = {"sales_id": "bigint"}


def load_master_data(
    warehouse: Warehouse, products_df: DataFrame, users_df: DataFrame
) -> None:
    """Stage products and users for `start_cart_stream` and load their dimensions.

    On a loaded warehouse this only adds dimension members, so it can be rerun with newer exports.
    """
    targets = (*junction.DIMENSIONS, FACT_SALE.by_month(), FACT_SALE_PRODUCT)
    mode = Mode.APPEND if warehouse.exists(FACT_SALE.name) else Mode.CREATE
    load = Load.begin(
        warehouse,
        mode,
        staging=[PRODUCTS_STAGING_TABLE, USERS_STAGING_TABLE],
        targets=targets,
    )

    def load_products() -> None:
        prepared_df = shop.prepare_product_side(shop.clean_products(products_df))
        staged_df = load.stage(
            PRODUCTS_STAGING_TABLE, lambda: shop.tidy(prepared_df).distinct()
        )
        junction.load_dimensions(load, staged_df, junction.DIM_PRODUCT)

    def load_users() -> None:
        prepared_df = shop.prepare_user_side(shop.clean_users(users_df))
        customers_df = shop.get_users_with_placeholder(
            load.stage(USERS_STAGING_TABLE, lambda: shop.tidy(prepared_df).distinct())
        )
        junction.load_dimensions(
            load, customers_df, junction.DIM_CITY, junction.DIM_CUSTOMER
        )

    run_concurrently(warehouse.spark, load_products, load_users)


def start_cart_stream(
    warehouse: Warehouse, carts_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream carts into the date dimension, sale headers and junction table, in that order.

    Previously loaded lines are skipped, even if their product or user has since changed. A cart
    with an existing ID and customer adds its lines to the existing header, which keeps the earlier
    of the two dates.
    """
    header_table = warehouse.layout(FACT_SALE)
    junction_table = replace(
        FACT_SALE_PRODUCT.with_columns(**_SALE_ID), rising="sales_id"
    )
    warehouse.add_columns(junction_table.name, _SALE_ID)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_lines_df = junction.filter_unloaded_lines(
            warehouse, shop.prepare_line_side(shop.clean_cart_lines(batch_df))
        )
        join_inputs = Sides(
            warehouse.read(PRODUCTS_STAGING_TABLE),
            materialize(new_lines_df),
            warehouse.read(USERS_STAGING_TABLE),
        )
        cleaned_inputs = replace(
            join_inputs, lines=shop.tidy(join_inputs.lines).distinct()
        )
        staged_df = materialize(shop.build_final_sales(cleaned_inputs))
        insert_missing(warehouse, DIM_DATE, junction.dim_date(staged_df))

        header_table_with_date = header_table.with_columns(sale_date="date")
        headers_df = junction.fact_sale(
            junction.build_sale_headers(staged_df), header_table_with_date
        )
        dates_df = warehouse.read(DIM_DATE.name)
        existing_df = lookup(
            warehouse.read(header_table.name), dates_df, ["date_key"], ["sale_date"]
        )
        upsert(
            warehouse,
            header_table,
            headers_df,
            Precedence(("sale_date",), lowest_wins=True),
            existing_df,
        )
        insert_missing(
            warehouse,
            junction_table,
            junction.fact_sale_product(staged_df, junction_table),
        )
        warehouse.append(
            junction.LOADED_LINES, junction.get_loadable_lines(join_inputs)
        )

    return start(warehouse, header_table.name, carts_df, process_batch, every)


def start_json_lines_stream(
    warehouse: Warehouse, lines_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream JSON records into each feed's raw table, quarantining invalid lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        json_landing.land(warehouse, batch_df)

    return start(warehouse, "json_landing", lines_df, process_batch, every)
