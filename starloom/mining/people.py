"""Conformed customer dimension for the retail and shop warehouses, with an account bridge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

DIM_PERSON = Table(
    "dim_person",
    dict(
        person_key="string",
        cluster_id="string",
        first_name="string",
        last_name="string",
        city="string",
        retail_accounts="bigint",
        shop_accounts="bigint",
    ),
    grain=("cluster_id",),
)
BRIDGE_TABLE = "bridge_account_person"

_CHANNELS = ("retail", "shop")


def store_people(
    warehouse: Warehouse,
    clusters: DataFrame,
    retail_customers: DataFrame,
    shop_customers: DataFrame,
) -> None:
    """Rebuild `DIM_PERSON`, with one row per cluster from `cluster_by_contact`, and `BRIDGE_TABLE`.

    Name and city come from the cluster's first retail row, falling back to its shop customer with
    the lowest id.
    """
    clusters = materialize(clusters)
    retail = retail_customers.selectExpr(
        "'retail:' || customerid AS account",
        "row_label",
        "firstname AS first_name",
        "lastname AS last_name",
        "city",
    )
    shop = shop_customers.withColumn(
        "account", F.expr("'shop:' || string(customer_id)")
    )
    accounts = lookup(union_by_name([retail, shop]), clusters, ["account"], how="inner")
    order_by = [F.asc_nulls_last("row_label"), "customer_id", "first_name", "last_name"]
    count_exprs = (
        f"count_if(account LIKE '{channel}:%') AS {channel}_accounts"
        for channel in _CHANNELS
    )
    people = clusters.groupBy("cluster_id").agg(*map(F.expr, count_exprs))
    people = lookup(
        people, keep_first(accounts, ["cluster_id"], order_by), ["cluster_id"]
    )
    warehouse.replace(DIM_PERSON.name, DIM_PERSON.keyed(people))
    person_key = DIM_PERSON.derive_key().alias(DIM_PERSON.key)
    warehouse.replace(BRIDGE_TABLE, clusters.select("account", person_key))


def sales_by_person(
    warehouse: Warehouse, retail: DataFrame, shop: DataFrame
) -> DataFrame:
    """Return each stored person with per-channel row counts and sales, and first and last sale date.

    `retail` holds the star schema's sales and `shop` the junction rows. The shop's placeholder
    customer (id 0) is excluded.
    """
    retail = retail.selectExpr(
        "'retail:' || customer_id AS account",
        "1 AS retail_rows",
        "sales AS retail_sales",
        "transaction_date AS day",
    )
    shop = shop.filter("customer_id != 0").selectExpr(
        "'shop:' || string(customer_id) AS account",
        "1 AS shop_rows",
        "total_sale AS shop_sales",
        "sale_date AS day",
    )
    sum_columns = [
        f"{channel}_{metric}" for metric in ("rows", "sales") for channel in _CHANNELS
    ]
    aggregates = (
        *(sum_or_zero(name).alias(name) for name in sum_columns),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    sales = union_by_name([retail, shop]).selectExpr(
        "*", "day AS first_date", "day AS last_date"
    )
    by_account = lookup(
        sales.groupBy("account").agg(*aggregates),
        warehouse.read(BRIDGE_TABLE),
        ["account"],
    )
    by_person = by_account.groupBy(DIM_PERSON.key).agg(*aggregates)
    return lookup(warehouse.read(DIM_PERSON.name), by_person, [DIM_PERSON.key]).fillna(
        0, sum_columns
    )
