"""Reconcile fact tables against their source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import month_start
from starloom.operators.joins import lookup
from starloom.operators.reshape import union_by_name
from starloom.plans import retail


def reconcile_months(transactions: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare source and star `fact` totals per source month, counting null keys and amounts."""
    source = retail.normalize_transactions(transactions)
    source = source.groupBy(month_start("transaction_time").alias("month_start")).agg(
        F.count("*").alias("source_rows"),
        sum_or_zero("quantity").alias("source_quantity"),
    )
    fact_totals = fact.groupBy(
        month_start("transaction_date").alias("month_start")
    ).agg(
        F.count("*").alias("fact_rows"),
        sum_or_zero("quantity").alias("fact_quantity"),
        F.count_if(F.isnull("customer_key")).alias("no_customer"),
        F.count_if(F.isnull("product_key")).alias("no_product"),
        F.count_if(F.isnull("sales")).alias("no_sales"),
        sum_or_zero("sales").alias("sales"),
    )
    monthly_totals = lookup(
        source, fact_totals, ["month_start"], match_nulls=True
    ).fillna(0)
    return monthly_totals.selectExpr(
        *source.columns,
        "fact_rows",
        "fact_quantity",
        "source_rows - fact_rows AS dropped_rows",
        "no_customer",
        "no_product",
        "no_sales",
        "sales",
    )


def reconcile_carts(
    cart_lines: DataFrame, products: DataFrame, sale_lines: DataFrame
) -> DataFrame:
    """Find carts whose line count or quantity differs between the cleaned source and junction fact.

    Lines are dropped if their product is unknown, deduplicated if identical, and fanned out if
    their product or user has several distinct rows.
    """
    known_products = products.selectExpr("id AS productid", "true AS known").distinct()
    source = lookup(cart_lines, known_products, ["productid"]).selectExpr(
        "id AS sales_id",
        "1 AS source_lines",
        "quantity AS source_quantity",
        "int(known IS NULL) AS unknown_product_lines",
    )
    facts = sale_lines.selectExpr(
        "sales_id", "1 AS fact_rows", "quantity AS fact_quantity"
    )
    combined = union_by_name([source, facts])
    totals = combined.groupBy("sales_id").agg(
        *(sum_or_zero(name).alias(name) for name in combined.columns[1:])
    )
    return totals.filter(
        "source_lines != fact_rows OR source_quantity != fact_quantity"
    )
