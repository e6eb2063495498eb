"""Shop reports by product, city and basket.

`lines` is the output of `read_sale_lines` or `preview_sale_lines` for the junction warehouse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import min_nulls_first, month_start
from starloom.operators.joins import lookup
from starloom.operators.ordered import (
    assign_range_blocks,
    sum_before,
    with_block_running_aggregates,
)
from starloom.plans.junction import CUSTOMER_GRAIN, PRODUCT_GRAIN, SALE_GRAIN


def sell_through(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales for every product in the dimension, with zeros for unsold products."""
    product_sales = lines.groupBy(*PRODUCT_GRAIN).agg(
        F.lit(True).alias("sold"),
        F.count_distinct("sales_id").alias("sale_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("total_sale").alias("total_sale"),
        F.max("sale_date").alias("last_sale_date"),
    )
    product_attributes = products.select(*PRODUCT_GRAIN, "category", "rating")
    return (
        lookup(product_attributes, product_sales, PRODUCT_GRAIN).fillna(0).fillna(False)
    )


def stock_run_out(lines: DataFrame) -> DataFrame:
    """Return the stock, units sold and stockout date for each sold product.

    The stockout date is the first date on which cumulative units sold reach the stock.
    """
    dated_lines = lines.filter("sale_date IS NOT NULL")
    daily_totals = dated_lines.groupBy(*PRODUCT_GRAIN, "sale_date").agg(
        F.max("stock").alias("stock"), F.sum("quantity").alias("quantity")
    )
    # The windows run over daily totals, so best-selling products don't skew the partitions.
    window = Window.partitionBy(*PRODUCT_GRAIN)
    is_sold_out = F.sum("quantity").over(window.orderBy("sale_date")) >= F.max(
        "stock"
    ).over(window)
    return (
        daily_totals.withColumn("reached", is_sold_out)
        .groupBy(*PRODUCT_GRAIN)
        .agg(
            F.max("stock").alias("stock"),
            F.sum("quantity").alias("quantity"),
            (F.max("stock") - F.sum("quantity")).alias("remaining"),
            F.expr("min(sale_date) FILTER (WHERE reached) AS run_out_date"),
        )
    )


def buyer_coverage(
    cities: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute customer counts, buyer counts and sales totals for every city in the dimension."""
    customer_sales = lines.groupBy(*CUSTOMER_GRAIN).agg(
        F.count_distinct("sales_id").alias("sale_count"),
        F.sum("total_sale").alias("total_sale"),
    )
    city_totals = lookup(customers, customer_sales, CUSTOMER_GRAIN).groupBy("city_key")
    city_totals = city_totals.agg(
        F.count("*").alias("customers"),
        F.count("sale_count").alias("buyers"),
        F.count_if(F.isnull("sale_count")).alias("idle_customers"),
        sum_or_zero("sale_count").alias("sale_count"),
        sum_or_zero("total_sale").alias("total_sale"),
    )
    return lookup(cities, city_totals, ["city_key"]).drop("city_key").fillna(0)


def basket_summary(lines: DataFrame) -> DataFrame:
    """Compute basket count, mean products per basket, and mean and median basket value per month.

    The median is exact. It uses a distributed running count over the sorted values, because the
    built-in aggregate would hold a whole month in one task. Each basket uses its earliest date,
    like its sale header, so `lines` can also be the output of `get_staged_sales`.
    """
    baskets = lines.groupBy(*SALE_GRAIN).agg(
        min_nulls_first("sale_date"),
        F.count_distinct("product_id").alias("size"),
        F.sum("total_sale").alias("value"),
    )
    baskets = baskets.withColumn("month_start", month_start("sale_date"))
    window_columns = (["month_start"], ["value", *SALE_GRAIN])
    baskets = assign_range_blocks(baskets, *window_columns)
    monthly_stats = baskets.groupBy("month_start").agg(
        F.count("*").alias("baskets"),
        F.expr("count_if(size = 1) AS single_product_baskets"),
        F.avg("size").alias("mean_size"),
        F.avg("value").alias("mean_value"),
    )
    ranked = with_block_running_aggregates(
        baskets, *window_columns, below=sum_before(F.lit(1))
    )
    ranked = lookup(ranked, monthly_stats, ["month_start"], match_nulls=True)
    median_rows = ranked.filter("below IN ((baskets - 1) DIV 2, baskets DIV 2)")
    return median_rows.groupBy(*monthly_stats.columns).agg(
        F.avg("value").alias("median_value")
    )
