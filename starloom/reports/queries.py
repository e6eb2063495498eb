"""Compute reports directly from the extracts, with the same results as the loaded warehouses.

Each function takes a SparkSession and the directory containing the Parquet copies of the extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import junction, previews
from starloom.plans.shop import (
    build_final_sales,
    get_staged_customers,
    get_staged_products,
)
from starloom.reports import customers, sales, shop
from starloom.sources.scratch import materialize


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up retail sales from city to country to grand total."""
    return sales.by_geography(previews.snowflake_sales(spark, data_dir))


def sales_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up retail sales from month to year, split by weekend and weekday."""
    return sales.by_calendar(previews.snowflake_product_sales(spark, data_dir))


def sales_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retail sales for every combination of gender, age band and category."""
    return sales.by_demographic(previews.star_sales(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and year."""
    return sales.top_products(previews.snowflake_sales(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly sales month over month and year over year."""
    return sales.monthly_trend(previews.star_product_sales(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per country and month, with rollups."""
    return sales.estimate_distinct_buyers(previews.snowflake_sales(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles per category and year."""
    return sales.estimate_quantiles(previews.snowflake_product_sales(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each retail customer."""
    return customers.value(previews.star_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    return customers.cohort_retention(previews.star_sales(spark, data_dir))


def product_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every shop product, including unsold products."""
    sides = previews.read_clean_shop_sides(spark, data_dir)
    products = junction.dim_product(get_staged_products(sides))
    return shop.sell_through(
        products, junction.preview_sale_lines(build_final_sales(sides))
    )


def stock_run_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each shop product's cumulative units sold first reached its stock."""
    return shop.stock_run_out(previews.sale_lines(spark, data_dir))


def city_buyer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop customers with and without purchases per city."""
    sides = previews.read_clean_shop_sides(spark, data_dir)
    staged = materialize(get_staged_customers(sides))
    lines = junction.get_staged_sales(build_final_sales(sides))
    return shop.buyer_coverage(
        junction.dim_city(staged), junction.dim_customer(staged), lines
    )


def monthly_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shop basket size and value per month."""
    staged = build_final_sales(previews.read_clean_shop_sides(spark, data_dir))
    return shop.basket_summary(junction.get_staged_sales(staged))
