"""Run data quality checks on a directory of extracts.

Each check takes a SparkSession and the directory containing the Parquet copies of the extracts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.reshape import flatten, union_by_name
from starloom.plans import junction, previews, shop, snowflake, star
from starloom.plans.shop import Sides
from starloom.quality import cleaning, extracts, reconciliation
from starloom.sources.extracts import RetailExtracts, ShopExtracts, read_extract
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse


def grain_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in each master extract."""
    read = partial(read_extract, spark, data_dir)
    name_columns = ["firstname", "lastname"]
    masters = {
        "retail_customers": (read("retail_customers"), "customerid", name_columns),
        "retail_products": (read("retail_products"), "productid", ["productname"]),
        "shop_products": (flatten(read("shop_products"), "rating"), "id", ["title"]),
        "shop_users": (shop.clean_users(read("shop_users")), "id", name_columns),
    }
    reports = {
        name: extracts.find_duplicate_ids(*master) for name, master in masters.items()
    }
    return _union_with_labels(reports, "table_name")


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer, user and product ids referenced by sales but missing from master extracts."""
    read = partial(read_extract, spark, data_dir)
    master_ids = {
        "transaction_customer": read("retail_customers").select("customerid"),
        "transaction_product": read("retail_products").select("productid"),
        "cart_user": read("shop_users").select("id"),
        "cart_product": read("shop_products").select("id"),
    }
    references = extracts.mentioned_ids(read("retail_transactions"), read("shop_carts"))
    reports = {
        name: extracts.find_orphan_references(df, master_ids[name])
        for name, df in references.items()
    }
    return _union_with_labels(reports, "reference_name")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer, user and product ids found in at least 1% of sales, with estimated counts."""
    read = partial(read_extract, spark, data_dir)
    references = extracts.mentioned_ids(read("retail_transactions"), read("shop_carts"))
    string_ids = {name: df.selectExpr("string(id)") for name, df in references.items()}
    return extracts.find_hot_keys(_union_with_labels(string_ids, "key_name"))


def dropped_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions that a fact load drops and how they differ from the kept row."""
    return extracts.find_dropped_transactions(
        read_extract(spark, data_dir, "retail_transactions")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving transactions to size the lookback window for incremental loads."""
    return extracts.profile_late_arrivals(
        read_extract(spark, data_dir, "retail_transactions")
    )


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the star schema's fact table against its source by month."""
    source = RetailExtracts.read(spark, data_dir)
    return reconciliation.reconcile_months(
        source.transactions, star.preview_links(source)
    )


def cart_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales whose lines are dropped, merged or duplicated in the junction fact table."""
    source = ShopExtracts.read(spark, data_dir)
    sale_lines = junction.get_staged_sales(
        shop.build_final_sales(previews.read_clean_shop_sides(spark, data_dir))
    )
    cart_lines = shop.clean_cart_lines(source.carts)
    return reconciliation.reconcile_carts(cart_lines, source.products, sale_lines)


def default_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed casts and default fills for each shop staging column."""
    return cleaning.count_default_fills(Sides.of(ShopExtracts.read(spark, data_dir)))


def masking_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose password or phone number appears unmasked in another column."""
    staged = shop.get_staged_customers(previews.read_clean_shop_sides(spark, data_dir))
    customers = materialize(junction.members(staged, junction.DIM_CUSTOMER))
    return cleaning.find_masking_leaks(
        read_extract(spark, data_dir, "shop_users"), customers
    )


def _union_with_labels(reports: dict[str, DataFrame], label_column: str) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in reports.items()
    )
