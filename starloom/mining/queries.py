"""Run the mining jobs on a directory of extracts.

Every function takes a Spark session and the directory containing Parquet copies of the extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.mining import baskets, identity, people
from starloom.plans import junction, previews, shop
from starloom.plans.junction import preview_sold_products
from starloom.sources.extracts import ShopExtracts, read_extract
from starloom.sources.warehouse import Warehouse


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often sold with each shop product."""
    return baskets.find_top_copurchases(
        preview_sold_products(ShopExtracts.read(spark, data_dir))
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10
) -> DataFrame:
    """Return all sets of shop products bought together at least `min_baskets` times."""
    sold_products = preview_sold_products(ShopExtracts.read(spark, data_dir))
    return baskets.find_frequent_itemsets(sold_products, min_baskets)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retail and shop accounts that are transitively linked by a shared email or phone."""
    return identity.cluster_by_contact(_accounts(spark, data_dir))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy-matched accounts that share no email or phone, with the rules that matched."""
    return identity.find_fuzzy_matches(_accounts(spark, data_dir))


def cross_channel_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person across the retail and shop warehouses, with their sales in both."""
    warehouse = Warehouse.scratch(spark)
    shop_sides = previews.read_clean_shop_sides(spark, data_dir)
    people.store_people(
        warehouse,
        customer_identity_clusters(spark, data_dir),
        read_extract(spark, data_dir, "retail_customers"),
        junction.get_customers_with_city(shop.get_staged_customers(shop_sides)),
    )
    shop_sales = junction.preview_sale_lines(shop.build_final_sales(shop_sides))
    return people.sales_by_person(
        warehouse, previews.star_sales(spark, data_dir), shop_sales
    )


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_extract(spark, data_dir, "retail_customers")
    return identity.union_accounts(
        customers, read_extract(spark, data_dir, "shop_users")
    )
