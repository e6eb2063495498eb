"""Load a scratch warehouse, apply incremental updates and return the result.

Every function takes a Spark session and the folder containing the Parquet copies of the extracts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starloom.maintenance import customers, erasure, facts
from starloom.operators.joins import lookup
from starloom.operators.sieve import bloom_lookup
from starloom.plans import junction, retail, shop, snowflake, star
from starloom.plans.loading import Load
from starloom.plans.shop import Sides
from starloom.session import run_concurrently
from starloom.sources.extracts import RetailExtracts, ShopExtracts, read_extract
from starloom.sources.warehouse import Warehouse


def customer_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer changes into the star schema and return each member with its merge action."""
    warehouse = Warehouse.scratch(spark)
    load = Load.begin(warehouse, targets=[star.DIM_CUSTOMER])
    before = star.load_dim_customer(
        load, read_extract(spark, data_dir, "retail_customers")
    )
    customers.merge_changes(
        warehouse, read_extract(spark, data_dir, "retail_customer_updates")
    )
    return customers.classify_merge_actions(
        before, warehouse.read(star.DIM_CUSTOMER.name)
    )


def snowflake_geography_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city with an `is_new` flag and its customer counts before and after the merge."""
    warehouse = Warehouse.scratch(spark)
    snowflake.load_customer_extract(
        read_extract(spark, data_dir, "retail_customers"), warehouse
    )
    snapshots = {"customers_before": warehouse.read(snowflake.DIM_CUSTOMER.name)}
    updates = read_extract(spark, data_dir, "retail_customer_updates")
    new_cities = customers.merge_geography(warehouse, updates)
    snapshots["customers_after"] = warehouse.read(snowflake.DIM_CUSTOMER.name)

    is_new = F.lit(True).alias("is_new")
    cities = lookup(
        snowflake.read_cities(warehouse), new_cities, ["city_key"], [is_new]
    )
    for name, members in snapshots.items():
        counts = members.groupBy("city_key").agg(F.count("*").alias(name))
        cities = lookup(cities, counts, ["city_key"])
    cities = cities.fillna({"is_new": False, **dict.fromkeys(snapshots, 0)})
    return cities.drop("city_key", "country_key")


def customer_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each retail customer."""
    warehouse = Warehouse.scratch(spark)
    customers.store_history(
        warehouse,
        read_extract(spark, data_dir, "retail_customers"),
        read_extract(spark, data_dir, "retail_customer_updates"),
    )
    return warehouse.read(customers.CUSTOMER_HISTORY.name)


def fact_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the price in effect at transaction time."""
    return facts.price_as_of(
        read_extract(spark, data_dir, "retail_transactions"),
        read_extract(spark, data_dir, "retail_products"),
        read_extract(spark, data_dir, "retail_product_updates"),
    )


def fact_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the customer's name and location at transaction time."""
    transactions = read_extract(spark, data_dir, "retail_transactions")
    return facts.customer_as_of(transactions, customer_dim_history(spark, data_dir))


def late_member_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving customers and products and return the facts that had missing keys."""
    warehouse = Warehouse.scratch(spark)
    extracts = RetailExtracts.read(spark, data_dir)
    star.load_extracts(extracts, warehouse)
    facts.add_late_members(
        warehouse,
        read_extract(spark, data_dir, "retail_customer_updates"),
        read_extract(spark, data_dir, "retail_product_updates"),
    )
    repair_results = facts.repair_links(warehouse, extracts.transactions)
    flags = ["customer_repaired", "product_repaired"]
    stored_facts = warehouse.read(star.FACT.name)
    stored_facts = bloom_lookup(
        stored_facts, repair_results, [star.FACT.key], flags, how="inner"
    )
    return star.with_dimension_attributes(warehouse, stored_facts).select(
        "transaction_id",
        *flags,
        "customer_id",
        "last_name",
        "product_id",
        "product_name",
        "transaction_price",
        "sales",
    )


def inactive_customer_erasure(
    spark: SparkSession, data_dir: str, inactive_days: int = 365
) -> DataFrame:
    """Mask the PII of inactive customers and return the customer dimension with audit columns."""
    warehouse = Warehouse.scratch(spark)
    extracts = RetailExtracts.read(spark, data_dir)
    warehouse.create(retail.RAW_CUSTOMERS, extracts.customers)
    star.load_extracts(extracts, warehouse)
    return erasure.audit_erasure(
        warehouse, erasure.erase_inactive(warehouse, inactive_days).active_ids
    )
