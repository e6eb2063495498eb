"""Load individual tables into a scratch warehouse and return the stored rows.

Every query takes a Spark session and the directory containing the Parquet copies of the extracts.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.links import join_dimensions
from starloom.operators.sieve import bloom_lookup
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans import junction, previews, retail, shop, snowflake, star
from starloom.plans.loading import AUDIT_TABLE, Load
from starloom.plans.retail import CUSTOMER_GRAIN, IS_PRIMARY
from starloom.plans.shop import Sides
from starloom.sources.extracts import RetailExtracts, ShopExtracts, read_extract
from starloom.sources.files import ROW_LABEL
from starloom.sources.scratch import materialize, ensure_min_partitions
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def retail_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension shared by the star and snowflake schemas."""
    load = _begin_scratch_load(spark, retail.DIM_PRODUCT)
    products = read_extract(spark, data_dir, "retail_products")
    return retail.load_dim_product(load, products).drop(IS_PRIMARY)


def star_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's customer dimension, with denormalized city and country."""
    load = _begin_scratch_load(spark, star.DIM_CUSTOMER)
    customers = read_extract(spark, data_dir, "retail_customers")
    return star.load_dim_customer(load, customers).drop(IS_PRIMARY)


def star_trial_load(
    spark: SparkSession, data_dir: str, row_limit: int = star.TRIAL_ROWS
) -> DataFrame:
    """Run a trial star schema load of the first `row_limit` transactions and return the facts."""
    warehouse = Warehouse.scratch(spark)
    star.load_extracts(
        RetailExtracts.read(spark, data_dir), warehouse, trial_rows=row_limit
    )
    return star.read_sales(warehouse).select(
        *star.MEASURES, "customer_id", "product_id", "product_name"
    )


def star_keyed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged transactions with dimension keys, attributes and a `loaded` flag."""
    warehouse = Warehouse.scratch(spark)
    star.load_through_staging(_read_repartitioned_retail(spark, data_dir), warehouse)
    staged = warehouse.read(retail.RAW_TRANSACTIONS)
    duplicate_ids = materialize(retail.find_duplicate_transaction_ids(staged))
    staged = bloom_lookup(staged, duplicate_ids, ["transactionid"], match_nulls=True)
    return star.with_dimension_attributes(warehouse, staged).selectExpr(
        ROW_LABEL,
        "transactionid AS transaction_id",
        "customer_key",
        "product_key",
        "customer_key IS NOT NULL AS has_customer",
        "product_key IS NOT NULL AS has_product",
        "first_name",
        "last_name",
        "product_name",
        "price",
        f"coalesce({ROW_LABEL} = first_label, true) AS loaded",
    )


def star_direct_join_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load facts by joining transactions directly to dimensions; return them with attributes."""
    warehouse = Warehouse.scratch(spark)
    star.load_direct(_read_repartitioned_retail(spark, data_dir), warehouse)
    return star.with_dimension_attributes(
        warehouse, warehouse.read(star.FACT.name)
    ).select(
        ROW_LABEL,
        "transaction_id",
        "timestamp_text",
        "quantity",
        "transaction_price",
        *CUSTOMER_GRAIN,
        *retail.DIM_PRODUCT.grain,
    )


def snowflake_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension built from the customer extract."""
    load = _begin_scratch_load(spark, snowflake.DIM_COUNTRY)
    customers = read_extract(spark, data_dir, "retail_customers")
    return load.fill(snowflake.DIM_COUNTRY, lambda: snowflake.dim_country(customers))


def snowflake_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city dimension built from the customer extract, joined to its countries."""
    load = _begin_scratch_load(spark, snowflake.DIM_COUNTRY, snowflake.DIM_CITY)
    snowflake.load_geography(load, read_extract(spark, data_dir, "retail_customers"))
    return snowflake.read_cities(load.warehouse)


def snowflake_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snowflake schema's customer dimension with each customer's city and country."""
    warehouse = Warehouse.scratch(spark)
    snowflake.load_customer_extract(
        read_extract(spark, data_dir, "retail_customers"), warehouse
    )
    return _read_customers_with_geography(warehouse)


def customer_city_link_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city, matched by name only, and the number of candidate cities."""
    warehouse = Warehouse.scratch(spark)
    customers = read_extract(spark, data_dir, "retail_customers")
    snowflake.load_customer_extract(customers, warehouse)
    candidate_counts = snowflake.link_cities_by_name(warehouse, customers)
    joined = lookup(
        _read_customers_with_geography(warehouse), candidate_counts, ["customer_id"]
    )
    return joined.fillna({"candidates": 0}).select(
        *CUSTOMER_GRAIN, "candidates", "city", "country"
    )


def snowflake_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension built from the distinct transaction timestamps."""
    load = _begin_scratch_load(spark, snowflake.DIM_DATE)
    transactions = retail.normalize_transactions(
        read_extract(spark, data_dir, "retail_transactions")
    )
    return load.fill(snowflake.DIM_DATE, lambda: snowflake.dim_date(transactions))


def shop_combined_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined products, cart lines and users, keeping unsold products and inactive users."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(
        shop.COMBINED_STAGING_TABLE,
        shop.build_combined_staging(_read_repartitioned_sides(spark, data_dir)),
    )
    return warehouse.read(shop.COMBINED_STAGING_TABLE)


def shop_sold_only_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined staging rows whose cart line matches both a product and a user."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(
        shop.SOLD_ONLY_STAGING_TABLE,
        shop.build_sold_only_staging(_read_repartitioned_sides(spark, data_dir)),
    )
    return warehouse.read(shop.SOLD_ONLY_STAGING_TABLE)


def shop_final_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, null-filled, masked, deduplicated source of shop dimensions and facts."""
    return _load_final_staging(_begin_scratch_load(spark), data_dir).select(
        *shop.FINAL_COLUMNS
    )


def junction_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's product dimension, including unsold products."""
    staged = shop.get_staged_products(previews.read_clean_shop_sides(spark, data_dir))
    return _load_shop_dimensions(staged, junction.DIM_PRODUCT).read(
        junction.DIM_PRODUCT.name
    )


def junction_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's masked customer dimension with each customer's city."""
    return junction.read_customers(_load_shop_customers(spark, data_dir))


def junction_dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's city dimension with the customer count for each city."""
    warehouse = _load_shop_customers(spark, data_dir)
    customer_counts = warehouse.read(junction.DIM_CUSTOMER.name).groupBy("city_key")
    customer_counts = customer_counts.agg(F.count("*").alias("customers"))
    cities = lookup(
        warehouse.read(junction.DIM_CITY.name), customer_counts, ["city_key"]
    )
    return cities.fillna({"customers": 0})


def junction_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's date dimension, with one row per staged date."""
    staged = shop.get_staged_dates(previews.read_clean_shop_sides(spark, data_dir))
    return _load_shop_dimensions(staged, junction.DIM_DATE).read(junction.DIM_DATE.name)


def junction_key_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final staging with backfilled dimension keys and the attributes they resolve to."""
    dimension_columns = (
        (junction.DIM_PRODUCT, "category AS linked_category"),
        (junction.DIM_CUSTOMER, "email AS linked_email"),
        (junction.DIM_DATE, "sale_date AS linked_date"),
    )
    load = _begin_scratch_load(spark, *junction.DIMENSIONS)
    junction.load_dimensions(load, _load_final_staging(load, data_dir))
    junction.backfill_staging_keys(load.warehouse)
    staged = load.warehouse.read(shop.FINAL_STAGING_TABLE).select(
        *(name for table, _ in dimension_columns for name in table.grain),
        "sales_id",
        "quantity",
        *(table.key for table, _ in dimension_columns),
    )
    products, customers, dates = (
        load.warehouse.read(table.name).selectExpr(table.key, column)
        for table, column in dimension_columns
    )
    joined = join_dimensions(staged, customers, broadcast_if_fits(products), dates)
    return joined.select(
        *staged.columns, "linked_category", "linked_email", "linked_date"
    )


def junction_fact_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale headers, one per sale and customer, joined to their dimensions."""
    load = _begin_scratch_load(spark, *junction.DIMENSIONS, junction.FACT_SALE)
    staging = _load_final_staging(load, data_dir)
    junction.load_dimensions(load, staging)
    junction.load_headers(load, staging)
    junction.fill_staging_keys(load)
    headers = junction.read_headers(load.warehouse)
    return headers.select("sale_key", *junction.SALE_GRAIN, "sale_date")


def junction_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shop warehouse and return the row count and load duration for each table."""
    warehouse = Warehouse.scratch(spark)
    junction.load_extracts(ShopExtracts.read(spark, data_dir), warehouse)
    return warehouse.read(AUDIT_TABLE)


def _begin_scratch_load(spark: SparkSession, *targets: Table) -> Load:
    return Load.begin(Warehouse.scratch(spark), targets=targets)


def _read_customers_with_geography(warehouse: Warehouse) -> DataFrame:
    customers = warehouse.read(snowflake.DIM_CUSTOMER.name).drop(IS_PRIMARY)
    cities = warehouse.read(snowflake.DIM_CITY.name)
    return lookup(customers, cities, ["city_key"], ["city", "country"])


def _load_final_staging(load: Load, data_dir: str) -> DataFrame:
    return junction.stage_final(
        load, lambda: previews.read_clean_shop_sides(load.warehouse.spark, data_dir)
    )


def _read_repartitioned_sides(spark: SparkSession, data_dir: str) -> Sides:
    extracts = ShopExtracts.read(spark, data_dir)
    return Sides.of(replace(extracts, carts=ensure_min_partitions(extracts.carts)))


def _read_repartitioned_retail(spark: SparkSession, data_dir: str) -> RetailExtracts:
    extracts = RetailExtracts.read(spark, data_dir)
    return replace(
        extracts, transactions=ensure_min_partitions(extracts.transactions, ROW_LABEL)
    )


def _load_shop_dimensions(staged: DataFrame, *tables: Table) -> Warehouse:
    load = _begin_scratch_load(staged.sparkSession, *tables)
    junction.load_dimensions(load, staged, *tables)
    return load.warehouse


def _load_shop_customers(spark: SparkSession, data_dir: str) -> Warehouse:
    staged = materialize(
        shop.get_staged_customers(previews.read_clean_shop_sides(spark, data_dir))
    )
    return _load_shop_dimensions(staged, junction.DIM_CITY, junction.DIM_CUSTOMER)
