"""Retail star schema: a transaction fact table with customer and product dimensions.

The fact table has three load strategies. `load_tables`, the default, looks up dimension keys
during the load. `load_through_staging` first writes the keys to the staging table, so each source
row can be traced to its dimension rows. `load_direct` joins without any other transformation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import month_partition_value
from starloom.operators.joins import lookup, update_from
from starloom.operators.links import (
    compact_derived_columns,
    join_dimensions_and_catalogue,
    restore_derived_columns,
)
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans import retail
from starloom.plans.loading import Load, Mode
from starloom.plans.retail import DIM_PRODUCT, IS_PRIMARY, RAW_TABLES, RAW_TRANSACTIONS
from starloom.session import run_concurrently
from starloom.sources.extracts import RetailExtracts, RetailFiles
from starloom.sources.files import ROW_LABEL
from starloom.sources.scratch import materialize
from starloom.sources.tables import MONTH_COLUMN, Table
from starloom.sources.warehouse import Warehouse

# Default number of staged transactions in a trial load.
TRIAL_ROWS = 10_000

DIM_CUSTOMER = Table(
    "dim_customer",
    dict(
        customer_key="string",
        customer_id="string",
        first_name="string",
        last_name="string",
        email="string",
        phone_number="string",
        address="string",
        city="string",
        country="string",
        age="bigint",
        gender="string",
        is_primary="boolean",
    ),
    grain=retail.CUSTOMER_GRAIN,
)
FACT = Table(
    "fact_transaction",
    dict(
        transaction_key="string",
        transaction_id="string",
        transaction_date="date",
        quantity="bigint",
        transaction_price="double",
        sales="double",
        product_key="string",
        customer_key="string",
    ),
    grain=("transaction_id",),
    rising="transaction_id",
)
MONTHLY_FACT = FACT.by_month()
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)

# Foreign keys as (child, parent) pairs. Each foreign key has the same name as the parent's key.
LINKS = ((FACT, DIM_CUSTOMER), (FACT, DIM_PRODUCT))

MEASURES = (
    "transaction_id",
    "transaction_date",
    "quantity",
    "transaction_price",
    "sales",
)
_CUSTOMER_ATTRIBUTES = (*retail.CUSTOMER_GRAIN, "city", "country", "age", "gender")
_PRODUCT_ATTRIBUTES = ("product_id", "product_name", "category")
SALES_COLUMNS = (FACT.key, *MEASURES, *_CUSTOMER_ATTRIBUTES, *_PRODUCT_ATTRIBUTES)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension from the first source row per id and name, with surrogate keys."""
    return DIM_CUSTOMER.keyed(
        retail.members(retail.normalize_customers(customers), DIM_CUSTOMER)
    )


def fact_rows(transactions: DataFrame, fact: Table = FACT) -> DataFrame:
    """Build fact rows with surrogate keys, truncating timestamps to their UTC date.

    `transactions` must have one row per id and already include dimension keys and prices.
    """
    date_columns = {
        "transaction_date": F.col("transaction_time").cast("date"),
        MONTH_COLUMN: month_partition_value("transaction_time"),
    }
    return fact.keyed(transactions.withColumns(date_columns))


def migrate(
    files: RetailFiles,
    warehouse: Warehouse,
    mode: Mode | str = Mode.CREATE,
    *,
    trial_rows: int | None = None,
    by_month: bool = False,
) -> None:
    """Load the three CSV exports into the star schema. Raises `StepFailed` on the first error.

    `trial_rows` limits the number of staged transactions loaded. `by_month` partitions the fact
    table by month, so later corrections can overwrite individual partitions.
    """
    fact = MONTHLY_FACT if by_month else FACT
    load = Load.begin(warehouse, mode, staging=RAW_TABLES, targets=(*DIMENSIONS, fact))
    load_tables(load, retail.stage_files(load, files), trial_rows)


def load_extracts(
    extracts: RetailExtracts,
    warehouse: Warehouse,
    *,
    trial_rows: int | None = None,
    by_month: bool = False,
) -> None:
    """Load a new star schema from extracts that are already tables, skipping staging."""
    load = Load.begin(
        warehouse, targets=(*DIMENSIONS, MONTHLY_FACT if by_month else FACT)
    )
    load_tables(load, extracts, trial_rows)


def load_dim_customer(load: Load, customers: DataFrame) -> DataFrame:
    """Load and return the customer dimension."""
    return retail.load_members(load, DIM_CUSTOMER, lambda: dim_customer(customers))


def load_dimensions(load: Load, staged: RetailExtracts) -> list[DataFrame]:
    """Load the customer and product dimensions concurrently and return them."""
    return run_concurrently(
        load.warehouse.spark,
        lambda: load_dim_customer(load, staged.customers),
        lambda: retail.load_dim_product(load, staged.products),
    )


def load_tables(
    load: Load, staged: RetailExtracts, trial_rows: int | None = None
) -> None:
    """Load both dimensions, then load the fact table with their surrogate keys."""
    customers, products = load_dimensions(load, staged)
    transactions = staged.transactions
    if trial_rows is not None:
        ordered = transactions.orderBy(retail.arrival_order_columns(transactions))
        transactions = materialize(ordered.limit(trial_rows))
    fact = load.warehouse.layout(FACT)
    deduplicated = retail.deduplicate_raw_transactions(transactions, check_all=True)
    load.fill(
        fact, lambda: fact_rows(retail.link(deduplicated, customers, products), fact)
    )


def load_through_staging(extracts: RetailExtracts, warehouse: Warehouse) -> None:
    """Load a new star schema, writing dimension keys to staging before building the fact table."""
    load = Load.begin(
        warehouse, staging=[RAW_TRANSACTIONS], targets=(*DIMENSIONS, FACT)
    )
    _, (customers, products) = run_concurrently(
        warehouse.spark,
        lambda: load.stage(RAW_TRANSACTIONS, lambda: extracts.transactions),
        lambda: load_dimensions(load, extracts),
    )
    catalogue = broadcast_if_fits(
        products.select("product_key", "product_id", "price", IS_PRIMARY)
    )

    def update_staging_keys() -> int:
        warehouse.add_columns(
            RAW_TRANSACTIONS, {"customer_key": "string", "product_key": "string"}
        )
        staged = warehouse.read(RAW_TRANSACTIONS)
        for entity, dimension in (("customer", customers), ("product", catalogue)):
            primary = dimension.filter(IS_PRIMARY).withColumnRenamed(
                f"{entity}_id", f"{entity}id"
            )
            staged = update_from(
                staged, primary, [f"{entity}id"], [f"{entity}_key"], match_nulls=True
            )
        return warehouse.replace(RAW_TRANSACTIONS, staged)

    load.step("staging_keys", update_staging_keys, audited=False)
    deduplicated = retail.deduplicate_raw_transactions(
        warehouse.read(RAW_TRANSACTIONS), check_all=True
    )
    enriched = retail.priced(
        lookup(deduplicated, catalogue, ["product_key"], ["price"])
    )
    load.fill(FACT, lambda: fact_rows(enriched))


def load_direct(extracts: RetailExtracts, warehouse: Warehouse) -> None:
    """Load the dimensions and create the fact table by joining them to the raw transactions.

    Transactions are not parsed or deduplicated. An id with several dimension rows fans out the
    join, and a null id never matches. Fails if the fact table already exists.
    """
    load = Load.begin(warehouse, staging=[FACT.name], targets=DIMENSIONS)
    customers, products = load_dimensions(load, extracts)
    transactions = extracts.transactions.selectExpr(
        ROW_LABEL,
        "transactionid AS transaction_id",
        "timestamp AS timestamp_text",
        "quantity",
        "customerid AS customer_id",
        "productid AS product_id",
    )
    price = F.col("price").alias("transaction_price")
    transactions = lookup(transactions, customers, ["customer_id"], ["customer_key"])
    catalogue = broadcast_if_fits(products.select("product_id", "product_key", price))
    transactions = lookup(transactions, catalogue, ["product_id"])
    facts = transactions.drop("customer_id", "product_id")
    load.step(FACT.name, lambda: warehouse.create(FACT.name, facts))


def with_dimension_attributes(
    warehouse: Warehouse, df: DataFrame, *, include_counts: bool = False
) -> DataFrame:
    """Join the stored dimension attributes on `customer_key` and `product_key`.

    `include_counts` adds `customer_members` and `product_members`, the dimension row counts per id.
    """
    customers = warehouse.read(DIM_CUSTOMER.name).select(
        "customer_key", *_CUSTOMER_ATTRIBUTES
    )
    products = warehouse.read(DIM_PRODUCT.name).select(
        "product_key", *_PRODUCT_ATTRIBUTES, "price"
    )
    if include_counts:
        customers = _with_member_counts(customers, "customer")
        products = _with_member_counts(products, "product")
    return join_dimensions_and_catalogue(df, customers, catalogue=products, own=FACT)


def read_sales(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored fact, joined to its dimension attributes."""
    amount_formula = retail.amount_formula()
    sales = with_dimension_attributes(
        warehouse, compact_derived_columns(warehouse.read(FACT.name), amount_formula)
    )
    return restore_derived_columns(sales, amount_formula).select(*SALES_COLUMNS)


def preview_sales(extracts: RetailExtracts) -> DataFrame:
    """Preview the output of `read_sales`, excluding the fact key, without loading the warehouse."""
    customers = retail.deduplicate_by_arrival(
        retail.normalize_customers(extracts.customers), "customer_id"
    )
    sales = retail.join_primary_members(
        _build_dated_facts(extracts), customers, "customer_id"
    )
    return sales.select(*MEASURES, *_CUSTOMER_ATTRIBUTES, *_PRODUCT_ATTRIBUTES)


def preview_product_sales(extracts: RetailExtracts) -> DataFrame:
    """Return `preview_sales` without customer columns, avoiding the customer join."""
    return _build_dated_facts(extracts).select(*MEASURES, *_PRODUCT_ATTRIBUTES)


def preview_links(extracts: RetailExtracts) -> DataFrame:
    """Preview the fact measures, with `true` in place of each foreign key that would resolve."""
    customers = (
        retail.normalize_customers(extracts.customers).select("customer_id").distinct()
    )
    products = retail.deduplicate_by_arrival(
        retail.normalize_products(extracts.products), "product_id"
    )
    enriched = retail.link(
        retail.deduplicate_raw_transactions(extracts.transactions),
        customers.withColumns(dict.fromkeys(("customer_key", IS_PRIMARY), F.lit(True))),
        products.withColumns(dict.fromkeys(("product_key", IS_PRIMARY), F.lit(True))),
    )
    return fact_rows(enriched).drop(FACT.key)


def _with_member_counts(dimension: DataFrame, entity: str) -> DataFrame:
    member_counts = dimension.groupBy(f"{entity}_id").agg(
        F.count("*").alias(f"{entity}_members")
    )
    return lookup(dimension, member_counts, [f"{entity}_id"], match_nulls=True)


def _build_dated_facts(extracts: RetailExtracts) -> DataFrame:
    transaction_date = F.col("transaction_time").cast("date")
    return retail.build_priced_facts(extracts).withColumn(
        "transaction_date", transaction_date
    )
