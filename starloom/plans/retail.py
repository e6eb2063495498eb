"""Raw staging, product dimension and key lookups shared by the star and snowflake schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import nan_to_null
from starloom.functions.times import parse_time
from starloom.operators.dedup import (
    drop_sparse_duplicates,
    keep_first,
    get_latest_changes,
)
from starloom.operators.joins import anti_join, lookup
from starloom.operators.sieve import split_duplicate_candidates
from starloom.operators.sizes import broadcast_if_fits, is_small
from starloom.plans.loading import Load, Mode
from starloom.sources.extracts import SCHEMAS, RetailExtracts, RetailFiles
from starloom.sources.files import ROW_LABEL, SOURCE_FILE, read_csv
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

RAW_CUSTOMERS = "raw_stg_dim_customer"
RAW_PRODUCTS = "raw_stg_dim_product"
RAW_TRANSACTIONS = "raw_stg_fact_transaction"
RAW_TABLES = (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_TRANSACTIONS)

# An id with multiple names has multiple dimension members, but a sale references only the id.
# This column flags the one member per id that sales join to: the first to arrive.
IS_PRIMARY = "is_primary"

CUSTOMER_GRAIN = ("customer_id", "first_name", "last_name")

DIM_PRODUCT = Table(
    "dim_product",
    dict(
        product_key="string",
        product_id="string",
        product_name="string",
        category="string",
        price="double",
        is_primary="boolean",
    ),
    grain=("product_id", "product_name"),
)

# Source-to-warehouse mapping for column names that differ.
_WAREHOUSE_COLUMN_NAMES = {
    "customerid": "customer_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "phone": "phone_number",
    "productid": "product_id",
    "productname": "product_name",
    "transactionid": "transaction_id",
}


def stage_files(load: Load, files: RetailFiles) -> RetailExtracts:
    """Load the CSV files unchanged into raw staging: customers, products, then transactions."""

    def read_source(path: str, extract_name: str) -> DataFrame:
        options = dict(
            multiline=files.multiline, missing=files.missing, file_column=SOURCE_FILE
        )
        return read_csv(load.warehouse.spark, path, SCHEMAS[extract_name], **options)

    customers = load.stage(
        RAW_CUSTOMERS, lambda: read_source(files.customers, "retail_customers")
    )
    products = load.stage(
        RAW_PRODUCTS, lambda: read_source(files.products, "retail_products")
    )
    sales = load.stage(
        RAW_TRANSACTIONS, lambda: read_source(files.transactions, "retail_transactions")
    )
    if files.time_format:
        iso_timestamp = parse_time(F.col("timestamp"), files.time_format).cast("string")
        sales = sales.withColumn("timestamp", iso_timestamp)
    return RetailExtracts(customers, products, sales)


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Apply warehouse column names to a customer extract or change feed."""
    return customers.withColumnsRenamed(_WAREHOUSE_COLUMN_NAMES)


def normalize_products(products: DataFrame) -> DataFrame:
    """Apply warehouse column names to a product extract or change feed; set NaN prices to null."""
    return products.withColumnsRenamed(_WAREHOUSE_COLUMN_NAMES).withColumn(
        "price", nan_to_null("price")
    )


def normalize_transactions(transactions: DataFrame) -> DataFrame:
    """Parse the UTC `transaction_time` and rename columns. Malformed timestamps fail the job."""
    parsed = transactions.withColumn("transaction_time", parse_time(F.col("timestamp")))
    return parsed.drop("timestamp").withColumnsRenamed(_WAREHOUSE_COLUMN_NAMES)


def arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the arrival order columns present in `df`: row label, then source file."""
    return [name for name in (ROW_LABEL, SOURCE_FILE) if name in df.columns]


def deduplicate_by_arrival(df: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row for each key, in arrival order."""
    return keep_first(df, keys, arrival_order_columns(df))


def deduplicate_by_transaction_id(transactions: DataFrame) -> DataFrame:
    """Keep the first row for each transaction id, in arrival order.

    Expects stored rows that have been passed through `normalize_transactions`.
    """
    return drop_sparse_duplicates(
        transactions, ["transaction_id"], arrival_order_columns(transactions)
    )


def deduplicate_raw_transactions(
    transactions: DataFrame, *, check_all: bool = False
) -> DataFrame:
    """Normalize raw transactions for the fact table, keeping the first row per transaction id.

    Loads pass `check_all` so that a malformed timestamp fails the job even on a dropped duplicate.
    """
    if check_all:
        return deduplicate_by_transaction_id(normalize_transactions(transactions))
    return normalize_transactions(deduplicate_by_arrival(transactions, "transactionid"))


def find_duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Return each duplicated `transactionid` with its lowest row label as `first_label`."""
    id_counts = transactions.groupBy("transactionid").agg(
        F.min(ROW_LABEL).alias("first_label"), F.count("*").alias("rows")
    )
    return id_counts.filter("rows > 1").drop("rows")


def members(df: DataFrame, table: Table) -> DataFrame:
    """Keep the first row per dimension grain and flag the first row per id as primary."""
    unique_members, duplicate_candidates = split_unique_members(df, table)
    return unique_members.unionByName(deduplicate_members(duplicate_candidates, table))


def split_unique_members(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split rows into members with a known unique id and duplicate candidates.

    The unique members are flagged as primary and need no shuffle.
    """
    if is_small(df):
        duplicate_candidates = df
        unique_members = df.limit(0)
    else:
        duplicate_candidates, unique_members = split_duplicate_candidates(
            df, table.grain[:1]
        )
    return unique_members.withColumn(IS_PRIMARY, F.lit(True)), duplicate_candidates


def deduplicate_members(df: DataFrame, table: Table) -> DataFrame:
    """Return the same result as `members`, using a full shuffle."""
    return _with_primary_flag(deduplicate_by_arrival(df, *table.grain), df, table)


def preserve_stored_primary(
    incoming: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Update the flags of keyed `incoming` members so each id keeps its `stored` primary member."""
    primary_member_keys = F.array(table.key, table.derive_key()).alias("_primary_keys")
    joined = lookup(
        incoming,
        stored.filter(IS_PRIMARY),
        table.grain[:1],
        [primary_member_keys],
        match_nulls=True,
    )
    is_primary = F.expr(
        f"coalesce(array_contains(_primary_keys, {table.key}), {IS_PRIMARY})"
    )
    return joined.withColumn(IS_PRIMARY, is_primary).drop("_primary_keys")


def get_changed_members(
    changes: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Return the members to upsert, with surrogate keys, from the latest change per grain."""
    latest = get_latest_changes(changes, table.grain).withColumn(
        ROW_LABEL, F.col("update_id")
    )
    return preserve_stored_primary(
        table.keyed(_with_primary_flag(latest, latest, table)), stored, table
    )


def load_members(
    load: Load, table: Table, build_members: Callable[[], DataFrame]
) -> DataFrame:
    """Load the customer or product dimension. Append mode preserves each id's primary member."""

    def build_new_members() -> DataFrame:
        stored = _read_flagged_members(load.warehouse, table)
        # Match on the surrogate key, because erased members no longer have names.
        return preserve_stored_primary(
            anti_join(build_members(), stored, [table.key]), stored, table
        )

    return load.fill(
        table, build_new_members if load.mode is Mode.APPEND else build_members
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from the first source row per product id and name."""
    return DIM_PRODUCT.keyed(members(normalize_products(products), DIM_PRODUCT))


def load_dim_product(load: Load, products: DataFrame) -> DataFrame:
    """Load and return the product dimension."""
    return load_members(load, DIM_PRODUCT, lambda: dim_product(products))


def priced(sales: DataFrame) -> DataFrame:
    """Add the unrounded `sales` amount and rename the joined `price` to `transaction_price`."""
    with_amount = sales.withColumn("sales", F.expr("quantity * price"))
    return with_amount.withColumnRenamed("price", "transaction_price")


def amount_formula() -> dict[str, Column]:
    """Return the expression that derives `sales` from a stored fact's other measures."""
    return {"sales": F.expr("quantity * transaction_price")}


def link(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up each transaction's surrogate keys and price from the primary dimension members.

    The joins are null-safe: a null id matches the member with a null id. An unmatched id leaves
    the key null.
    """
    with_customer_key = lookup(
        transactions,
        customers.filter(IS_PRIMARY),
        ["customer_id"],
        ["customer_key"],
        match_nulls=True,
    )
    product_lookup = products.filter(IS_PRIMARY).select(
        "product_id", "product_key", "price"
    )
    return priced(
        lookup(
            with_customer_key,
            broadcast_if_fits(product_lookup),
            ["product_id"],
            match_nulls=True,
        )
    )


def join_primary_members(
    facts: DataFrame, primary_members: DataFrame, natural_key: str
) -> DataFrame:
    """Join the attributes of `primary_members` to the facts on the natural key.

    Skipping the surrogate key saves one join. An unmatched id becomes null, just as it does when
    a stored fact is joined on its surrogate keys.
    """
    member_lookup = primary_members.drop(ROW_LABEL).withColumn(
        "_member_id", F.col(natural_key)
    )
    enriched = lookup(facts, member_lookup, [natural_key], match_nulls=True)
    return enriched.drop(natural_key).withColumnRenamed("_member_id", natural_key)


def build_priced_facts(extracts: RetailExtracts) -> DataFrame:
    """Build fact rows with product attributes and prices, without the customer lookup."""
    products = deduplicate_by_arrival(
        normalize_products(extracts.products), "product_id"
    )
    facts = deduplicate_raw_transactions(extracts.transactions)
    return priced(join_primary_members(facts, products, "product_id"))


def _with_primary_flag(
    deduplicated: DataFrame, source: DataFrame, table: Table
) -> DataFrame:
    """Flag as primary each `deduplicated` row whose grain matches its id's first `source` row."""
    first_per_id = keep_first(
        source, table.grain[:1], [*arrival_order_columns(source), *table.grain[1:]]
    )
    flagged = lookup(
        deduplicated,
        first_per_id,
        table.grain,
        [F.lit(True).alias(IS_PRIMARY)],
        match_nulls=True,
    )
    return flagged.fillna({IS_PRIMARY: False})


def _read_flagged_members(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the stored members, first backfilling any primary flags another loader left unset.

    For an id without a primary member, the member with the lowest key becomes primary.
    """
    warehouse.add_columns(table.name, {IS_PRIMARY: "boolean"})
    stored = warehouse.read(table.name)
    if not stored.filter(F.isnull(IS_PRIMARY)).isEmpty():
        sort_key = F.struct(~F.col(IS_PRIMARY).eqNullSafe(True), table.key)
        ranked = stored.withColumn(ROW_LABEL, sort_key).drop(IS_PRIMARY)
        warehouse.replace(
            table.name, _with_primary_flag(ranked, ranked, table).drop(ROW_LABEL)
        )
    return warehouse.read(table.name)
