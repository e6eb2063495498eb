"""The shop's warehouse: four dimensions, a sale header fact and a sale-product junction fact.

Every table is built from final staging, whose defaults create placeholder members: product 0 "NA"
for users with no purchases, and customer 0 "Na Na" for unsold products and unknown users.
A missing sale id defaults to 0, so only sales with an id above 0 become facts.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import encode_key_columns, decode_key_columns
from starloom.functions.times import min_nulls_first, month_partition_value
from starloom.operators.dedup import keep_first
from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.links import (
    compact_derived_columns,
    join_dimensions_and_catalogue,
    restore_derived_columns,
)
from starloom.operators.merge import update_surrogate_keys, resolve_stored_keys
from starloom.operators.reshape import union_by_name
from starloom.operators.sieve import bloom_semi_join
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans import shop
from starloom.plans.loading import Load, Mode
from starloom.plans.shop import (
    DESCRIPTION_HASH,
    FINAL_STAGING_TABLE,
    FINAL_COLUMNS,
    Sides,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import ShopExtracts, ShopFiles
from starloom.sources.scratch import materialize
from starloom.sources.tables import MONTH_COLUMN, Table
from starloom.sources.warehouse import Warehouse

PRODUCT_GRAIN = ("product_id", "product_name")
CUSTOMER_GRAIN = ("customer_id", "first_name", "last_name")
SALE_GRAIN = ("sales_id", *CUSTOMER_GRAIN)

DIM_PRODUCT = Table(
    "dim_product",
    dict(
        product_key="string",
        product_id="bigint",
        product_name="string",
        description="string",
        category="string",
        image="string",
        rating="double",
    ),
    grain=PRODUCT_GRAIN,
)
DIM_CITY = Table("dim_city", dict(city_key="string", city="string"), grain=("city",))
DIM_CUSTOMER = Table(
    "dim_customer",
    dict(
        customer_key="string",
        customer_id="bigint",
        first_name="string",
        last_name="string",
        email="string",
        username="string",
        password="string",
        phone="string",
        street="string",
        number="bigint",
        zipcode="string",
        latitude="double",
        longitude="double",
        city_key="string",
    ),
    grain=CUSTOMER_GRAIN,
)
DIM_DATE = Table(
    "dim_date",
    dict(date_key="string", sale_date="date", month="bigint", year="bigint"),
    grain=("sale_date",),
)
FACT_SALE = Table(
    "fact_sale",
    dict(
        sale_key="string", sales_id="bigint", customer_key="string", date_key="string"
    ),
    grain=SALE_GRAIN,
    rising="sales_id",
    unique_on=("sales_id", "customer_key"),
)
FACT_SALE_PRODUCT = Table(
    "fact_sale_product",
    dict(
        product_sale_key="string",
        sale_key="string",
        product_key="string",
        price="double",
        quantity="bigint",
        total_sale="double",
        stock="bigint",
    ),
    grain=("sales_id", "product_id", "row_digest"),
)
DIMENSIONS = (DIM_PRODUCT, DIM_CITY, DIM_CUSTOMER, DIM_DATE)
TARGET_TABLES = (*DIMENSIONS, FACT_SALE, FACT_SALE_PRODUCT)

# (child, parent) pairs. Each foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (FACT_SALE_PRODUCT, FACT_SALE),
    (FACT_SALE_PRODUCT, DIM_PRODUCT),
    (FACT_SALE, DIM_CUSTOMER),
    (FACT_SALE, DIM_DATE),
    (DIM_CUSTOMER, DIM_CITY),
)

STAGING_KEYS = ("product_key", "customer_key", "date_key", "sale_key")
LINE_MEASURES = ("price", "quantity", "total_sale", "stock")
LINE_COLUMNS = (
    "sales_id",
    "sale_date",
    *CUSTOMER_GRAIN,
    *PRODUCT_GRAIN,
    *LINE_MEASURES,
)

IS_SALE = "sales_id > 0"

# Source values of the cart lines already in the junction fact, and of those in the current load.
# Used to detect a redelivered line, even if its product or user has changed since.
LOADED_LINES = "loaded_cart_lines"
NEW_LINES = "stg_new_cart_lines"
SOURCE_LINE_COLUMNS = ("sales_id", "userid", "productid", "quantity", "date")


def members(staging: DataFrame, table: Table) -> DataFrame:
    """Deduplicate staging to the table's grain, keeping the row whose attributes sort first."""
    staged_columns = [name for name in table.columns if name in FINAL_COLUMNS]
    attributes = [name for name in staged_columns if name not in table.grain]
    return keep_first(
        staging.select(*staged_columns).distinct(), table.grain, attributes
    )


def dim_product(staging: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product id and name, including unsold products."""
    return DIM_PRODUCT.keyed(members(staging, DIM_PRODUCT))


def dim_city(staging: DataFrame) -> DataFrame:
    """Build the city dimension: one row per city name."""
    return DIM_CITY.keyed(staging.select("city").distinct())


def get_customers_with_city(staging: DataFrame) -> DataFrame:
    """Return one row per customer id and name, with the `city` of the id's earliest staged row."""
    customer_cities_df = staging.groupBy("customer_id", "city").agg(
        min_nulls_first("sale_date")
    )
    earliest_city_df = keep_first(
        customer_cities_df, ["customer_id"], ["sale_date", "city"]
    )
    return lookup(
        members(staging, DIM_CUSTOMER), earliest_city_df, ["customer_id"], ["city"]
    )


def dim_customer(staging: DataFrame) -> DataFrame:
    """Build the customer dimension, with a foreign key to the city dimension."""
    return DIM_CUSTOMER.keyed(
        get_customers_with_city(staging).withColumn("city_key", DIM_CITY.derive_key())
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """Build the date dimension: one row per staged date. Null dates yield one unreferenced row."""
    return DIM_DATE.keyed(staging.select("sale_date", "month", "year").distinct())


def get_staged_sales(staging: DataFrame) -> DataFrame:
    """Return the staged rows for the junction fact, adding `total_sale` and `count` as `stock`."""
    sales_df = staging.filter(IS_SALE)
    return sales_df.selectExpr("*", "price * quantity AS total_sale", "count AS stock")


def build_sale_headers(staging: DataFrame) -> DataFrame:
    """Return one row per sale and customer, with its earliest `sale_date`."""
    return (
        staging.filter(IS_SALE).groupBy(*SALE_GRAIN).agg(min_nulls_first("sale_date"))
    )


def fact_sale(headers_df: DataFrame, table: Table = FACT_SALE) -> DataFrame:
    """Build the sale header fact from the output of `build_sale_headers`."""
    derived_columns = {
        "customer_key": DIM_CUSTOMER.derive_key(),
        "date_key": _date_key(),
        MONTH_COLUMN: month_partition_value("sale_date"),
    }
    return table.keyed(headers_df.withColumns(derived_columns))


def fact_sale_product(
    staging: DataFrame, table: Table = FACT_SALE_PRODUCT, salt: int = 0
) -> DataFrame:
    """Build the junction fact: one row per staged sale line.

    A sale may list a product twice, so the key includes a hash of the whole staged row. Identical
    rows therefore get the same key in any batch, unless their `salt` differs.
    """
    digest_columns = (
        DESCRIPTION_HASH if name == "description" else name for name in FINAL_COLUMNS
    )
    derived_columns = {
        "sale_key": FACT_SALE.derive_key(),
        "product_key": DIM_PRODUCT.derive_key(),
        "row_digest": F.xxhash64(F.lit(salt), *digest_columns),
    }
    return table.keyed(get_staged_sales(staging).withColumns(derived_columns))


def resolve_foreign_keys(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Set the foreign keys of new rows to the stored parent keys, even if assigned externally."""
    for parent in (
        parent for child, parent in FOREIGN_KEYS if child.name == table.name
    ):
        parent_df = warehouse.read(parent.name)
        if parent is FACT_SALE:
            customers_df = warehouse.read(DIM_CUSTOMER.name)
            parent_df = lookup(
                parent_df, customers_df, [DIM_CUSTOMER.key], CUSTOMER_GRAIN
            )
        rows = resolve_stored_keys(rows, parent, parent_df)
    return rows


def filter_unloaded_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Return the cart lines not yet in the junction fact. `lines_df` should be cheap to read."""
    if not warehouse.exists(LOADED_LINES):
        return lines_df
    sale_ids_df = lines_df.select("sales_id").distinct()
    loaded_df = bloom_semi_join(warehouse.read(LOADED_LINES), sale_ids_df, ["sales_id"])
    return anti_join(lines_df, loaded_df, SOURCE_LINE_COLUMNS, match_nulls=True)


def get_loadable_lines(sides: Sides) -> DataFrame:
    """Return the rows for `LOADED_LINES`: sale lines that reference a known product."""
    return sides.known_lines().filter(IS_SALE).select(*SOURCE_LINE_COLUMNS)


DIMENSION_BUILDERS = {
    DIM_PRODUCT.name: dim_product,
    DIM_CITY.name: dim_city,
    DIM_CUSTOMER.name: dim_customer,
    DIM_DATE.name: dim_date,
}


def migrate(
    files: ShopFiles,
    warehouse: Warehouse,
    mode: Mode | str = Mode.CREATE,
    *,
    keep_unmasked: bool = False,
) -> None:
    """Migrate the shop's three JSON exports into the warehouse, and write the audit table.

    The nested, clean and combined layers contain plaintext passwords and phone numbers, so they are
    written only with `keep_unmasked`. Raises `StepFailed` on the first error. `Mode.RESUME`
    continues from the failed step, and no longer needs the files once staging is written.
    `Mode.APPEND` skips cart lines that are already loaded.
    """
    unmasked_tables = (
        (
            *shop.NESTED_TABLES.values(),
            *shop.CLEAN_TABLES.values(),
            shop.COMBINED_STAGING_TABLE,
        )
        if keep_unmasked
        else ()
    )
    load = Load.begin(
        warehouse,
        mode,
        staging=(*unmasked_tables, FINAL_STAGING_TABLE),
        targets=TARGET_TABLES,
    )
    if keep_unmasked:
        clean_dfs = (shop.ingest_feed(load, feed, files) for feed in shop.NESTED_TABLES)
        sides = Sides.of_clean(*clean_dfs)
        load.stage(
            shop.COMBINED_STAGING_TABLE, lambda: shop.build_combined_staging(sides)
        )
        load_tables(load, lambda: sides)
    else:
        load_tables(load, lambda: Sides.of(shop.read_files(warehouse.spark, files)))


def load_extracts(extracts: ShopExtracts, warehouse: Warehouse) -> None:
    """Load a new warehouse from extracts that are already tabular."""
    load = Load.begin(warehouse, staging=[FINAL_STAGING_TABLE], targets=TARGET_TABLES)
    load_tables(load, lambda: Sides.of(extracts))


def append_delivery(sides: Sides, warehouse: Warehouse) -> None:
    """Append an incremental batch whose products, lines and users are already tabular."""
    load_tables(
        Load.begin(warehouse, Mode.APPEND, targets=TARGET_TABLES), lambda: sides
    )


def load_tables(load: Load, get_sides: Callable[[], Sides]) -> None:
    """Load final staging, the dimensions, the header fact and the junction fact, in that order."""
    warehouse = load.warehouse
    spark = load.warehouse.spark
    clean_sides = (
        None
        if load.finished >= {FINAL_STAGING_TABLE, NEW_LINES}
        else _prepare_incremental_sides(load, get_sides())
    )

    def write_new_lines() -> int:
        return warehouse.replace(
            NEW_LINES, get_loadable_lines(_restore_source_lines(clean_sides))
        )

    staging, _ = run_concurrently(
        spark,
        lambda: stage_final(load, lambda: clean_sides),
        lambda: load.step(NEW_LINES, write_new_lines, audited=False),
    )
    # Prefer the products input: it has each description once, while staging repeats it per line.
    placeholders_df = staging.filter("product_id = 0")
    products_df = (
        union_by_name([clean_sides.products, placeholders_df])
        if clean_sides
        else staging
    )
    run_concurrently(
        spark,
        lambda: load_dimensions(load, products_df, DIM_PRODUCT),
        lambda: load_dimensions(load, staging, DIM_CITY, DIM_CUSTOMER, DIM_DATE),
    )
    load_headers(load, staging)
    run_concurrently(
        spark, lambda: _load_lines(load, staging), lambda: fill_staging_keys(load)
    )
    load.store_audit()


def stage_final(load: Load, get_clean_sides: Callable[[], Sides]) -> DataFrame:
    """Write final staging with empty surrogate key columns, and return it without them."""
    staging = load.stage(
        FINAL_STAGING_TABLE, lambda: shop.build_final_staging(get_clean_sides())
    )
    load.warehouse.add_columns(
        FINAL_STAGING_TABLE, dict.fromkeys(STAGING_KEYS, "string")
    )
    return staging.drop(*STAGING_KEYS)


def load_dimensions(load: Load, staging: DataFrame, *tables: Table) -> None:
    """Load the given dimensions (all four by default) concurrently from staging."""
    load_tasks = (
        partial(
            _load_table, load, table, partial(DIMENSION_BUILDERS[table.name], staging)
        )
        for table in tables or DIMENSIONS
    )
    run_concurrently(load.warehouse.spark, *load_tasks)


def load_headers(load: Load, staging: DataFrame) -> None:
    """Load the sale header fact."""
    table = load.warehouse.layout(FACT_SALE)
    _load_table(load, table, lambda: fact_sale(build_sale_headers(staging), table))


def fill_staging_keys(load: Load) -> None:
    """Populate the staging table's four surrogate keys, once the referenced rows are loaded.

    Except in append mode, this load created those rows, so the keys are derived without a shuffle.
    """

    def write() -> int:
        if load.mode is Mode.APPEND:
            return backfill_staging_keys(load.warehouse)
        staging = load.warehouse.read(FINAL_STAGING_TABLE)
        return load.warehouse.replace(
            FINAL_STAGING_TABLE, staging.withColumns(_derive_staging_keys())
        )

    load.step("staging_keys", write, audited=False)


def backfill_staging_keys(warehouse: Warehouse) -> int:
    """Backfill staging with the stored dimension and header keys, even if assigned externally.

    Unmatched rows keep their key, and a row with multiple matches fails the job.
    """
    staging = warehouse.read(FINAL_STAGING_TABLE)
    derived_keys = _derive_staging_keys()
    for table in (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE, FACT_SALE):
        if warehouse.exists(table.name):
            staging = update_surrogate_keys(
                staging, table, warehouse.read(table.name), derived_keys[table.key]
            )
    return warehouse.replace(FINAL_STAGING_TABLE, staging)


def read_customers(warehouse: Warehouse) -> DataFrame:
    """Read the customer dimension joined to its `city`."""
    cities_df = broadcast_if_fits(warehouse.read(DIM_CITY.name))
    return lookup(warehouse.read(DIM_CUSTOMER.name), cities_df, ["city_key"])


def read_headers(warehouse: Warehouse) -> DataFrame:
    """Read one row per sale header, joined to its customer, customer city and date."""
    customer_columns = (*CUSTOMER_GRAIN, "city")
    headers_df = join_dimensions_and_catalogue(
        warehouse.read(FACT_SALE.name),
        read_customers(warehouse).select("customer_key", *customer_columns),
        catalogue=warehouse.read(DIM_DATE.name).select("date_key", "sale_date"),
    )
    return headers_df.select("sale_key", "sales_id", "sale_date", *customer_columns)


def read_sale_lines(
    warehouse: Warehouse, lines_df: DataFrame | None = None
) -> DataFrame:
    """Join the stored junction rows, or `lines_df` if given, to their headers and products."""
    if lines_df is None:
        lines_df = warehouse.read(FACT_SALE_PRODUCT.name).select(
            *FACT_SALE_PRODUCT.columns
        )
    products_df = warehouse.read(DIM_PRODUCT.name).select(
        "product_key", *PRODUCT_GRAIN, "category"
    )
    key_columns = [FACT_SALE_PRODUCT.key]
    derived_columns = {"total_sale": F.expr("price * quantity")}
    lines_df = encode_key_columns(
        compact_derived_columns(lines_df, derived_columns), key_columns
    )
    lines_df = join_dimensions_and_catalogue(
        lines_df, read_headers(warehouse), catalogue=products_df
    )
    return restore_derived_columns(
        decode_key_columns(lines_df, key_columns), derived_columns
    ).drop("sale_key", "product_key")


def read_lines_by_sale_ids(warehouse: Warehouse, sale_ids_df: DataFrame) -> DataFrame:
    """Read the junction rows whose header matches one of the distinct ids in `sale_ids_df`."""
    headers_df = bloom_semi_join(
        warehouse.read(FACT_SALE.name), sale_ids_df, ["sales_id"]
    )
    lines_df = warehouse.read(FACT_SALE_PRODUCT.name).select(*FACT_SALE_PRODUCT.columns)
    return bloom_semi_join(
        lines_df, materialize(headers_df.select("sale_key")), ["sale_key"]
    )


def preview_sale_lines(staging: DataFrame) -> DataFrame:
    """Compute the `LINE_COLUMNS` that `read_sale_lines` would return after loading `staging`."""
    return _with_earliest_sale_date(
        get_staged_sales(staging).select(*LINE_COLUMNS), SALE_GRAIN
    )


def preview_sold_products(extracts: ShopExtracts) -> DataFrame:
    """Preview the junction fact's `sales_id` and `product_id` pairs, which need no user data."""
    sale_lines_df = Sides.of(extracts).known_lines().filter(IS_SALE)
    return sale_lines_df.selectExpr("sales_id", "productid AS product_id")


def preview_purchases(extracts: ShopExtracts) -> DataFrame:
    """Preview the sale, header date and product of each purchase by a non-placeholder customer."""
    sides = Sides.of(extracts)
    customers_df = sides.users.filter("userid != 0").select("userid").distinct()
    purchases_df = semi_join(
        sides.known_lines().filter(IS_SALE), customers_df, ["userid"]
    ).selectExpr(
        "sales_id",
        "date AS sale_date",
        "userid AS customer_id",
        "productid AS product_id",
    )
    return _with_earliest_sale_date(purchases_df, ["sales_id", "customer_id"])


def _prepare_incremental_sides(load: Load, sides: Sides) -> Sides:
    """Clean a batch's inputs, excluding lines that are already loaded.

    Cleaning merges null quantities with 0, so each line tracks the distinction in `was_null`.
    """
    if load.mode is Mode.APPEND:
        sides = replace(
            sides, lines=filter_unloaded_lines(load.warehouse, materialize(sides.lines))
        )
    lines_df = shop.tidy(sides.lines.withColumn("was_null", F.isnull("quantity")))
    null_flags = F.expr(
        "array_distinct(array(min(was_null), max(was_null))) AS was_null"
    )
    deduplicated_df = lines_df.groupBy(*lines_df.drop("was_null").columns).agg(
        null_flags
    )
    return replace(sides.tidy(), lines=deduplicated_df).materialized()


def _restore_source_lines(clean_sides: Sides) -> Sides:
    lines_df = clean_sides.lines.withColumn("was_null", F.explode("was_null"))
    source_columns = {
        "quantity": F.expr("if(was_null, NULL, quantity)"),
        "date": F.col("sale_date"),
    }
    return replace(clean_sides, lines=lines_df.withColumns(source_columns))


def _load_table(load: Load, table: Table, rows: Callable[[], DataFrame]) -> None:
    is_append = load.mode is Mode.APPEND
    load.fill(
        table,
        lambda: (
            resolve_foreign_keys(load.warehouse, table, rows()) if is_append else rows()
        ),
    )


def _load_lines(load: Load, staging: DataFrame) -> None:
    """Load the junction fact, then record its cart lines in `LOADED_LINES`."""
    warehouse = load.warehouse
    is_incremental = load.mode is Mode.APPEND and warehouse.exists(LOADED_LINES)
    # Salt the key: once staged, a new line may equal a loaded one (e.g. quantity null versus 0).
    salt = warehouse.read(LOADED_LINES).count() if is_incremental else 0
    _load_table(load, FACT_SALE_PRODUCT, lambda: fact_sale_product(staging, salt=salt))
    write_table = warehouse.append if is_incremental else warehouse.replace
    load.step(
        LOADED_LINES,
        lambda: write_table(LOADED_LINES, warehouse.read(NEW_LINES)),
        audited=False,
    )


def _with_earliest_sale_date(
    lines_df: DataFrame, sale_grain: Sequence[str]
) -> DataFrame:
    """Set each line's date to its sale's earliest. Only the few multi-date sales are joined."""
    lines_df = materialize(lines_df)
    date_ranges_df = lines_df.groupBy(*sale_grain).agg(
        min_nulls_first("sale_date"), F.max("sale_date").alias("latest")
    )
    multi_date_df = materialize(date_ranges_df.filter("NOT sale_date <=> latest"))
    joined_df = lookup(
        lines_df, multi_date_df, sale_grain, [F.struct("sale_date").alias("header")]
    )
    header_date = F.expr("if(header IS NULL, sale_date, header.sale_date)")
    return joined_df.withColumn("sale_date", header_date).drop("header")


def _derive_staging_keys() -> dict[str, Column]:
    """Derive the `STAGING_KEYS`, assuming this library loaded the dimension and header rows."""
    return {
        "product_key": DIM_PRODUCT.derive_key(),
        "customer_key": DIM_CUSTOMER.derive_key(),
        "date_key": _date_key(),
        "sale_key": F.when(F.expr(IS_SALE), FACT_SALE.derive_key()),
    }


def _date_key() -> Column:
    return F.when(F.col("sale_date").isNotNull(), DIM_DATE.derive_key())
