"""Retail snowflake schema: the star schema with separate city, country and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import calendar_attributes, month_partition_value
from starloom.operators.joins import lookup, update_from
from starloom.operators.links import (
    compact_derived_columns,
    join_dimensions_and_catalogue,
    restore_derived_columns,
)
from starloom.operators.merge import resolve_stored_keys
from starloom.operators.sieve import bloom_lookup
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans import retail
from starloom.plans.loading import Load, Mode
from starloom.plans.retail import CUSTOMER_GRAIN, DIM_PRODUCT, RAW_TABLES
from starloom.session import run_concurrently
from starloom.sources.extracts import RetailExtracts, RetailFiles
from starloom.sources.files import ROW_LABEL
from starloom.sources.scratch import materialize
from starloom.sources.tables import MONTH_COLUMN, Table
from starloom.sources.warehouse import Warehouse

DIM_COUNTRY = Table(
    "dim_country", dict(country_key="string", country="string"), grain=("country",)
)
DIM_CITY = Table(
    "dim_city",
    dict(city_key="string", city="string", country="string", country_key="string"),
    grain=("city", "country"),
)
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
        age="bigint",
        gender="string",
        city_key="string",
        is_primary="boolean",
    ),
    grain=CUSTOMER_GRAIN,
)
DIM_DATE = Table(
    "dim_date",
    dict(
        date_key="string",
        transaction_date="timestamp_ntz",
        is_weekend="boolean",
        month="bigint",
        year="bigint",
        quarter="bigint",
        half_year="bigint",
    ),
    grain=("transaction_date",),
    rising="transaction_date",
)
FACT = Table(
    "fact_transaction",
    dict(
        transaction_key="string",
        transaction_id="string",
        quantity="bigint",
        transaction_price="double",
        sales="double",
        product_key="string",
        customer_key="string",
        date_key="string",
    ),
    grain=("transaction_id",),
    rising="transaction_id",
)
DIMENSIONS = (DIM_PRODUCT, DIM_COUNTRY, DIM_CITY, DIM_CUSTOMER, DIM_DATE)
TARGET_TABLES = (*DIMENSIONS, FACT)

# (child, parent) tables of each foreign key, which has the same name as the parent's key.
LINKS = (
    (FACT, DIM_PRODUCT),
    (FACT, DIM_CUSTOMER),
    (FACT, DIM_DATE),
    (DIM_CUSTOMER, DIM_CITY),
    (DIM_CITY, DIM_COUNTRY),
)

MEASURES = ("transaction_id", "quantity", "transaction_price", "sales")
_DATE_ATTRIBUTES = (
    "transaction_date",
    "is_weekend",
    "month",
    "year",
    "quarter",
    "half_year",
)
_CUSTOMER_ATTRIBUTES = (*CUSTOMER_GRAIN, "city", "country")
_PRODUCT_ATTRIBUTES = ("product_id", "product_name", "category")


def dim_country(customers: DataFrame) -> DataFrame:
    """Build the country dimension with one row per distinct country, including null."""
    return DIM_COUNTRY.keyed(customers.select("country").distinct())


def dim_city(customers: DataFrame) -> DataFrame:
    """Build one dimension row per city and country. `country_key` is null if either is null."""
    has_city_and_country = F.expr("city IS NOT NULL AND country IS NOT NULL")
    cities = customers.select("city", "country").distinct()
    return DIM_CITY.keyed(
        cities.withColumn(
            "country_key", F.when(has_city_and_country, DIM_COUNTRY.derive_key())
        )
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build one dimension row per customer id and name. Rows with the same id share a city key."""
    unique_members, duplicate_candidates = retail.split_unique_members(
        retail.normalize_customers(customers), DIM_CUSTOMER
    )
    city_key = DIM_CITY.derive_key()
    has_id_and_city = F.expr("customer_id IS NOT NULL AND city IS NOT NULL")
    unique_members = unique_members.withColumn(
        "city_key", F.when(has_id_and_city, city_key)
    )
    deduplicated = retail.deduplicate_members(duplicate_candidates, DIM_CUSTOMER)
    deduplicated = lookup(
        deduplicated,
        _get_customer_locations(duplicate_candidates),
        ["customer_id"],
        [city_key.alias("city_key")],
    )
    return DIM_CUSTOMER.keyed(unique_members.unionByName(deduplicated))


def dim_date(transactions: DataFrame) -> DataFrame:
    """Build one dimension row per `transaction_time`, including null. Gaps are not filled."""
    timestamps = transactions.selectExpr(
        "transaction_time AS transaction_date"
    ).distinct()
    return DIM_DATE.keyed(
        timestamps.withColumns(calendar_attributes("transaction_date"))
    )


def fact_rows(
    warehouse: Warehouse, transactions: DataFrame, fact_table: Table = FACT
) -> DataFrame:
    """Build fact rows from transactions with unique ids, with keys to the stored dimensions.

    The date dimension is nearly as large as the fact table, so its key is derived to avoid a join.
    """
    joined = retail.link(
        transactions,
        warehouse.read(DIM_CUSTOMER.name),
        warehouse.read(DIM_PRODUCT.name),
    )
    date_columns = {
        "date_key": DIM_DATE.derive_key("transaction_time"),
        MONTH_COLUMN: month_partition_value("transaction_time"),
    }
    return fact_table.keyed(joined.withColumns(date_columns))


def incremental_fact_rows(
    warehouse: Warehouse, transactions: DataFrame, fact_table: Table
) -> DataFrame:
    """Build `fact_rows` for a batch, reusing any date keys already assigned by another loader."""
    stored_dates = warehouse.read(DIM_DATE.name)
    return resolve_stored_keys(
        fact_rows(warehouse, transactions, fact_table), DIM_DATE, stored_dates
    )


def migrate(
    files: RetailFiles,
    warehouse: Warehouse,
    mode: Mode | str = Mode.CREATE,
    *,
    by_month: bool = False,
) -> None:
    """Migrate the three CSV exports into a snowflake schema in the warehouse.

    Raises `StepFailed` on the first error; `Mode.RESUME` continues from the failed step.
    `by_month` partitions the fact table so that a stream can overwrite individual months.
    """
    fact_table = FACT.by_month() if by_month else FACT
    load = Load.begin(
        warehouse, mode, staging=RAW_TABLES, targets=(*DIMENSIONS, fact_table)
    )
    load_tables(load, retail.stage_files(load, files))


def load_extracts(extracts: RetailExtracts, warehouse: Warehouse) -> None:
    """Load a new snowflake schema from extracts that are already tables and need no staging."""
    load_tables(Load.begin(warehouse, targets=TARGET_TABLES), extracts)


def load_customer_extract(customers: DataFrame, warehouse: Warehouse) -> None:
    """Create and load only the country, city and customer dimensions from the customer extract."""
    load_customers(
        Load.begin(warehouse, targets=(DIM_COUNTRY, DIM_CITY, DIM_CUSTOMER)), customers
    )


def load_geography(load: Load, customers: DataFrame) -> None:
    """Load the country and city dimensions."""
    run_concurrently(
        load.warehouse.spark,
        lambda: load.fill(DIM_COUNTRY, lambda: dim_country(customers)),
        lambda: load.fill(DIM_CITY, lambda: dim_city(customers), DIM_COUNTRY),
    )


def load_customers(load: Load, customers: DataFrame) -> None:
    """Load the geography dimensions, then customers. Existing customer ids keep their city key."""

    def build_members() -> DataFrame:
        members = dim_customer(customers)
        if load.mode is not Mode.APPEND:
            return members
        members = resolve_stored_keys(
            members, DIM_CITY, load.warehouse.read(DIM_CITY.name)
        )
        stored_city_keys = load.warehouse.read(DIM_CUSTOMER.name).groupBy("customer_id")
        stored_city_keys = stored_city_keys.agg(F.min(DIM_CITY.key).alias(DIM_CITY.key))
        return update_from(members, stored_city_keys, ["customer_id"], [DIM_CITY.key])

    load_geography(load, customers)
    retail.load_members(load, DIM_CUSTOMER, build_members)


def load_tables(load: Load, staged: RetailExtracts) -> None:
    """Load the five dimensions before the fact table to preserve referential integrity."""
    transactions = retail.normalize_transactions(staged.transactions)
    run_concurrently(
        load.warehouse.spark,
        lambda: retail.load_dim_product(load, staged.products),
        lambda: load_customers(load, staged.customers),
        lambda: load.fill(DIM_DATE, lambda: dim_date(transactions)),
    )
    deduplicated = retail.deduplicate_by_transaction_id(transactions)
    fact_table = load.warehouse.layout(FACT)
    load.fill(
        fact_table,
        lambda: fact_rows(load.warehouse, deduplicated, fact_table),
        DIM_DATE,
    )


def link_cities_by_name(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Reassign stored customers' city keys by name only, for extracts with unreliable countries.

    A customer id's candidates are all stored cities matching a city name on any of its rows. The
    name from its earliest matching row is used, with ties broken alphabetically by country.
    Returns the number of `candidates` per `customer_id`, which identifies ambiguous matches.
    """
    cities_by_name = warehouse.read(DIM_CITY.name).groupBy("city")
    cities_by_name = cities_by_name.agg(
        F.count("*").alias("namesakes"),
        F.expr("min_by(city_key, struct(country IS NULL, country)) AS city_key"),
    )
    customer_cities = retail.normalize_customers(customers).groupBy(
        "customer_id", "city"
    )
    customer_cities = customer_cities.agg(F.min(ROW_LABEL).alias(ROW_LABEL))
    city_matches = materialize(
        lookup(customer_cities, cities_by_name, ["city"], how="inner")
        .groupBy("customer_id")
        .agg(
            F.sum("namesakes").alias("candidates"),
            F.min_by("city_key", ROW_LABEL).alias("city_key"),
        )
    )
    stored = warehouse.read(DIM_CUSTOMER.name)
    updated = update_from(stored, city_matches, ["customer_id"], ["city_key"])
    warehouse.replace(DIM_CUSTOMER.name, updated)
    return city_matches.drop("city_key")


def read_cities(warehouse: Warehouse) -> DataFrame:
    """Read the city dimension with `linked_country` looked up by country key."""
    linked_country = F.col("country").alias("linked_country")
    return lookup(
        warehouse.read(DIM_CITY.name),
        warehouse.read(DIM_COUNTRY.name),
        ["country_key"],
        [linked_country],
    )


def read_sales(warehouse: Warehouse, annotations: DataFrame | None = None) -> DataFrame:
    """Return one row per stored fact, joined to its dimension attributes.

    `annotations` holds a subset of fact keys and extra columns to join onto those facts.
    """
    facts = warehouse.read(FACT.name)
    annotation_columns = []
    if annotations is not None:
        facts = bloom_lookup(facts, annotations, [FACT.key])
        annotation_columns = annotations.drop(FACT.key).columns
    cities = read_cities(warehouse).selectExpr(
        "city_key", "city", "linked_country AS country"
    )
    customers = lookup(
        warehouse.read(DIM_CUSTOMER.name), broadcast_if_fits(cities), ["city_key"]
    )
    # A fact with no matching date row has null date attributes, so skip null timestamps.
    date_formulas = {
        name: F.when(F.isnotnull("transaction_date"), formula)
        for name, formula in calendar_attributes("transaction_date").items()
    }
    sales = join_dimensions_and_catalogue(
        compact_derived_columns(facts, retail.amount_formula()),
        compact_derived_columns(
            warehouse.read(DIM_DATE.name).select("date_key", *_DATE_ATTRIBUTES),
            date_formulas,
        ),
        customers.select("customer_key", *_CUSTOMER_ATTRIBUTES),
        catalogue=warehouse.read(DIM_PRODUCT.name).select(
            "product_key", *_PRODUCT_ATTRIBUTES
        ),
        own=FACT,
    )
    sales = restore_derived_columns(
        restore_derived_columns(sales, date_formulas), retail.amount_formula()
    )
    return sales.select(
        FACT.key,
        *MEASURES,
        *_DATE_ATTRIBUTES,
        *_CUSTOMER_ATTRIBUTES,
        *_PRODUCT_ATTRIBUTES,
        *annotation_columns,
    )


def preview_sales(extracts: RetailExtracts) -> DataFrame:
    """Preview the post-migration `read_sales` output, minus the fact key, without writing."""
    normalized = retail.normalize_customers(extracts.customers)
    customers = retail.deduplicate_by_arrival(normalized, "customer_id").select(
        *CUSTOMER_GRAIN
    )
    customers = lookup(
        customers,
        _get_customer_locations(normalized),
        ["customer_id"],
        ["city", "country"],
    )
    sales = retail.join_primary_members(
        _build_dated_facts(extracts), customers, "customer_id"
    )
    return sales.select(
        *MEASURES, *_DATE_ATTRIBUTES, *_CUSTOMER_ATTRIBUTES, *_PRODUCT_ATTRIBUTES
    )


def preview_product_sales(extracts: RetailExtracts) -> DataFrame:
    """Return `preview_sales` without the customer columns, avoiding the customer join."""
    return _build_dated_facts(extracts).select(
        *MEASURES, *_DATE_ATTRIBUTES, *_PRODUCT_ATTRIBUTES
    )


def _build_dated_facts(extracts: RetailExtracts) -> DataFrame:
    facts = retail.build_priced_facts(extracts).withColumnRenamed(
        "transaction_time", "transaction_date"
    )
    return facts.withColumns(calendar_attributes("transaction_date"))


def _get_customer_locations(customers: DataFrame) -> DataFrame:
    """Return the first row with a non-null city for each customer id.

    The country comes from the same row, because city names are not unique across countries.
    """
    return retail.deduplicate_by_arrival(
        customers.filter("city IS NOT NULL"), "customer_id"
    )
