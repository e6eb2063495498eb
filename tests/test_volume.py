"""Check that loads and reads stay within per-sale byte budgets when tables are too large to broadcast."""

import random
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starloom.maintenance.erasure import erase_inactive
from starloom.maintenance.facts import upsert_transactions
from starloom.operators import links, sieve, sizes
from starloom.operators.clean import MASK
from starloom.operators.joins import lookup
from starloom.operators.merge import upsert
from starloom.plans import junction, retail, shop, snowflake, star
from starloom.sources.extracts import RetailExtracts, ShopExtracts
from starloom.sources.tables import MONTH_COLUMN
from starloom.sources.warehouse import Warehouse
from starloom.streaming.retail import DAILY_SALES, add_daily_sales
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    settings,
    write_with_external_keys,
    write_extracts,
)

NUM_SALES = 10_000
LARGE_SCALE_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


def get_shuffle_file_sizes(local_dirs: list[str]) -> dict[Path, int]:
    file_sizes = {}
    for local_dir in local_dirs:
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
    return file_sizes


@contextmanager
def shuffling_at_most(spark: SparkSession, bytes_per_sale: int) -> Iterator[None]:
    """Run the block under LARGE_SCALE_CONF and assert that shuffle writes stay within `bytes_per_sale`.

    Shuffle files are polled throughout the block because Spark deletes them once they are no longer needed.
    """
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_block_manager.localDirsString())
    stop_event = Event()
    initial_sizes = get_shuffle_file_sizes(local_dirs)
    observed_sizes = {}

    def poll_shuffle_files() -> None:
        while not stop_event.wait(0.05):
            observed_sizes.update(get_shuffle_file_sizes(local_dirs))

    poller = Thread(target=poll_shuffle_files)
    poller.start()
    try:
        with settings(spark, LARGE_SCALE_CONF):
            yield
    finally:
        stop_event.set()
        poller.join()
    observed_sizes.update(get_shuffle_file_sizes(local_dirs))
    actual_bytes_per_sale = (
        sum(size for path, size in observed_sizes.items() if path not in initial_sizes)
        // NUM_SALES
    )
    assert actual_bytes_per_sale <= bytes_per_sale


@pytest.fixture(scope="module")
def extracts_dir(tmp_path_factory) -> str:
    """Write synthetic customer, product and sales extracts with 1% of transactions duplicated."""
    rng = random.Random(0)

    def make_random_string() -> str:
        return rng.randbytes(6).hex()

    def make_timestamp(index: int) -> str:
        return str(datetime(2024, 1, 1) + timedelta(minutes=7 * index))

    sales = [
        (
            f"T{n:06}",
            f"C{rng.randrange(500)}",
            f"P{rng.randrange(300)}",
            make_timestamp(n),
            1 + n % 3,
        )
        for n in range(NUM_SALES)
    ]
    carts = [
        (
            n,
            rng.randint(1, 500),
            make_timestamp(n),
            [(product_id, 1) for product_id in rng.sample(range(1, 301), 4)],
        )
        for n in range(1, NUM_SALES // 4 + 1)
    ]
    extracts = {
        "retail_customers": [
            (n, f"C{n}", make_random_string(), make_random_string(), "", "", "", "Rio")
            for n in range(500)
        ],
        "retail_products": [
            (n, f"P{n}", make_random_string(), "toys", n / 4) for n in range(300)
        ],
        "retail_transactions": [
            (n, *sale) for n, sale in enumerate(sales + sales[::100])
        ],
        "shop_products": [
            (n, make_random_string(), n / 4, make_random_string(), "toys")
            for n in range(1, 301)
        ],
        "shop_users": [
            (
                n,
                make_random_string(),
                make_random_string(),
                None,
                None,
                (make_random_string(), make_random_string()),
            )
            for n in range(1, 501)
        ],
        "shop_carts": carts,
    }
    return write_extracts(tmp_path_factory.mktemp("volume"), extracts)


@pytest.fixture(scope="module")
def exports(spark, extracts_dir) -> RetailExtracts:
    return RetailExtracts.read(spark, extracts_dir)


@pytest.fixture(scope="module")
def stored_snowflake(spark, exports) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    snowflake.load_extracts(exports, warehouse)
    return warehouse


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_bloom_lookup_matches_plain_lookup(spark, how, match_nulls):
    df = spark.range(2_000).selectExpr("nullif(id % 1500 - 9, 5) AS key", "id")
    lookup_df = spark.range(300).selectExpr(
        "int(nullif(id % 200 * 7 - 9, 5)) AS key", "id AS value"
    )
    options = dict(how=how, match_nulls=match_nulls)
    with settings(spark, LARGE_SCALE_CONF):
        actual = collect_sorted_rows(
            sieve.bloom_lookup(df, lookup_df, ["key"], **options)
        )
    assert actual == collect_sorted_rows(lookup(df, lookup_df, ["key"], **options))


def test_catalogue_is_broadcast_only_within_size_limit(spark):
    small_df = spark.range(1_000)
    large_df = spark.range(100_000_000)
    with settings(spark, LARGE_SCALE_CONF):
        assert sizes.broadcast_if_fits(small_df) is not small_df
        assert sizes.broadcast_if_fits(large_df) is large_df


@pytest.fixture(scope="module")
def stored_star(spark, exports) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    star.load_extracts(exports, warehouse)
    return warehouse


def test_star_read_shuffles_narrow_rows_once(spark, stored_star):
    expected = collect_sorted_rows(star.read_sales(stored_star))
    with shuffling_at_most(spark, 100):
        assert collect_sorted_rows(star.read_sales(stored_star)) == expected


def test_join_dimensions_matches_and_preserves_keys_of_any_format(spark):
    uuid = "0123abcd-0000-4000-8000-00000000beef"
    keys = [
        uuid,
        uuid.upper(),
        uuid.replace("-", ""),
        f"{uuid}\n",
        "x" * 16,
        "é",
        "",
        None,
    ]
    fact_rows = [(key, str(index), key) for index, key in enumerate(keys)]
    fact_df = create_dataframe(
        spark,
        "transaction_key string, transaction_id string, product_key string",
        fact_rows,
    )
    dimension_df = create_dataframe(
        spark, "product_key string, number int", zip(keys, range(len(keys)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(
            links.join_dimensions(fact_df, dimension_df, own=star.FACT)
        )
    assert actual == collect_sorted_rows(lookup(fact_df, dimension_df, ["product_key"]))


@pytest.fixture(scope="module")
def stored_shop(spark, extracts_dir) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    junction.load_extracts(ShopExtracts.read(spark, extracts_dir), warehouse)
    return warehouse


def test_read_sale_lines_shuffles_narrow_rows_once(spark, stored_shop):
    expected = collect_sorted_rows(junction.read_sale_lines(stored_shop))
    with shuffling_at_most(spark, 170):
        assert collect_sorted_rows(junction.read_sale_lines(stored_shop)) == expected


def test_keys_are_backfilled_without_shuffling_staging(spark, stored_shop, warehouse):
    for table in junction.DIMENSIONS:
        warehouse.create(table.name, stored_shop.read(table.name))
    staging_df = stored_shop.read(shop.FINAL_STAGING_TABLE)
    warehouse.create(
        shop.FINAL_STAGING_TABLE, staging_df.withColumn("customer_key", F.lit("stale"))
    )
    with shuffling_at_most(spark, 100):
        junction.backfill_staging_keys(warehouse)
        assert collect_sorted_rows(
            warehouse.read(shop.FINAL_STAGING_TABLE)
        ) == collect_sorted_rows(staging_df)


def test_backfill_uses_external_keys_and_preserves_unmatched_rows(
    stored_shop, warehouse
):
    warehouse.create(
        "dim_product", stored_shop.read("dim_product").filter("product_id > 9")
    )
    write_with_external_keys(warehouse, [junction.DIM_PRODUCT])
    staging_df = stored_shop.read(shop.FINAL_STAGING_TABLE)
    old_key_sql = "if(product_id < 5, NULL, 'old')"
    warehouse.create(
        shop.FINAL_STAGING_TABLE,
        staging_df.withColumn("product_key", F.expr(old_key_sql)),
    )
    junction.backfill_staging_keys(warehouse)
    expected_key = F.expr(f"if(product_id > 9, reverse(product_key), {old_key_sql})")
    assert collect_sorted_rows(
        warehouse.read(shop.FINAL_STAGING_TABLE)
    ) == collect_sorted_rows(staging_df.withColumn("product_key", expected_key))


def test_snowflake_read_shuffles_narrow_rows_twice(spark, stored_snowflake):
    expected = collect_sorted_rows(snowflake.read_sales(stored_snowflake))
    with shuffling_at_most(spark, 220):
        assert collect_sorted_rows(snowflake.read_sales(stored_snowflake)) == expected


def test_upsert_does_not_shuffle_unchanged_rows(spark, stored_star, warehouse):
    fact_df = stored_star.read(star.FACT.name)
    update_condition = "transaction_id LIKE '%00'"
    warehouse.create(star.FACT.name, fact_df)
    corrected_df = fact_df.withColumn(
        "quantity", F.expr(f"if({update_condition}, 9, quantity)")
    )
    with shuffling_at_most(spark, 25):
        upsert(warehouse, star.FACT, corrected_df.filter(update_condition))
        assert collect_sorted_rows(
            warehouse.read(star.FACT.name)
        ) == collect_sorted_rows(corrected_df)


def test_facts_are_partitioned_by_month_with_packed_keys(
    spark, stored_snowflake, warehouse
):
    fact_df = stored_snowflake.read(snowflake.FACT.name)
    fact_df = fact_df.withColumn(MONTH_COLUMN, F.expr("'2024-0' || quantity"))
    with shuffling_at_most(spark, 115):
        warehouse.create("facts", fact_df)
        assert collect_sorted_rows(warehouse.read("facts")) == collect_sorted_rows(
            fact_df
        )


def test_keyed_staging_is_shuffled_once(spark, exports, stored_star, warehouse):
    with shuffling_at_most(spark, 130):
        star.load_through_staging(exports, warehouse)
        assert collect_sorted_rows(
            warehouse.read(star.FACT.name)
        ) == collect_sorted_rows(stored_star.read(star.FACT.name))


def test_direct_load_shuffles_sales_once(spark, exports, warehouse):
    with shuffling_at_most(spark, 72):
        star.load_direct(exports, warehouse)
        assert (
            warehouse.read(star.FACT.name).dropna().count()
            == exports.transactions.count()
        )


def test_cart_batch_does_not_shuffle_all_loaded_lines(spark, stored_shop):
    batch_df = stored_shop.read(junction.LOADED_LINES).filter("sales_id <= 100")
    batch_df = batch_df.withColumn("quantity", F.expr("if(sales_id = 7, 2, quantity)"))
    with shuffling_at_most(spark, 8):
        assert (
            collect_sorted_rows(
                junction.filter_unloaded_lines(stored_shop, batch_df), "sales_id"
            )
            == [(7,)] * 4
        )


def test_read_lines_by_sale_ids_avoids_full_shuffle(spark, stored_shop):
    sale_ids_df = spark.range(1, 201).toDF("sales_id")
    expected = collect_sorted_rows(
        junction.read_sale_lines(stored_shop).filter("sales_id <= 200")
    )
    with shuffling_at_most(spark, 100):
        lines_df = junction.read_lines_by_sale_ids(stored_shop, sale_ids_df)
        assert (
            collect_sorted_rows(junction.read_sale_lines(stored_shop, lines_df))
            == expected
        )


def test_star_load_shuffles_sales_once(spark, exports, stored_star, warehouse):
    with shuffling_at_most(spark, 90):
        star.load_extracts(exports, warehouse)
        assert collect_sorted_rows(
            warehouse.read(star.FACT.name)
        ) == collect_sorted_rows(stored_star.read(star.FACT.name))


def test_large_load_fails_on_invalid_timestamp_in_duplicate_row(
    spark, exports, warehouse
):
    corrupted_timestamp = F.expr(f"if(row_label = {NUM_SALES}, 'soon', timestamp)")
    sales_df = exports.transactions.withColumn("timestamp", corrupted_timestamp)
    with settings(spark, LARGE_SCALE_CONF), pytest.raises(
        RuntimeError, match="Unreadable timestamp: soon"
    ):
        star.load_extracts(
            RetailExtracts(exports.customers, exports.products, sales_df), warehouse
        )


def test_restatement_shuffles_only_rewritten_month_partitions(
    spark, exports, warehouse
):
    star.load_extracts(exports, warehouse, by_month=True)
    corrections_df = spark.range(100).selectExpr(
        "id AS line_id",
        "format_string('T%06d', 9900 + id) AS transaction_id",
        "'C1' AS customer_id",
        "'P1' AS product_id",
        "TIMESTAMP_NTZ '2024-03-01' AS transaction_time",
        "1L AS quantity",
    )
    with shuffling_at_most(spark, 70):
        monthly_counts = collect_sorted_rows(
            upsert_transactions(warehouse, corrections_df),
            "rows_out",
            "rows_in",
            "facts_after",
        )
        assert monthly_counts == [(0, 0, 6_378), (0, 100, 100), (100, 0, 3_522)]


def test_facts_stay_within_storage_budget_after_create_append_and_replace(
    stored_star, warehouse
):
    fact_df = stored_star.read(star.FACT.name)
    for write in (warehouse.create, warehouse.append, warehouse.replace):
        write("facts", fact_df)
        stored_df = warehouse.read("facts")
        total_bytes = sum(
            Path(path.removeprefix("file:")).stat().st_size
            for path in stored_df.inputFiles()
        )
        bytes_per_sale = total_bytes // stored_df.count()
        assert bytes_per_sale <= 38


def test_sales_batch_does_not_shuffle_previously_counted_rows(
    spark, exports, warehouse
):
    warehouse.create("dim_product", retail.dim_product(exports.products))
    add_daily_sales(warehouse, exports.transactions.filter("row_label % 50 != 1"), 0)
    with shuffling_at_most(spark, 25):
        add_daily_sales(warehouse, exports.transactions.filter("row_label % 50 < 2"), 1)
        assert collect_sorted_rows(
            warehouse.read(DAILY_SALES.name).agg(F.sum("row_count"))
        ) == [(NUM_SALES,)]


def test_snowflake_read_does_not_shuffle_derivable_values(spark, stored_snowflake):
    with shuffling_at_most(spark, 125):
        assert len(snowflake.read_sales(stored_snowflake).collect()) == NUM_SALES


def test_modified_values_and_orphaned_keys_are_read_as_stored(
    spark, stored_snowflake, warehouse
):
    overrides_by_table = {
        snowflake.FACT.name: dict(
            sales="CASE quantity WHEN 1 THEN NULL WHEN 2 THEN sales - 1 ELSE sales END",
            date_key="if(transaction_id LIKE '%7', 'lost', date_key)",
            product_key="if(transaction_id LIKE '%8', 'lost', product_key)",
        ),
        snowflake.DIM_DATE.name: dict(year="if(month = 1, 2023, year)"),
    }
    for table in snowflake.TARGET_TABLES:
        column_overrides = {
            name: F.expr(sql)
            for name, sql in overrides_by_table.get(table.name, {}).items()
        }
        warehouse.create(
            table.name, stored_snowflake.read(table.name).withColumns(column_overrides)
        )
    expected_df = warehouse.read(snowflake.FACT.name)
    for dimension in (snowflake.DIM_DATE, retail.DIM_PRODUCT):
        expected_df = expected_df.join(
            warehouse.read(dimension.name), dimension.key, "left"
        )
    columns = ("transaction_id", "sales", "is_weekend", "month", "year", "product_name")
    with settings(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(
            snowflake.read_sales(warehouse), *columns
        ) == collect_sorted_rows(expected_df, *columns)


@pytest.mark.parametrize("threshold", ["-1", "1", "32m"])
def test_catalogue_join_handles_duplicate_and_missing_keys(spark, threshold):
    fact_df = create_dataframe(
        spark, "shop string, item string", [("s", "a"), ("s", "b"), ("t", "c"), ("s",)]
    )
    shops_df = create_dataframe(spark, "shop string, city string", [("s", "Rio")])
    items_df = create_dataframe(
        spark, "item string, size int", [("a", 1), ("a", 1), ("c", 2), (None, 3)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_sorted_rows(
            links.join_dimensions_and_catalogue(fact_df, shops_df, catalogue=items_df)
        )
    assert actual == collect_sorted_rows(
        lookup(lookup(fact_df, shops_df, ["shop"]), items_df, ["item"])
    )


def test_monotonically_increasing_labels_are_stored_compactly(spark, warehouse):
    for write in (warehouse.create, warehouse.append):
        write("labels", spark.range(0, 101 * NUM_SALES, 101, numPartitions=1))
    files = warehouse.read("labels").inputFiles()
    assert (
        sum(Path(path.removeprefix("file:")).stat().st_size for path in files)
        < NUM_SALES
    )


def test_star_read_does_not_shuffle_product_keys(spark, stored_star):
    with shuffling_at_most(spark, 36):
        assert len(star.read_sales(stored_star).collect()) == NUM_SALES


@pytest.fixture(scope="module")
def many_customers(spark, tmp_path_factory) -> RetailExtracts:
    """Return synthetic extracts in which 2% of customers share an ID and 5% have no transactions."""
    rng = random.Random(1)
    customers = [
        (n, f"C{n - (n % 100 == 1)}" if n != 7 else None)
        + tuple(rng.randbytes(8).hex() for _ in range(5))
        + ("Rio" if n % 3 else None,)
        for n in range(NUM_SALES)
    ]
    sales = [
        (n, f"T{n}", f"C{n}", None, "2024-01-01", 1) for n in range(NUM_SALES) if n % 20
    ]
    extracts = {"retail_customers": customers, "retail_transactions": sales}
    return RetailExtracts.read(
        spark, write_extracts(tmp_path_factory.mktemp("people"), extracts)
    )


@pytest.mark.parametrize("model", [star, snowflake])
def test_only_customers_with_duplicate_ids_are_shuffled(spark, many_customers, model):
    expected = collect_sorted_rows(model.dim_customer(many_customers.customers))
    with shuffling_at_most(spark, 60):
        assert (
            collect_sorted_rows(model.dim_customer(many_customers.customers))
            == expected
        )


def test_final_staging_shuffles_lines_for_only_one_join(spark, extracts_dir):
    join_inputs = (
        shop.Sides.of(ShopExtracts.read(spark, extracts_dir)).tidy().materialized()
    )
    expected = collect_sorted_rows(shop.build_final_staging(join_inputs))
    with shuffling_at_most(spark, 55):
        assert collect_sorted_rows(shop.build_final_staging(join_inputs)) == expected


def test_read_sale_lines_does_not_shuffle_keys_as_strings(spark, stored_shop):
    with shuffling_at_most(spark, 100):
        assert len(junction.read_sale_lines(stored_shop).collect()) == NUM_SALES


def test_erasure_does_not_shuffle_active_customers(spark, many_customers, warehouse):
    warehouse.create(retail.RAW_CUSTOMERS, many_customers.customers)
    star.load_extracts(many_customers, warehouse)
    with shuffling_at_most(spark, 250):
        erase_inactive(warehouse)
    inactive_df = many_customers.customers.join(
        many_customers.transactions, "customerid", "left_anti"
    )
    for table_name in (retail.RAW_CUSTOMERS, star.DIM_CUSTOMER.name):
        customers_df = retail.normalize_customers(warehouse.read(table_name))
        assert customers_df.count() == NUM_SALES
        assert collect_sorted_rows(
            customers_df.filter(customers_df.email == MASK), "customer_id"
        ) == collect_sorted_rows(inactive_df, "customerid")


def test_sales_batch_shuffles_only_duplicate_rows(spark, exports, warehouse):
    warehouse.create("dim_product", retail.dim_product(exports.products))
    with shuffling_at_most(spark, 25):
        add_daily_sales(warehouse, exports.transactions, 0)
    with settings(spark, LARGE_SCALE_CONF):
        add_daily_sales(warehouse, exports.transactions, 1)
        add_daily_sales(warehouse, exports.transactions.filter("row_label < 0"), 2)
    assert collect_sorted_rows(
        warehouse.read(DAILY_SALES.name).agg(F.sum("row_count"))
    ) == [(NUM_SALES,)]
