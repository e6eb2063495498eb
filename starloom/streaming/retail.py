"""Streaming loads for the retail warehouse: transactions, product changes and daily totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.numbers import sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.merge import Precedence, insert_distinct, insert_missing, upsert
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans import retail, snowflake
from starloom.plans.retail import DIM_PRODUCT, IS_PRIMARY
from starloom.sources.files import ROW_LABEL
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.batches import start

# Streamed tables track each record's source row so upserts can resolve conflicts with late data.
_FACT_LINEAGE_COLUMNS = {ROW_LABEL: "bigint"}
_PRODUCT_LINEAGE_COLUMNS = {"update_id": "bigint", "changed_at": "timestamp_ntz"}

DAILY_SALES = Table(
    "daily_category_sales",
    dict(
        total_key="string",
        transaction_date="date",
        category="string",
        row_count="bigint",
        quantity="bigint",
        sales="double",
        last_batch="bigint",
    ),
    grain=("transaction_date", "category"),
)
# Deduplication state: each distinct transaction row in the totals and the batch it first came in.
COUNTED_ROWS = Table(
    "daily_category_rows",
    dict(
        row_key="string",
        transaction_id="string",
        product_id="string",
        transaction_time="timestamp_ntz",
        quantity="bigint",
        batch="bigint",
    ),
    grain=("transaction_id", "customer_id", "product_id", "timestamp_text", "quantity"),
    rising="transaction_id",
)
_TOTAL_COLUMNS = ("row_count", "quantity", "sales")


def follow_transactions(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream into the snowflake fact and date dimension. Load customers and products first.

    Deduplicates by transaction ID, keeping the lowest row label across all batches. Facts loaded
    by an earlier migration are left unchanged.
    """
    fact_table = snowflake.FACT.with_columns(**_FACT_LINEAGE_COLUMNS)
    warehouse.define(snowflake.DIM_DATE)
    warehouse.define(fact_table.by_month())
    warehouse.add_columns(fact_table.name, _FACT_LINEAGE_COLUMNS)
    fact_table = warehouse.layout(fact_table)

    def process_batch(batch: DataFrame, _: int) -> None:
        normalized_df = retail.normalize_transactions(batch)
        insert_missing(warehouse, snowflake.DIM_DATE, snowflake.dim_date(normalized_df))
        facts_df = snowflake.incremental_fact_rows(
            warehouse, retail.deduplicate_by_transaction_id(normalized_df), fact_table
        )
        upsert(
            warehouse, fact_table, facts_df, Precedence((ROW_LABEL,), lowest_wins=True)
        )

    return start(warehouse, fact_table.name, transactions, process_batch, every)


def follow_product_changes(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each product's latest change into the product dimension.

    Late-arriving changes never overwrite newer ones, and existing surrogate keys are preserved.
    """
    table = DIM_PRODUCT.with_columns(**_PRODUCT_LINEAGE_COLUMNS)
    warehouse.define(table)
    warehouse.add_columns(table.name, _PRODUCT_LINEAGE_COLUMNS)

    def process_batch(batch: DataFrame, _: int) -> None:
        existing_df = warehouse.read(table.name)
        changed_df = retail.get_changed_members(
            retail.normalize_products(batch), existing_df, table
        )
        precedence = Precedence(("changed_at", "update_id"), lowest_wins=False)
        upsert(warehouse, table, changed_df, precedence)

    return start(warehouse, table.name, updates, process_batch, every)


def follow_daily_sales(
    warehouse: Warehouse, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated transaction totals into `DAILY_SALES`. Load products first.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict Spark's built-in
    deduplication state. Previously seen rows are tracked in the `COUNTED_ROWS` table instead.
    """
    process_batch = partial(add_daily_sales, warehouse)
    return start(warehouse, DAILY_SALES.name, transactions, process_batch, every)


def add_daily_sales(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    """Add a batch's new rows to the totals, using `last_batch` to make replays idempotent."""
    warehouse.define(COUNTED_ROWS)
    warehouse.define(DAILY_SALES)

    def build_counted_rows(source_df: DataFrame) -> DataFrame:
        tagged_df = source_df.withColumns(
            {"timestamp_text": F.col("timestamp"), "batch": F.lit(number)}
        )
        return COUNTED_ROWS.keyed(retail.normalize_transactions(tagged_df))

    insert_distinct(warehouse, COUNTED_ROWS, batch.drop(ROW_LABEL), build_counted_rows)

    new_rows_df = warehouse.read(COUNTED_ROWS.name).filter(F.col("batch") == number)
    products_df = warehouse.read(DIM_PRODUCT.name).filter(IS_PRIMARY)
    product_lookup_df = broadcast_if_fits(
        products_df.select("product_id", "category", "price")
    )
    new_rows_df = lookup(
        new_rows_df, product_lookup_df, ["product_id"], match_nulls=True
    )
    transaction_date = F.col("transaction_time").cast("date").alias("transaction_date")
    batch_totals_df = (
        retail.priced(new_rows_df)
        .groupBy(transaction_date, "category")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("quantity").alias("quantity"),
            sum_or_zero("sales").alias("sales"),
            F.lit(number).alias("last_batch"),
        )
    )
    previous_totals = F.struct(*_TOTAL_COLUMNS, "last_batch").alias("so_far")
    existing_df = warehouse.read(DAILY_SALES.name)
    totals_df = lookup(
        DAILY_SALES.keyed(batch_totals_df),
        existing_df,
        [DAILY_SALES.key],
        [previous_totals],
    )
    running_totals = {
        name: F.expr(f"{name} + coalesce(so_far.{name}, 0)") for name in _TOTAL_COLUMNS
    }
    pending_df = totals_df.filter("so_far IS NULL OR so_far.last_batch < last_batch")
    upsert(warehouse, DAILY_SALES, pending_df.withColumns(running_totals))
