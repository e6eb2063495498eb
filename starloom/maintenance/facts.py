"""Fact table maintenance: monthly restatements, late-arriving dimensions and as-of joins."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import month_start
from starloom.operators.dedup import keep_first, get_latest_changes
from starloom.operators.joins import anti_join, lookup
from starloom.operators.merge import upsert
from starloom.operators.ordered import as_of_join
from starloom.operators.reshape import union_by_name
from starloom.operators.sieve import bloom_semi_join, bloom_lookup
from starloom.plans import retail, star
from starloom.plans.retail import DIM_PRODUCT, IS_PRIMARY
from starloom.plans.star import DIM_CUSTOMER
from starloom.session import run_concurrently
from starloom.sources.scratch import materialize
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def upsert_transactions(
    warehouse: Warehouse, accepted: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Upsert the latest `accepted` row per transaction id, by `order_by`, into the fact table.

    Keys are preserved. If the table is partitioned by month, unaffected partitions are not
    rewritten. Returns a monthly summary: the fact count before, the rows replaced and written,
    and the fact count, quantity and sales after.
    """
    fact = warehouse.layout(star.FACT)
    with_ids = accepted.filter("transaction_id IS NOT NULL")
    latest = keep_first(with_ids, ["transaction_id"], list(map(F.desc, order_by)))
    dimensions = (warehouse.read(table.name) for table in (DIM_CUSTOMER, DIM_PRODUCT))
    upsert_rows = materialize(star.fact_rows(retail.link(latest, *dimensions), fact))

    month = month_start("transaction_date").alias("month_start")
    replaced = F.lit(1).alias("replaced")
    flagged = bloom_lookup(
        warehouse.read(fact.name), upsert_rows, [fact.key], [replaced]
    )
    before = materialize(
        flagged.groupBy(month).agg(
            F.count("*").alias("facts_before"), F.count("replaced").alias("rows_out")
        )
    )
    upsert(warehouse, fact, upsert_rows)

    incoming = upsert_rows.select(month, F.lit(1).alias("rows_in"))
    after = warehouse.read(fact.name)
    after = after.select(month, F.lit(1).alias("facts_after"), "quantity", "sales")
    metrics = (
        "facts_before",
        "rows_out",
        "rows_in",
        "facts_after",
        "quantity",
        "sales",
    )
    by_month = union_by_name([before, incoming, after]).groupBy("month_start")
    return by_month.agg(*(sum_or_zero(name).alias(name) for name in metrics))


def add_late_members(
    warehouse: Warehouse, customer_updates: DataFrame, product_updates: DataFrame
) -> None:
    """Insert a member for each id found only in the change logs, using its latest change."""

    def insert_members(table: Table, changes: DataFrame) -> int:
        natural_key = table.grain[0]
        latest = get_latest_changes(
            changes.filter(F.isnotnull(natural_key)), [natural_key]
        )
        missing = anti_join(
            latest, warehouse.read(table.name).filter(IS_PRIMARY), [natural_key]
        )
        return warehouse.append(
            table.name, table.keyed(missing.withColumn(IS_PRIMARY, F.lit(True)))
        )

    run_concurrently(
        warehouse.spark,
        partial(
            insert_members, DIM_CUSTOMER, retail.normalize_customers(customer_updates)
        ),
        partial(
            insert_members, DIM_PRODUCT, retail.normalize_products(product_updates)
        ),
    )


def repair_links(warehouse: Warehouse, staged_transactions: DataFrame) -> DataFrame:
    """Backfill foreign keys and prices for facts whose customer or product arrived late.

    Natural keys come from the staged rows because the fact table only stores surrogate keys.
    Existing foreign keys never change. Returns the current state of every fact that had a null
    foreign key, with flags showing what was repaired.
    """
    fact = warehouse.layout(star.FACT)
    unlinked = warehouse.read(fact.name).filter(
        "customer_key IS NULL OR product_key IS NULL"
    )
    unlinked = materialize(unlinked)
    source_rows = retail.normalize_transactions(staged_transactions)
    source_rows = bloom_semi_join(
        source_rows, unlinked, ["transaction_id"], match_nulls=True
    )
    dimensions = (warehouse.read(table.name) for table in (DIM_CUSTOMER, DIM_PRODUCT))
    resolved = retail.link(
        retail.deduplicate_by_arrival(source_rows, "transaction_id"), *dimensions
    )

    resolved_values = F.struct(
        "customer_key", "product_key", "transaction_price", "sales"
    ).alias("offer")
    flagged = lookup(
        unlinked, resolved, ["transaction_id"], [resolved_values], match_nulls=True
    ).selectExpr(
        "*",
        "customer_key IS NULL AND offer.customer_key IS NOT NULL AS customer_repaired",
        "product_key IS NULL AND offer.product_key IS NOT NULL AS product_repaired",
    )
    flag_by_column = {
        "customer_key": "customer_repaired",
        "product_key": "product_repaired",
        "transaction_price": "product_repaired",
        "sales": "product_repaired",
    }
    repairs = {
        name: F.expr(f"if({flag}, offer.{name}, {name})")
        for name, flag in flag_by_column.items()
    }
    result = materialize(flagged.withColumns(repairs).drop("offer"))
    upsert(warehouse, fact, result.filter("customer_repaired OR product_repaired"))
    return result


def price_as_of(
    transactions: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each fact with its price at transaction time and the dimension's `listed_price`.

    The listed price applies before a product's first change and to facts with a null timestamp.
    """
    facts = retail.deduplicate_raw_transactions(transactions)
    facts = facts.select("transaction_id", "product_id", "transaction_time", "quantity")
    listed_prices = retail.deduplicate_by_arrival(
        retail.normalize_products(products), "product_id"
    )
    listed_prices = listed_prices.selectExpr(
        "product_id", "price", "price AS listed_price"
    )
    # Attach the listed price to every price version to avoid a second join against the facts.
    changes = retail.normalize_products(updates).filter("product_id IS NOT NULL")
    price_history = union_by_name(
        [
            listed_prices,
            lookup(changes, listed_prices, ["product_id"], ["listed_price"]),
        ]
    )
    priced = as_of_join(
        facts,
        price_history.withColumnRenamed("price", "price_as_of"),
        "product_id",
        "transaction_time",
        since=["changed_at", "update_id"],
        take=["listed_price", "price_as_of", "update_id"],
        match_nulls=True,
    )
    return priced.withColumn("sales", F.expr("quantity * price_as_of"))


def customer_as_of(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Join each fact to the customer version that was valid at transaction time.

    Facts with a null timestamp get the initial state from the extract. Facts that predate every
    version get nulls.
    """
    facts = retail.deduplicate_raw_transactions(transactions)
    return as_of_join(
        facts.select("transaction_id", "customer_id", "transaction_time", "quantity"),
        history,
        "customer_id",
        "transaction_time",
        since=["valid_from"],
        take=["customer_key", "version", "last_name", "city", "country"],
    )
