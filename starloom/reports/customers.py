"""Retail customer purchase reports. Only star schema sales with a customer and a date are used."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import month_start
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def aggregate_by_customer_day(sales: DataFrame) -> DataFrame:
    """Aggregate `transactions` and `sales` per customer and active day."""
    valid_sales = sales.dropna(subset=["customer_id", "transaction_date"])
    return valid_sales.groupBy("customer_id", "transaction_date").agg(
        F.count("*").alias("transactions"), sum_or_zero("sales").alias("sales")
    )


def compute_rfm(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer.

    Recency is relative to the latest sale across all customers, so it doesn't depend on the run date.
    """
    customers = materialize(
        aggregate_by_customer_day(sales)
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("active_days"),
            F.sum("sales").alias("sales"),
        )
    )
    latest_date = customers.agg(F.max("last_date")).scalar()
    recency = F.datediff(latest_date, "last_date").cast("long").alias("recency_days")
    return customers.select(*customers.columns[:3], recency, *customers.columns[3:])


def value(sales: DataFrame) -> DataFrame:
    """Return the `compute_rfm` metrics with a `frequency_percentile` column.

    The percentile is the share of customers with an equal or lower transaction count.
    """
    rfm = compute_rfm(sales)
    # N transactions yield at most sqrt(2N) distinct counts, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("transactions")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = F.sum("count").over(cumulative_window) / F.sum("count").over(
        total_window
    )
    percentiles = (
        rfm.groupBy("transactions")
        .count()
        .withColumn("frequency_percentile", percentile)
    )
    return lookup(rfm, percentiles, ["transactions"], ["frequency_percentile"])


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    valid_sales = sales.dropna(subset=["customer_id", "transaction_date"])
    # The date range bounds each customer's set of months, regardless of transaction volume.
    months = F.collect_set(month_start("transaction_date")).alias("months")
    activity = valid_sales.groupBy("customer_id").agg(months)
    activity = activity.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    months_since = F.expr(
        "bigint(round(months_between(month, cohort_month))) AS months_since"
    )
    active_counts = activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = active_counts.withColumn("cohort_size", cohort_size)
    return cohorts.selectExpr("*", "active_customers / cohort_size AS retention")
