"""Retail sales reports by geography, time, product and customer demographics.

Each report takes the output of `read_sales` or `preview_sales` for the star or snowflake schema.
Sums ignore nulls, include returns and default to 0. Rollups are pre-aggregated at their finest
grain, so the facts are aggregated once regardless of the number of levels.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.functions.times import month_start
from starloom.operators.dedup import top_per_key
from starloom.operators.reshape import append_null_row

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def by_geography(sales: DataFrame) -> DataFrame:
    """Roll up transactions, distinct customers, quantity and sales by city, country and overall."""
    customer_totals = sales.groupBy("country", "city", "customer_id").agg(
        F.count("*").alias("transactions"), *_sum_aggregates("quantity", "sales")
    )
    # Append a null row so the grand total appears even for empty input.
    customer_totals = append_null_row(customer_totals)
    rollup = customer_totals.rollup("country", "city").agg(
        _rollup_level({0b00: "city", 0b01: "country", 0b11: "all"}),
        *_sum_aggregates("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        *_sum_aggregates("quantity", "sales"),
    )
    rollup = rollup.filter("transactions > 0 OR grain = 'all'")
    return rollup.selectExpr("grain", "* EXCEPT (grain)")


def by_calendar(sales: DataFrame) -> DataFrame:
    """Roll up dated snowflake sales by month, quarter, half-year and year, with a weekend split."""
    periods = ("year", "half_year", "quarter", "month")
    dated_sales = sales.filter("transaction_date IS NOT NULL")
    monthly_totals = dated_sales.groupBy(*periods).agg(
        F.count("*").alias("transactions"),
        F.count_if("is_weekend").alias("weekend_transactions"),
        F.sum("sales").alias("sales"),
        F.expr("sum(sales) FILTER (WHERE is_weekend) AS weekend_sales"),
        F.expr("sum(sales) FILTER (WHERE NOT is_weekend) AS weekday_sales"),
    )
    rollup = monthly_totals.rollup(*periods).agg(
        _rollup_level(
            {0b000: "month", 0b001: "quarter", 0b011: "half_year", 0b111: "year"}
        ),
        *_sum_aggregates(*monthly_totals.columns[len(periods) :]),
    )
    return rollup.filter("grain IS NOT NULL").selectExpr("grain", "* EXCEPT (grain)")


def by_demographic(sales: DataFrame) -> DataFrame:
    """Build a cube of star schema sales over gender, ten-year age band and category.

    `rolled_up` is a bitmask of the rolled-up columns: 4 for gender, 2 for age band, 1 for category.
    """
    segment_totals = sales.groupBy(
        "gender", F.expr("age - pmod(age, 10) AS age_band"), "category"
    ).agg(
        F.count("*").alias("transactions"),
        F.count("sales").alias("priced"),
        *_sum_aggregates("quantity", "sales"),
    )
    cube = segment_totals.cube("gender", "age_band", "category").agg(
        F.grouping_id().cast("long").alias("rolled_up"),
        *_sum_aggregates("transactions", "quantity", "sales"),
        F.try_divide(F.sum("sales"), F.sum("priced")).alias("mean_sale"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by units sold per country and year, breaking ties by lowest id."""
    valid_sales = sales.dropna(subset=["country", "year", "product_id"])
    products = valid_sales.groupBy("country", "year", "product_id", "product_name")
    products = products.agg(*_sum_aggregates("quantity", "sales"))
    order_by = [F.desc("quantity"), "product_id"]
    return top_per_key(
        products, ["country", "year"], order_by, top_n, "place"
    ).selectExpr(
        "country",
        "year",
        "bigint(place)",
        "product_id",
        "product_name",
        "quantity",
        "sales",
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly sales per category with prior-month, prior-year and year-to-date values."""
    dated_sales = sales.filter("transaction_date IS NOT NULL")
    grouped = dated_sales.groupBy(
        "category", month_start("transaction_date").alias("month_start")
    )
    month_index = F.expr("year(month_start) * 12 + month(month_start)")
    category_window = Window.partitionBy("category").orderBy(month_index)
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        month_index
    )
    total_sales = F.sum("sales")
    return grouped.agg(*_sum_aggregates("sales")).withColumns(
        {
            "previous_month_sales": total_sales.over(
                category_window.rangeBetween(-1, -1)
            ),
            "previous_year_sales": total_sales.over(
                category_window.rangeBetween(-12, -12)
            ),
            "year_to_date_sales": total_sales.over(ytd_window),
        }
    )


def estimate_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per country and month, including all rollup levels.

    Builds one HyperLogLog sketch per country and month, then merges them for the coarser levels.
    """
    sketches = (
        sales.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("country", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("transactions"),
            # Hash the id because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )
    cube = sketches.cube("country", "month_start").agg(
        _rollup_level(
            {0b00: "country_month", 0b01: "country", 0b10: "month", 0b11: "all"}
        ),
        *_sum_aggregates("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    return cube.selectExpr("grain", "* EXCEPT (grain)")


def estimate_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per category and year, with rank error of 1/`accuracy`."""
    grouped = sales.filter("sales IS NOT NULL").groupBy("category", "year")
    return grouped.agg(
        F.count("*").alias("transactions"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("at"),
    ).selectExpr("* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99")


def _sum_aggregates(*columns: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in columns]


def _rollup_level(level_names: Mapping[int, str]) -> Column:
    """Map the grouping id (one bit per rolled-up column) to a rollup level name."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{name}'" for grouping_id, name in level_names.items()
    )
    return F.expr(f"CASE grouping_id() {cases} END AS grain")
