"""Forecast the daily units sold per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def backtest_forecast(
    sales: DataFrame, test_days: int = 28, half_life: float = 28
) -> DataFrame:
    """Forecast the last `test_days` from prior history, alongside actuals and a baseline.

    The seasonal naive baseline repeats the last training week. The forecast is a category's level
    times a day-of-week factor. Factors are estimated from transaction counts across all categories
    and training days. The level is the weighted median of deseasonalized daily demand, with weights
    that halve every `half_life` days of age. Unlike a mean, the median is robust to outliers such
    as bulk orders.
    """
    valid_sales = sales.dropna(subset=["category", "transaction_date"])
    daily_sales = materialize(
        valid_sales.groupBy("category", "transaction_date").agg(
            F.count("*").alias("transactions"),
            sum_or_zero("quantity").alias("quantity"),
        )
    )
    (test_start,) = daily_sales.agg(
        F.date_sub(F.max("transaction_date"), test_days - 1)
    ).first()
    test_start = F.lit(test_start).cast("date")
    daily_sales = daily_sales.withColumn(
        "day", F.datediff("transaction_date", test_start)
    )
    train_df = daily_sales.filter("day < 0")

    weekday = F.expr("pmod(day, 7)")
    weekday_mean = train_df.agg(F.sum("transactions") / 7).scalar()
    factors = train_df.groupBy(weekday.alias("weekday")).agg(
        F.sum("transactions").alias("seen")
    )
    factors = factors.select("weekday", (F.col("seen") / weekday_mean).alias("factor"))

    day_offsets = F.explode(
        F.sequence(F.least("first_sold", F.lit(-7)), F.lit(test_days - 1))
    )
    date_spine = train_df.groupBy("category").agg(F.min("day").alias("first_sold"))
    date_spine = date_spine.withColumn("day", day_offsets).withColumn(
        "weekday", weekday
    )
    date_spine = lookup(date_spine, daily_sales, ["category", "day"], ["quantity"])
    date_spine = materialize(lookup(date_spine, factors, ["weekday"]).fillna(0))

    levels = _estimate_demand_levels(
        date_spine.filter("day BETWEEN first_sold AND -1 AND factor > 0"), half_life
    )
    baseline = F.col("quantity").alias("baseline_quantity")
    last_week = date_spine.filter("day BETWEEN -7 AND -1")
    test_df = lookup(
        date_spine.filter("day >= 0"), last_week, ["category", "weekday"], [baseline]
    )
    return lookup(test_df, levels, ["category"]).select(
        "category",
        F.date_add(test_start, "day").alias("forecast_date"),
        F.col("quantity").alias("actual_quantity"),
        "baseline_quantity",
        F.expr("greatest(level * factor, 0) AS forecast_quantity"),
    )


def _estimate_demand_levels(history: DataFrame, half_life: float) -> DataFrame:
    """Compute each category's weighted median `level`. Window partitions have one row per day."""
    daily_levels = history.selectExpr(
        "category",
        "day",
        "quantity / factor AS level",
        f"pow(2, day / {half_life}) AS weight",
    )
    category_window = Window.partitionBy("category")
    cumulative_weight = F.sum("weight").over(category_window.orderBy("level", "day"))
    daily_levels = daily_levels.withColumn(
        "past_half", 2 * cumulative_weight >= F.sum("weight").over(category_window)
    )
    return (
        daily_levels.filter("past_half")
        .groupBy("category")
        .agg(F.min("level").alias("level"))
    )
