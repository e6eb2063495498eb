"""Predict which customers will buy again."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.reports.customers import aggregate_by_customer_day
from starloom.sources.scratch import materialize

_FEATURES = (
    "log1p(recency)",
    "log1p(tenure)",
    "log1p(visits)",
    "log1p(recent_visits)",
    # Recency relative to the customer's typical interval between visits.
    "log1p(recency * visits / (tenure - recency + 30))",
    "recency / (tenure + 1)",
)


def score_repeat_purchases(sales: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Return each customer's purchase `probability` and outcome for the last `horizon_days`.

    That period is held out. A logistic regression is trained on features from one horizon before
    the cutoff and labels up to the cutoff, then applied to features as of the cutoff. No data after
    the cutoff leaks into the features or training labels.
    """
    daily_activity = materialize(aggregate_by_customer_day(sales).drop("sales"))
    (latest_date,) = daily_activity.agg(F.max("transaction_date")).first()
    horizon = timedelta(days=horizon_days)
    cutoff = (latest_date or date.max) - horizon

    train_df = materialize(
        _build_customer_features(daily_activity, cutoff - horizon, horizon_days)
    )
    example_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < example_count:
        probability = _fit_probability_expr(train_df)
    else:
        probability = F.lit((positive_count + 1) / (example_count + 2))
    return _build_customer_features(daily_activity, cutoff, horizon_days).select(
        "customer_id",
        "prior_transactions",
        "bought_again",
        probability.alias("probability"),
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as an expression over the `_build_customer_features` columns."""
    features = [F.expr(feature) for feature in _FEATURES]
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (feature * weight for feature, weight in zip(features, weights))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_customer_features(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the `bought_again` label for customers known at `cutoff`."""
    activity_with_age = daily_activity.withColumn(
        "age", F.datediff(F.lit(cutoff), "transaction_date")
    )
    agg_exprs = (
        "sum(transactions) FILTER (WHERE age >= 0) AS prior_transactions",
        "min(age) FILTER (WHERE age >= 0) AS recency",
        "max(age) AS tenure",
        "count_if(age >= 0) AS visits",
        f"count_if(age >= 0 AND age < {horizon_days}) AS recent_visits",
        f"bool_or(age < 0 AND age >= -{horizon_days}) AS bought_again",
    )
    return (
        activity_with_age.groupBy("customer_id")
        .agg(*map(F.expr, agg_exprs))
        .filter("visits > 0")
    )
