"""Evaluate the models on holdout data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.definitions import build_definition_sql
from starloom.learning import queries
from starloom.learning.categories import predict_categories
from starloom.learning.demand import backtest_forecast
from starloom.learning.recommendations import recommend
from starloom.learning.repeat_purchase import score_repeat_purchases
from starloom.learning.segments import segment_customers
from starloom.plans import previews
from tests.support import create_dataframe, collect_sorted_rows, run_sql


def as_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_sorted_rows(df), columns=df.columns)


def run_sql_definition(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(build_definition_sql(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def test_segments_are_compact(spark, medium_dir):
    result = as_pandas(queries.customer_segments(spark, medium_dir)).set_index(
        "customer_id"
    )
    customer_value = (
        run_sql_definition("customer_value", medium_dir)
        .set_index("customer_id")
        .sort_index()
    )
    log_rfm = np.log1p(
        customer_value[["recency_days", "transactions", "sales"]]
        .clip(lower=0)
        .to_numpy()
    )
    features = result.drop(columns="segment").to_numpy()
    assert features == pytest.approx(
        (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    )

    centroids = result.groupby("segment").mean().to_numpy()
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_identical_customers_share_a_segment(spark):
    schema = (
        "customer_id string, recency_days bigint, transactions bigint, sales double"
    )
    activity = create_dataframe(
        spark, schema, [(customer_id, 3, 7, -1.0) for customer_id in "abc"]
    )
    assert collect_sorted_rows(segment_customers(activity)) == [
        (customer_id, 0.0, 0.0, 0.0, 0) for customer_id in "abc"
    ]


def test_repeat_purchase_scores_meet_auc_and_calibration_thresholds(spark, medium_dir):
    result = as_pandas(queries.repeat_purchase_scores(spark, medium_dir)).set_index(
        "customer_id"
    )
    sales = run_sql_definition("star_sales", medium_dir).dropna(
        subset=["customer_id", "transaction_date"]
    )
    is_holdout = sales.transaction_date > sales.transaction_date.max() - timedelta(
        days=90
    )
    assert (
        result.prior_transactions.to_dict()
        == sales[~is_holdout].customer_id.value_counts().to_dict()
    )
    assert (
        result.bought_again == result.index.isin(sales[is_holdout].customer_id)
    ).all()

    num_positive = result.bought_again.sum()
    num_negative = (~result.bought_again).sum()
    rank_sum = result.probability.rank()[result.bought_again].sum()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.75
    assert result.probability.mean() == pytest.approx(
        result.bought_again.mean(), abs=0.1
    )


def test_holdout_sales_do_not_leak_into_scores_or_forecast(spark, small_dir):
    sales = previews.star_sales(spark, small_dir).dropna(
        subset=["customer_id", "category"]
    )
    (latest_date,) = sales.agg(F.max("transaction_date")).first()
    filtered_sales = sales.where(
        ~F.datediff(F.lit(latest_date), "transaction_date").between(1, 27)
    )
    for model in (score_repeat_purchases, backtest_forecast):
        full_result, filtered_result = (
            as_pandas(model(df)) for df in (sales, filtered_sales)
        )
        assert not full_result.equals(filtered_result)
        assert list(full_result.iloc[:, -1]) == pytest.approx(
            list(filtered_result.iloc[:, -1])
        )


def test_repeat_purchase_score_defaults_to_half_without_training_data(spark):
    rows = [("a", date(2024, 1, 1), 1.0), ("a", date(2024, 4, 15), 1.0)]
    sales = create_dataframe(
        spark, "customer_id string, transaction_date date, sales double", rows
    )
    assert collect_sorted_rows(score_repeat_purchases(sales)) == [("a", 1, True, 0.5)]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    result = as_pandas(queries.category_demand_forecast(spark, medium_dir))
    sales = run_sql_definition("star_sales", medium_dir).dropna(
        subset=["category", "transaction_date"]
    )
    holdout_start = sales.transaction_date.max() - timedelta(days=27)
    daily_quantity = (
        sales.groupby(["category", "transaction_date"]).quantity.sum().to_dict()
    )
    assert (
        len(result)
        == 28 * sales[sales.transaction_date < holdout_start].category.nunique()
    )
    for category, day, actual, baseline, forecast in result.itertuples(index=False):
        baseline_date = holdout_start + timedelta(
            days=(day - holdout_start).days % 7 - 7
        )
        assert actual == daily_quantity.get((category, day), 0)
        assert baseline == daily_quantity.get((category, baseline_date), 0)
        assert 0 <= forecast < float("inf")
    errors = result[["forecast_quantity", "baseline_quantity"]].sub(
        result.actual_quantity, axis=0
    )
    assert errors.forecast_quantity.abs().sum() < errors.baseline_quantity.abs().sum()


def test_forecast_weights_full_history_by_half_life(spark):
    rows = [
        (date(2024, 1, 1) + timedelta(days=day), 1 if day >= 140 else 9)
        for day in range(238)
    ]
    sales = create_dataframe(spark, "transaction_date date, quantity bigint", rows)
    sales = sales.withColumn("category", F.lit("a"))
    for half_life, expected in ((28, 1.0), (1_000, 9.0)):
        forecast = backtest_forecast(sales, half_life=half_life)
        assert set(collect_sorted_rows(forecast, "forecast_quantity")) == {(expected,)}


def test_predicted_categories_beat_majority_class_baseline(spark, medium_dir):
    result = as_pandas(queries.missing_category_prediction(spark, medium_dir))
    products = run_sql_definition("junction_dim_product", medium_dir).query(
        "product_id != 0"
    )
    columns = ["product_id", "product_name", "category"]
    assert result[columns].to_numpy().tolist() == sorted(
        products[columns].to_numpy().tolist()
    )
    labelled = result[result.category != "NA"]
    assert result.predicted_category.isin(labelled.category).all()
    accuracy = (labelled.category == labelled.predicted_category).mean()
    assert accuracy >= labelled.category.value_counts(normalize=True).max() + 0.15


def test_labels_do_not_leak_within_a_product_id(spark):
    schema = (
        "product_id bigint, product_name string, description string, category string"
    )
    rows = [
        (1, "Kettle", "kettle kettle", "own"),
        (1, "Kettle XL", "kettle", "own"),
        (2, "KETTLE", "", "kitchen"),
        (3, "Spade", "", "garden"),
        (4, "spade", "NA", "NA"),
    ]
    result = predict_categories(create_dataframe(spark, schema, rows)).where(
        "product_id IN (1, 4)"
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == [
        "kitchen",
        "kitchen",
        "garden",
    ]
    single_label_result = predict_categories(
        create_dataframe(spark, schema, [*rows[:2], (5, "", "", "NA")])
    )
    assert collect_sorted_rows(
        single_label_result, "product_id", "predicted_category"
    ) == [(1, None), (1, None), (5, "own")]


def test_recommendations_are_unpurchased_complete_and_beat_popularity_baseline(
    spark, medium_dir
):
    result = as_pandas(queries.product_recommendations(spark, medium_dir))
    lines = (
        run_sql_definition("sale_lines", medium_dir)
        .dropna(subset="sale_date")
        .query("customer_id != 0")
    )
    is_holdout = lines.sale_date > lines.sale_date.max() - timedelta(days=90)
    holdout_purchases = set(
        zip(lines[is_holdout].customer_id, lines[is_holdout].product_id)
    )
    buyer_counts = lines[~is_holdout].groupby("product_id").customer_id.nunique()
    popularity_ranking = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )
    purchased = lines[~is_holdout].groupby("customer_id").product_id.agg(set)
    assert set(result.customer_id) == set(purchased.index)

    hits_over_baseline = 0
    for customer, recommendations in result.groupby("customer_id"):
        eligible = [
            product
            for product in popularity_ranking
            if product not in purchased[customer]
        ]
        assert list(recommendations.place) == list(range(1, min(10, len(eligible)) + 1))
        assert recommendations.product_id.is_unique and set(
            recommendations.product_id
        ) <= set(eligible)
        assert recommendations.score.is_monotonic_decreasing
        hits_over_baseline += sum(
            (customer, product) in holdout_purchases
            for product in recommendations.product_id
        )
        hits_over_baseline -= sum(
            (customer, product) in holdout_purchases for product in eligible[:10]
        )
    assert hits_over_baseline > 0


def test_recommends_all_remaining_products_when_few_are_unpurchased(spark):
    purchases = [(1, product) for product in range(1, 29)] + [(2, 29), (2, 30)]
    rows = [(sale, *purchase) for sale, purchase in enumerate(purchases)]
    recommendations = recommend(
        create_dataframe(
            spark, "sales_id bigint, customer_id bigint, product_id bigint", rows
        )
    )
    expected = [(1, 29), (1, 30)] + [(2, product) for product in range(1, 11)]
    assert collect_sorted_rows(recommendations, "customer_id", "product_id") == expected


def test_recommends_all_co_purchased_products_without_truncation(spark):
    co_purchases = [
        (sale, sale, product) for sale in range(10, 30) for product in range(100, 140)
    ]
    unrelated = [(line // 2, line // 2, line % 100) for line in range(100, 2_100)]
    schema = "sales_id bigint, customer_id bigint, product_id bigint"
    recommendations = recommend(
        create_dataframe(
            spark, schema, [*co_purchases, *unrelated, (7, 7, 100), (7, 7, 101)]
        ),
        count=38,
    )
    actual = collect_sorted_rows(recommendations.where("customer_id = 7"), "product_id")
    assert actual == [(product,) for product in range(102, 140)]
