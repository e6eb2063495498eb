"""Train and apply the models on a directory of extracts.

Every function takes a SparkSession and the directory containing the Parquet extracts.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.categories import predict_categories
from starloom.learning.demand import backtest_forecast
from starloom.learning.recommendations import exclude_holdout, recommend
from starloom.learning.repeat_purchase import score_repeat_purchases
from starloom.learning.segments import segment_customers
from starloom.plans import junction, previews, shop
from starloom.reports.customers import compute_rfm
from starloom.sources.extracts import ShopExtracts, read_extract


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retail customers into five segments by recency, frequency and spend."""
    return segment_customers(compute_rfm(previews.star_sales(spark, data_dir)))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retail customer's 90-day repeat purchase probability and actual outcome."""
    return score_repeat_purchases(previews.star_sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the last four weeks from prior history."""
    return backtest_forecast(previews.star_product_sales(spark, data_dir))


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each shop product's category with a model trained on the other products' text."""
    # The dimension includes every product, sold or not, so carts and users are not needed.
    products = shop.clean_products(read_extract(spark, data_dir, "shop_products"))
    return predict_categories(
        junction.dim_product(shop.tidy(shop.prepare_product_side(products)))
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per shop customer, holding out the last 90 days."""
    purchases = junction.preview_purchases(ShopExtracts.read(spark, data_dir))
    return recommend(exclude_holdout(purchases))
