"""Preview warehouse contents from a directory of extracts, without running a load."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import junction, snowflake, star
from starloom.plans.shop import Sides, build_final_sales
from starloom.sources.extracts import RetailExtracts, ShopExtracts


def star_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the star schema's facts joined to their dimensions."""
    return star.preview_sales(RetailExtracts.read(spark, data_dir))


def snowflake_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snowflake schema's facts joined to their dimensions."""
    return snowflake.preview_sales(RetailExtracts.read(spark, data_dir))


def star_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the star schema's facts joined to the product dimension only."""
    return star.preview_product_sales(RetailExtracts.read(spark, data_dir))


def snowflake_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snowflake schema's facts joined to the product and calendar dimensions only."""
    return snowflake.preview_product_sales(RetailExtracts.read(spark, data_dir))


def read_clean_shop_sides(spark: SparkSession, data_dir: str) -> Sides:
    """Read the shop's products, cart lines and users, cleaned for final staging."""
    return Sides.of(ShopExtracts.read(spark, data_dir)).tidy().materialized()


def sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the shop's junction rows joined to their headers and products."""
    return junction.preview_sale_lines(
        build_final_sales(read_clean_shop_sides(spark, data_dir))
    )
