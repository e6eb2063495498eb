"""The shop's staging layers: nested, clean, combined and final.

Combined staging joins products, cart lines and users, keeping unsold products and inactive users
(those with no purchases). Final staging is the same data typed, null-filled, masked and
deduplicated. Passwords and phone numbers are masked only in final staging.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import min_nulls_first, month_and_year, parse_time
from starloom.operators.clean import (
    MASK,
    MISSING_TEXT,
    capitalize,
    coerce_types,
    fill_defaults,
    mask,
)
from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.reshape import (
    explode_records,
    flatten,
    union_by_name,
    append_null_row,
)
from starloom.operators.sizes import broadcast_if_fits
from starloom.plans.loading import Load
from starloom.session import run_concurrently
from starloom.sources.extracts import CART_JSON_SCHEMA, SCHEMAS, ShopExtracts, ShopFiles
from starloom.sources.files import read_ndjson, merge_schemas
from starloom.sources.scratch import materialize, ensure_min_partitions

NESTED_TABLES = {
    "products": "prod_data_nested",
    "carts": "sales_data_nested",
    "users": "user_data_nested",
}
CLEAN_TABLES = {
    "products": "prod_data_clean",
    "carts": "sales_data_clean",
    "users": "user_data_clean",
}
COMBINED_STAGING_TABLE = "stg_table_initial"
SOLD_ONLY_STAGING_TABLE = "stg_table_sold"
FINAL_STAGING_TABLE = "stg_table_final"

# Staging columns grouped by source: product, cart line and user.
PRODUCT_COLUMNS = (
    "product_id",
    "title",
    "description",
    "category",
    "price",
    "image",
    "rate",
    "count",
)
LINE_COLUMNS = ("sales_id", "quantity", "date", "month", "year")
USER_COLUMNS = (
    "customer_id",
    "firstname",
    "lastname",
    "email",
    "phone",
    "username",
    "password",
    "city",
    "street",
    "number",
    "zipcode",
    "geolocation_lat",
    "geolocation_long",
)
COMBINED_COLUMNS = (*PRODUCT_COLUMNS, *LINE_COLUMNS, *USER_COLUMNS)

# Columns that final staging casts, renames, capitalizes and masks.
FINAL_TYPES = {"geolocation_lat": "double", "geolocation_long": "double"}
FINAL_RENAMES = {
    "title": "product_name",
    "rate": "rating",
    "date": "sale_date",
    "firstname": "first_name",
    "lastname": "last_name",
    "geolocation_lat": "latitude",
    "geolocation_long": "longitude",
}
CAPITALIZED_COLUMNS = ("first_name", "last_name", "street")
SENSITIVE_COLUMNS = ("password", "phone")
FINAL_COLUMNS = tuple(FINAL_RENAMES.get(name, name) for name in COMBINED_COLUMNS)

# Used in place of the product description, which can be very long, when only comparing rows.
DESCRIPTION_HASH = "description_hash"

# Join keys of the staging join. They are never null-filled, so a null key still matches nothing.
JOIN_IDS = ("productid", "userid")


def read_feed(spark: SparkSession, feed: str, files: ShopFiles) -> DataFrame:
    """Read the products, carts or users JSON export, lowercasing known column names."""
    path = getattr(files, feed)
    declared_schema = SCHEMAS[f"shop_{feed}"]
    target_schema, source_schema = declared_schema, (
        CART_JSON_SCHEMA if feed == "carts" else declared_schema
    )
    if files.detect_schema:
        inferred_schema = read_ndjson(spark, path).schema
        target_schema, source_schema = merge_schemas(
            target_schema, inferred_schema
        ), merge_schemas(source_schema, inferred_schema)
    records = read_ndjson(spark, path, source_schema)
    cast_columns = {
        name: F.col(name).cast(target_schema[name].dataType)
        for name in declared_schema.names
    }
    return records.toDF(*target_schema.names).withColumns(cast_columns)


def read_files(spark: SparkSession, files: ShopFiles) -> ShopExtracts:
    """Read the JSON exports of all three feeds, with cart dates as ISO strings."""
    feeds = {
        feed: _with_iso_dates(read_feed(spark, feed, files), feed, files)
        for feed in NESTED_TABLES
    }
    return ShopExtracts(**feeds)


def clean_products(products: DataFrame) -> DataFrame:
    """Flatten the product rating into `rate` and `count`, and replace NaN with null."""
    return coerce_types(flatten(products, "rating"), {})


def clean_cart_lines(carts: DataFrame) -> DataFrame:
    """Explode carts into one row per item, or per empty cart, with its UTC date.

    A malformed date fails the job.
    """
    parsed = carts.withColumn("date", parse_time(F.col("date")).cast("date"))
    return explode_records(parsed, "products").withColumns(month_and_year("date"))


def clean_users(users: DataFrame) -> DataFrame:
    """Flatten each user's address, coordinates and name. Sensitive columns are not yet masked."""
    return flatten(users, "address", "name")


_CLEANERS = {
    "products": clean_products,
    "carts": clean_cart_lines,
    "users": clean_users,
}


def ingest_feed(load: Load, feed: str, files: ShopFiles) -> DataFrame:
    """Load one feed into its nested table and its flattened clean table; return the latter."""
    nested = load.stage(
        NESTED_TABLES[feed], lambda: read_feed(load.warehouse.spark, feed, files)
    )
    return load.stage(
        CLEAN_TABLES[feed],
        lambda: _CLEANERS[feed](_with_iso_dates(nested, feed, files)),
    )


def tidy(df: DataFrame) -> DataFrame:
    """Standardize the staging columns in `df`: cast, fill nulls, rename, capitalize and mask."""
    df = fill_defaults(coerce_types(df, FINAL_TYPES), keep=JOIN_IDS).withColumnsRenamed(
        FINAL_RENAMES
    )
    columns = df.columns
    df = capitalize(df, (name for name in CAPITALIZED_COLUMNS if name in columns))
    return mask(df, (name for name in SENSITIVE_COLUMNS if name in columns))


def prepare_product_side(products: DataFrame) -> DataFrame:
    """Select and rename the clean product columns for the staging join."""
    return products.selectExpr(
        "id AS product_id", *PRODUCT_COLUMNS[1:], "id AS productid"
    )


def prepare_line_side(lines: DataFrame) -> DataFrame:
    """Select and rename the clean cart line columns for the staging join."""
    return lines.withColumnRenamed("id", "sales_id").select(*JOIN_IDS, *LINE_COLUMNS)


def prepare_user_side(users: DataFrame) -> DataFrame:
    """Select and rename the clean user columns for the staging join."""
    return users.selectExpr("id AS customer_id", *USER_COLUMNS[1:], "id AS userid")


@dataclass(frozen=True)
class Sides:
    """Inputs to the staging join: products, cart lines and users, joined on `JOIN_IDS`.

    The outer join is built in parts because Spark can split a skewed product or user partition in
    an inner or left join, but not in a full outer join.
    """

    products: DataFrame
    lines: DataFrame
    users: DataFrame

    @classmethod
    def of_clean(
        cls, products: DataFrame, lines: DataFrame, users: DataFrame
    ) -> "Sides":
        """Build the join inputs from the three clean tables."""
        return cls(
            prepare_product_side(products),
            prepare_line_side(lines),
            prepare_user_side(users),
        )

    @classmethod
    def of(cls, extracts: ShopExtracts) -> "Sides":
        """Build the join inputs from the nested extracts."""
        return cls.of_clean(
            clean_products(extracts.products),
            clean_cart_lines(extracts.carts),
            clean_users(extracts.users),
        )

    def tidy(self) -> "Sides":
        """Standardize each input with `tidy` and deduplicate it."""
        return Sides(
            *(tidy(side).distinct() for side in (self.products, self.lines, self.users))
        )

    def materialized(self) -> "Sides":
        """Materialize each input so that multiple joins can reuse it."""
        jobs = (
            partial(materialize, side)
            for side in (self.products, self.lines, self.users)
        )
        return Sides(*run_concurrently(self.lines.sparkSession, *jobs))

    def sold(self, *, known_users_only: bool = False) -> DataFrame:
        """Join each cart line to all matching product and user rows."""
        join_type = "inner" if known_users_only else "left"
        purchases = lookup(self.lines, self.users, ["userid"], how=join_type)
        return lookup(
            purchases, broadcast_if_fits(self.products), ["productid"], how="inner"
        )

    def known_lines(self) -> DataFrame:
        """Return cart lines that match a product. Unmatched lines are not staged."""
        product_ids = self.products.select("productid").distinct()
        return semi_join(self.lines, broadcast_if_fits(product_ids), ["productid"])

    def unsold_products(self) -> DataFrame:
        """Return products with no matching cart line."""
        return anti_join(
            self.products, self.lines.select("productid").distinct(), ["productid"]
        )

    def idle_users(self) -> DataFrame:
        """Return inactive users: those with no cart line for a known product."""
        return anti_join(
            self.users, self.known_lines().select("userid").distinct(), ["userid"]
        )

    def left_over(self) -> DataFrame:
        """Return the unmatched rows: unsold products and inactive users."""
        return union_by_name([self.unsold_products(), self.idle_users()])


def build_combined_staging(sides: Sides) -> DataFrame:
    """Union sold lines, unsold products and inactive users, with nulls for unmatched sides.

    Duplicate input rows cause join fan-out.
    """
    return union_by_name([sides.sold(), sides.left_over()]).select(*COMBINED_COLUMNS)


def build_sold_only_staging(sides: Sides) -> DataFrame:
    """Build the combined staging rows whose cart line matches both a product and a user."""
    return sides.sold(known_users_only=True).select(*COMBINED_COLUMNS)


def build_final_staging(standardized_sides: Sides) -> DataFrame:
    """Build standardized, deduplicated combined staging without shuffling the wide table.

    Each input must already be standardized with `Sides.tidy`, so a user is capitalized and masked
    once rather than once per purchase, and duplicates are removed before they fan out in the join.
    The output columns are `FINAL_COLUMNS` followed by `DESCRIPTION_HASH`.
    """
    sides = _with_description_hash(standardized_sides)
    return _union_and_deduplicate(
        replace(sides, lines=ensure_min_partitions(sides.lines)).sold(),
        sides.left_over(),
    )


def build_final_sales(standardized_sides: Sides) -> DataFrame:
    """Build only the final staging rows that come from a cart line."""
    return _union_and_deduplicate(_with_description_hash(standardized_sides).sold())


def get_staged_products(standardized_sides: Sides) -> DataFrame:
    """Return final staging's product values without building the full table."""
    return _fill_missing_side_defaults(
        union_by_name(
            [
                standardized_sides.products,
                _placeholder_row_if_nonempty(standardized_sides.idle_users()),
            ]
        )
    )


def get_staged_customers(standardized_sides: Sides) -> DataFrame:
    """Return final staging's user values, each with at least its earliest `sale_date`."""
    first_sales = (
        standardized_sides.known_lines()
        .groupBy("userid")
        .agg(min_nulls_first("sale_date"))
    )
    buyers = lookup(first_sales, standardized_sides.users, ["userid"])
    placeholder_user = _placeholder_row_if_nonempty(
        standardized_sides.unsold_products()
    )
    return _fill_missing_side_defaults(
        union_by_name([buyers, standardized_sides.idle_users(), placeholder_user])
    )


def get_staged_dates(standardized_sides: Sides) -> DataFrame:
    """Return final staging's dates without building the full table."""
    return _fill_missing_side_defaults(
        union_by_name(
            [
                standardized_sides.known_lines(),
                _placeholder_row_if_nonempty(standardized_sides.left_over()),
            ]
        )
    )


def get_users_with_placeholder(standardized_users: DataFrame) -> DataFrame:
    """Return all users plus an unknown-user placeholder, for staging before any sales arrive."""
    users = _fill_missing_side_defaults(append_null_row(standardized_users))
    return users.withColumn("sale_date", F.lit(None).cast("date"))


def _with_iso_dates(records: DataFrame, feed: str, files: ShopFiles) -> DataFrame:
    if feed != "carts" or not files.time_format:
        return records
    return records.withColumn(
        "date", parse_time(F.col("date"), files.time_format).cast("string")
    )


def _with_description_hash(sides: Sides) -> Sides:
    # A null-filled description hashes to 0, matching the missing product of an inactive user.
    description_hash = F.when(
        F.col("description") != MISSING_TEXT, F.xxhash64("description")
    ).otherwise(0)
    return replace(
        sides, products=sides.products.withColumn(DESCRIPTION_HASH, description_hash)
    )


def _union_and_deduplicate(sales: DataFrame, *unmatched: DataFrame) -> DataFrame:
    # Deduplicated inputs produce unique rows, except where an id of 0 may also be a filled null.
    # A single predicate on both ids is not pushed below the joins, so both branches reuse the
    # same shuffles.
    is_known_unique = F.expr(
        "NOT array_contains(array(product_id, coalesce(customer_id, 0)), 0)"
    )
    columns = (*FINAL_COLUMNS, DESCRIPTION_HASH)
    duplicate_candidates = _fill_missing_side_defaults(
        union_by_name([sales.filter(~is_known_unique), *unmatched])
    ).select(*columns)
    return (
        sales.filter(is_known_unique)
        .select(*columns)
        .unionByName(duplicate_candidates.distinct())
    )


def _placeholder_row_if_nonempty(df: DataFrame) -> DataFrame:
    """Return one zero-column placeholder row for the missing join side if `df` is non-empty."""
    return df.groupBy().count().filter("count > 0").select()


def _fill_missing_side_defaults(df: DataFrame) -> DataFrame:
    """Fill the columns of a missing join side with the values `tidy` produces for nulls."""
    overrides = {
        **dict.fromkeys(CAPITALIZED_COLUMNS, MISSING_TEXT.title()),
        **dict.fromkeys(SENSITIVE_COLUMNS, MASK),
    }
    return fill_defaults(df, keep=JOIN_IDS, special=overrides)
