"""Data quality checks for type coercion, default filling and masking in the shop pipeline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.operators.clean import DEFAULTS, coerce_column
from starloom.operators.joins import anti_join, lookup
from starloom.operators.reshape import union_by_name, append_null_row
from starloom.plans import shop
from starloom.plans.shop import Sides
from starloom.sources.scratch import materialize

# Customer columns to scan for leaked secrets.
SCANNED_COLUMNS = ("first_name", "last_name", "email", "username", "street", "zipcode")

_MISSING = "m"
_UNREADABLE = "u"
_LIKE_DEFAULT = "d"
_ORDINARY = "."


def count_default_fills(sides: Sides) -> DataFrame:
    """Count values that are filled with, or already equal, the default per combined staging column.

    Rows are encoded as one state code per column and pre-aggregated. This keeps the join narrow
    and prevents fan-out from duplicate products or users.
    """
    # Append a null pattern so every column is reported even if staging is empty.
    patterns = append_null_row(_count_state_patterns(sides))
    exploded = patterns.select(
        "*",
        F.posexplode(F.lit(list(shop.COMBINED_COLUMNS))).alias(
            "position", "column_name"
        ),
    )
    state = F.expr("substring(states, position + 1, 1)")
    state_codes = {
        "missing": _MISSING,
        "unreadable": _UNREADABLE,
        "like_default": _LIKE_DEFAULT,
    }
    report = exploded.groupBy("column_name").agg(
        sum_or_zero("rows").alias("row_count"),
        *(
            sum_or_zero(F.when(state == code, exploded.rows)).alias(name)
            for name, code in state_codes.items()
        ),
    )
    return report.selectExpr(
        "* EXCEPT (like_default)",
        "if(column_name = 'date', 0, missing + unreadable) AS filled",
        "like_default",
    )


def find_masking_leaks(
    users: DataFrame, customers: DataFrame, skew_threshold: int = 64
) -> DataFrame:
    """Find customer dimension values that contain a password or phone number for the same id.

    Matching is case-insensitive. The result counts dimension members; secrets are never returned
    or persisted. By default, every value is checked against every secret for its id. That is
    quadratic, so ids with more than `skew_threshold` secrets use an equi-join on substrings.
    """
    secrets = (
        users.selectExpr("id AS customer_id", *shop.SENSITIVE_COLUMNS)
        .unpivot("customer_id", list(shop.SENSITIVE_COLUMNS), "secret_kind", "secret")
        .filter("secret != ''")
        .withColumn("secret", F.lower("secret"))
        .distinct()
    )
    values = (
        customers.withColumn("member", F.struct("first_name", "last_name"))
        .unpivot(
            ["customer_id", "member"], list(SCANNED_COLUMNS), "column_name", "value"
        )
        .withColumn("value", F.lower("value"))
    )
    skewed_ids = (
        secrets.groupBy("customer_id")
        .agg(
            F.count("*").alias("secrets"),
            F.collect_set(F.length("secret")).alias("lengths"),
        )
        .filter(f"secrets > {skew_threshold}")
    )

    if skewed_ids.isEmpty():
        leaks = _match_secrets_by_contains(values, secrets)
    else:
        skewed_ids = materialize(skewed_ids)
        non_skewed_leaks = _match_secrets_by_contains(
            values, anti_join(secrets, skewed_ids, ["customer_id"])
        )
        leaks = union_by_name(
            [
                non_skewed_leaks,
                _match_secrets_by_substring_join(values, secrets, skewed_ids),
            ]
        )
    return leaks.groupBy("customer_id", "column_name", "secret_kind").agg(
        F.count_distinct("member").alias("member_count")
    )


def _match_secrets_by_contains(values: DataFrame, secrets: DataFrame) -> DataFrame:
    """Join values to secrets on customer id, keeping pairs where the value contains the secret."""
    return lookup(values, secrets, ["customer_id"], how="inner").filter(
        "contains(value, secret)"
    )


def _match_secrets_by_substring_join(
    values: DataFrame, secrets: DataFrame, skewed_ids: DataFrame
) -> DataFrame:
    """Match secrets for `skewed_ids` by joining on all substrings of each secret length."""
    substrings = (
        lookup(values, skewed_ids, ["customer_id"], ["lengths"], how="inner")
        .withColumn("width", F.explode("lengths"))
        .withColumn(
            "start",
            F.expr("explode(sequence(1, greatest(length(value) - width + 1, 1)))"),
        )
        .withColumn("secret", F.expr("substring(value, start, width)"))
    )
    return lookup(substrings, secrets, ["customer_id", "secret"], how="inner")


def _count_state_patterns(sides: Sides) -> DataFrame:
    """Count the combined staging `rows` for each `states` pattern (one state code per column)."""
    inputs = {
        "product": (sides.products, shop.PRODUCT_COLUMNS),
        "line": (sides.lines, shop.LINE_COLUMNS),
        "user": (sides.users, shop.USER_COLUMNS),
    }
    aggregated, state_exprs, count_exprs = [], [], []
    for side, (df, columns) in inputs.items():
        join_keys = [name for name in shop.JOIN_IDS if name in df.columns]
        grouped = df.groupBy(*join_keys, _states(df, columns).alias(f"{side}_states"))
        aggregated.append(grouped.agg(F.count("*").alias(f"{side}_copies")))
        state_exprs.append(f"coalesce({side}_states, '{_MISSING * len(columns)}')")
        count_exprs.append(f"coalesce({side}_copies, 1)")

    encoded_sides = Sides(*aggregated).materialized()
    return (
        union_by_name([encoded_sides.sold(), encoded_sides.left_over()])
        .groupBy(F.expr(f"{' || '.join(state_exprs)} AS states"))
        .agg(F.expr(f"sum({' * '.join(count_exprs)}) AS rows"))
    )


def _states(df: DataFrame, columns: Sequence[str]) -> Column:
    """Encode the outcome of type coercion and default filling as one character per column."""
    source_types = dict(df.dtypes)

    def encode_state(name: str) -> Column:
        target_type = shop.FINAL_TYPES.get(name, source_types[name])
        coerced = coerce_column(name, source_types[name], target_type)
        return (
            F.when(F.isnull(name), _MISSING)
            .when(F.isnull(coerced), _UNREADABLE)
            .when(coerced == DEFAULTS.get(target_type), _LIKE_DEFAULT)
            .otherwise(_ORDINARY)
        )

    return F.concat(*map(encode_state, columns))
