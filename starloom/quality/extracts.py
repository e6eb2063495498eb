"""Profile and check extracts before loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.ordered import max_before, with_running_aggregates
from starloom.operators.reshape import union_by_name
from starloom.plans import retail
from starloom.sources.files import ROW_LABEL, SOURCE_FILE
from starloom.sources.scratch import materialize

_TRANSACTION_VALUE_COLUMNS = ("customerid", "productid", "timestamp", "quantity")
_SKETCH_GROUPS = 512


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and total string length per table and source column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(f"""struct(
                '{name}' AS column_name,
                count(*) AS row_count,
                count_if(`{name}` IS NULL) AS null_count,
                count(DISTINCT `{name}`) AS distinct_count,
                {_total_length(name) if dtype == "string" else "bigint(NULL)"} AS total_length
            )""" for name, dtype in df.drop(ROW_LABEL, SOURCE_FILE).dtypes)
        stats = df.selectExpr(f"array({stats_sql}) AS figures")
        return stats.select(F.lit(table_name).alias("table_name"), F.inline("figures"))

    return union_by_name(
        profile_table(table_name, df) for table_name, df in tables.items()
    )


def find_duplicate_ids(
    df: DataFrame, natural_key: str, name_columns: Sequence[str]
) -> DataFrame:
    """Find duplicate ids in a flat master extract and count their distinct rows and names.

    Distinct rows fan out joins with sales; distinct names become separate dimension members.
    """
    variants = df.filter(F.isnotnull(natural_key)).groupBy(*df.drop(ROW_LABEL).columns)
    variants = variants.agg(F.count("*").alias("copies"))
    name_counts = variants.groupBy(natural_key, *name_columns).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("variants")
    )
    id_counts = name_counts.groupBy(
        F.col(natural_key).cast("string").alias("natural_id")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.count("*").alias("distinct_names"),
    )
    return id_counts.filter("row_count > 1")


def mentioned_ids(transactions: DataFrame, carts: DataFrame) -> dict[str, DataFrame]:
    """Return the non-null foreign keys in sales as (`sale`, `id`) rows, keyed by reference name."""
    references = {
        "transaction_customer": transactions.select("transactionid", "customerid"),
        "transaction_product": transactions.select("transactionid", "productid"),
        "cart_user": carts.select("id", "userid"),
        "cart_product": carts.select("id", F.explode("products.productid")),
    }
    return {
        name: df.toDF("sale", "id").dropna(subset="id")
        for name, df in references.items()
    }


def find_orphan_references(references: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Find referenced ids missing from the single-column `master_ids` and count affected sales."""
    orphans = anti_join(references, master_ids.toDF("id").distinct(), ["id"])
    return orphans.groupBy(F.col("id").cast("string").alias("missing_id")).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("sale").alias("sales_affected"),
    )


def find_hot_keys(references: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hot keys per `key_name` using approximate counts.

    Returns every `id` with at least `min_share` of the references and none below half that share.

    The data is scanned once and only frequent-items sketches are shuffled. They are merged in
    groups so that no task has to read them all. Omission from the groups' top-k lists undercounts
    an id by at most `min_share / 5`, and the sketches are sized for an error below `min_share / 20`.
    """
    top_k = F.expr(
        f"approx_top_k(id, {int(5 / min_share)}, {int(80 / min_share)}) AS top"
    )
    groups = references.groupBy(
        "key_name", F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS))
    )
    groups = groups.agg(F.count("*").alias("rows"), top_k)
    groups = materialize(groups.select("key_name", "rows", "top"))
    totals = groups.groupBy("key_name").agg(F.sum("rows").alias("total_values"))
    counts = (
        groups.selectExpr("key_name", "inline(top) AS (key_value, count)")
        .groupBy("key_name", "key_value")
        .agg(F.sum("count").alias("estimated_count"))
    )
    hot_keys = lookup(counts, totals, ["key_name"]).filter(
        F.col("estimated_count") >= 0.7 * min_share * F.col("total_values")
    )
    return hot_keys.select("key_name", "key_value", "total_values", "estimated_count")


def find_dropped_transactions(transactions: DataFrame) -> DataFrame:
    """Find rows dropped by keep-first deduplication and classify each as a resend or a conflict."""
    duplicate_ids = retail.find_duplicate_transaction_ids(transactions)
    first_rows = semi_join(
        transactions,
        duplicate_ids.withColumnRenamed("first_label", ROW_LABEL),
        [ROW_LABEL],
    )
    row_struct = F.struct(ROW_LABEL, *_TRANSACTION_VALUE_COLUMNS).alias("kept")
    pairs = lookup(
        transactions,
        first_rows,
        ["transactionid"],
        [row_struct],
        how="inner",
        match_nulls=True,
    )
    diff_exprs = (
        f"if({name} <=> kept.{name}, NULL, '{name}')"
        for name in _TRANSACTION_VALUE_COLUMNS
    )
    return pairs.filter(f"{ROW_LABEL} != kept.{ROW_LABEL}").selectExpr(
        ROW_LABEL,
        "transactionid AS transaction_id",
        f"kept.{ROW_LABEL} AS kept_row_label",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS differences",
        "if(differences = '', 'resend', 'conflict') AS kind",
    )


def profile_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Build a histogram of lateness, in whole days behind the maximum event time of earlier rows."""
    events = retail.normalize_transactions(transactions.filter("timestamp IS NOT NULL"))
    events = events.select(ROW_LABEL, "transaction_time")
    with_watermark = with_running_aggregates(
        events, [], [ROW_LABEL], mark=max_before(F.col("transaction_time"))
    )
    days_late = F.expr(
        "bigint(greatest(extract(DAY FROM mark - transaction_time), 0)) AS days_late"
    )
    histogram = with_watermark.groupBy(days_late).agg(F.count("*").alias("row_count"))
    # The date range bounds the histogram size, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("row_count")
    return histogram.withColumn(
        "cumulative_share",
        row_count.over(cumulative_window) / row_count.over(total_window),
    )


def _total_length(column: str) -> str:
    return f"coalesce(sum(length(`{column}`)), 0)"
