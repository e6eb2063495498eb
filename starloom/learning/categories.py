"""Predict product categories from names and descriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.clean import MISSING_TEXT
from starloom.operators.dedup import keep_first
from starloom.operators.joins import lookup
from starloom.plans.junction import PRODUCT_GRAIN
from starloom.sources.scratch import materialize, ensure_min_partitions


def predict_categories(products: DataFrame) -> DataFrame:
    """Return a `predicted_category` per product dimension member using multinomial naive Bayes.

    The model is a table of word counts, so leave-one-out scoring just subtracts the counts for the
    member's own product ID. This prevents label leakage, so a prediction that differs from the
    label suggests mislabelling. The prediction is null only if no other product ID has a label.
    """
    members = materialize(
        products.filter("product_id != 0").select(
            *PRODUCT_GRAIN, "category", "description"
        )
    )
    top_categories = keep_first(
        _score_categories(_count_words(members)),
        PRODUCT_GRAIN,
        [F.desc("score"), "category"],
    )
    prediction = F.col("category").alias("predicted_category")
    return lookup(
        members.drop("description"), top_categories, PRODUCT_GRAIN, [prediction]
    )


def _count_words(members: DataFrame) -> DataFrame:
    """Return the term frequency (`uses`) of each `word` per dimension member.

    An empty-string sentinel token is added to every member. It provides the member count per
    category and ensures that members without text still join to every category.
    """
    text = F.lower(F.upper(F.concat_ws(" ", "product_name", "description")))
    words = F.array_append(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), "")
    tokens = ensure_min_partitions(members).withColumn("word", F.explode(words))
    return materialize(
        tokens.groupBy(*PRODUCT_GRAIN, "category", "word").agg(
            F.count("*").alias("uses")
        )
    )


def _score_categories(word_counts: DataFrame) -> DataFrame:
    """Compute each member's log-probability `score` for every category used by another product."""
    labelled = word_counts.filter(F.col("category") != MISSING_TEXT)
    product_word_counts = materialize(
        _sum_word_counts(labelled, ["product_id", "category", "word"], "uses")
    )
    own_counts_map = F.map_from_entries(
        F.collect_list(F.struct("category", "uses"))
    ).alias("own_uses")
    own_word_counts = product_word_counts.groupBy("product_id", "word").agg(
        own_counts_map
    )
    category_word_counts = _sum_word_counts(
        product_word_counts, ["category", "word"], "all_uses"
    )

    word_stats = lookup(
        word_counts.drop("category"), own_word_counts, ["product_id", "word"]
    )
    word_stats = lookup(word_stats, category_word_counts, ["word"]).withColumn(
        "other_uses",
        F.expr("all_uses - coalesce(try_element_at(own_uses, category), 0)"),
    )
    candidates = word_stats.groupBy(*PRODUCT_GRAIN, "category").agg(
        F.expr("max(other_uses) FILTER (WHERE word = '') AS other_members"),
        F.expr("sum(uses * log1p(other_uses)) AS fit"),
    )
    for df, keys, output_col in (
        (word_counts, PRODUCT_GRAIN, "length"),
        (product_word_counts, ["category"], "category_length"),
        (product_word_counts, ["product_id", "category"], "own_length"),
    ):
        candidates = lookup(candidates, _sum_word_counts(df, keys, output_col), keys)

    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    smoothed_length = F.expr("category_length - coalesce(own_length, 0)") + vocab_size
    score = F.expr("ln(other_members) + fit") - F.col("length") * F.ln(smoothed_length)
    # Round so that floating-point summation order cannot affect tie-breaking.
    return candidates.filter("other_members > 0").withColumn("score", F.round(score, 6))


def _sum_word_counts(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("uses").alias(output_col))
