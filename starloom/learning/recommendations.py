"""Recommend products that shop customers have not purchased yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.numbers import sum_or_zero
from starloom.operators.dedup import keep_first, top_per_key
from starloom.operators.joins import anti_join, lookup
from starloom.operators.ordered import with_running_aggregates, sum_before
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize, materialize_observed

_RECOMMENDATION_KEY = ("customer_id", "product_id")

# Modularity resolution: a community's votes are reduced by this multiple of the votes expected
# from its size. This stops best sellers, found in all kinds of baskets, from merging communities.
_RESOLUTION = 3

# Smoothing prior: pseudo-purchases added to each customer, distributed by global popularity.
_GENERAL_PURCHASES = 20


def exclude_holdout(line_items: DataFrame, holdout_days: int = 90) -> DataFrame:
    """Return known customers' dated line items, reserving the last `holdout_days` for testing."""
    valid_items = line_items.filter("sale_date IS NOT NULL AND customer_id != 0")
    (cutoff,) = valid_items.agg(F.date_sub(F.max("sale_date"), holdout_days)).first()
    return valid_items.filter(F.col("sale_date") <= F.lit(cutoff))


def recommend(line_items: DataFrame, count: int = 10) -> DataFrame:
    """Return up to `count` top unpurchased products per customer, with `place` and `score`.

    The model is a mixture over the communities from `detect_product_communities`. Communities are
    weighted by the customer's purchase history, and products within them by popularity. The top-k
    is exact without scoring every product, since it can only contain the most popular unpurchased
    products, either globally or in one of the customer's communities.
    """
    purchases = lookup(
        line_items.select(*_RECOMMENDATION_KEY).distinct(),
        detect_product_communities(line_items),
        ["product_id"],
    )
    purchases = materialize(purchases)
    total_purchases = purchases.agg(F.count("*")).scalar()
    popularity = materialize(purchases.groupBy("community", "product_id").count())
    community_sizes = popularity.groupBy("community").agg(F.sum("count").alias("size"))
    affinities = purchases.groupBy("customer_id", "community").agg(
        F.count("*").alias("taste")
    )

    candidates = anti_join(
        _get_popular_candidates(purchases, popularity, count),
        purchases,
        _RECOMMENDATION_KEY,
    )
    candidates = lookup(
        candidates, lookup(popularity, community_sizes, ["community"]), ["product_id"]
    )
    candidates = lookup(candidates, affinities, ["customer_id", "community"])
    score_per_buyer = (
        F.zeroifnull("taste") / F.col("size") + _GENERAL_PURCHASES / total_purchases
    )
    scored = candidates.withColumn("score", F.col("count") * score_per_buyer)
    top_products = top_per_key(
        scored, ["customer_id"], [F.desc("score"), "product_id"], count, "place"
    )
    return top_products.selectExpr(
        "customer_id", "bigint(place)", "product_id", "score"
    )


def detect_product_communities(
    line_items: DataFrame, num_iterations: int = 4
) -> DataFrame:
    """Assign each product to a `community` of frequently co-purchased products.

    Uses bipartite label propagation between baskets and products (Barber and Clark, 2009). Every
    multi-product basket votes, with larger ones weighted less. No product pairs are generated.
    """
    basket_items = materialize(line_items.select("sales_id", "product_id").distinct())
    basket_sizes = basket_items.groupBy("sales_id").count().filter("count > 1")
    weight = F.expr("ceil(1000 / sqrt(count)) AS weight")
    edges = materialize(
        lookup(basket_items, basket_sizes, ["sales_id"], [weight], how="inner")
    )
    labelled_edges = edges.withColumn("community", F.col("product_id"))
    for _ in range(num_iterations):
        basket_labels = _assign_best_community(labelled_edges, "sales_id", leeway=0.9)
        product_labels = _assign_best_community(
            lookup(edges, basket_labels, ["sales_id"]), "product_id", leeway=0
        )
        labelled_edges = lookup(edges, product_labels, ["product_id"])
    all_products = lookup(
        basket_items.select("product_id").distinct(), product_labels, ["product_id"]
    )
    return all_products.withColumn("community", F.coalesce("community", "product_id"))


def _assign_best_community(edges: DataFrame, node_col: str, leeway: float) -> DataFrame:
    """Assign each node in `node_col` to the community with the highest modularity gain.

    A community hash adds jitter of up to `leeway` times an edge weight to break near ties
    consistently across nodes.
    """
    votes, metrics = materialize_observed(
        edges.groupBy(node_col, "community").agg(
            sum_or_zero("weight").alias("votes"), F.min("weight").alias("link")
        ),
        sum_or_zero("votes").alias("votes"),
    )
    node_totals = votes.groupBy(node_col).agg(sum_or_zero("votes").alias("given"))
    community_totals = votes.groupBy("community").agg(
        sum_or_zero("votes").alias("received")
    )
    votes = lookup(
        lookup(votes, node_totals, [node_col]), community_totals, ["community"]
    )
    modularity_gain = F.expr(
        f"votes - {_RESOLUTION} * given * (received / {metrics.votes})"
    )
    jitter = leeway * F.expr("link * pmod(xxhash64(community), 1000000) / 1e6")
    assignments = keep_first(
        votes, [node_col], [(modularity_gain + jitter).desc(), "community"]
    )
    return assignments.select(node_col, "community")


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return candidates covering the top `count` unpurchased products per customer and ranking.

    There is one popularity ranking per community, plus a global one under the null community.
    Each such product is at most `count` ranks below either the top or a purchased product, whose
    own rank exceeds the customer's number of purchases in that ranking by at most `count`.
    """
    ranking_groups = F.explode(F.array("community", F.lit(None)))
    ranking_entries = popularity.withColumn("order", -F.col("count")).withColumn(
        "community", ranking_groups
    )
    ranked = with_running_aggregates(
        ranking_entries,
        ["community"],
        ["order", "product_id"],
        above=sum_before(F.lit(1)),
    )
    rankings = materialize(
        ranked.selectExpr("community", "product_id", "above + 1 AS rank")
    )

    purchases = purchases.withColumn("community", ranking_groups)
    group_keys = ["customer_id", "community"]
    purchase_counts = purchases.groupBy(*group_keys).count()
    purchased_ranks = lookup(
        purchases, rankings, ["community", "product_id"], match_nulls=True
    )
    purchased_ranks = lookup(
        purchased_ranks, purchase_counts, group_keys, match_nulls=True
    )
    start_ranks = union_by_name(
        [
            purchased_ranks.filter(f"rank < count + {count}"),
            purchase_counts.withColumn("rank", F.lit(0)),
        ]
    )
    candidate_ranks = start_ranks.selectExpr(
        *group_keys, f"explode(sequence(rank + 1, rank + {count})) AS rank"
    )
    candidates = lookup(
        candidate_ranks, rankings, ["community", "rank"], how="inner", match_nulls=True
    )
    return candidates.select(*_RECOMMENDATION_KEY).distinct()
