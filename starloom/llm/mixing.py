"""Mix sources to target weights by allocating a token budget over a domain-language-source tree.

A node's capacity is its token count times `max_epochs`. Its budget is split among its children by
weight, and any excess over a child's capacity is redistributed to its siblings. A shortfall only
propagates upward when the whole node is exhausted. Each leaf then samples full epochs of its
documents, plus a partial epoch in seeded order. Sampling uses only built-in Spark functions and
never shuffles the text column.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import KEY, keyed, text_or_empty, stored_result
from starloom.operators.joins import lookup
from starloom.operators.ordered import with_running_aggregates, sum_before
from starloom.sources.scratch import materialize

LEVELS = ["domain", "lang", "source"]


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    `domains` maps each source to a domain; unmapped sources have a null domain. Weights are
    relative among siblings. Unlisted or null names default to 1, and a weight of 0 excludes the
    branch. The budget is `tokens` if set, otherwise `share` times the corpus token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        weights = chain.from_iterable(level.values() for level in self.weights)
        if self.max_epochs < 1 or min(self.tokens or 0, self.share, *weights) < 0:
            raise ValueError(
                "A recipe needs at least one epoch, and no negative weight or budget"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in `LEVELS` order."""
        return self.domain_weights, self.language_weights, self.source_weights


@stored_result
def choose_mixture(
    docs: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to `recipe`, returning one row per document and epoch.

    The output columns are `KEY`, `LEVELS`, n_tokens, epoch and shuffle_key.

    `docs` must also have `lang` and `source`, where null is treated as a regular value. `tokens`
    is the document size and defaults to the word count. Epochs start at 0, and `shuffle_key` orders
    the rows within each. A leaf includes the document that reaches its budget, so it exceeds the
    budget by less than that document's size.

    Documents with no tokens are skipped. Rows with the same id and text are deduplicated and
    assigned to the leaf that sorts first. The result is independent of partitioning.
    """
    word_count = F.regexp_count(text_or_empty("text"), F.lit(r"\S+"))
    leaf = F.struct(
        _map_lookup("source", recipe.domains, "string").alias("domain"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        (word_count if tokens is None else tokens).cast("long").alias("n_tokens"),
    )
    doc_sizes = (
        keyed(docs, leaf.alias("leaf")).groupBy(*KEY).agg(F.min("leaf").alias("leaf"))
    )
    doc_sizes = materialize(doc_sizes.select(*KEY, "leaf.*")).filter("n_tokens > 0")
    epoch_cols = [
        F.expr("budget DIV supply AS epochs"),
        F.expr("budget % supply AS prefix"),
    ]
    budgets = materialize(allocate_leaf_budgets(doc_sizes, recipe))
    budgeted = lookup(
        doc_sizes, budgets, LEVELS, epoch_cols, how="inner", match_nulls=True
    )

    def shuffle_key(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(recipe.seed), epoch_col, *KEY).alias("shuffle_key")

    shuffled = budgeted.select("*", shuffle_key("epochs"))
    with_offsets = with_running_aggregates(
        shuffled, LEVELS, ["shuffle_key", *KEY], before=sum_before(F.col("n_tokens"))
    )
    sampled = with_offsets.withColumn(
        "uses", F.expr("epochs + int(before < prefix)")
    ).filter("uses > 0")
    exploded = sampled.withColumn("epoch", F.expr("explode(sequence(0L, uses - 1))"))
    return exploded.select(*KEY, *LEVELS, "n_tokens", "epoch", shuffle_key("epoch"))


def mix(docs: DataFrame, recipe: Recipe, tokens: Column | None = None) -> DataFrame:
    """Return the full document for each `choose_mixture` row, with `epoch` and `shuffle_key`.

    These two columns replace any existing columns of the same name. Rows with the same id and text
    are deduplicated, keeping the first by language and source.
    """
    added_cols = ["epoch", "shuffle_key"]
    samples = choose_mixture(docs, recipe, tokens).groupBy(*KEY)
    samples = samples.agg(F.collect_list(F.struct(*added_cols)).alias("uses"))
    combined = keyed(docs, F.struct("*").alias("doc")).unionByName(
        samples, allowMissingColumns=True
    )
    # The `uses` row sorts just before its document, so one shuffle both joins and deduplicates.
    # Spark also applies the `place` limit before the shuffle, however many duplicates a row has.
    doc_window = Window.partitionBy(*KEY).orderBy(
        F.col("uses").isNull(), "doc.lang", "doc.source"
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = {
        "uses": F.first("uses").over(running_window),
        "place": F.row_number().over(running_window),
    }
    sampled = combined.withColumns(window_cols).filter("place = 2")
    doc_cols = (
        F.col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return sampled.select(*doc_cols, F.inline("uses"))


def allocate_leaf_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's token `supply` and `budget` from rows with `LEVELS` and `n_tokens`.

    Budgets sum to the recipe's budget, capped at the tree's total capacity. Only per-node
    aggregates are held, so the largest window has one row per source of a language.
    """
    leaves = materialize(
        doc_sizes.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("supply"))
    )
    total_budget = recipe.tokens
    if total_budget is None:
        total_budget = round(
            recipe.share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    weights = [
        F.coalesce(_map_lookup(level, level_weights, "double"), F.lit(1.0))
        for level, level_weights in zip(LEVELS, recipe.weights)
    ]
    active_leaves = leaves.filter(F.least(*weights) > 0)
    parents = None
    for depth, weight in enumerate(weights):
        nodes = active_leaves.groupBy(*LEVELS[: depth + 1]).agg(
            F.sum("supply").alias("supply")
        )
        if parents is None:
            nodes = nodes.withColumn("pool", F.lit(total_budget))
        else:
            parent_budget = [F.col("budget").alias("pool")]
            nodes = lookup(
                nodes, parents, LEVELS[:depth], parent_budget, match_nulls=True
            )
        allocation_cols = {
            "weight": weight,
            "capacity": F.col("supply") * recipe.max_epochs,
        }
        parents = _allocate_to_siblings(
            nodes.withColumns(allocation_cols), LEVELS[:depth], LEVELS[depth]
        )
    return parents.select(*LEVELS, "supply", "budget")


def _allocate_to_siblings(
    nodes: DataFrame, parent_cols: list[str], level_col: str
) -> DataFrame:
    """Split each `pool` among siblings by `weight`, capping each at its `capacity`.

    This is weighted water-filling: siblings saturate in order of capacity per unit of weight.
    Assuming all earlier siblings are saturated gives each one a candidate rate, the remaining
    budget divided by the remaining weight. The maximum candidate is the actual rate.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), level_col)
    desc_window = sibling_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc(level_col)
    )
    remaining_budget = (
        F.col("pool") - F.sum("capacity").over(asc_window) + F.col("capacity")
    )
    nodes = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(desc_window)
    )
    share = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    nodes = nodes.withColumn("share", share.cast("decimal(28, 9)"))
    # Round the running total instead of each share so that no tokens are lost to rounding.
    running_total = F.sum("share").over(asc_window)
    nodes = nodes.withColumn("so_far", F.round(running_total).cast("long"))
    return nodes.withColumn(
        "budget", F.col("so_far") - F.lag("so_far", 1, 0).over(asc_window)
    )


def _map_lookup(key_col: str, mapping: Mapping, value_type: str) -> Column:
    """Look up the string value of `key_col` in `mapping`, returning null if it is missing."""
    keys = F.array(*map(F.lit, mapping)).cast("array<string>")
    values = F.array(*map(F.lit, mapping.values())).cast(f"array<{value_type}>")
    return F.try_element_at(
        F.map_from_arrays(keys, values), F.col(key_col).cast("string")
    )
