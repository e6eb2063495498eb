"""Exact product co-occurrence counts. A basket is the distinct `product_id`s of one `sales_id`.

Pair generation is quadratic in basket size. For wide baskets, both jobs therefore pair only the
products that can affect the result, and split that work into tiles distributed across tasks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import top_per_key
from starloom.operators.joins import semi_join, anti_join, lookup
from starloom.operators.reshape import union_by_name
from starloom.operators.sizes import estimate_task_count
from starloom.sources.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

_PAIR_KEY = ("product_id", "partner_id")
_ITEMSET_KEY = ("prefix", "product_id")
_TILES_PER_TASK = 4
_PAIRS_PER_TASK = 1_000_000
# Each product's partners are hashed into this many blocks to reduce skew from bestsellers.
_PARTNER_BLOCKS = 16


def find_top_copurchases(
    lines: DataFrame, count: int = 5, wide_above: int = 256
) -> DataFrame:
    """For each product, return the `count` products that share the most baskets with it.

    Ties are broken by lowest id. `confidence` is the fraction of the product's baskets containing
    the partner, and `lift` divides that by the partner's support. Only baskets of up to
    `wide_above` products are fully paired; this setting affects performance, never the result.
    """
    items = _get_basket_items(lines)
    basket_sizes = items.groupBy("sales_id").count()
    pair_count_agg = F.expr(f"sum(if(count > {wide_above}, 0, count * (count - 1)))")
    num_baskets, max_size, num_pairs = basket_sizes.agg(
        F.count("*"), F.max("count"), pair_count_agg
    ).first()
    tasks = estimate_task_count(items, num_pairs or 0, _PAIRS_PER_TASK)
    order_by = [F.desc("shared_baskets"), "partner_id"]
    if num_baskets and max_size > wide_above:
        wide_ids = materialize(basket_sizes.filter(f"count > {wide_above}"))
        narrow_items = anti_join(items, wide_ids, ["sales_id"])
        wide_items = materialize(semi_join(items, wide_ids, ["sales_id"]))
        # Wide baskets only add to pairs they contain, so any other pair must already rank on top.
        top_narrow = top_per_key(
            _pair_counts(narrow_items, tasks), ["product_id"], order_by, count, "place"
        )
        affected_items = semi_join(
            narrow_items, wide_items.select("product_id").distinct(), ["product_id"]
        )
        adjusted_pairs = _add_wide_basket_pair_counts(
            _pair_counts(affected_items, tasks), wide_items, count
        )
        max_shared = F.max("shared_baskets").alias("shared_baskets")
        pairs = (
            union_by_name([top_narrow, adjusted_pairs])
            .groupBy(*_PAIR_KEY)
            .agg(max_shared)
        )
    else:
        pairs = _pair_counts(items, tasks)

    top_pairs = top_per_key(pairs, ["product_id"], order_by, count, "place")
    product_counts = items.groupBy("product_id").count()
    top_pairs = lookup(
        top_pairs, product_counts.toDF("product_id", "with_product"), ["product_id"]
    )
    top_pairs = lookup(
        top_pairs, product_counts.toDF("partner_id", "with_partner"), ["partner_id"]
    )
    return top_pairs.selectExpr(
        "product_id",
        "bigint(place)",
        "partner_id",
        "shared_baskets",
        "shared_baskets / with_product AS confidence",
        f"confidence / (with_partner / {num_baskets}) AS lift",
    )


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, wide_above: int = 256
) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least `min_baskets` baskets.

    Itemsets grow by one product per pass: within a basket, two frequent itemsets that differ only
    in their last product form a candidate. If one of its products is in fewer than `min_baskets`
    wide baskets, a frequent itemset must also occur in a narrow one. In wide baskets, such products
    are therefore only looked up and generate no candidates. `wide_above` affects performance, never
    the result.
    """
    if min(min_baskets, wide_above) < 1:
        raise ValueError("min_baskets and wide_above must be at least 1")
    items = _get_basket_items(lines)
    blocks = F.expr(f"int(ceil(count(*) / {wide_above})) AS blocks")
    basket_sizes, (num_baskets, num_wide) = materialize_observed(
        items.groupBy("sales_id").agg(blocks),
        F.count("*").alias("baskets"),
        F.expr("count_if(blocks > 1) AS wide"),
    )
    sized_items = lookup(items, basket_sizes.filter("blocks > 1"), ["sales_id"]).fillna(
        {"blocks": 1}
    )
    product_counts = sized_items.groupBy("product_id").agg(
        F.count("*").alias("baskets"), F.expr("count_if(blocks > 1) AS wide_baskets")
    )
    sized_items = lookup(
        sized_items,
        product_counts.filter(f"baskets >= {min_baskets}"),
        ["product_id"],
        how="inner",
    )
    sized_items = materialize(sized_items) if num_wide else sized_items
    is_paired = F.expr(f"blocks = 1 OR wide_baskets >= {min_baskets}")
    occurrences = sized_items.filter(is_paired).withColumn(
        "prefix", F.array().cast("array<bigint>")
    )

    itemsets_by_size = []
    while True:
        candidates = _extend_itemsets(materialize(build_prefix_tiles(occurrences)))
        counts = candidates.groupBy(*_ITEMSET_KEY).agg(F.count("*").alias("baskets"))
        if num_wide:
            counts = _add_unpaired_basket_counts(
                counts, sized_items.filter(~is_paired), sized_items.filter("blocks > 1")
            )
        frequent, num_frequent = materialize_counted(
            counts.filter(f"baskets >= {min_baskets}")
        )
        itemsets_by_size.append(frequent)
        # Apriori property: a larger itemset needs all its subsets of this size to be frequent.
        if num_frequent < len(itemsets_by_size) + 2:
            break
        occurrences = semi_join(candidates, frequent, _ITEMSET_KEY)

    return union_by_name(itemsets_by_size).selectExpr(
        "array_join(CAST(array_append(prefix, product_id) AS ARRAY<STRING>), ',') AS product_ids",
        "bigint(size(prefix) + 1) AS set_size",
        "baskets",
        f"baskets / {num_baskets} AS support",
    )


def build_prefix_tiles(occurrences: DataFrame) -> DataFrame:
    """Collect the itemsets' last products into `lasts`, per basket, prefix and pair of blocks."""
    product_block = _block(F.col("product_id"), F.col("blocks"))
    replicated = occurrences.withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    )
    replicated = replicated.withColumns(
        {
            "near": F.least(product_block, "other"),
            "far": F.greatest(product_block, "other"),
        }
    )
    tile_keys = ["sales_id", "prefix", "blocks", "near", "far"]
    last_items = F.sort_array(F.collect_list("product_id")).alias("lasts")
    partitioned = replicated.withColumn("tile", F.xxhash64(*tile_keys)).repartition(
        _choose_partition_count(replicated), "tile"
    )
    return (
        partitioned.groupBy("tile", *tile_keys)
        .agg(last_items)
        .drop("tile")
        .filter("size(lasts) > 1")
    )


def meeting_tiles(seats: DataFrame) -> DataFrame:
    """Pair each block of a basket's `profiles` with each block of its `partners`.

    A `tile` is one such pair of blocks. Rows from all baskets are partitioned by tile, so each task
    can count co-occurrences and select the top pairs without shuffling them.
    """
    tasks = _choose_partition_count(seats)
    grid_size = math.ceil(math.sqrt(_TILES_PER_TASK * tasks))
    seats = seats.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    )
    profile_tile = _block(F.col("profile"), F.lit(grid_size)) * grid_size + F.col(
        "other"
    )
    partner_tile = F.col("other") * grid_size + _block(
        F.col("product_id"), F.lit(grid_size)
    )
    profiles = seats.filter("rank = 1").select(
        "sales_id", profile_tile.alias("tile"), "profile"
    )
    partners = seats.select("sales_id", partner_tile.alias("tile"), "product_id")
    tiles = (
        union_by_name([profiles, partners])
        .repartition(tasks, "tile")
        .groupBy("tile", "sales_id")
    )
    return tiles.agg(
        F.collect_list("profile").alias("profiles"),
        F.collect_list("product_id").alias("partners"),
    )


def _choose_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count so Spark won't coalesce small but expensive inputs."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _block(value: Column, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(value), blocks)


def _get_basket_items(lines: DataFrame) -> DataFrame:
    return materialize(lines.select("sales_id", "product_id").distinct())


def _pair_counts(narrow_items: DataFrame, tasks: int) -> DataFrame:
    """Count `shared_baskets` for each ordered product pair, using `tasks` partitions.

    Each partition holds whole blocks of a product's partners, so a later top-N shuffles few rows.
    """
    baskets = narrow_items.groupBy("sales_id").agg(
        F.collect_list("product_id").alias("ids")
    )
    return (
        baskets.selectExpr("explode(ids) AS product_id", "ids")
        .selectExpr("product_id", "explode(ids) AS partner_id")
        .filter("product_id != partner_id")
        .withColumn("block", _block(F.col("partner_id"), F.lit(_PARTNER_BLOCKS)))
        .repartition(tasks, "product_id", "block")
        .groupBy(*_PAIR_KEY, "block")
        .agg(F.count("*").alias("shared_baskets"))
        .drop("block")
    )


def _add_wide_basket_pair_counts(
    narrow_pairs: DataFrame, wide_items: DataFrame, count: int
) -> DataFrame:
    """Return the total `shared_baskets` of every pair that could be in a product's top `count`.

    Products in the same wide baskets share a profile and differ there only by id. Each profile is
    therefore represented by its lowest few ids and compared with the other profiles once. A partner
    that shares no narrow basket can only qualify if it ranks among the top of that comparison.
    """
    profile_hash = "struct(bit_xor(xxhash64(1, sales_id)), bit_xor(xxhash64(2, sales_id))) AS profile"
    profiles = materialize(wide_items.groupBy("product_id").agg(F.expr(profile_hash)))
    # Keep `count` + 1, since one of them may be the product itself.
    representatives = top_per_key(
        profiles, ["profile"], ["product_id"], count + 1, "rank"
    )
    representative_items = lookup(
        wide_items, representatives, ["product_id"], how="inner"
    )
    partner_id = F.col("product_id").alias("partner_id")
    cooccurrences = meeting_tiles(representative_items).selectExpr(
        "tile", "explode(profiles) AS profile", "partners"
    )
    cooccurrences = cooccurrences.selectExpr(
        "tile", "profile", "explode(partners) AS partner_id"
    )
    overlaps = cooccurrences.groupBy("tile", "profile", "partner_id").count()
    top_partners = top_per_key(
        overlaps, ["profile"], [F.desc("count"), "partner_id"], count + 1, "rank"
    )
    wide_pairs = lookup(
        profiles, top_partners, ["profile"], ["partner_id"], how="inner"
    )

    narrow_pairs = materialize(narrow_pairs)
    candidates = union_by_name(
        [narrow_pairs, wide_pairs.filter("product_id != partner_id")]
    )
    candidate_baskets = lookup(
        candidates.select(*_PAIR_KEY).distinct(),
        wide_items,
        ["product_id"],
        how="inner",
    )
    shared_baskets = semi_join(
        candidate_baskets,
        wide_items.select("sales_id", partner_id),
        ["sales_id", "partner_id"],
    )
    combined = union_by_name(
        [
            narrow_pairs,
            shared_baskets.select(*_PAIR_KEY, F.lit(1).alias("shared_baskets")),
        ]
    )
    return combined.groupBy(*_PAIR_KEY).agg(
        F.sum("shared_baskets").alias("shared_baskets")
    )


def _extend_itemsets(tiles: DataFrame) -> DataFrame:
    """Generate occurrences of candidate itemsets one product larger, each from a single tile."""
    low_block, high_block = (
        _block(F.col(name), F.col("blocks")) for name in ("low", "product_id")
    )
    return (
        tiles.selectExpr("*", "posexplode(lasts) AS (position, low)")
        .selectExpr(
            "*", "explode(slice(lasts, position + 2, size(lasts))) AS product_id"
        )
        .filter((F.col("near") == F.col("far")) | (low_block != high_block))
        .selectExpr(
            "sales_id", "blocks", "array_append(prefix, low) AS prefix", "product_id"
        )
    )


def _add_unpaired_basket_counts(
    counts: DataFrame, unpaired_items: DataFrame, wide_items: DataFrame
) -> DataFrame:
    """Add to `baskets` the wide baskets that contain the itemset but left an item of it unpaired."""
    counts = materialize(counts)
    member = F.expr("explode(array_append(prefix, product_id))")
    unpaired_items, wide_items = (
        df.selectExpr("sales_id", "product_id AS member")
        for df in (unpaired_items, wide_items)
    )
    candidates = lookup(
        counts.withColumn("member", member), unpaired_items, ["member"], how="inner"
    )
    candidates = (
        candidates.select(*_ITEMSET_KEY, "sales_id")
        .distinct()
        .withColumn("member", member)
    )
    match_counts = (
        semi_join(candidates, wide_items, ["sales_id", "member"])
        .groupBy(*_ITEMSET_KEY, "sales_id")
        .count()
    )
    full_matches = match_counts.filter("count > size(prefix)").select(
        *_ITEMSET_KEY, F.lit(1).alias("baskets")
    )
    return (
        union_by_name([counts, full_matches])
        .groupBy(*_ITEMSET_KEY)
        .agg(F.sum("baskets").alias("baskets"))
    )
