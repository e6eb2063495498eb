"""Cluster near-duplicate documents using Order MinHash candidates verified by banded alignment.

Candidate pairs within a bucket are never materialized, and none are dropped:

1. Exact duplicates are removed before any comparison.
2. Texts are bucketed by sketch. An oversized bucket, such as one caused by a common passage, is
   rebucketed by its members' rarest shingles, since near duplicates must share one of those.
3. Each bucket is assigned to the group (`site`) of its most typical member, the hub, so a cluster
   is shuffled to one group however many buckets it spans.
4. Each group is split into tiles of bounded size, with the hub replicated to every tile. Only
   members that did not join the hub's cluster are then compared across tiles.

The cost of a cluster centered on its hub is therefore linear in its size, however large it is.
"""

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import stored_result, encode_utf8
from starloom.llm.order_minhash import OrderMinHash, occurrence_labelled
from starloom.llm.tasks import Rows, sum_partition_arrays, map_rows
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize, materialize_observed

_TILE_BYTES = 4 << 20
_COUNTERS = 1 << 20


@stored_result
def duplicate_classes(
    docs: DataFrame, measure: OrderMinHash | None = None, crowd: int = 256
) -> DataFrame:
    """Assign each doc_id to a near-duplicate cluster, returning its class_id and class_size.

    The class_id is the minimum id in the connected component. Texts shorter than a shingle only
    match texts with the same words; null and empty texts form one cluster. Rows sharing an id are
    treated as one document with multiple texts, and rows with a null id are excluded.
    `crowd` is the maximum number of texts per bucket or tile and does not affect the result.
    """
    measure = measure or OrderMinHash()
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text")).filter(
        "doc_id IS NOT NULL"
    )
    schema = "doc_id long, digest binary, keys array<long>"
    sketches = materialize(map_rows(texts, partial(_sketch_documents, measure), schema))
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")
    deduplicated = materialize(sketches.groupBy("digest").agg(*dedup_aggs))
    exact_edges = lookup(
        sketches, deduplicated, ["digest"], [F.col("doc_id").alias("root")]
    )
    edge_dfs = [
        exact_edges,
        *_find_near_duplicate_edges(texts, deduplicated, measure, crowd),
    ]
    edges = union_by_name([df.select("doc_id", "root") for df in edge_dfs])
    clusters = connected_components(sketches.select("doc_id").distinct(), edges)
    return clusters.toDF("doc_id", "class_id", "class_size")


def keep_class_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep each cluster's representative and all documents with a null id, with all columns.

    If several rows share a representative's id, the one with the lowest row hash is kept.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    representatives = clusters.filter("doc_id = class_id").select("doc_id")
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json("doc")))
    )
    # The window already partitions by the join key, so the texts are shuffled only once.
    deduplicated = rows.withColumn("rank", rank).filter("rank = 1").drop("rank")
    retained = deduplicated.join(representatives, "doc_id", "left_semi").unionByName(
        rows.filter("doc_id IS NULL")
    )
    return retained.select("doc.*")


def _find_near_duplicate_edges(
    texts: DataFrame, sketches: DataFrame, measure: OrderMinHash, crowd: int
) -> list[DataFrame]:
    """Return DataFrames with enough (doc_id, root) edges to connect each cluster."""
    candidates, metrics = materialize_observed(
        lookup(texts, _find_shared_keys(sketches), ["doc_id"], how="inner").selectExpr(
            "doc_id",
            "text",
            f"greatest(length(text), {_TILE_BYTES // crowd}) AS weight",
            "aggregate(shared.holders, 0L, (total, more) -> total + more) AS typicality",
            f"filter(shared, bucket -> bucket.holders <= {crowd}).key AS keys",
            f"array_max(shared.holders) > {crowd} AS crowded",
        ),
        F.count_if("crowded").alias("crowded"),
    )
    buckets = candidates.drop("text", "crowded")
    if metrics.crowded:
        buckets = buckets.unionByName(
            _select_rarest_shingles(candidates.filter("crowded"), measure, crowd)
        )

    def find_edges(cells: DataFrame) -> DataFrame:
        cell_keys = ["site", "tile", "other_tile"]
        with_text = lookup(cells, candidates, ["doc_id"], ["text"]).repartition(
            *cell_keys
        )
        sorted_cells = with_text.sortWithinPartitions(*cell_keys).select(
            *cell_keys, "doc_id", "root", "weight", "text"
        )
        schema = "site long, tile long, doc_id long, root long, weight long"
        return map_rows(sorted_cells, partial(_cluster_cells, measure), schema)

    intra_tile_edges, metrics = materialize_observed(
        find_edges(_tiles_with_hub(_group_by_hub(buckets, crowd))),
        F.max("tile").alias("last_tile"),
    )
    if not metrics.last_tile:
        return [intra_tile_edges]
    return [
        intra_tile_edges,
        materialize(find_edges(_pair_unmatched_tiles(intra_tile_edges))),
    ]


def _sketch_documents(measure: OrderMinHash, rows: Rows) -> Rows:
    for doc_id, text in rows:
        shingles = measure.shingles(text)
        keys = measure.sketch(occurrence_labelled(shingles))
        yield doc_id, xxhash.xxh3_128_digest(shingles), keys


def _find_shared_keys(rows: DataFrame) -> DataFrame:
    """Collect each doc_id's non-unique `keys` and their frequencies into `shared`, rarest first."""
    doc_keys = rows.select("doc_id", F.explode("keys").alias("key"))
    key_counts = (
        doc_keys.groupBy("key").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    shared_keys = F.sort_array(F.collect_set(F.struct("holders", "key"))).alias(
        "shared"
    )
    return (
        lookup(doc_keys, key_counts, ["key"], how="inner")
        .groupBy("doc_id")
        .agg(shared_keys)
    )


def _select_rarest_shingles(
    candidates: DataFrame, measure: OrderMinHash, crowd: int
) -> DataFrame:
    """Select each text's rarest shingles as `keys`; any near duplicate must share at least one.

    This is prefix filtering: if two texts share at least n shingles, the rarest of them is not
    among the n - 1 most frequent in either text. Shingles unique to one text are discarded, so most
    texts end up with no keys. Heavy hitters are detected with a small table of hashed counters, and
    only the remaining shingles are counted exactly.
    """

    def shingle_keys(text: bytes) -> np.ndarray:
        return occurrence_labelled(measure.shingles(text)).view(np.int64)

    def count_shingles(rows: Rows, counters: np.ndarray) -> None:
        for (text,) in rows:
            np.add.at(counters, shingle_keys(text) % _COUNTERS, 1.0)

    counters = sum_partition_arrays(
        candidates.select("text"), count_shingles, (_COUNTERS,)
    )
    counters[counters <= 2 * np.median(counters) + crowd] = 0
    heavy_hitters = candidates.sparkSession.sparkContext.broadcast(counters)

    def split_by_frequency(rows: Rows) -> Rows:
        for *member, text in rows:
            keys = shingle_keys(text)
            counts = heavy_hitters.value[keys % _COUNTERS]
            keys = keys[np.lexsort((keys, counts))]
            num_rare = int((counts == 0).sum())
            prefix_length = measure.edits_allowed(len(keys)) + 1
            yield *member, max(num_rare - prefix_length, 0), keys[:num_rare], keys[
                num_rare:prefix_length
            ]

    member_cols = ["doc_id", "weight", "typicality"]
    schema = (
        "doc_id long, weight long, typicality long, surplus int, keys array<long>, "
        "common array<long>"
    )
    split_keys = materialize(
        map_rows(candidates.select(*member_cols, "text"), split_by_frequency, schema)
    )
    heavy_hitters.destroy()
    with_counts = lookup(
        split_keys.drop("keys"), _find_shared_keys(split_keys), ["doc_id"]
    )
    rare_keys_sql = "slice(shared.key, 1, greatest(array_size(shared) - surplus, 0))"
    prefixes = with_counts.selectExpr(
        *member_cols, f"concat(coalesce({rare_keys_sql}, array()), common) AS keys"
    )
    return materialize(prefixes.filter("size(keys) > 0"))


def _group_by_hub(buckets: DataFrame, crowd: int) -> DataFrame:
    """Group bucket members by hub, returning `site` (the hub's id), doc_id and weight.

    Large buckets are reassigned to their hub's own best hub, so a large cluster forms one group.
    """
    members = buckets.select(
        "doc_id", "weight", "typicality", F.explode("keys").alias("key")
    )
    hubs = members.groupBy("key").agg(
        F.expr("min(struct(-typicality, doc_id, weight)) AS hub"),
        F.count("*").alias("holders"),
    )
    bucket_cols = [
        "hub",
        F.expr("hub.doc_id AS site"),
        F.expr(f"holders > {crowd} AS large"),
    ]
    assigned = lookup(
        members, hubs.filter("holders > 1"), ["key"], bucket_cols, how="inner"
    )
    assigned, metrics = materialize_observed(
        assigned.drop("key").distinct(), F.count_if("large").alias("large")
    )
    if not metrics.large:
        return assigned.select("site", "doc_id", "weight")
    parent_hubs = assigned.filter("large").groupBy(F.col("doc_id").alias("site"))
    reassigned = lookup(
        assigned, parent_hubs.agg(F.min("hub").alias("leader")), ["site"]
    )
    reassigned = reassigned.withColumn("hub", F.expr("if(large, leader, hub)"))
    member_and_hub_sql = (
        "stack(2, doc_id, weight, hub.doc_id, hub.weight) AS (doc_id, weight)"
    )
    return materialize(
        reassigned.selectExpr("hub.doc_id AS site", member_and_hub_sql).distinct()
    )


def _tile_count(weight: Column) -> Column:
    return F.ceil(F.zeroifnull(F.sum(weight)) / _TILE_BYTES)


def _tiles_with_hub(members: DataFrame) -> DataFrame:
    """Hash-partition each group into tiles, one per comparison cell, and copy the hub to each."""
    tile_counts = members.groupBy("site").agg(
        _tile_count(F.col("weight")).alias("tiles")
    )
    tiles_sql = "if(doc_id = site, sequence(0L, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))"
    with_counts = lookup(members, tile_counts.filter("tiles > 1"), ["site"]).fillna(
        1, ["tiles"]
    )
    cells = with_counts.withColumn("tile", F.explode(F.expr(tiles_sql)))
    return cells.withColumns({"other_tile": F.col("tile"), "root": F.col("doc_id")})


def _pair_unmatched_tiles(intra_tile_edges: DataFrame) -> DataFrame:
    """Build cells pairing each tile of members outside the hub's cluster with every other tile."""
    is_unmatched = F.col("root") != F.col("site")
    tile_counts = intra_tile_edges.groupBy("site").agg(
        _tile_count(F.when(is_unmatched, F.col("weight"))).alias("outer_tiles"),
        _tile_count(F.when(~is_unmatched, F.col("weight"))).alias("inner_tiles"),
        F.max("tile").alias("last_tile"),
    )
    unresolved_groups = tile_counts.filter("last_tile > 0 AND outer_tiles > 0")
    members = lookup(
        intra_tile_edges.filter("doc_id != site"),
        unresolved_groups,
        ["site"],
        how="inner",
    )
    member_tile = F.when(is_unmatched, F.expr("pmod(xxhash64(doc_id), outer_tiles)"))
    member_tile = member_tile.otherwise(
        F.expr("outer_tiles + pmod(xxhash64(doc_id), inner_tiles)")
    )
    paired_tiles_sql = (
        "sequence(0L, outer_tiles + if(root != site, inner_tiles, 0) - 1)"
    )
    cells = members.withColumn("partner", F.explode(F.expr(paired_tiles_sql)))
    return cells.withColumns(
        {
            "tile": F.least(member_tile, "partner"),
            "other_tile": F.greatest(member_tile, "partner"),
        }
    )


def _cluster_cells(measure: OrderMinHash, rows: Rows) -> Rows:
    """Yield each cell member with its root: the hub if in its cluster, otherwise the minimum id."""
    for (hub_id, tile, _), cell_rows in groupby(rows, itemgetter(0, 1, 2)):
        doc_ids, roots, weights, texts = zip(
            *dict.fromkeys(row[3:] for row in cell_rows)
        )
        merged_roots = measure.classes(list(texts), list(roots))
        hub_root = merged_roots[roots.index(hub_id)] if hub_id in roots else None
        for doc_id, root, weight in zip(doc_ids, merged_roots, weights):
            yield hub_id, tile, doc_id, hub_id if root == hub_root else root, weight
