"""Audit the replicas of a WARC archive with Merkle trees.

Each replica's records are hashed in offset order into 64 KiB ranges, then into 16 MiB ranges,
files, file groups and a single root. Nodes are keyed by offset rather than record count, so the
trees keep their shape when a record is lost. The audit compares the roots first, then descends
only into the children of mismatched nodes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.warc import scan_archive
from starloom.operators.joins import semi_join, lookup
from starloom.operators.reshape import union_by_name
from starloom.sources.scratch import materialize, materialize_counted

# A leaf's node id is 32 hex digits for the file followed by 12 for the offset. Ancestor ids are
# prefixes of these lengths: the two ranges, the file, the file group and the root.
_ANCESTOR_DIGITS = (40, 38, 32, 3, 0)


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees of several replicas, as one materialized DataFrame per level, roots first.

    Each level has the columns replica, node, parent and digest. An empty replica has no nodes.
    """

    replicas: Sequence[str]
    levels: Sequence[DataFrame]

    def roots(self) -> DataFrame:
        """Return each replica with its root digest in hex."""
        return self.levels[0].select("replica", F.lower(F.hex("digest")).alias("root"))

    def records(self) -> DataFrame:
        """Return the `scan_archive` rows for all replicas."""
        return self.levels[-1].drop("node", "parent")


def build_merkle_forest(
    spark: SparkSession, replicas: Mapping[str, str]
) -> MerkleForest:
    """Scan each replica once and build its Merkle tree. `replicas` maps names to directories."""
    records = union_by_name(
        [
            scan_archive(spark, path).withColumn("replica", F.lit(name))
            for name, path in replicas.items()
        ]
    )
    nodes = records.withColumn(
        "node", F.concat(F.md5("file"), F.lpad(F.hex("offset"), 12, "0"))
    )
    levels = []
    for prefix_len in _ANCESTOR_DIGITS:
        levels.append(
            materialize(nodes.withColumn("parent", F.substring("node", 1, prefix_len)))
        )
        by_parent = levels[-1].groupBy("replica", F.col("parent").alias("node_above"))
        nodes = by_parent.agg(_digest_of_children()).withColumnRenamed(
            "node_above", "node"
        )
    levels.append(materialize(nodes.withColumn("parent", F.lit(None).cast("string"))))
    return MerkleForest(list(replicas), levels[::-1])


def locate_corruption(forest: MerkleForest) -> DataFrame:
    """Return one row per fault, with replica, file, offset, length, url, fault and repair_from.

    Where replicas differ at an offset, the valid record held by the most replicas is authoritative,
    and `repair_from` lists those replicas. Every other replica gets a row with one of these faults:

    - `corrupt` if its bytes at that offset are not a valid record,
    - `altered` if it has a different valid record, or `disputed` if the vote is tied,
    - `missing` if no record starts there although another replica has a valid one.

    Identical or empty replicas produce no rows; corruption shared by all replicas appears only in
    `MerkleForest.records`, with `sound` false. Inserted or deleted bytes shift later offsets, so
    the rest of that file is flagged.
    """
    mismatched = None
    for level in forest.levels:
        nodes = (
            level
            if mismatched is None
            else semi_join(level, mismatched.toDF("parent"), ["parent"])
        )
        node_digests = nodes.groupBy("node").agg(
            F.collect_list("digest").alias("digests")
        )
        is_mismatch = f"size(digests) < {len(forest.replicas)} OR size(array_distinct(digests)) > 1"
        mismatched, n_mismatched = materialize_counted(
            node_digests.filter(is_mismatch).select("node")
        )
        if not n_mismatched:
            return _classify_faults(forest.levels[-1].limit(0), forest.replicas)
    return _classify_faults(
        materialize(semi_join(nodes, mismatched, ["node"])), forest.replicas
    )


def _digest_of_children() -> Column:
    """Hash child node ids with their digests to detect content that moves or changes level."""
    children = F.sort_array(
        F.collect_list(F.concat("node", F.lit(":"), F.hex("digest")))
    )
    return F.unhex(F.sha2(F.array_join(children, ","), 256)).alias("digest")


def _classify_faults(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Classify faults in the mismatched `records` by plurality vote across replicas."""
    key_cols = ["file", "offset"]
    versions = records.filter("sound").groupBy(*key_cols, "digest", "length", "url")
    versions = versions.agg(F.sort_array(F.collect_list("replica")).alias("holders"))
    vote_window = Window.partitionBy(*key_cols).orderBy(
        F.size("holders").desc(), "digest"
    )
    ranked = versions.withColumns(
        {
            "rank": F.row_number().over(vote_window),
            "tied": F.lead(F.size("holders"), 1, 0).over(vote_window)
            == F.size("holders"),
        }
    )
    lookup_cols = [F.struct("digest", "length", "url", "holders", "tied").alias("best")]
    replica_entries = F.collect_list(
        F.struct("replica", F.struct("digest", "length", "sound"))
    )
    locations = records.groupBy(*key_cols).agg(
        F.map_from_entries(replica_entries).alias("held")
    )
    locations = lookup(locations, ranked.filter("rank = 1"), key_cols, lookup_cols)
    per_replica = locations.withColumn("replica", F.explode(F.lit(list(replicas))))
    per_replica = per_replica.withColumn(
        "own", F.try_element_at("held", F.col("replica"))
    )
    fault_expr = """CASE WHEN NOT own.sound THEN 'corrupt'
        WHEN own IS NULL THEN if(best IS NULL, NULL, 'missing')
        WHEN best.tied THEN 'disputed'
        WHEN own.digest != best.digest THEN 'altered' END"""
    return per_replica.selectExpr(
        "replica",
        *key_cols,
        "coalesce(own.length, best.length) AS length",
        "best.url",
        f"{fault_expr} AS fault",
        "if(NOT best.tied, best.holders, array()) AS repair_from",
    ).filter("fault IS NOT NULL")
