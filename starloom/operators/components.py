"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import sort_prefix
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_counted

_EDGES_PER_TASK = 1_000_000


def star_edges(members: DataFrame, node: str, shared: list[str]) -> DataFrame:
    """Link each node to its `hub`, the minimum node with the same values in the `shared` columns.

    This gives the same connectivity as linking all pairs in a group, with one edge per member.
    """
    groups = members.groupBy(sort_prefix(*shared), *shared)
    hubs = groups.agg(F.min(node).alias("hub"), F.count("*").alias("members"))
    edges = lookup(members, hubs.filter("members > 1"), shared, ["hub"], how="inner")
    return edges.filter(f"{node} != hub")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its `component` (the minimum node in it) and `component_size`.

    `nodes` has one column of distinct node ids, and `edges` has two columns of node ids.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each iteration relabels
    every node with its lowest neighbour in a new hash order and drops the resulting self-loops.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    mappings = []
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    edges, num_edges = materialize_counted(_normalize_edges(edges.toDF("a", "b")))
    for seed in count():
        if not num_edges:
            break
        # Use fewer tasks and output files as the graph shrinks.
        tasks = max(num_edges // _EDGES_PER_TASK, parallelism)
        mappings.append(materialize(_build_label_mapping(edges, seed, tasks)))
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges, num_edges = materialize_counted(
            _normalize_edges(contracted).coalesce(tasks)
        )

    (node_column,) = nodes.columns
    labelled = nodes.withColumn("label", F.col(node_column))
    if mappings:
        # Compose from smallest to largest to keep the total cost on a par with the first iteration.
        final_mapping = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = _relabel_nodes(mapping, "name", final_mapping)
        labelled = materialize(_relabel_nodes(labelled, "label", final_mapping))
    components = labelled.groupBy("label").agg(
        F.min(node_column).alias("component"), F.count("*").alias("component_size")
    )
    return lookup(labelled, components, ["label"]).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_label_mapping(edges: DataFrame, seed: int, tasks: int) -> DataFrame:
    """Map each `node` to a label `name` two hops down the hash order, stopping at a local minimum."""
    lower_sql = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower"
    min_neighbour = F.expr(f"min(struct(xxhash64({seed}, lower), lower)).lower AS name")
    parents = (
        edges.selectExpr("explode(array(a, b)) AS node", lower_sql)
        .groupBy("node")
        .agg(min_neighbour)
    )
    parents = materialize(parents.coalesce(tasks))
    return _relabel_nodes(parents, "name", parents).coalesce(tasks)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.selectExpr(f"node AS {column}", "name AS _new_name")
    relabelled = lookup(df, labels, [column]).withColumn(
        column, F.coalesce("_new_name", column)
    )
    return relabelled.drop("_new_name")
