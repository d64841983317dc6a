"""Connected components using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.llm.frames import checkpoint_to_scratch


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = (F.col(name) for name in edges.columns)
    endpoints = [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]
    return checkpoint_to_scratch(
        edges.filter(src != dst).select(*endpoints).distinct(), "edges"
    )


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, with the smallest as ``parent``; ``is_leaf`` means degree 1."""
    adjacency = edges.toDF("node", "neighbour").union(edges.select("low", "high"))
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    nodes = adjacency.groupBy("node").agg(
        min_neighbour.alias("parent"), (min_neighbour == max_neighbour).alias("is_leaf")
    )
    return checkpoint_to_scratch(
        nodes.filter(F.col("parent") < F.col("node")), "parents"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots are omitted from the result; self-loops and edges with a null endpoint are ignored. In each iteration, every
    node takes its smallest neighbour as its parent. Edges to a parent are redirected to the grandparent (pointer
    jumping) and all others to the parents of their endpoints, until every component is a star. Each iteration halves
    chain lengths and never increases the edge count. High-degree nodes are pre-aggregated, and both joins read
    materialized tables so that adaptive query execution can split skewed partitions.
    """
    edges = _orient_edges(edges)
    while (parents := _find_parents(edges)).filter(~F.col("is_leaf")).count():
        for endpoint in ("high", "low"):
            endpoint_parents = parents.select(
                F.col("node").alias(endpoint),
                F.col("parent").alias(f"above_{endpoint}"),
            )
            edges = edges.join(endpoint_parents, endpoint, "left")
        new_src = F.when(F.col("low") == F.col("above_high"), F.col("high")).otherwise(
            F.col("above_high")
        )
        edges = _orient_edges(
            edges.select(
                new_src.alias("one"), F.coalesce("above_low", "low").alias("other")
            )
        )
    return parents.select("node", F.col("parent").alias("root"))
