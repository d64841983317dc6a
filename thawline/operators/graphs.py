"""Graph algorithms using iterative joins. Each iteration is written to shared scratch storage to truncate lineage."""

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.sinks.scratch import materialize


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], label: str
) -> DataFrame:
    """Apply ``step(state, iteration)``, starting at iteration 0, until no output row has ``changed`` set."""
    for iteration in itertools.count():
        next_state = materialize(step(state, iteration), label)
        state = next_state.drop("changed")
        if next_state.filter("changed").isEmpty():
            break
    return state


def _root(parents: dict[str, str], node: str) -> str:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parents[node]
    return node


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to replace each batch of edges with star graphs that have the same connected components."""
    for batch in batches:
        parents: dict[str, str] = {}
        for high, low in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            min_root, max_root = sorted((_root(parents, high), _root(parents, low)))
            parents[max_root] = min_root
        non_root_nodes = [node for node in parents if _root(parents, node) != node]
        yield pa.record_batch(
            [non_root_nodes, [_root(parents, node) for node in non_root_nodes]],
            schema=batch.schema,
        )


def _star_step(edges: DataFrame, _: int) -> DataFrame:
    """Run one large-star/small-star round. Minimum neighbours are pre-aggregated to handle high-degree nodes safely."""
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    min_neighbour_lookup = (
        edges.groupBy(high)
        .agg(F.min(low).alias("least"))
        .withColumnRenamed("high", "low")
    )
    large_star = edges.join(min_neighbour_lookup, "low", "left")
    large_star = large_star.select(
        high,
        F.coalesce(min_neighbour, low).alias("low"),
        min_neighbour.isNotNull().alias("changed"),
    )

    small_star = large_star.join(
        large_star.groupBy(high).agg(F.min(low).alias("least")), "high"
    ).select(
        F.when(low == min_neighbour, high).otherwise(low).alias("high"),
        min_neighbour.alias("low"),
        (F.col("changed") | (low != min_neighbour)).alias("changed"),
    )
    return small_star.groupBy(high, low).agg(F.bool_or("changed").alias("changed"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node (``root``), given edges in string columns ``a`` and ``b``.

    Root nodes have no output row. Edges are first contracted in bounded, sorted batches. Alternating large-star and
    small-star operations (Kiveris et al. 2014) then converge in few iterations, even on long chains.
    """
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    directed = edges.filter(F.col("a") != F.col("b")).select(*endpoints)
    partitioned = directed.repartitionByRange("low").sortWithinPartitions("low")
    contracted = materialize(
        partitioned.mapInArrow(_contract_batches, directed.schema), "components"
    )
    stars = iterate_until_converged(contracted, _star_step, "components")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("root"))
