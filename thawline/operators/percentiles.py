"""Exact, linearly interpolated percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.operators.skew import apply_by_group_size
from thawline.sinks.scratch import materialize

QUANTILES = {"p5": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}


def unpack_array(
    rows: DataFrame, array_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Replace an array column with one column per element."""
    return rows.withColumns(
        {name: F.get(array_col, index) for index, name in enumerate(output_cols)}
    ).drop(array_col)


def bounded_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute percentiles of ``value`` for groups known to be small, such as those with one row per date."""
    percentile_expr = F.percentile("value", list(shares.values())).alias("percentiles")
    return unpack_array(
        rows.groupBy(*keys).agg(*aggregates, percentile_expr),
        "percentiles",
        list(shares),
    )


def listed_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Like ``bounded_percentiles``, but uses sorted arrays, which are cheaper than histograms for many tiny groups."""
    values = F.col("values")

    def percentile(quantile: float) -> Column:
        position = (F.size(values) - 1) * quantile
        low_index = F.floor(position).cast("int")
        high_index = F.ceil(position).cast("int")
        low = F.get(values, low_index)
        high = F.get(values, high_index)
        return F.when(low == high, low).otherwise(
            (high_index - position) * low + (position - low_index) * high
        )

    collected = rows.groupBy(*keys).agg(
        *aggregates, F.sort_array(F.collect_list("value")).alias("values")
    )
    return collected.withColumns(
        {name: percentile(quantile) for name, quantile in shares.items()}
    ).drop("values")


def compute_distributed_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute percentiles of ``value`` with a distributed sort, so no task has to process a whole group.

    Distinct values are range-partitioned. Partition counts identify the ranges containing a target rank, and only those
    are sorted to find the two values to interpolate. Range bounds depend on sampling, so they are materialized first.
    """
    value, n = F.col("value"), F.col("n")
    histogram = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
    )
    ranges = histogram.repartitionByRange(*keys, "value").withColumn(
        "range_no", F.spark_partition_id()
    )
    ranges = materialize(ranges, "value-ranges")

    def contains_rank(rank: Column) -> Column:
        return (F.col("first_rank") <= rank) & (rank < F.col("first_rank") + n)

    positions = [F.col("last_rank") * quantile for quantile in shares.values()]
    has_target_rank = reduce(
        or_,
        (
            contains_rank(round_fn(pos))
            for pos in positions
            for round_fn in (F.floor, F.ceil)
        ),
    )
    group_window = Window.partitionBy(*keys)
    range_counts = ranges.groupBy(*keys, "range_no").agg(F.sum(n).alias("n"))
    range_offsets = range_counts.withColumns(
        {
            "first_rank": F.sum(n).over(group_window.orderBy("range_no")) - n,
            "last_rank": F.sum(n).over(group_window) - 1,
        }
    )
    rank_in_range = (
        F.sum(n).over(Window.partitionBy(*keys, "range_no").orderBy("value")) - n
    )
    ranked = ranges.join(
        range_offsets.filter(has_target_rank).drop("n"), [*keys, "range_no"]
    )
    ranked = ranked.withColumn(
        "first_rank", F.col("first_rank") + rank_in_range
    ).filter(has_target_rank)

    def value_at(rank: Column) -> Column:
        return F.max(F.when(contains_rank(rank), value))

    def percentile(quantile: float) -> Column:
        position = F.col("last_rank") * quantile
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)

    percentiles = ranked.groupBy(*keys).agg(
        *(percentile(quantile).alias(name) for name, quantile in shares.items())
    )
    groups = (
        rows.groupBy(*keys).agg(*aggregates)
        if aggregates
        else rows.select(*keys).distinct()
    )
    return groups.join(percentiles, list(keys), "left")


def compute_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    shares: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    census: DataFrame | None = None,
    small_group_fn: Callable[..., DataFrame] = bounded_percentiles,
) -> DataFrame:
    """Return each group's keys, ``aggregates`` and one column per quantile in ``shares``, ignoring null values."""
    return apply_by_group_size(
        rows,
        keys,
        ordinary=lambda df: small_group_fn(df, keys, shares, aggregates),
        crowded=lambda df: compute_distributed_percentiles(
            df, keys, shares, aggregates
        ),
        census=census,
    )
