"""Estimate the plausible value range per series and calendar month using iterative sigma clipping."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.operators.readings import drop_null_values
from thawline.operators.skew import SkewAwareLookup, apply_by_group_size
from thawline.series import SERIES_KEY
from thawline.sinks.scratch import materialize

CLIP_SIGMAS = 4
_TOLERANCE = 1e-6
_GROUP_KEYS = [*SERIES_KEY, "month_no"]
_RESULT_SCHEMA = "n_values bigint, n_kept bigint, rounds int, kept_min double, kept_mean double, kept_max double"


def _clip_lists(groups: pa.Array) -> pa.Array:
    """Apply vectorized sigma clipping to a batch of non-empty value lists, iterating on each until it converges."""
    sizes = groups.value_lengths().to_numpy().astype(np.int64)
    n_kept = sizes.copy()
    rounds = np.zeros(len(sizes), dtype=np.int32)
    minima, means, maxima = np.empty((3, len(sizes)))
    active = np.arange(len(sizes))
    values = groups.flatten().to_numpy()
    while len(active):
        counts = n_kept[active]
        offsets = np.cumsum(counts) - counts
        minima[active], maxima[active] = np.minimum.reduceat(
            values, offsets
        ), np.maximum.reduceat(values, offsets)
        means[active] = np.add.reduceat(values, offsets) / counts
        distance = np.abs(values - np.repeat(means[active], counts))
        stddev = np.sqrt(np.add.reduceat(distance**2, offsets) / counts)
        is_outlier = distance > np.repeat(CLIP_SIGMAS * stddev + _TOLERANCE, counts)
        n_outliers = np.add.reduceat(is_outlier.astype(np.int64), offsets)
        n_kept[active] -= n_outliers
        active = active[n_outliers > 0]
        values = values[np.repeat(n_outliers > 0, counts) & ~is_outlier]
        rounds[active] += 1
    field_names = [column.split()[0] for column in _RESULT_SCHEMA.split(", ")]
    return pa.StructArray.from_arrays(
        [sizes, n_kept, rounds, minima, means, maxima], field_names
    )


def _clip_small_groups(values: DataFrame) -> DataFrame:
    """Clip groups that fit in a single task, using one shuffle regardless of the number of iterations."""
    groups = values.groupBy(*_GROUP_KEYS).agg(F.collect_list("value").alias("values"))
    clipped = groups.select(
        *_GROUP_KEYS,
        F.arrow_udf(_clip_lists, _RESULT_SCHEMA)("values").alias("clipped"),
    )
    return clipped.select(*_GROUP_KEYS, "clipped.*")


def _clip_large_groups(values: DataFrame) -> DataFrame:
    """Clip groups of any size, using two aggregations per iteration over the groups that have not converged.

    Value counts are materialized once. Retained values always form a range, so iterations only track its bounds.
    """
    value = F.col("value")
    n = F.col("n")
    distance = F.abs(F.col("value") - F.col("kept_mean"))
    inliers = counts = materialize(
        values.groupBy(*_GROUP_KEYS, "value").agg(F.count("*").alias("n")), "clipping"
    )
    history = []
    while True:
        means = inliers.groupBy(*_GROUP_KEYS).agg(
            (F.sum(value * n) / F.sum(n)).alias("kept_mean")
        )
        with_means = SkewAwareLookup(materialize(means, "clipping"), _GROUP_KEYS).join(
            inliers, spread_by=value
        )
        state = with_means.groupBy(*_GROUP_KEYS, "kept_mean").agg(
            F.sum(n).alias("n_kept"),
            F.min(value).alias("kept_min"),
            F.max(value).alias("kept_max"),
            F.max(distance).alias("farthest"),
            (
                CLIP_SIGMAS * F.sqrt(F.sum(distance * distance * n) / F.sum(n))
                + _TOLERANCE
            ).alias("reach"),
        )
        state = materialize(state.withColumn("rounds", F.lit(len(history))), "clipping")
        history.append(state)
        unconverged = SkewAwareLookup(
            state.filter(F.col("farthest") > F.col("reach")), _GROUP_KEYS
        )
        if not unconverged.n_rows:
            break
        is_inlier = value.between(F.col("kept_min"), F.col("kept_max")) & (
            distance <= F.col("reach")
        )
        inliers = (
            unconverged.join(counts, spread_by=value)
            .filter(is_inlier)
            .select(*counts.columns)
        )
    final_columns = ["n_kept", "rounds", "kept_min", "kept_mean", "kept_max"]
    states = reduce(DataFrame.unionByName, history).groupBy(*_GROUP_KEYS)
    return states.agg(
        F.max("n_kept").alias("n_values"),
        *(F.max_by(name, "rounds").alias(name) for name in final_columns),
    )


def compute_clipped_ranges(
    readings: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Summarize each series and calendar month after iteratively clipping at four standard deviations from the mean."""
    group_columns = [*SERIES_KEY, F.month("ts").alias("month_no")]
    values = drop_null_values(readings).select(*group_columns, "value")
    census = values if census is None else census.select(*group_columns)
    return apply_by_group_size(
        values, _GROUP_KEYS, _clip_small_groups, _clip_large_groups, census
    )
