"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.operators import skew
from thawline.operators.ordering import (
    slice_window,
    with_slice_overlap,
    with_neighbours,
)
from thawline.operators.skew import SkewAwareLookup
from thawline.plans.registry import QUERIES
from thawline.series import MAX_REGULAR_INTERVAL, SERIES_KEY

ORDERED_QUERIES = [
    "series_quality",
    "interval_changes",
    "stuck_sensor_runs",
    "spike_flags",
    "stage_discharge_pairs",
]
RANGE_JOIN_QUERIES = [
    "breakup_event_windows",
    "breakup_peaks",
    "breakup_candidates",
    "breakup_downstream_lag",
]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RANGE_JOIN_QUERIES)
def test_range_joins_use_equi_joins_without_broadcast(
    spark, small_network, as_if_huge, name
):
    assert not re.search(
        "Broadcast|NestedLoop|Cartesian|SinglePartition",
        get_executed_plan(QUERIES[name](spark, small_network)),
    )


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_deduplicates_before_first_shuffle_and_partitions_windows_by_week(
    spark, small_network, name
):
    plan_lines = get_executed_plan(QUERIES[name](spark, small_network)).splitlines()
    first_shuffle = max(
        index for index, line in enumerate(plan_lines) if "Exchange" in line
    )
    assert "HashAggregate" in plan_lines[first_shuffle + 1]
    assert "slice_no" in [line for line in plan_lines if "Window [" in line][-1]
    assert not any("Python" in line for line in plan_lines)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_network, capsys):
    QUERIES["flow_duration_curves"](spark, small_network).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(series_type,daily_qw)" in plan and "loaded_at" not in plan


@pytest.mark.parametrize(
    "name", ["ice_spells", "plot_downsample", "winter_envelope_departures"]
)
def test_two_pass_queries_scan_readings_once(spark, small_network, name):
    df = QUERIES[name](spark, small_network)
    df.collect()
    assert (
        get_executed_plan(df).partition("== Initial Plan ==")[0].count("FileScan") == 1
    )


@pytest.fixture
def one_long_series(spark) -> DataFrame:
    ts = F.expr("TIMESTAMP_NTZ '2000-01-01' + id * INTERVAL 1 HOUR").alias("ts")
    key = F.floor(F.col("id") / 10**9).cast("string")
    return spark.range(20_000).select(
        key.alias("site_no"), key.alias("series_type"), ts
    )


def max_task_share(df: DataFrame, column: str) -> float:
    """Return the largest fraction of a column's non-null values produced by a single task."""
    counts = [
        count
        for _, count in df.groupBy(F.spark_partition_id())
        .agg(F.count(column))
        .collect()
    ]
    return max(counts) / sum(counts)


def test_single_series_is_distributed_across_tasks(one_long_series, as_if_huge):
    df = one_long_series
    overlap_df = with_slice_overlap(df, MAX_REGULAR_INTERVAL).withColumn(
        "other", F.lag("ts").over(slice_window(SERIES_KEY))
    )
    neighbours_df = with_neighbours(df, SERIES_KEY, before={"other": "ts"})
    joined_df = SkewAwareLookup(
        df.groupBy(*SERIES_KEY).agg(F.max("ts").alias("other")), SERIES_KEY
    ).join(df, spread_by="ts")
    assert all(
        max_task_share(result, "other") < 0.4
        for result in (overlap_df, neighbours_df, joined_df)
    )


def test_salts_only_hot_keys_and_materializes_only_large_groups(
    spark, as_if_huge, monkeypatch
):
    materialized = {}
    monkeypatch.setattr(
        skew, "materialize", lambda df, label: materialized.setdefault(label, df)
    )
    df = spark.range(1500).select(
        "id", F.greatest(F.col("id") - 499, F.lit(0)).alias("key")
    )
    assert (
        skew.apply_by_group_size(
            df,
            ["key"],
            ordinary=lambda small_df: small_df,
            crowded=lambda large_df: large_df,
        ).count()
        == 1500
    )
    assert (
        materialized["hot-keys"].collect() == [(0, 5)]
        and materialized["crowded-rows"].count() == 500
    )
