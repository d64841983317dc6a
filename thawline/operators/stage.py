"""Pair stage (gage height) with discharge and detect rapid stage rises."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.numbers import null_if_sentinel, round_micro
from thawline.functions.times import MICROSECOND, micros_between, within
from thawline.operators.ordering import SLICE, with_slice_overlap
from thawline.operators.readings import when_series_type, filter_series_types
from thawline.series import INST_HW, INST_QW, MAX_REGULAR_INTERVAL

RISE_FEET = 2.0
RISE_WINDOW = timedelta(hours=3)


def get_measured_stages(readings: DataFrame) -> DataFrame:
    """Return ``site_no``, ``ts`` and ``stage`` for gage height readings, excluding null and sentinel values."""
    stages = filter_series_types(readings, INST_HW).select(
        "site_no", "ts", null_if_sentinel(F.col("value")).alias("stage")
    )
    return stages.filter(F.col("stage").isNotNull())


def pair_stage_with_discharge(readings: DataFrame) -> DataFrame:
    """Pair each measured ``stage`` with ``discharge`` and ``is_ice`` at the same timestamp, or nulls if unmatched."""
    value = F.col("value")
    by_timestamp = filter_series_types(readings, INST_QW, INST_HW).groupBy(
        "site_no", "ts"
    )
    paired = by_timestamp.agg(
        F.max(when_series_type(INST_HW, null_if_sentinel(value))).alias("stage"),
        F.max(when_series_type(INST_QW, value)).alias("discharge"),
        F.max(when_series_type(INST_QW, F.col("is_ice"))).alias("is_ice"),
    )
    return paired.filter(F.col("stage").isNotNull())


def with_latest_discharge(
    readings: DataFrame, tolerance: timedelta = MAX_REGULAR_INTERVAL
) -> DataFrame:
    """Pair each measured stage with the latest discharge reading at or before it, within ``tolerance``.

    This is a union-based as-of join: both series are sorted together and discharge is forward-filled onto stage rows.
    """
    ts = F.col("ts")
    is_stage = F.col("series_type") == INST_HW
    combined = filter_series_types(readings, INST_QW, INST_HW).filter(
        ~is_stage | null_if_sentinel(F.col("value")).isNotNull()
    )
    window = (
        Window.partitionBy("site_no", SLICE)
        .orderBy(ts, is_stage)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_discharge = F.last(
        when_series_type(INST_QW, F.struct(ts, "value", "is_ice")), ignorenulls=True
    ).over(window)
    paired = (
        with_slice_overlap(combined, back=tolerance)
        .withColumn("latest", latest_discharge)
        .filter(F.col("own") & is_stage)
    )
    matched_discharge = F.when(
        within(F.col("latest.ts"), ts, tolerance), F.col("latest")
    )
    return paired.select(
        "site_no",
        ts,
        F.col("value").alias("stage"),
        matched_discharge["ts"].alias("discharge_ts"),
        matched_discharge["value"].alias("discharge"),
        matched_discharge["is_ice"].eqNullSafe(True).alias("is_ice"),
    )


def detect_rapid_rises(
    readings: DataFrame,
    min_rise_feet: float = RISE_FEET,
    lookback: timedelta = RISE_WINDOW,
) -> DataFrame:
    """Return stages at least ``min_rise_feet`` above the minimum stage in the preceding ``lookback`` window.

    Spark recomputes a sliding minimum for every row, which is quadratic for high-frequency series. Instead, time is
    bucketed into blocks of length ``lookback`` (van Herk 1992). Each window is then a prefix of the current block plus
    a suffix of the previous one, and both reduce to running minima. Each reading is replicated into the next block to
    supply that suffix.
    """
    stage = F.col("stage")
    block_micros = lookback // MICROSECOND
    epoch_micros = micros_between(
        F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts")
    )
    replicated = get_measured_stages(readings).withColumn(
        "own", F.explode(F.lit([True, False]))
    )
    offset = F.pmod(epoch_micros, F.lit(block_micros))
    is_original = F.col("own")
    blocks = replicated.withColumns(
        {
            "offset": offset,
            "block": epoch_micros
            - offset
            + F.when(is_original, 0).otherwise(block_micros),
        }
    )

    block_window = Window.partitionBy("site_no", "block")
    prefix_window = block_window.orderBy("offset", is_original).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(F.desc("offset"), is_original).rowsBetween(
        Window.unboundedPreceding, -1
    )
    base_stage = F.least(
        F.min(F.when(is_original, stage)).over(prefix_window),
        F.min(F.when(~is_original, stage)).over(suffix_window),
    )
    with_base_stage = blocks.withColumn("base_stage", base_stage).filter(is_original)
    with_rise = with_base_stage.withColumn(
        "rise", round_micro(stage - F.col("base_stage"))
    )
    return with_rise.filter(F.col("rise") >= min_rise_feet).select(
        "site_no", "ts", stage, "base_stage", "rise"
    )
