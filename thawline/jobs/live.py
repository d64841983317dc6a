"""Start the streaming queries that maintain live tables from a gage network's data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from thawline.jobs.winters import read_declared_grids
from thawline.sinks.upsert import UpsertTable
from thawline.sources.tables import read_table, stream_table
from thawline.streaming import views
from thawline.streaming.live_table import LiveTable, View
from thawline.streaming.responses import LiveObservations


def _build_high_flow_alerts_view(
    spark: SparkSession, data_dir: str, output: str
) -> View:
    """Build the high-flow alerts view. Thresholds are persisted on the first run so restarts use the same values."""
    thresholds = UpsertTable(spark, f"{output}/thresholds", ["site_no", "month_no"])
    if not thresholds.exists():
        thresholds.overwrite(
            views.high_flow_thresholds(read_table(spark, data_dir, "gage_readings"))
        )
    return views.high_flow_alerts(thresholds.read())


# View factories by name. Each takes (spark, data_dir, output).
VIEWS: dict[str, Callable[[SparkSession, str, str], View]] = {
    "latest-conditions": lambda *_: views.latest_conditions(),
    "daily-rollup": lambda *_: views.daily_rollup(),
    "coverage-sessions": lambda *_: views.coverage_sessions(),
    "winter-completeness": lambda spark, data_dir, _: views.winter_completeness(
        read_declared_grids(spark, data_dir)
    ),
    "rapid-rise-alerts": lambda *_: views.rapid_rise_alerts(),
    "high-flow-alerts": _build_high_flow_alerts_view,
    "ice-transitions": lambda *_: views.ice_transitions(),
    "stage-under-ice": lambda *_: views.stage_under_ice(),
}


def follow_readings(
    spark: SparkSession, data_dir: str, output: str, view: str, every: str | None = None
) -> DataFrame:
    """Stream new gage reading files into a live table and return the table.

    If ``every`` sets a trigger interval, such as ``5 minutes``, the query runs until stopped. In either mode, the next
    call resumes from the checkpoint.
    """
    table = LiveTable(spark, output, VIEWS[view](spark, data_dir, output))
    table.start(
        stream_table(spark, data_dir, "gage_readings"), every
    ).awaitTermination()
    return table.read()


def follow_responses(
    spark: SparkSession, data_dir: str, output: str, every: str | None = None
) -> DataFrame:
    """Like ``follow_readings``, but stream observations from the raw service responses."""
    table = LiveObservations(spark, output, read_table(spark, data_dir, "series_kinds"))
    table.start(
        stream_table(spark, data_dir, "service_responses"), every
    ).awaitTermination()
    return table.read()
