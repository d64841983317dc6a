"""Incrementally refresh derived tables by recomputing only the groups affected by new rows.

Each refresh recomputes the affected groups from all their source rows and publishes them atomically, so it is
idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.operators.climatology import (
    YEAR_MONTH,
    period_keys,
    partition_readings_by_period,
    with_period,
    compute_year_month_statistics,
)
from thawline.operators.events import (
    assign_to_events,
    event_time_bounds,
    extract_event_windows,
    filter_near_events,
)
from thawline.operators.ordering import prune_by_time_ranges, slice_number
from thawline.operators.readings import get_current_readings, drop_null_timestamps
from thawline.operators.skew import SkewAwareLookup
from thawline.series import EVENT_KEY, READING_KEY, SERIES_KEY, SERIES_EVENT_KEY
from thawline.settings import DEFAULT_EVENT_WINDOW, EventWindow
from thawline.sinks.scratch import materialize
from thawline.sinks.upsert import UpsertTable, partition_by_period


def refresh_monthly_statistics(
    all_readings: DataFrame, new_readings: DataFrame, folder: str
) -> DataFrame:
    """Incrementally refresh and return the statistics per series and month stored in ``folder``.

    ``all_readings`` holds all rows so far, and ``new_readings`` those added since the last refresh. The initial load
    uses ``all_readings``; ``refreshed`` flags the months recomputed since then.
    """
    month_start = F.concat(YEAR_MONTH, F.lit("-01")).try_cast("date")
    table = UpsertTable(
        all_readings.sparkSession,
        folder,
        [*SERIES_KEY, YEAR_MONTH],
        partition_by_period(slice_number(month_start)),
    )

    def compute_stats(
        readings: DataFrame, sizing_rows: DataFrame, refreshed: bool
    ) -> DataFrame:
        stats = compute_year_month_statistics(
            partition_readings_by_period(readings, YEAR_MONTH), sizing_rows
        )
        return stats.withColumn("refreshed", F.lit(refreshed))

    if table.exists():
        keys = period_keys(YEAR_MONTH)
        month = F.trunc(F.min("ts").cast("date"), "month").alias("month")
        affected_months = materialize(
            with_period(new_readings, YEAR_MONTH).groupBy(*keys).agg(month),
            "touched-months",
        )
        pruned = with_period(
            prune_by_time_ranges(
                all_readings, affected_months, F.col("month"), F.last_day("month")
            ),
            YEAR_MONTH,
        )
        table.upsert(
            compute_stats(
                SkewAwareLookup(affected_months, keys).join(pruned, None, "left_semi"),
                pruned,
                refreshed=True,
            )
        )
    else:
        table.overwrite(compute_stats(all_readings, all_readings, refreshed=False))
    return table.read()


def refresh_event_windows(
    all_readings: DataFrame,
    new_readings: DataFrame,
    events: DataFrame,
    folder: str,
    window: EventWindow = DEFAULT_EVENT_WINDOW,
) -> DataFrame:
    """Incrementally refresh and return the normalised windows for ``events`` stored in ``folder``.

    A window affected by a new reading is fully replaced, since its peak may have moved or no longer exist. The table
    also stores a marker row per event (``is_listing``), so a refresh can detect added and removed event dates.
    """
    keys = [*SERIES_EVENT_KEY, "is_listing"]
    table = UpsertTable(
        all_readings.sparkSession,
        folder,
        keys,
        partition_by_period(slice_number(F.col("event_date"))),
    )

    def compute_windows(target_events: DataFrame) -> DataFrame:
        pruned = filter_near_events(
            prune_by_time_ranges(
                all_readings, target_events, *event_time_bounds(window)
            ),
            target_events,
            window,
        )
        windows = extract_event_windows(
            get_current_readings(pruned), target_events, window
        ).withColumn("is_listing", F.lit(False))
        return windows.select(*keys, "ts", "peak_ts", "value", "q_over_qp", "dq")

    def build_new_event_rows(added_events: DataFrame) -> DataFrame:
        added_events = materialize(added_events.select(*EVENT_KEY), "added-events")
        marker_rows = added_events.withColumns(
            {"series_type": F.lit(""), "is_listing": F.lit(True)}
        )
        return compute_windows(added_events).unionByName(
            marker_rows, allowMissingColumns=True
        )

    if table.exists():
        events = events.select(*EVENT_KEY)
        stored_events = table.read().filter("is_listing").select(*EVENT_KEY)
        removed_events = materialize(
            stored_events.subtract(events), "struck-off-events"
        )
        affected_events = (
            assign_to_events(
                new_readings.select(*READING_KEY),
                events.intersect(stored_events),
                window,
            )
            .select(*SERIES_EVENT_KEY)
            .distinct()
        )
        affected_events = materialize(affected_events, "touched-events")
        removed_keys = (
            table.read(near=removed_events)
            .join(removed_events, EVENT_KEY, "left_semi")
            .select(*keys)
        )
        keys_to_delete = removed_keys.unionByName(
            affected_events.withColumn("is_listing", F.lit(False))
        )
        table.upsert(
            compute_windows(affected_events).unionByName(
                build_new_event_rows(events.subtract(stored_events))
            ),
            keys_to_delete,
        )
    else:
        table.overwrite(build_new_event_rows(events))
    return table.read().filter(~F.col("is_listing")).drop("is_listing")
