"""Live table definitions for a gage network, each a ``View`` over raw readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season
from thawline.functions.numbers import (
    earliest_time_of_max,
    is_ice,
    null_if_sentinel,
    parse_number,
    round_whole,
)
from thawline.operators.grids import WinterGrids, completeness_percent
from thawline.operators.ordering import (
    SLICE,
    find_partial_runs,
    slice_number,
    slice_window,
    merge_partial_runs,
    with_slice,
)
from thawline.operators.percentiles import compute_percentiles
from thawline.operators.readings import (
    get_current_readings,
    get_current_raw_values,
    instantaneous,
    drop_null_values,
    filter_series_types,
)
from thawline.operators.skew import SkewAwareLookup
from thawline.operators.stage import (
    RISE_WINDOW,
    detect_rapid_rises,
    pair_stage_with_discharge,
)
from thawline.series import (
    DAILY_QW,
    INST_HW,
    INST_QW,
    READING_KEY,
    MAX_REGULAR_INTERVAL,
    SERIES_KEY,
    SERIES_WINTER_KEY,
)
from thawline.streaming.live_table import View


def _slice_column() -> Column:
    return slice_number(F.col("ts")).alias(SLICE)


def _date_column(name: str) -> Column:
    return F.col("ts").cast("date").alias(name)


def latest_conditions() -> View:
    """Build a view of the latest reading and latest valid value for each series.

    If a correction invalidates that value, the view falls back to the previous valid one.
    """

    def aggregate_latest(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.max("last_ts").alias("last_ts"),
            F.max_by("raw_value", "last_ts").alias("raw_value"),
            F.max("good_ts").alias("good_ts"),
            F.max_by("good_value", "good_ts").alias("good_value"),
        )

    def summarise(raw_df: DataFrame) -> DataFrame:
        readings_df = get_current_raw_values(
            with_slice(raw_df), together=[*SERIES_KEY, SLICE]
        )
        readings_df = readings_df.withColumn(
            "good_value", null_if_sentinel(parse_number(F.col("raw_value")))
        )
        valid_ts = F.when(F.col("good_value").isNotNull(), F.col("ts")).alias("good_ts")
        return aggregate_latest(
            readings_df.select("*", F.col("ts").alias("last_ts"), valid_ts),
            [*SERIES_KEY, SLICE],
        )

    def combine(summaries_df: DataFrame) -> DataFrame:
        ice_flag = is_ice(F.col("raw_value")).alias("is_ice")
        return aggregate_latest(summaries_df, SERIES_KEY).select(
            *SERIES_KEY, "last_ts", "raw_value", ice_flag, "good_ts", "good_value"
        )

    return View(lambda raw_df: raw_df, summarise, combine)


def daily_rollup() -> View:
    """Build a view of daily counts, min, mean, max and peak time for each instantaneous series."""

    def summarise(raw_df: DataFrame) -> DataFrame:
        value = null_if_sentinel(F.col("value"))
        daily_groups = get_current_readings(raw_df).groupBy(
            *SERIES_KEY, _date_column("reading_date"), _slice_column()
        )
        return daily_groups.agg(
            F.count("*").alias("n_readings"),
            F.count_if("is_ice").alias("n_ice"),
            F.count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.avg(value).alias("mean_value"),
            F.max(value).alias("max_value"),
            earliest_time_of_max(value, F.col("ts")).alias("peak_ts"),
        )

    return View(instantaneous, summarise)


def coverage_sessions() -> View:
    """Build a view of continuous reporting sessions per instantaneous series. A backfill may merge two sessions."""

    def summarise(raw_df: DataFrame) -> DataFrame:
        return find_partial_runs(
            raw_df.select(*READING_KEY).distinct(),
            SERIES_KEY,
            F.lit(True),
            MAX_REGULAR_INTERVAL,
        )

    def combine(partial_runs_df: DataFrame) -> DataFrame:
        sessions_df = merge_partial_runs(
            partial_runs_df, SERIES_KEY, MAX_REGULAR_INTERVAL
        )
        return sessions_df.select(
            *SERIES_KEY, "start_ts", "end_ts", F.col("n_readings").alias("n_instants")
        )

    return View(instantaneous, summarise, combine)


def winter_completeness(grids: WinterGrids) -> View:
    """Build a view of completeness per series and winter, with the count and latest of the populated grid timestamps."""
    group_keys = [*SERIES_WINTER_KEY, "n_expected"]

    def summarise(raw_df: DataFrame) -> DataFrame:
        present_ts = F.when(
            F.col("position").isNotNull() & F.col("value").isNotNull(), F.col("ts")
        )
        slice_groups = grids.place(get_current_readings(raw_df)).groupBy(
            *group_keys, _slice_column()
        )
        return slice_groups.agg(
            F.count(present_ts).alias("n_present"),
            F.max(present_ts).alias("last_present_ts"),
        )

    def combine(summaries_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("n_present").alias("n_present"),
            F.max("last_present_ts").alias("last_present_ts"),
        ]
        return (
            summaries_df.groupBy(*group_keys)
            .agg(*agg_exprs)
            .select("*", completeness_percent())
        )

    return View(
        lambda raw_df: raw_df.filter(in_season(F.col("ts"), grids.season)),
        summarise,
        combine,
    )


def rapid_rise_alerts() -> View:
    """Build a view of stage readings two feet above the minimum of the preceding three hours, a sign of an ice jam."""
    return View(
        select=lambda raw_df: filter_series_types(raw_df, INST_HW),
        summarise=lambda raw_df: detect_rapid_rises(
            get_current_readings(raw_df)
        ).select("*", _slice_column()),
        looks_back=RISE_WINDOW,
    )


def high_flow_thresholds(raw_df: DataFrame) -> DataFrame:
    """Return the 95th percentile of daily discharge across all years per gage and ``month_no``, as a whole number."""
    daily_df = filter_series_types(raw_df, DAILY_QW)
    values_df = drop_null_values(get_current_readings(daily_df)).withColumn(
        "month_no", F.month("ts")
    )
    percentiles_df = compute_percentiles(
        values_df, ["site_no", "month_no"], {"threshold": 0.95}, census=daily_df
    )
    return percentiles_df.withColumn("threshold", round_whole(F.col("threshold")))


def high_flow_alerts(thresholds_df: DataFrame) -> View:
    """Build a view of the dates on which instantaneous discharge exceeds the gage's fixed monthly threshold."""
    lookup = SkewAwareLookup(thresholds_df, ["site_no", "month_no"])

    def summarise(raw_df: DataFrame) -> DataFrame:
        joined_df = lookup.join(
            get_current_readings(raw_df).withColumn("month_no", F.month("ts")),
            spread_by="ts",
        )
        exceedances_df = joined_df.filter(F.col("value") > F.col("threshold"))
        return exceedances_df.groupBy(
            "site_no", _date_column("alert_date"), "threshold", _slice_column()
        ).agg(
            F.count("*").alias("n_above"),
            F.min("ts").alias("first_ts"),
            F.max("value").alias("peak_value"),
        )

    return View(lambda raw_df: filter_series_types(raw_df, INST_QW), summarise)


def ice_transitions() -> View:
    """Build a view of freeze-up and ice-out transitions in instantaneous discharge.

    Readings that are neither ice-affected nor numeric are ignored.
    """
    ts = F.col("ts")
    ice_flag = F.col("is_ice")
    previous = F.col("previous")
    reading = F.struct(ts, "value", ice_flag)
    is_transition = previous["is_ice"] != ice_flag

    def summarise(raw_df: DataFrame) -> DataFrame:
        """Return each slice's transitions, plus its first and last readings for detecting cross-slice transitions."""
        window = slice_window(["site_no"])
        valid_df = (
            get_current_readings(raw_df)
            .filter(ice_flag | F.col("value").isNotNull())
            .select("*", _slice_column())
        )
        lagged_df = valid_df.withColumn("previous", F.lag(reading).over(window))
        is_boundary = previous.isNull() | F.lead(ts).over(window).isNull()
        return lagged_df.withColumn("at_cut", is_boundary).filter(
            F.col("at_cut") | is_transition
        )

    def combine(summaries_df: DataFrame) -> DataFrame:
        boundary_window = Window.partitionBy(
            "site_no", F.when(~F.col("at_cut"), F.col(SLICE))
        ).orderBy(ts)
        lagged_df = summaries_df.withColumn(
            "previous", F.coalesce(previous, F.lag(reading).over(boundary_window))
        )
        return lagged_df.filter(is_transition).select(
            "site_no",
            ts,
            F.when(ice_flag, "ice_on").otherwise("ice_off").alias("transition"),
            previous["ts"].alias("previous_ts"),
            F.coalesce("value", previous["value"]).alias("open_flow"),
        )

    return View(lambda raw_df: filter_series_types(raw_df, INST_QW), summarise, combine)


def stage_under_ice() -> View:
    """Build a view of stage statistics per gage and date for timestamps with ice-affected discharge.

    The stage and discharge feeds may arrive in either order.
    """

    def summarise(raw_df: DataFrame) -> DataFrame:
        ice_affected_df = pair_stage_with_discharge(
            get_current_readings(raw_df)
        ).filter("is_ice")
        return ice_affected_df.groupBy(
            "site_no", _date_column("stage_date"), _slice_column()
        ).agg(
            F.count("*").alias("n_instants"),
            F.min("stage").alias("min_stage"),
            F.max("stage").alias("max_stage"),
            F.max_by("stage", "ts").alias("last_stage"),
        )

    return View(lambda raw_df: filter_series_types(raw_df, INST_QW, INST_HW), summarise)
