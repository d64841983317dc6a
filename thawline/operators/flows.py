"""Daily discharge and derived hydrological statistics.

``compute_daily_flows`` returns one row per gage and date. The row count per gage is then bounded by the number of
days, regardless of sampling frequency, so per-gage windows and collected lists are safe.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import (
    in_season,
    month_day,
    winter_year,
    year_month,
    year_month_text,
)
from thawline.functions.numbers import earliest_time_of_max, is_finite, round_micro
from thawline.operators.percentiles import QUANTILES, bounded_percentiles
from thawline.operators.plot_data import BANDS
from thawline.operators.readings import (
    when_series_type,
    drop_null_values,
    filter_series_types,
)
from thawline.series import (
    DAILY_QW,
    DISCHARGE_TYPES,
    INST_QW,
    SERIES_KEY,
    SERIES_WINTER_KEY,
)

EXCEEDANCE_PERCENTS = [1, 5, 10, 25, 50, 75, 90, 95, 99]
RETURN_YEARS = [2, 5, 10, 25, 50, 100]
MIN_DAYS_PER_YEAR = 200
BREAKUP_TOLERANCE_DAYS = 5
_EULER_GAMMA = 0.5772
_WEEK_DAYS = 7


def _flow_date() -> Column:
    return F.col("ts").cast("date").alias("flow_date")


def compute_daily_flows(readings: DataFrame) -> DataFrame:
    """Compute ``flow``, the mean of the non-null daily discharge values, per ``site_no`` and ``flow_date``."""
    return (
        drop_null_values(filter_series_types(readings, DAILY_QW))
        .groupBy("site_no", _flow_date())
        .agg(F.avg("value").alias("flow"))
    )


def summarize_complete_years(flows: DataFrame) -> DataFrame:
    """Return ``mean_flow`` and ``max_flow`` for each gage and year (November to October) with enough daily flows."""
    annual_stats = flows.groupBy(
        "site_no", winter_year(F.col("flow_date")).alias("winter_year")
    ).agg(
        F.count("*").alias("n_days"),
        F.avg("flow").alias("mean_flow"),
        F.max("flow").alias("max_flow"),
    )
    return annual_stats.filter(F.col("n_days") >= MIN_DAYS_PER_YEAR)


def merge_daily_flows(readings: DataFrame) -> DataFrame:
    """Combine published daily discharge with mean instantaneous discharge, using the latter to fill missing days."""
    value = F.col("value")
    daily_flow = F.col("daily_flow")
    inst_mean = F.col("inst_mean")
    by_day = drop_null_values(filter_series_types(readings, *DISCHARGE_TYPES)).groupBy(
        "site_no", _flow_date()
    )
    daily_means = by_day.agg(
        F.avg(when_series_type(DAILY_QW, value)).alias("daily_flow"),
        F.avg(when_series_type(INST_QW, value)).alias("inst_mean"),
        F.count(when_series_type(INST_QW, value)).alias("n_inst"),
    )
    return daily_means.withColumns(
        {
            "ratio": F.try_divide(inst_mean, daily_flow),
            "best_flow": F.coalesce(daily_flow, inst_mean),
            "source": F.when(daily_flow.isNotNull(), DAILY_QW).otherwise(INST_QW),
        }
    )


def assign_flow_bands(flows: DataFrame) -> DataFrame:
    """Assign each flow a percentile band relative to the gage's flows on the same day of the year."""
    keyed_flows = flows.withColumns(
        {"day": month_day(F.col("flow_date")), "value": F.col("flow")}
    )
    same_day_flows = F.collect_list(F.struct("flow_date", "flow")).alias("peers")
    day_percentiles = bounded_percentiles(
        keyed_flows, ["site_no", "day"], QUANTILES, [same_day_flows]
    )
    with_percentiles = day_percentiles.select(
        "site_no",
        *QUANTILES,
        F.size("peers").cast("bigint").alias("n_years"),
        F.inline("peers"),
    )

    flow = F.col("flow")
    *lower_bands, top_band = BANDS
    band_matches = [
        F.when(round_micro(flow) <= round_micro(F.col(BANDS[band][1])), band)
        for band in lower_bands
    ]
    return with_percentiles.select(
        "site_no",
        "flow_date",
        flow,
        "n_years",
        F.coalesce(*band_matches, F.lit(top_band)).alias("band"),
        F.try_divide(100 * flow, F.col("median")).alias("pct_of_median"),
    )


def compute_duration_curves(flows: DataFrame) -> DataFrame:
    """Compute the flow at each exceedance percentage, per gage, for the ``winter``, ``open`` and ``all`` seasons."""
    season_label = F.when(in_season(F.col("flow_date")), "winter").otherwise("open")
    by_season = flows.withColumn(
        "season", F.explode(F.array(season_label, F.lit("all")))
    ).groupBy("site_no", "season")
    curves = by_season.agg(
        F.count("*").alias("n_days"),
        F.lit(EXCEEDANCE_PERCENTS).alias("exceedance_pct"),
        F.percentile(
            "flow", [(100 - percent) / 100 for percent in EXCEEDANCE_PERCENTS]
        ).alias("flow"),
    )
    return curves.select(
        "site_no", "season", F.inline(F.arrays_zip("exceedance_pct", "flow")), "n_days"
    )


def compute_annual_peaks(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return each year's peak discharge with its rank, Weibull return period and a flag for a nearby break-up date."""
    ts = F.col("ts")
    discharge = drop_null_values(
        filter_series_types(readings, *DISCHARGE_TYPES)
    ).withColumn("winter_year", winter_year(ts))
    peaks = discharge.groupBy(*SERIES_WINTER_KEY).agg(
        F.count("*").alias("n_values"),
        earliest_time_of_max(F.col("value"), ts).alias("peak_ts"),
        F.max("value").alias("peak_value"),
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    rank = F.row_number().over(
        series_window.orderBy(F.desc("peak_value"), "winter_year")
    )
    ranked = peaks.withColumns(
        {
            "peak_rank": rank,
            "return_years": (F.count("*").over(series_window) + 1) / rank,
        }
    )

    event_date = F.col("event_date")
    candidate_years = F.sequence(
        *(
            winter_year(F.date_add(event_date, offset))
            for offset in (-BREAKUP_TOLERANCE_DAYS, BREAKUP_TOLERANCE_DAYS)
        )
    )
    events_by_year = events.withColumn(
        "winter_year", F.explode(candidate_years)
    ).groupBy("site_no", "winter_year")
    with_events = ranked.join(
        events_by_year.agg(F.collect_list(event_date).alias("dates")),
        ["site_no", "winter_year"],
        "left",
    )
    is_near_breakup = F.exists(
        "dates",
        lambda date: F.abs(F.datediff(date, F.col("peak_ts").cast("date")))
        <= BREAKUP_TOLERANCE_DAYS,
    )
    return with_events.select(
        *ranked.columns, is_near_breakup.eqNullSafe(True).alias("at_breakup")
    )


def estimate_flood_frequency(flows: DataFrame) -> DataFrame:
    """Estimate each gage's 2-year to 100-year floods from a method-of-moments Gumbel fit to its annual maxima."""
    by_site = summarize_complete_years(flows).groupBy("site_no")
    moments = by_site.agg(
        F.count("*").alias("n_years"),
        F.avg("max_flow").alias("m"),
        F.stddev("max_flow").alias("s"),
    )
    fitted = moments.filter(F.col("n_years") >= 2).withColumn(
        "return_years", F.explode(F.lit(RETURN_YEARS))
    )
    return_period = F.col("return_years")
    frequency_factor = (
        -math.sqrt(6)
        / math.pi
        * (_EULER_GAMMA + F.ln(F.ln(return_period / (return_period - 1))))
    )
    return fitted.select(
        "site_no",
        return_period,
        "n_years",
        (F.col("m") + frequency_factor * F.col("s")).alias("flood_flow"),
    )


def compute_basin_yields(flows: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute discharge per square mile of drainage area by basin and month, weighting each gage-day equally."""
    area = F.col("drainage_sq_mi")
    valid_sites = sites.filter(
        F.col("basin_cd").isNotNull() & (area > 0) & is_finite(area)
    )
    site_months = flows.groupBy(
        "site_no", year_month(F.col("flow_date")).alias("month")
    ).agg(
        F.count("*").alias("n_days"),
        F.sum("flow").alias("total_flow"),
        F.max("flow").alias("max_flow"),
    )
    month = year_month_text(F.col("month")).alias("year_month")
    by_basin_month = site_months.join(valid_sites, "site_no").groupBy("basin_cd", month)
    return by_basin_month.agg(
        F.count("*").alias("n_sites"),
        F.sum("n_days").alias("n_site_days"),
        (F.sum(F.col("total_flow") / area) / F.sum("n_days")).alias("mean_yield"),
        F.max(F.col("max_flow") / area).alias("max_yield"),
    )


def compute_winter_low_flows(flows: DataFrame) -> DataFrame:
    """Return the minimum seven-day rolling mean flow per gage and winter, excluding windows with missing days."""
    flow_date = F.col("flow_date")
    winter_key = ["site_no", "winter_year"]
    window = Window.partitionBy(*winter_key).orderBy(flow_date)
    winter_flows = flows.filter(in_season(flow_date)).withColumn(
        "winter_year", winter_year(flow_date)
    )
    rolling_means = winter_flows.select(
        *winter_key,
        flow_date,
        round_micro(F.avg("flow").over(window.rowsBetween(0, _WEEK_DAYS - 1))).alias(
            "mean"
        ),
        (
            F.datediff(F.lead(flow_date, _WEEK_DAYS - 1).over(window), flow_date)
            == _WEEK_DAYS - 1
        ).alias("is_whole"),
    )
    complete_weeks = rolling_means.filter("is_whole").groupBy(*winter_key)
    return complete_weeks.agg(
        F.count("*").alias("n_weeks"),
        earliest_time_of_max(-F.col("mean"), flow_date).alias("week_start"),
        F.min("mean").alias("low_flow"),
    )
