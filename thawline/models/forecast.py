"""Build examples for forecasting break-up from seasonality, ice cover age and each gage's event history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import day_of_winter_year, winter_year
from thawline.models.classifier import season_features
from thawline.operators.ordering import next_non_null
from thawline.operators.readings import filter_series_types
from thawline.series import DISCHARGE_TYPES

HORIZON_DAYS = 7
_MONTH_DAYS = 30


def build_forecast_examples(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Build one example per gage and ``ice_date``, labelled by whether a break-up follows within a week.

    Features use only data available at the end of that date. Ice days and events are merged into one timeline with a
    row per date, so features can be computed with backward-looking windows.
    """
    day = F.col("ice_date")
    is_iced = F.col("iced")
    event_date = F.col("event_date")
    ice_readings = filter_series_types(readings, *DISCHARGE_TYPES).filter("is_ice")
    ice_readings = ice_readings.select(
        "site_no", F.col("ts").cast("date").alias("ice_date")
    )
    by_site_date = ice_readings.unionByName(
        events.withColumn("ice_date", event_date), allowMissingColumns=True
    ).groupBy("site_no", day)
    timeline = by_site_date.agg(
        F.bool_or(event_date.isNull()).alias("iced"),
        F.max(event_date).alias("event_date"),
    )

    window = Window.partitionBy("site_no").orderBy(day)
    continues_cover = (
        F.lag(is_iced).over(window) & (F.datediff(day, F.lag(day).over(window)) == 1)
    ).eqNullSafe(True)
    timeline = timeline.withColumn(
        "cover_start", F.when(is_iced & ~continues_cover, day)
    )

    cover_age = F.datediff(day, F.max("cover_start").over(window))
    months_past_mean_breakup = (
        day_of_winter_year(day) - F.avg(day_of_winter_year(event_date)).over(window)
    ) / _MONTH_DAYS
    n_events = F.count(event_date).over(window)
    last_event_date = F.max(event_date).over(window)
    features = {
        **season_features(day),
        "cover_age": F.least(cover_age / _MONTH_DAYS, F.lit(6.0)),
        "log_cover_age": F.log1p(cover_age),
        "lateness": F.tanh(months_past_mean_breakup),
        "has_list": n_events > 0,
        "listed_events": F.log1p(n_events),
        "broke_this_winter": winter_year(last_event_date) == winter_year(day),
        "listed_last_winter": winter_year(last_event_date) >= winter_year(day) - 1,
    }
    label = (
        F.datediff(next_non_null("event_date", window), day) <= HORIZON_DAYS
    ).eqNullSafe(True)
    return (
        timeline.withColumns({"label": label, **features})
        .filter(is_iced)
        .select("site_no", day, "label", *features)
    )
