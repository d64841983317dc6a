"""Build examples for classifying ice days from gage height alone.

Ice causes backwater: the stage rises when the cover forms, stays above its open-water level, and does not respond to
rainfall.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.numbers import null_if_sentinel
from thawline.models.classifier import season_features, signed_log
from thawline.operators.readings import when_series_type, filter_series_types
from thawline.series import INST_HW, INST_QW

_LOOKBACK_DAYS = (3, 10, 30)


def build_ice_day_examples(readings: DataFrame) -> DataFrame:
    """Build one example per gage and ``stage_date`` with a measured stage, using only stages up to that date.

    ``label`` is true if most of the date's instantaneous discharge readings are ice-affected; null if there are none.
    """
    ts = F.col("ts")
    stage = when_series_type(INST_HW, null_if_sentinel(F.col("value")))
    stage_ts = F.when(stage.isNotNull(), ts)
    by_site_date = filter_series_types(readings, INST_HW, INST_QW).groupBy(
        "site_no", ts.cast("date").alias("stage_date")
    )
    daily_stats = by_site_date.agg(
        (F.avg(when_series_type(INST_QW, F.col("is_ice").cast("int"))) > 0.5).alias(
            "label"
        ),
        F.min(stage).alias("low"),
        F.stddev_pop(stage).alias("spread"),
        (F.max_by(stage, stage_ts) - F.min_by(stage, stage_ts)).alias("drift"),
    ).filter(F.col("low").isNotNull())

    daily_min = F.col("low")
    window = Window.partitionBy("site_no").orderBy("day_no")
    expanding_window = window.rangeBetween(Window.unboundedPreceding, 0)
    features = {
        **season_features(F.col("stage_date")),
        "above_usual": signed_log(daily_min - F.avg(daily_min).over(expanding_window)),
        "above_lowest": signed_log(daily_min - F.min(daily_min).over(expanding_window)),
        "roughness": F.ln(F.col("spread") + 0.005),
        "movement": F.ln(F.abs("drift") + 0.005),
        "direction": signed_log(20 * F.col("drift")),
    }
    for lookback_days in _LOOKBACK_DAYS:
        rolling_window = window.rangeBetween(-lookback_days, 0)
        features[f"above_low_of_{lookback_days}"] = signed_log(
            5 * (daily_min - F.min(daily_min).over(rolling_window))
        )
        features[f"below_high_of_{lookback_days}"] = signed_log(
            5 * (F.max(daily_min).over(rolling_window) - daily_min)
        )
    indexed_stats = daily_stats.withColumn("day_no", F.unix_date("stage_date"))
    return indexed_stats.withColumns(features).select(
        "site_no", "stage_date", "label", *features
    )
