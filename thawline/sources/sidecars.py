"""Parse the JSON sidecar files that declare each series' sampling interval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thawline.functions.nested import evaluate_once, parse_json
from thawline.functions.numbers import is_finite
from thawline.operators.readings import instantaneous
from thawline.series import SERIES_KEY


def parse_declared_intervals(sidecars: DataFrame) -> DataFrame:
    """Return ``interval_minutes`` for instantaneous series whose sidecar is valid JSON with a positive interval."""
    minutes = parse_json(F.col("body"), "struct<sampling_interval_minutes:double>")[
        "sampling_interval_minutes"
    ]
    declared = instantaneous(sidecars).select(
        *SERIES_KEY, evaluate_once(minutes).alias("interval_minutes")
    )
    valid = declared.filter(
        (F.col("interval_minutes") > 0) & is_finite(F.col("interval_minutes"))
    )
    return valid.groupBy(*SERIES_KEY).agg(
        F.min("interval_minutes").alias("interval_minutes")
    )
