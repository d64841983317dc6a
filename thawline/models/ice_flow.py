"""Impute daily discharge that is missing because of ice.

Flow is autocorrelated over days and reverts to its winter mean over weeks. The model works on anomalies of
``ln(1 + flow)`` from the gage's winter mean, and weights the nearest observations before and after a date by their
distance in time. The weights are fitted by masking other winter days and using them as regression targets.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thawline.functions.calendars import in_season
from thawline.operators.ordering import next_non_null, previous_non_null
from thawline.operators.readings import filter_series_types
from thawline.series import DAILY_QW
from thawline.sinks.scratch import materialize

HELD_OUT_DAYS = (11, 15)
_TRAINING_DAYS = (21, 25)
_DECAY_DAYS = (2, 10)
_N_FEATURES = 3 + 2 * len(_DECAY_DAYS)
_MAX_LOG_VALUE = 700.0


def _is_in_winter_day_range(day_range: tuple[int, int]) -> Column:
    day = F.col("flow_date")
    return in_season(day) & F.dayofmonth(day).between(*day_range)


def _with_features(daily_flows: DataFrame, is_unmasked: Column) -> DataFrame:
    """Add ``features`` from the nearest unmasked days' anomalies. The first is a distance-decayed interpolation."""
    day = F.col("flow_date")
    window = Window.partitionBy("site_no").orderBy("flow_date")
    with_observations = daily_flows.withColumn(
        "seen",
        F.when(is_unmasked & F.col("anomaly").isNotNull(), F.struct(day, "anomaly")),
    )
    with_neighbours = with_observations.withColumns(
        {
            "before": previous_non_null("seen", window),
            "after": next_non_null("seen", window),
        }
    )

    prev_anomaly = F.col("before.anomaly")
    next_anomaly = F.col("after.anomaly")
    days_since_prev = F.datediff(day, "before.flow_date")
    days_until_next = F.datediff("after.flow_date", day)
    interpolated = F.coalesce(
        (prev_anomaly * days_until_next + next_anomaly * days_since_prev)
        / (days_since_prev + days_until_next),
        prev_anomaly,
        next_anomaly,
    )
    decay = F.exp(-F.least(days_since_prev, days_until_next) / max(_DECAY_DAYS))
    features = [
        interpolated * decay,
        F.least(prev_anomaly, next_anomaly) * decay,
        decay,
    ]
    for decay_days in _DECAY_DAYS:
        features += [
            prev_anomaly * F.exp(-days_since_prev / decay_days),
            next_anomaly * F.exp(-days_until_next / decay_days),
        ]
    return with_neighbours.withColumn(
        "features", F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    )


def _fit_ridge_weights(examples: DataFrame) -> list[float]:
    """Fit ridge weights. One prior row per feature shrinks them towards the interpolation alone when data is scarce."""
    one_hot = [(F.col("id") == index).cast("double") for index in range(_N_FEATURES)]
    prior = examples.sparkSession.range(0, _N_FEATURES, numPartitions=1).select(
        F.array(*one_hot), one_hot[0]
    )
    with_prior = examples.select("features", "anomaly").union(prior)
    training_df = with_prior.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("anomaly").alias("label"),
    )
    return (
        LinearRegression(solver="normal", fitIntercept=False)
        .fit(training_df)
        .coefficients.toArray()
        .tolist()
    )


def impute_ice_flows(readings: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each ice-affected date with no flow and for each held-out date.

    Days 11 to 15 of the winter months are held out: their readings never affect any estimate, and their
    ``actual_flow`` is returned for evaluation.
    """
    day = F.col("flow_date")
    flow = F.col("flow")
    is_held_out = _is_in_winter_day_range(HELD_OUT_DAYS)
    by_site_date = filter_series_types(readings, DAILY_QW).groupBy(
        "site_no", F.col("ts").cast("date").alias("flow_date")
    )
    daily_flows = by_site_date.agg(
        F.when(F.avg("value") >= 0, F.avg("value")).alias("flow"),
        F.bool_or("is_ice").alias("iced"),
    )
    winter_mean = F.avg(F.when(in_season(day) & ~is_held_out, F.log1p(flow)))
    daily_flows = daily_flows.withColumn(
        "level", winter_mean.over(Window.partitionBy("site_no"))
    ).filter(F.col("level").isNotNull())
    daily_flows = daily_flows.withColumn("anomaly", F.log1p(flow) - F.col("level"))

    is_training = _is_in_winter_day_range(_TRAINING_DAYS) & flow.isNotNull()
    needs_estimate = F.when(flow.isNull(), F.col("iced")).otherwise(is_held_out)
    with_training_features = _with_features(
        daily_flows, ~is_held_out & ~is_training
    ).withColumnRenamed("features", "practice_features")
    features = F.when(is_training, F.col("practice_features")).otherwise(
        F.col("features")
    )
    examples = _with_features(with_training_features, ~is_held_out).filter(
        is_training | needs_estimate
    )
    examples = materialize(
        examples.select(*daily_flows.columns, features.alias("features")), "ice-flow"
    )

    weights = _fit_ridge_weights(examples.filter(is_training))
    log_estimate = sum(
        (weight * F.get("features", index) for index, weight in enumerate(weights)),
        F.col("level"),
    )
    estimate = F.expm1(
        F.least(F.greatest(log_estimate, F.lit(0.0)), F.lit(_MAX_LOG_VALUE))
    )
    return examples.filter(needs_estimate).select(
        "site_no", day, flow.alias("actual_flow"), estimate.alias("estimate")
    )
