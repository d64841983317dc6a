"""Rating curves: ``discharge = coefficient * (stage - zero_stage) ** exponent``.

For a fixed zero stage, the fit is a log-log linear regression that needs only a few sums. Pairs are pre-aggregated by
distinct stage, then zero stages are grid-searched for all gages in one aggregation, followed by a finer search.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.operators.skew import SkewAwareLookup
from thawline.sinks.scratch import materialize

MIN_PAIRS = 100
MIN_STAGES = 10
# Search bounds for the zero stage, in feet below the minimum observed stage.
LEAST_DEPTH, GREATEST_DEPTH = 0.01, 10.0
_GRID_SEARCH_STEPS = 24
_MAX_LOG_COEFFICIENT = 700
_SITE_COLUMNS = ["site_no", "n_pairs", "min_stage", "max_stage"]


def _aggregate_by_stage(pairs: DataFrame) -> DataFrame:
    pairs = pairs.filter((F.col("stage") > 0) & (F.col("discharge") > 0))
    y = F.ln("discharge")
    return pairs.groupBy("site_no", "stage").agg(
        F.count("*").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy")
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _grid_search_depth(
    stage_sums: DataFrame, sites: DataFrame, log_radius: float
) -> DataFrame:
    """Search depths within a factor of ``exp(log_radius)`` of each gage's ``depth`` and return the best fit."""
    grid = SkewAwareLookup(sites.select(*_SITE_COLUMNS, "depth"), ["site_no"]).join(
        stage_sums, spread_by="stage"
    )
    grid = grid.withColumn(
        "rung",
        F.explode(F.sequence(F.lit(-_GRID_SEARCH_STEPS), F.lit(_GRID_SEARCH_STEPS))),
    )
    depth = _clamp(
        F.col("depth") * F.exp(F.col("rung") * log_radius / _GRID_SEARCH_STEPS),
        LEAST_DEPTH,
        GREATEST_DEPTH,
    )

    # Measuring from the minimum stage keeps x small, which avoids precision loss in the sums of squares.
    x = F.log1p((F.col("stage") - F.col("min_stage")) / F.col("depth"))
    n = F.col("n")
    n_pairs = F.col("n_pairs")
    mean_x = F.sum(x * n) / n_pairs
    mean_y = F.sum("y") / n_pairs
    candidates = grid.withColumn("depth", depth).groupBy(
        *_SITE_COLUMNS, "rung", "depth"
    )
    moments = candidates.agg(
        (mean_x + F.ln("depth")).alias("mean_x"),
        mean_y.alias("mean_y"),
        (F.sum(x * x * n) / n_pairs - mean_x * mean_x).alias("xx"),
        (F.sum(x * F.col("y")) / n_pairs - mean_x * mean_y).alias("xy"),
        (F.sum("yy") / n_pairs - mean_y * mean_y).alias("yy"),
    )
    slope = F.coalesce(F.try_divide("xy", "xx"), F.lit(0.0))
    log_coefficient = F.col("mean_y") - slope * F.col("mean_x")
    fit = F.struct(
        (F.abs(log_coefficient) > _MAX_LOG_COEFFICIENT).alias("overflows"),
        F.sqrt(F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))).alias(
            "rmse_log"
        ),
        "depth",
        slope.alias("exponent"),
        F.exp(log_coefficient).alias("coefficient"),
    )
    return (
        moments.groupBy(*_SITE_COLUMNS)
        .agg(F.min(fit).alias("fit"))
        .select(*_SITE_COLUMNS, "fit.*")
    )


def rated_stage(discharge: Column) -> Column:
    """Invert the fitted curve to get the stage for a discharge, or null if the exponent is not positive."""
    depth = F.pow(discharge / F.col("coefficient"), 1 / F.col("exponent"))
    return F.when(F.col("exponent") > 0, F.col("zero_stage") + depth)


def fit_ratings(pairs: DataFrame) -> DataFrame:
    """Fit a log-space least-squares rating curve for each gage with enough ``stage`` and ``discharge`` pairs."""
    stage_sums = materialize(_aggregate_by_stage(pairs), "rating")
    sites = stage_sums.groupBy("site_no").agg(
        F.sum("n").alias("n_pairs"),
        F.count("*").alias("n_stages"),
        F.min("stage").alias("min_stage"),
        F.max("stage").alias("max_stage"),
        F.lit(math.sqrt(LEAST_DEPTH * GREATEST_DEPTH)).alias("depth"),
    )
    sites = sites.filter(
        (F.col("n_pairs") >= MIN_PAIRS) & (F.col("n_stages") >= MIN_STAGES)
    )
    log_radius = math.log(GREATEST_DEPTH / LEAST_DEPTH) / 2
    coarse_fits = materialize(
        _grid_search_depth(stage_sums, sites, log_radius), "rating"
    )
    fine_fits = _grid_search_depth(
        stage_sums, coarse_fits, log_radius / _GRID_SEARCH_STEPS
    )
    zero_stage = (F.col("min_stage") - F.col("depth")).alias("zero_stage")
    return fine_fits.select(
        *_SITE_COLUMNS, "coefficient", zero_stage, "exponent", "rmse_log"
    )
