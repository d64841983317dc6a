"""Queries that fit, apply and evaluate models on historical readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thawline.models.classifier import train_and_score_by_cutoff
from thawline.models.forecast import build_forecast_examples
from thawline.models.ice_days import build_ice_day_examples
from thawline.models.ice_flow import impute_ice_flows
from thawline.models.jams import detect_ice_jams, score_against_notes
from thawline.models.rating import fit_ratings
from thawline.operators.readings import get_current_readings
from thawline.operators.rivers import get_downstream_links
from thawline.operators.stage import pair_stage_with_discharge
from thawline.plans import inputs
from thawline.sinks.scratch import scratch_folder
from thawline.sources.tables import read_table

ICE_SCORING_START = date(2022, 11, 1)
FORECAST_START = date(2020, 11, 1)


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each gage's rating curve, which converts gage height to discharge."""
    return fit_ratings(pair_stage_with_discharge(inputs.readings(spark, data_dir)))


def ice_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each day from November 2022 onward was ice-affected, using only gage height."""
    examples = build_ice_day_examples(inputs.readings(spark, data_dir))
    return train_and_score_by_cutoff(
        examples,
        "stage_date",
        ICE_SCORING_START,
        scratch_folder(spark, "ice-day-model"),
    )


def breakup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a break-up within a week for each ice-covered day from November 2020 onward."""
    examples = build_forecast_examples(
        inputs.readings(spark, data_dir), inputs.load_events(spark, data_dir)
    )
    return train_and_score_by_cutoff(
        examples, "ice_date", FORECAST_START, scratch_folder(spark, "forecast-model")
    )


def ice_flow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily discharge for ice-affected days, and for held-out winter days to evaluate accuracy."""
    return impute_ice_flows(inputs.readings(spark, data_dir))


def ice_jam_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ice jams and releases, using backwater and the downstream response to rule out rain floods and sensor faults."""
    downstream_links = get_downstream_links(inputs.load_sites(spark, data_dir))
    return detect_ice_jams(
        inputs.readings(spark, data_dir),
        inputs.load_events(spark, data_dir),
        downstream_links,
    )


def ice_jam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detected ice jams against observer reports for each gage in the field studies."""
    reach_readings, jam_reports = (
        read_table(spark, data_dir, name) for name in ("reach_readings", "jam_reports")
    )
    return score_against_notes(
        get_current_readings(reach_readings),
        jam_reports,
        get_downstream_links(inputs.load_sites(spark, data_dir)),
    )
