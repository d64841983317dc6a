"""Tests for the trained models: accuracy on held-out data and absence of data leakage."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    diff_tables,
    make_df,
    query_duckdb,
    make_landed_rows,
    iso_date,
    collect_dicts,
    collect_sorted_tuples,
)
from thawline.models import ice_flow
from thawline.models.forecast import build_forecast_examples
from thawline.models.ice_days import build_ice_day_examples
from thawline.models.ice_flow import impute_ice_flows
from thawline.models.jams import detect_ice_jams, score_against_notes
from thawline.models.rating import fit_ratings
from thawline.operators.readings import get_current_readings
from thawline.plans import inputs, models


def area_under_roc(rows: list[tuple]) -> float:
    labels, scores = zip(
        *((label, score) for *_, label, score in rows if label is not None)
    )
    is_positive = np.array(labels)
    return (
        pd.Series(scores).rank()[is_positive].mean() - (is_positive.sum() + 1) / 2
    ) / (~is_positive).sum()


def rating_error(stage: np.ndarray, discharge: np.ndarray, zero_stage: float) -> float:
    x = np.log(stage - zero_stage)
    y = np.log(discharge)
    return float(np.std(y - np.polyval(np.polyfit(x, y, 1), x)))


@pytest.mark.parametrize("data", ["network", "awkward_network"])
def test_rating_curve_fit_is_as_accurate_as_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pairs = query_duckdb(
        data_dir,
        """WITH $readings
        SELECT site_no, list(h.value ORDER BY ts), list(q.value ORDER BY ts)
        FROM readings h JOIN readings q USING (site_no, ts)
        WHERE h.series_type = 'inst_hw' AND q.series_type = 'inst_qw' AND h.value > 0 AND q.value > 0
        GROUP BY ALL HAVING count(*) >= 100 AND count(DISTINCT h.value) >= 10""",
    )
    fits = {
        row["site_no"]: row
        for row in collect_dicts(models.rating_curve_fit(spark, data_dir))
    }
    assert pairs and fits.keys() == {site for site, _, _ in pairs}
    for site, *values in pairs:
        fit, (stage, discharge) = fits[site], np.array(values)
        fitted = fit["coefficient"] * (stage - fit["zero_stage"]) ** fit["exponent"]
        best_rmse = min(
            rating_error(stage, discharge, stage.min() - depth)
            for depth in np.geomspace(0.01, 10, 300)
        )
        assert (fit["n_pairs"], fit["min_stage"], fit["max_stage"]) == (
            len(stage),
            stage.min(),
            stage.max(),
        )
        assert stage.min() - 10 <= fit["zero_stage"] <= stage.min() - 0.01
        assert fit["rmse_log"] == pytest.approx(
            math.sqrt(np.mean(np.log(discharge / fitted) ** 2))
        )
        assert fit["rmse_log"] <= best_rmse + 1e-4


def test_fit_ratings_recovers_exact_curve(spark):
    stages = np.linspace(2, 14, 120).tolist()
    rows = [("exact", stage, 30 * (stage - 1.37) ** 2.4) for stage in stages]
    rows += [("few pairs", stage, 5.0) for stage in stages[:99]]
    rows += [("few stages", stage, 5.0) for stage in stages[:9] * 20]
    (fit,) = collect_dicts(
        fit_ratings(
            make_df(spark, rows, "site_no string, stage double, discharge double")
        )
    )
    assert (fit["coefficient"], fit["zero_stage"], fit["exponent"]) == pytest.approx(
        (30, 1.37, 2.4), rel=0.01
    )
    assert fit["rmse_log"] < 0.001


def test_ice_day_classifier_meets_auc_threshold_on_held_out_winters(spark, network):
    expected = query_duckdb(
        network,
        """WITH $readings
        SELECT site_no, ts::DATE, avg(is_ice::INT) FILTER (series_type = 'inst_qw') > 0.5
        FROM readings WHERE ts >= '2022-11-01'
        GROUP BY 1, 2 HAVING bool_or(series_type = 'inst_hw' AND value <> -999999) ORDER BY ALL""",
    )
    rows = collect_sorted_tuples(models.ice_day_classifier(spark, network))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    assert area_under_roc(rows) >= 0.85


def test_breakup_forecast_meets_auc_threshold_on_held_out_winters(spark, network):
    expected = query_duckdb(
        network,
        """WITH $readings, $events
        SELECT DISTINCT site_no, ts::DATE,
            EXISTS (FROM breakups b WHERE b.site_no = readings.site_no AND event_date - ts::DATE BETWEEN 1 AND 7)
        FROM readings WHERE is_ice AND series_type IN ('daily_qw', 'inst_qw') AND ts >= '2020-11-01' ORDER BY ALL""",
    )
    rows = collect_sorted_tuples(models.breakup_forecast(spark, network))
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    assert area_under_roc(rows) >= 0.72


def test_ice_day_features_do_not_leak_future_data_or_discharge(spark, awkward_network):
    readings = inputs.readings(spark, awkward_network)
    cutoff = iso_date("2020-03-09")
    past_stages = readings.where(
        (F.col("ts").cast("date") <= cutoff) & (F.col("series_type") == "inst_hw")
    )
    full_examples = (
        build_ice_day_examples(readings)
        .where(F.col("stage_date") <= cutoff)
        .drop("label")
        .toArrow()
    )
    assert len(full_examples) and not diff_tables(
        full_examples, build_ice_day_examples(past_stages).drop("label").toArrow()
    )


def test_forecast_features_do_not_leak_future_data(spark, awkward_network):
    readings = inputs.readings(spark, awkward_network)
    events = inputs.load_events(spark, awkward_network)
    cutoff = iso_date("2020-03-07")
    as_of_examples = build_forecast_examples(
        readings.where(F.col("ts").cast("date") <= cutoff),
        events.where(F.col("event_date") <= cutoff),
    )
    full_examples = (
        build_forecast_examples(readings, events)
        .where(F.col("ice_date") <= cutoff)
        .drop("label")
        .toArrow()
    )
    assert len(full_examples) and not diff_tables(
        full_examples, as_of_examples.drop("label").toArrow()
    )


MASKED_FLOWS_SQL = """WITH $readings,
days AS (
    SELECT site_no, ts::DATE AS day, in_winter, if(avg(value) >= 0, avg(value), NULL) AS flow, bool_or(is_ice) AS iced
    FROM readings WHERE series_type = 'daily_qw' GROUP BY 1, 2, 3
),
marked AS (SELECT *, in_winter AND day(day) BETWEEN 11 AND 15 AS held_out FROM days)
SELECT site_no, day, flow, avg(ln(1 + flow)) FILTER (in_winter AND NOT held_out) OVER (PARTITION BY site_no) AS level
FROM marked QUALIFY level IS NOT NULL AND if(flow IS NULL, iced, held_out) ORDER BY 1, 2"""


def test_flow_imputation_outperforms_winter_mean_baseline(spark, network):
    expected = query_duckdb(network, MASKED_FLOWS_SQL)
    rows = collect_sorted_tuples(models.ice_flow_estimate(spark, network))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    held_out = [
        (math.log1p(row[2]), math.log1p(row[3]), sql_row[3])
        for row, sql_row in zip(rows, expected)
        if row[2] is not None
    ]
    actual, estimate, baseline = np.array(held_out).T
    assert np.linalg.norm(actual - estimate) <= 0.55 * np.linalg.norm(actual - baseline)


def test_held_out_flows_do_not_leak_into_estimates(spark, awkward_network):
    readings = inputs.readings(spark, awkward_network)
    is_held_out = F.dayofmonth("ts").between(11, 15) & ~F.month("ts").between(4, 10)
    perturbed = readings.withColumn(
        "value", F.col("value") * F.when(is_held_out, 1000).otherwise(1)
    )
    estimates = impute_ice_flows(readings)
    assert collect_sorted_tuples(estimates, "site_no", "flow_date") == [
        row[:2] for row in query_duckdb(awkward_network, MASKED_FLOWS_SQL)
    ]
    assert all(
        0 <= estimate < math.inf
        for (estimate,) in collect_sorted_tuples(estimates, "estimate")
    )
    assert not diff_tables(
        estimates.drop("actual_flow").toArrow(),
        impute_ice_flows(perturbed).drop("actual_flow").toArrow(),
    )


def make_gage_readings(
    site, discharge_factor=None, extra_stage=None, stuck=(), iced=True
):
    """Yield hourly readings on one rating curve with the given anomalies. If `iced`, the first hour reports ice."""
    for hour in range(400):
        discharge = (300 + 100 * math.sin(hour / 30)) * (discharge_factor or {}).get(
            hour, 1
        )
        stage = (
            9.0
            if hour in stuck
            else 1 + math.sqrt(discharge / 20) + (extra_stage or {}).get(hour, 0)
        )
        ts = at("2020-03-01") + timedelta(hours=hour)
        yield site, "inst_qw", ts, "Ice" if iced and hour == 0 else f"{discharge:.1f}"
        yield site, "inst_hw", ts, f"{stage:.2f}"


def test_jam_detection_ignores_rain_floods_spikes_and_stuck_sensors(spark):
    rise_by_hour = dict(zip(range(50, 55), [2.0, 3.0, 4.0, 3.5, 2.0]))
    entries = [
        *make_gage_readings("jammed", extra_stage=rise_by_hour),
        *make_gage_readings(
            "below", discharge_factor=dict.fromkeys(range(53, 58), 0.6)
        ),
        *make_gage_readings("rain", discharge_factor=rise_by_hour),
        *make_gage_readings("spike", extra_stage={50: 30.0}),
        *make_gage_readings("stuck", stuck=range(50, 56)),
        *make_gage_readings("debris", extra_stage=rise_by_hour, iced=False),
    ]
    readings = get_current_readings(
        make_df(spark, make_landed_rows(entries), "gage_readings")
    )
    events = make_df(
        spark, [("jammed", iso_date("2020-03-04"))], "site_no string, event_date date"
    )
    links = make_df(
        spark, [("jammed", "below")], "site_no string, downstream_site_no string"
    )
    (jam,) = collect_dicts(detect_ice_jams(readings, events, links))
    assert (jam["site_no"], jam["start_ts"], jam["release_ts"]) == (
        "jammed",
        at("2020-03-03 02:00"),
        at("2020-03-03 07:00"),
    )
    assert (jam["downstream_dip_ts"], jam["confirmed"], jam["listed_date"]) == (
        at("2020-03-03 05:00"),
        True,
        iso_date("2020-03-04"),
    )
    assert jam["downstream_surge_ts"] == at("2020-03-03 10:00")


def test_most_independently_detected_jams_match_listed_breakups(spark, network):
    is_listed = [
        day is not None
        for (day,) in collect_sorted_tuples(
            models.ice_jam_detection(spark, network), "listed_date"
        )
    ]
    assert len(is_listed) >= 20 and np.mean(is_listed) >= 0.75


@pytest.mark.parametrize("n_days", [0, 99, 101])
def test_ridge_weights_shift_smoothly_from_interpolation_prior_to_training_data(
    spark, n_days
):
    training_df = make_df(
        spark,
        [([1.0] + [0.0] * 6, 3.0)] * n_days,
        "features array<double>, anomaly double",
    )
    assert ice_flow._fit_ridge_weights(training_df) == pytest.approx(
        [(1 + 3 * n_days) / (1 + n_days)] + [0] * 6, abs=1e-6
    )


def test_scoring_requires_downstream_confirmation_without_ice_flags_and_skips_notes_outside_record(
    spark,
):
    rise_by_hour = dict(zip(range(50, 55), [2.0, 3.0, 4.0, 3.5, 2.0]))
    entries = [
        *make_gage_readings("jammed", extra_stage=rise_by_hour, iced=False),
        *make_gage_readings(
            "below", discharge_factor=dict.fromkeys(range(53, 58), 0.6)
        ),
        *make_gage_readings("frozen", extra_stage=rise_by_hour, iced=False),
        *make_gage_readings("calm"),
    ]
    readings = get_current_readings(
        make_df(spark, make_landed_rows(entries), "gage_readings")
    )
    links = make_df(
        spark,
        [("jammed", "below"), ("frozen", "calm")],
        "site_no string, downstream_site_no string",
    )
    timestamps = ["2020-03-04 03:00", "2020-03-10 00:00", "2019-03-03 02:00"]
    notes = make_df(
        spark,
        [(note_id, "jammed", at(ts), None) for note_id, ts in enumerate(timestamps)]
        * 2,
        "jam_reports",
    )
    assert collect_sorted_tuples(score_against_notes(readings, notes, links)) == [
        ("jammed", 1, 1, 2, 1)
    ]
