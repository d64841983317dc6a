"""Small test cases with hand-computed expected results."""

from datetime import timedelta

import pytest

from tests.support import (
    at,
    make_df,
    iso_date,
    collect_dicts,
    make_response,
    make_response_body,
    series,
    collect_sorted_tuples,
)
from thawline.operators import climatology, events, plot_data, quality
from thawline.operators.grids import WinterGrids
from thawline.settings import WINTER, EventWindow, Season
from thawline.sources import responses
from thawline.sources.event_lists import event_dates
from thawline.sources.tables import standard_kinds


def make_single_day_series(spark, *times):
    return series(spark, "inst_qw", [(f"2020-01-01 {time}", "1") for time in times])


def make_winter_grids(spark, season=WINTER):
    return WinterGrids(
        make_df(
            spark, [], "site_no string, series_type string, interval_minutes double"
        ),
        season,
    )


def test_records_are_normalised(spark):
    raw_responses = [
        make_response(
            1,
            make_response_body(
                [
                    ("2020-01-01T00:00:00.000-05:00", "10"),
                    ("2020-07-01T00:00:00.000-04:00", "-999999"),
                ]
            ),
        ),
        make_response(
            2, make_response_body([("2020-01-01T00:00:00.000", "7")]), service="dv"
        ),
        make_response(
            3,
            make_response_body([("2020-01-01T00:00:00Z", "-999999")]),
            param_cd="00065",
        ),
    ]
    parsed_df = responses.parse_responses(
        make_df(spark, raw_responses, "service_responses"), standard_kinds(spark)
    )
    assert collect_sorted_tuples(
        responses.explode_response_records(parsed_df),
        "series_type",
        "ts",
        "raw_value",
        "value",
        "is_ice",
    ) == [
        ("daily_qw", at("2020-01-01 12:00"), "7", 7, False),
        ("inst_hw", at("2020-01-01 00:00"), "-999999", -999999, False),
        ("inst_qw", at("2020-01-01 05:00"), "10", 10, False),
        ("inst_qw", at("2020-07-01 04:00"), "Ice", None, True),
    ]


def test_sampling_interval_completeness_major_gaps_and_interval_changes(spark):
    readings_df = make_single_day_series(
        spark, "00:00", "00:15", "00:30", "01:00", "01:30", "05:30", "06:00", "06:15"
    )
    (metrics,) = collect_dicts(quality.series_quality(readings_df))
    assert metrics["sampling_interval_minutes"] == 22.5
    assert metrics["completeness_pct"] == pytest.approx(45.28, abs=0.005)
    assert collect_sorted_tuples(quality.major_gaps(readings_df), "gap_text") == [
        ("2020-01-01 01:30:00 to 2020-01-01 05:30:00",)
    ]
    assert collect_sorted_tuples(
        quality.interval_changes(readings_df),
        "end_ts",
        "interval_minutes",
        "previous_minutes",
    ) == [
        (at("2020-01-01 01:00"), 30, 15),
        (at("2020-01-01 06:15"), 15, 30),
    ]


def test_long_first_interval_sets_baseline_and_is_not_major_gap(spark):
    readings_df = make_single_day_series(spark, "00:00", "03:00", "03:15")
    assert quality.major_gaps(readings_df).isEmpty()
    assert collect_sorted_tuples(
        quality.interval_changes(readings_df), "interval_minutes", "previous_minutes"
    ) == [(15, 180)]


@pytest.mark.parametrize(
    "decimals, expected",
    [(0, (1, 4, 2, 2, 1, 2, 3, 4)), (2, (1, 4, 2.5, 2.5, 1.15, 1.75, 3.25, 3.85))],
)
def test_computes_all_statistics_at_requested_precision(spark, decimals, expected):
    readings_df = series(
        spark,
        "daily_qw",
        [
            (f"200{year}-01-05", raw_value)
            for year, raw_value in enumerate([*"1234", "Ice"])
        ],
    )
    statistics_df = climatology.statistics(
        readings_df, [climatology.DAY_OF_YEAR], decimals=decimals
    )
    assert collect_sorted_tuples(
        statistics_df, "period", "n_values", *climatology.STATISTICS
    ) == [("01-05", 4, *expected)]


def test_daily_winter_grid_and_completeness(spark):
    raw_values = {
        "2018-11-01": "5",
        "2018-12-25": "Ice",
        "2019-03-31": "6",
        "2019-04-01": "7",
    }
    readings_df = series(
        spark,
        "daily_qw",
        [(f"{day} 12:00", raw_value) for day, raw_value in raw_values.items()],
    )
    grid_rows = collect_dicts(make_winter_grids(spark).regularise(readings_df))
    assert (
        len(grid_rows),
        sum(row["observed"] for row in grid_rows),
        sum(row["value"] or 0 for row in grid_rows),
    ) == (151, 3, 11)
    assert collect_sorted_tuples(
        make_winter_grids(spark).completeness(readings_df), "summary_line"
    ) == [("2018-2019: Completeness = 1.32%",)]


@pytest.mark.parametrize(
    "whole_last_day, expected", [(False, (14_401, 2, 2)), (True, (14_496, 3, 1))]
)
def test_15_minute_winter_grid_and_completeness(spark, whole_last_day, expected):
    timestamps = [
        "2018-11-01 00:00",
        "2018-11-01 00:07",
        "2019-03-31 00:00",
        "2019-03-31 00:15",
    ]
    readings_df = series(spark, "inst_qw", [(ts, "1") for ts in timestamps])
    grids = make_winter_grids(spark, Season(whole_last_day=whole_last_day))
    assert collect_sorted_tuples(
        grids.completeness(readings_df), "n_expected", "n_present", "n_off_grid"
    ) == [expected]
    assert grids.regularise(readings_df).count() == expected[0]


def test_event_window_uses_earliest_of_tied_peaks(spark):
    flows = {
        "08 23:45": 9000,
        "09 00:00": 100,
        "10 06:00": 500,
        "10 18:00": 500,
        "11 00:00": 400,
        "11 00:15": 900,
    }
    readings_df = series(
        spark,
        "inst_qw",
        [(f"2019-02-{time}", str(flow)) for time, flow in flows.items()],
    )
    events_df = make_df(
        spark,
        [("A", iso_date("2019-02-10")), ("A", iso_date("2019-02-12"))],
        "site_no string, event_date date",
    )
    window_rows = collect_sorted_tuples(
        events.extract_event_windows(readings_df, events_df),
        "ts",
        "peak_ts",
        "q_over_qp",
        "dq",
    )
    assert {row[1] for row in window_rows} == {at("2019-02-10 06:00")}
    assert [row[2:] for row in window_rows] == [
        (18, 8900),
        (0.2, 0),
        (1, 400),
        (1, 400),
        (0.8, 300),
        (1.8, 800),
    ]
    assert collect_sorted_tuples(
        events.extract_event_windows(readings_df, events_df, EventWindow(0, 1)), "dq"
    ) == [(0,), (100,), (100,), (500,)]
    outcomes_df = events.compute_event_outcomes(
        readings_df, events_df, series=readings_df
    ).filter("series_type = 'inst_qw'")
    assert collect_sorted_tuples(outcomes_df, "status", "window_min") == [
        ("no_data_on_date", None),
        ("ok", 100),
    ]


def test_inserts_line_breaks_at_gaps_over_one_day_and_null_values(spark):
    entries = [
        ("2020-01-01", "1"),
        ("2020-01-02", "2"),
        ("2020-01-03 00:01", "3"),
        ("2020-01-03 00:16", None),
    ]
    points_df = plot_data.with_line_breaks(series(spark, "inst_qw", entries))
    assert points_df.count() == 6
    assert collect_sorted_tuples(points_df.filter("inserted"), "ts", "value") == [
        (at("2020-01-03 00:00:59"), None),
        (at("2020-01-03 00:15:59"), None),
    ]


def test_envelope_ends_on_30_march_and_includes_leap_day_only_in_leap_years(spark):
    leap_year_df = series(
        spark,
        "daily_qw",
        [(at("2000-01-01 12:00") + timedelta(days=day), "1") for day in range(366)],
    )
    winters_df = make_df(
        spark,
        [("A", "daily_qw", 2018), ("A", "daily_qw", 2019)],
        "site_no string, series_type string, winter_year int",
    )
    envelopes_df = plot_data.build_winter_envelopes(
        winters_df, climatology.statistics(leap_year_df)
    )
    assert collect_sorted_tuples(
        envelopes_df.groupBy("winter").agg({"ts": "max", "*": "count"}),
        "winter",
        "count(1)",
        "max(ts)",
    ) == [
        ("2018-2019", 150, at("2019-03-30 12:00")),
        ("2019-2020", 151, at("2020-03-30 12:00")),
    ]


def test_parses_event_dates_when_comment_contains_comma(spark):
    lines = [
        "# List, one per line",
        "2018-02-20",
        "junk",
        "2019-01-02",
        " 2019-01-02\r",
    ]
    lines_df = make_df(
        spark,
        [("A", line_no, text) for line_no, text in enumerate(lines, 1)],
        "breakup_lines",
    )
    assert collect_sorted_tuples(event_dates(lines_df)) == [
        ("A", iso_date("2018-02-20")),
        ("A", iso_date("2019-01-02")),
    ]
