"""Tests for parsing, rounding and calendar expressions."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, iso_date
from thawline.functions import calendars, numbers, times
from thawline.functions.nested import parse_json
from thawline.settings import EventWindow, Season, Settings


def evaluate_cases(spark, column_fn, cases: dict, input_type: str = "string") -> dict:
    input_df = make_df(spark, [(value,) for value in cases], f"given {input_type}")
    table = input_df.select(
        "given", column_fn(F.col("given")).alias("result")
    ).toArrow()
    return dict(zip(table["given"].to_pylist(), table["result"].to_pylist()))


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1,
        " 2 ": 2,
        "1e3": 1000,
        "1.20e+03": 1200,
        "-999999": -999999,
        "+.5": 0.5,
        "7.": 7,
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "Ice",
            "nan",
            "Infinity",
            "12d",
            "1f",
            "1,000",
            "1e999",
            "9" * 400,
            "0x10",
            "1\n",
            ".",
        ]
    )
    assert (
        evaluate_cases(spark, numbers.parse_number, valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_round_whole_rounds_half_to_even_with_float_tolerance(spark):
    cases = {
        0.5: 0,
        1.5: 2,
        2.5: 2,
        -2.5: -2,
        2.5000004: 2,
        3.4999996: 4,
        2.50001: 3,
        2.3: 2,
        1e308: 1e308,
        None: None,
    }
    assert evaluate_cases(spark, numbers.round_whole, cases, "double") == cases


def test_parse_iso_time_converts_to_utc(spark):
    cases = {
        "2020-01-01T00:00:00.000-05:00": at("2020-01-01 05:00"),
        "2020-07-01T00:00:00-04:00": at("2020-07-01 04:00"),
        "2020-03-08T02:30:00": at("2020-03-08 02:30"),
        "2020-03-08T02:30:00.1234567Z": at("2020-03-08 02:30:00.123456"),
        **dict.fromkeys(
            [
                "2020-03-08",
                "2021-02-29T00:00:00",
                "2020-03-08T02:30:00EST",
                "2020-03-08T23:59:60",
                None,
            ]
        ),
    }
    assert evaluate_cases(spark, times.parse_iso_time, cases) == cases


def test_parse_file_time_optionally_drops_utc_offset(spark):
    cases = {
        "2020-03-08": at("2020-03-08"),
        "2020-03-08 02:30:00-05:00": at("2020-03-08 02:30"),
        "2020-03-08 02:30": None,
    }
    assert (
        evaluate_cases(
            spark, lambda text: times.parse_file_time(text, drop_offset=True), cases
        )
        == cases
    )
    assert (
        evaluate_cases(spark, times.parse_file_time, cases)["2020-03-08 02:30:00-05:00"]
        is None
    )


def test_time_arithmetic_ignores_dst_transition(spark):
    def format_one_hour_range(ts):
        end_ts = ts + times.interval(timedelta(hours=1))
        return F.concat_ws(
            " ", times.format_time_range(ts, end_ts), times.minutes_between(ts, end_ts)
        )

    cases = {at("2020-03-08 01:30"): "2020-03-08 01:30:00 to 2020-03-08 02:30:00 60.0"}
    assert evaluate_cases(spark, format_one_hour_range, cases, "timestamp_ntz") == cases


def test_parse_json_requires_single_valid_document(spark):
    cases = {
        ' {"a": 1}\n': 1,
        **dict.fromkeys(
            [
                '{"a": 1',
                '{"a": 1} x',
                '{"a": 1},{"a": 1}',
                "{'a': 1}",
                '{"a": 1, "b": NaN}',
                "",
            ]
        ),
    }
    assert (
        evaluate_cases(
            spark, lambda text: parse_json(text, "struct<a:int>")["a"], cases
        )
        == cases
    )


@pytest.mark.parametrize(
    "season, inside",
    [
        (
            Season(),
            {
                "2018-10-31": None,
                "2018-11-01": 2018,
                "2019-03-31": 2018,
                "2019-04-01": None,
            },
        ),
        (
            Season("01-15", "02-29"),
            {
                "2019-01-14": None,
                "2019-01-15": 2019,
                "2019-02-28": 2019,
                "2019-03-01": None,
            },
        ),
    ],
)
def test_winter_year_respects_season_boundaries(spark, season, inside):
    def get_winter_year(day):
        return F.when(
            calendars.in_season(day, season), calendars.winter_year(day, season)
        )

    cases = {iso_date(day): year for day, year in inside.items()}
    assert evaluate_cases(spark, get_winter_year, cases, "date") == cases


def test_season_end_date_handles_leap_and_non_leap_years(spark):
    cases = {2018: iso_date("2019-02-28"), 2019: iso_date("2020-02-29")}
    assert (
        evaluate_cases(
            spark,
            lambda year: calendars.season_end_date(year, Season("12-01", "02-29")),
            cases,
            "int",
        )
        == cases
    )


def test_settings_are_loaded_and_validated(tmp_path):
    path = tmp_path / "study.toml"
    path.write_text('[season]\nstart = "12-01"\n[event_window]\ndays_after = 2\n')
    assert Settings.from_file(str(path)) == Settings(
        Season("12-01", "03-31"), EventWindow(5, 2)
    )
    path.write_text("[seasons]\n")
    with pytest.raises(ValueError, match="seasons"):
        Settings.from_file(str(path))
    with pytest.raises(ValueError, match="MM-dd"):
        Season(end="02-30")
    with pytest.raises(ValueError, match="negative"):
        EventWindow(-1, 5)
