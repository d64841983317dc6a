"""Tests for the jobs that maintain tables: output layout, idempotency and failure recovery."""

import logging
from datetime import UTC, datetime, timedelta
from http.client import IncompleteRead
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_df,
    make_landed_rows,
    iso_date,
    make_response,
    make_response_body,
    collect_sorted_tuples,
    write_table,
)
from thawline.jobs import full_refresh, observations, series_export
from thawline.jobs.breakups import validate_event_lists
from thawline.jobs.fetch import Pace, fetch_responses, replay_responses
from thawline.jobs.refresh import refresh_event_windows, refresh_monthly_statistics
from thawline.operators.catalog import build_full_requests
from thawline.operators.climatology import month_of_year_statistics
from thawline.operators.plot_data import with_line_breaks
from thawline.operators.quality import series_quality
from thawline.operators.readings import get_current_readings
from thawline.operators.winters import inventory
from thawline.settings import Season, Settings
from thawline.sinks.upsert import UpsertTable
from thawline.sinks.versions import resolve_current_path
from thawline.sources.service import http_get, build_request_url
from thawline.sources.tables import STANDARD_KINDS, read_table, standard_kinds

REQUESTS_SCHEMA = (
    "site_no string, param_cd string, service string, start_date date, end_date date"
)


@pytest.fixture
def data(spark, tmp_path) -> str:
    folder = tmp_path / "data"
    existing = [
        ("A", "inst_qw", ts, "1")
        for ts in ("2019-06-01", "2020-01-01 00:00", "2020-01-01 01:00", None)
    ]
    incoming = [
        ("2020-01-01T00:00:00", "1"),
        ("2020-01-01T01:00:00", "-999999"),
        ("2020-01-01T02:00:00", "3"),
    ]
    write_table(folder, "gage_readings", make_landed_rows(existing))
    write_table(
        folder,
        "service_responses",
        [
            make_response(1, make_response_body(incoming)),
            make_response(2, None, http_status=None),
        ],
    )
    write_table(
        folder,
        "breakup_lines",
        [("A", 1, "2020-01-01"), ("A", 2, "soon"), ("A", 3, "2020-01-01")],
    )
    write_table(folder, "series_kinds", STANDARD_KINDS)
    return str(folder)


def test_observations_are_partitioned_by_series_type_and_winter(spark, data, tmp_path):
    observations.build_observations(spark, data, str(tmp_path / "out"))
    assert (
        len(
            pq.read_table(
                tmp_path
                / "out/v000001/observations/series_type=inst_qw/winter_year=2019"
            )
        )
        == 2
    )
    assert pq.read_table(tmp_path / "out/v000001/quarantine")[
        "reading_id"
    ].to_pylist() == [4]


def test_operators_return_same_rows_for_observations_and_current_readings(
    spark, data, tmp_path
):
    observations.build_observations(spark, data, str(tmp_path / "out"))
    observations_df = observations.read_observations(spark, str(tmp_path / "out"))
    landed_df = read_table(spark, data, "gage_readings")
    for operator in (
        series_quality,
        month_of_year_statistics,
        inventory,
        with_line_breaks,
    ):
        assert (
            collect_sorted_tuples(operator(observations_df))
            == collect_sorted_tuples(operator(get_current_readings(landed_df)))
            != []
        )


def test_schema_mismatch_fails_build_before_writing(spark, tmp_path):
    pq.write_table(
        pa.table({"reading_id": [1], "site_no": [7]}),
        tmp_path / "gage_readings.parquet",
    )
    with pytest.raises(ValueError, match="site_no:string, series_type:string"):
        observations.build_observations(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_upsert_observations_is_idempotent(spark, data, tmp_path):
    first_run = collect_sorted_tuples(
        observations.upsert_observations(spark, data, str(tmp_path / "store")),
        "ts",
        "raw_value",
        "action",
    )
    assert [row[1:] for row in first_run] == [
        ("1", "kept"),
        ("1", "unchanged"),
        ("Ice", "updated"),
        ("3", "inserted"),
    ]
    second_run = collect_sorted_tuples(
        observations.upsert_observations(spark, data, str(tmp_path / "store")),
        "ts",
        "raw_value",
    )
    assert second_run == [row[:2] for row in first_run]


def test_validate_event_lists_writes_events_and_quarantines_invalid_lines(
    spark, data, tmp_path
):
    validate_event_lists(spark, data, str(tmp_path / "out"))
    assert pq.read_table(tmp_path / "out/v000001/events").to_pylist() == [
        {"site_no": "A", "event_date": iso_date("2020-01-01")}
    ]
    assert pq.read_table(tmp_path / "out/v000001/quarantine")[
        "line_text"
    ].to_pylist() == ["soon"]


def test_multi_partition_series_exports_to_one_file_and_reads_back_in_splits(
    spark, tmp_path, as_if_huge, request
):
    raw_values = [
        *map(str, range(200)),
        "1,000",
        'a"b',
        '"',
        "#1",
        " é ",
        "two\nlines",
        "%0A",
        "\r",
    ]
    entries = [
        ("01", "inst_qw", at("2020-01-01") + timedelta(days=day), value)
        for day, value in enumerate(raw_values)
    ]
    landed_df = make_df(spark, make_landed_rows(entries), "gage_readings")
    arrivals_df = landed_df.withColumnRenamed("loaded_at", "arrived_at")
    series_export.write_series_files(
        landed_df, arrivals_df, standard_kinds(spark), str(tmp_path)
    )
    assert [path.name for path in tmp_path.rglob("*.csv")] == ["01_inst_qw.csv"]

    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    result_df = series_export.read_exported_series(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df, "row_no", "raw_value", "gap_minutes") == [
        (day + 1, value, 1440 if day else None) for day, value in enumerate(raw_values)
    ]


def test_refresh_rewrites_only_affected_months(spark, tmp_path):
    entries = [
        ("A", "daily_qw", "2010-01-01", "9"),
        ("A", "daily_qw", "2020-01-01", "1"),
        ("A", "daily_qw", "2020-02-01", "2"),
        ("A", "daily_qw", "2020-02-01", "Ice"),
    ]
    landed_df = make_df(spark, make_landed_rows(entries), "gage_readings")
    initial_df = landed_df.filter("reading_id < 4")
    updates_df = landed_df.filter("reading_id = 4")
    refresh_monthly_statistics(initial_df, initial_df, str(tmp_path))
    for _ in range(2):
        result_df = refresh_monthly_statistics(landed_df, updates_df, str(tmp_path))
        assert collect_sorted_tuples(result_df, "year_month", "max", "refreshed") == [
            ("2010-01", 9, False),
            ("2020-01", 1, False),
            ("2020-02", None, True),
        ]
    assert (
        "2010-01"
        not in pq.read_table(tmp_path / "v000002/rows")["year_month"].to_pylist()
    )


def test_refresh_deletes_stale_rows_when_peak_moves_or_is_removed(spark, tmp_path):
    initial_values = {
        "2020-03-04 12:00": "1",
        "2020-03-09 12:00": "9",
        "2020-03-10 12:00": "5",
        "2021-03-10 12:00": "7",
        "2022-03-10": "3",
    }
    corrections = {"2020-03-09 12:00": "2", "2021-03-10 12:00": None}
    entries = [
        ("A", "daily_qw", *entry)
        for entry in [*initial_values.items(), *corrections.items()]
    ]
    landed_df = make_df(spark, make_landed_rows(entries), "gage_readings")
    events_df = make_df(
        spark,
        [("A", iso_date(f"{year}-03-10")) for year in (2020, 2021, 2022)],
        "site_no string, event_date date",
    )
    is_initial = F.col("reading_id") <= len(initial_values)
    assert (
        refresh_event_windows(
            landed_df.filter(is_initial),
            landed_df.filter(is_initial),
            events_df,
            str(tmp_path),
        ).count()
        == 5
    )
    for _ in range(2):
        result_df = refresh_event_windows(
            landed_df, landed_df.filter(~is_initial), events_df, str(tmp_path)
        )
        assert collect_sorted_tuples(result_df, "value", "q_over_qp") == [
            (2, 0.4),
            (3, 1),
            (5, 1),
        ]
    assert (
        iso_date("2022-03-10")
        not in pq.read_table(tmp_path / "v000002/rows")["event_date"].to_pylist()
    )


def test_refresh_applies_event_list_changes_without_new_readings(spark, tmp_path):
    years = (2020, 2021, 2022)
    landed_df = make_df(
        spark,
        make_landed_rows(("A", "daily_qw", f"{year}-03-10", "1") for year in years),
        "gage_readings",
    )
    for event_years in (years[:2], years[1:]):
        events = [("A", iso_date(f"{year}-03-10")) for year in event_years]
        events_df = make_df(spark, events, "site_no string, event_date date")
        result_df = refresh_event_windows(
            landed_df, landed_df.limit(0), events_df, str(tmp_path)
        )
        assert collect_sorted_tuples(result_df, "site_no", "event_date") == events


def test_refresh_pushes_down_affected_time_range(
    spark, data, tmp_path, monkeypatch, capsys
):
    landed_df = read_table(spark, data, "gage_readings")
    refresh_monthly_statistics(landed_df, landed_df, str(tmp_path / "out"))
    monkeypatch.setattr(UpsertTable, "upsert", lambda _, df: df.explain("formatted"))
    refresh_monthly_statistics(
        landed_df, landed_df.filter("reading_id = 1"), str(tmp_path / "out")
    )
    pushed_filters = " ".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(ts,2019-05-30T00:00)" in pushed_filters
        and "LessThan(ts,2019-07-04T00:00)" in pushed_filters
    )


def test_interrupted_full_refresh_is_not_published_and_resumes_from_failed_stage(
    spark, data, tmp_path, monkeypatch, caplog
):
    output_dir = str(tmp_path / "out")
    settings = Settings(Season("12-31", "01-02"))
    winters_stage = full_refresh.STAGES["winters"]

    def write_then_fail(run, folder):
        winters_stage(run, folder)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(full_refresh.STAGES, "winters", write_then_fail)
        full_refresh.full_refresh(spark, data, output_dir, settings)
    with pytest.raises(FileNotFoundError):
        resolve_current_path(spark, output_dir)

    with caplog.at_level(logging.INFO, "thawline"):
        report = full_refresh.full_refresh(spark, data, output_dir, settings)
    skipped_stages = [
        message.split()[1] for message in caplog.messages if "skipped:" in message
    ]
    assert skipped_stages == ["ingest", "quality", "statistics"]
    assert collect_sorted_tuples(report) == [("A", "inst_qw", 3, 60, 3, 49, 2, 1, 3)]
    assert resolve_current_path(spark, output_dir).endswith("v000001")
    assert [path.name for path in (tmp_path / "out").rglob("*.csv")] == [
        "%41_inst_qw.2020-01-01.csv"
    ]


def test_full_refresh_starts_new_version_when_input_changes(
    spark, data, tmp_path, monkeypatch
):
    def fail_stage(run, folder):
        raise OSError("power cut")

    monkeypatch.setitem(full_refresh.STAGES, "ingest", fail_stage)
    for part in ("part-1", "part-2"):
        write_table(tmp_path / "data", "breakup_lines", [(part, 1, "2020-01-01")], part)
        with pytest.raises(OSError):
            full_refresh.full_refresh(spark, data, str(tmp_path / "out"))
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "v000001",
        "v000002",
    ]


def test_fetch_stores_every_response_and_retries_failed_requests_on_resume(
    spark, tmp_path
):
    # Mock service responses, keyed by requested site.
    valid_body = make_response_body([("2020-01-01T00:00:00", "1")])
    responses = {
        "good": (200, valid_body),
        "gone": (404, "no"),
        "busy": (429, "later"),
        "silent": (None, None),
        "cut": (200, valid_body[:9]),
    }
    requests = make_df(
        spark,
        [
            (site, "00060", "iv", iso_date("2020-01-01"), iso_date("2020-01-02"))
            for site in responses
        ],
        REQUESTS_SCHEMA,
    )

    def fake_http_get(url):
        return next(
            response for site, response in responses.items() if f"sites={site}&" in url
        )

    pace = Pace(connections=2, attempts=2, first_pause_seconds=0, requests_per_wave=3)
    progress = fetch_responses(
        requests, "https://water.invalid", str(tmp_path), pace, fake_http_get
    )
    assert collect_sorted_tuples(progress, "outcome", "n_attempts") == [
        ("fetched", 1),
        *[("pending", 2)] * 3,
        ("refused", 1),
    ]
    progress = fetch_responses(
        requests,
        "https://water.invalid",
        str(tmp_path),
        pace,
        lambda url: (200, valid_body),
    )
    assert collect_sorted_tuples(progress, "outcome", "n_attempts") == [
        ("fetched", 1),
        *[("fetched", 3)] * 3,
        ("refused", 1),
    ]
    assert (
        read_table(spark, str(tmp_path), "service_responses")
        .select("response_id")
        .distinct()
        .count()
        == 11
    )


def test_replay_uses_recorded_attempts_and_retries_after_preexisting_error_page(
    spark, tmp_path
):
    valid_body = make_response_body([])
    params = ("00060", "iv", iso_date("2020-01-01"), iso_date("2020-12-31"))
    write_table(tmp_path, "service_responses", [make_response(7, "<html>busy</html>")])
    # Synthetic recording: B's second attempt is missing, and C has no recorded attempts.
    recording = [
        ("A", *params, 2, 200, valid_body),
        *[("B", *params, 1, 503, None)] * 2,
        ("B", *params, 3, 404, None),
    ]
    requests = make_df(spark, [(site, *params) for site in "ABC"], REQUESTS_SCHEMA)
    progress = replay_responses(
        requests, make_df(spark, recording, "service_attempts"), str(tmp_path)
    )
    assert collect_sorted_tuples(progress, "site_no", "outcome", "n_attempts") == [
        ("A", "fetched", 2),
        ("B", "refused", 3),
        ("C", "pending", 3),
    ]


def test_request_end_date_defaults_to_today(spark):
    date_before_call = datetime.now(UTC).date()
    requests = build_full_requests(
        make_df(spark, [("A", "inst_hw", None, None)], "series_catalog"),
        standard_kinds(spark),
    )
    assert date_before_call <= requests.first().end_date <= datetime.now(UTC).date()


def test_request_url_matches_service_format():
    request = {
        "site_no": "01&",
        "param_cd": "00065",
        "service": "iv",
        "start_date": iso_date("2007-10-01"),
        "end_date": iso_date("2008-01-01"),
    }
    assert build_request_url("https://water.invalid/api/", request) == (
        "https://water.invalid/api/iv/?format=json&sites=01%26&parameterCd=00065&startDT=2007-10-01&endDT=2008-01-01"
    )


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (addinfourl(BytesIO("{ü}".encode()), {}, "", 200), (200, "{ü}")),
        (HTTPError("", 503, "", {}, BytesIO(b"busy")), (503, "busy")),
        (TimeoutError(), (None, None)),
        (IncompleteRead(b"{"), (None, None)),
    ],
)
def test_http_get_returns_response_on_http_error_and_none_on_network_failure(
    monkeypatch, outcome, expected
):
    monkeypatch.setattr("urllib.request.urlopen", Mock(side_effect=[outcome]))
    assert http_get("https://water.invalid") == expected
