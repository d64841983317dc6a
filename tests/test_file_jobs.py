"""End-to-end CLI tests for the jobs from ingestion through plotting, and for their output files."""

import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    make_df,
    make_landed_rows,
    make_response,
    make_response_body,
    write_table,
)
from thawline.cli import main
from thawline.jobs.statistics import write_statistics
from thawline.jobs.winters import split_without_grid
from thawline.operators import climatology
from thawline.operators.readings import get_current_readings
from thawline.sinks.images import COLOURS
from thawline.sources.tables import STANDARD_KINDS

DAILY_BODY = make_response_body(
    [
        (f"2019-01-0{day}T00:00:00", value)
        for day, value in enumerate(["100", "1000", "-999999"], 1)
    ]
)
HOURLY_BODY = make_response_body(
    [(f"2019-01-01T0{hour}:00:00-05:00", "2.5") for hour in (0, 1, 2, 6)]
)
CORRECTION_BODY = make_response_body(
    [
        ("2019-01-01T00:00:00", "1000"),
        ("2020-01-01T00:00:00", "100"),
        ("2020-01-02T00:00:00", "100"),
    ]
)


def run_command(command: str, output_dir: Path, *options: object) -> Path:
    """Run a CLI command and return the directory of its latest published output version."""
    main([command, "--output", str(output_dir), *map(str, options)])
    return max(output_dir.glob("v*/_PUBLISHED")).parent


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def rejected(output_dir: Path) -> dict[str, str]:
    return {
        record["site_no"]: record["fault"]
        for record in read_json_records(output_dir / "rejected")
    }


def read_lines(path: Path) -> list[str]:
    return path.read_text().splitlines()


def write_files(directory: Path, files: dict[str, str]) -> Path:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return directory


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("study")
    responses = [
        *[make_response(1, DAILY_BODY, service="dv")] * 2,
        make_response(2, HOURLY_BODY, param_cd="00065"),
        make_response(
            3, CORRECTION_BODY, service="dv", fetched_at=at("2024-02-03 04:05:06")
        ),
        make_response(4, HOURLY_BODY[:50]),
    ]
    write_table(
        data_dir, "service_responses", [(row[0], "01", *row[2:]) for row in responses]
    )
    write_table(data_dir, "series_kinds", STANDARD_KINDS)
    return data_dir


@pytest.fixture(scope="module")
def ingested(study) -> Path:
    return run_command("ingest", study / "ingest", "--data", study)


@pytest.fixture(scope="module")
def statistics(study, ingested) -> Path:
    return run_command("statistics", study / "statistics", "--series", ingested.parent)


@pytest.fixture(scope="module")
def winters(study, ingested) -> Path:
    return run_command("winters", study / "winters", "--series", ingested.parent)


def test_ingest_archives_all_responses_and_quarantines_malformed_ones(ingested):
    assert pq.read_table(ingested / "raw").sort_by("response_id")[
        "body"
    ].to_pylist() == [
        DAILY_BODY,
        HOURLY_BODY,
        CORRECTION_BODY,
        HOURLY_BODY[:50],
    ]
    quarantine = pq.read_table(ingested / "quarantine", columns=["status", "body"])
    assert quarantine.to_pylist() == [{"status": "malformed", "body": HOURLY_BODY[:50]}]


def test_ingest_writes_one_file_per_series_with_latest_values(ingested):
    assert read_lines(ingested / "series/daily_qw/01_daily_qw.csv")[:7] == [
        "# Gage: 01",
        "# Downloaded: 2024-02-03T04:05:06",
        "# Written by thawline",
        "Discharge (cfs),Date & Time,gap",
        "1000,2019-01-01 12:00:00,",
        "1000,2019-01-02 12:00:00,1440.0",
        "Ice,2019-01-03 12:00:00,1440.0",
    ]


def test_ingest_writes_metadata_and_summary_per_response(ingested):
    metadata = {
        record["response_id"]: record
        for record in read_json_records(ingested / "metadata")
    }
    summary = {
        record["response_id"]: record
        for record in read_json_records(ingested / "summaries")
    }[1]
    assert metadata.keys() == {1, 2, 3}
    assert metadata[2] == json.loads(
        (ingested / "series/inst_hw/01_inst_hw_metadata.json").read_text()
    )
    assert metadata[2]["major_gaps"] == ["2019-01-01 07:00:00 to 2019-01-01 11:00:00"]
    assert (metadata[2]["download_date"], metadata[2]["completeness_percent"]) == (
        "2024-01-01T00:00:00",
        57.14,
    )
    assert (summary["Start Date"], summary["End Date"]) == (
        "2019-01-01 12:00",
        "2019-01-03 12:00",
    )
    assert (summary["Total Records"], summary["Ice Records"]) == (3, 1)


def test_ingest_writes_summary_sidecar_per_series(ingested):
    assert json.loads(
        (ingested / "series/daily_qw/01_daily_qw_summary.json").read_text()
    ) == {
        "Start Date": "2019-01-01 12:00",
        "End Date": "2020-01-02 12:00",
        "Total Records": 5,
        "Ice Records": 1,
    }


def test_downstream_jobs_parse_quoted_csv_fields_from_ingest(spark, tmp_path):
    values = ["10", "1,000", 'a"b', "30"]
    body = make_response_body(
        [(f"2019-01-0{day}T00:00:00", value) for day, value in enumerate(values, 1)]
    )
    write_table(
        tmp_path,
        "service_responses",
        [make_response(1, body, site_no="01", service="dv")],
    )
    write_table(tmp_path, "series_kinds", STANDARD_KINDS)
    write_table(tmp_path, "breakup_lines", [("01", 1, "2019-01-04")])
    series_dir = tmp_path / "series"
    events = run_command(
        "downloaded-events",
        tmp_path / "events",
        "--data",
        tmp_path,
        "--series",
        series_dir,
        "--days-before",
        2,
    )
    statistics, winters = (
        run_command(job, tmp_path / job, "--series", series_dir)
        for job in ("statistics", "winters")
    )
    assert rejected(events) == rejected(statistics) == rejected(winters) == {}
    assert read_lines(statistics / "year_month/01_daily_qw.csv")[1].startswith(
        "2019-01,10.0,30.0,20.0,"
    )
    assert read_lines(winters / "summaries/01_daily_qw.txt") == [
        "2018-2019: Completeness = 1.32%"
    ]
    assert read_lines(events / "events/01/01_daily_qw.2019-01-04.csv")[1:] == [
        '2019-01-02 12:00:00,,,,"1,000"',
        '2019-01-03 12:00:00,,,,"a""b"',
        "2019-01-04 12:00:00,30.0,1.0,0.0,30",
    ]


def test_rerun_publishes_new_version_without_duplicating_rows(study, ingested, winters):
    ingest_rerun = run_command("ingest", ingested.parent, "--data", study)
    assert (
        ingest_rerun != ingested
        and len(read_json_records(ingest_rerun / "summaries")) == 3
    )
    winters_rerun = run_command("winters", winters.parent, "--series", ingested.parent)
    assert read_lines(winters_rerun / "summaries/01_daily_qw.txt") == read_lines(
        winters / "summaries/01_daily_qw.txt"
    )


def test_statistics_are_written_in_calendar_order(statistics):
    assert read_lines(statistics / "day_of_year/01_daily_qw.csv") == [
        "Period,Min,Max,Mean,Median,P5,P25,P75,P95",
        "01-01,100.0,1000.0,550.0,550.0,145.0,325.0,775.0,955.0",
        "01-02,100.0,1000.0,550.0,550.0,145.0,325.0,775.0,955.0",
        "01-03,,,,,,,,",
    ]
    assert [
        line[:7] for line in read_lines(statistics / "year_month/01_daily_qw.csv")[1:]
    ] == ["2019-01", "2020-01"]
    assert (
        read_lines(statistics / "month_of_year/01_inst_hw.csv")[1]
        == "January" + ",2.0" * 8
    )


def test_winters_use_sampling_interval_inferred_by_ingest(winters):
    stage_lines = read_lines(winters / "winters/01/01_inst_hw.2018-2019.csv")
    assert stage_lines[:3] == [
        "Date & Time,Gage Height (ft)",
        "2018-11-01 00:00:00,",
        "2018-11-01 01:00:00,",
    ]
    assert len(stage_lines) == 1 + 3601 and "2019-01-01 05:00:00,2.5" in stage_lines
    assert read_lines(winters / "summaries/01_daily_qw.txt") == [
        "2018-2019: Completeness = 1.32%",
        "2019-2020: Completeness = 1.32%",
    ]
    assert read_json_records(winters / "missing") == [
        {"site_no": "01", "series_type": "inst_qw"}
    ]


def test_plot_data_is_built_from_stored_statistics_and_winters(
    study, statistics, winters
):
    plots = run_command(
        "statistics-plot-data", study / "bands", "--statistics", statistics.parent
    )
    assert "01-01,Max,1000.0,1000.0,3.0,3.0" in read_lines(
        plots / "plots/01/01_daily_qw.day_of_year.csv"
    )
    assert {
        record["series_type"] for record in read_json_records(plots / "missing")
    } == {"inst_qw"}
    envelopes = run_command(
        "winter-plot-data",
        study / "envelopes",
        "--statistics",
        statistics.parent,
        "--winters",
        winters.parent,
    )
    assert (
        read_lines(envelopes / "envelopes/01/01_2019-2020.csv")[1]
        == "2020-01-01 12:00:00,daily_qw,145.0,550.0,955.0"
    )


def read_tiff(path: Path) -> tuple[dict[int, int], int, np.ndarray]:
    """Return a TIFF's tags, resolution and RGB pixels, downsampled by a factor of four on each axis."""
    data = path.read_bytes()
    byte_order, magic, ifd_offset = struct.unpack_from("<2sHI", data)
    assert (byte_order, magic) == (b"II", 42)
    (tag_count,) = struct.unpack_from("<H", data, ifd_offset)
    tags = {
        tag: value
        for tag, _, _, value in struct.iter_unpack(
            "<2H2I", data[ifd_offset + 2 :][: 12 * tag_count]
        )
    }
    packed = np.frombuffer(
        zlib.decompress(data[tags[273] :][: tags[279]]), np.uint8
    ).reshape(tags[257], -1)
    palette = (np.frombuffer(data, "<u2", 48, tags[320]).reshape(3, 16).T >> 8).astype(
        np.uint8
    )
    return (
        tags,
        struct.unpack_from("<I", data, tags[282])[0],
        palette[packed[::4, ::2] >> 4],
    )


def test_draw_renders_envelope_at_expected_coordinates(study, statistics, winters):
    output_dir = run_command(
        "draw",
        study / "images",
        "--statistics",
        statistics.parent,
        "--winters",
        winters.parent,
    )
    file_names = pq.read_table(output_dir / "index")["file_name"].to_pylist()
    assert len(file_names) == 4 + 2 and all(
        (output_dir / "images" / name).exists() for name in file_names
    )
    tags, dpi, pixels = read_tiff(output_dir / "images/01/01_winter_2018-2019_log.tif")
    assert (tags[256], tags[257], dpi) == (7200, 3600, 600)

    grid_rows, grid_columns = (pixels == COLOURS["Grid"]).all(axis=2).nonzero()
    above_legend = pixels[: grid_rows.max()]
    rows, columns = (above_legend == COLOURS["P5-P95"]).all(axis=2).nonzero()
    flows = 10 ** (5 - 4 * (rows - grid_rows.min()) / np.ptp(grid_rows))
    days = 150 * (columns - grid_columns.min()) / np.ptp(grid_columns)
    assert (flows.min(), flows.max(), days.min(), days.max()) == pytest.approx(
        (145, 955, 61, 62), rel=0.03
    )


def test_draw_renders_single_period_and_empty_figures(spark, tmp_path):
    entries = [
        ("01", "daily_qw", "2019-01-15 12:00", "500"),
        ("02", "daily_qw", "2019-01-15 12:00", "Ice"),
    ]
    readings_df = get_current_readings(
        make_df(spark, make_landed_rows(entries), "gage_readings")
    )
    write_statistics(climatology.statistics(readings_df), str(tmp_path / "statistics"))
    split_without_grid(readings_df, str(tmp_path / "winters"))
    output_dir = run_command(
        "draw",
        tmp_path / "images",
        "--statistics",
        tmp_path / "statistics",
        "--winters",
        tmp_path / "winters",
    )
    index = pq.read_table(output_dir / "index").to_pylist()
    assert (
        sorted((row["site_no"], row["is_empty"]) for row in index)
        == [("01", False)] * 5 + [("02", True)] * 5
    )
    _, _, pixels = read_tiff(output_dir / "images/01/01_winter_2018-2019_log.tif")
    above_legend = pixels[: (pixels == COLOURS["Grid"]).all(axis=2).nonzero()[0].max()]
    assert (above_legend == COLOURS["Mean"]).all(axis=2).any()


def test_invalid_series_files_are_rejected_and_valid_files_are_processed(
    spark, tmp_path
):
    files = {
        "01_Mill Creek/Daily/Qw/01_Daily_Qw.csv": "# a\nDischarge (cfs),Date & Time\n5,2019-12-02 12:00:00\n",
        "02_Daily_Qw.csv": "Discharge (cfs),Date & Time\n5,2019-12-02\n6,2019-12-02\n",
        "03_Daily_Qw.csv": "Discharge (cfs),Date & Time\n5,yesterday\n",
        "04_Inst_Hw.csv": "height,time\n",
    }
    series_dir = write_files(tmp_path / "series", files)
    statistics = run_command(
        "statistics", tmp_path / "statistics", "--series", series_dir, "--decimals", 1
    )
    winters = run_command(
        "winters",
        tmp_path / "winters",
        "--series",
        series_dir,
        "--season-start",
        "12-01",
        "--season-end",
        "12-04",
    )
    expected_faults = {"03": "bad_time", "04": "missing_column"}
    assert rejected(statistics) == expected_faults
    assert rejected(winters) == expected_faults | {"02": "repeated_time"}
    assert read_lines(statistics / "year_month/02_daily_qw.csv")[1].startswith(
        "2019-12,5.0,6.0,5.5,"
    )
    assert read_lines(winters / "summaries/01_daily_qw.txt") == [
        "2019-2020: Completeness = 25.00%"
    ]


def test_events_job_writes_one_file_per_event_and_series(spark, tmp_path):
    files = {
        "01_Mill Creek/Events/Event_Dates.txt": "# dates, one per line\n2019-02-10\n2019-07-01\n",
        "01_Mill Creek/01_Daily_Qw.csv": "when,flow\n2019-02-08,1\n2019-02-09,50\n2019-02-10,200\n2019-02-13,2\n",
        "01_Mill Creek/01_Inst_Hw.csv": "when,stage\n2019-02-10 06:00:00-05:00,4\n",
        "01_Mill Creek/01_Inst_Qw.csv": "when,flow,flag\n2019-02-10,7,P\n",
        "study.toml": "[event_window]\ndays_before = 1\ndays_after = 9\n",
    }
    input_dir = write_files(tmp_path / "my gages", files)
    options = [
        "--series",
        input_dir,
        "--lists",
        input_dir,
        "--settings",
        input_dir / "study.toml",
        "--days-after",
        2,
    ]
    output_dir = run_command("events", tmp_path / "events", *options)
    assert read_lines(output_dir / "events/01/01_daily_qw.2019-02-10.csv")[1:] == [
        "2019-02-09 00:00:00,50.0,0.25,0.0,50",
        "2019-02-10 00:00:00,200.0,1.0,150.0,200",
    ]
    assert read_lines(output_dir / "events/01/01_inst_hw.2019-02-10.csv")[1:] == [
        "2019-02-10 06:00:00,4.0,1.0,0.0,4"
    ]
    assert [
        record["fault"] for record in read_json_records(output_dir / "rejected")
    ] == ["not_two_columns"]
    skip_reasons = sorted(
        record["status"] for record in read_json_records(output_dir / "skipped")
    )
    assert skip_reasons == ["no_data_on_date"] * 2 + ["no_series"] * 2


def test_cli_fails_fast_on_invalid_setting(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run_command(
            "winters", tmp_path, "--series", tmp_path, "--season-start", "13-01"
        )
    assert "MM-dd" in capsys.readouterr().err


def test_cli_lists_and_runs_registered_queries(spark, small_network, tmp_path, capsys):
    main(["list"])
    assert "major_gaps: The outages" in capsys.readouterr().out
    output_dir = run_command("query", tmp_path, "major_gaps", "--data", small_network)
    assert len(pq.read_table(output_dir / "major_gaps")) > 0
