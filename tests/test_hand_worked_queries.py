"""End-to-end query tests on small synthetic inputs with hand-computed expected results.

The inputs cover edge cases: gaps of exactly 120 minutes, ties, 29 February, corrections to null, and the week boundary
at the start of Thursday, 2 January 2020. A later entry for the same timestamp supersedes an earlier one.
"""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    at,
    make_landed_rows,
    iso_date,
    make_response,
    make_response_body,
    collect_sorted_tuples,
    write_table,
)
from thawline.plans.registry import QUERIES
from thawline.sources.tables import SCHEMAS, STANDARD_KINDS

DAILY = "daily_qw"
FLOW = "inst_qw"
STAGE = "inst_hw"
LOADED_AT = "2024-01-01 00:00"


def make_entries(
    series_type: str,
    start: str,
    step_minutes: int,
    *raw_values: str | None,
    site: str = "A",
) -> list[tuple]:
    return [
        (site, series_type, at(start) + timedelta(minutes=i * step_minutes), value)
        for i, value in enumerate(raw_values)
    ]


def make_single_entry(series_type: str, ts: str, raw_value: str | None) -> list[tuple]:
    return make_entries(series_type, ts, 0, raw_value)


def make_daily_entries(
    start_date: str, *raw_values: str | None, site: str = "A"
) -> list[tuple]:
    return make_entries(DAILY, f"{start_date} 12:00", 1440, *raw_values, site=site)


def readings(*entry_groups: list[tuple], redelivered: int = 0) -> dict:
    rows = make_landed_rows(entry for group in entry_groups for entry in group)
    return {"gage_readings": rows + rows[:redelivered]}


def make_event_table(**dates_by_site: list[str]) -> dict:
    return {
        "breakup_lines": [
            (site, line_no, day)
            for site, days in dates_by_site.items()
            for line_no, day in enumerate(days, 1)
        ]
    }


def make_catalog_table(*rows: tuple) -> dict:
    return {
        "series_catalog": [
            (site, kind, start and iso_date(start), end and iso_date(end))
            for site, kind, start, end in rows
        ]
    }


VALID_BODY = make_response_body(
    [("2020-01-01T00:00:00", "-999999"), ("2020-01-01T00:15:00Z", "Ice")]
)
TWO_SENSORS = [
    {"value": [{"dateTime": "2020-02-29T23:00:00-05:00", "value": "-999999"}]},
    {
        "value": [{"dateTime": "soon", "value": "2", "qualifiers": ["e", "P"]}],
        "method": [{"methodID": 7}],
    },
]
EDGE_CASE_CSV = "# c\n\nDate,Discharge (cfs),Date & Time\nx,1,2020-02-29\nx,Ice,2020-02-29 00:00:00\r\nx,2,2021-02-29\nx\n"
EXCEEDANCES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# Query name -> (input tables, expected rows in ascending order).
CASES = {
    "download_request_plan": (
        make_catalog_table(
            ("A", DAILY, None, None),
            ("A", FLOW, "2020-01-01", "2020-12-31"),
            ("A", STAGE, None, "2019-01-01"),
        )
        | readings(
            make_single_entry(FLOW, "2020-02-29 23:00", None),
            make_single_entry(STAGE, "2020-01-01", "1"),
        ),
        [
            ("A", DAILY, "00060", "dv", "1932-10-01", "2025-02-28", True),
            ("A", FLOW, "00060", "iv", "2020-02-29", "2020-12-31", False),
        ],
    ),
    "response_validation": (
        {
            "service_responses": [
                *[make_response(1, VALID_BODY)] * 2,
                make_response(2, make_response_body([("2021-02-29T00:00:00", "1")])),
                make_response(3, VALID_BODY + '],"complete":true,"mark":0} junk'),
                make_response(4, VALID_BODY, http_status=500, param_cd="99999"),
                make_response(5, make_response_body()),
                make_response(6, "<html>", param_cd="99999"),
            ]
        },
        [
            (1, "A", "ok", 2, 0, 1),
            (2, "A", "bad_time", 1, 1, 0),
            (3, "A", "malformed", None, None, None),
            (4, "A", "http_error", None, None, None),
            (5, "A", "empty", 0, 0, 0),
            (6, "A", "unknown_series", None, None, None),
        ],
    ),
    "response_all_methods": (
        {
            "service_responses": [
                make_response(
                    1, json.dumps({"value": {"timeSeries": [{"values": TWO_SENSORS}]}})
                )
            ]
        },
        [
            (1, 1, 1, 1, "A", "00060", None, "2020-03-01 04:00", "-999999", [], False),
            (1, 1, 2, 1, "A", "00060", 7, None, "2", ["e", "P"], True),
        ],
    ),
    "reading_revision_history": (
        readings(
            make_entries(FLOW, "2020-01-01", 0, "1", "1", "3.5", None),
            make_entries(FLOW, "2020-01-02", 0, "2", "2"),
        ),
        [
            ("A", FLOW, "2020-01-01 00:00", 1, 1, "1", LOADED_AT, LOADED_AT, None),
            ("A", FLOW, "2020-01-01 00:00", 2, 3, "3.5", LOADED_AT, LOADED_AT, 2.5),
            ("A", FLOW, "2020-01-01 00:00", 3, 4, None, LOADED_AT, None, None),
        ],
    ),
    "catalog_range_extract": (
        make_catalog_table(("A", FLOW, "2020-02-29", "2020-02-29"))
        | readings(
            make_entries(FLOW, "2020-02-28 23:59", 1, "1", "Ice"),
            make_entries(FLOW, "2020-02-29 23:59", 1, "2", "3"),
        ),
        [
            ("A", FLOW, "2020-02-29 00:00", None, "Discharge (cfs)", "ft3/s"),
            ("A", FLOW, "2020-02-29 23:59", 2, "Discharge (cfs)", "ft3/s"),
        ],
    ),
    "catalog_coverage": (
        make_catalog_table(
            ("A", DAILY, "2020-02-27", "2020-03-01"), ("B", DAILY, None, None)
        )
        | readings(
            make_daily_entries("2020-02-29", "1", None, "3"),
            make_daily_entries("2020-01-01", "1", site="C"),
        ),
        [
            ("A", DAILY, "present", "2020-02-29", "2020-03-02", 2, 1, 50),
            ("B", DAILY, "missing", None, None, 0, 0, None),
            ("C", DAILY, "unlisted", "2020-01-01", "2020-01-01", 0, 1, None),
        ],
    ),
    "reading_defect_counts": (
        readings(
            make_entries(
                STAGE, "2023-12-01 23:00", 60, "1", "Ice", "-999999", "ice", "2"
            ),
            [
                *make_single_entry(STAGE, "2023-12-01 23:00", None),
                ("A", STAGE, None, "5"),
            ],
            redelivered=1,
        ),
        [("A", STAGE, 8, 1, 1, 1, 1, 1, 1, 2, 1)],
    ),
    "series_preview": (
        readings(
            make_daily_entries("2020-01-02", "4", "5", "6"),
            make_daily_entries("2019-12-30", " 1 ", None, "Ice"),
        ),
        [
            ("A", DAILY, 1, "2019-12-30 12:00", " 1 ", 1, 6),
            ("A", DAILY, 2, "2019-12-31 12:00", None, None, 6),
            ("A", DAILY, 3, "2020-01-01 12:00", "Ice", None, 6),
            ("A", DAILY, 4, "2020-01-02 12:00", "4", 4, 6),
            ("A", DAILY, 5, "2020-01-03 12:00", "5", 5, 6),
        ],
    ),
    "stuck_sensor_runs": (
        readings(
            make_entries(STAGE, "2020-01-01 18:00", 120, "1e3", *["1000"] * 13),
            make_single_entry(STAGE, "2020-01-02 08:00", None),
        ),
        [("A", STAGE, "2020-01-01 18:00", "2020-01-02 06:00", 7, 1000)],
    ),
    "spike_flags": (
        readings(
            make_entries(FLOW, "2020-01-01 20:00", 120, "10", "10", "21", "10", "10"),
            make_entries(
                FLOW, "2020-01-01 20:00", 120, "10", "10", "20", "10", "10", site="B"
            ),
            make_entries(
                FLOW, "2020-01-01 20:00", 121, "10", "10", "21", "10", "10", site="C"
            ),
        ),
        [("A", FLOW, "2020-01-02 00:00", 21, 10, 11)],
    ),
    "series_file_validation": (
        {
            "series_files": [
                ("a.csv", "A", FLOW, EDGE_CASE_CSV),
                ("b.csv", "B", FLOW, None),
            ]
        },
        [
            ("a.csv", "Date & Time", "Discharge (cfs)", True, 4, 1, 1, 1, 2),
            ("b.csv", None, None, False, 0, None, None, None, None),
        ],
    ),
    "approx_network_coverage": (
        readings(
            make_daily_entries("2020-02-28", "1", "Ice", "3"),
            make_daily_entries("2020-02-29", "2"),
            make_daily_entries("2020-02-29", "1", site="B"),
        ),
        [
            (DAILY, "2020-02", 2, 3, 1, "2020-02-28 12:00", "2020-02-29 12:00"),
            (DAILY, "2020-03", 1, 1, 0, "2020-03-01 12:00", "2020-03-01 12:00"),
            (DAILY, "all", 2, 4, 1, "2020-02-28 12:00", "2020-03-01 12:00"),
        ],
    ),
    "plot_downsample": (
        readings(
            make_entries(FLOW, "2020-01-01", 1, *"599146"),
            make_entries(FLOW, "2020-01-04 11:20", 600, "7", "-999999"),
        ),
        [
            ("A", FLOW, "2020-01-01 00:00", 0, 5),
            ("A", FLOW, "2020-01-01 00:01", 0, 9),
            ("A", FLOW, "2020-01-01 00:03", 0, 1),
            ("A", FLOW, "2020-01-01 00:05", 0, 6),
            ("A", FLOW, "2020-01-04 11:20", 499, 7),
        ],
    ),
    "daily_flow_merge": (
        readings(
            make_daily_entries("2020-01-01", "10", "Ice", "0"),
            make_entries(FLOW, "2020-01-01", 720, "10", "20", "4", "Ice", "3"),
        ),
        [
            ("A", "2020-01-01", 10, 15, 2, 1.5, 10, DAILY),
            ("A", "2020-01-02", None, 4, 1, None, 4, FLOW),
            ("A", "2020-01-03", 0, 3, 1, None, 0, DAILY),
        ],
    ),
    "stage_discharge_pairs": (
        readings(
            make_entries(FLOW, "2020-01-01 23:00", 122, "Ice", "8"),
            make_entries(STAGE, "2020-01-02 01:00", 1, *"123", "-999999"),
        ),
        [
            ("A", "2020-01-02 01:00", 1, "2020-01-01 23:00", None, True),
            ("A", "2020-01-02 01:01", 2, None, None, False),
            ("A", "2020-01-02 01:02", 3, "2020-01-02 01:02", 8, False),
        ],
    ),
    "daily_flow_bands": (
        readings(
            make_daily_entries("2012-02-29", "10"),
            make_daily_entries("2016-02-29", "20"),
            make_daily_entries("2020-02-29", "40"),
            make_daily_entries("2021-03-01", "0"),
        ),
        [
            ("A", "2012-02-29", 10, 3, "Min-P5", 50),
            ("A", "2016-02-29", 20, 3, "P25-Median", 100),
            ("A", "2020-02-29", 40, 3, "P95-Max", 200),
            ("A", "2021-03-01", 0, 1, "Min-P5", None),
        ],
    ),
    "flow_duration_curves": (
        readings(make_daily_entries("2020-03-30", "0", "100", "200", "Ice")),
        [
            *(("A", "all", percent, 200 - 2 * percent, 3) for percent in EXCEEDANCES),
            *(("A", "open", percent, 200, 1) for percent in EXCEEDANCES),
            *(("A", "winter", percent, 100 - percent, 2) for percent in EXCEEDANCES),
        ],
    ),
    "annual_peak_frequency": (
        readings(make_daily_entries("2019-10-30", *"9991"))
        | make_event_table(A=["2019-11-06"]),
        [
            ("A", DAILY, 2018, 2, "2019-10-30 12:00", 9, 1, 3, False),
            ("A", DAILY, 2019, 2, "2019-11-01 12:00", 9, 2, 1.5, True),
        ],
    ),
    "flood_frequency_fit": (
        readings(
            make_daily_entries("2017-11-01", *["10"] * 200),
            make_daily_entries("2018-11-01", *["30"] * 200),
            make_daily_entries("2019-11-01", *["99"] * 199),
        ),
        [
            ("A", return_period, 2, flow)
            for return_period, flow in {
                2: 17.68,
                5: 30.17,
                10: 38.45,
                25: 48.9,
                50: 56.66,
                100: 64.36,
            }.items()
        ],
    ),
    "basin_monthly_yield": (
        {
            "gage_sites": [
                (site, None, "X", area, None)
                for site, area in (("A", 10.0), ("B", 2.0), ("C", 0.0))
            ]
        }
        | readings(
            make_daily_entries("2020-02-28", "10", "30"),
            *(make_daily_entries("2020-02-29", "16", site=site) for site in "BC"),
        ),
        [("X", "2020-02", 2, 3, 4, 8)],
    ),
    "winter_gap_fill": (
        {
            "series_sidecars": [
                ("a.json", "A", FLOW, '{"sampling_interval_minutes": 60}')
            ]
        }
        | readings(
            make_entries(FLOW, "2020-01-01 23:00", 60, "10", "Ice", "20"),
            make_single_entry(FLOW, "2020-01-02 03:01", "30"),
        ),
        [("A", FLOW, "2020-01-02 00:00", 15, "2020-01-01 23:00", "2020-01-02 01:00")],
    ),
    "winter_inventory": (
        readings(
            make_daily_entries("2018-03-31", "Ice", "1"),
            make_single_entry(FLOW, "2020-03-31 23:00", None),
            make_entries(STAGE, "2019-01-01", 365 * 1440, "1", "1"),
        ),
        [
            ("A", 2017, "2017-2018", 1, 1, 0, 0, DAILY),
            ("A", 2019, "2019-2020", 2, 0, 1, 1, FLOW),
        ],
    ),
    "winter_hourly_table": (
        readings(
            make_entries(FLOW, "2020-01-01", 20, "10", "Ice", "20", None),
            make_entries(STAGE, "2020-01-01", 20, "1", "-999999", "2"),
            make_daily_entries("2020-01-01", "7"),
        ),
        [
            ("A", "2020-01-01 00:00", 15, 1.5, 2, 7, True),
            ("A", "2020-01-01 01:00", None, None, None, 7, False),
        ],
    ),
    "winter_envelope_departures": (
        readings(
            make_daily_entries("2019-01-01", "0", "0", "0", "50"),
            make_daily_entries("2020-01-01", "100", "100", "0", "100"),
        ),
        [("A", DAILY, 2018, 4, 0, 3, 0), ("A", DAILY, 2019, 4, 3, 0, 2)],
    ),
    "winter_low_flow": (
        readings(make_daily_entries("2020-03-23", "14", *"77777777", "0")),
        [("A", 2019, 3, "2020-03-24", 7)],
    ),
    "ice_spells": (
        readings(
            make_daily_entries("2019-12-30", "5", *["Ice"] * 5, "9"),
            make_daily_entries("2020-01-03", None),
        ),
        [
            ("A", DAILY, "2019-12-31 12:00", "2020-01-02 12:00", 3, 5, 9),
            ("A", DAILY, "2020-01-04 12:00", "2020-01-04 12:00", 1, 5, 9),
        ],
    ),
    "winter_ice_season": (
        readings(
            make_daily_entries("2020-02-28", "Ice", "Ice", "Ice", "ice"),
            make_daily_entries("2020-03-31", "Ice", "Ice"),
        ),
        [("A", 2019, 5, 4, "2020-02-28", "2020-03-31", 2, 3)],
    ),
    "breakup_event_metrics": (
        readings(
            make_entries(FLOW, "2020-03-10", 120, "10", "10", "50", "50", "25"),
            make_single_entry(FLOW, "2020-03-10 10:01", "20"),
        )
        | make_event_table(A=["2020-03-10"]),
        [("A", "2020-03-10", 50, 10, 2, 4, 20, (10 + 30 + 50 + 37.5) * 7200)],
    ),
    "breakup_composite_hydrograph": (
        readings(
            make_daily_entries("2019-03-10", "10", "5"),
            make_daily_entries("2020-03-10", "20", "2"),
        )
        | make_event_table(A=["2019-03-10", "2020-03-10"]),
        [("A", DAILY, 0, 2, 1, 1, 1, 1), ("A", DAILY, 24, 2, 0.3, 0.2, 0.3, 0.4)],
    ),
    "breakup_peak_comparison": (
        readings(
            make_daily_entries("2020-03-10", "40"),
            make_entries(FLOW, "2020-03-10 22:00", 120, "50", "60", "99"),
            make_entries(STAGE, "2020-03-10 21:00", 60, "4", "4"),
        )
        | make_event_table(A=["2020-03-10"]),
        [("A", "2020-03-10", 40, 60, 4, 1.5, 180)],
    ),
    "breakup_stage_frequency": (
        readings(
            *(
                make_single_entry(STAGE, day, "5")
                for day in ("2019-03-10", "2020-03-10", "2020-03-20")
            ),
            make_single_entry(STAGE, "2021-03-10", "-999999"),
        )
        | make_event_table(A=["2019-03-10", "2020-03-20", "2020-03-10", "2021-03-10"]),
        [
            ("A", 2018, "2019-03-10", 5, 1, 3, 0.25),
            ("A", 2019, "2020-03-10", 5, 2, 3, 0.5),
        ],
    ),
    "breakup_candidates": (
        readings(
            make_daily_entries("2020-02-26", *["Ice"] * 5, "7", *["Ice"] * 4, "8"),
            make_single_entry(FLOW, "2020-03-02", "9"),
        )
        | make_event_table(A=["2020-03-05", "2020-02-28"]),
        [("A", "2020-03-02", 5, 9, "2020-02-28")],
    ),
    "breakup_downstream_lag": (
        {"gage_sites": [(site, None, None, None, "B") for site in "AB"]}
        | readings(
            make_daily_entries("2020-03-10", "5"),
            make_daily_entries("2020-03-05", "5", site="B"),
            make_daily_entries("2020-03-15", "5", site="B"),
        )
        | make_event_table(A=["2020-03-10"], B=["2020-03-15", "2020-03-05"]),
        [("A", "2020-03-10", DAILY, "B", "2020-03-05", -120)],
    ),
    "stream_coverage_sessions": (
        readings(
            make_entries(STAGE, "2020-01-01 23:00", 120, "1", None),
            make_single_entry(STAGE, "2020-01-02 03:01", "1"),
        ),
        [
            ("A", STAGE, "2020-01-01 23:00", "2020-01-02 01:00", 2),
            ("A", STAGE, "2020-01-02 03:01", "2020-01-02 03:01", 1),
        ],
    ),
    "stream_winter_completeness": (
        readings(
            make_daily_entries("2020-02-28", *"123"),
            make_daily_entries("2020-03-01", None),
        ),
        [("A", DAILY, 2019, 152, 2, "2020-02-29 12:00", 1.32)],
    ),
    "stream_high_flow_alerts": (
        readings(
            make_daily_entries("2020-01-01", "0", "10"),
            make_entries(FLOW, "2020-01-05", 60, "10", "11", "12", "99"),
            make_single_entry(FLOW, "2020-01-05 03:00", None),
            make_single_entry(FLOW, "2020-02-01", "999"),
        ),
        [("A", "2020-01-05", 10, 2, "2020-01-05 01:00", 12)],
    ),
    "stream_ice_transitions": (
        readings(
            make_entries(FLOW, "2020-01-01 22:00", 60, "5", None, "Ice", "Ice"),
            make_single_entry(FLOW, "2021-01-01", "7"),
        ),
        [
            ("A", "2020-01-02 00:00", "ice_on", "2020-01-01 22:00", 5),
            ("A", "2021-01-01 00:00", "ice_off", "2020-01-02 01:00", 7),
        ],
    ),
    "stream_stage_under_ice": (
        readings(
            make_entries(STAGE, "2020-01-01", 60, "3", "2", "-999999", "9"),
            make_entries(FLOW, "2020-01-01", 60, *["Ice"] * 4),
            make_single_entry(FLOW, "2020-01-01 03:00", "1"),
        ),
        [("A", "2020-01-01", 2, 2, 3, 2)],
    ),
    "archive_reconciliation_job": (
        {
            "series_files": [
                (
                    "1.csv",
                    "A",
                    DAILY,
                    "Date,Discharge\n2020-01-01,7\n2020-01-02,5\n2020-01-03,\n2020-01-05,1\n",
                ),
                (
                    "2.csv",
                    "A",
                    DAILY,
                    "Date,Discharge\n2020-01-01 06:00:00,8\n2020-01-01,1e3\n",
                ),
                ("3.csv", "A", DAILY, "Date,Discharge\n2020-01-01,9\nsoon,9\n"),
                ("4.csv", "B", FLOW, "Date,Discharge\n"),
            ]
        }
        | readings(make_daily_entries("2020-01-01", "1000", "7.5", "Ice", "4")),
        [("A", DAILY, 3, 1, 2, 1, 1, 1, 2.5), ("B", FLOW, 1, 0, 0, 0, 0, 0, None)],
    ),
    "downloaded_events_job": (
        {
            "service_responses": [
                make_response(
                    1,
                    make_response_body([("2020-03-10T00:00:00", "8")]),
                    fetched_at=at("2024-02-01"),
                ),
                make_response(
                    2,
                    make_response_body(
                        [("2020-03-10T00:00:00", "99"), ("2020-03-15T00:00:00", "2")]
                    ),
                ),
                make_response(
                    3,
                    make_response_body(
                        [
                            ("2020-03-11T00:00:00", '1,0"0 é'),
                            ("2020-03-15T00:01:00", "1"),
                        ]
                    ),
                ),
            ]
        }
        | make_event_table(A=["2020-03-10", "2021-03-10"]),
        [
            ("A", FLOW, "2020-03-10", "2020-03-10 00:00", "8", 8, 1, 6),
            ("A", FLOW, "2020-03-10", "2020-03-11 00:00", '1,0"0 é', None, None, None),
            ("A", FLOW, "2020-03-10", "2020-03-15 00:00", "2", 2, 0.25, 0),
        ],
    ),
}


def as_written(value: object) -> object:
    if isinstance(value, datetime):
        return value.isoformat(" ", "minutes")
    if isinstance(value, date):
        return value.isoformat()
    return round(value, 2) if isinstance(value, float) else value


def answer(spark, folder: Path, name: str) -> list[tuple]:
    tables = {"series_kinds": STANDARD_KINDS} | CASES[name][0]
    for table_name in SCHEMAS:
        write_table(folder, table_name, tables.get(table_name, []))
    return [
        tuple(map(as_written, row))
        for row in collect_sorted_tuples(QUERIES[name](spark, str(folder)))
    ]


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each is too small to saturate the available cores."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(answer, spark, tmp_path_factory.mktemp(name), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == CASES[name][1]
