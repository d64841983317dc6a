"""A small gage network covering all known edge cases. All data, including the corrupted text, is synthetic.

Intervals fall exactly on each threshold and one microsecond above it. Series span DST transitions, the Unix epoch,
winter season boundaries and leap days. Keys and values contain characters that break file names and CSV fields.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import at, iso_date, make_response, make_response_body, write_table
from thawline.series import SERIES_TYPES
from thawline.sources.tables import STANDARD_KINDS

SITES = ["001", "002", "1", "_a b/ü.%41+", "A", "a", ""]
START_DATES = [
    "1969-12-27",
    "2019-10-29",
    "2020-02-26",
    "2020-03-06",
    "2020-03-28",
    "2021-03-12",
    "2022-12-29",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "ice",
    " Ice",
    "nan",
    "Infinity",
    "12d",
    "1,000",
    "1e999",
    "0x1p3",
    "٣",
    "5\n",
    "\t5",
    " 2 ",
    "1e3",
    "1000",
    "+4.",
    ".5",
    "-0.0",
    "0",
    "-3.5",
    "-999999",
    "-999999.0",
    "98765",
    "#x",
    'say "no"',
    "two\r\nlines",
    "back\\slash\\",
    '"',
]

_MICROSECOND = timedelta(microseconds=1)
_THRESHOLDS = [timedelta(hours=hours) for hours in (2, 3, 4, 12, 24, 72)]
_EDGE_CASE_INTERVALS = [
    _MICROSECOND,
    timedelta(seconds=1),
    timedelta(days=9),
    *_THRESHOLDS,
    *(threshold + _MICROSECOND for threshold in _THRESHOLDS),
]


def _generate_raw_values(rng: random.Random, count: int) -> list[str | None]:
    """Generate runs of random-walk, constant and "Ice" values, with occasional edge-case values mixed in."""
    values, level = [], rng.uniform(3, 40)
    while len(values) < count:
        run_type = rng.choice(["moving", "moving", "stuck", "ice"])
        for _ in range(rng.randint(1, 25)):
            level += rng.uniform(-1, 1) * (run_type == "moving")
            normal_value = "Ice" if run_type == "ice" else f"{level:.1f}"
            values.append(
                rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.06 else normal_value
            )
    return values[:count]


def _generate_logger_timestamps(rng: random.Random, start: datetime) -> list[datetime]:
    timestamps, interval = [start], timedelta(hours=1)
    for _ in range(150):
        if rng.random() < 0.05:
            interval = timedelta(minutes=rng.choice([7.5, 30, 60, 120]))
        if rng.random() < 0.06:
            timestamps.append(timestamps[-1] + rng.choice(_EDGE_CASE_INTERVALS))
        else:
            timestamps.append(timestamps[-1].replace(microsecond=0) + interval)
    return timestamps


def _generate_daily_timestamps(rng: random.Random, start: datetime) -> list[datetime]:
    noon_timestamps = [
        start + timedelta(days=day, hours=12)
        for day in range(-12, 25)
        if rng.random() < 0.96
    ]
    return noon_timestamps + [
        ts + timedelta(hours=rng.choice([-12, 5]))
        for ts in rng.sample(noon_timestamps, 2)
    ]


def _generate_series_entries(rng: random.Random) -> dict[tuple[str, str], list[tuple]]:
    """Generate (timestamp, raw value) pairs keyed by site and series type."""
    entries: dict[tuple[str, str], list[tuple]] = {}
    for site in SITES:
        for start in map(at, sorted(rng.sample(START_DATES, 4))):
            logger_timestamps = _generate_logger_timestamps(rng, start)
            for series_type in [
                *SERIES_TYPES,
                *(["Inst_QW", ""] if site == "002" else []),
            ]:
                timestamps = (
                    _generate_daily_timestamps(rng, start)
                    if series_type == "daily_qw"
                    else logger_timestamps
                )
                sampled = (
                    [ts for ts in timestamps if rng.random() < 0.97]
                    if rng.random() < 0.85
                    else []
                )
                entries.setdefault((site, series_type), []).extend(
                    zip(sampled, _generate_raw_values(rng, len(sampled)))
                )
    noon_timestamps = [
        at("2016-11-01 12:00") + timedelta(days=day) for day in range(1100)
    ]
    entries["long", "daily_qw"] = list(
        zip(noon_timestamps, _generate_raw_values(rng, len(noon_timestamps)))
    )
    entries["lone", "inst_qw"] = [(at("2020-03-31 00:15"), "5")]
    entries["untimed", "inst_hw"] = [(None, "5")]
    entries["slow start", "inst_qw"] = [
        (at(f"2020-{ts}"), "1") for ts in ("01-01", "02-01", "03-01", "03-01 01:00")
    ]
    return entries


def _generate_readings(rng: random.Random, entries: dict) -> list[tuple]:
    rows = [
        (*key, ts, value) for key, readings in entries.items() for ts, value in readings
    ]
    corrections = [
        (*row[:3], rng.choice([row[3], "Ice", "7", None]))
        for row in rng.choices(rows, k=1500)
    ]
    null_timestamp_rows = [(*row[:2], None, row[3]) for row in rng.sample(rows, 20)]
    rows += corrections + null_timestamp_rows
    rng.shuffle(rows)
    delays = [
        timedelta(days=1),
        timedelta(days=30),
        timedelta(days=30) + _MICROSECOND,
        timedelta(days=2000),
    ]
    ingested_rows = [
        (
            i * 3 - 50,
            *row,
            (row[2] or at("2020-01-01")) + rng.choices(delays, [90, 4, 4, 2])[0],
        )
        for i, row in enumerate(rows)
    ]
    return ingested_rows + rng.choices(ingested_rows, k=500) + [ingested_rows[0]] * 300


def _generate_responses(rng: random.Random, entries: dict) -> list[tuple]:
    request_params = {
        series_type: {"param_cd": code, "service": service}
        for series_type, code, service, _, _ in STANDARD_KINDS
    }
    rows = []
    for (site, series_type), readings in entries.items():
        for _ in range(3 if series_type in request_params and site in SITES else 0):
            start, utc_offset = rng.randrange(len(readings) + 1), rng.choice(
                ["", "Z", "-05:00", "+05:30"]
            )
            block = [
                (ts.isoformat() + utc_offset, value)
                for ts, value in readings[start : start + 200]
            ]
            body = make_response_body(
                block + [(ts, "9") for ts, _ in block[:2]], [("second sensor", "1")]
            )
            fetched_at = at(rng.choice(["2024-01-01", "2024-01-02"]))
            rows.append(
                make_response(
                    len(rows),
                    body,
                    site_no=site,
                    fetched_at=fetched_at,
                    **request_params[series_type],
                )
            )

    valid_body = make_response_body([("2020-01-01T00:00:00", "1")])
    invalid_timestamps = [
        None,
        "2020-02-30T00:00:00",
        "2020-01-01T24:00:00",
        "2020-01-01 00:00:00",
        "2020-01-01",
        "2020-01-01T00:00",
    ]
    block_with_metadata = {
        "method": [{"methodID": 7}],
        "value": [{"dateTime": "2020-01-01T00:00:00.5Z", "qualifiers": ["P", "e"]}],
    }
    bodies = [
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html>",
        valid_body[:-3],
        valid_body + "}",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"value": {"timeSeries": {}}}',
        '{"value": {"timeSeries": []}}',
        make_response_body(),
        make_response_body([]),
        f"\n{valid_body}\n",
        json.dumps(
            {
                "value": {
                    "timeSeries": [
                        {},
                        {"values": [block_with_metadata]},
                        {"values": [block_with_metadata, block_with_metadata]},
                    ]
                }
            }
        ),
        make_response_body([("2020-01-01T00:00:00", "1")] * 3),
        *(
            make_response_body([("2020-01-01T00:00:00", "1"), (ts, "2")])
            for ts in invalid_timestamps
        ),
    ]
    rows += [make_response(1000 + i, body) for i, body in enumerate(bodies)]
    overrides = [
        {"http_status": None},
        {"http_status": 503},
        {"param_cd": "00010"},
        {"service": "IV"},
    ]
    rows += [
        make_response(2000 + i, valid_body, **override)
        for i, override in enumerate(overrides)
    ]
    return rows + rng.sample(rows, 10)


def _generate_series_files(rng: random.Random, entries: dict) -> list[tuple]:
    layouts = [
        ("# Gage, Date\n\n# more\n{name},Date & Time,gap", "{text},{time},15"),
        ("Date & Time,{name}", "{time},{text}"),
        ("Review Date,Discharge Date,{name},Date & Time", "2001-01-01,x,{text},{time}"),
        ("{name},Date & Time,gap", "{text},{time}"),
        ("Discharge,Date", "{text},{time:.10}"),
    ]
    trailers = [
        "",
        "\n",
        "\n\n  \n5,\n",
        "\n{last}",
        "\n# late,remark,or,two",
        "\n{bad}",
        "\nshort",
    ]
    files = []
    for i, ((site, series_type), readings) in enumerate(entries.items()):
        header, row_template = layouts[i % len(layouts)]
        values_by_second = {
            str(ts)[:19]: value
            for ts, value in readings
            if ts and not set(value or "") & set(",\n")
        }
        lines = [
            row_template.format(text=value or "", time=ts)
            for ts, value in values_by_second.items()
        ]
        value_column = (
            "Gage Height (ft)" if series_type == "inst_hw" else "Discharge (cfs)"
        )
        trailer = trailers[i % len(trailers)].format(
            last="".join(lines[-1:]), bad=row_template.format(text=1, time="2021-02-29")
        )
        body = (
            rng.choice(["\n", "\r\n"]).join([header.format(name=value_column), *lines])
            + trailer
        )
        files.append((f"{i}.csv", site, series_type, body))
    minimal_bodies = [
        None,
        "",
        "# only a remark",
        "Discharge (cfs),Date & Time",
        "discharge,date\n1,2020-01-01",
    ]
    return files + [
        (f"bare{i}.csv", f"bare{i}", "daily_qw", body)
        for i, body in enumerate(minimal_bodies)
    ]


def _generate_plain_exports(rng: random.Random, entries: dict) -> list[tuple]:
    files = []
    for i, ((site, series_type), readings) in enumerate(entries.items()):
        utc_offset = rng.choice(["", "-05:00"])
        lines = [
            f"{str(ts)[:19]}{utc_offset},{value or ''}"
            for ts, value in readings + readings[:30]
        ]
        lines += ["", "battery,3", "2020-03-08", "2020-03-08,1,extra", "2020-02-30,4"]
        header = rng.choices(
            ["when,what", "2020-03-08,99999", "a,b,c", "", "one"], [12, 2, 1, 1, 1]
        )[0]
        files.append(
            (
                f"{i}.csv",
                site,
                series_type,
                rng.choice(["\n", "\r\n"]).join([header, *lines]),
            )
        )
    return [
        *files,
        ("null.csv", "null", "inst_qw", None),
        ("zero.csv", "zero", "daily_qw", "a,b\n2020-03-08,0"),
    ]


def _generate_sidecars(rng: random.Random, entries: dict) -> list[tuple]:
    declared_intervals = [
        "30",
        "60.0",
        "7.5",
        "22.5",
        "2160",
        "1e6",
        "0",
        "-5",
        "null",
        '"60"',
        "NaN",
        "60} trailing",
    ]
    bodies = [
        None,
        "{}",
        '{"sampling_interval_minutes": 60',
        *(
            f'{{"sampling_interval_minutes": {interval}}}'
            for interval in declared_intervals
        ),
    ]
    return [
        (f"{i}.json", *key, rng.choice(bodies))
        for i, key in enumerate(entries)
        if i % 7
    ]


def _generate_breakup_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        None,
        "",
        " \t",
        "# a, b",
        "2018",
        "2019-02-30",
        "03/04/2019",
        "2020-03-08 jam",
        "2020-3-8",
        "0000-01-01",
    ]
    lines = []
    for site in [*SITES, "zero", "no readings"]:
        dates = [
            str(iso_date(start) + timedelta(days=rng.randint(-1, 6)))
            for start in START_DATES
            for _ in range(2)
        ]
        texts = [*dates, " 2020-03-08\r", "\t2020-03-08\n", *rng.sample(edge_cases, 5)]
        rng.shuffle(texts)
        lines += [
            (site, line_number, text) for line_number, text in enumerate(texts, 1)
        ]
    return lines


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    entries = _generate_series_entries(rng)
    date_bounds = [
        None,
        iso_date("2019-11-01"),
        iso_date("2020-03-08"),
        iso_date("2021-03-14"),
    ]
    downstream_sites = ["002", "1", "002", "001", "A", "unknown", "001"]
    areas = [10.0, 2.5, 0.0, float("nan"), float("inf"), None, 7.0]
    return {
        "gage_readings": _generate_readings(rng, entries),
        "service_responses": _generate_responses(rng, entries),
        "series_files": _generate_series_files(rng, entries),
        "series_sidecars": _generate_sidecars(rng, entries),
        "plain_exports": _generate_plain_exports(rng, entries),
        "breakup_lines": _generate_breakup_lines(rng),
        "series_catalog": [
            (*key, *rng.choices(date_bounds, k=2))
            for key in [*list(entries)[2:], ("absent", "inst_hw")]
        ],
        "gage_sites": [
            (site, None, "B", area, downstream)
            for site, area, downstream in zip(SITES, areas, downstream_sites)
        ],
        "series_kinds": STANDARD_KINDS,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for name, rows in generate_edge_case_tables(seed).items():
        write_table(output_dir, name, rows)
