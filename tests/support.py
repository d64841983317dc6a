"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thawline.operators.readings import get_current_readings
from thawline.plans.specifications import expand_shared_sql
from thawline.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or a table name."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_table(
    data_dir: Path, name: str, rows: Iterable[tuple], part: str = "part-0"
) -> None:
    """Write rows as one Parquet part file of the named table under ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_dir / f"{part}.parquet")


def make_landed_rows(entries: Iterable[tuple], first_id: int = 1) -> list[tuple]:
    """Build landing table rows from ``(site, series type, timestamp, text)``, with sequential IDs in input order."""
    return [
        (
            row_id,
            site,
            series_type,
            at(ts) if isinstance(ts, str) else ts,
            text,
            at("2024-01-01"),
        )
        for row_id, (site, series_type, ts, text) in enumerate(entries, first_id)
    ]


def series(
    spark: SparkSession, series_type: str, entries: Iterable[tuple]
) -> DataFrame:
    """Build the current readings for one series at site ``A`` from ``(timestamp, text)`` pairs."""
    rows = make_landed_rows(("A", series_type, ts, text) for ts, text in entries)
    return get_current_readings(make_df(spark, rows, "gage_readings"))


def make_response_body(*blocks: list[tuple]) -> str:
    """Build a JSON API response body with one time series from blocks of ``(timestamp, value)`` pairs."""
    values = [
        {"value": [{"dateTime": ts, "value": value} for ts, value in block]}
        for block in blocks
    ]
    return json.dumps({"value": {"timeSeries": [{"values": values}]}})


def make_response(response_id: int, body: str | None, **overrides: object) -> tuple:
    """Build a landed response row for instantaneous discharge at site ``A``; ``overrides`` replace the defaults."""
    defaults = {
        "site_no": "A",
        "param_cd": "00060",
        "service": "iv",
        "start_date": iso_date("2020-01-01"),
        "end_date": iso_date("2020-12-31"),
        "fetched_at": at("2024-01-01"),
        "http_status": 200,
    }
    return (response_id, *{**defaults, **overrides}.values(), body)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).execute(expand_shared_sql(sql)).fetchall()


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first mismatch, ignoring row order and floating-point noise; return "" if the tables match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows instead of {len(expected)}"
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if field in flat_fields and left.type != right.type:
            return f"{field.name} is {left.type} instead of {right.type}"
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())],
                dtype=bool,
            )
        if not matches.all():
            row_index = int(np.argmin(matches))
            actual_row = actual.slice(row_index, 1).to_pylist()
            expected_row = expected.slice(row_index, 1).to_pylist()
            return f"{(~matches).sum()} rows differ in {field.name}, such as {actual_row} instead of {expected_row}"
    return ""
