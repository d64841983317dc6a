"""Helpers and small synthetic corpora for testing the corpus operators."""

import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "nul\x00byte \u00a0 ÀÉ 雪解け 🌊",
    "x" * 70_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "size",
    "block",
    "salt",
    "key",
    "row",
    "rank",
    "score",
    "start",
    "host",
    "part",
    "n_words",
    "component_id",
]


def sample_data_dir(scale_factor: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from rows, adding columns whose names collide with the operators' internal columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def index_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def prose(
    rng: random.Random,
    n_words: int,
    syllables: str = "ka lo mi ren tu sa vel dor in po ash ule",
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def assert_equals_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
