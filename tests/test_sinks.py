"""Tests for publishing, upserts, scratch folders and named documents."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted_tuples
from thawline.sinks.documents import write_documents
from thawline.sinks.scratch import scratch_folder
from thawline.sinks.upsert import (
    MAX_VERSIONS_PER_PARTITION,
    UpsertTable,
    partition_by_period,
)
from thawline.sinks.versions import resolve_current_path, publishing
from thawline.sources.folders import read_series_folder, unpack_files

SCHEMA = "key string, value int"


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    folder = str(tmp_path)
    assert resolve_current_path(spark, folder) == folder
    with pytest.raises(ZeroDivisionError), publishing(spark, folder):
        raise ZeroDivisionError
    with pytest.raises(FileNotFoundError):
        resolve_current_path(spark, folder)
    with publishing(spark, folder) as first_version:
        pass
    with publishing(spark, folder) as second_version:
        assert resolve_current_path(spark, folder) == first_version
    assert resolve_current_path(spark, folder) == second_version


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA))
    steps = [
        ([("a", 5)], ["b"], [("a", 5), ("c", 4)]),
        ([("b", 6), ("d", 7)], ["a"], [("b", 6), ("c", 4), ("d", 7)]),
        ([("b", 6), ("d", 7)], ["a"], [("b", 6), ("c", 4), ("d", 7)]),
        ([("d", None)], ["c", "d"], [("b", 6), ("d", None)]),
        ([], ["b", "d"], []),
    ]
    for rows, delete_keys, expected in steps:
        table.upsert(
            make_df(spark, rows, SCHEMA),
            make_df(spark, [(key,) for key in delete_keys], "key string"),
        )
        assert collect_sorted_tuples(table.read()) == expected


def test_upsert_does_not_read_or_write_unaffected_partitions(
    spark, tmp_path, as_if_huge
):
    table = UpsertTable(
        spark, str(tmp_path), ["week"], partition_by_period(F.col("week"))
    )
    table.overwrite(
        spark.range(156).select(F.col("id").alias("week"), F.lit(0).alias("value"))
    )
    # Corrupt the other partitions during the upsert so that any scan of them fails.
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("v000001/rows/part=[02]/*.parquet")
    }
    for path in unaffected_files:
        path.write_bytes(b"corrupted")
    table.upsert(make_df(spark, [(60, 7)], "week bigint, value int"))
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) == 2 and [
        path.name for path in tmp_path.glob("v000002/rows/part=*")
    ] == ["part=1"]
    assert collect_sorted_tuples(table.read()) == [
        (week, 7 * (week == 60)) for week in range(156)
    ]


@pytest.mark.parametrize(
    "write, most_files",
    [(UpsertTable.upsert, 1), (UpsertTable.append, MAX_VERSIONS_PER_PARTITION)],
)
def test_input_file_count_stays_bounded_across_batches(
    spark, tmp_path, write, most_files
):
    table = UpsertTable(spark, str(tmp_path), ["id"], partition_by_period(F.col("id")))
    for week in range(20):
        write(table, spark.range(week, week + 1, numPartitions=1))
        assert len(table.read().inputFiles()) <= most_files
    assert collect_sorted_tuples(table.read()) == [(week,) for week in range(20)]


def test_failed_upsert_preserves_existing_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(make_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(PySparkException):
        table.upsert(
            table.read().withColumn("value", F.raise_error("lost").cast("int"))
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, [("b", 2)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")


def test_documents_are_complete_and_ordered_across_batches_and_reruns(
    spark, tmp_path, as_if_huge
):
    df = spark.range(100).select(
        (F.col("id") % 3).alias("key"), (99 - F.col("id")).alias("number")
    )
    for _ in range(2):
        write_documents(
            df,
            str(tmp_path),
            "{key}.txt",
            F.format_string("%d é ", "number"),
            ["number"],
            head="{key}: ",
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "0.txt",
        "1.txt",
        "2.txt",
    ]
    assert (tmp_path / "0.txt").read_text("utf-8") == "0: " + "".join(
        f"{number} é " for number in range(0, 100, 3)
    )


def test_keys_round_trip_through_file_names_without_path_traversal(spark, tmp_path):
    keys = ["007", "../up", "_hidden", ".", "", "A", "a", "a_b", "%41+ ü", "x=1", "{*}"]
    file_rows = [
        (str(index), key, key, f"body {index}") for index, key in enumerate(keys)
    ]
    unpack_files(make_df(spark, file_rows, "series_files"), str(tmp_path / "my files"))
    assert [path.name for path in tmp_path.iterdir()] == ["my files"]
    result_df = read_series_folder(spark, str(tmp_path / "my files"))
    assert collect_sorted_tuples(result_df, "site_no", "series_type", "body") == sorted(
        row[1:] for row in file_rows
    )
