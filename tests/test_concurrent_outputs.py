import threading

import pytest

from thawline.sinks.concurrent import run_concurrently
from thawline.sinks.versions import resolve_current_path, publishing


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(3, timeout=30)

    def count(n: int) -> int:
        barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(
        spark, lambda: count(30), lambda: count(0), lambda: count(7)
    ) == [30, 0, 7]


def test_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    property_set = threading.Event()

    def set_property() -> None:
        sc.setLocalProperty("owner", "step")
        property_set.set()

    sc.setLocalProperty("owner", "caller")
    try:
        _, observed_owner = run_concurrently(
            spark,
            set_property,
            lambda: property_set.wait(30) and sc.getLocalProperty("owner"),
        )
        assert (observed_owner, sc.getLocalProperty("owner")) == ("caller", "caller")
    finally:
        sc.setLocalProperty("owner", None)


def test_failure_waits_for_other_steps_and_skips_publishing(spark, tmp_path):
    def fail() -> None:
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"), publishing(
        spark, str(tmp_path)
    ) as version_path:
        run_concurrently(
            spark, fail, lambda: spark.range(5).write.parquet(f"{version_path}/rows")
        )
    assert (tmp_path / "v000001" / "rows" / "_SUCCESS").exists()
    with pytest.raises(FileNotFoundError):
        resolve_current_path(spark, str(tmp_path))
