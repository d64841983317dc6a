"""Concurrent writes for jobs with multiple outputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order.

    This lets one job use the cores left idle by another job's stragglers. Each step inherits the caller's job group
    and tags. All steps finish before any error is raised, so no writes are still in flight when a job is retried.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
