"""Download series from the water-data service and write the raw responses to the landing table."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thawline.sinks.locations import Location
from thawline.sinks.scratch import materialize, scratch_folder
from thawline.sources.responses import HTTP_OK, is_readable
from thawline.sources.service import (
    REQUEST_KEY,
    Transport,
    http_get,
    replay_requests,
    send_requests,
)
from thawline.sources.tables import SCHEMAS, table_path

logger = logging.getLogger(__name__)

# Transient client errors: Request Timeout and Too Many Requests.
_RETRYABLE_CLIENT_ERRORS = (408, 429)


@dataclass(frozen=True)
class Pace:
    """Concurrency, retry and batch settings. Responses are written after each batch to limit data loss on a crash."""

    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 30.0
    requests_per_wave: int = 20_000


def _backfill_is_readable(responses: DataFrame) -> DataFrame:
    """Compute ``is_readable`` where null. This job stores it, so resuming only reads externally loaded bodies."""
    has_flag = F.col("is_readable").isNotNull()
    return responses.filter(has_flag).unionByName(
        responses.filter(~has_flag).withColumn("is_readable", is_readable())
    )


def _is_permanent_client_error() -> Column:
    status = F.col("http_status")
    return status.between(400, 499) & ~status.isin(*_RETRYABLE_CLIENT_ERRORS)


def _get_request_progress(requests: DataFrame, responses: DataFrame) -> DataFrame:
    attempt_summary = (
        _backfill_is_readable(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.bool_or((F.col("http_status") == HTTP_OK) & F.col("is_readable")).alias(
                "fetched"
            ),
            F.bool_or(_is_permanent_client_error()).alias("refused"),
        )
    )
    outcome = (
        F.when(F.col("fetched"), "fetched")
        .when(F.col("refused"), "refused")
        .otherwise("pending")
    )
    return requests.join(attempt_summary, REQUEST_KEY, "left").select(
        *requests.columns,
        F.coalesce("n_attempts", F.lit(0)).alias("n_attempts"),
        outcome.alias("outcome"),
    )


def _assign_response_ids(pending: DataFrame, last_id: int) -> DataFrame:
    response_id = F.monotonically_increasing_id() + last_id + 1
    return pending.select(
        response_id.alias("response_id"),
        *REQUEST_KEY,
        (F.col("n_attempts") + 1).alias("attempt_no"),
    )


def _split_into_batches(df: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Hash-partition rows by request key and write them once, so each batch reads only its own partition."""
    folder = Location(df.sparkSession, scratch_folder(df.sparkSession, "waves"))
    batched = df.withColumn("wave", F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(n_batches)))
    batched.hint("rebalance", "wave").write.partitionBy("wave").parquet(folder.path)
    return (
        folder.spark.read.schema(df.schema).parquet((folder / name).path)
        for name in folder.names("wave=*")
    )


def _with_is_readable(responses: DataFrame) -> DataFrame:
    return responses.withColumn("is_readable", is_readable().eqNullSafe(True))


def _fetch(
    requests: DataFrame,
    landing_dir: str,
    config: Pace,
    fetch_batches: Callable[[DataFrame, int], Iterator[DataFrame]],
) -> DataFrame:
    """Fetch pending requests with retries and return the progress of each request.

    ``fetch_batches`` takes requests with response IDs and a batch count, and yields responses with ``is_readable`` set.
    """
    spark = requests.sparkSession
    landing_path = table_path(landing_dir, "service_responses")
    Location(spark, landing_path).make_folder()

    def read_responses() -> DataFrame:
        return spark.read.schema(
            f"{SCHEMAS['service_responses']}, is_readable boolean"
        ).parquet(landing_path)

    for attempt in range(config.attempts):
        existing = read_responses()
        pending = materialize(
            _get_request_progress(requests, existing).filter(
                F.col("outcome") == "pending"
            ),
            "pending-requests",
        )
        n_pending = pending.count()
        if n_pending == 0:
            break
        logger.info("attempt %d: %d requests to send", attempt + 1, n_pending)
        if attempt:
            time.sleep(config.first_pause_seconds * 2 ** (attempt - 1))
        last_id = existing.agg(F.max("response_id")).first()[0] or 0
        for batch in fetch_batches(
            _assign_response_ids(pending, last_id),
            math.ceil(n_pending / config.requests_per_wave),
        ):
            batch.select(*existing.columns).write.parquet(landing_path, mode="append")
    return _get_request_progress(requests, read_responses())


def fetch_responses(
    requests: DataFrame,
    service_url: str,
    landing_dir: str,
    config: Pace | None = None,
    transport: Transport = http_get,
) -> DataFrame:
    """Send pending requests and append the responses to ``<landing_dir>/service_responses.parquet``.

    The landing table is the only record of progress, so a new call resumes where the last one stopped. Missing
    responses, server errors and truncated bodies are retried with exponential backoff. Returns each request with its
    ``n_attempts`` and ``outcome``: ``fetched``, ``refused`` (permanent client error) or ``pending``.
    """
    config = config or Pace()

    def fetch_batches(pending: DataFrame, n_batches: int) -> Iterator[DataFrame]:
        return (
            _with_is_readable(
                send_requests(batch, service_url, transport, config.connections)
            )
            for batch in _split_into_batches(pending, n_batches)
        )

    return _fetch(requests, landing_dir, config, fetch_batches)


def replay_responses(
    requests: DataFrame, recording: DataFrame, landing_dir: str, attempts: int = 3
) -> DataFrame:
    """Like ``fetch_responses``, but replay recorded responses from ``service_attempts`` without backoff.

    Responses are looked up before batching, so the recording is read only once per attempt.
    """
    config = Pace(attempts=attempts, first_pause_seconds=0)
    return _fetch(
        requests,
        landing_dir,
        config,
        lambda pending, n: _split_into_batches(
            _with_is_readable(replay_requests(pending, recording)), n
        ),
    )
