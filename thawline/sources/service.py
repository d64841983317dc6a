"""Send requests to the water-data service from the executors."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_KEY = ["site_no", "param_cd", "service", "start_date", "end_date"]

Transport = Callable[[str], tuple[int | None, str | None]]

_TIMEOUT_SECONDS = 300
_RESPONSE_DDL = "fetched_at timestamp_ntz, http_status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {"fetched_at": pa.timestamp("us"), "http_status": pa.int32(), "body": pa.string()}
)


def build_request_url(service_url: str, request: Mapping[str, object]) -> str:
    # Query parameter names are defined by the service's API.
    query = {
        "format": "json",
        "sites": request["site_no"],
        "parameterCd": request["param_cd"],
        "startDT": request["start_date"],
        "endDT": request["end_date"],
    }
    return f"{service_url.rstrip('/')}/{quote(str(request['service']), safe='')}/?{urlencode(query)}"


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the response status and body, even for HTTP errors, or ``(None, None)`` on a transport failure."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


def send_requests(
    requests: DataFrame, service_url: str, transport: Transport, max_connections: int
) -> DataFrame:
    """Send requests, at most ``max_connections`` at a time, and add ``fetched_at``, ``http_status`` and ``body``.

    Every action on the result resends the requests, so write it once and read it back.
    """

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, request in enumerate(batch.to_pylist()):
                status, body = transport(build_request_url(service_url, request))
                now = datetime.now(UTC).replace(tzinfo=None)
                response = pa.record_batch(
                    [[now], [status], [body]], schema=_RESPONSE_ARROW_SCHEMA
                )
                columns = [*batch.slice(index, 1).columns, *response.columns]
                yield pa.record_batch(
                    columns, names=[*batch.column_names, *response.column_names]
                )

    partitioned = requests.repartition(max_connections, *REQUEST_KEY)
    return partitioned.mapInArrow(
        fetch_responses, f"{partitioned.schema.toDDL()}, {_RESPONSE_DDL}"
    )


def replay_requests(requests: DataFrame, recording: DataFrame) -> DataFrame:
    """Like ``send_requests``, but look up recorded responses by request key and ``attempt_no``.

    Unmatched requests get a null status and body.
    """
    join_keys = [*REQUEST_KEY, "attempt_no"]
    now = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    # Force a sort-merge join: bodies compress so well that Spark would underestimate a large recording and broadcast it.
    responses = requests.join(recording.hint("merge"), join_keys, "left")
    return responses.dropDuplicates(requests.columns).withColumn("fetched_at", now)
