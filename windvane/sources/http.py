"""Send a DataFrame of HTTP GET requests from the executors."""

import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from windvane.functions.responses import TOO_LARGE
from windvane.sources.service import MAX_PARTS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "requested_id": pa.string(),
        "http_status": pa.int32(),
        "fetch_error": pa.string(),
        "body": pa.string(),
    }
)


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Treats redirects as final responses, since following one could load the wrong station."""

    def redirect_request(self, *_args):
        return None


def open_url(request: urllib.request.Request, timeout: float):
    """Send one request with urllib, without following redirects."""
    return urllib.request.build_opener(_NoRedirectHandler).open(
        request, timeout=timeout
    )


def _build_encoded_path(request: dict) -> str:
    """Build the request path, percent-encoding the station id so it is always a single segment."""
    station_id = request["requested_id"]
    segment = urllib.parse.quote(station_id, safe="")
    if segment in (".", ".."):
        segment = segment.replace(".", "%2E")
    return request["request_path"].replace(
        f"/stations/{station_id}", f"/stations/{segment}", 1
    )


def _bisect_window(params: dict[str, str]) -> list[dict[str, str]]:
    """Split an inclusive time window in half, or return an empty list if it cannot be split."""
    if "start" not in params:
        return []
    start, end = (datetime.fromisoformat(params[name]) for name in ("start", "end"))
    midpoint = start + (end - start) // 2
    halves = (
        [(start, midpoint), (midpoint + timedelta(microseconds=1), end)]
        if start < end
        else []
    )
    return [
        {"start": lower.isoformat(), "end": upper.isoformat()}
        for lower, upper in halves
    ]


@dataclass(frozen=True)
class HttpTransport:
    """Calls a live service with at most ``connections`` concurrent requests.

    Override ``opener`` to add a proxy or credentials. A retried task resends its requests, which
    is safe because they are read-only.

    Spark cannot parse JSON larger than 128 MiB, so a window whose response exceeds
    ``max_body_bytes`` is bisected until every part fits, and each part becomes its own response.
    Parts are fetched oldest first, stopping at the first failure or after ``MAX_PARTS``, so the
    next load can resume from that point.
    """

    base_url: str
    connections: int = 16
    opener: Callable = open_url
    max_body_bytes: int = 32 << 20

    def send(self, requests: DataFrame) -> DataFrame:
        """Return the responses to the requests; see `windvane.sources.service.Transport`."""
        partitioned_requests = requests.repartition(self.connections, "requested_id")
        return partitioned_requests.mapInArrow(
            self._send_all, from_arrow_schema(_RESPONSE_ARROW_SCHEMA)
        )

    def _send_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield responses individually so a task holds only one body in memory at a time."""
        for batch in batches:
            for request in batch.to_pylist():
                for part_index, response in zip(
                    range(MAX_PARTS), self._answers(request)
                ):
                    response["requested_id"] = request["requested_id"]
                    response["response_id"] = request["request_number"] + part_index
                    yield pa.RecordBatch.from_pylist([response], _RESPONSE_ARROW_SCHEMA)

    def _answers(self, request: dict) -> Iterator[dict]:
        pending_windows = [dict(request["params"])]
        while pending_windows:
            params = pending_windows.pop()
            response = self._get(request, params)
            if response.get("fetch_error") == TOO_LARGE and (
                halves := _bisect_window(params)
            ):
                pending_windows += reversed(halves)
                continue
            yield response
            if "fetch_error" in response or response["http_status"] // 100 != 2:
                return

    def _get(self, request: dict, params: dict[str, str]) -> dict:
        url = self.base_url.rstrip("/") + _build_encoded_path(request)
        if params:
            url += "?" + urllib.parse.urlencode(params)
        http_request = urllib.request.Request(url, headers=dict(request["headers"]))
        try:
            try:
                response = self.opener(http_request, request["timeout_seconds"])
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                body = response.read(self.max_body_bytes + 1)
        except (OSError, HTTPException) as error:
            return {"fetch_error": f"{type(error).__name__}: {error}"}
        if len(body) > self.max_body_bytes:
            return {"http_status": response.status, "fetch_error": TOO_LARGE}
        return {
            "http_status": response.status,
            "body": body.decode("utf-8-sig", "replace"),
        }
