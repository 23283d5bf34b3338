"""The observation service: its two endpoints, and the ways of getting their answers.

Requests and answers are tables, so a load asks for any number of stations at once. A failed
request is a row like any other.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    current_timestamp,
    format_string,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    when,
    xxhash64,
)

from windvane.functions.clock import format_instant, timestamp_lit, now
from windvane.functions.responses import NOT_FOUND
from windvane.operators.keyed import prefilter_by_keys
from windvane.schemas import RESPONSES_SCHEMA
from windvane.sources.runs import RunFolder

# How long to wait for each endpoint, in seconds.
TIMEOUTS = {"observations": 30, "station": 10}
DEFAULT_USER_AGENT = "windvane"

# One request can be answered in this many parts.
MAX_PARTS = 256

_REQUEST_NUMBER_EPOCH = datetime(2024, 1, 1, tzinfo=UTC)
_NUMBERING_BUCKETS = 256


def _generate_request_number() -> Column:
    """Numbers that grow from run to run with the clock, and within a run depend on the ids alone.

    Each second has room for 16 million ids. They are ranked in lanes, so that no task ranks all.
    """
    lane = pmod(xxhash64("requested_id"), _NUMBERING_BUCKETS)
    rank = (
        row_number().over(Window.partitionBy(lane).orderBy("requested_id")).cast("long")
    )
    seconds = int((now() - _REQUEST_NUMBER_EPOCH).total_seconds())
    return (seconds << 32) + (rank * _NUMBERING_BUCKETS + lane) * MAX_PARTS


class Transport(Protocol):
    """Something that answers requests."""

    def send(self, requests: DataFrame) -> DataFrame:
        """At least one answer per request, with the columns of `RESPONSES` but ``fetched_at``.

        A request has ``endpoint``, ``requested_id``, ``request_path``, the maps ``params`` and
        ``headers``, ``timeout_seconds``, and a ``request_number`` from which its answers can be
        numbered. The status is null if the service was not reached.
        """


class Feed(Protocol):
    """Where a load gets its responses from. Both methods return stored rows of `RESPONSES`."""

    def observations(self, windows: DataFrame, run: RunFolder) -> DataFrame:
        """Responses for each ``requested_id`` and its window. A load ignores any for other ids."""

    def stations(self, ids: DataFrame, run: RunFolder) -> DataFrame:
        """At most one station response for each ``requested_id``."""


def get_latest_responses(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """The highest-numbered response of each given id. Other bodies are sifted out unshuffled."""
    chosen = (
        responses.groupBy("requested_id")
        .agg(F.max("response_id").alias("response_id"))
        .join(ids, "requested_id", "left_semi")
        .select("response_id")
    )
    return prefilter_by_keys(responses, chosen, "response_id").join(
        chosen, "response_id", "left_semi"
    )


@dataclass(frozen=True)
class RecordedTransport:
    """Stands in for the network: answers with an id's latest recorded response, or with 404.

    Answers keep their recorded numbers. With a clock, only those fetched by then exist.
    """

    observation_responses: DataFrame
    station_responses: DataFrame
    clock: Callable[[], datetime] | None = None

    def send(self, requests: DataFrame) -> DataFrame:
        """One answer per request; see `Transport`."""
        observations = self._answer(
            requests, "observations", self.observation_responses
        )
        return observations.unionByName(
            self._answer(requests, "station", self.station_responses)
        )

    def _answer(
        self, requests: DataFrame, endpoint: str, recorded: DataFrame
    ) -> DataFrame:
        if self.clock:
            recorded = recorded.filter(col("fetched_at") <= timestamp_lit(self.clock()))
        asked = requests.filter(col("endpoint") == endpoint)
        status = when(col("response_id").isNull(), NOT_FOUND).otherwise(
            col("http_status")
        )
        # Compressed bodies look far smaller than they are, and must not be broadcast.
        answers = get_latest_responses(recorded, asked).hint("merge")
        return asked.join(answers, "requested_id", "left").select(
            coalesce("response_id", "request_number").alias("response_id"),
            "requested_id",
            status.alias("http_status"),
            "fetch_error",
            "body",
        )


@dataclass(frozen=True)
class Service:
    """A `Feed` that asks through a transport, once per id, and lands every answer in the run."""

    transport: Transport
    user_agent: str = DEFAULT_USER_AGENT

    def observation_requests(self, windows: DataFrame) -> DataFrame:
        """The request for each id's readings between ``window_start`` and ``window_end``."""
        path = format_string("/stations/%s/observations", "requested_id")
        params = map_from_arrays(
            lit(["start", "end"]),
            array(format_instant("window_start"), format_instant("window_end")),
        )
        return self._requests(windows, "observations", path, params)

    def station_requests(self, ids: DataFrame) -> DataFrame:
        """The request for each id's station document."""
        path = format_string("/stations/%s", "requested_id")
        return self._requests(
            ids, "station", path, create_map().cast("map<string, string>")
        )

    def observations(self, windows: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        return self._ask(
            self.observation_requests(windows), run, "observation_responses"
        )

    def stations(self, ids: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        return self._ask(self.station_requests(ids), run, "station_responses")

    def _requests(
        self, ids: DataFrame, endpoint: str, path: Column, params: Column
    ) -> DataFrame:
        return ids.select(
            lit(endpoint).alias("endpoint"),
            "requested_id",
            path.alias("request_path"),
            params.alias("params"),
            create_map(lit("User-Agent"), lit(self.user_agent)).alias("headers"),
            lit(TIMEOUTS[endpoint]).alias("timeout_seconds"),
            _generate_request_number().alias("request_number"),
        )

    def _ask(self, requests: DataFrame, run: RunFolder, step: str) -> DataFrame:
        """Answers are landed before they are read, or every later action would ask again."""
        answers = self.transport.send(requests).withColumn(
            "fetched_at", current_timestamp()
        )
        return run.pin(step, lambda: answers.select(*RESPONSES_SCHEMA.names))


@dataclass(frozen=True)
class LandedFeed:
    """A `Feed` of responses that a poller has landed already, possibly many for one id."""

    observation_responses: DataFrame
    station_responses: DataFrame

    def requested_ids(self) -> DataFrame:
        """Every id that has been polled."""
        return self.observation_responses.select("requested_id").distinct()

    def observations(self, windows: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        return self.observation_responses

    def stations(self, ids: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        return get_latest_responses(self.station_responses, ids)
