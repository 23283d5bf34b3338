"""Periodic polling of the service, scheduled by a Structured Streaming trigger."""

import logging
import threading
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windvane.functions import clock
from windvane.loading.incremental import load_requests
from windvane.schemas import STATION_COL
from windvane.session import run_concurrently
from windvane.sources.landing import LandingFolder
from windvane.sources.service import Feed
from windvane.sources.store import Store
from windvane.streaming.job import StreamJob

logger = logging.getLogger(__name__)

# Default schedule: every hour, with one retry after five minutes.
POLL_INTERVAL = "1 hour"
RETRY_DELAY = timedelta(minutes=5)

_ATTEMPT_SCHEMA = "run_at timestamp, run_id string, error string"
_OUTCOME_SCHEMA = (
    "run_at timestamp, run_id string, requested_id string, window_start timestamp, "
    "load_mode string, outcome string, rows_upserted long, message string, station_name string"
)


class Poller(StreamJob):
    """Runs an incremental load for a DataFrame of requests on every trigger.

    A failed load is retried once. Triggers that are missed or fail twice are not backfilled,
    since the next load resumes from each station's cursor.

    The clock is injectable: ``now`` returns the current time, and ``wait`` blocks for the given
    number of seconds and returns whether to stop.
    """

    def __init__(
        self,
        store: Store,
        feed: Feed,
        requests_df: DataFrame,
        name: str = "poll",
        retry_delay: timedelta = RETRY_DELAY,
        now: Callable[[], datetime] = clock.now,
        wait: Callable[[float], bool] | None = None,
    ):
        super().__init__(store.spark, store.stream_folder(name))
        self.store = store
        self.feed = feed
        self.requests = requests_df
        self.name = name
        self.retry_delay, self.now = retry_delay, now
        self._recurring = False
        self._query = None
        self._stopping = threading.Event()
        self._wait = wait or self._stopping.wait
        self._attempts, self._outcomes = (
            LandingFolder(
                store.spark,
                f"{self.folder}/{subfolder}",
                StructType.fromDDL(ddl),
                "parquet",
            )
            for subfolder, ddl in (
                ("attempts", _ATTEMPT_SCHEMA),
                ("outcomes", _OUTCOME_SCHEMA),
            )
        )

    def poll(self, every: str | None = POLL_INTERVAL) -> StreamingQuery:
        """Start polling at the given interval, or poll once if ``every`` is None."""
        self._recurring = every is not None
        self._stopping.clear()
        rate_reader = self.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        self._query = self.start(rate_reader.load(), every)
        return self._query

    def stop(self) -> None:
        """Stop polling. An interrupted load is not retried until polling restarts."""
        self._stopping.set()
        if self._query:
            self._query.stop()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            self.tick(batch_id)
        except Exception:
            if self._stopping.is_set() or not self._recurring:
                raise
            logger.exception(
                "Load %d failed twice; waiting for the next tick", batch_id
            )

    def result(self) -> DataFrame:
        """Return each completed load's outcome per requested ID, with the station name stored after it."""
        return self._outcomes.read()

    def attempts(self) -> DataFrame:
        """Return each attempt's ``run_at`` and ``run_id``, and its ``error`` if it failed."""
        return self._attempts.read()

    def tick(self, batch_id: int) -> None:
        """Run a load, retrying once after ``retry_delay`` if it fails. A second failure is raised.

        If the failed run already determined what to write, the retry resumes it. Otherwise, a new
        run loads data up to the time of the retry.
        """
        run_id = f"{self.name}-{batch_id}"
        try:
            self._attempt(run_id)
        except Exception as error:
            logger.warning(
                "Load %d failed; retrying in %s: %s", batch_id, self.retry_delay, error
            )
            if self._wait(self.retry_delay.total_seconds()):
                raise
            self._attempt(
                run_id if self.store.run(run_id).has("verdicts") else f"{run_id}-retry"
            )

    def _attempt(self, run_id: str) -> None:
        run, run_at = self.store.run(run_id), self.now()
        audit_cols = {"run_at": clock.timestamp_lit(run_at), "run_id": lit(run_id)}

        def record_attempt(error: str | None = None) -> None:
            attempt_df = self.spark.range(1, numPartitions=1).withColumns(audit_cols)
            self._attempts.land(
                attempt_df.select(*audit_cols, lit(error).cast("string").alias("error"))
            )

        try:
            load_requests(self.store, run_id, self.feed, self.requests, run_at)
        except Exception as error:
            record_attempt(f"{type(error).__name__}: {error}")
            raise
        station_names_df = self.store.stations().select(
            col(STATION_COL).alias("requested_id"), "station_name"
        )
        window_starts_df = run.read("windows").select("requested_id", "window_start")
        details_df = window_starts_df.join(station_names_df, "requested_id", "left")
        outcomes_df = run.read("report").join(details_df, "requested_id")
        output_df = outcomes_df.withColumns(audit_cols).select(
            *self._outcomes.schema.names
        )
        run_concurrently(
            self.spark, lambda: self._outcomes.land(output_df), record_attempt
        )
