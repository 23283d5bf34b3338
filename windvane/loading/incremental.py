"""Incremental load: fetch new data for each station, validate it, and upsert both tables.

Parquet has no transactions, so an interrupted load leaves only some date partitions written, and
the pending writes cannot be inferred from the tables. A run therefore checkpoints all intermediate
results in its run folder before writing to the tables. A retry with the same run id reuses those
checkpoints and completes the writes without calling the service again.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from windvane.functions.clock import timestamp_lit, now
from windvane.loading import outcomes
from windvane.operators import worklist
from windvane.operators.keyed import flag_matching_keys, join_lookup
from windvane.operators.stations import flatten_stations, get_latest_attributes
from windvane.schemas import STATION_COL
from windvane.session import run_concurrently, repartition_small_scan
from windvane.sources.service import Feed
from windvane.sources.store import Store


class Load:
    """An incremental load run for a table of ``requested_id``. Call `execute`; steps run lazily.

    Load windows start from the store's watermarks. Pass ``marks`` to override them when the
    readings are stored elsewhere.
    """

    def __init__(
        self,
        store: Store,
        run_id: str,
        feed: Feed,
        ids: DataFrame,
        as_of: datetime,
        marks: DataFrame | None = None,
    ):
        self.store = store
        self.feed = feed
        self.ids = ids
        self.as_of = as_of
        self.marks = marks
        self.run = store.run(run_id)

    def execute(self) -> DataFrame:
        """Run any remaining steps and return the report, with one row per response."""
        if not self.run.has("report"):
            self.store.create()
            failed = outcomes.failed_responses(self.responses, self.verdicts)
            readings, *_ = run_concurrently(
                self.store.spark,
                lambda: self.readings,
                lambda: self.run.pin("quarantine", failed),
                lambda: self.store.upsert_stations(self.stations),
            )
            self.store.upsert_readings(readings)
        # The report is written last, so it serves as the run's completion marker.
        return self.run.pin("report", self.verdicts)

    @cached_property
    def windows(self) -> DataFrame:
        """The time window to load for each id."""

        def build_windows() -> DataFrame:
            ids = self.ids.select("requested_id").distinct()
            watermarks = self.store.marks() if self.marks is None else self.marks
            return worklist.plan_windows(ids, watermarks, timestamp_lit(self.as_of))

        return self.run.pin("windows", build_windows)

    @cached_property
    def responses(self) -> DataFrame:
        """The feed's observation responses for the load windows."""
        return self.feed.observations(self.windows, self.run)

    @cached_property
    def features(self) -> DataFrame:
        """All features, with a ``kept`` flag. This is the only step that parses response bodies."""
        return self.run.pin(
            "features",
            lambda: outcomes.windowed_features(
                repartition_small_scan(self.responses), self.windows
            ),
        )

    @cached_property
    def lookups(self) -> DataFrame:
        """The flattened station response for each id with at least one kept feature."""
        active_ids = outcomes.active_ids(self.features)
        return self.run.pin(
            "lookups",
            lambda: flatten_stations(self.feed.stations(active_ids, self.run)),
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The station rows to upsert. They are stored even if their readings fail validation."""
        return get_latest_attributes(self.lookups)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The outcome of each response, validated against stored and newly fetched stations."""

        def validate_responses() -> DataFrame:
            fetched_ids = self.lookups.select(STATION_COL).dropna()
            known_ids = (
                self.store.stations().select(STATION_COL).union(fetched_ids).distinct()
            )
            lookup_class = col("fetch_class").alias("lookup_class")
            lookup_classes = self.lookups.select("requested_id", lookup_class)
            feature_counts = flag_matching_keys(
                outcomes.count_features(self.features), known_ids, STATION_COL, "known"
            )
            return outcomes.classify_outcomes(
                join_lookup(feature_counts, lookup_classes, "requested_id")
            )

        return self.run.pin("verdicts", validate_responses)

    @cached_property
    def readings(self) -> DataFrame:
        """The observation rows to upsert."""
        return self.run.pin(
            "readings", outcomes.loaded_readings(self.features, self.verdicts)
        )


def load_requests(
    store: Store, run_id: str, feed: Feed, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Process a table of load requests in one run and return the upserted row count per id.

    Requests that are malformed, or that depend on a missing default, are written to the
    run's ``refused_requests``.
    """
    run = store.run(run_id)
    resolved = run.pin(
        "requests", lambda: worklist.resolve_requests(repartition_small_scan(requests))
    )
    rejected = resolved.filter(col("outcome").isin(worklist.REJECTED_OUTCOMES))
    run.pin("refused_requests", rejected.select("request_id", "outcome"))

    requests_by_id = worklist.filter_named_stations(resolved).groupBy("requested_id")
    request_counts = requests_by_id.agg(count("*").alias("request_count"))
    report = Load(store, run_id, feed, request_counts, as_of).execute()
    upsert_counts = report.groupBy("requested_id").agg(
        F.sum("rows_upserted").alias("rows_upserted")
    )
    return request_counts.join(upsert_counts, "requested_id", "left").fillna(0)


def load_stations(
    store: Store,
    run_id: str,
    feed: Feed,
    station_ids: str | Sequence[str] | None = None,
    default_selector: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Load one id, a list of ids, or the configured default, up to now; see `load_requests`."""
    as_of = as_of or now()
    request = worklist.build_single_request(
        store.spark, as_of, station_ids, default_selector
    )
    return load_requests(store, run_id, feed, request, as_of)
