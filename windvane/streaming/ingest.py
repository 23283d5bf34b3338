"""Incremental ingestion: stream landed responses into the stations and readings tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnotnull, when
from pyspark.sql.types import StructType

from windvane.loading import outcomes
from windvane.operators import worklist
from windvane.operators.features import flatten_responses, is_valid
from windvane.operators.keyed import flag_matching_keys, join_lookup, prefilter_by_keys
from windvane.operators.stations import flatten_stations, get_latest_attributes
from windvane.schemas import (
    HIGH_WATER_MARKS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    STATION_COL,
    STATIONS_SCHEMA,
    TIMESTAMP_COL,
)
from windvane.session import run_concurrently, repartition_small_scan
from windvane.sources.service import Feed
from windvane.sources.store import Store, open_high_water_marks_table
from windvane.sources.tables import MergeOnReadTable
from windvane.streaming.cursors import advance_cursors
from windvane.streaming.job import StreamJob
from windvane.streaming.log import DeliveryLog

_OFFSETS_SCHEMA = StructType(
    [RESPONSES_SCHEMA["requested_id"], RESPONSES_SCHEMA["response_id"]]
)


def _get_latest_offsets(positions: DataFrame) -> DataFrame:
    return positions.groupBy("requested_id").agg(
        F.max("response_id").alias("response_id")
    )


class IngestStream(StreamJob):
    """Ingests a stream of observation responses, looking up station metadata in a feed.

    Each response is treated as a separate load as of its fetch time, so the result is independent
    of processing time and micro-batch boundaries. Its readings may reference any station that was
    in the store when the stream first started, or the station that its requested id resolves to.

    Each micro-batch is a store run named ``<name>-<batch id>``, with a quarantine and a report.
    If a response arrives in a later batch than a higher-numbered response for the same id, the
    cursor may already be past its readings. Such out-of-order responses are therefore also saved
    to the run's ``overtaken`` output so they can be replayed.
    """

    def __init__(self, store: Store, feed: Feed, name: str = "ingest"):
        super().__init__(store.spark, store.stream_folder(name))
        self.store = store.create()
        self.feed = feed
        self.name = name
        self.log = DeliveryLog(
            self.spark, f"{self.folder}/log", outcomes.RESPONSE_ORDER
        )
        self.marks = open_high_water_marks_table(self.spark, f"{self.folder}/marks")
        self.positions = MergeOnReadTable(
            self.spark, f"{self.folder}/positions", _OFFSETS_SCHEMA, _get_latest_offsets
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store.run(f"{self.name}-{batch_id}").has("report"):
            _BatchLoad(self, batch_df, batch_id).write()

    def result(self) -> DataFrame:
        """Return the stored row for every station and timestamp that the stream has loaded."""
        return self.log.stored_rows(self.store).select(*OBSERVATIONS_SCHEMA.names)


class _BatchLoad:
    """Loads one micro-batch. The constructor persists the load windows; `write` updates the store.

    Each response's window is persisted before the stream's cursors advance, so a retry uses the
    same windows even if the first attempt partially updated the tables. Only advanced cursors and
    changed stations are written.
    """

    def __init__(self, stream: IngestStream, responses_df: DataFrame, batch_id: int):
        self.stream = stream
        self.store = stream.store
        self.responses = responses_df
        origin_run = self.store.run(f"{stream.name}-origin")
        self.run = self.store.run(f"{stream.name}-{batch_id}")

        features_df, self.original, high_water_marks_df = run_concurrently(
            stream.spark,
            lambda: self.run.pin(
                "features", flatten_responses(repartition_small_scan(responses_df))
            ),
            lambda: origin_run.pin(
                "known", lambda: self.store.stations().select(STATION_COL)
            ),
            self._current_marks,
        )
        lookup_ids_df = (
            features_df.filter(isnotnull("pos")).select("requested_id").distinct()
        )
        self.lookups = self.run.pin(
            "lookups",
            lambda: flatten_stations(stream.feed.stations(lookup_ids_df, self.run)),
        )
        candidates_df = self.run.pin("offers", self._offers(features_df))
        self.cursors = self.run.pin(
            "cursors", lambda: advance_cursors(candidates_df, high_water_marks_df)
        )
        previous_cursors_df = self.cursors.select("response_id", "latest_observation")
        self.features = worklist.with_load_window(
            join_lookup(features_df, previous_cursors_df, "response_id"),
            col("fetched_at"),
        ).withColumn("kept", outcomes.is_kept())

    def write(self) -> None:
        """Upsert stations, then readings. The report is written last and marks the run complete."""
        counts_df = self._identified(outcomes.count_features(self.features))
        outcomes_df, *_ = run_concurrently(
            self.stream.spark,
            lambda: self.run.pin("verdicts", outcomes.classify_outcomes(counts_df)),
            lambda: self.stream.marks.add(self._moved_marks()),
            self._refresh_stations,
            self._keep_overtaken,
        )
        loaded_df = outcomes.loaded_readings(self.features, outcomes_df)
        failed_df = outcomes.failed_responses(self.responses, outcomes_df)
        run_concurrently(
            self.stream.spark,
            lambda: self.stream.log.merge_into(
                self.store, self.run.pin("readings", loaded_df)
            ),
            lambda: self.run.pin("quarantine", failed_df),
        )
        self.run.pin("report", outcomes_df)

    def _current_marks(self) -> DataFrame:
        if not self.stream.marks.exists():
            self.stream.marks.replace(self.store.marks())
        return self.stream.marks.read().withColumnRenamed(STATION_COL, "requested_id")

    def _moved_marks(self) -> DataFrame:
        advanced_df = self.cursors.filter(
            ~col("next_mark").eqNullSafe(col("latest_observation"))
        )
        return advanced_df.select("requested_id", "next_mark").toDF(
            *HIGH_WATER_MARKS_SCHEMA.names
        )

    def _keep_overtaken(self) -> None:
        """Persist out-of-order responses (below their id's offset) before advancing the offsets."""
        batch_offsets_df = self.cursors.select(*_OFFSETS_SCHEMA.names)
        stored_offsets_df = self.stream.positions.read().withColumnRenamed(
            "response_id", "reached"
        )
        joined_df = join_lookup(
            batch_offsets_df, stored_offsets_df, "requested_id", how="inner"
        )
        late_ids_df = joined_df.filter(col("response_id") < col("reached")).select(
            "response_id"
        )
        late_df = prefilter_by_keys(self.responses, late_ids_df, "response_id").join(
            late_ids_df, "response_id", "left_semi"
        )
        self.run.pin("overtaken", late_df)
        self.stream.positions.add(batch_offsets_df)

    def _refresh_stations(self) -> None:
        """Upsert metadata for this batch's active stations, overwriting that of earlier batches."""
        active_ids_df = outcomes.active_ids(self.features)
        metadata_df = self.lookups.join(active_ids_df, "requested_id", "left_semi")
        stations_df = get_latest_attributes(metadata_df).select(*STATIONS_SCHEMA.names)
        changed_df = self.run.pin(
            "stations", stations_df.subtract(self.store.stations())
        )
        if not changed_df.isEmpty():
            self.store.upsert_stations(changed_df)

    def _identified(self, df: DataFrame) -> DataFrame:
        """Add the requested id's ``lookup_class`` and a ``known`` flag for the row's station."""
        lookup_df = self.lookups.select(
            "requested_id",
            col("fetch_class").alias("lookup_class"),
            col(STATION_COL).alias("canonical_id"),
        )
        df = flag_matching_keys(
            join_lookup(df, lookup_df, "requested_id"),
            self.original,
            STATION_COL,
            "known",
        )
        matches_canonical_id = col(STATION_COL).eqNullSafe(col("canonical_id"))
        return df.withColumn("known", col("known") | matches_canonical_id)

    def _offers(self, features_df: DataFrame) -> DataFrame:
        """Return each response's candidate cursor timestamps; see `advance_cursors`."""
        response_cols = ["response_id", "requested_id", "fetched_at"]
        is_eligible = is_valid() & (col(TIMESTAMP_COL) <= col("fetched_at"))
        station_stats_df = features_df.groupBy(*response_cols, STATION_COL).agg(
            F.max(when(is_eligible, col(TIMESTAMP_COL))).alias("latest"),
            count("reason").alias("invalid"),
        )
        can_load = bool_and(
            (col("invalid") == 0) & col("lookup_class").eqNullSafe("ok")
        )
        own_latest = F.max(when(col(STATION_COL) == col("requested_id"), col("latest")))
        return (
            self._identified(station_stats_df)
            .groupBy(*response_cols)
            .agg(
                when(can_load, own_latest).alias("own_latest"),
                F.max(when(~col("known"), col("latest"))).alias("stranger_latest"),
            )
        )
