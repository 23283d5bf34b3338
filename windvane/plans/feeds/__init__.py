"""Ingestion jobs that plan fetches, call the service and parse its responses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from windvane.functions.clock import timestamp_lit
from windvane.functions.responses import UNAVAILABLE, is_readable
from windvane.loading import outcomes
from windvane.operators import batches, features, stations, worklist
from windvane.operators.keyed import flag_matching_keys, prefilter_by_keys
from windvane.plans.workspace import create_run_folder
from windvane.schemas import (
    MEASURES,
    OBSERVATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    STATION_COL,
    STATIONS_SCHEMA,
)
from windvane.session import repartition_small_scan
from windvane.sources.landing import LandingFolder
from windvane.sources.service import RecordedTransport, Service, get_latest_responses
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot


def _build_recorded_service(snapshot: Snapshot) -> Service:
    return Service(RecordedTransport(*snapshot.responses()))


def _marks(snapshot: Snapshot) -> DataFrame:
    return worklist.compute_high_water_marks(snapshot.readings())


def _get_windowed_features(snapshot: Snapshot, as_of: datetime) -> DataFrame:
    responses = snapshot.observation_responses()
    ids = responses.select("requested_id").distinct()
    windows = worklist.plan_windows(ids, _marks(snapshot), timestamp_lit(as_of))
    return outcomes.windowed_features(
        repartition_small_scan(responses),
        create_run_folder(snapshot).pin("windows", windows),
    )


def station_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each load request to its explicit or default station ids."""
    return worklist.resolve_requests(Snapshot(spark, data_dir).load_requests()).drop(
        "requested_at"
    )


def fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch window for each request and requested station."""
    snapshot = Snapshot(spark, data_dir)
    requested_stations = worklist.filter_named_stations(
        worklist.resolve_requests(snapshot.load_requests())
    )
    windows = worklist.plan_windows(
        requested_stations, _marks(snapshot), col("requested_at")
    )
    return windows.drop("list_order", "outcome", "requested_at")


def fetch_observations(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fetch each stored station's new readings from the recorded service; return the request log.

    An unreachable service is reported as unavailable.
    """
    snapshot = Snapshot(spark, data_dir)
    service = _build_recorded_service(snapshot)
    run = create_run_folder(snapshot)
    ids = snapshot.stations().select(col(STATION_COL).alias("requested_id"))
    windows = run.pin(
        "windows", worklist.plan_windows(ids, _marks(snapshot), timestamp_lit(as_of))
    )
    responses = features.parse_responses(
        repartition_small_scan(service.observations(windows, run))
    ).select(
        "requested_id",
        coalesce("http_status", lit(UNAVAILABLE)).alias("http_status"),
        when(is_readable(), zeroifnull(array_size("features"))).alias("feature_count"),
    )
    return (
        service.observation_requests(windows)
        .join(responses, "requested_id")
        .select(
            col("requested_id").alias(STATION_COL),
            "request_path",
            col("params")["start"].alias("start_param"),
            col("params")["end"].alias("end_param"),
            "http_status",
            "feature_count",
        )
    )


def fetch_station_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and flatten metadata from the recorded service for each id that returned features."""
    snapshot = Snapshot(spark, data_dir)
    run = create_run_folder(snapshot)
    active_ids = features.get_ids_with_features(
        repartition_small_scan(snapshot.observation_responses())
    )
    responses = _build_recorded_service(snapshot).stations(
        run.pin("active", active_ids), run
    )
    flattened = stations.flatten_stations(responses)
    readable = is_readable().alias("readable")
    return flattened.select(
        "requested_id", "http_status", readable, *STATIONS_SCHEMA.names
    )


def scan_landed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses as JSON files, quarantine unreadable ones and return all raw features."""
    snapshot = Snapshot(spark, data_dir)
    run = create_run_folder(snapshot)
    landing = LandingFolder(spark, f"{run.path}/landing", RESPONSES_SCHEMA)
    landing.land(repartition_small_scan(snapshot.observation_responses()))

    columns = [
        "response_id",
        "pos",
        "requested_id",
        "station_url",
        "timestamp_text",
        *MEASURES,
    ]
    responses = landing.read()
    raw_features = run.pin(
        "features",
        features.explode_response_features(responses).select(*columns, "fetch_class"),
    )
    failures = raw_features.filter(~is_readable()).select(
        "response_id", col("fetch_class").alias("reason")
    )
    run.pin(
        "quarantine",
        prefilter_by_keys(responses, failures, "response_id").join(
            failures, "response_id"
        ),
    )
    return raw_features.filter(isnotnull("pos")).select(*columns)


def flatten_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parsed features into the eight observation columns, without dropping rows."""
    documents = Snapshot(spark, data_dir).documents()
    return features.flatten_documents(documents).drop("reason", "feature")


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each station response into the five station columns, with its fetch class."""
    flattened = stations.flatten_stations(Snapshot(spark, data_dir).station_responses())
    return flattened.select(
        "response_id", "requested_id", "fetch_class", *STATIONS_SCHEMA.names
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landed features with their JSON and return the rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    rejected = features.get_rejected_features(
        repartition_small_scan(snapshot.observation_responses())
    )
    return create_run_folder(snapshot).pin("quarantine", rejected).drop("feature")


def incremental_slice(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Preview a load by returning the valid landed readings within each station's load window."""
    windowed = _get_windowed_features(Snapshot(spark, data_dir), as_of)
    new_readings = windowed.filter(col("kept") & features.is_valid())
    return new_readings.select(
        "response_id", "pos", "requested_id", *OBSERVATIONS_SCHEMA.names
    )


def active_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the features a load would keep per polled id and flag the stations it would refresh.

    An id is ``active`` if any feature is kept, and ``refreshed`` if its lookup is also readable.
    """
    snapshot = Snapshot(spark, data_dir)
    by_id = _get_windowed_features(snapshot, as_of).groupBy("requested_id")
    counts = by_id.agg(
        count("pos").alias("landed_features"),
        count_if("kept").alias("kept_features"),
        bool_or("kept").alias("active"),
    )
    counts = create_run_folder(snapshot).pin("counts", counts)
    lookups = get_latest_responses(
        snapshot.station_responses(), counts.filter("active")
    )
    return flag_matching_keys(
        counts, stations.get_readable_stations(lookups), "requested_id", "refreshed"
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise station ids in incoming batches that are missing from the stations table."""
    snapshot = Snapshot(spark, data_dir)
    return batches.summarise_orphan_stations(snapshot.batches(), snapshot.stations())


def dedupe_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accepted readings by last-write-wins, as an upsert would, keeping lineage."""
    snapshot = Snapshot(spark, data_dir)
    validation_results = batches.validate_batches(
        snapshot.batches(), snapshot.stations()
    )
    return batches.get_latest_records(
        batches.get_accepted_rows(snapshot.batches(), validation_results)
    )


def latest_observation(
    spark: SparkSession, data_dir: str, station_ids: str | Sequence[str] | None = None
) -> DataFrame:
    """Return the load cursor (latest stored timestamp) of the given stations, or all by default."""
    return worklist.filter_by_stations(_marks(Snapshot(spark, data_dir)), station_ids)
