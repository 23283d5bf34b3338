"""Jobs that load and update the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from windvane.loading import merges
from windvane.loading.imports import import_dump
from windvane.loading.incremental import load_requests
from windvane.loading.quarantine import BatchIngestor
from windvane.loading.replays import replay_responses
from windvane.operators.metrics import compute_station_metrics
from windvane.operators.worklist import compute_high_water_marks
from windvane.plans.workspace import (
    create_empty_store,
    build_landed_load,
    create_run_folder,
    restore_store,
)
from windvane.schemas import DATE_COL, STATION_COL, TIMESTAMP_COL
from windvane.session import generate_unique_name
from windvane.sources.service import LandedFeed
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot
from windvane.sources.store import Store

STATION_INVENTORY_SQL = """
SELECT stations.*, coalesce(readings, 0) AS readings, first_observation, last_observation,
       min_temperature, max_wind_speed
FROM {namespace}.stations
LEFT JOIN (
    SELECT station_id AS observed_id, count(*) AS readings,
           min(observation_timestamp) AS first_observation,
           max(observation_timestamp) AS last_observation,
           min(temperature) AS min_temperature, max(wind_speed) AS max_wind_speed
    FROM {namespace}.weather_observations
    GROUP BY station_id
) ON observed_id = station_id
"""


def _build_loaded_store(snapshot: Snapshot, as_of: datetime) -> Store:
    store = restore_store(snapshot)
    build_landed_load(snapshot, store, as_of).execute()
    return store


def incremental_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Incrementally load the landed responses and return all stored observations."""
    return (
        _build_loaded_store(Snapshot(spark, data_dir), as_of).readings().drop(DATE_COL)
    )


def first_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load each station's last seven days into an empty store and return the observations."""
    snapshot = Snapshot(spark, data_dir)
    store = create_empty_store(snapshot, namespace=generate_unique_name("weather"))
    build_landed_load(snapshot, store, as_of).execute()
    return store.readings().drop(DATE_COL)


def requested_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load only the requested stations and return the number of rows loaded for each."""
    snapshot = Snapshot(spark, data_dir)
    feed = LandedFeed(*snapshot.responses())
    return load_requests(
        restore_store(snapshot), "load", feed, snapshot.load_requests(), as_of
    )


def station_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Refresh metadata only for stations with new data and return all stored stations."""
    snapshot = Snapshot(spark, data_dir)
    store = create_empty_store(snapshot)
    high_water_marks = compute_high_water_marks(snapshot.readings())
    store.upsert_stations(snapshot.stations())
    store.upsert_stations(
        build_landed_load(snapshot, store, as_of, marks=high_water_marks).stations
    )
    return store.stations()


def load_run_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the load and return its persisted report of each response's outcome."""
    snapshot = Snapshot(spark, data_dir)
    return build_landed_load(snapshot, restore_store(snapshot), as_of).execute()


def load_then_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the load, then compute both metrics for every station from the updated store."""
    store = _build_loaded_store(Snapshot(spark, data_dir), as_of)
    return compute_station_metrics(store.stations(), store.readings(), as_of)


def second_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the same responses twice and report each id's cursors and rows upserted per run.

    An id whose readings reference another station never gets a cursor, so every run reloads them.
    """
    snapshot = Snapshot(spark, data_dir)
    root = restore_store(snapshot).root

    def run_load(run_id: str, cursor_col: str) -> DataFrame:
        load = build_landed_load(snapshot, Store(spark, root), as_of, run_id)
        by_id = load.execute().groupBy("requested_id")
        cursors = load.windows.select(
            "requested_id", col("latest_observation").alias(cursor_col)
        )
        upsert_counts = by_id.agg(F.sum("rows_upserted").alias(f"{run_id}_rows"))
        return cursors.join(upsert_counts, "requested_id")

    run_stats = run_load("first", "cursor_before").join(
        run_load("second", "cursor_between"), "requested_id"
    )
    final_cursors = Store(spark, root).marks().toDF("requested_id", "cursor_after")
    cursor_cols = "cursor_before", "cursor_between", "cursor_after"
    return run_stats.join(final_cursors, "requested_id", "left").select(
        "requested_id", *cursor_cols, "first_rows", "second_rows"
    )


def stored_tables_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both tables, register them in the catalog and query a summary of each station."""
    store = restore_store(
        Snapshot(spark, data_dir), namespace=generate_unique_name("weather")
    )
    return spark.sql(STATION_INVENTORY_SQL.format(namespace=store.namespace))


def quarantine_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write incoming batches to accepted and quarantined sets and return the validation results."""
    snapshot = Snapshot(spark, data_dir)
    return merges.split_batches(
        create_run_folder(snapshot), snapshot.batches(), snapshot.stations()
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid batches into the store using last-write-wins and return all observations."""
    snapshot = Snapshot(spark, data_dir)
    store = restore_store(snapshot)
    merges.merge_batches(store, "merge", snapshot.batches())
    return store.readings().drop(DATE_COL)


def upsert_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all station documents into the store and return each station with its change type."""
    snapshot = Snapshot(spark, data_dir)
    store = create_empty_store(snapshot)
    store.upsert_stations(snapshot.stations())
    changes = merges.merge_stations(store, "merge", snapshot.station_responses())
    return (
        store.stations()
        .join(changes, STATION_COL, "left")
        .fillna({"change_kind": "unchanged"})
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from refetched documents and report the changes per date."""
    snapshot = Snapshot(spark, data_dir)
    store = restore_store(snapshot)
    changes = merges.backfill(store, "backfill", snapshot.documents())
    row_counts = store.readings().groupBy(DATE_COL).agg(count("*").alias("rows_after"))
    return changes.join(row_counts, DATE_COL, "right").fillna(0)


def checked_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all stored and incoming readings as one unordered dump; count rows by disposition."""
    snapshot = Snapshot(spark, data_dir)
    store = create_empty_store(snapshot)
    readings = snapshot.readings()
    store.upsert_stations(snapshot.stations())
    dump = readings.union(snapshot.batches().select(*readings.columns))
    rejected = import_dump(store, "import", dump).select(STATION_COL, "reason")
    dispositions = (
        store.readings()
        .select(STATION_COL, lit("stored").alias("disposition"))
        .union(rejected)
    )
    return (
        dispositions.fillna("")
        .groupBy(STATION_COL, "disposition")
        .agg(count("*").alias("row_count"))
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches, then stations, and report which quarantined batches are accepted on replay."""
    snapshot = Snapshot(spark, data_dir)
    ingestor = BatchIngestor(restore_store(snapshot))
    ingestor.offer("merge", snapshot.batches())
    merges.merge_stations(ingestor.store, "stations", snapshot.station_responses())
    return ingestor.replay("replay")


def response_replay(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load, merge all station documents, and report data recovered from quarantined responses."""
    snapshot = Snapshot(spark, data_dir)
    load = build_landed_load(snapshot, restore_store(snapshot), as_of)
    load.execute()
    merges.merge_stations(load.store, "stations", snapshot.station_responses())
    return replay_responses(load.store, "replay", load.run.read("quarantine"), as_of)


def retire_old_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Archive readings that neither metric needs and return retention statistics per station."""
    snapshot = Snapshot(spark, data_dir)
    store = create_empty_store(snapshot)
    store.upsert_readings(snapshot.readings())
    store.retire(as_of)

    retained_ts = col("kept")
    archived_ts = col("retired")
    retained = store.readings().select(STATION_COL, col(TIMESTAMP_COL).alias("kept"))
    archived = store.history().select(STATION_COL, col(TIMESTAMP_COL).alias("retired"))
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy(STATION_COL)
        .agg(
            count(retained_ts).alias("rows_kept"),
            count(archived_ts).alias("rows_retired"),
            F.min(retained_ts).alias("earliest_kept"),
            F.max(retained_ts).alias("latest_observation"),
            F.max(archived_ts).alias("latest_retired"),
        )
    )
