"""Fault injection jobs that demonstrate how the production loads and writes recover."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from windvane.loading import merges
from windvane.operators.keyed import split_by_candidate_keys, prefilter_by_keys
from windvane.operators.periods import with_date
from windvane.plans.drills.faults import (
    FaultInjectingFileSystem,
    ManualClock,
    InjectedFailure,
    UnreliableFeed,
)
from windvane.plans.workspace import build_landed_load, restore_store
from windvane.schemas import (
    DATE_COL,
    MEASURES,
    READING_KEY,
    STATION_COL,
    STATION_ATTRIBUTES,
    TIMESTAMP_COL,
)
from windvane.session import estimate_task_count
from windvane.sources.runs import RunFolder
from windvane.sources.service import RecordedTransport, Service
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot
from windvane.sources.store import Store
from windvane.streaming.polling import Poller

# A simulated 12-hour schedule, in minutes before the last tick: the hourly ticks (three are
# skipped) and the attempts that fail. One of the failed attempts is a retry.
SIMULATED_TICKS = (660, 600, 540, 480, 240, 180, 120, 60, 0)
SIMULATED_FAILURES = (660, 120, 115, 0)


def live_service_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Simulate 12 hours of hourly polling on recorded responses, with missed ticks and failures.

    Uses the same poller that ``windvane poll --url`` runs with the system clock over HTTP.
    """
    snapshot = Snapshot(spark, data_dir)
    clock = ManualClock(as_of)
    service = Service(RecordedTransport(*snapshot.responses(), clock.now))
    failure_times = {
        as_of - timedelta(minutes=minutes_ago) for minutes_ago in SIMULATED_FAILURES
    }
    feed = UnreliableFeed(service, lambda: clock.now() in failure_times)
    store = restore_store(snapshot)
    requests = snapshot.load_requests()
    poller = Poller(store, feed, requests, now=clock.now, wait=clock.wait)
    for tick_number, minutes_ago in enumerate(SIMULATED_TICKS):
        clock.time = as_of - timedelta(minutes=minutes_ago)
        with suppress(InjectedFailure):
            poller.tick(tick_number)
    return poller.result().select(
        "run_at",
        "requested_id",
        "window_start",
        "outcome",
        "rows_upserted",
        "station_name",
    )


def load_retry_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retry a partially written load and return each station's row counts before and after.

    The first attempt simulates the worst case: it writes the stations and only the newer half of
    the readings, advancing the cursors past the older half. Two retries use only its run folder.
    """
    snapshot = Snapshot(spark, data_dir)
    store = restore_store(snapshot)
    partial_load = build_landed_load(snapshot, store, as_of)
    row_counts = (
        store.readings().groupBy(STATION_COL).agg(count("*").alias("rows_before"))
    )
    before = partial_load.run.pin("rows_before", row_counts)

    median_ts = partial_load.readings.agg(
        percentile_approx(TIMESTAMP_COL, 0.5, 100).cast("long")
    ).first()[0]
    store.upsert_stations(partial_load.stations)
    store.upsert_readings(
        partial_load.readings.filter(col(TIMESTAMP_COL).cast("long") > lit(median_ts))
    )
    for _retry in range(2):
        build_landed_load(snapshot, Store(spark, store.root), as_of).execute()

    after = store.readings().groupBy(STATION_COL)
    after = after.agg(
        count("*").alias("rows_after"), F.max(TIMESTAMP_COL).alias("latest_observation")
    )
    stations = store.stations().select(STATION_COL)
    return (
        stations.join(before, STATION_COL, "left")
        .join(after, STATION_COL, "left")
        .fillna(0)
    )


def _union_versions(
    versions: dict[str, DataFrame], key: Sequence[str], value: Column
) -> DataFrame:
    """Union all versions of a table, putting ``value`` in a column named after each version."""
    version_dfs = (df.select(*key, value.alias(name)) for name, df in versions.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), version_dfs)


def _reconcile_versions(
    versions: dict[str, DataFrame],
    key: Sequence[str],
    value_cols: Sequence[str],
    size: int,
) -> DataFrame:
    """Return each key's ``given`` and ``final`` values and whether its original row ``survived``.

    A row survived if its key was ``seen`` exactly once between the failure and the retry, with
    its original or final values. ``size`` is the approximate total row count of the three versions.
    """
    unioned = _union_versions(versions, key, struct(*value_cols))
    unioned = unioned.repartition(estimate_task_count(unioned.sparkSession, size), *key)
    by_key = unioned.groupBy(*key).agg(
        count("seen").alias("times_seen"),
        *(F.max(name).alias(name) for name in versions)
    )
    is_intact = (col("times_seen") == 1) & col("seen").isin(col("given"), col("final"))
    return by_key.withColumn("survived", when(isnotnull("given"), is_intact))


def _reconcile_reading_counts(
    run: RunFolder, versions: dict[str, DataFrame]
) -> DataFrame:
    """Count the original, surviving, changed and final readings per station.

    All rows are scanned, but only station-days whose row count or 64-bit checksum differs
    between versions need a row-level comparison.
    """
    day_key = [STATION_COL, DATE_COL]
    versions = {name: with_date(df) for name, df in versions.items()}
    # xxhash64 skips nulls, so include a null indicator for each measure.
    row_hash = xxhash64(TIMESTAMP_COL, *MEASURES, *map(isnull, MEASURES))
    agg_exprs = {
        name: struct(count(name).alias("rows"), bit_xor(name).alias("checksum"))
        for name in versions
    }
    daily_stats = _union_versions(versions, day_key, row_hash).groupBy(*day_key)
    daily_stats = daily_stats.agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    is_match = (col("given") == col("seen")) & (col("given") == col("final"))
    total_rows = sum(col(name)["rows"] for name in versions)
    daily_stats = daily_stats.select(
        *day_key, "given.rows", total_rows.alias("size"), is_match.alias("alike")
    )
    daily_stats = run.pin("days", daily_stats)

    # Apply the same filter to the daily stats and the rows, so each day is counted exactly once.
    mismatched_days = daily_stats.filter("NOT alike")
    candidate_days, unchanged_days = split_by_candidate_keys(
        daily_stats, mismatched_days, *day_key
    )
    candidate_versions = {
        name: prefilter_by_keys(df, mismatched_days, *day_key)
        for name, df in versions.items()
    }
    reconciled = _reconcile_versions(
        candidate_versions,
        READING_KEY,
        MEASURES,
        candidate_days.agg(F.sum("size")).first()[0] or 0,
    )
    candidate_counts = reconciled.groupBy(STATION_COL).agg(
        count("given").alias("rows_before"),
        count_if("survived").alias("rows_survived"),
        count_if(col("given") != col("final")).alias("rows_changed"),
        count("final").alias("rows_after"),
    )
    all_counts = candidate_counts.union(
        unchanged_days.select(STATION_COL, "rows", "rows", lit(0), "rows")
    )
    return all_counts.groupBy(STATION_COL).agg(
        *(F.sum(name).alias(name) for name in candidate_counts.columns[1:])
    )


def interrupted_write_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the station and reading upserts mid-swap, read the store, then retry them.

    Reports per station which original rows were readable after the failure, and the final state.
    """
    snapshot = Snapshot(spark, data_dir)
    root = restore_store(snapshot).root

    def interrupt_and_retry(
        merge: Callable, run_id: str, df: DataFrame, read: Callable
    ) -> DataFrame:
        with suppress(InjectedFailure):
            merge(Store(spark, root, files=FaultInjectingFileSystem(spark)), run_id, df)
        reopened_store = Store(spark, root)
        after_failure = reopened_store.run(run_id).pin("seen", read(reopened_store))
        merge(reopened_store, run_id, df)
        return after_failure

    documents = snapshot.station_responses()
    batches = snapshot.batches()
    stations_after_failure = interrupt_and_retry(
        merges.merge_stations, "stations", documents, Store.stations
    )
    readings_after_failure = interrupt_and_retry(
        merges.merge_batches, "readings", batches, Store.readings
    )

    store = Store(spark, root)
    versions = {
        "given": snapshot.stations(),
        "seen": stations_after_failure,
        "final": store.stations(),
    }
    stations = _reconcile_versions(
        versions, [STATION_COL], STATION_ATTRIBUTES, 3 * store.stations().count()
    )
    versions = {
        "given": snapshot.readings(),
        "seen": readings_after_failure,
        "final": store.readings(),
    }
    counts = _reconcile_reading_counts(store.run("readings"), versions)
    survived = col("survived").alias("station_survived")
    final_stations = stations.filter(isnotnull("final")).select(
        STATION_COL, "final.station_name", survived
    )
    return final_stations.join(counts, STATION_COL, "left").fillna(0)
