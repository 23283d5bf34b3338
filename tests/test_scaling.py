"""Tests for shuffle volume and task size, using synthetic stations and readings."""

import random

import pytest

from tests import builders
from tests.builders import DAY, HOUR, NOW, make_df, reading, station, values
from windvane import schemas
from windvane.loading import merges, outcomes
from windvane.loading.imports import import_dump
from windvane.loading.incremental import Load
from windvane.loading.quarantine import BatchIngestor
from windvane.models.forecasts import forecast_rain, forecast_temperature
from windvane.models.sensors import score_sensors
from windvane.plans import drills
from windvane.session import ROWS_PER_TASK_SETTING
from windvane.sources import tables
from windvane.sources.service import LandedFeed, get_latest_responses
from windvane.sources.store import Store
from windvane.sources.tables import InvalidKeyError
from windvane.streaming.ingest import IngestStream
from windvane.streaming.upserts import UpsertStream

NAMES = [f"S{number}" for number in range(50)]
STATIONS = [station(name, 40.0, number / 100) for number, name in enumerate(NAMES)]
READINGS = [
    reading(
        name, NOW - age * HOUR, temperature=1.0, precipitation_last_hour=age // 3 % 2
    )
    for name in NAMES
    for age in range(2, 202)
]
NUM_READINGS = len(READINGS)


@pytest.fixture
def stations(spark):
    return make_df(spark, schemas.STATIONS_SCHEMA, STATIONS)


@pytest.fixture
def readings(spark, tmp_path):
    builders.write_snapshot(tmp_path, weather_observations=READINGS)
    return spark.read.parquet(str(tmp_path / "weather_observations.parquet"))


@pytest.fixture
def store(spark, tmp_path, stations, readings) -> Store:
    return Store(spark, tmp_path / "store").fill(stations, readings)


def test_updates_do_not_shuffle_unchanged_rows_in_affected_partitions(
    spark, store, traffic
):
    rows = [reading("S1", NOW - age * DAY, temperature=2.0) for age in range(1, 9)]
    with traffic() as metrics:
        store.upsert_readings(make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows))
    assert values(store.readings().groupBy("temperature").count()) == [
        (1.0, NUM_READINGS - 8),
        (2.0, 8),
    ]
    assert metrics.rows < NUM_READINGS / 10


def test_duplicate_key_is_rejected_across_tasks_and_when_row_is_unchanged(
    spark, store, readings, settings, tmp_path
):
    duplicated_df = readings.union(
        make_df(spark, schemas.OBSERVATIONS_SCHEMA, READINGS[:1])
    )
    for target in (store, Store(spark, tmp_path / "new")):
        with settings({ROWS_PER_TASK_SETTING: "3000"}), pytest.raises(
            InvalidKeyError, match="S0"
        ):
            target.upsert_readings(duplicated_df)


def test_recovery_drill_does_not_shuffle_unchanged_partitions(job, traffic):
    batches = [builders.make_batch_row(1, 0, "S0", NOW - DAY, temperature=2.0)]
    input_tables = {"stations": STATIONS, "weather_observations": READINGS}
    with traffic() as metrics:
        result = job(
            "interrupted_write_recovery", observation_batches=batches, **input_tables
        )
    assert result == sorted(
        (name, None, True, 200, 200, name == "S0", 200) for name in NAMES
    )
    assert metrics.rows < 1.5 * NUM_READINGS


def test_recovery_drill_detects_missing_duplicated_and_modified_rows(spark, tmp_path):
    original = [reading(name, NOW, temperature=1.0) for name in "ABCD"]
    corrupted = [original[0], *[original[2]] * 3, reading("D", NOW, dewpoint=1.0)]
    versions = {"given": original, "seen": corrupted, "final": original}
    versions = {
        name: make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows)
        for name, rows in versions.items()
    }
    counts_df = drills._reconcile_reading_counts(
        Store(spark, tmp_path).run("drill"), versions
    )
    assert values(counts_df) == [(name, 1, name == "A", 0, 1) for name in "ABCD"]


def test_import_shuffles_dump_once_to_validate_and_once_to_write(
    spark, stations, readings, traffic, tmp_path
):
    store = Store(spark, tmp_path / "new")
    store.upsert_stations(stations)
    invalid_rows = [
        READINGS[0],
        READINGS[1] | {"temperature": None},
        reading("X", NOW),
        reading("X", None),
    ]
    with traffic({"spark.sql.autoBroadcastJoinThreshold": "2KB"}) as metrics:
        rejected_df = import_dump(
            store,
            "run",
            readings.union(make_df(spark, schemas.OBSERVATIONS_SCHEMA, invalid_rows)),
        )
    reasons = ["conflict", "conflict", "copy", "null_key", "unknown_station"]
    assert values(rejected_df, "reason") == [(reason,) for reason in reasons]
    assert store.readings().count() == NUM_READINGS - 1
    assert metrics.rows < 2.1 * NUM_READINGS


def test_ingest_stream_does_not_shuffle_unrelated_stored_rows(spark, store, traffic):
    timestamps = [NOW - age * DAY for age in range(6, 0, -1)]
    polls = [
        builders.poll(1, "new", *(builders.feature("new", ts) for ts in timestamps))
    ]
    polls = make_df(spark, schemas.RESPONSES_SCHEMA, polls)
    lookups = make_df(spark, schemas.RESPONSES_SCHEMA, [builders.description(1, "new")])
    stream = IngestStream(store, LandedFeed(polls, lookups))
    with traffic() as metrics:
        stream.apply(polls, 0)
        assert values(stream.result(), schemas.TIMESTAMP_COL) == [
            (ts,) for ts in timestamps
        ]
    assert metrics.rows < NUM_READINGS / 10


def test_get_latest_responses_does_not_shuffle_older_bodies(spark, traffic):
    bodies = [random.Random(seed).randbytes(5_000).hex() for seed in range(200)]
    polls = [
        builders.make_response(response_id, "S1", body)
        for response_id, body in enumerate(bodies)
    ]
    polls = make_df(spark, schemas.RESPONSES_SCHEMA, polls)
    with traffic() as metrics:
        latest_df = get_latest_responses(polls, polls.select("requested_id"))
        assert [row.body for row in latest_df.collect()] == bodies[-1:]
    assert metrics.bytes < sum(map(len, bodies)) / 20


def test_batch_is_not_shuffled_when_validated_against_large_stations_table(
    spark, traffic, tmp_path
):
    store = Store(spark, tmp_path)
    station_rows = [station(f"S{number}") for number in range(20_000)]
    store.upsert_stations(make_df(spark, schemas.STATIONS_SCHEMA, station_rows))
    rows = [builders.make_batch_row(1, pos, "X", NOW) for pos in range(NUM_READINGS)]
    stream = UpsertStream(store)
    with traffic({"spark.sql.autoBroadcastJoinThreshold": "2KB"}) as metrics:
        stream.apply(make_df(spark, schemas.BATCHES_SCHEMA, rows), 0)
    quarantined_df = store.run("deliveries-0").read("quarantine")
    assert values(quarantined_df.groupBy("reason").count()) == [
        ("unknown_station", NUM_READINGS)
    ]
    assert metrics.rows < len(station_rows) + NUM_READINGS / 10


def test_backfill_shuffles_only_refetched_stored_rows(spark, store, traffic):
    features = [
        builders.feature("S1", NOW - age * DAY, temperature=2.0) for age in range(1, 9)
    ]
    documents_df = make_df(
        spark, schemas.DOCUMENTS_SCHEMA, [{"document_id": 1, "features": features}]
    )
    with traffic() as metrics:
        report_df = merges.backfill(store, "run", documents_df)
    assert (
        values(report_df, "updated_rows") == [(1,)] * 8
        and store.readings().count() == NUM_READINGS
    )
    assert metrics.rows < NUM_READINGS / 10


def test_quarantine_replay_does_not_shuffle_store_or_log(spark, store, traffic):
    valid_rows = [row | {"load_seq": 1, "pos": pos} for pos, row in enumerate(READINGS)]
    quarantined_rows = [
        builders.make_batch_row(2, age, "new", NOW - age * DAY) for age in range(1, 9)
    ]
    ingestor = BatchIngestor(store)
    ingestor.offer(
        "offer", make_df(spark, schemas.BATCHES_SCHEMA, valid_rows + quarantined_rows)
    )
    store.upsert_stations(make_df(spark, schemas.STATIONS_SCHEMA, [station("new")]))
    with traffic() as metrics:
        assert values(ingestor.replay("replay")) == [(2, "released", 8, 8)]
    assert metrics.rows < NUM_READINGS / 10


def test_sensor_scoring_task_size_is_bounded(stations, readings, traffic):
    with traffic({ROWS_PER_TASK_SETTING: "5000"}) as metrics:
        assert len(score_sensors(readings, stations, NOW).collect()) == 2 * len(NAMES)
    assert metrics.largest_task < NUM_READINGS / 4


def run_load_job(job, name: str) -> list[tuple]:
    """Run the named load job with one new reading for station S0 and return its result."""
    return job(
        name,
        stations=STATIONS,
        weather_observations=READINGS,
        observation_responses=[
            builders.poll(1, "S0", builders.feature("S0", NOW - HOUR))
        ],
        station_responses=[builders.description(1, "S0")],
    )


def test_load_retry_does_not_reshuffle_store(job, traffic):
    with traffic() as metrics:
        assert run_load_job(job, "load_retry_after_stop")[0] == (
            "S0",
            200,
            201,
            NOW - HOUR,
        )
    assert metrics.rows < 1.2 * NUM_READINGS


def test_forecast_task_size_is_bounded(stations, readings, traffic):
    with traffic({ROWS_PER_TASK_SETTING: "1000"}) as metrics:
        assert forecast_rain(readings, NOW - DAY).count() == 23 * len(NAMES)
        assert forecast_temperature(readings, stations, NOW - DAY).count() == 23 * len(
            NAMES
        )
    assert metrics.largest_task < NUM_READINGS / 4


def test_second_load_does_not_reshuffle_store(job, traffic):
    cursors = NOW - 2 * HOUR, NOW - HOUR, NOW - HOUR
    with traffic() as metrics:
        assert run_load_job(job, "second_load") == [("S0", *cursors, 1, 0)]
    assert metrics.rows < 1.2 * NUM_READINGS


def test_initial_and_incremental_load_shuffle_each_reading_once_in_total(job, traffic):
    with traffic() as metrics:
        assert len(run_load_job(job, "incremental_load")) == NUM_READINGS + 1
    # Exclude the extra shuffle caused by this test sorting the result.
    assert metrics.rows - NUM_READINGS < 1.2 * NUM_READINGS


def test_initial_load_does_not_shuffle_measure_columns(
    spark, stations, traffic, tmp_path
):
    random_value = random.Random(0).random
    rows = [
        row | {name: random_value() for name in schemas.MEASURES} for row in READINGS
    ]
    input_df = make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows)
    with traffic() as metrics:
        store = Store(spark, tmp_path).fill(stations, input_df)
    assert values(store.readings().drop(schemas.DATE_COL)) == values(input_df)
    # The six random measures take 48 bytes per reading and compress poorly.
    assert metrics.bytes < 16 * NUM_READINGS


def test_long_history_upsert_validates_keys_and_writes_one_file_per_date(
    spark, tmp_path
):
    rows = [reading(name, NOW - age * DAY) for name in NAMES[:4] for age in range(60)]
    store = Store(spark, tmp_path)
    with pytest.raises(InvalidKeyError, match="S0"):
        store.upsert_readings(
            make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows + rows[:1])
        )
    input_df = make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows).repartitionByRange(
        4, schemas.STATION_COL
    )
    store.upsert_readings(input_df)
    assert values(store.readings().drop(schemas.DATE_COL)) == values(input_df)
    assert len(list(tmp_path.glob("weather_observations/*/*.parquet"))) == 60


def test_valid_features_are_not_shuffled_for_join_with_outcomes(
    spark, traffic, tmp_path
):
    timestamps = [NOW - age * HOUR for age in range(150, 0, -1)]
    polls = [
        builders.poll(1, "new", *(builders.feature("new", ts) for ts in timestamps)),
        builders.poll(
            2, "new", builders.feature("new", NOW), builders.feature("unknown", NOW)
        ),
    ]
    lookups = [builders.description(1, "new")]
    feed = LandedFeed(
        *(make_df(spark, schemas.RESPONSES_SCHEMA, rows) for rows in (polls, lookups))
    )
    load = Load(Store(spark, tmp_path), "run", feed, feed.requested_ids(), NOW)
    assert values(load.verdicts, "outcome") == [("loaded",), ("unknown_station",)]
    with traffic() as metrics:
        loaded_rows = outcomes.loaded_readings(load.features, load.verdicts).collect()
    assert sorted((row.response_id, row.pos) for row in loaded_rows) == [
        (1, pos) for pos in range(150)
    ]
    assert metrics.rows < 1.2 * len(timestamps)


@pytest.mark.parametrize("first_age", [0, 2 * 3600], ids=["appended", "corrected"])
def test_upsert_shuffles_large_partition_once_and_writes_small_partition_as_one_file(
    spark, store, traffic, monkeypatch, tmp_path, first_age
):
    monkeypatch.setattr(tables, "_ROWS_WORTH_A_FILE", 100, raising=False)
    dense_timestamps = [
        NOW - (first_age + age) * HOUR / 3600 for age in range(-1, 2000)
    ]
    small_partition_rows = [reading(name, NOW + 2 * DAY) for name in NAMES]
    rows = [
        reading("S0", ts, temperature=2.0) for ts in dense_timestamps
    ] + small_partition_rows
    with traffic({ROWS_PER_TASK_SETTING: "1000"}) as metrics:
        store.upsert_readings(make_df(spark, schemas.OBSERVATIONS_SCHEMA, rows))
    latest_by_key = {
        tuple(row[name] for name in schemas.READING_KEY): row for row in READINGS + rows
    }
    expected_df = make_df(
        spark, schemas.OBSERVATIONS_SCHEMA, list(latest_by_key.values())
    )
    assert values(store.readings().drop(schemas.DATE_COL)) == values(expected_df)
    assert len(list(tmp_path.glob("store/weather_observations/*-03-15/*.parquet"))) == 1
    # The Bloom filter on the incoming keys roughly doubles the shuffled row count.
    assert metrics.rows < 2.2 * len(rows)
