"""Streaming results do not depend on input order, batch boundaries, restarts or replays."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, TimestampType

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    TICK,
    utc_datetime,
    make_batch_row,
    description,
    feature,
    make_df,
    poll,
    read_table,
    reading,
    records,
    make_response,
    values,
)
from tests.comparison import assert_matches_reference_sql, connect_duckdb
from windvane.plans.statements import build_statement
from windvane.plans.streams import hourly_ingest_stream
from windvane.plans.workspace import restore_store
from windvane.schemas import (
    BATCHES_SCHEMA,
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    RESPONSES_SCHEMA,
    STATION_COL,
    TIMESTAMP_COL,
    build_struct_type,
)
from windvane.sources.landing import LandingFolder
from windvane.sources.service import LandedFeed, RecordedTransport, Service
from windvane.sources.snapshot import Snapshot
from windvane.sources.store import Store
from windvane.streaming.cursors import advance_cursors
from windvane.streaming.digests import (
    LargestWindChange,
    ReportingSessions,
    WeeklyTemperature,
)
from windvane.streaming.ingest import IngestStream
from windvane.streaming.monitors import FetchHealth, StationHighWaterMarks
from windvane.streaming.upserts import UpsertStream


def land_and_run(job, df, crash: bool = False) -> None:
    """Land ``df`` and run the job once. With ``crash``, first fail a run just before it commits."""
    landing = LandingFolder(job.spark, f"{job.folder}/landing", df.schema)
    landing.land(df)
    if crash:

        def apply_and_fail(batch_df, batch_id):
            type(job).apply(job, batch_df, batch_id)
            raise OSError("made-up outage")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(job, "apply", apply_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                job.start(landing.follow()).awaitTermination()
    job.start(landing.follow()).awaitTermination()


STREAMS = {
    "stream_upsert_observations": lambda tables, folder: UpsertStream(
        restore_store(tables)
    ),
    "stream_weekly_temperature": lambda tables, folder: WeeklyTemperature(
        tables.spark, folder
    ),
    "stream_max_wind_change": lambda tables, folder: LargestWindChange(
        tables.spark, folder, lambda: NOW
    ),
    "stream_reporting_sessions": lambda tables, folder: ReportingSessions(
        tables.spark, folder
    ),
    "stream_station_marks": lambda tables, folder: StationHighWaterMarks(
        tables.readings(), folder
    ),
    "stream_fetch_health": lambda tables, folder: FetchHealth(tables.spark, folder),
}


@pytest.mark.parametrize("name", STREAMS)
def test_random_order_and_replay_do_not_change_result(spark, awkward, tmp_path, name):
    tables = Snapshot(spark, awkward)
    job = STREAMS[name](tables, tmp_path)
    input_df = (
        tables.observation_responses()
        if isinstance(job, FetchHealth)
        else tables.batches()
    )
    first_df, second_df = input_df.randomSplit([1.0, 1.0], seed=3)
    land_and_run(job, first_df)
    land_and_run(job, second_df, crash=True)
    assert_matches_reference_sql(name, job.result().toArrow(), awkward)

    if isinstance(job, UpsertStream):
        unchanged_df = tables.readings().join(job.result(), READING_KEY, "left_anti")
        merged_df = unchanged_df.union(job.result().select(*OBSERVATIONS_SCHEMA.names))
        assert values(job.store.readings(), *OBSERVATIONS_SCHEMA.names) == values(
            merged_df
        )
        reasons_df = (
            job.store.run("deliveries-0").read("quarantine").select("reason").distinct()
        )
        assert values(reasons_df) == [("null_key",), ("unknown_station",)]


def test_max_wind_change_handles_late_data_retraction_and_window_expiry(
    spark, tmp_path
):
    start = NOW - 7 * DAY
    job = LargestWindChange(spark, tmp_path, now=lambda: NOW)

    def run_batch(*speeds) -> list[tuple]:
        rows = [
            make_batch_row(seq, 0, "A", ts, wind_speed=speed)
            for seq, ts, speed in speeds
        ]
        land_and_run(job, make_df(spark, BATCHES_SCHEMA, rows))
        return values(job.result())

    assert run_batch((1, start, 0.0), (2, NOW, 10.0)) == [("A", 10.0, start, NOW)]
    job.now = lambda: NOW + HOUR
    assert run_batch((3, start + HOUR, 7.0)) == [("A", 3.0, start + HOUR, NOW)]
    assert run_batch((4, NOW, None)) == []


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = ReportingSessions(spark, tmp_path)
    timestamps = [NOW - 4 * HOUR, NOW + 4 * HOUR, NOW + 8 * HOUR + TICK]
    land_and_run(
        job,
        make_df(
            spark,
            BATCHES_SCHEMA,
            [make_batch_row(1, n, "A", ts) for n, ts in enumerate(timestamps)],
        ),
    )
    assert job.result().count() == 3
    land_and_run(
        job,
        make_df(
            spark,
            BATCHES_SCHEMA,
            [make_batch_row(2, 0, "A", NOW), make_batch_row(2, 1, "A", timestamps[0])],
        ),
    )
    first, second, third = timestamps
    assert values(job.result()) == [("A", first, second, 3), ("A", third, third, 1)]


def test_temperature_retraction_survives_log_compaction(spark, tmp_path):
    job = WeeklyTemperature(spark, tmp_path)
    monday = utc_datetime("03-04")

    def run_batch(*temperatures) -> list[tuple]:
        rows = [
            make_batch_row(seq, 0, "A", ts, temperature=value)
            for seq, ts, value in temperatures
        ]
        land_and_run(job, make_df(spark, BATCHES_SCHEMA, rows))
        return values(job.result())

    both_weeks = run_batch(
        (1, monday - TICK, 5.0), (2, monday, 1.0), (3, monday + DAY, 9.0)
    )
    assert [row[2:4] for row in both_weeks] == [(1, 5.0), (2, 5.0)]
    corrected = [("A", monday.date(), 2, 1.01, monday, monday + DAY)]
    assert run_batch((5, monday - TICK, None), (6, monday + DAY, 1.01)) == corrected
    job.log.compact()
    assert values(job.log.read(), "load_seq") == [(2,), (5,), (6,)]
    assert run_batch((4, monday - TICK, 7.0)) == corrected


def test_high_water_marks_prefer_streamed_row_on_tie_and_write_only_batch_stations(
    spark, tmp_path
):
    stored = [
        reading(name, NOW, temperature=1.0) for name in ("idle", "late", "on", "tie")
    ]
    job = StationHighWaterMarks(make_df(spark, OBSERVATIONS_SCHEMA, stored), tmp_path)
    for timestamps in (
        {"late": NOW - TICK, "on": NOW + TICK, "tie": NOW},
        {"new": NOW},
    ):
        rows = [
            make_batch_row(1, n, *key, wind_speed=2.0)
            for n, key in enumerate(timestamps.items())
        ]
        land_and_run(job, make_df(spark, BATCHES_SCHEMA, rows))
    assert values(job.result()) == [
        ("idle", NOW, 1.0, None, False),
        ("late", NOW, 1.0, None, False),
        ("new", NOW, None, 2.0, True),
        ("on", NOW + TICK, None, 2.0, True),
        ("tie", NOW, None, 2.0, False),
    ]
    assert spark.read.parquet(job.marks.data_path).count() == 4 + 3 + 1


def test_poll_is_counted_in_four_sliding_hour_windows(job):
    polls = [
        make_response(1, "A", None, None, NOW - TICK),
        make_response(2, "A", "not JSON", 200, NOW),
    ]
    assert job("stream_fetch_health", observation_responses=polls) == [
        (NOW - HOUR, 1, 1, 1, 1.0),
        *((NOW - minutes * MINUTE, 2, 1, 1, 0.5) for minutes in (45, 30, 15)),
        (NOW, 1, 0, 0, 0.0),
    ]


@pytest.mark.parametrize("partitions", ["1", "5"])
def test_latest_station_document_is_upserted_once(
    spark, settings, tmp_path, partitions
):
    store = Store(spark, tmp_path)

    def ingest(hour: int, *lookups: dict) -> set:
        requests = enumerate(
            (lookup["requested_id"] for lookup in lookups), start=10 * hour
        )
        ts = NOW + hour * HOUR
        polls = [
            poll(n, name, feature(name, ts), fetched_at=ts) for n, name in requests
        ]
        responses_df = make_df(spark, RESPONSES_SCHEMA, polls)
        service = Service(
            RecordedTransport(
                responses_df, make_df(spark, RESPONSES_SCHEMA, list(lookups))
            )
        )
        with settings({"spark.sql.shuffle.partitions": partitions}):
            land_and_run(IngestStream(store, service), responses_df)
        return set(tmp_path.glob("stations/*/*"))

    ingest(0, description(0, "A"), description(1, "B", name="old"))
    store.upsert_stations(store.stations().fillna({"station_name": "by hand"}))
    station_paths = ingest(1, description(0, "B", name="NEW"))
    assert values(store.stations(), STATION_COL, "station_name") == [
        ("A", "by hand"),
        ("B", "NEW"),
    ]
    assert ingest(2, description(0, "B", name="NEW")) == station_paths
    assert store.readings().count() == 4


def simulate_sequential_load(folder) -> list[tuple]:
    """Return the rows stored by loading responses one at a time, each from the current cursor."""
    with connect_duckdb(folder) as conn:
        features, lookups = (
            conn.sql(build_statement(name)).to_arrow_table().to_pylist()
            for name in ("checked_features", "latest_lookups")
        )
    canonical_ids = {
        row["requested_id"]: row[STATION_COL]
        for row in lookups
        if row["fetch_class"] == "ok"
    }
    known_ids = {row[STATION_COL] for row in read_table(folder, "stations")}
    stored = sorted(
        read_table(folder, "weather_observations"), key=lambda row: row[TIMESTAMP_COL]
    )
    cursors = {row[STATION_COL]: row[TIMESTAMP_COL] for row in stored}
    by_response = defaultdict(list)
    for row in sorted(features, key=lambda row: row["pos"]):
        by_response[row["response_id"]].append(row)

    loaded = {}
    for response in sorted(
        read_table(folder, "observation_responses"), key=lambda r: r["response_id"]
    ):
        requested_id, end = response["requested_id"], response["fetched_at"]
        rows = by_response[response["response_id"]]
        if requested_id not in canonical_ids or any(row["reason"] for row in rows):
            continue
        start = (
            cursors[requested_id] + SECOND if requested_id in cursors else end - 7 * DAY
        )
        window_rows = [row for row in rows if start <= row[TIMESTAMP_COL] <= end]
        if all(
            row[STATION_COL] in known_ids
            or row[STATION_COL] == canonical_ids[requested_id]
            for row in window_rows
        ):
            loaded |= {
                (row[STATION_COL], row[TIMESTAMP_COL]): row for row in window_rows
            }
            if station_timestamps := [
                row[TIMESTAMP_COL]
                for row in window_rows
                if row[STATION_COL] == requested_id
            ]:
                cursors[requested_id] = max(station_timestamps)
    return [
        tuple(loaded[key][name] for name in OBSERVATIONS_SCHEMA.names)
        for key in sorted(loaded)
    ]


def test_ingest_matches_sequential_load(spark, medium):
    assert values(hourly_ingest_stream(spark, str(medium))) == simulate_sequential_load(
        medium
    )


def test_ingest_handles_different_batch_boundaries_and_partial_write_failure(
    spark, awkward
):
    tables = Snapshot(spark, awkward)
    responses_df = tables.observation_responses()
    store = restore_store(tables)
    feed = LandedFeed(responses_df, tables.station_responses())
    # Responses stay ordered within each id, but some ids are ingested far ahead of others.
    in_first_batch = col("response_id") < when(
        col("requested_id") < "C", 300_000
    ).otherwise(50_000)
    land_and_run(IngestStream(store, feed), responses_df.filter(in_first_batch))

    original_upsert = store.upsert_readings

    def upsert_recent_and_fail(readings):
        original_upsert(readings.filter(col(TIMESTAMP_COL) > NOW - 3 * HOUR))
        raise OSError("made-up outage")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "upsert_readings", upsert_recent_and_fail)
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            land_and_run(
                IngestStream(store, feed), responses_df.filter(~in_first_batch)
            )

    restarted = IngestStream(store, feed)
    landing = LandingFolder(spark, f"{restarted.folder}/landing", responses_df.schema)
    restarted.start(landing.follow()).awaitTermination()
    assert values(restarted.result()) == simulate_sequential_load(awkward)
    reports = [
        row for n in (0, 1) for row in records(store.run(f"ingest-{n}").read("report"))
    ]
    assert len(reports) == responses_df.count()
    assert len({row["outcome"] for row in reports}) == 6
    assert restarted.result().join(store.stations(), STATION_COL, "left_anti").isEmpty()


def test_advance_cursors_matches_sequential_scan_with_subsecond_readings(spark):
    rng = random.Random(11)
    initial_cursors = {"marked": NOW + 5 * SECOND, "also marked": NOW - 30 * DAY}
    responses = []
    expected = []
    cursors = dict(initial_cursors)
    for i in range(1200):
        response_id = i * 500 + i // 400 * 2**30
        requested_id = rng.choice([*initial_cursors, "new", f"rare {i % 60}"])
        timestamps = [
            NOW + (i // 4 + rng.randint(-5, 3)) * SECOND * 0.4 for _ in range(2)
        ]
        own_latest = rng.choice([timestamps[0]] * 6 + [None, NOW - 8 * DAY])
        unknown_latest = rng.choice([None] * 6 + [timestamps[1], NOW - 8 * DAY])
        responses.append(
            {
                "response_id": response_id,
                "requested_id": requested_id,
                "fetched_at": NOW + HOUR,
                "own_latest": own_latest,
                "stranger_latest": unknown_latest,
            }
        )
        prev_cursor = cursors.get(requested_id)
        start = prev_cursor + SECOND if prev_cursor else NOW + HOUR - 7 * DAY
        if (
            own_latest
            and own_latest >= start
            and not (unknown_latest and unknown_latest >= start)
        ):
            cursors[requested_id] = own_latest
        expected.append(
            (response_id, requested_id, prev_cursor, cursors.get(requested_id))
        )

    timestamp_fields = dict.fromkeys(
        ["fetched_at", "own_latest", "stranger_latest"], TimestampType()
    )
    result_df = advance_cursors(
        make_df(
            spark,
            build_struct_type(
                response_id=LongType(), requested_id=StringType(), **timestamp_fields
            ),
            responses,
        ),
        spark.createDataFrame(
            initial_cursors.items(), "requested_id string, latest_observation timestamp"
        ),
    )
    assert values(result_df) == expected
