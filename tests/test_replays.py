"""Tests that replayed responses backfill gaps before the watermark without overwriting rows."""

import pytest

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    TICK,
    description,
    feature,
    make_df,
    poll,
    reading,
    make_response,
    station,
    values,
)
from windvane.cli import main
from windvane.loading.replays import replay_responses
from windvane.schemas import (
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
)
from windvane.sources.service import LandedFeed
from windvane.sources.store import Store
from windvane.streaming.ingest import IngestStream


def collect_temperatures(store: Store) -> list[tuple]:
    return values(store.readings(), *READING_KEY, "temperature")


def fail_after_upsert(patch: pytest.MonkeyPatch, store: Store) -> None:
    def upsert_then_fail(readings_df):
        Store.upsert_readings(store, readings_df)
        raise OSError("made-up outage")

    patch.setattr(store, "upsert_readings", upsert_then_fail)


def test_retried_replay_inserts_only_readings_not_already_stored_or_archived(
    spark, tmp_path
):
    archived_ts = NOW - 20 * DAY
    gap_ts = NOW - 8 * DAY
    existing_rows = [
        reading("A", archived_ts, temperature=1.0),
        reading("A", NOW, temperature=2.0),
    ]
    store = Store(spark, tmp_path)
    store.fill(
        make_df(spark, STATIONS_SCHEMA, [station("A")]),
        make_df(spark, OBSERVATIONS_SCHEMA, existing_rows),
    )
    store.retire(NOW)
    polls = [
        poll(
            1,
            "A",
            *(
                feature("A", ts, temperature=7)
                for ts in (archived_ts, gap_ts, NOW, NOW + TICK)
            ),
        ),
        poll(2, "A", feature("A", gap_ts, temperature=8)),
        poll(3, "A", feature("A", gap_ts + HOUR), feature("B", gap_ts)),
        poll(4, "A", feature("A", gap_ts + HOUR, temperature="warm")),
        make_response(5, "A", None, status=503),
    ]
    responses_df = make_df(spark, RESPONSES_SCHEMA, polls)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        fail_after_upsert(patch, store)
        replay_responses(store, "replay", responses_df, NOW)

    assert values(replay_responses(store, "replay", responses_df, NOW)) == [
        (1, "A", "loaded", 3, 0),
        (2, "A", "loaded", 1, 1),
        (3, "A", "unknown_station", 0, 0),
        (4, "A", "invalid_feature", 0, 0),
        (5, "A", "fetch_failed", 0, 0),
    ]
    assert collect_temperatures(store) == [("A", gap_ts, 8.0), ("A", NOW, 2.0)]
    assert values(store.run("replay").read("quarantine"), "response_id") == [
        (3,),
        (4,),
        (5,),
    ]


def test_out_of_order_response_is_retained_and_can_be_replayed(spark, tmp_path):
    lookups_df = make_df(
        spark, RESPONSES_SCHEMA, [description(1, "A"), description(2, "B")]
    )
    store = Store(spark, tmp_path)
    stream = IngestStream(store, LandedFeed(lookups_df.limit(0), lookups_df))

    def make_batch(*id_pairs: tuple[int, str]):
        polls = [
            poll(
                seq,
                station_id,
                feature(station_id, NOW - DAY + seq * HOUR, temperature=seq),
            )
            for seq, station_id in id_pairs
        ]
        return make_df(spark, RESPONSES_SCHEMA, polls)

    stream.apply(make_batch((3, "A")), 0)
    second_batch_df = make_batch((1, "A"), (2, "B"), (4, "A"), (5, "A"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="made-up"):
        fail_after_upsert(patch, store)
        stream.apply(second_batch_df, 1)
    stream.apply(second_batch_df, 1)

    late_responses = [
        values(store.run(f"ingest-{batch_id}").read("overtaken"), "response_id")
        for batch_id in (0, 1)
    ]
    assert late_responses == [[], [(1,)]]
    assert [row[2] for row in collect_temperatures(store)] == [3, 4, 5, 2]
    main(["replay", str(tmp_path), "ingest-1", "--part", "overtaken"])
    assert [row[2] for row in collect_temperatures(store)] == [1, 3, 4, 5, 2]
