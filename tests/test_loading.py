"""Tests for load and merge outcomes, quarantining and failure recovery."""

import pytest

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    SECOND,
    TICK,
    make_batch_row,
    description,
    feature,
    make_df,
    poll,
    reading,
    make_response,
    station,
    values,
)
from windvane.loading import merges
from windvane.loading.imports import import_dump
from windvane.loading.incremental import Load, load_requests
from windvane.loading.quarantine import BatchIngestor
from windvane.operators.worklist import build_single_request
from windvane.schemas import (
    BATCHES_SCHEMA,
    DOCUMENTS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
    TIMESTAMP_COL,
)
from windvane.sources.service import LandedFeed
from windvane.sources.store import Store

MARK, LONG_AGO = NOW - 12 * HOUR, NOW - 20 * DAY

POLLS = [
    poll(
        1,
        "A",
        feature("A", MARK - HOUR, temperature=0),
        feature("A", MARK + SECOND / 2, temperature=0),
        feature("A", MARK + SECOND, temperature=1),
        feature("A", NOW, temperature=0),
        feature("A", NOW, temperature=None),
        feature("A", NOW + TICK, temperature=0),
        feature("stranger outside the window", LONG_AGO),
    ),
    poll(2, "DORMANT", feature("DORMANT", LONG_AGO + DAY, temperature=2)),
    poll(
        3,
        "old name",
        feature("NEW", NOW - 7 * DAY, temperature=3),
        feature("NEW", LONG_AGO),
    ),
    poll(4, "A", feature("A", MARK)),
    make_response(5, "A", None, status=None),
    poll(6, "BAD", feature("BAD", NOW), feature("BAD", NOW - HOUR, temperature="warm")),
    poll(7, "A", feature("A", NOW - HOUR), feature("stranger", NOW)),
    poll(8, "GONE", feature("A", NOW - 2 * HOUR)),
    poll(9, "IDLE"),
]
LOOKUPS = [
    description(1, "A", name="renamed"),
    description(2, "DORMANT"),
    description(3, "old name", "NEW"),
    description(4, "BAD"),
    description(5, "GONE"),
    make_response(6, "GONE", "{}", status=503),
    description(7, "IDLE"),
]
EXPECTED_READINGS = [
    ("A", MARK, 9.0),
    ("A", MARK + SECOND, 1.0),
    ("A", NOW, None),
    ("DORMANT", LONG_AGO, None),
    ("DORMANT", LONG_AGO + DAY, 2.0),
    ("NEW", NOW - 7 * DAY, 3.0),
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    readings = [reading("A", MARK, temperature=9.0), reading("DORMANT", LONG_AGO)]
    return Store(spark, tmp_path).fill(
        make_df(spark, STATIONS_SCHEMA, [station("A"), station("DORMANT")]),
        make_df(spark, OBSERVATIONS_SCHEMA, readings),
    )


@pytest.fixture
def feed(spark) -> LandedFeed:
    return LandedFeed(
        make_df(spark, RESPONSES_SCHEMA, POLLS),
        make_df(spark, RESPONSES_SCHEMA, LOOKUPS),
    )


def collect_temperatures(store: Store) -> list[tuple]:
    return values(store.readings(), *READING_KEY, "temperature")


def test_load_upserts_new_readings_and_isolates_failures(store, feed):
    report_df = Load(store, "run", feed, feed.requested_ids(), NOW).execute()
    assert values(
        report_df, "response_id", "load_mode", "outcome", "rows_upserted"
    ) == [
        (1, "incremental", "loaded", 3),
        (2, "incremental", "loaded", 1),
        (3, "first", "loaded", 1),
        (4, "incremental", "empty", 0),
        (5, "incremental", "fetch_failed", 0),
        (6, "first", "invalid_feature", 0),
        (7, "incremental", "unknown_station", 0),
        (8, "first", "station_fetch_failed", 0),
        (9, "first", "empty", 0),
    ]
    assert collect_temperatures(store) == EXPECTED_READINGS
    assert values(store.stations(), "station_id", "station_name") == [
        ("A", "renamed"),
        ("BAD", None),
        ("DORMANT", None),
        ("NEW", None),
    ]
    assert values(
        store.run("run").read("quarantine"), "response_id", "message", "body"
    ) == [
        (5, "observations: unreachable", None),
        (6, "feature: bad_measure", POLLS[5]["body"]),
        (7, "no station 'stranger'", POLLS[6]["body"]),
        (8, "station: unavailable", POLLS[7]["body"]),
    ]


def test_retry_completes_load_that_failed_after_watermark_advanced(
    spark, store, feed, monkeypatch
):
    def upsert_latest_then_fail(readings_df):
        Store(spark, store.root).upsert_readings(
            readings_df.filter(readings_df[TIMESTAMP_COL] == NOW)
        )
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "upsert_readings", upsert_latest_then_fail)
        Load(store, "run", feed, feed.requested_ids(), NOW).execute()
    assert len(collect_temperatures(store)) == 3

    Load(store, "run", feed, feed.requested_ids(), NOW + DAY).execute()
    assert collect_temperatures(store) == EXPECTED_READINGS

    # Rerunning a completed run is a no-op and must not overwrite later writes.
    store.upsert_readings(
        make_df(spark, OBSERVATIONS_SCHEMA, [reading("A", NOW, temperature=4.0)])
    )
    Load(store, "run", feed, feed.requested_ids(), NOW).execute()
    assert ("A", NOW, 4.0) in collect_temperatures(store)


def test_loads_only_requested_ids_and_records_rejected_requests(spark, store, feed):
    explicit_request_df = build_single_request(spark, NOW, ["DORMANT", "unheard of"])
    requests_df = explicit_request_df.union(build_single_request(spark, NOW))
    assert values(load_requests(store, "run", feed, requests_df, NOW)) == [
        ("DORMANT", 1, 1),
        ("unheard of", 1, 0),
    ]
    assert len(collect_temperatures(store)) == 3
    assert values(store.run("run").read("refused_requests"), "outcome") == [
        ("no_default",)
    ]


def test_batches_are_accepted_or_quarantined_atomically(spark, store):
    rows = [
        make_batch_row(1, 0, "A", MARK, temperature=1.0),
        make_batch_row(1, 1, "A", MARK, temperature=None),
        make_batch_row(1, 1, "A", MARK, temperature=None),
        make_batch_row(2, 0, "A", MARK, temperature=2.0),
        make_batch_row(2, 1, "A", None),
        make_batch_row(3, 0, "a", NOW),
        make_batch_row(3, 0, "a", NOW),
    ]
    batches_df = make_df(spark, BATCHES_SCHEMA, rows)
    report_df = merges.merge_batches(store, "merge", batches_df)
    assert values(report_df, "load_seq", "rows_upserted") == [(1, 2), (2, 0), (3, 0)]
    assert collect_temperatures(store) == [
        ("A", MARK, None),
        ("DORMANT", LONG_AGO, None),
    ]

    split_run = store.run("split")
    merges.split_batches(split_run, batches_df, store.stations())
    assert values(split_run.read("accepted"), "load_seq", "pos") == [(1, 0), (1, 1)]
    for run in (split_run, store.run("merge")):
        assert values(run.read("quarantine"), "load_seq", "pos", "reason") == [
            (2, 0, "null_key"),
            (2, 1, "null_key"),
            (3, 0, "unknown_station"),
        ]


def test_backfill_ignores_watermark_and_quarantines_individual_features(spark, store):
    features = [
        feature("A", MARK, temperature=8.0),
        feature("A", MARK - HOUR, temperature=7.0),
        feature("A", MARK, temperature=float("nan")),
        feature("stranger", MARK),
    ]
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [{"document_id": 1, "features": features}]
    )
    assert values(merges.backfill(store, "first", documents_df)) == [
        (MARK.date(), 1, 1, 0)
    ]
    assert values(merges.backfill(store, "again", documents_df)) == [
        (MARK.date(), 0, 0, 2)
    ]
    assert collect_temperatures(store)[:2] == [
        ("A", MARK - HOUR, 7.0),
        ("A", MARK, 8.0),
    ]
    assert values(store.run("first").read("quarantine"), "pos", "reason") == [
        (2, "bad_measure"),
        (3, "unknown_station"),
    ]


def test_import_loads_or_rejects_every_row_and_is_idempotent(spark, store):
    keys = [
        (None, NOW),
        ("A", None),
        ("a", NOW),
        ("a", NOW),
        *[("A", NOW)] * 3,
        ("A", LONG_AGO),
    ]
    rows = [reading(*key, temperature=1.0) for key in keys] + [reading("A", LONG_AGO)]
    for run_id in ("import", "again"):
        rejected_df = import_dump(
            store, run_id, make_df(spark, OBSERVATIONS_SCHEMA, rows)
        )
        assert values(rejected_df, "reason", *READING_KEY) == [
            *[("conflict", "A", LONG_AGO)] * 2,
            *[("copy", "A", NOW)] * 2,
            ("null_key", None, NOW),
            ("null_key", "A", None),
            *[("unknown_station", "a", NOW)] * 2,
        ]
        assert collect_temperatures(store) == [
            ("A", MARK, 9.0),
            ("A", NOW, 1.0),
            ("DORMANT", LONG_AGO, None),
        ]


def test_released_batch_overwrites_earlier_batches_but_not_later_ones(spark, store):
    keys_by_batch = {
        1: [("A", MARK)],
        2: [("A", MARK), ("A", NOW), ("NEW", NOW)],
        3: [("A", NOW)],
        4: [("NEW", NOW), ("NEW", None)],
        5: [("never", NOW)],
    }
    ingestor = BatchIngestor(store)
    for run_id, load_seqs in (("first", (1, 2, 4)), ("second", (3, 4, 5))):
        keys = (
            (seq, pos, *key)
            for seq in load_seqs
            for pos, key in enumerate(keys_by_batch[seq])
        )
        rows = [make_batch_row(*key, temperature=float(key[0])) for key in keys]
        ingestor.offer(run_id, make_df(spark, BATCHES_SCHEMA, rows))
    store.upsert_stations(make_df(spark, STATIONS_SCHEMA, [station("NEW")]))

    still_quarantined = [(4, "null_key", 2, 0), (5, "unknown_station", 1, 0)]
    assert values(ingestor.replay("replay")) == [
        (2, "released", 3, 2),
        *still_quarantined,
    ]
    assert values(ingestor.replay("again")) == still_quarantined
    assert values(ingestor.quarantine.read(), "load_seq", "pos") == [
        (4, 0),
        (4, 1),
        (5, 0),
    ]
    assert [row[2] for row in collect_temperatures(store)] == [2.0, 3.0, None, 2.0]
