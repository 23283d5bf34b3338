"""Tests for recovery from failures at each partition swap step, and for data loss detection."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    description,
    feature,
    make_df,
    poll,
    reading,
    station,
    values,
)
from windvane.loading.incremental import Load
from windvane.operators.metrics import average_temperature
from windvane.plans.drills.faults import FaultInjectingFileSystem, InjectedFailure
from windvane.schemas import (
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    RESPONSES_SCHEMA,
    STATION_COL,
    STATIONS_SCHEMA,
)
from windvane.sources.files import FileSystemClient
from windvane.sources.service import LandedFeed
from windvane.sources.store import Store
from windvane.sources.tables import DataLossError, to_epoch_day


class FailingFiles(FileSystemClient):
    """File system client that allows `max_moves` moves, then raises on any further move."""

    def __init__(self, spark, max_moves: int):
        super().__init__(spark)
        self._moves_left = max_moves

    def move(self, source: str, target: str) -> None:
        self._moves_left -= 1
        if self._moves_left < 0:
            raise InjectedFailure("made-up outage")
        super().move(source, target)


def make_store(spark, root_dir: Path, ages=(0, 1, 2)) -> Store:
    readings = [
        reading(station_id, NOW - age * DAY, temperature=1.0)
        for station_id in "AB"
        for age in ages
    ]
    stations_df = make_df(
        spark, STATIONS_SCHEMA, [station(station_id) for station_id in "ABC"]
    )
    return Store(spark, root_dir).fill(
        stations_df, make_df(spark, OBSERVATIONS_SCHEMA, readings)
    )


def test_multi_partition_swap_is_atomic_at_every_failure_point(spark, tmp_path):
    store = make_store(spark, tmp_path)
    for moves in count():
        before = values(store.readings())
        rows = [
            reading("A", NOW - age * DAY, temperature=10.0 + moves) for age in (0, 2)
        ]
        updates_df = make_df(spark, OBSERVATIONS_SCHEMA, rows)
        try:
            Store(spark, tmp_path, files=FailingFiles(spark, moves)).upsert_readings(
                updates_df
            )
            break
        except InjectedFailure:
            after_failure = values(store.readings())
        store.upsert_readings(updates_df)
        after_retry = values(store.readings())
        assert after_failure == (after_retry if moves else before)
        assert [row[2] for row in after_retry] == [
            10.0 + moves,
            1.0,
            10.0 + moves,
            1.0,
            1.0,
            1.0,
        ]
    assert moves == 6


def test_retry_after_failed_stations_swap_matches_uninterrupted_load(spark, tmp_path):
    polls = [poll(1, "A", feature("A", NOW + HOUR))]
    lookups = [description(1, "A", name="new")]
    feed = LandedFeed(
        make_df(spark, RESPONSES_SCHEMA, polls),
        make_df(spark, RESPONSES_SCHEMA, lookups),
    )

    def run_load(store: Store) -> tuple:
        Load(store, "run", feed, feed.requested_ids(), NOW + DAY).execute()
        return values(store.stations()), values(store.readings()), values(store.marks())

    store = make_store(spark, tmp_path / "broken")
    with pytest.raises(InjectedFailure):
        run_load(Store(spark, store.root, files=FaultInjectingFileSystem(spark)))
    assert not (tmp_path / "broken/stations/edition=current").exists()
    assert values(store.stations(), STATION_COL) == [("A",), ("B",), ("C",)]
    with pytest.raises(OSError, match="has to be retried"):
        Store(spark, store.root, namespace="unsettled").register()
    assert run_load(store) == run_load(make_store(spark, tmp_path / "undisturbed"))


@pytest.mark.parametrize("lost", ["stations", "stations/edition=current"])
def test_missing_stations_directory_raises_data_loss_error(spark, tmp_path, lost):
    store = make_store(spark, tmp_path)
    (tmp_path / lost).rename(tmp_path / "mislaid")
    for operation in (store.stations, store.create):
        with pytest.raises(DataLossError):
            operation()


def test_missing_date_partition_raises_only_when_accessed(spark, tmp_path):
    store = make_store(spark, tmp_path)
    store.upsert_readings(
        make_df(spark, OBSERVATIONS_SCHEMA, [reading("A", NOW + DAY)])
    )
    (tmp_path / "weather_observations/observation_date=2024-03-14").rename(
        tmp_path / "mislaid"
    )
    assert store.readings({to_epoch_day(date(2024, 3, 13))}).count() == 2
    with pytest.raises(DataLossError, match="2024-03-14"):
        store.readings()
    with pytest.raises(DataLossError, match="2024-03-14"):
        store.upsert_readings(
            make_df(spark, OBSERVATIONS_SCHEMA, [reading("B", NOW + DAY)])
        )


@pytest.mark.parametrize("moves", [2, 4, 6])
def test_archival_recovers_from_failure_and_preserves_watermarks_and_metrics(
    spark, tmp_path, moves
):
    store = make_store(spark, tmp_path, ages=(20, 10))
    cutoff_reading = reading("A", NOW - 9 * DAY, temperature=2.0)
    store.upsert_readings(make_df(spark, OBSERVATIONS_SCHEMA, [cutoff_reading]))
    metric_before = values(average_temperature(store.readings(), NOW))
    with pytest.raises(InjectedFailure):
        Store(spark, tmp_path, files=FailingFiles(spark, moves)).retire(NOW)
    store.retire(NOW)

    retained_keys = [("A", NOW - 9 * DAY), ("B", NOW - 10 * DAY)]
    archived_keys = [
        ("A", NOW - 20 * DAY),
        ("A", NOW - 10 * DAY),
        ("B", NOW - 20 * DAY),
    ]
    assert (
        values(store.readings(), *READING_KEY) == values(store.marks()) == retained_keys
    )
    assert values(store.history(), *READING_KEY) == archived_keys
    assert values(average_temperature(store.readings(), NOW)) == metric_before
    assert not list(tmp_path.glob("*.swaps/pending"))

    paths_before_rerun = set(tmp_path.rglob("*"))
    store.retire(NOW)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
