"""Tests for the store's tables and run folders."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from tests.builders import DAY, HOUR, NOW, make_df, reading, station, values
from windvane.schemas import (
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    STATIONS_SCHEMA,
    TIMESTAMP_COL,
)
from windvane.sources.runs import RunFolder
from windvane.sources.store import Store
from windvane.sources.tables import InvalidKeyError, MergeOnReadTable


@pytest.fixture
def store(spark, tmp_path) -> Store:
    stations = [
        station("A", 1.0, 2.0, station_name="Hill", station_timezone="UTC"),
        station("B"),
    ]
    readings = [
        reading("A", NOW - age * DAY, temperature=1.0, wind_speed=2.0)
        for age in range(3)
    ]
    return Store(spark, tmp_path / "the store").fill(
        make_df(spark, STATIONS_SCHEMA, stations),
        make_df(spark, OBSERVATIONS_SCHEMA, readings),
    )


def list_partition_files(store: Store, day: str = "*") -> set[Path]:
    root = Path(store.root.removeprefix("file:"))
    return set(root.glob(f"weather_observations/observation_date=*{day}/*.parquet"))


def test_upsert_replaces_whole_rows_and_rewrites_only_changed_partitions(spark, store):
    files_before = {day: list_partition_files(store, day) for day in ("11", "12", "13")}
    incoming = [
        reading("A", NOW, temperature=5.0),
        reading("A", NOW - DAY, temperature=1.0, wind_speed=2.0),
        reading("B", NOW - DAY, temperature=7.0),
    ]
    store.upsert_readings(make_df(spark, OBSERVATIONS_SCHEMA, incoming))
    assert values(store.readings(), *READING_KEY, "temperature", "wind_speed") == [
        ("A", NOW - 2 * DAY, 1.0, 2.0),
        ("A", NOW - DAY, 1.0, 2.0),
        ("A", NOW, 5.0, None),
        ("B", NOW - DAY, 7.0, None),
    ]
    assert list_partition_files(store, "11") == files_before["11"]
    assert list_partition_files(store, "12") > files_before["12"]
    assert list_partition_files(store, "13").isdisjoint(files_before["13"])

    files_after = list_partition_files(store)
    store.upsert_readings(make_df(spark, OBSERVATIONS_SCHEMA, incoming))
    store.upsert_readings(make_df(spark, OBSERVATIONS_SCHEMA, []))
    assert list_partition_files(store) == files_after


def test_watermarks_advance_monotonically_with_upserts(spark, store):
    assert values(store.marks()) == [("A", NOW)]
    late_and_new_rows = [reading("A", NOW - HOUR), reading("B", NOW + DAY)]
    store.upsert_readings(make_df(spark, OBSERVATIONS_SCHEMA, late_and_new_rows))
    assert values(store.marks()) == [("A", NOW), ("B", NOW + DAY)]
    assert (
        values(store.marks("A"))
        == values(store.marks(["A", "unheard of"]))
        == [("A", NOW)]
    )
    assert values(store.marks([])) == []


def test_upsert_appends_watermark_deltas_until_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(MergeOnReadTable, "ADDITIONS_BETWEEN_MERGES", 2)
    store.marks()
    row_counts = []
    for hour in range(3):
        store.upsert_readings(
            make_df(spark, OBSERVATIONS_SCHEMA, [reading("B", NOW + hour * HOUR)])
        )
        row_counts.append(spark.read.parquet(f"{store.root}/marks").count())
    assert row_counts == [2, 3, 2]
    assert values(store.marks()) == [("A", NOW), ("B", NOW + 2 * HOUR)]


@pytest.mark.parametrize("bad", [("B", NOW), (None, NOW), ("B", None)])
def test_readings_table_rejects_null_and_duplicate_keys(spark, store, tmp_path, bad):
    rows_before = values(store.readings())
    invalid_df = make_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [reading("B", NOW), reading("A", NOW), reading(*bad)],
    )
    with pytest.raises(InvalidKeyError, match="null or repeated"):
        store.upsert_readings(invalid_df)
    with pytest.raises(InvalidKeyError, match="null or repeated"):
        Store(spark, tmp_path / "new").fill(store.stations(), invalid_df)
    assert values(store.readings()) == rows_before
    assert Store(spark, tmp_path / "new").readings().isEmpty()


@pytest.mark.parametrize("bad", ["C", None])
def test_stations_table_rejects_null_and_duplicate_ids(spark, store, bad):
    with pytest.raises(InvalidKeyError, match="null or repeated"):
        store.upsert_stations(
            make_df(spark, STATIONS_SCHEMA, [station("C"), station(bad)])
        )
    assert store.stations().count() == 2


def test_station_upsert_overwrites_missing_fields_with_null(spark, store):
    incoming = [station("A", station_name="Ridge"), station("C")]
    store.upsert_stations(make_df(spark, STATIONS_SCHEMA, incoming))
    store.upsert_stations(make_df(spark, STATIONS_SCHEMA, []))
    assert values(store.stations()) == [
        ("A", "Ridge", None, None, None),
        ("B", None, None, None, None),
        ("C", None, None, None, None),
    ]


def test_failed_write_leaves_stations_unchanged(spark, store):
    rows_before = values(store.stations())
    with pytest.raises(Exception, match="made-up failure"):
        failing_col = raise_error("made-up failure").cast("string")
        store.upsert_stations(store.stations().withColumn("station_name", failing_col))
    assert values(store.stations()) == rows_before


def test_dates_outside_python_datetime_range_can_be_inserted_and_updated(spark, store):
    out_of_range_ts = explode(
        lit(["9999-12-31T23:00:00-05:00", "0001-01-01T00:00:00+05:00"])
    )
    for temperature in (8.0, 9.0):
        base_df = make_df(
            spark, OBSERVATIONS_SCHEMA, [reading("B", None, temperature=temperature)]
        )
        input_df = base_df.withColumn(TIMESTAMP_COL, out_of_range_ts).withColumn(
            TIMESTAMP_COL, col(TIMESTAMP_COL).cast("timestamp")
        )
        store.upsert_readings(input_df)
    assert values(store.readings().filter("station_id = 'B'"), "temperature") == [
        (9.0,),
        (9.0,),
    ]


def test_compaction_merges_files_and_keeps_rows(spark, store):
    store.upsert_readings(
        make_df(spark, OBSERVATIONS_SCHEMA, [reading("A", NOW + HOUR)])
    )
    rows_before = values(store.readings())
    assert len(list_partition_files(store, "13")) == 2
    store.compact(date(2024, 3, 13), date(2024, 3, 13))
    assert len(list_partition_files(store, "13")) == 1
    assert values(store.readings()) == rows_before


def test_catalog_tables_are_queryable_by_name_and_reflect_upserts(spark, store):
    catalog_store = Store(spark, store.root, namespace="followed").create().create()
    count_query = "SELECT count(*) FROM followed.weather_observations NATURAL JOIN followed.stations"
    assert spark.table("followed.stations").schema == STATIONS_SCHEMA
    assert spark.sql(count_query).first()[0] == 3

    catalog_store.upsert_stations(make_df(spark, STATIONS_SCHEMA, [station("C")]))
    catalog_store.upsert_readings(
        make_df(
            spark, OBSERVATIONS_SCHEMA, [reading("C", NOW + DAY), reading("A", NOW)]
        )
    )
    assert spark.sql(count_query).first()[0] == 4


def test_new_store_at_relative_path_has_empty_tables_with_expected_schemas(
    spark, tmp_path
):
    store = Store(spark, os.path.relpath(tmp_path), namespace="fresh").create()
    assert store.stations().schema == STATIONS_SCHEMA and store.stations().isEmpty()
    stored_df = spark.table("fresh.weather_observations")
    assert (
        stored_df.drop("observation_date").schema == OBSERVATIONS_SCHEMA
        and stored_df.isEmpty()
    )


def test_two_stores_cannot_share_a_namespace(spark, tmp_path):
    Store(spark, tmp_path / "first", namespace="taken").create()
    with pytest.raises(ValueError, match="does not belong"):
        Store(spark, tmp_path / "second", namespace="taken").create()


@pytest.mark.parametrize("name", ["", "../elsewhere", "a b", "a`b"])
def test_run_ids_are_validated_to_prevent_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="may hold only"):
        Store(spark, tmp_path).run(name)


def test_checkpointed_step_is_reused_and_partial_write_is_ignored(spark, tmp_path):
    partial_file = tmp_path / "step" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("made-up remains of a write that broke off")
    run = RunFolder(spark, tmp_path)
    assert not run.has("step")
    assert values(run.pin("step", spark.range(2))) == [(0,), (1,)]
    assert values(run.pin("step", lambda: pytest.fail("built twice"))) == [(0,), (1,)]
    assert run.read("step").count() == 2 and partial_file.exists()
