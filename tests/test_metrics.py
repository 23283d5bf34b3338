"""Tests for the temperature and wind metrics and their export, using hand-written cases."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    TICK,
    utc_datetime,
    make_df,
    reading,
    records,
    values,
)
from windvane.operators.metrics import average_temperature, largest_wind_change
from windvane.schemas import OBSERVATIONS_SCHEMA
from windvane.sources.exports import publish_metrics


def test_average_temperature_covers_monday_to_sunday_and_ignores_nulls(spark):
    readings = [
        reading("A", utc_datetime("03-04") - TICK, temperature=50.0),
        reading("A", utc_datetime("03-04"), temperature=1.0),
        reading("A", utc_datetime("03-11") - TICK, temperature=1.01),
        reading("A", utc_datetime("03-11"), temperature=50.0),
        reading("a", utc_datetime("03-04"), temperature=None),
        reading("a", utc_datetime("03-05"), temperature=-1.0),
        reading("a", utc_datetime("03-06"), temperature=-1.01),
        reading("no thermometer", utc_datetime("03-05"), wind_speed=3.0),
    ]
    readings_df = make_df(spark, OBSERVATIONS_SCHEMA, readings)
    assert values(average_temperature(readings_df, NOW)) == [
        ("A", 1.01, utc_datetime("03-04"), utc_datetime("03-11") - TICK),
        ("a", -1.01, utc_datetime("03-05"), utc_datetime("03-06")),
    ]
    next_week_df = average_temperature(readings_df, NOW + 7 * DAY)
    assert values(next_week_df) == [
        ("A", 50.0, utc_datetime("03-11"), utc_datetime("03-11"))
    ]


def test_largest_wind_change_compares_only_readings_within_window(spark):
    start = NOW - 7 * DAY
    series = {
        "bridged": [(start, 5.0), (start + HOUR, None), (start + 2 * HOUR, 20.0)],
        "constant": [(start, 4.0), (NOW, 4.0)],
        "cut off": [(start - TICK, 100.0), (start, 5.0), (start + HOUR, 7.0)],
        "future": [(NOW - DAY, 5.0), (NOW + 2 * DAY, 50.0)],
        "single": [(NOW, 9.0)],
        "tied": [(start, 0.0), (start + HOUR, 10.0), (start + 2 * HOUR, 0.0)],
        # In floating point, 0.3 - 0.2 is slightly less than 0.2 - 0.1.
        "unrounded": [(start, 0.3), (start + HOUR, 0.2), (start + 2 * HOUR, 0.1)],
    }
    readings = [
        reading(station_id, ts, wind_speed=speed)
        for station_id in series
        for ts, speed in series[station_id]
    ]
    assert values(
        largest_wind_change(make_df(spark, OBSERVATIONS_SCHEMA, readings), NOW)
    ) == [
        ("bridged", 15.0, start, start + 2 * HOUR),
        ("constant", 0.0, start, NOW),
        ("cut off", 2.0, start, start + HOUR),
        ("future", 45.0, NOW - DAY, NOW + 2 * DAY),
        ("tied", 10.0, start, start + HOUR),
        ("unrounded", 0.1, start + HOUR, start + 2 * HOUR),
    ]


def test_export_writes_numbers_and_iso_timestamps_and_does_not_overwrite(
    spark, tmp_path
):
    readings = [
        reading('Ø "1"\n', utc_datetime("03-07"), temperature=1.5, wind_speed=2.0),
        reading(
            'Ø "1"\n',
            utc_datetime("03-08 10:00:00.25"),
            temperature=2.5,
            wind_speed=5.0,
        ),
    ]
    readings_df = make_df(spark, OBSERVATIONS_SCHEMA, readings)
    exported = records(
        publish_metrics(readings_df, NOW, str(tmp_path)).orderBy("metric")
    )
    common_fields = {
        "station_id": 'Ø "1"\n',
        "first_observation": "2024-03-07T00:00:00+00:00",
        "last_observation": "2024-03-08T10:00:00.250000+00:00",
    }
    assert [json.loads(row["json_record"]) for row in exported] == [
        common_fields | {"avg_temperature": 2.0},
        common_fields | {"max_wind_speed_change": 3.0},
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        publish_metrics(readings_df, NOW, str(tmp_path))
