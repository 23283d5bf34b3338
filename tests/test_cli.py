"""End-to-end CLI tests, from the initial load to publishing metrics."""

import json

import pytest

from tests.builders import (
    DAY,
    NOW,
    description,
    feature,
    make_df,
    poll,
    values,
    write_snapshot,
)
from windvane.cli import main
from windvane.schemas import RESPONSES_SCHEMA
from windvane.sources.landing import LandingFolder


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_load_ingest_query_and_publish(spark, tmp_path, capsys):
    readings = [
        feature("A", NOW - n * DAY, temperature=n, wind_speed=n * n) for n in (5, 4, 3)
    ]
    snapshot_path = write_snapshot(
        tmp_path,
        observation_responses=[poll(1, "A", *readings[:2])],
        station_responses=[description(1, "A", name="Hill")],
    )
    store_path = tmp_path / "store"
    source_args = ("--recorded", snapshot_path)
    as_of_args = ("--as-of", NOW.isoformat())

    run(
        "load",
        store_path,
        *source_args,
        *as_of_args,
        "--default-stations",
        '["A", "B"]'
    )
    stdout = capsys.readouterr().out
    assert "2 rows upserted" in stdout and "observations: not_found" in stdout

    landing = LandingFolder(spark, str(tmp_path / "landing"), RESPONSES_SCHEMA)
    landing.land(make_df(spark, RESPONSES_SCHEMA, [poll(2, "A", *readings)]))
    run("ingest", store_path, landing.path, *source_args, "--once")

    query = """SELECT station_name, count(*) AS n FROM weather.stations
               JOIN weather.weather_observations USING (station_id) GROUP BY 1"""
    run("sql", store_path, query, "--output", tmp_path / "answer")
    assert values(spark.read.parquet(str(tmp_path / "answer"))) == [("Hill", 3)]

    run("metrics", store_path, tmp_path / "export", *as_of_args)
    (metrics_file,) = (tmp_path / "export" / "avg_temperature").glob("*.json")
    assert json.loads(metrics_file.read_text())["avg_temperature"] == 4.0


def test_runs_job_by_name(spark, small, capsys):
    run("job", "stale_stations", small)
    assert "cursor_state" in capsys.readouterr().out


def test_load_requires_stations(capsys):
    with pytest.raises(SystemExit):
        run("load", "somewhere", "--url", "https://service.example")
    assert "--stations" in capsys.readouterr().err
