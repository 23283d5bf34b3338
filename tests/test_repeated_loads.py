"""Tests comparing consecutive loads into one store with a Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests.builders import DAY, NOW, SECOND, utc_datetime, read_table, values
from tests.comparison import connect_duckdb
from windvane.plans.drills import live_service_load
from windvane.plans.loads import second_load
from windvane.plans.statements import build_statement
from windvane.schemas import STATION_COL, TIMESTAMP_COL


class ReferenceStore:
    """In-memory model of a snapshot's watermarks, station names and DuckDB-parsed responses."""

    def __init__(self, folder):
        query_names = (
            "checked_features",
            "classified_polls",
            "flatten_stations",
            "station_worklist",
        )
        with connect_duckdb(folder) as conn:
            features, polls, lookups, worklist = (
                conn.sql(build_statement(name)).to_arrow_table().to_pylist()
                for name in query_names
            )
        self.requested = {row["requested_id"] for row in worklist} - {None}
        self.features = defaultdict(list)
        for row in features:
            self.features[row["response_id"]].append(row)

        def join_raw_and_sort(table_name, parsed_rows):
            raw_by_id = {
                row["response_id"]: row for row in read_table(folder, table_name)
            }
            rows = (raw_by_id[row["response_id"]] | row for row in parsed_rows)
            return sorted(rows, key=lambda row: row["response_id"])

        self.polls = join_raw_and_sort("observation_responses", polls)
        self.lookups = join_raw_and_sort("station_responses", lookups)
        self.names = {
            row[STATION_COL]: row["station_name"]
            for row in read_table(folder, "stations")
        }
        readings = sorted(
            read_table(folder, "weather_observations"),
            key=lambda row: row[TIMESTAMP_COL],
        )
        self.marks = {row[STATION_COL]: row[TIMESTAMP_COL] for row in readings}

    def start(self, requested_id, now):
        return (
            self.marks[requested_id] + SECOND
            if requested_id in self.marks
            else now - 7 * DAY
        )

    def load(self, polls, lookups, now) -> list[tuple]:
        """Simulate a load and return each poll's requested ID, outcome and loaded row count."""
        latest_lookups = {row["requested_id"]: row for row in lookups}
        valid_lookups = {
            requested_id: row
            for requested_id, row in latest_lookups.items()
            if row["fetch_class"] == "ok"
        }
        batches = []
        for poll in polls:
            start, rows = (
                self.start(poll["requested_id"], now),
                self.features[poll["response_id"]],
            )
            batches.append(
                [
                    row
                    for row in rows
                    if row["reason"] or start <= row[TIMESTAMP_COL] <= now
                ]
            )
        active_ids = {
            poll["requested_id"] for poll, batch in zip(polls, batches) if batch
        }
        station_updates = [
            valid_lookups[requested_id]
            for requested_id in active_ids & valid_lookups.keys()
        ]
        for row in sorted(station_updates, key=lambda row: row["response_id"]):
            self.names[row[STATION_COL]] = row["station_name"]

        report = []
        for poll, batch in zip(polls, batches):
            failures = {
                "fetch_failed": poll["fetch_class"] != "ok",
                "empty": not batch,
                "station_fetch_failed": poll["requested_id"] not in valid_lookups,
                "invalid_feature": any(row["reason"] for row in batch),
                "unknown_station": any(
                    row[STATION_COL] not in self.names for row in batch
                ),
            }
            outcome = next(filter(failures.get, failures), "loaded")
            loaded_rows = batch if outcome == "loaded" else []
            for row in loaded_rows:
                self.marks[row[STATION_COL]] = max(
                    row[TIMESTAMP_COL],
                    self.marks.get(row[STATION_COL], row[TIMESTAMP_COL]),
                )
            report.append((poll["requested_id"], outcome, len(loaded_rows)))
        return report


@pytest.mark.parametrize("snapshot", ["awkward", "medium"])
def test_second_load_resumes_from_first_load_watermarks(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    reference = ReferenceStore(snapshot_dir)
    watermarks = []
    counts_per_load = [Counter(), Counter()]
    for row_counts in counts_per_load:
        watermarks.append(dict(reference.marks))
        for requested_id, _, count in reference.load(
            reference.polls, reference.lookups, NOW
        ):
            row_counts[requested_id] += count
    columns = [*watermarks, reference.marks, *counts_per_load]
    expected = [
        (requested_id, *(column.get(requested_id) for column in columns))
        for requested_id in sorted(counts_per_load[0])
    ]
    assert values(second_load(spark, str(snapshot_dir))) == expected
    assert counts_per_load[0].total() > counts_per_load[1].total() > 0


def test_simulated_half_day_schedule_retries_once_and_skips_missed_runs(spark, medium):
    run_times = [
        utc_datetime(f"03-12 {time}")
        for time in ("13:05", "14", "15", "16", "20", "21", "23")
    ]
    reference, expected = ReferenceStore(medium), []
    for now in [*run_times, utc_datetime("03-13 00:05")]:
        polls, lookups = (
            [
                row
                for row in rows
                if row["fetched_at"] <= now
                and row["requested_id"] in reference.requested
            ]
            for rows in (reference.polls, reference.lookups)
        )
        window_starts = {
            requested_id: reference.start(requested_id, now)
            for requested_id in sorted(reference.requested)
        }
        latest_polls = list({row["requested_id"]: row for row in polls}.values())
        report = {
            requested_id: result
            for requested_id, *result in reference.load(latest_polls, lookups, now)
        }
        for requested_id, start in window_starts.items():
            outcome = report.get(requested_id, ("fetch_failed", 0))
            expected.append(
                (now, requested_id, start, *outcome, reference.names.get(requested_id))
            )
    assert values(live_service_load(spark, str(medium))) == expected
