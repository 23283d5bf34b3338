"""Tests for the load audit and preview jobs, using hand-computed expected results."""

from tests.builders import (
    DAY,
    HOUR,
    NOW,
    SECOND,
    TICK,
    make_batch_row,
    description,
    feature,
    poll,
    reading,
    make_response,
    station,
    values,
)
from windvane.plans import feeds, loads
from windvane.schemas import OBSERVATIONS_SCHEMA


def test_cursor_is_current_for_exactly_24_hours(job):
    cursors = {"blocked": NOW + TICK, "current": NOW - DAY, "stale": NOW - DAY - TICK}
    rows = [*map(reading, cursors, cursors.values()), reading("blocked", NOW)]
    stations = [*map(station, cursors), station("new")]
    assert job("stale_stations", weather_observations=rows, stations=stations) == [
        ("blocked", NOW + TICK, "blocked", 1, NOW),
        ("current", NOW - DAY, "current", 0, NOW - DAY),
        ("new", None, "never_loaded", 0, None),
        ("stale", NOW - DAY - TICK, "stale", 0, NOW - DAY - TICK),
    ]


def test_missed_readings_cutoff_is_one_second_after_cursor_exclusive(job):
    stored = [
        reading("A", NOW - n * DAY, temperature=1.0, wind_speed=2.0) for n in range(3)
    ]
    older = [
        feature("A", NOW - DAY, temperature=7.0),
        feature("A", NOW + SECOND - TICK),
    ]
    newer = [
        feature("A", NOW - DAY, temperature=1.004, wind_speed=2.0),
        feature("A", NOW, temperature=5.0),
        feature("A", NOW + SECOND),
        feature("never loaded", NOW),
    ]
    documents = [
        {"document_id": 1, "features": older},
        {"document_id": 2, "features": newer},
    ]
    tables = {"weather_observations": stored, "observation_documents": documents}
    assert job("cursor_missed_readings", **tables) == [
        ("A", NOW, "changed", 2, 2),
        ("A", NOW + SECOND - TICK, "missing", 1, None),
    ]


def test_revised_readings_compares_consecutive_versions(job):
    versions = [
        (1, 0, 1.0),
        (1, 1, 2.0),
        (1, 1, 2.0),
        (2, 0, 2.0),
        (3, 0, None),
        (4, 0, 1.0),
    ]
    rows = [
        make_batch_row(seq, pos, "A", NOW, dewpoint=value)
        for seq, pos, value in versions
    ]
    assert job("revised_readings", observation_batches=rows) == [
        (1, 1, "dewpoint", "A", NOW, 1.0, 2.0),
        (3, 0, "dewpoint", "A", NOW, 2.0, None),
        (4, 0, "dewpoint", "A", NOW, None, 1.0),
    ]


def test_delays_round_down_and_out_of_order_check_uses_only_earlier_batches(job):
    arrivals = [
        (1, 0, -TICK),
        (1, 1, 10 * SECOND),
        (2, 0, 30 * SECOND),
        (2, 1, 20.5 * SECOND),
    ]
    rows = [make_batch_row(seq, pos, "A", NOW - delay) for seq, pos, delay in arrivals]
    rows += [
        make_batch_row(3, 0, "A", NOW - 10 * SECOND),
        make_batch_row(3, 1, "B", NOW + TICK),
    ]
    assert job("arrival_delay_profile", observation_batches=rows) == [
        ("A", 4, 10, 30, 30, 2),
        ("B", 1, -1, -1, -1, 0),
    ]


def test_orphan_audit_matches_ids_exactly_and_deduplicates_rows(job):
    keys = [(4, 0, "a", NOW), (4, 0, "a", NOW), (2, 0, "a", None), (2, 1, "", None)]
    rows = [
        make_batch_row(*key) for key in [*keys, (2, 2, None, NOW), (2, 3, "A", NOW)]
    ]
    assert job(
        "orphan_observations", observation_batches=rows, stations=[station("A")]
    ) == [
        ("", 1, 1, 2, None, None),
        ("a", 2, 2, 2, NOW, NOW),
    ]


def test_detects_mismatches_between_requested_reported_and_metadata_ids(job):
    id_pairs = [("old", "NEW"), ("old", "old"), ("A", "A"), ("b", "B")]
    polls = [
        poll(n, requested_id, feature(reported_id, NOW))
        for n, (requested_id, reported_id) in enumerate(id_pairs)
    ]
    lookups = [
        description(1, "old", "NEW"),
        make_response(2, "old", None, 503),
        description(3, "A"),
    ]
    assert job(
        "station_id_mismatches", observation_responses=polls, station_responses=lookups
    ) == [
        ("b", "B", None, True, False, 1),
        ("old", "NEW", "NEW", True, False, 1),
        ("old", "old", "NEW", False, True, 1),
    ]


def test_reverting_station_name_creates_new_version(job):
    names = enumerate(["Hill", "Hill", "Ridge", "Hill"])
    rows = [
        description(n, "A", name=name) | {"fetched_at": NOW + n * HOUR}
        for n, name in names
    ]
    assert job("station_metadata_history", station_responses=rows) == [
        ("A", 1, "Hill", None, None, None, NOW, NOW + 2 * HOUR, 2),
        ("A", 2, "Ridge", None, None, None, NOW + 2 * HOUR, NOW + 3 * HOUR, 1),
        ("A", 3, "Hill", None, None, None, NOW + 3 * HOUR, None, 1),
    ]


def test_alias_groups_resolve_chains_and_cycles(job):
    edges = enumerate([("c", "b"), ("b", "Z"), ("Z", "c"), ("z", "z")])
    rows = [description(n, *edge) for n, edge in edges] + [
        make_response(9, "gone", "{}", 404)
    ]
    assert job("station_alias_groups", station_responses=rows) == [
        ("Z", "Z", 3),
        ("b", "Z", 3),
        ("c", "Z", 3),
        ("z", "z", 1),
    ]


def test_fetches_are_classified_by_first_matching_rule(job):
    responses = [
        ("{}", None),
        ("{}", 404),
        (None, 503),
        ("{}", 300),
        ("{}", 299),
        ("{}", 200),
    ]
    # Crafted to parse as a single JSON object if the trailing content were ignored.
    malformed_body = '{"features":[{}]},"end of document"] <html>'
    responses += [('{"features": 1}', 200), (malformed_body, 200)]
    polls = [make_response(n, "A", *response) for n, response in enumerate(responses)]
    lookups = [make_response(1, "A", '{"features": 1}', fetched_at=NOW - TICK)]
    assert job(
        "fetch_error_classes", observation_responses=polls, station_responses=lookups
    ) == [
        ("observations", NOW, "bad_body", 2, 1),
        ("observations", NOW, "http_error", 1, 1),
        ("observations", NOW, "not_found", 1, 1),
        ("observations", NOW, "ok", 2, 1),
        ("observations", NOW, "unavailable", 1, 1),
        ("observations", NOW, "unreachable", 1, 1),
        ("station", NOW - HOUR, "ok", 1, 1),
    ]


def test_missing_unit_is_not_flagged_as_mixed_units(job):
    def make_temperature_feature(station_id: str, value: float, **metadata) -> dict:
        entry = feature(station_id, NOW, temperature=value)
        entry["properties"]["temperature"] |= metadata
        return entry

    features = [
        make_temperature_feature("A", 1.234, unitCode="C", qualityControl="V"),
        make_temperature_feature("A", 40, unitCode="F"),
        make_temperature_feature("B", 2, unitCode="C"),
        make_temperature_feature("B", 3, unitCode=7),
        make_temperature_feature("B", None, unitCode="F"),
    ]
    assert job(
        "unit_and_flag_audit", observation_responses=[poll(1, "A", *features)]
    ) == [
        ("A", "temperature", "C", "V", 1, 1.234, 1.234, True),
        ("A", "temperature", "F", "", 1, 40.0, 40.0, True),
        ("B", "temperature", "", "", 1, 3.0, 3.0, False),
        ("B", "temperature", "C", "", 1, 2.0, 2.0, False),
    ]


def test_station_upsert_derives_change_type_from_latest_document(job):
    stations = [
        station(station_id, station_name="Hill")
        for station_id in ("back", "erased", "idle")
    ]
    updates = [("back", "Ridge"), ("back", "Hill"), ("erased", None), ("new", "Vale")]
    rows = [
        description(n, requested_id, name=name)
        for n, (requested_id, name) in enumerate(updates)
    ]
    assert job("upsert_stations", stations=stations, station_responses=rows) == [
        ("back", "Hill", None, None, None, "unchanged"),
        ("erased", None, None, None, None, "updated"),
        ("idle", "Hill", None, None, None, "unchanged"),
        ("new", "Vale", None, None, None, "inserted"),
    ]


def test_deduplication_excludes_rejected_batches(spark, job, awkward):
    rows = [make_batch_row(seq, 0, "A", NOW, temperature=float(seq)) for seq in (1, 2)]
    rows.append(make_batch_row(2, 1, "stranger", NOW))
    assert job(
        "dedupe_last_write", observation_batches=rows, stations=[station("A")]
    ) == [("A", NOW, 1.0, *[None] * 5, 1, 0)]
    deduplicated = values(
        feeds.dedupe_last_write(spark, str(awkward)), *OBSERVATIONS_SCHEMA.names
    )
    assert (
        set()
        < set(deduplicated)
        <= set(values(loads.upsert_observations(spark, str(awkward))))
    )


def test_refreshed_flag_matches_station_refresh_output(job):
    polls = [
        poll(1, "A", feature("A", NOW)),
        poll(2, "B", feature("B", NOW)),
        poll(3, "idle"),
    ]
    lookups = [
        description(n, station_id) for n, station_id in enumerate(["A", "B", "idle"])
    ]
    lookups.append(make_response(9, "B", None, 503))
    tables = {"observation_responses": polls, "station_responses": lookups}
    assert job("active_stations", **tables) == [
        ("A", 1, 1, True, True),
        ("B", 1, 1, True, False),
        ("idle", 0, 0, False, False),
    ]
    assert job("station_refresh", **tables) == [("A", None, None, None, None)]
