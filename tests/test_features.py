"""Tests for parsing requests, features and station documents. Malformed JSON is synthetic."""

from tests.builders import (
    NOW,
    utc_datetime,
    feature,
    make_df,
    poll,
    make_response,
    values,
)
from windvane.operators import features, stations, worklist
from windvane.schemas import (
    DOCUMENTS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
)


def test_documents_and_responses_flatten_to_same_rows(spark):
    full_feature = feature(
        "003AB",
        NOW,
        temperature=2.675,
        dewpoint=0.125,
        wind_speed=7.89,
        barometric_pressure=101325.12,
        relative_humidity=55,
        precipitation_last_hour=0.375,
    )
    offset_feature = {
        "properties": {"station": "bare", "timestamp": "2024-01-01T00:00:00-05:00"}
    }
    raw_features = [full_feature, offset_feature, {"properties": {}}, None]
    expected = [
        (0, "003AB", NOW, 2.67, 0.12, 7.89, 101325.12, 55.0, 0.38),
        (1, "bare", utc_datetime("01-01 05:00"), *[None] * 6),
        (2, *[None] * 8),
        (3, *[None] * 8),
    ]
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [{"features": raw_features}, {"features": []}, {}]
    )
    responses_df = make_df(spark, RESPONSES_SCHEMA, [poll(1, "A", *raw_features)])
    assert (
        values(
            features.flatten_documents(documents_df), "pos", *OBSERVATIONS_SCHEMA.names
        )
        == expected
    )
    assert (
        values(
            features.flatten_responses(responses_df), "pos", *OBSERVATIONS_SCHEMA.names
        )
        == expected
    )


def test_flattening_empty_input_returns_observations_schema(spark):
    flattened_df = features.flatten_documents(
        make_df(spark, DOCUMENTS_SCHEMA, [])
    ).select(*OBSERVATIONS_SCHEMA.names)
    assert flattened_df.schema.simpleString() == OBSERVATIONS_SCHEMA.simpleString()


def test_rejected_features_include_first_failure_reason_and_raw_json(spark):
    valid_properties = feature("A", NOW)["properties"]
    raw_features = [
        {
            "properties": valid_properties
            | {"temperature": None, "dewpoint": {}, "windSpeed": {"value": None}}
        },
        {"properties": valid_properties | {"station": 7, "timestamp": None}},
        {"properties": valid_properties | {"timestamp": None, "dewpoint": 1}},
        {"properties": valid_properties | {"timestamp": 1710288000}},
        {"properties": valid_properties | {"temperature": {"value": "12.5"}}},
        {"properties": valid_properties | {"temperature": 12.5}},
        "text",
    ]
    rejected_df = features.get_rejected_features(
        make_df(spark, RESPONSES_SCHEMA, [poll(1, "A", *raw_features)])
    )
    assert values(rejected_df, "pos", "reason") == [
        (1, "no_station"),
        (2, "no_timestamp"),
        (3, "bad_timestamp"),
        (4, "bad_measure"),
        (5, "bad_measure"),
        (6, "no_station"),
    ]
    assert values(rejected_df.filter("pos = 6"), "feature") == [('"text"',)]


def test_parse_responses_assigns_fetch_class(spark):
    cases = [
        (None, "{}", "unreachable"),
        (404, "{}", "not_found"),
        (503, None, "unavailable"),
        (301, '{"features": []}', "http_error"),
        (200, '{"features": [{}', "bad_body"),
        (200, '{"features": 3}', "bad_body"),
        (204, None, "bad_body"),
        (200, '{"features": null}', "ok"),
        (299, "{}", "ok"),
    ]
    rows = [
        make_response(i, "A", body, status) for i, (status, body, _) in enumerate(cases)
    ]
    parsed_df = features.parse_responses(make_df(spark, RESPONSES_SCHEMA, rows))
    assert values(parsed_df, "response_id", "fetch_class") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]


def test_flatten_stations_reads_longitude_first_and_falls_back_to_requested_id(spark):
    properties = {"stationIdentifier": "B", "name": " Hill ", "timeZone": "UTC"}
    rows = [
        make_response(
            1,
            "A",
            {"properties": properties, "geometry": {"coordinates": [-84.4, 33, 9]}},
        ),
        make_response(
            2,
            "A",
            {"properties": {"stationIdentifier": "", "name": 7}, "geometry": None},
        ),
        make_response(3, "A", {"geometry": {"coordinates": [1.5]}}),
        make_response(4, "A", {"properties": properties}, status=500),
    ]
    flattened_df = stations.flatten_stations(make_df(spark, RESPONSES_SCHEMA, rows))
    assert values(flattened_df, "response_id", *STATIONS_SCHEMA.names) == [
        (1, "B", " Hill ", "UTC", 33.0, -84.4),
        (2, "A", None, None, None, None),
        (3, "A", None, None, None, 1.5),
        (4, None, None, None, None, None),
    ]


def test_request_resolves_to_single_id_list_or_default(spark):
    def resolve(station_ids, default):
        request_df = worklist.build_single_request(spark, NOW, station_ids, default)
        rows = values(
            worklist.resolve_requests(request_df),
            "list_order",
            "requested_id",
            "outcome",
        )
        return rows[0][2], [row[1] for row in rows if row[0]]

    assert resolve('["A"]', "D") == ("explicit", ['["A"]'])
    assert resolve(["b", "B", "b"], "D") == ("explicit", ["b", "B"])
    assert resolve([], "D") == ("explicit", [])
    assert resolve(["A", 7], "D") == ("bad_request", [])
    assert resolve(None, "003AB") == ("default", ["003AB"])
    assert resolve(None, "123") == ("default", ["123"])
    assert resolve(None, '"D"') == ("default", ["D"])
    assert resolve(None, '["D", 7, "C"]') == ("default", ["D", "C"])
    assert resolve(None, None) == ("no_default", [])
