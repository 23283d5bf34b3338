"""Generate a small, random, fully synthetic snapshot made up mostly of edge cases.

Timestamps fall on and around hour, day and window boundaries. Values are sampled from short
lists, so ties, repeated values and rounding midpoints are common. IDs differ only in case or
whitespace, coordinates lie near the poles and the antimeridian, and the JSON is deliberately
corrupted in many ways.
"""

import json
import random
from datetime import timedelta, timezone
from pathlib import Path

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    TICK,
    make_batch_row,
    feature,
    reading,
    make_response,
    station,
    write_snapshot,
)
from windvane.schemas import MEASURE_SOURCE_FIELDS, MEASURES

STORED_IDS = [
    "BUSY",
    "A",
    "a",
    "A ",
    "007",
    "7",
    "",
    "Ø",
    "Ａ",
    "\U0001d400",
    *"CDEFGHIJKL",
]
ALL_IDS = [*STORED_IDS, "NEW1", "NEW2", "NEW3", "OLD", "b"]
ZONES = [
    "America/New_York",
    "America/St_Johns",
    "Asia/Kathmandu",
    "Pacific/Kiritimati",
    "UTC",
]
INVALID_ZONES = ["america/new_york", " UTC", "", None, "+05:00", "Mars/Olympus"]
POSITIONS = [
    *[(10.0, 20.0)] * 7,
    (10.005, 20.0),
    (10.013, 20.001),
    (10.3, 20.1),
    (-0.5, -0.5),
    (52.0, 179.999),
    (52.001, -179.998),
    (52.1, 180.0),
    (90.0, 10.0),
    (89.996, -100.0),
    (-90.0, 0.0),
    (None, 5.0),
    (-999.0, -999.0),
    (100.0, 45.0),
]
NON_OBJECT_BODIES = [None, "", " ", "null", "[]", "7", "<html>"]
MALFORMED_BODIES = [*NON_OBJECT_BODIES, '{"features": [', "{} {}", "{}]", "{'a': 1}"]
INVALID_TIMESTAMPS = [
    "2024",
    "2024-02-30T00:00:00Z",
    "2024-03-12T24:00:00Z",
    "2024-03-12T10:00:00",
    "2024-03-12 10:00:00Z",
    "2024-03-12T10:00:00Z\n",
    "2024-03-12T10:00:00.1234567Z",
    "",
    None,
]
STORED_VALUES = [
    None,
    None,
    0.0,
    1.0,
    1.01,
    -1.0,
    -1.01,
    0.1,
    0.3,
    0.2,
    1.02,
    1.05,
    100.01,
    -99.9,
]
RAW_VALUES = [
    None,
    2.675,
    2.665,
    0.125,
    0.375,
    -0.125,
    1.005,
    1.0,
    1.01,
    1e-7,
    101325.125,
    12,
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def shuffled(self, items: list) -> list:
        return self.random.sample(items, len(items))

    def station_id(self) -> str:
        return "BUSY" if self.chance(0.34) else self.pick(ALL_IDS)

    def reported_id(self, requested_id: str) -> str:
        return (
            self.pick([self.station_id(), "NOWHERE"])
            if self.chance(0.12)
            else requested_id
        )

    def moment(self, days_back: float, days_ahead: float = 0):
        hours = self.random.randint(int(-24 * days_back), int(24 * days_ahead))
        boundary = NOW + (hours // 24 * DAY if self.chance(0.2) else hours * HOUR)
        return boundary + self.pick(
            [0 * TICK] * 4 + [TICK, -TICK, SECOND, SECOND / 2, 30 * MINUTE]
        )

    def measures(self, choices: list) -> dict:
        return {name: self.pick(choices) for name in MEASURES if self.chance(0.9)}

    def stations(self) -> list[dict]:
        return [
            station(
                station_id,
                *position,
                station_name=self.pick([None, "", " Añor ", "Hill"]),
                station_timezone=self.pick(ZONES + INVALID_ZONES),
            )
            for station_id, position in zip(STORED_IDS, self.shuffled(POSITIONS))
        ]

    def readings(self) -> list[dict]:
        rows = []
        for station_id in [*STORED_IDS[:-2], "b"]:
            count = 900 if station_id == "BUSY" else self.pick([1, 2, 15, 80, 200, 200])
            days_ahead = (
                -0.5 if station_id == "BUSY" else self.pick([-9, -1, -1, -0.5, 0, 2])
            )
            measures = {}
            for timestamp in sorted(
                {self.moment(16, days_ahead) for _ in range(count)}
            ):
                measures = (
                    measures if self.chance(0.7) else self.measures(STORED_VALUES)
                )
                rows.append(
                    reading(
                        station_id, timestamp, **({} if self.chance(0.05) else measures)
                    )
                )
        return self.shuffled(rows)

    def feature(self, station_id: str, timestamp, damage: float, typed: bool):
        tz = timezone(timedelta(minutes=self.pick([0, 0, 330, -300])))
        base_feature = feature(
            station_id, timestamp.astimezone(tz), **self.measures(RAW_VALUES)
        )
        properties = base_feature["properties"]
        field = self.pick(list(MEASURE_SOURCE_FIELDS.values()))
        if self.chance(0.3):
            properties["timestamp"] = properties["timestamp"].replace("+00:00", "Z")
        if self.chance(0.3):
            metadata = {
                "unitCode": self.pick(["C", "F", "", 7, None]),
                "qualityControl": self.pick(["V", None, True]),
            }
            properties[field] = self.pick(
                [None, {}, {"value": 3.5} | ({} if typed else metadata)]
            )
        if not self.chance(damage):
            return base_feature
        bad_values = (
            [float("nan"), float("-inf")] if typed else ["12.5", "NaN", True, [1], {}]
        )
        overrides = [
            {
                "station": self.pick(
                    [None, "", "x/", "nowhere", *([] if typed else [7, ["A"]])]
                )
            },
            {
                "timestamp": self.pick(
                    INVALID_TIMESTAMPS + ([] if typed else [1710000000])
                )
            },
            {field: {"value": self.pick(bad_values)}},
            {field: None if typed else self.pick([12.5, "", [], False])},
        ]
        malformed = [
            None,
            {},
            {"properties": None},
            *([] if typed else [7, [], {"properties": []}]),
        ]
        corrupted = [{"properties": properties | override} for override in overrides]
        return self.pick([*corrupted, self.pick(malformed)])

    def landed(self, index: int, requested_id: str, body, fetched_at) -> dict:
        status = (
            self.pick([None, 199, 204, 299, 300, 404, 500, 503])
            if self.chance(0.1)
            else 200
        )
        body = self.pick(MALFORMED_BODIES) if self.chance(0.07) else body
        return make_response(
            index * 1500 - 9000, requested_id, body, status, fetched_at
        )

    def polls(self) -> list[dict]:
        rows = []
        for index in range(260):
            requested_id = self.station_id()
            fetched_at = self.moment(0.1) + (index // 13 - 18) * HOUR
            features = [
                self.feature(
                    self.reported_id(requested_id),
                    fetched_at + (self.moment(self.pick([0.1, 0.1, 8]), 0.05) - NOW),
                    damage=0.06,
                    typed=False,
                )
                for _ in range(self.pick([0, 1, 2, 3, 6]))
            ]
            edge_case_bodies = [
                {},
                {"features": None},
                {"features": {}},
                {"features": "[]"},
            ]
            body = (
                self.pick(edge_case_bodies)
                if self.chance(0.05)
                else {"features": features}
            )
            rows.append(self.landed(index, requested_id, body, fetched_at))
        return rows

    def lookups(self) -> list[dict]:
        rows = []
        for index in range(130):
            requested_id = self.station_id()
            identifier = self.pick(
                [requested_id] * 9 + [None, "", 7, self.station_id()]
            )
            properties = {
                "stationIdentifier": identifier,
                "name": "Hill",
                "timeZone": "UTC",
            }
            coordinates = [20, 10.0]
            if self.chance(0.4):
                properties["name"] = self.pick([None, 7, "", "Ridge"])
                properties["timeZone"] = self.pick(ZONES)
                coordinates = self.pick(
                    [None, [], [1.5], [1, 2, 3], ["1", True], "1,2", [None, 4]]
                )
            body = {"properties": properties, "geometry": {"coordinates": coordinates}}
            if self.chance(0.05):
                body = self.pick([{}, {"properties": [], "geometry": None}])
            rows.append(self.landed(index, requested_id, body, self.moment(2)))
        return rows

    def documents(self, stored_rows: list[dict]) -> list[dict]:
        rows = []
        for index in range(70):
            features = []
            for stored_row in self.random.choices(
                stored_rows[:150], k=self.pick([0, 3, 12])
            ):
                key = stored_row["station_id"], stored_row["observation_timestamp"]
                unchanged = feature(
                    *key, **{name: stored_row.get(name) for name in MEASURES}
                )
                other_key = self.pick([key, (self.station_id(), self.moment(3, 3))])
                features.append(
                    self.pick([unchanged, self.feature(*other_key, 0.2, typed=True)])
                )
            metadata = {
                "document_id": index * 3,
                "requested_id": "any",
                "fetched_at": NOW,
            }
            rows.append(
                metadata | {"features": None if self.chance(0.05) else features}
            )
        return rows

    def batches(self, stored_rows: list[dict]) -> list[dict]:
        keys = [
            (row["station_id"], row["observation_timestamp"])
            for row in stored_rows[:60]
        ]
        keys += [("BUSY", NOW - DAY)] * 30
        rows = []
        for index in range(200):
            received_at = self.moment(5)
            for pos in range(self.pick([1, 3, 9])):
                station_id = "BUSY" if self.chance(0.4) else self.pick(STORED_IDS)
                key = (
                    self.pick(keys)
                    if self.chance(0.3)
                    else (station_id, self.moment(9, 1))
                )
                if self.chance(0.04):
                    key = self.pick(
                        [(None, key[1]), (key[0], None), ("b", key[1]), (" A", None)]
                    )
                measures = self.measures(STORED_VALUES)
                row = make_batch_row(index * 700 - 5000, pos * 3000, *key, **measures)
                rows += [row | {"received_at": received_at}] * self.pick([1, 1, 1, 2])
        return self.shuffled(rows)

    def requests(self) -> list[dict]:
        selectors = [
            "A",
            "",
            '["A"]',
            [],
            ["a", "A", "a", "BUSY"],
            ["A", 7],
            ["A", None],
            7,
            {},
            None,
        ]
        bodies = [json.dumps({"station_ids": ids}) for ids in selectors]
        bodies += ["{}", '"A"', *MALFORMED_BODIES]
        defaults = [
            None,
            "",
            " ",
            "007",
            "7",
            '"NEW1"',
            '""',
            "null",
            "true",
            "[]",
            "A,C",
            '["A"',
        ]
        defaults += [
            ' ["D", 7, null, "\\u00d8", ["E"], "D"] ',
            '"A" x',
            '"A","C"',
            '{"a": 1}',
        ]
        cases = [(body, self.pick(defaults)) for body in bodies]
        cases += [(None, default) for default in defaults]
        return [
            {
                "request_id": request_id,
                "requested_at": self.moment(1),
                "origin": "api",
                "body": body,
                "default_selector": default,
            }
            for request_id, (body, default) in enumerate(cases)
        ]


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> Path:
    generator = _EdgeCaseGenerator(seed)
    stored_rows = generator.readings()
    return write_snapshot(
        folder,
        stations=generator.stations(),
        weather_observations=stored_rows,
        observation_responses=generator.polls(),
        station_responses=generator.lookups(),
        observation_documents=generator.documents(stored_rows),
        observation_batches=generator.batches(stored_rows),
        load_requests=generator.requests(),
    )
