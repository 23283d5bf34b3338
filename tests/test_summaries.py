"""Hand-computed test cases for the metric history, summary and geospatial jobs."""

from datetime import date
from decimal import Decimal

from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SECOND,
    TICK,
    utc_datetime,
    reading,
    station,
)
from windvane.functions.rounding import wide_mean

MONDAY = utc_datetime("03-04")


def test_wind_changes_skip_nulls_and_rank_earlier_ties_first(job):
    start = NOW - 7 * DAY
    speeds = {
        -TICK: 99.0,
        0 * HOUR: 1.0,
        HOUR: None,
        2 * HOUR: 4.0,
        3 * HOUR: 1.0,
        8 * DAY: 6.5,
    }
    rows = [
        reading("A", start + offset, wind_speed=speed)
        for offset, speed in speeds.items()
    ]
    assert job("ranked_wind_changes", weather_observations=rows) == [
        ("A", start + 2 * HOUR, start, 4.0, 1.0, 3.0, 2),
        ("A", start + 3 * HOUR, start + 2 * HOUR, 1.0, 4.0, 3.0, 3),
        ("A", NOW + DAY, start + 3 * HOUR, 6.5, 1.0, 5.5, 1),
    ]


def test_week_over_week_change_requires_consecutive_weeks(job):
    early = utc_datetime("02-13")
    sunday = MONDAY - TICK
    temperatures = {
        early: 9.0,
        sunday: 2.0,
        MONDAY: -1.0,
        MONDAY + DAY: -1.01,
        NOW: None,
    }
    rows = [reading("A", ts, temperature=value) for ts, value in temperatures.items()]
    assert job("weekly_temperature_history", weather_observations=rows) == [
        ("A", date(2024, 2, 12), 1, 9.0, early, early, None),
        ("A", date(2024, 2, 26), 1, 2.0, sunday, sunday, None),
        ("A", date(2024, 3, 4), 2, -1.01, MONDAY, MONDAY + DAY, -3.01),
    ]


def test_readings_seven_days_apart_share_exactly_one_history_window(job):
    rows = [
        reading("A", MONDAY, wind_speed=1.0),
        reading("A", MONDAY + 7 * DAY, wind_speed=3.0),
        reading("B", MONDAY, wind_speed=1.0),
        reading("B", MONDAY + 7 * DAY + TICK, wind_speed=3.0),
    ]
    assert job("wind_change_history", weather_observations=rows) == [
        (date(2024, 3, 11), "A", 2.0, MONDAY, MONDAY + 7 * DAY)
    ]


def test_rollup_weights_by_reading_count_and_handles_extreme_values(job):
    rows = [
        reading("A", MONDAY, temperature=-1.0),
        reading("A", MONDAY + 7 * DAY - TICK, temperature=-1.01),
        reading("A", MONDAY + 7 * DAY, temperature=50.0),
        reading("stray", MONDAY, temperature=5.0, wind_speed=2.0**200),
    ]
    stations = [station("A", station_timezone="UTC")]
    extreme_stats = [2.0**200] * 3
    assert job(
        "weekly_measure_rollup", weather_observations=rows, stations=stations
    ) == [
        ("network", "all", "temperature", 3, 2, -1.01, 5.0, 1.0),
        ("network", "all", "wind_speed", 1, 1, *extreme_stats),
        ("station", "A", "temperature", 2, 1, -1.01, -1.0, -1.01),
        ("station", "stray", "temperature", 1, 1, 5.0, 5.0, 5.0),
        ("station", "stray", "wind_speed", 1, 1, *extreme_stats),
        ("zone", "", "temperature", 1, 1, 5.0, 5.0, 5.0),
        ("zone", "", "wind_speed", 1, 1, *extreme_stats),
        ("zone", "UTC", "temperature", 2, 1, -1.01, -1.0, -1.01),
    ]


def test_wide_mean_rounds_exactly_at_half_boundary_for_trillions_of_values(spark):
    count = 10**12
    for delta, expected in ((0, 101325.01), (1, 101325.0)):
        totals = [
            (Decimal(10132500 * count), count),
            (Decimal(10132501 * count - delta), count),
        ]
        totals_df = spark.createDataFrame(totals, "total decimal(26, 0), readings long")
        assert totals_df.agg(wide_mean("total", "readings")).first()[0] == expected


def test_local_summary_handles_dst_and_defaults_invalid_timezone_to_utc(job):
    zone = "America/New_York"
    stations = [
        station("A", station_timezone=zone),
        station("B", station_timezone=zone.lower()),
    ]
    rows = [
        reading("A", utc_datetime("03-10 05:00") + n * HOUR, temperature=float(n))
        for n in range(24)
    ]
    rows.append(reading("B", utc_datetime("03-10 01:00"), wind_speed=3.0))
    assert job("local_daily_summary", weather_observations=rows, stations=stations) == [
        ("A", date(2024, 3, 10), zone, 23, 0.0, 22.0, 11.0, None),
        ("A", date(2024, 3, 11), zone, 1, 23.0, 23.0, 23.0, None),
        ("B", date(2024, 3, 10), "UTC", 1, None, None, None, 3.0),
    ]


def test_current_conditions_ignore_nulls_and_future_readings(job):
    earlier = NOW - 2 * SECOND + TICK
    rows = [
        reading("A", earlier, temperature=1.0, wind_speed=2.0),
        reading("A", NOW, wind_speed=3.0),
        reading("A", NOW + TICK, temperature=4.0),
    ]
    stations = [station("A", station_name="Hill")]
    assert job("current_conditions", weather_observations=rows, stations=stations) == [
        ("A", "temperature", "Hill", 1.0, earlier, 1),
        ("A", "wind_speed", "Hill", 3.0, NOW, 0),
    ]


def test_precipitation_uses_last_valid_amount_per_hour_and_resets_monthly_total(job):
    amounts = {
        "02-28 10:00": 0.1,
        "02-29 22:00": 9.0,
        "02-29 22:30": 0.2,
        "02-29 22:59": -1.0,
        "02-29 23:00": 0.0,
        "03-01 00:00": 1.5,
    }
    rows = [
        reading("A", utc_datetime(text), precipitation_last_hour=mm)
        for text, mm in amounts.items()
    ]
    assert job("daily_precipitation", weather_observations=rows) == [
        ("A", date(2024, 2, 28), 1, 1, 0.1, 0.1),
        ("A", date(2024, 2, 29), 2, 1, 0.2, 0.3),
        ("A", date(2024, 3, 1), 1, 1, 1.5, 1.5),
    ]


def test_top_ten_breaks_ties_by_lowest_id_and_earliest_timestamp(job):
    rows = [reading(f"S{n}", NOW, wind_speed=20.0 - n) for n in range(1, 10)]
    rows += [
        reading(name, NOW + n * MINUTE, wind_speed=5.0) for name in "aZ" for n in (2, 1)
    ]
    assert job("daily_extreme_stations", weather_observations=rows) == [
        *(
            (NOW.date(), "windiest", n, f"S{n}", None, 20.0 - n, NOW)
            for n in range(1, 10)
        ),
        (NOW.date(), "windiest", 10, "Z", None, 5.0, NOW + MINUTE),
    ]


def test_neighbours_are_found_across_antimeridian(job):
    station_data = {
        "E": (179.9, 10.0),
        "W": (-179.9, 11.0),
        "WW": (-179.6, 15.5),
        "far": (0.0, 1.0),
    }
    stations = [
        station(name, 0.0, longitude) for name, (longitude, _) in station_data.items()
    ]
    rows = [
        reading(name, MONDAY, temperature=value)
        for name, (_, value) in station_data.items()
    ]
    assert job(
        "neighbour_temperature_check", weather_observations=rows, stations=stations
    ) == [
        ("E", 10.0, 1, 11.0, -1.0),
        ("W", 11.0, 2, 10.0, 1.0),
        ("WW", 15.5, 1, 11.0, 4.5),
        ("far", 1.0, 0, None, None),
    ]


def test_grid_cell_mean_weights_stations_equally(job):
    positions = {
        "A": (-0.5, 0.5),
        "B": (-1.0, 0.0),
        "pole": (90.0, 180.0),
        "lost": (-999.0, 0.0),
    }
    stations = [station(name, *position) for name, position in positions.items()]
    rows = [reading(name, NOW, temperature=1.0) for name in positions]
    rows += [reading("A", NOW + n * HOUR, temperature=4.01) for n in (1, 2)]
    assert job(
        "gridded_daily_temperature", weather_observations=rows, stations=stations
    ) == [
        (NOW.date(), -1, 0, 2, 4, 2.01),
        (NOW.date(), 89, -180, 1, 1, 1.0),
    ]


def test_gap_fill_wraps_across_antimeridian_but_not_pole(job):
    stations = [station("E", 89.5, 179.5), station("W", 89.5, -178.5)]
    rows = [reading("E", NOW, temperature=1.0), reading("W", NOW, temperature=2.01)]
    filled = job("grid_gap_fill", weather_observations=rows, stations=stations)
    cells = {
        (lat, lon): (value, fill_round) for _, lat, lon, value, fill_round in filled
    }
    assert len(cells) == 4 * 9
    assert [cells[89, lon] for lon in (176, 179, -180, -179)] == [
        (1.0, 3),
        (1.0, 0),
        (1.51, 1),
        (2.01, 0),
    ]
    assert cells[87, 179] == (1.17, 2)
