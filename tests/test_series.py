"""Boundary tests for time series jobs and quality checks, with hand-computed expected values."""

from datetime import date

from tests.builders import DAY, HOUR, MINUTE, NOW, TICK, utc_datetime, reading, station


def make_series(
    measure: str, values_by_offset: dict, station_id: str = "A"
) -> list[dict]:
    """Build readings of one measure at the given offsets from NOW."""
    return [
        reading(station_id, NOW + offset, **{measure: value})
        for offset, value in values_by_offset.items()
    ]


def test_hourly_resample_interpolates_gaps_of_at_most_six_hours(job):
    rows = make_series(
        "temperature", {0 * HOUR: 0.0, 6 * HOUR: -0.03, 12 * HOUR + TICK: 9.0}
    )
    expected = [0.0, -0.01, -0.01, -0.02, -0.02, -0.03, -0.03]
    assert job("hourly_resample", weather_observations=rows) == [
        ("A", NOW + hour * HOUR, value, 0 < hour < 6)
        for hour, value in enumerate(expected)
    ]


def test_rolling_window_excludes_reading_exactly_24_hours_old(job):
    rows = make_series(
        "temperature", {0 * DAY: 9.0, HOUR: None, DAY - TICK: 1.0, DAY: 1.01}
    )
    assert job("rolling_day_temperature", weather_observations=rows) == [
        ("A", NOW, 1, 9.0, 9.0, 9.0),
        ("A", NOW + DAY - TICK, 2, 1.0, 9.0, 5.0),
        ("A", NOW + DAY, 2, 1.0, 1.01, 1.01),
    ]


def test_pressure_tendency_lookback_is_three_to_four_hours_inclusive(job):
    ages = {"A": 3 * HOUR - TICK, "B": 3 * HOUR, "C": 4 * HOUR, "D": 4 * HOUR + TICK}
    pairs = (
        make_series("barometric_pressure", {-ages[name]: 100.1, 0 * HOUR: 99.9}, name)
        for name in ages
    )
    result = job("pressure_tendency", weather_observations=sum(pairs, []))
    assert [row for row in result if row[1] == NOW] == [
        ("A", NOW, 99.9, None, None),
        ("B", NOW, 99.9, NOW - 3 * HOUR, -0.2),
        ("C", NOW, 99.9, NOW - 4 * HOUR, -0.2),
        ("D", NOW, 99.9, None, None),
    ]


def test_reporting_gap_must_exceed_one_hour_and_three_times_lower_median_interval(job):
    intervals = {
        "quick": [MINUTE, MINUTE, HOUR, HOUR + TICK],
        "slow": [2 * HOUR, 2 * HOUR, 6 * HOUR, 6 * HOUR + TICK],
    }
    rows = [
        reading(name, sum(deltas[:n], NOW))
        for name, deltas in intervals.items()
        for n in range(5)
    ]
    assert job("reporting_gaps", weather_observations=rows) == [
        ("quick", NOW + 62 * MINUTE, NOW + 122 * MINUTE + TICK, 3600.000001, 60.0),
        ("slow", NOW + 10 * HOUR, NOW + 16 * HOUR + TICK, 21600.000001, 7200.0),
    ]


def test_completeness_includes_days_without_readings(job):
    rows = [
        reading("A", utc_datetime("03-04") - TICK),
        reading("A", utc_datetime("03-04"), temperature=1.0),
        reading("A", utc_datetime("03-04 00:59")),
        reading("A", utc_datetime("03-05") - TICK, dewpoint=1.0),
        reading("stray", utc_datetime("03-05")),
    ]
    assert job(
        "station_completeness", weather_observations=rows, stations=[station("A")]
    ) == [
        ("A", date(2024, 3, 4), 3, 2, 1, 0, 1),
        *(("A", date(2024, 3, day), 0, 0, 0, 0, 0) for day in range(5, 11)),
    ]


def test_impossible_readings_flags_only_values_beyond_physical_limits(job):
    at_limit = {"relative_humidity": 100.0, "wind_speed": 0.0, "dewpoint": 1.0}
    out_of_range = {"relative_humidity": 100.01, "wind_speed": -0.01, "dewpoint": 1.01}
    rows = [
        reading("A", NOW, temperature=1.0, **at_limit),
        reading("B", NOW, temperature=1.0, **out_of_range),
        reading("C", NOW, dewpoint=50.0, precipitation_last_hour=-1.0),
    ]
    assert job("impossible_readings", weather_observations=rows) == [
        ("B", NOW, "dewpoint_above_temperature", 1.01),
        ("B", NOW, "humidity_out_of_range", 100.01),
        ("B", NOW, "negative_wind", -0.01),
        ("C", NOW, "negative_precipitation", -1.0),
    ]


def test_stuck_sensor_run_requires_six_values_and_twelve_hours(job):
    five_zeros = {hour * HOUR: 0.0 for hour in range(5)}
    rows = [
        *make_series(
            "wind_speed",
            five_zeros | {6 * HOUR: None, 12 * HOUR: 0.0, 13 * HOUR: 1.0},
            "stuck",
        ),
        *make_series("wind_speed", five_zeros | {12 * HOUR - TICK: 0.0}, "brief"),
        *make_series("wind_speed", five_zeros | {HOUR: None, 12 * HOUR: 0.0}, "few"),
    ]
    assert job("stuck_sensor_runs", weather_observations=rows) == [
        ("stuck", "wind_speed", NOW, NOW + 12 * HOUR, 0.0, 6)
    ]


def test_outlier_requires_deviation_above_six_mads_and_twelve_readings_per_week(job):
    temperatures = [10.61, 10.6, *[9.9] * 4, *[10.0] * 3, *[10.1] * 3]
    series = {hour * HOUR: value for hour, value in enumerate(temperatures)}
    rows = (
        make_series("temperature", series)
        + make_series("temperature", series, "eleven")[:-1]
    )
    assert job("temperature_outliers", weather_observations=rows) == [
        ("A", NOW, 10.61, 10.0, 0.1)
    ]
