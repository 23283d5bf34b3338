"""Tests for sketches against exact results, and models on held-out readings and injected faults."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.builders import DAY, HOUR, NOW, make_df, reading, records, station, values
from windvane.models import climates, forecasts, humidity, sensors, trends
from windvane.plans import estimates
from windvane.schemas import (
    MEASURES,
    OBSERVATIONS_SCHEMA,
    STATION_COL,
    STATIONS_SCHEMA,
    TIMESTAMP_COL,
)
from windvane.sources.snapshot import Snapshot

TEST_FROM = NOW - 7 * DAY


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def stored(snapshot_path) -> pd.DataFrame:
    readings_pdf = pd.read_parquet(snapshot_path / "weather_observations.parquet")
    return readings_pdf.assign(
        day=readings_pdf[TIMESTAMP_COL].dt.date,
        hour_start=readings_pdf[TIMESTAMP_COL].dt.floor("h"),
    )


def get_forecastable_hours(readings_pdf: pd.DataFrame, measure: str) -> set[tuple]:
    non_null_pdf = readings_pdf.dropna(subset=measure)
    observed = set(zip(non_null_pdf[STATION_COL], non_null_pdf["hour_start"]))
    held_out = {
        (station_id, hour) for station_id, hour in observed if hour >= TEST_FROM
    }
    return {
        (station_id, hour)
        for station_id, hour in held_out
        if (station_id, hour - HOUR) in observed
    }


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    measures_pdf = stored(folder).melt("day", MEASURES).dropna()
    values_by_group = {
        key: np.sort(group["value"])
        for key, group in measures_pdf.groupby(["day", "variable"])
    }
    actual = records(estimates.approx_measure_quantiles(spark, str(folder)))
    assert len(actual) == len(values_by_group)
    for row in actual:
        sorted_values = values_by_group[row["observation_date"], row["measure"]]
        n = len(sorted_values)
        assert row["readings"] == n
        for column, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n), n)
            assert (
                sorted_values[min_rank - 1]
                <= row[column]
                <= sorted_values[max_rank - 1]
            )


def test_approx_station_counts_are_within_two_percent(spark, folder):
    readings_pdf = stored(folder)
    actual = records(estimates.approx_reporting_stations(spark, str(folder)))
    assert sorted(row["observation_date"] for row in actual) == sorted(
        set(readings_pdf["day"])
    )
    for row in actual:
        day = row["observation_date"]
        assert row["readings"] == (readings_pdf["day"] == day).sum()
        for column, lookback_days in (("stations_day", 0), ("stations_week", 6)):
            exact_count = readings_pdf[
                readings_pdf["day"].between(day - timedelta(lookback_days), day)
            ][STATION_COL].nunique()
            assert row[column] == pytest.approx(exact_count, rel=0.02)


def test_trends_match_numpy_least_squares(spark, folder):
    expected = {}
    for station_id, group in (
        stored(folder).dropna(subset="temperature").groupby(STATION_COL)
    ):
        if (
            len(group) >= 48
            and group["day"].nunique() >= 3
            and group[TIMESTAMP_COL].dt.hour.nunique() >= 4
        ):
            days = ((group[TIMESTAMP_COL] - estimates.TREND_ORIGIN) / DAY).to_numpy()
            design_matrix = np.c_[
                np.ones(len(days)),
                days,
                np.cos(math.tau * days),
                np.sin(math.tau * days),
            ]
            coeffs = np.linalg.lstsq(design_matrix, group["temperature"])[0]
            rmse = np.sqrt(
                np.mean((design_matrix @ coeffs - group["temperature"]) ** 2)
            )
            expected[station_id] = pytest.approx(
                [len(days), *coeffs[:2], math.hypot(*coeffs[2:]), rmse], abs=1e-8
            )
    actual = values(estimates.temperature_trend_and_cycle(spark, str(folder)))
    assert expected and {row[0]: list(row[1:]) for row in actual} == expected


def test_trend_fits_noiseless_series_exactly_and_skips_sparse_series(spark):
    rows = [reading("line", NOW + n * HOUR, temperature=n / 4) for n in range(72)]
    rows += [reading("flat", NOW + n * HOUR, temperature=0.1) for n in range(72)]
    rows += [reading("two dates", NOW + n * HOUR, temperature=1.0) for n in range(48)]
    rows += [
        reading("three hours", NOW + 8 * n * HOUR, temperature=1.0) for n in range(72)
    ]
    fits = values(
        trends.fit_trend_and_cycle(
            make_df(spark, OBSERVATIONS_SCHEMA, rows), origin=NOW
        )
    )
    assert {row[0]: row[1:] for row in fits} == {
        "flat": pytest.approx((72, 0.1, 0, 0, 0), abs=1e-6),
        "line": pytest.approx((72, 0, 6, 0, 0), abs=1e-6),
    }


def test_temperature_forecast_beats_persistence_baseline_on_held_out_hours(
    spark, medium
):
    forecast_pdf = table(estimates.next_hour_temperature_forecast(spark, str(medium)))
    keys = sorted(zip(forecast_pdf[STATION_COL], forecast_pdf["hour_start"]))
    assert keys == sorted(get_forecastable_hours(stored(medium), "temperature"))
    mae = (
        (forecast_pdf["predicted_temperature"] - forecast_pdf["actual_temperature"])
        .abs()
        .mean(skipna=False)
    )
    assert (
        mae
        < 0.75
        * (forecast_pdf["previous_temperature"] - forecast_pdf["actual_temperature"])
        .abs()
        .mean()
    )


def test_rain_forecast_beats_base_rate_on_held_out_hours(spark, medium):
    forecast_pdf = table(estimates.rain_next_hour_probability(spark, str(medium)))
    keys = sorted(zip(forecast_pdf[STATION_COL], forecast_pdf["hour_start"]))
    assert keys == sorted(
        get_forecastable_hours(stored(medium), "precipitation_last_hour")
    )
    assert forecast_pdf["wet_probability"].between(0, 1).all()
    assert (
        (forecast_pdf["wet_probability"] - forecast_pdf["wet"]) ** 2
    ).mean() < 0.45 * forecast_pdf["wet"].var()


def test_humidity_imputation_is_accurate_on_held_out_readings(spark, medium):
    imputed_pdf = table(estimates.humidity_imputation(spark, str(medium)))
    eligible_pdf = stored(medium).dropna(subset=["temperature", "dewpoint"])
    assert (
        len(imputed_pdf)
        == (
            (eligible_pdf[TIMESTAMP_COL] >= TEST_FROM)
            | eligible_pdf["relative_humidity"].isna()
        ).sum()
    )
    assert imputed_pdf["estimated_humidity"].between(0, 100).all()
    observed = imputed_pdf["relative_humidity"]
    mae = (imputed_pdf["estimated_humidity"] - observed).abs().mean()
    assert mae < 0.15 * (observed - observed.mean()).abs().mean()


@pytest.mark.parametrize(
    "learn_before", [TEST_FROM, NOW - 100 * DAY], ids=["trained", "untrained"]
)
def test_estimates_have_no_data_leakage(spark, awkward, learn_before):
    snapshot = Snapshot(spark, awkward)
    readings_df = snapshot.readings()
    cutoff = TEST_FROM + 2 * DAY

    def perturb_readings(*measures: str):
        offset = when(col(TIMESTAMP_COL) >= cutoff, 17.0).otherwise(0.0)
        return readings_df.withColumns(
            {measure: col(measure) + offset for measure in measures}
        )

    def predict_temperature(df):
        forecast_df = forecasts.forecast_temperature(
            df, snapshot.stations(), learn_before
        )
        return values(
            forecast_df.where(col("hour_start") <= cutoff).drop("actual_temperature")
        )

    def predict_rain(df):
        forecast_df = forecasts.forecast_rain(df, learn_before)
        return values(forecast_df.where(col("hour_start") <= cutoff).drop("wet"))

    for predict in (predict_temperature, predict_rain):
        baseline = predict(readings_df)
        assert baseline and all(math.isfinite(row[-1]) for row in baseline)
        assert predict(perturb_readings(*MEASURES)) == baseline

    baseline, perturbed = (
        values(humidity.estimate_humidity(df, learn_before).drop("relative_humidity"))
        for df in (readings_df, perturb_readings("relative_humidity"))
    )
    assert perturbed == baseline
    assert {row[-1] is None for row in baseline} == {learn_before != TEST_FROM}


def test_models_handle_constant_training_data(spark):
    measures = {measure: 0.0 for measure in MEASURES} | {"relative_humidity": 60.0}
    rows = [reading("A", TEST_FROM + n * HOUR, **measures) for n in range(-2, 1)]
    readings_df = make_df(spark, OBSERVATIONS_SCHEMA, rows)
    stations_df = make_df(spark, STATIONS_SCHEMA, [])
    assert values(
        forecasts.forecast_rain(readings_df, TEST_FROM), "wet_probability"
    ) == [(0.0,)]
    imputed_df = humidity.estimate_humidity(readings_df, TEST_FROM)
    assert values(imputed_df, "estimated_humidity") == [(60.0,)]
    forecast_df = forecasts.forecast_temperature(readings_df, stations_df, TEST_FROM)
    assert values(forecast_df, "predicted_temperature") == [(0.0,)]


def test_clusters_are_compact_and_features_match_station_statistics(spark, medium):
    clusters_pdf = table(
        estimates.station_climate_clusters(spark, str(medium))
    ).set_index(STATION_COL)
    by_station = stored(medium).groupby(STATION_COL)
    expected_pdf = (
        by_station[["temperature", "wind_speed", "relative_humidity"]].mean().dropna()
    )
    expected_pdf.insert(1, "deviation", by_station["temperature"].std(ddof=0))
    features_pdf = clusters_pdf[climates.FEATURES].sort_index()
    assert features_pdf.to_numpy() == pytest.approx(expected_pdf.to_numpy())

    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    labels = clusters_pdf["cluster_id"].sort_index().to_numpy()
    assert set(labels) == set(range(5))
    centroids = scaled_pdf.groupby(labels).mean().to_numpy()
    squared_distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum() <= 0.6 * scaled_pdf.size
    )


def test_identical_stations_share_cluster_with_fewer_distinct_points_than_clusters(
    spark,
):
    rows = [
        reading(
            station_id,
            NOW,
            temperature=temperature,
            wind_speed=0.1,
            relative_humidity=50.0,
        )
        for station_id, temperature in (("A", 1.0), ("B", 1.0), ("C", 20.0))
    ]
    clusters_df = climates.cluster_stations(make_df(spark, OBSERVATIONS_SCHEMA, rows))
    a, b, c = values(clusters_df, STATION_COL, "cluster_id")
    assert a[1] == b[1] != c[1]


def test_detects_injected_sensor_faults_without_flagging_cold_spell(spark):
    rng = random.Random(4)
    faults = {
        "S03": ("drifting", lambda value, days: value + max(0.0, days + 9) * 0.7),
        "S11": ("biased", lambda value, days: value + 5),
        "S19": ("flat", lambda value, days: value if days < -7 else 2.0),
        "S27": (
            "noisy",
            lambda value, days: value if days < -7 else 2 + (value - 2) * 5,
        ),
    }
    # S30 and S35 report once a day, at their warmest hour. S30 also drifts.
    daily_stations, faults["S30"] = {"S30", "S35"}, faults["S03"]
    # S14 has only three days of history and is biased from its first reading.
    start_hours, faults["S14"] = {"S14": -3 * 24}, faults["S11"]
    stations = [
        station(f"S{n:02}", 45 + n // 6 * 0.1, 7 + n % 6 * 0.13) for n in range(36)
    ]
    rows = [reading("newcomer", NOW - n * HOUR, temperature=5.0) for n in range(30)]
    for station_id in (row[STATION_COL] for row in stations):
        site_offset = rng.gauss(0, 0.3)
        apply_fault = (
            faults[station_id][1] if station_id in faults else lambda value, days: value
        )
        for hour in range(
            start_hours.get(station_id, 6 - 28 * 24),
            0,
            24 if station_id in daily_stations else 1,
        ):
            true_temperature = (10 if hour < -7 * 24 else 2) + 4 * math.sin(
                math.tau * hour / 24
            )
            value = (
                apply_fault(true_temperature, hour / 24)
                + site_offset
                + rng.gauss(0, 0.1)
            )
            rows.append(
                reading(station_id, NOW + hour * HOUR, temperature=round(value, 2))
            )

    readings_df = make_df(spark, OBSERVATIONS_SCHEMA, rows)
    scores_df = sensors.score_sensors(
        readings_df, make_df(spark, STATIONS_SCHEMA, stations), NOW
    )
    assert scores_df.count() == 37
    assert dict(
        values(scores_df.where("finding != 'sound'"), STATION_COL, "finding")
    ) == {station_id: finding for station_id, (finding, _) in faults.items()} | {
        "newcomer": "too_few_days"
    }


def test_sensor_history_has_no_lookback_limit(spark):
    def make_timestamps(start_day: int, n_days: int) -> list:
        return [
            NOW + start_day * DAY + hour * HOUR for hour in range(0, 24 * n_days, 3)
        ]

    rows = [
        reading(station_id, ts, temperature=float(ts.hour))
        for station_id in "AB"
        for ts in make_timestamps(-400, 30)
    ]
    rows += [reading("A", ts, temperature=2.0) for ts in make_timestamps(-7, 7)]
    stations_df = make_df(spark, STATIONS_SCHEMA, [station("A"), station("B")])
    scores_df = sensors.score_sensors(
        make_df(spark, OBSERVATIONS_SCHEMA, rows), stations_df, NOW
    )
    assert values(scores_df, STATION_COL, "history_days", "recent_days", "finding") == [
        ("A", 30, 7, "flat"),
        ("B", 30, 0, "too_few_days"),
    ]


def test_detects_blocked_and_leaking_rain_gauges_during_intermittent_rain(spark):
    rng, rows = random.Random(5), []
    stations = [
        station(f"S{n:02}", 45 + n // 4 * 0.1, 7 + n % 4 * 0.13) for n in range(16)
    ]
    for station_id in (row[STATION_COL] for row in stations):
        for hour in range(-28 * 24, 0, 2):
            rainfall = rng.uniform(0.5, 2) if hour % 72 in (4, 6, 8) else 0.0
            if station_id == "S05" and hour >= -7 * 24:
                rainfall = 0.0
            rainfall = round(rainfall + (0.3 if station_id == "S10" else 0), 2)
            rows.append(
                reading(station_id, NOW + hour * HOUR, precipitation_last_hour=rainfall)
            )

    readings_df = make_df(spark, OBSERVATIONS_SCHEMA, rows)
    scores_df = sensors.score_sensors(
        readings_df, make_df(spark, STATIONS_SCHEMA, stations), NOW
    )
    assert scores_df.count() == 16 and set(sensors.RESOLUTIONS) == set(MEASURES)
    detected_faults = values(
        scores_df.where("finding != 'sound'"), STATION_COL, "finding"
    )
    assert detected_faults == [("S05", "drifting"), ("S10", "biased")]
