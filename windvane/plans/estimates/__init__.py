"""Estimation jobs based on sketches and machine learning models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.functions.clock import to_utc
from windvane.models import climates, forecasts, humidity, sensors, trends
from windvane.operators import sketches
from windvane.operators.periods import TRAILING_WINDOW
from windvane.plans.workspace import create_run_folder
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot

# Day 0 of the trend models; the intercept is the fitted value at this time.
TREND_ORIGIN = datetime(2024, 2, 12, tzinfo=UTC)


def _get_holdout_start(as_of: datetime) -> datetime:
    """Return the start of the seven-day holdout period; models train on earlier data."""
    return to_utc(as_of) - TRAILING_WINDOW


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each measure across all stations."""
    return sketches.estimate_daily_quantiles(Snapshot(spark, data_dir).readings())


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist daily sketches and estimate distinct reporting stations per day and week."""
    snapshot = Snapshot(spark, data_dir)
    daily_sketches = sketches.build_daily_station_sketches(snapshot.readings())
    return sketches.estimate_reporting_stations(
        create_run_folder(snapshot).pin("sketches", daily_sketches)
    )


def temperature_trend_and_cycle(
    spark: SparkSession, data_dir: str, origin: datetime = TREND_ORIGIN
) -> DataFrame:
    """Fit each station's temperature trend and diurnal cycle by least squares."""
    return trends.fit_trend_and_cycle(Snapshot(spark, data_dir).readings(), origin)


def next_hour_temperature_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return hour-ahead temperature forecasts and actuals for the last seven days."""
    snapshot = Snapshot(spark, data_dir)
    holdout_start = _get_holdout_start(as_of)
    return forecasts.forecast_temperature(
        snapshot.readings(), snapshot.stations(), holdout_start
    )


def rain_next_hour_probability(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return hour-ahead precipitation probabilities and actuals for the last seven days."""
    return forecasts.forecast_rain(
        Snapshot(spark, data_dir).readings(), _get_holdout_start(as_of)
    )


def humidity_imputation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Impute missing humidity, and also predict the last seven days for validation."""
    return humidity.estimate_humidity(
        Snapshot(spark, data_dir).readings(), _get_holdout_start(as_of)
    )


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five climate clusters so that similar stations can be compared."""
    return climates.cluster_stations(Snapshot(spark, data_dir).readings())


def faulty_sensor_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score each sensor's drift, bias, flatlining and noise against its history and neighbours."""
    snapshot = Snapshot(spark, data_dir)
    return sensors.score_sensors(snapshot.readings(), snapshot.stations(), as_of)
