"""Data quality jobs for the stored readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.operators import quality, summaries
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that are much longer than a station's usual reporting interval."""
    return quality.find_outages(Snapshot(spark, data_dir).readings())


def station_completeness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each station's daily data completeness for the last full week."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.compute_completeness(
        snapshot.readings(), snapshot.stations(), as_of
    )


def impossible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that are physically impossible."""
    return quality.find_physical_violations(Snapshot(spark, data_dir).readings())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report a constant value for at least 12 hours."""
    return quality.find_stuck_runs(Snapshot(spark, data_dir).readings())


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to each station's weekly baseline."""
    return quality.find_temperature_spikes(Snapshot(spark, data_dir).readings())
