"""Jobs that convert irregular readings into comparable time series."""

from pyspark.sql import DataFrame, SparkSession

from windvane.operators import timeseries
from windvane.sources.snapshot import Snapshot


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to whole hours, filling gaps of up to six hours."""
    return timeseries.resample_hourly(Snapshot(spark, data_dir).readings())


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling 24-hour min, max and mean at every temperature reading."""
    return timeseries.compute_rolling_24h_stats(Snapshot(spark, data_dir).readings())


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour pressure change at every reading."""
    return timeseries.compute_pressure_change(Snapshot(spark, data_dir).readings())
