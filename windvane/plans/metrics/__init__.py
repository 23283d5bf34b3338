"""Jobs that compute the two published metrics and other summaries from stored readings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from windvane.functions.clock import to_utc
from windvane.operators import metrics, periods, summaries
from windvane.session import generate_workspace_path
from windvane.sources import exports
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot


def avg_temperature_last_week(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each station's mean temperature for the last full Monday-to-Sunday week."""
    return metrics.average_temperature(Snapshot(spark, data_dir).readings(), as_of)


def max_wind_speed_change(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find each station's largest change between consecutive wind speeds in the last seven days."""
    return metrics.largest_wind_change(Snapshot(spark, data_dir).readings(), as_of)


def metrics_json_export(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Export both metrics as JSON records and return them as a client would read them."""
    readings = Snapshot(spark, data_dir).readings()
    return exports.publish_metrics(
        readings, as_of, generate_workspace_path(spark, "export")
    )


def ranked_wind_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank each station's wind speed changes over the last seven days."""
    return metrics.rank_wind_changes(Snapshot(spark, data_dir).readings(), as_of)


def last_full_week(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the temperatures used in the weekly mean, for investigating unexpected results."""
    week_readings = periods.filter_last_full_week(
        Snapshot(spark, data_dir).readings(), as_of
    )
    return periods.select_measure_series(week_readings, "temperature")


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the wind speeds used in the wind metric, including future-dated readings."""
    recent_readings = periods.filter_trailing_window(
        Snapshot(spark, data_dir).readings(), as_of
    )
    return periods.select_measure_series(recent_readings, "wind_speed")


def weekly_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature metric and its week-over-week change for every stored week."""
    return metrics.compute_weekly_temperature(Snapshot(spark, data_dir).readings())


def wind_change_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    reports: int = 24,
) -> DataFrame:
    """Compute the wind metric as of each of the last ``reports`` UTC midnights."""
    end_date = to_utc(as_of).date()
    start_date = end_date - timedelta(days=reports - 1)
    return metrics.compute_daily_wind_change(
        Snapshot(spark, data_dir).readings(), start_date, end_date
    )


def weekly_measure_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Roll up all six measures for the last full week by station, by time zone and overall."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.compute_measure_rollup(
        snapshot.readings(), snapshot.stations(), as_of
    )


def local_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature and maximum wind speed per station and local calendar day."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.summarise_local_days(snapshot.readings(), snapshot.stations())


def current_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the latest non-null value and its age for each station and measure."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.get_latest_values(snapshot.readings(), snapshot.stations(), as_of)


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and month-to-date precipitation per station, counting each hour once."""
    return summaries.compute_daily_precipitation(Snapshot(spark, data_dir).readings())


def daily_extreme_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten warmest, coldest and windiest stations for each day."""
    snapshot = Snapshot(spark, data_dir)
    return summaries.find_daily_extremes(snapshot.readings(), snapshot.stations())
