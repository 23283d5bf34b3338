"""Filters for selecting readings by time and by measure."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, unix_date

from windvane.functions.clock import (
    DAY,
    to_utc,
    timestamp_lit,
    last_full_week,
    utc_date,
)
from windvane.schemas import DATE_COL, READING_KEY, TIMESTAMP_COL

TRAILING_WINDOW = timedelta(days=7)


def with_date(df: DataFrame) -> DataFrame:
    """Add ``observation_date``, the UTC date of each row's timestamp, if the column is missing."""
    return (
        df
        if DATE_COL in df.columns
        else df.withColumn(DATE_COL, utc_date(TIMESTAMP_COL))
    )


def collect_epoch_days(df: DataFrame) -> set[int]:
    """Collect the distinct dates as epoch days. The result size is bounded by the date range."""
    epoch_days = (
        with_date(df).select(unix_date(DATE_COL).alias("day")).dropna().distinct()
    )
    return {row.day for row in epoch_days.collect()}


def filter_by_days(readings: DataFrame, epoch_days: Collection[int]) -> DataFrame:
    """Filter to the given epoch days, pruning date partitions or else out-of-range row groups."""
    start_micros = min(epoch_days, default=0) * DAY
    end_micros = (max(epoch_days, default=0) + 1) * DAY - 1
    in_range = col(TIMESTAMP_COL).between(
        *(timestamp_micros(lit(bound)) for bound in (start_micros, end_micros))
    )
    return with_date(readings).filter(
        in_range & unix_date(DATE_COL).isin(sorted(epoch_days))
    )


def filter_since(readings: DataFrame, start: datetime) -> DataFrame:
    """Return readings at or after ``start``, pruning earlier date partitions of a stored table."""
    if DATE_COL in readings.columns:
        readings = readings.filter(col(DATE_COL) >= to_utc(start).date())
    return readings.filter(col(TIMESTAMP_COL) >= timestamp_lit(start))


def filter_until(readings: DataFrame, end: datetime) -> DataFrame:
    """Return readings at or before ``end``, pruning later date partitions of a stored table."""
    if DATE_COL in readings.columns:
        readings = readings.filter(col(DATE_COL) <= to_utc(end).date())
    return readings.filter(col(TIMESTAMP_COL) <= timestamp_lit(end))


def filter_last_full_week(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return readings from the last complete Monday-to-Sunday UTC week."""
    start, end = last_full_week(as_of)
    return filter_until(filter_since(readings, start), end - timedelta(microseconds=1))


def filter_trailing_window(
    readings: DataFrame, as_of: datetime, lookback: timedelta = TRAILING_WINDOW
) -> DataFrame:
    """Return readings no older than ``lookback``, including future-dated ones (no upper bound)."""
    return filter_since(readings, to_utc(as_of) - lookback)


def select_measure_series(readings: DataFrame, measure: str) -> DataFrame:
    """Select the station, timestamp and one measure, dropping rows where the measure is null."""
    return readings.filter(col(measure).isNotNull()).select(*READING_KEY, measure)
