"""The two published metrics, weekly mean temperature and largest wind change, and their history."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from windvane.functions.clock import DAY, start_of_day, add_micros, utc_date, utc_week
from windvane.functions.rounding import exact_mean, snap_to_hundredths
from windvane.operators import periods
from windvane.operators.ordered import Previous, Running, Series
from windvane.schemas import STATION_COL, TIMESTAMP_COL


def _build_temperature_aggregates() -> list[Column]:
    return [
        exact_mean("temperature").alias("avg_temperature"),
        F.min(TIMESTAMP_COL).alias("first_observation"),
        F.max(TIMESTAMP_COL).alias("last_observation"),
    ]


def average_temperature(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's mean temperature and first and last timestamps for the last full week."""
    temperatures = periods.select_measure_series(
        periods.filter_last_full_week(readings, as_of), "temperature"
    )
    return temperatures.groupBy(STATION_COL).agg(*_build_temperature_aggregates())


def compute_weekly_temperature(readings: DataFrame) -> DataFrame:
    """Compute the temperature metric for each week and its change from the previous calendar week."""
    weekly_stats = (
        periods.select_measure_series(readings, "temperature")
        .groupBy(STATION_COL, utc_week(TIMESTAMP_COL).alias("week_start"))
        .agg(count("*").alias("readings"), *_build_temperature_aggregates())
    )
    station_window = Window.partitionBy(STATION_COL).orderBy(unix_date("week_start"))
    previous_week_window = station_window.rangeBetween(-7, -7)
    change = col("avg_temperature") - first("avg_temperature").over(
        previous_week_window
    )
    return weekly_stats.withColumn("change_from_previous", snap_to_hundredths(change))


def compute_consecutive_changes(
    wind_speeds: DataFrame, series: Series | None = None
) -> DataFrame:
    """Pair each wind speed with the previous one; ``change`` is the unrounded absolute difference."""
    pairs = (series or Series.by_station(wind_speeds)).scan(
        wind_speeds,
        previous_timestamp=Previous(col(TIMESTAMP_COL)),
        previous_wind_speed=Previous(col("wind_speed")),
    )
    return pairs.withColumn(
        "change", F.abs(col("wind_speed") - col("previous_wind_speed"))
    )


def build_change_struct() -> Column:
    """Pack a `compute_consecutive_changes` row into a struct that sorts largest, then earliest, first."""
    record = struct(
        (-col("change")).alias("negated_change"),
        col("previous_timestamp").alias("first_observation"),
        col(TIMESTAMP_COL).alias("last_observation"),
    )
    return when(col("change").isNotNull(), record)


def select_largest_change(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return the wind metric columns for each group's largest change, ignoring null ``record`` values."""
    grouped = records.filter(col("record").isNotNull()).groupBy(*group_cols)
    return grouped.agg(F.min("record").alias("record")).select(
        *group_cols,
        snap_to_hundredths(F.abs("record.negated_change")).alias(
            "max_wind_speed_change"
        ),
        "record.first_observation",
        "record.last_observation",
    )


def largest_wind_change(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's largest change between consecutive wind speeds in the last seven days.

    Readings are filtered before they are paired, so null speeds are skipped and both readings of
    a pair fall within the window. Ties go to the earliest change.
    """
    wind_speeds = periods.select_measure_series(
        periods.filter_trailing_window(readings, as_of), "wind_speed"
    )
    return select_largest_change(
        compute_consecutive_changes(wind_speeds).withColumn(
            "record", build_change_struct()
        ),
        STATION_COL,
    )


def rank_wind_changes(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Rank all changes considered by `largest_wind_change` per station, in descending order."""
    wind_speeds = periods.select_measure_series(
        periods.filter_trailing_window(readings, as_of), "wind_speed"
    )
    by_time = Series.by_station(wind_speeds)
    changes = (
        compute_consecutive_changes(wind_speeds, by_time)
        .filter(col("change").isNotNull())
        .withColumn("negated_change", 0.0 - col("change"))
    )
    # Bucket by time as well as magnitude to split a hot station even if its wind speed is constant.
    buckets = [col("negated_change"), *by_time.slices]
    by_magnitude = Series(
        [STATION_COL], ["negated_change", TIMESTAMP_COL], buckets, by_time.busy
    )
    return by_magnitude.scan(changes, change_rank=Running(F.sum, lit(1))).select(
        STATION_COL,
        TIMESTAMP_COL,
        "previous_timestamp",
        "wind_speed",
        "previous_wind_speed",
        snap_to_hundredths(col("change")).alias("wind_speed_change"),
        "change_rank",
    )


def compute_daily_wind_change(
    readings: DataFrame, first_report: date, last_report: date
) -> DataFrame:
    """Compute the wind metric over the seven days ending at each midnight in a date range.

    Readings are paired only once. Pairs that apply to the same report dates are pre-aggregated to
    their largest change, which is then exploded to one row per report date.
    """
    start = start_of_day(first_report) - periods.TRAILING_WINDOW
    readings_in_range = periods.filter_until(
        periods.filter_since(readings, start), start_of_day(last_report)
    )
    pairs = compute_consecutive_changes(
        periods.select_measure_series(readings_in_range, "wind_speed")
    )
    valid_from = greatest(
        utc_date(add_micros(TIMESTAMP_COL, DAY - 1)), lit(first_report)
    )
    valid_to = date_add(utc_date("previous_timestamp"), periods.TRAILING_WINDOW.days)
    candidates = (
        pairs.filter(col("change").isNotNull())
        .groupBy(
            STATION_COL,
            unix_date(valid_from).alias("first_day"),
            unix_date(least(valid_to, lit(last_report))).alias("last_day"),
        )
        .agg(F.min(build_change_struct()).alias("record"))
        .filter(col("first_day") <= col("last_day"))
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .withColumn("report_date", date_from_unix_date("day"))
    )
    return select_largest_change(candidates, "report_date", STATION_COL)


def compute_station_metrics(
    stations: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return both metrics for every station, with nulls where it has too few readings."""
    temperature = average_temperature(readings, as_of).select(
        STATION_COL, "avg_temperature"
    )
    wind = largest_wind_change(readings, as_of).select(
        STATION_COL, "max_wind_speed_change"
    )
    return (
        stations.select(STATION_COL)
        .join(temperature, STATION_COL, "left")
        .join(wind, STATION_COL, "left")
    )
