"""Data quality checks on stored readings, whose values are not validated at ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from windvane.functions.clock import HOUR, SECOND, micros_between, utc_week
from windvane.functions.generators import explode_cases
from windvane.functions.rounding import to_hundredths
from windvane.operators.keyed import join_lookup, compute_percentiles, with_percentiles
from windvane.operators.ordered import Previous, Series
from windvane.operators.periods import select_measure_series
from windvane.schemas import READING_KEY, STATION_COL, TIMESTAMP_COL
from windvane.session import checkpoint

STUCK_CHECK_MEASURES = ("temperature", "wind_speed", "relative_humidity")


def find_physical_violations(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated physical rule, with the invalid value."""
    humidity = col("relative_humidity")
    wind = col("wind_speed")
    precipitation = col("precipitation_last_hour")
    dewpoint = col("dewpoint")
    violations = {
        "humidity_out_of_range": when(~humidity.between(0, 100), humidity),
        "negative_wind": when(wind < 0, wind),
        "negative_precipitation": when(precipitation < 0, precipitation),
        "dewpoint_above_temperature": when(dewpoint > col("temperature"), dewpoint),
    }
    cases = {rule: {"bad_value": value} for rule, value in violations.items()}
    return (
        readings.filter(coalesce(*violations.values()).isNotNull())
        .select(*READING_KEY, explode_cases("violation", cases))
        .filter(col("bad_value").isNotNull())
    )


def find_outages(
    readings: DataFrame, gap_threshold: int = HOUR, median_multiplier: int = 3
) -> DataFrame:
    """Find gaps that exceed both ``gap_threshold`` and a multiple of the station's median interval.

    One histogram provides both the median and the gaps. Short intervals are only counted, while
    long ones (at most one per station per ``gap_threshold``) keep their start time.
    """
    timestamps = readings.select(*READING_KEY)
    interval = col("length")
    histogram = checkpoint(
        Series.by_station(timestamps)
        .scan(timestamps, before=Previous(col(TIMESTAMP_COL)))
        .withColumn("length", micros_between("before", TIMESTAMP_COL))
        .filter(interval.isNotNull())
        .groupBy(
            STATION_COL,
            interval,
            when(interval > gap_threshold, col("before")).alias("gap_start"),
        )
        .count()
    )
    median_intervals = compute_percentiles(histogram, [STATION_COL], "length", usual=50)
    return (
        join_lookup(
            histogram.filter(interval > gap_threshold), median_intervals, STATION_COL
        )
        .filter(interval > col("usual") * median_multiplier)
        .select(
            STATION_COL,
            "gap_start",
            timestamp_micros(unix_micros("gap_start") + interval).alias("gap_end"),
            (interval / SECOND).alias("gap_seconds"),
            (col("usual") / SECOND).alias("usual_seconds"),
        )
    )


def find_stuck_runs(
    readings: DataFrame,
    measures: Sequence[str] = STUCK_CHECK_MEASURES,
    min_readings: int = 6,
    min_duration: int = 12 * HOUR,
) -> DataFrame:
    """Find long runs of a constant sensor value. Nulls and reporting gaps do not break a run.

    Runs are first detected within buckets. Only a bucket's first and last runs can cross its
    boundaries, so the merge step processes just those and the runs that are already long enough.
    """
    is_long = (col("readings") >= min_readings) & (
        micros_between("run_start", "run_end") >= min_duration
    )
    partial_runs = _find_runs_within_buckets(
        readings.select(*READING_KEY, *measures), measures
    ).filter(is_long | col("opens_slice") | col("closes_slice"))
    window = Window.partitionBy(STATION_COL, "measure").orderBy("run_start")
    same_value = col("stuck_value").eqNullSafe(lag("stuck_value").over(window))
    return (
        partial_runs.withColumn("is_new", ~(col("opens_slice") & same_value))
        .withColumn("run", count_if("is_new").over(window))
        .groupBy(STATION_COL, "measure", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("readings").alias("readings"),
        )
        .filter(is_long)
        .drop("run")
    )


def _find_runs_within_buckets(
    readings: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Find constant-value runs of all measures in each bucket, using a single shuffle.

    Most values differ from both adjacent values and are filtered out before aggregation.
    """
    bucket_cols = Series.by_station(readings).slice_labels()
    window = Window.partitionBy(STATION_COL, *bucket_cols).orderBy(TIMESTAMP_COL)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def get_adjacent_non_null(function_name: str, measure: str) -> Column:
        ignore_nulls_args = (col(measure), lit(1), lit(None), lit(True))
        return call_function(function_name, *ignore_nulls_args).over(window)

    adjacent_cols, run_id_cols, cases = {}, {}, {}
    for name in measures:
        adjacent_cols[f"{name}_before"] = get_adjacent_non_null("lag", name)
        adjacent_cols[f"{name}_after"] = get_adjacent_non_null("lead", name)
        run_id_cols[f"{name}_run"] = count_if(col(name) != col(f"{name}_before")).over(
            running_window
        )
        cases[name] = {"value": col(name)} | {
            suffix: col(f"{name}_{suffix}") for suffix in ("before", "after", "run")
        }
    value = col("value")
    prev_value = col("before")
    next_value = col("after")
    return (
        readings.withColumns(bucket_cols)
        .withColumns(adjacent_cols)
        .withColumns(run_id_cols)
        .select(*READING_KEY, *bucket_cols, explode_cases("measure", cases))
        .filter(
            (value == coalesce(prev_value, value))
            | (value == coalesce(next_value, value))
        )
        .groupBy(STATION_COL, *bucket_cols, "measure", "run")
        .agg(
            F.min(TIMESTAMP_COL).alias("run_start"),
            F.max(TIMESTAMP_COL).alias("run_end"),
            F.min(value).alias("stuck_value"),
            count("*").alias("readings"),
            bool_or(prev_value.isNull()).alias("opens_slice"),
            bool_or(next_value.isNull()).alias("closes_slice"),
        )
    )


def find_temperature_spikes(
    readings: DataFrame, mad_multiplier: int = 6, min_readings: int = 12
) -> DataFrame:
    """Find temperature outliers per station and week using the median absolute deviation (MAD).

    The median and the MAD are exact. They come from a histogram of the two-decimal values, whose
    size depends on a week's temperature range and not on how often the station reports.
    """
    group_keys = [STATION_COL, "week"]
    temperatures = select_measure_series(readings, "temperature").withColumn(
        "week", utc_week(TIMESTAMP_COL)
    )
    histogram = temperatures.groupBy(*group_keys, "temperature").count()
    deviations = with_percentiles(
        histogram, group_keys, "temperature", week_median=50
    ).withColumn(
        "distance", F.abs(to_hundredths("temperature") - to_hundredths("week_median"))
    )
    mad = col("spread")
    outliers = (
        with_percentiles(deviations, group_keys, "distance", spread=50)
        .withColumn("readings", F.sum("count").over(Window.partitionBy(*group_keys)))
        .filter((col("readings") >= min_readings) & (mad > 0))
        .filter(col("distance") > mad * mad_multiplier)
        .select(
            *group_keys, "temperature", "week_median", (mad / 100).alias("week_spread")
        )
    )
    return join_lookup(
        temperatures, outliers, *group_keys, "temperature", how="inner"
    ).select(*READING_KEY, "temperature", "week_median", "week_spread")
