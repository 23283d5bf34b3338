"""One-hour-ahead temperature and precipitation forecasts.

Readings are first aggregated to one row per station and clock hour, so stations that report more
often carry no extra weight. To avoid leakage, features use only earlier hours, and models are
trained only on hours that ended before the test period.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    first,
    isnotnull,
    isnull,
    lit,
    log1p,
    max_by,
    pmod,
    radians,
    sin,
    timestamp_micros,
    when,
    zeroifnull,
)

from windvane.functions.clock import DAY, HOUR, timestamp_lit, period_number
from windvane.functions.geo import has_valid_position
from windvane.functions.rounding import exact_mean
from windvane.models.linear import clip, fit_linear, fit_logistic
from windvane.operators.periods import select_measure_series
from windvane.schemas import STATION_COL, TIMESTAMP_COL
from windvane.session import checkpoint, estimate_task_count

# An hourly temperature change above this threshold is treated as a sensor spike.
SPIKE_DEGREES = 8.0


def _aggregate_hourly(readings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per station and ``hour``, partitioned by station.

    Most hours have a single reading, so map-side aggregation would hold nearly the whole scan in
    memory. Readings are repartitioned first, with the day in the key to limit skew from stations
    that report frequently.
    """
    num_partitions = estimate_task_count(readings.sparkSession, readings.count())
    return (
        readings.withColumn("hour", period_number(TIMESTAMP_COL, HOUR))
        .withColumn("day", period_number(TIMESTAMP_COL, DAY))
        .repartition(num_partitions, STATION_COL, "day")
        .groupBy(STATION_COL, "day", "hour")
        .agg(*agg_exprs)
        .drop("day")
        .repartition(num_partitions, STATION_COL)
    )


def _lag_hours(column: str, hours: int) -> Column:
    """Return the station's value exactly ``hours`` hours earlier, or null if that row is missing."""
    window = (
        Window.partitionBy(STATION_COL).orderBy("hour").rangeBetween(-hours, -hours)
    )
    return first(column).over(window)


def _hour_start() -> Column:
    return timestamp_micros(col("hour") * HOUR)


def _train_test_split(
    dataset: DataFrame, test_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint and split into hours ending by ``test_start`` and hours starting at or after it."""
    dataset = checkpoint(dataset)
    training = dataset.filter(
        col("hour") < period_number(timestamp_lit(test_start), HOUR)
    )
    return training, dataset.filter(_hour_start() >= timestamp_lit(test_start))


def forecast_temperature(
    readings: DataFrame, stations: DataFrame, test_start: datetime
) -> DataFrame:
    """Forecast each test hour's mean temperature, alongside the actual and previous means.

    A linear regression predicts the hourly change from recent changes, yesterday's change at the
    same hour and the sun's position. After a spike, the hour before the spike is the baseline.
    """
    hourly = _aggregate_hourly(
        select_measure_series(readings, "temperature"),
        exact_mean("temperature").alias("actual"),
        max_by("temperature", TIMESTAMP_COL).alias("closing"),
    ).join(
        stations.filter(has_valid_position()).select(STATION_COL, "longitude"),
        STATION_COL,
        "left",
    )
    lagged = hourly.withColumns(
        {f"back_{lag}": _lag_hours("actual", lag) for lag in (1, 2, 3, 24, 25)}
        | {"closing": _lag_hours("closing", 1)}
    )

    def is_spike(later: str, earlier: str) -> Column:
        return coalesce(F.abs(col(later) - col(earlier)) > SPIKE_DEGREES, lit(False))

    def compute_delta(later: str, earlier: str) -> Column:
        return zeroifnull(when(~is_spike(later, earlier), col(later) - col(earlier)))

    sun_angle = pmod("hour", 24) * (math.tau / 24) + radians("longitude")
    features = {
        "closing_trend": compute_delta("closing", "back_1"),
        "last_change": compute_delta("back_1", "back_2"),
        "change_before": compute_delta("back_2", "back_3"),
        "change_yesterday": compute_delta("back_24", "back_25"),
        "sun_cos": zeroifnull(cos(sun_angle)),
        "sun_sin": zeroifnull(sin(sun_angle)),
    }
    after_spike = is_spike("back_1", "back_2") & ~is_spike("back_2", "back_3")
    baseline = when(after_spike, col("back_2")).otherwise(col("back_1"))
    dataset = lagged.filter(isnotnull("back_1")).withColumns(
        features | {"origin": baseline}
    )
    dataset = dataset.select(
        STATION_COL, "hour", "actual", "back_1", "origin", *features
    )
    training, test = _train_test_split(dataset, test_start)

    inliers = training.filter(~is_spike("actual", "origin"))
    predicted_delta = fit_linear(inliers, features, col("actual") - col("origin"))
    return test.select(
        STATION_COL,
        _hour_start().alias("hour_start"),
        col("actual").alias("actual_temperature"),
        col("back_1").alias("previous_temperature"),
        F.round(col("origin") + zeroifnull(predicted_delta), 2).alias(
            "predicted_temperature"
        ),
    )


def forecast_rain(readings: DataFrame, test_start: datetime) -> DataFrame:
    """Forecast each test hour's rain probability from lagged precipitation, humidity and pressure.

    An hour is wet if any precipitation value is above 0. It is forecast only if both it and the
    previous hour have a precipitation value. With no training data, the forecast falls back to
    whether the previous hour was wet.
    """
    hourly = _aggregate_hourly(
        readings,
        F.max("precipitation_last_hour").alias("amount"),
        F.max("relative_humidity").alias("humidity"),
        F.min("barometric_pressure").alias("pressure"),
    )
    lagged = hourly.withColumns(
        {
            "last_amount": _lag_hours("amount", 1),
            "amount_before": _lag_hours("amount", 2),
            "humidity": _lag_hours("humidity", 1),
            "pressure": _lag_hours("pressure", 1) - _lag_hours("pressure", 2),
        }
    ).filter(isnotnull("amount") & isnotnull("last_amount"))
    features = {
        "was_wet": (col("last_amount") > 0).cast("double"),
        "last_intensity": log1p(clip(col("last_amount"), 0.0, 100.0)),
        "intensity_before": zeroifnull(log1p(clip(col("amount_before"), 0.0, 100.0))),
        "last_humidity": zeroifnull(clip(col("humidity"), 0.0, 100.0) - 70),
        "humidity_unknown": isnull("humidity").cast("double"),
        "pressure_trend": zeroifnull(clip(col("pressure"), -300.0, 300.0)),
    }
    dataset = lagged.withColumns(features | {"wet": col("amount") > 0})
    training, test = _train_test_split(
        dataset.select(STATION_COL, "hour", "wet", *features), test_start
    )

    probability = coalesce(fit_logistic(training, features, col("wet")), col("was_wet"))
    return test.select(
        STATION_COL,
        _hour_start().alias("hour_start"),
        "wet",
        (col("was_wet") > 0).alias("previous_wet"),
        F.round(probability, 4).alias("wet_probability"),
    )
