"""A least-squares fit of trend and daily cycle for every station, from a single aggregation."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    hypot,
    pmod,
    sin,
    sqrt,
    when,
)

from windvane.functions import clock
from windvane.operators.periods import select_measure_series
from windvane.schemas import STATION_COL, TIMESTAMP_COL

MIN_READINGS = 48
MIN_DATES = 3
MIN_HOURS_OF_DAY = 4

_REGRESSORS = ["day", "cos", "sin"]
_VARIABLES = [*_REGRESSORS, "temperature"]
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))

# A regressor retaining less than this fraction of its variance is collinear with the earlier ones.
_COLLINEARITY_TOLERANCE = 1e-13


def _cov(a: str, b: str) -> Column:
    return col(f"cov_{a}_{b}")


def _compute_moments(dataset: DataFrame) -> DataFrame:
    """Compute means and covariances for each station with enough readings.

    Pooling the daily moments also yields the date count without a second pass. Using covariances
    avoids the catastrophic cancellation of raw sums of squares.
    """
    daily_moments = dataset.groupBy(STATION_COL, clock.utc_date(TIMESTAMP_COL)).agg(
        count("*").alias("n"),
        clock.hours_of_day_mask(TIMESTAMP_COL).alias("hours"),
        *(avg(name).alias(name) for name in _VARIABLES),
        *(covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in _PAIRS),
    )
    n = col("n")
    station_window = Window.partitionBy(STATION_COL)
    with_station_means = daily_moments.withColumns(
        {
            f"mean_{name}": F.sum(n * col(name)).over(station_window)
            / F.sum(n).over(station_window)
            for name in _VARIABLES
        }
    )

    def pool_covariance(a: str, b: str) -> Column:
        between_dates = (col(a) - col(f"mean_{a}")) * (col(b) - col(f"mean_{b}"))
        return F.sum(n * (_cov(a, b) + between_dates)) / F.sum(n)

    has_enough_data = (
        (F.sum(n) >= MIN_READINGS)
        & (count("*") >= MIN_DATES)
        & (bit_count(bit_or("hours")) >= MIN_HOURS_OF_DAY)
    )
    return (
        with_station_means.groupBy(
            STATION_COL, *(f"mean_{name}" for name in _VARIABLES)
        )
        .agg(
            F.sum(n).alias("readings"),
            has_enough_data.alias("enough"),
            *(pool_covariance(a, b).alias(f"cov_{a}_{b}") for a, b in _PAIRS),
        )
        .filter("enough")
    )


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    """Add a ``slope_`` column per regressor using Gaussian elimination on the covariance columns.

    The remaining temperature variance is the mean squared residual. A near-zero pivot is set to
    null, which propagates to every value derived from it.
    """
    moments = moments.withColumns(
        {f"variance_{name}": _cov(name, name) for name in _REGRESSORS}
    )
    for position, pivot in enumerate(_REGRESSORS, start=1):
        pivot_variance = _cov(pivot, pivot)
        pivot_variance = when(
            pivot_variance > col(f"variance_{pivot}") * _COLLINEARITY_TOLERANCE,
            pivot_variance,
        )
        moments = moments.withColumns(
            {f"cov_{pivot}_{pivot}": pivot_variance}
            | {
                f"cov_{a}_{b}": _cov(a, b)
                - _cov(pivot, a) * _cov(pivot, b) / pivot_variance
                for a, b in combinations_with_replacement(_VARIABLES[position:], 2)
            }
        )
    for position, name in reversed(list(enumerate(_REGRESSORS, start=1))):
        solved_terms = sum(
            _cov(name, other) * col(f"slope_{other}")
            for other in _REGRESSORS[position:]
        )
        slope = (_cov(name, "temperature") - solved_terms) / _cov(name, name)
        moments = moments.withColumn(f"slope_{name}", slope)
    return moments


def fit_trend_and_cycle(readings: DataFrame, origin: datetime) -> DataFrame:
    """Fit ``a + b*d + c*cos(2*pi*d) + s*sin(2*pi*d)`` per station, with d in days since ``origin``.

    Stations with too few readings, dates or distinct hours of the day are omitted. The intercept,
    trend, amplitude and RMSE are null if the fit has no unique solution.
    """
    elapsed = clock.micros_between(clock.timestamp_lit(origin), TIMESTAMP_COL)
    angle = pmod(elapsed, clock.DAY) * (math.tau / clock.DAY)
    dataset = select_measure_series(readings, "temperature").withColumns(
        {"day": elapsed / clock.DAY, "cos": cos(angle), "sin": sin(angle)}
    )
    explained_mean = sum(
        col(f"slope_{name}") * col(f"mean_{name}") for name in _REGRESSORS
    )
    return _solve_least_squares(_compute_moments(dataset)).select(
        STATION_COL,
        "readings",
        (col("mean_temperature") - explained_mean).alias("intercept"),
        col("slope_day").alias("trend_per_day"),
        hypot("slope_cos", "slope_sin").alias("daily_amplitude"),
        sqrt(F.abs(_cov("temperature", "temperature"))).alias("rmse"),
    )
