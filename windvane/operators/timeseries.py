"""Time-series transforms on irregular readings: resampling, rolling windows and pressure change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from windvane.functions.clock import (
    DAY,
    HOUR,
    floor_div,
    micros_between,
    period_number,
    add_micros,
)
from windvane.functions.rounding import (
    to_hundredths,
    mean_of_hundredths,
    snap_to_hundredths,
)
from windvane.operators.ordered import Running, Series
from windvane.operators.periods import select_measure_series
from windvane.schemas import STATION_COL, TIMESTAMP_COL


def resample_hourly(readings: DataFrame, max_gap: int = 6 * HOUR) -> DataFrame:
    """Resample each station's temperature to UTC hours, linearly interpolating across short gaps.

    Only the first and last readings of an hour can be adjacent to an hour boundary. Readings are
    reduced to those two first, so even a hot station has only one row per hour to sort.
    """
    micros = unix_micros(TIMESTAMP_COL)
    value = to_hundredths("temperature")
    hourly = (
        select_measure_series(readings, "temperature")
        .groupBy(STATION_COL, period_number(TIMESTAMP_COL, HOUR).alias("hour"))
        .agg(
            F.min(micros).alias("after_at"),
            min_by(value, micros).alias("after_value"),
            F.max(micros).alias("last_at"),
            max_by(value, micros).alias("last_value"),
        )
    )
    window = Window.partitionBy(STATION_COL).orderBy("hour")
    intervals = hourly.withColumns(
        {
            "before_at": F.lag("last_at").over(window),
            "before_value": F.lag("last_value").over(window),
        }
    )

    before_at = col("before_at")
    after_at = col("after_at")
    target_hours = when(
        after_at - before_at <= max_gap,
        sequence(floor_div(before_at, HOUR) + 1, "hour"),
    ).when(after_at == col("hour") * HOUR, array("hour"))
    target = col("target_hour") * HOUR
    interpolated_value = mean_of_hundredths(
        col("before_value") * (after_at - target)
        + col("after_value") * (target - before_at),
        after_at - before_at,
    )
    is_interpolated = target != after_at
    temperature = when(is_interpolated, interpolated_value).otherwise(
        col("after_value") / 100
    )
    return intervals.withColumn("target_hour", explode(target_hours)).select(
        STATION_COL,
        timestamp_micros(target).alias("hour_start"),
        temperature.alias("temperature"),
        is_interpolated.alias("interpolated"),
    )


def _with_shifted_copies(df: DataFrame, shift_micros: int) -> DataFrame:
    """Emit each row twice: the original (``own``) and a copy (``echo``) ``shift_micros`` later.

    This turns a fixed-duration lookback into a lookup of adjacent rows.
    """
    duplicated = df.withColumn("echo", explode(lit([False, True])))
    timestamp = when(col("echo"), add_micros(TIMESTAMP_COL, shift_micros)).otherwise(
        col(TIMESTAMP_COL)
    )
    return duplicated.withColumns({TIMESTAMP_COL: timestamp, "own": ~col("echo")})


def compute_rolling_24h_stats(readings: DataFrame) -> DataFrame:
    """Compute the station's rolling 24-hour count, min, max and mean at each temperature reading.

    A sliding frame would be quadratic in a station's readings per day. Instead, the window is
    split into the current UTC day so far and the remainder of the previous day. Shifting a copy of
    the previous day into the current one makes these a forward and a backward running aggregate.
    """
    temperatures = select_measure_series(readings, "temperature")
    by_station = Series.by_station(temperatures)
    # Shifted copies sort first on ties, which excludes a reading exactly 24 hours older.
    with_copies = _with_shifted_copies(temperatures, DAY).withColumn(
        "day", period_number(TIMESTAMP_COL, DAY)
    )
    series = Series(
        [STATION_COL, "day"], [TIMESTAMP_COL, "own"], by_station.slices, by_station.busy
    )

    steps = {}
    for flag_col, backwards in (("own", False), ("echo", True)):
        value = when(col(flag_col), col("temperature"))
        aggregations = {
            "count": (F.sum, col(flag_col).cast("long")),
            "total": (F.sum, zeroifnull(to_hundredths(value))),
            "low": (F.min, value),
            "high": (F.max, value),
        }
        for name, (agg_func, operand) in aggregations.items():
            steps[f"{flag_col}_{name}"] = Running(
                agg_func, operand, backwards=backwards
            )

    count = col("own_count") + col("echo_count")
    total = col("own_total") + col("echo_total")
    return (
        series.scan(with_copies, **steps)
        .filter("own")
        .select(
            STATION_COL,
            TIMESTAMP_COL,
            count.alias("readings"),
            least("own_low", "echo_low").alias("min_temperature"),
            greatest("own_high", "echo_high").alias("max_temperature"),
            mean_of_hundredths(total, count).alias("avg_temperature"),
        )
    )


def compute_pressure_change(
    readings: DataFrame, lag: int = 3 * HOUR, tolerance: int = HOUR
) -> DataFrame:
    """Compute the change from the station's latest pressure ``lag`` to ``lag + tolerance`` earlier.

    This is an as-of self-join, implemented as a single running maximum over the readings and
    their shifted copies to avoid pairing rows.
    """
    pressures = select_measure_series(readings, "barometric_pressure")
    by_station = Series.by_station(pressures)
    # Shifted copies sort first on ties, which includes a reading exactly ``lag`` older.
    with_copies = _with_shifted_copies(pressures, lag)
    series = Series(
        [STATION_COL], [TIMESTAMP_COL, "own"], by_station.slices, by_station.busy
    )

    source = struct(
        add_micros(TIMESTAMP_COL, -lag).alias("at"),
        col("barometric_pressure").alias("value"),
    )
    matched = series.scan(
        with_copies, latest=Running(F.max, when(col("echo"), source))
    ).filter("own")
    earlier = when(
        micros_between("latest.at", TIMESTAMP_COL) <= lag + tolerance, col("latest")
    )
    return matched.select(
        STATION_COL,
        TIMESTAMP_COL,
        "barometric_pressure",
        earlier["at"].alias("earlier_timestamp"),
        snap_to_hundredths(col("barometric_pressure") - earlier["value"]).alias(
            "pressure_change"
        ),
    )
