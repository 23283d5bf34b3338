"""Score sensors for faults that produce plausible values: drift, bias, flatlining and noise.

Weather is correlated across neighbouring stations, so a healthy sensor has a stable offset from
its neighbours and stable intraday variation. Baselines for both come from the sensor's own
history, and its recent days are compared against them. Medians are used throughout, so that
neither a spike nor a single faulty neighbour raises an alarm.

Rain is intermittent, so a rain gauge is scored on the logarithm of its daily totals, only on days
when it or its neighbours recorded rain. Its variation is not scored.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_arrays,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from windvane.functions.clock import HOUR, to_utc, period_number, utc_date
from windvane.functions.generators import explode_cases
from windvane.operators import periods
from windvane.operators.keyed import join_lookup
from windvane.operators.neighbours import find_nearest_neighbours
from windvane.schemas import DATE_COL, STATION_COL, TIMESTAMP_COL
from windvane.session import checkpoint, estimate_task_count

RAIN_COLUMN = "precipitation_last_hour"

# The smallest meaningful difference for each scored measure.
RESOLUTIONS = {
    "temperature": 0.3,
    "dewpoint": 0.3,
    "wind_speed": 1.0,
    "barometric_pressure": 30.0,
    "relative_humidity": 2.0,
    RAIN_COLUMN: 0.25,
}
ALARM_THRESHOLD = 4.0
MIN_HOURS_PER_DAY = 4
MIN_DAYS, MIN_HISTORY_DAYS = 2, 5

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on the day-to-day scatter of the log intraday variation.
_MIN_VARIATION_SCATTER = 0.25


def _resolution() -> Column:
    by_measure = map_from_arrays(
        lit(list(RESOLUTIONS)), lit(list(RESOLUTIONS.values()))
    )
    return by_measure[col("measure")]


def _aggregate_daily(readings: DataFrame) -> DataFrame:
    """Compute each sensor's daily ``level`` and log ``variation`` from its hourly means.

    Most hours have a single reading, so map-side aggregation would hold nearly the whole scan in
    memory. Readings are repartitioned first; a task then holds up to four representations of each.
    """
    num_partitions = estimate_task_count(readings.sparkSession, 4 * readings.count())
    repartitioned = readings.withColumn(DATE_COL, utc_date(TIMESTAMP_COL)).repartition(
        num_partitions, STATION_COL, DATE_COL
    )
    hourly = repartitioned.groupBy(
        STATION_COL, DATE_COL, period_number(TIMESTAMP_COL, HOUR)
    ).agg(*(avg(name).alias(name) for name in RESOLUTIONS))
    daily = hourly.groupBy(STATION_COL, DATE_COL).agg(
        *(sort_array(collect_list(name)).alias(name) for name in RESOLUTIONS)
    )

    def summarise_measure(name: str) -> Column:
        q1, median, q3 = (
            get(name, (size(name) * q).cast("int")) for q in (0.25, 0.5, 0.75)
        )
        level = median
        variation = log(q3 - q1 + RESOLUTIONS[name])
        if name == RAIN_COLUMN:
            total_rain = aggregate(name, lit(0.0), lambda acc, x: acc + F.abs(x))
            level = log1p(try_divide(24 * total_rain, size(name)))
            variation = lit(0.0)
        has_enough_hours = size(name) >= MIN_HOURS_PER_DAY
        return struct(
            level.alias("level"), when(has_enough_hours, variation).alias("variation")
        )

    return daily.withColumns({name: summarise_measure(name) for name in RESOLUTIONS})


def _compare_with_neighbours(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Return each sensor's daily ``variation`` and ``offset`` from its neighbours' median level.

    At least two neighbours are needed to attribute a fault. A sensor that usually has fewer is
    scored only on its own variation, since its level alone cannot distinguish drift from a
    change in weather.
    """

    def compute_neighbour_median(name: str) -> Column:
        return when(count(name) >= 2, F.median(name)).alias(f"{name}_around")

    def compute_offset(name: str) -> Column:
        level = col(name)["level"]
        reference = col(f"{name}_around")
        return (
            when(level + reference > 0, level - reference)
            if name == RAIN_COLUMN
            else level - reference
        )

    # Each daily row is buffered once per neighbour or once per sensor, in two concurrent sorts.
    num_partitions = estimate_task_count(
        daily.sparkSession, 2 * len(RESOLUTIONS) * daily.count()
    )
    levels = daily.withColumns({name: col(name)["level"] for name in RESOLUTIONS})
    levels = levels.withColumnRenamed(STATION_COL, "neighbour_id").repartition(
        num_partitions, "neighbour_id"
    )
    neighbour_medians = (
        neighbours.repartition(num_partitions, "neighbour_id")
        .join(levels.hint("merge"), "neighbour_id")
        .repartition(num_partitions, STATION_COL, DATE_COL)
        .groupBy(STATION_COL, DATE_COL)
        .agg(*map(compute_neighbour_median, RESOLUTIONS))
    )
    metrics_by_measure = {
        name: {
            "level": col(name)["level"],
            "variation": col(name)["variation"],
            "offset": compute_offset(name),
        }
        for name in RESOLUTIONS
    }
    return (
        daily.repartition(num_partitions, STATION_COL, DATE_COL)
        .join(neighbour_medians.hint("merge"), [STATION_COL, DATE_COL], "left")
        .repartition(num_partitions, STATION_COL)
        .select(STATION_COL, DATE_COL, explode_cases("measure", metrics_by_measure))
        .filter(isnotnull("level"))
    )


def _summarise_sensors(daily: DataFrame, is_recent: Column) -> DataFrame:
    """Compute each sensor's median offset, and the scatter and recent shift of both metrics."""
    sensor_window = Window.partitionBy(STATION_COL, "measure")
    metrics = ["offset", "variation"]
    daily = daily.withColumns(
        {
            f"past_{name}": F.median(when(~is_recent, col(name))).over(sensor_window)
            for name in metrics
        }
    )
    agg_exprs = []
    for name in metrics:
        deviation = col(name) - col(f"past_{name}")
        past_deviation = when(~is_recent, deviation)
        recent_deviation = when(is_recent, deviation)
        has_enough_days = (count(past_deviation) >= MIN_HISTORY_DAYS) & (
            count(recent_deviation) >= MIN_DAYS
        )
        agg_exprs += [
            when(has_enough_days, F.median(recent_deviation)).alias(f"{name}_shift"),
            (F.median(F.abs(past_deviation)) * _MAD_TO_SIGMA).alias(f"{name}_scatter"),
        ]
    # On a day with only one or two readings, the offset reflects the time of day, not a fault.
    full_day_offset = when(isnotnull("variation"), col("offset"))
    median_offset = when(count(full_day_offset) >= MIN_DAYS, F.median(full_day_offset))
    return daily.groupBy(STATION_COL, "measure").agg(
        count_if(~is_recent).alias("history_days"),
        count_if(is_recent).alias("recent_days"),
        median_offset.alias("usual_offset"),
        *agg_exprs,
    )


def score_sensors(
    readings: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    recent_period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return one row per sensor with its scores, in robust standard deviations, and a ``finding``.

    ``drift_score`` measures how far its offset from its neighbours has shifted, ``bias_score`` how
    unusual that offset is in the network, and ``variation_score`` how much its intraday variation
    has changed. ``fault_score`` is the maximum. A score is null if there are too few days of data.

    All readings up to ``as_of`` are used, with no lookback limit, and every sensor with at least
    one reading gets a row.
    """
    recent_start = (to_utc(as_of) - recent_period).date()
    daily = checkpoint(_aggregate_daily(periods.filter_until(readings, as_of)))
    reporting_stations = checkpoint(
        stations.join(daily.select(STATION_COL).distinct(), STATION_COL)
    )
    daily_metrics = _compare_with_neighbours(
        daily, find_nearest_neighbours(reporting_stations)
    )
    sensor_stats = checkpoint(
        _summarise_sensors(daily_metrics, col(DATE_COL) >= recent_start)
    )

    network_stats = sensor_stats.groupBy("measure").agg(
        (percentile_approx(F.abs("usual_offset"), 0.5) * _MAD_TO_SIGMA).alias(
            "network_scatter"
        )
    )

    def compute_score(
        deviation: str, scatter: str, min_scatter: Column | float
    ) -> Column:
        return F.round(F.abs(deviation) / greatest(scatter, lit(min_scatter)), 3)

    scores = {
        "drift_score": compute_score("offset_shift", "offset_scatter", _resolution()),
        "bias_score": compute_score("usual_offset", "network_scatter", _resolution()),
        "variation_score": compute_score(
            "variation_shift", "variation_scatter", _MIN_VARIATION_SCATTER
        ),
    }
    fault_score = col("fault_score")
    finding = (
        when(fault_score.isNull(), "too_few_days")
        .when(fault_score < ALARM_THRESHOLD, "sound")
        .when(fault_score == col("drift_score"), "drifting")
        .when(fault_score == col("bias_score"), "biased")
        .when(col("variation_shift") < 0, "flat")
        .otherwise("noisy")
    )
    return (
        join_lookup(sensor_stats, network_stats, "measure")
        .withColumns(scores)
        .withColumn("fault_score", greatest(*scores))
        .select(
            STATION_COL,
            "measure",
            "history_days",
            "recent_days",
            F.round("usual_offset", 2).alias("usual_offset"),
            F.round("offset_shift", 2).alias("offset_shift"),
            *scores,
            fault_score,
            finding.alias("finding"),
        )
    )
