"""Daily, weekly and current summaries of the stored readings.

Readings are aggregated before any join or window wherever the grouping allows.
"""

import zoneinfo
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_utc_timestamp,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    try_make_timestamp,
    when,
)

from windvane.functions import clock
from windvane.functions.generators import explode_cases
from windvane.functions.rounding import (
    exact_mean,
    to_hundredths,
    mean_of_hundredths,
    wide_mean,
    wide_total,
)
from windvane.operators import periods
from windvane.operators.keyed import join_lookup
from windvane.schemas import DATE_COL, MEASURES, STATION_COL, TIMESTAMP_COL

# Maps each category to the measure it ranks and the sign that sorts its most extreme value first.
EXTREMES = {
    "warmest": ("temperature", -1),
    "coldest": ("temperature", 1),
    "windiest": ("wind_speed", -1),
}


def aggregate_by_measure(
    group_by: list[Column | str], readings: DataFrame, /, **aggregations
) -> DataFrame:
    """Return one row per group and ``measure``, with a column for each of the ``aggregations``.

    Each aggregation is a function from a measure name to an aggregate expression. All six measures
    are aggregated in wide format and then unpivoted, which avoids exploding the readings.
    """

    def build_agg_struct(measure: str) -> Column:
        columns = (
            agg_func(measure).alias(name) for name, agg_func in aggregations.items()
        )
        return struct(*columns).alias(measure)

    wide = readings.groupBy(*group_by).agg(*map(build_agg_struct, MEASURES))
    group_cols = wide.columns[: len(group_by)]
    unpivoted = wide.unpivot(group_cols, MEASURES, "measure", "figures")
    return unpivoted.select(*group_cols, "measure", "figures.*")


def compute_measure_rollup(
    readings: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Roll up each measure for the last full week at station, time zone and network level."""
    by_station = aggregate_by_measure(
        [STATION_COL],
        periods.filter_last_full_week(readings, as_of),
        readings=count,
        low=F.min,
        high=F.max,
        total=wide_total,
        rough_total=lambda measure: F.sum(to_hundredths(measure)),
    ).filter(col("readings") > 0)
    levels = {
        "station": {"group_key": col(STATION_COL)},
        "zone": {"group_key": coalesce("station_timezone", lit(""))},
        "network": {"group_key": lit("all")},
    }
    approx_mean = mean_of_hundredths(F.sum("rough_total"), F.sum("readings"))
    return (
        by_station.join(stations, STATION_COL, "left")
        .select("*", explode_cases("group_level", levels))
        .groupBy("group_level", "group_key", "measure")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("station_count"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            coalesce(wide_mean("total", "readings"), approx_mean).alias("avg_value"),
        )
    )


def get_valid_timezones(stations: DataFrame) -> DataFrame:
    """Return the ``zone`` of each station whose time zone exactly matches a supported IANA name."""
    zone = col("station_timezone")
    # Spark also accepts offsets and abbreviations, and may not support the newest zones.
    is_supported = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    is_iana_name = zone.isin(sorted(zoneinfo.available_timezones()))
    return stations.filter(is_iana_name & is_supported).select(
        STATION_COL, zone.alias("zone")
    )


def summarise_local_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise temperature and peak wind per station and local date; invalid zones use UTC."""
    zone = coalesce("zone", lit("UTC"))
    local_date = clock.utc_date(from_utc_timestamp(TIMESTAMP_COL, zone))
    return (
        join_lookup(readings, get_valid_timezones(stations), STATION_COL)
        .groupBy(STATION_COL, local_date.alias("local_date"), zone.alias("zone_used"))
        .agg(
            count("*").alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            exact_mean("temperature").alias("avg_temperature"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def get_latest_values(
    readings: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the latest non-null value of each measure at each station, with its age."""

    def get_timestamp_if_present(measure: str) -> Column:
        return when(col(measure).isNotNull(), col(TIMESTAMP_COL))

    latest = aggregate_by_measure(
        [STATION_COL],
        periods.filter_until(readings, as_of),
        measure_value=lambda measure: max_by(
            measure, get_timestamp_if_present(measure)
        ),
        observed_at=lambda measure: F.max(get_timestamp_if_present(measure)),
    ).filter(col("observed_at").isNotNull())
    age = clock.floor_div(
        clock.micros_between("observed_at", clock.timestamp_lit(as_of)), clock.SECOND
    )
    return latest.join(stations, STATION_COL, "left").select(
        STATION_COL,
        "measure",
        "station_name",
        "measure_value",
        "observed_at",
        age.alias("age_seconds"),
    )


def compute_completeness(
    readings: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute daily completeness per station for the last full week, including days with no data."""
    daily_counts = (
        periods.filter_last_full_week(readings, as_of)
        .groupBy(STATION_COL, clock.utc_date(TIMESTAMP_COL).alias(DATE_COL))
        .agg(
            count("*").alias("readings"),
            bit_count(clock.hours_of_day_mask(TIMESTAMP_COL)).alias("hours_covered"),
            count("temperature").alias("temperature_readings"),
            count("wind_speed").alias("wind_readings"),
            count_if(coalesce(*MEASURES).isNull()).alias("empty_readings"),
        )
    )
    week_start = clock.last_full_week(as_of)[0].date()
    dates = lit([week_start + timedelta(days=offset) for offset in range(7)])
    date_spine = stations.select(STATION_COL, explode(dates).alias(DATE_COL))
    return date_spine.join(daily_counts, [STATION_COL, DATE_COL], "left").fillna(0)


def compute_daily_precipitation(readings: DataFrame) -> DataFrame:
    """Compute daily and month-to-date precipitation per station.

    Each reading covers the preceding hour, so summing all readings would double-count
    precipitation. Only the latest valid reading of each clock hour is used.
    """
    hourly = (
        readings.filter(col("precipitation_last_hour") >= 0)
        .groupBy(STATION_COL, clock.utc_hour(TIMESTAMP_COL).alias("hour"))
        .agg(
            max_by(to_hundredths("precipitation_last_hour"), TIMESTAMP_COL).alias(
                "amount"
            )
        )
    )
    daily = hourly.groupBy(STATION_COL, clock.utc_date("hour").alias(DATE_COL)).agg(
        count("*").cast("int").alias("hours_reported"),
        count_if(col("amount") > 0).cast("int").alias("wet_hours"),
        F.sum("amount").alias("amount"),
    )
    month_to_date_window = Window.partitionBy(
        STATION_COL, trunc(DATE_COL, "month")
    ).orderBy(DATE_COL)
    return daily.withColumns(
        {
            "precipitation": col("amount") / 100,
            "month_to_date": F.sum("amount").over(month_to_date_window) / 100,
        }
    ).drop("amount")


def find_daily_extremes(
    readings: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the warmest, coldest and windiest stations per UTC date, breaking ties by lowest id."""

    def aggregate_extreme(measure: str, sign: int) -> Column:
        value = col(measure)
        candidate = struct(
            (value * sign).alias("sort_key"),
            col(TIMESTAMP_COL).alias("observed_at"),
            value.alias("extreme_value"),
        )
        return F.min(when(value.isNotNull(), candidate))

    station_days = readings.groupBy(
        clock.utc_date(TIMESTAMP_COL).alias(DATE_COL), STATION_COL
    ).agg(
        *(
            aggregate_extreme(*sort_spec).alias(category)
            for category, sort_spec in EXTREMES.items()
        )
    )
    rank_window = Window.partitionBy(DATE_COL, "category").orderBy(
        "sort_key", STATION_COL
    )
    return (
        station_days.unpivot(
            [DATE_COL, STATION_COL], list(EXTREMES), "category", "extreme"
        )
        .filter(col("extreme").isNotNull())
        .select(DATE_COL, STATION_COL, "category", "extreme.*")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(stations, STATION_COL, "left")
        .select(
            DATE_COL,
            "category",
            "place",
            STATION_COL,
            "station_name",
            "extreme_value",
            "observed_at",
        )
    )
