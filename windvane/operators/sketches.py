"""Approximate network-wide daily statistics from small, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from windvane.functions.clock import utc_date
from windvane.operators.summaries import aggregate_by_measure
from windvane.schemas import DATE_COL, STATION_COL, TIMESTAMP_COL

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each measure's quantiles per UTC date, accurate to ``rank_error`` in rank."""
    accuracy = round(1 / rank_error)
    daily_stats = aggregate_by_measure(
        [utc_date(TIMESTAMP_COL).alias(DATE_COL)],
        readings,
        readings=count,
        estimates=lambda measure: percentile_approx(
            measure, list(QUANTILES.values()), accuracy
        ),
    )
    quantile_cols = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return daily_stats.filter(col("readings") > 0).select(
        DATE_COL, "measure", "readings", *quantile_cols
    )


def build_daily_station_sketches(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Return the row count and a HyperLogLog ``sketch`` of reporting stations per UTC date.

    With 2**14 registers a sketch takes about 16 KB and has a standard error of 0.8 percent.
    """
    # Hash the id first: the sketch ignores empty strings, which are valid station ids.
    sketch = hll_sketch_agg(xxhash64(STATION_COL), precision)
    return readings.groupBy(utc_date(TIMESTAMP_COL).alias(DATE_COL)).agg(
        count("*").alias("readings"), sketch.alias("sketch")
    )


def estimate_reporting_stations(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct stations per date and trailing window, using only the daily sketches."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(DATE_COL, "age").alias(DATE_COL))
        .agg(
            F.sum(when(is_current_day, col("readings"))).alias("readings"),
            hll_union_agg(when(is_current_day, col("sketch")), True).alias("day"),
            hll_union_agg("sketch", True).alias("week"),
        )
        .filter(col("readings").isNotNull())
        .select(
            DATE_COL,
            "readings",
            hll_sketch_estimate("day").alias("stations_day"),
            hll_sketch_estimate("week").alias("stations_week"),
        )
    )
