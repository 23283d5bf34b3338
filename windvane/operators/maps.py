"""Daily temperature maps on a one-degree grid."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    when,
)

from windvane.functions.clock import utc_date
from windvane.functions.geo import has_valid_position
from windvane.functions.rounding import exact_mean, to_hundredths, mean_of_hundredths
from windvane.operators.periods import select_measure_series
from windvane.schemas import DATE_COL, STATION_COL, TIMESTAMP_COL

MAP_CELL_KEY = [DATE_COL, "cell_lat", "cell_lon"]


def _aggregate_station_days(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station-day's temperature ``total`` in hundredths, reading count and grid cell."""
    cells = stations.filter(has_valid_position()).select(
        STATION_COL,
        least(floor("latitude"), lit(89)).cast("int").alias("cell_lat"),
        (pmod(floor("longitude") + 180, 360) - 180).cast("int").alias("cell_lon"),
    )
    return (
        select_measure_series(readings, "temperature")
        .groupBy(STATION_COL, utc_date(TIMESTAMP_COL).alias(DATE_COL))
        .agg(
            F.sum(to_hundredths("temperature")).alias("total"),
            count("*").alias("readings"),
        )
        .join(cells, STATION_COL)
    )


def build_station_weighted_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Average the daily station means in each cell, so that every station has equal weight."""
    return (
        _aggregate_station_days(readings, stations)
        .withColumn("day_mean", mean_of_hundredths(col("total"), col("readings")))
        .groupBy(*MAP_CELL_KEY)
        .agg(
            count("*").alias("station_count"),
            F.sum("readings").alias("readings"),
            exact_mean("day_mean").alias("avg_temperature"),
        )
    )


def build_reading_weighted_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each cell's daily ``temperature`` as the mean of all its readings."""
    mean = mean_of_hundredths(F.sum("total"), F.sum("readings"))
    return (
        _aggregate_station_days(readings, stations)
        .groupBy(*MAP_CELL_KEY)
        .agg(mean.alias("temperature"))
    )


def fill_gaps(cells: DataFrame, num_rounds: int = 3) -> DataFrame:
    """Iteratively fill empty cells with the mean of their populated neighbours.

    ``fill_round`` is the round in which a cell was filled, or 0 for input cells. Only cells
    filled in the previous round can border an empty cell, so only their values are propagated.
    Each round costs one aggregation and no join.
    """
    neighbourhood_offsets = array(
        *(lit(list(offset)) for offset in product((-1, 0, 1), repeat=2))
    )
    zero_offset = lit([0, 0])
    filled = cells.withColumn("fill_round", lit(0))
    for fill_round in range(1, num_rounds + 1):
        offsets = when(
            col("fill_round") == fill_round - 1, neighbourhood_offsets
        ).otherwise(array(zero_offset))
        offset, is_same_cell = col("step"), col("step") == zero_offset
        existing_value = F.max(when(is_same_cell, col("temperature")))
        filled = (
            filled.withColumn("step", explode(offsets))
            .withColumn("cell_lat", col("cell_lat") + offset[0])
            .withColumn("cell_lon", pmod(col("cell_lon") + offset[1] + 180, 360) - 180)
            .filter(col("cell_lat").between(-90, 89))
            .groupBy(*MAP_CELL_KEY)
            .agg(
                coalesce(existing_value, exact_mean("temperature")).alias(
                    "temperature"
                ),
                F.min(
                    when(is_same_cell, col("fill_round")).otherwise(fill_round)
                ).alias("fill_round"),
            )
        )
    return filled
