"""Exact k-nearest-neighbour search over stations, at a cost that does not grow with their density.

A self-join on the search radius is quadratic in dense areas. Instead:

1. search once per distinct position, keeping only its lowest station ids as candidates;
2. bound each point's search radius using the adjacent points on a space-filling curve;
3. join each point to the 3D grid cells within that radius, with a cell size close to the radius.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    zeroifnull,
)

from windvane.functions import geo
from windvane.functions.rounding import snap_to_hundredths
from windvane.operators.keyed import join_lookup
from windvane.operators.metrics import average_temperature
from windvane.schemas import STATION_COL
from windvane.session import checkpoint

# Added to every search radius, to cover the rounding error of coordinates in kilometres.
_MARGIN_KM = 1e-9


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return the normalised ``position`` of each station with valid coordinates."""
    return stations.filter(geo.has_valid_position()).select(
        STATION_COL, geo.normalised_position().alias("position")
    )


def _compute_search_radii(positions: DataFrame, k: int, within_km: float) -> DataFrame:
    """Compute a Euclidean ``radius`` bounding each position's nearest neighbours, and its grid ``level``.

    Any ``k`` other points give a valid upper bound, so the curve can be range-partitioned evenly
    with no lookups across partition boundaries.
    """
    curve_window = Window.partitionBy("range").orderBy("curve", "position")
    distances = transform("nearby", lambda other: geo.euclidean_km(col("point"), other))
    radius = least(get(sort_array(distances), k), lit(geo.arc_to_chord_km(within_km)))
    return (
        positions.withColumn("curve", geo.z_order(col("position")))
        .repartitionByRange("curve", "position")
        .withColumns(
            {"range": spark_partition_id(), "point": geo.to_cartesian(col("position"))}
        )
        .withColumn(
            "nearby", collect_list("point").over(curve_window.rowsBetween(-k, k))
        )
        .select("position", "point", (radius + _MARGIN_KM).alias("radius"))
        .withColumn("level", ceil(log2("radius")))
    )


def _compute_cell_index(coordinate: Column) -> Column:
    """Return the cell index along one axis of a 3D grid whose cells are 2**level kilometres wide."""
    return floor(coordinate / F.pow(2.0, "level"))


def _find_nearest_by_position(
    station_positions: DataFrame, k: int, within_km: float
) -> DataFrame:
    """Find the ``k + 1`` ``nearest`` stations to each distinct position, including co-located ones."""
    queries = checkpoint(
        _compute_search_radii(
            station_positions.select("position").distinct(), k, within_km
        )
    )
    # At most 45 levels: one per power of two between the margin and the Earth's diameter.
    levels = [row.level for row in queries.select("level").distinct().collect()]

    station_id_window = Window.partitionBy("position").orderBy(STATION_COL)
    candidates = (
        station_positions.withColumn("place", row_number().over(station_id_window))
        .filter(col("place") <= k + 1)
        .select(
            col(STATION_COL).alias("neighbour_id"),
            col("position").alias("other_position"),
        )
        .withColumn("other_point", geo.to_cartesian(col("other_position")))
        .withColumn("level", explode(lit(levels).cast("array<bigint>")))
        .withColumns(
            {axis: _compute_cell_index(col("other_point")[axis]) for axis in "xyz"}
        )
    )
    radius = col("radius")
    for axis in "xyz":
        centre = col("point")[axis]
        cell_indices = sequence(
            _compute_cell_index(centre - radius), _compute_cell_index(centre + radius)
        )
        queries = queries.withColumn(axis, explode(cell_indices))

    distance_window = Window.partitionBy("position").orderBy(
        "distance_km", "neighbour_id"
    )
    # Prevent a broadcast join, as Spark's size estimates ignore the rows added by explode.
    return (
        queries.join(candidates.hint("merge"), ["level", *"xyz"])
        .filter(geo.euclidean_km(col("point"), col("other_point")) <= radius)
        .withColumn(
            "distance_km", geo.great_circle_km(col("position"), col("other_position"))
        )
        .withColumn("place", row_number().over(distance_window))
        .filter((col("place") <= k + 1) & (col("distance_km") <= within_km))
        .groupBy("position")
        .agg(
            sort_array(collect_list(struct("distance_km", "neighbour_id"))).alias(
                "nearest"
            )
        )
    )


def find_nearest_neighbours(
    stations: DataFrame, k: int = 5, within_km: float = 50.0
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours by great-circle distance; ties go to the lower id."""
    station_positions = get_station_positions(stations)
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour_id"] != col(STATION_COL)
    )
    return (
        join_lookup(
            station_positions,
            _find_nearest_by_position(station_positions, k, within_km),
            "position",
            how="inner",
        )
        .select(
            STATION_COL, posexplode(F.slice(neighbours, 1, k)).alias("place", "found")
        )
        .select(
            STATION_COL,
            (col("place") + 1).alias("neighbour_rank"),
            "found.neighbour_id",
            "found.distance_km",
        )
    )


def lower_median(values: Column) -> Column:
    """Return the lower median of a small array, or null if it is empty."""
    return get(sort_array(values), floor((size(values) - 1) / 2).cast("int"))


def compare_temperature_to_neighbours(
    readings: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each geolocated station's weekly mean temperature with its neighbours' median."""
    eligible = checkpoint(
        average_temperature(readings, as_of)
        .join(stations.filter(geo.has_valid_position()), STATION_COL)
        .select(STATION_COL, "avg_temperature", "latitude", "longitude")
    )
    neighbour_temperatures = eligible.select(
        col(STATION_COL).alias("neighbour_id"), "avg_temperature"
    )
    neighbour_stats = (
        join_lookup(
            find_nearest_neighbours(eligible),
            neighbour_temperatures,
            "neighbour_id",
            how="inner",
        )
        .groupBy(STATION_COL)
        .agg(
            count("*").cast("int").alias("neighbour_count"),
            lower_median(collect_list("avg_temperature")).alias("neighbour_median"),
        )
    )
    return eligible.join(neighbour_stats, STATION_COL, "left").select(
        STATION_COL,
        "avg_temperature",
        zeroifnull("neighbour_count").alias("neighbour_count"),
        "neighbour_median",
        snap_to_hundredths(col("avg_temperature") - col("neighbour_median")).alias(
            "deviation"
        ),
    )
