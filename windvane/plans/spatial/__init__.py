"""Geospatial jobs: nearest neighbours, colocated stations and temperature grids."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.operators import maps, neighbours, sites
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 50 km."""
    return neighbours.find_nearest_neighbours(Snapshot(spark, data_dir).stations())


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare each station's weekly mean temperature with its neighbours' to detect sensor bias."""
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.readings()
    stations = snapshot.stations()
    return neighbours.compare_temperature_to_neighbours(readings, stations, as_of)


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into sites by single linkage within 1 km, so each location counts once."""
    return sites.group_into_sites(Snapshot(spark, data_dir).stations())


def gridded_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily one-degree temperature grid, weighting all stations equally."""
    snapshot = Snapshot(spark, data_dir)
    return maps.build_station_weighted_map(snapshot.readings(), snapshot.stations())


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily temperature grid and fill empty cells up to three cells from observed data."""
    snapshot = Snapshot(spark, data_dir)
    return maps.fill_gaps(
        maps.build_reading_weighted_map(snapshot.readings(), snapshot.stations())
    )
