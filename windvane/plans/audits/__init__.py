"""Operational audit jobs for missed readings, overwritten values and load failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.operators import audits, stations
from windvane.session import repartition_small_scan
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot


def cursor_missed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and corrected readings that the incremental load will never fetch."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_missed_readings(snapshot.documents(), snapshot.readings())


def revised_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that a later delivery updated, set to null or filled in."""
    return audits.find_revisions(Snapshot(spark, data_dir).batches())


def station_id_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose requested, canonical and reported ids do not match."""
    snapshot = Snapshot(spark, data_dir)
    observation_responses = repartition_small_scan(snapshot.observation_responses())
    return audits.find_id_mismatches(
        observation_responses, snapshot.station_responses()
    )


def station_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the names and locations that the stations table overwrites."""
    return stations.build_metadata_history(
        Snapshot(spark, data_dir).station_responses()
    )


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the aliases of each station by linking requested ids to returned ids."""
    return stations.group_station_aliases(Snapshot(spark, data_dir).station_responses())


def stale_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Classify each station's load cursor as current, stale, blocked or never loaded."""
    snapshot = Snapshot(spark, data_dir)
    return audits.check_cursor_health(snapshot.stations(), snapshot.readings(), as_of)


def fetch_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by hour, endpoint and error class to distinguish invalid ids from outages."""
    snapshot = Snapshot(spark, data_dir)
    observation_responses = repartition_small_scan(snapshot.observation_responses())
    return audits.count_fetch_classes_by_hour(
        observation_responses, snapshot.station_responses()
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise arrival delays and count out-of-order readings per station."""
    return audits.summarise_arrival_delays(Snapshot(spark, data_dir).batches())


def unit_and_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the units and quality flags the load ignores, to find stations that mix units."""
    return audits.summarise_units_and_flags(
        repartition_small_scan(Snapshot(spark, data_dir).observation_responses())
    )
