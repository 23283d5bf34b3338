"""Streaming jobs that replay a recorded table and restart from their checkpoint halfway through."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windvane.plans.workspace import restore_store
from windvane.session import generate_workspace_path
from windvane.sources.service import LandedFeed
from windvane.sources.snapshot import SNAPSHOT_TIME, Snapshot
from windvane.streaming.digests import (
    LargestWindChange,
    ReportingSessions,
    WeeklyTemperature,
)
from windvane.streaming.ingest import IngestStream
from windvane.streaming.job import replay
from windvane.streaming.monitors import FetchHealth, StationHighWaterMarks
from windvane.streaming.upserts import UpsertStream


def hourly_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses as they land, using a cursor per station, and return the loaded rows."""
    snapshot = Snapshot(spark, data_dir)
    job = IngestStream(restore_store(snapshot), LandedFeed(*snapshot.responses()))
    return replay(job, snapshot.observation_responses(), "response_id")


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches into the store as they arrive and return the stored row for each key."""
    snapshot = Snapshot(spark, data_dir)
    return replay(UpsertStream(restore_store(snapshot)), snapshot.batches(), "load_seq")


def stream_weekly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly mean temperatures, retracting corrected and withdrawn values."""
    job = WeeklyTemperature(spark, generate_workspace_path(spark, "stream"))
    return replay(job, Snapshot(spark, data_dir).batches(), "load_seq")


def stream_max_wind_change(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Maintain the maximum wind speed change. Late data can split the pair that produced it."""
    job = LargestWindChange(
        spark, generate_workspace_path(spark, "stream"), now=lambda: as_of
    )
    return replay(job, Snapshot(spark, data_dir).batches(), "load_seq")


def stream_station_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's high-water mark, initialized from the stored table."""
    snapshot = Snapshot(spark, data_dir)
    job = StationHighWaterMarks(
        snapshot.readings(), generate_workspace_path(spark, "stream")
    )
    return replay(job, snapshot.batches(), "load_seq")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sessions of continuous reporting. A late reading can merge two sessions."""
    job = ReportingSessions(spark, generate_workspace_path(spark, "stream"))
    return replay(job, Snapshot(spark, data_dir).batches(), "load_seq")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the poll failure rate over a one-hour sliding window."""
    polls = Snapshot(spark, data_dir).observation_responses().drop("body")
    return replay(
        FetchHealth(spark, generate_workspace_path(spark, "stream")),
        polls,
        "response_id",
    )
