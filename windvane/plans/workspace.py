"""Isolated output locations for jobs that run on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame

from windvane.loading.incremental import Load
from windvane.session import generate_workspace_path
from windvane.sources.runs import RunFolder
from windvane.sources.service import LandedFeed
from windvane.sources.snapshot import Snapshot
from windvane.sources.store import Store


def create_empty_store(snapshot: Snapshot, namespace: str | None = None) -> Store:
    """Return a store at a new workspace path, without creating its tables."""
    return Store(
        snapshot.spark, generate_workspace_path(snapshot.spark, "store"), namespace
    )


def restore_store(snapshot: Snapshot, namespace: str | None = None) -> Store:
    """Create a store populated with the snapshot's stations and observations."""
    return create_empty_store(snapshot, namespace).fill(
        snapshot.stations(), snapshot.readings()
    )


def create_run_folder(snapshot: Snapshot) -> RunFolder:
    """Return a standalone run folder for a job that does not need a store."""
    return RunFolder(snapshot.spark, generate_workspace_path(snapshot.spark, "run"))


def build_landed_load(
    snapshot: Snapshot,
    store: Store,
    as_of: datetime,
    run_id: str = "load",
    marks: DataFrame | None = None,
) -> Load:
    """Build a load of all the snapshot's landed responses, without running it."""
    feed = LandedFeed(*snapshot.responses())
    return Load(store, run_id, feed, feed.requested_ids(), as_of, marks)
