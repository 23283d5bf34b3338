"""Fault injection helpers and a manual clock for recovery drills."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from windvane.sources.files import FileSystemClient
from windvane.sources.runs import RunFolder
from windvane.sources.service import Feed


class InjectedFailure(OSError):
    """An error raised deliberately by a recovery drill."""


class FaultInjectingFileSystem(FileSystemClient):
    """A file system that fails mid-swap, after moving the old data out and before replacing it."""

    def move(self, source: str, target: str) -> None:
        super().move(source, target)
        if target.rpartition("/")[0].endswith("/pending/old"):
            raise InjectedFailure(f"Stopped after moving {source} away")


@dataclass
class ManualClock:
    """A manually controlled clock that advances without sleeping."""

    time: datetime

    def now(self) -> datetime:
        """Return the current simulated time."""
        return self.time

    def wait(self, seconds: float) -> bool:
        """Advance the clock by ``seconds``. Always returns False, meaning no stop was requested."""
        self.time += timedelta(seconds=seconds)
        return False


@dataclass(frozen=True)
class UnreliableFeed:
    """A `Feed` wrapper that fails the whole load before any fetch when ``is_down`` returns True."""

    feed: Feed
    is_down: Callable[[], bool]

    def observations(self, windows: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        if self.is_down():
            raise InjectedFailure("The feed is down")
        return self.feed.observations(windows, run)

    def stations(self, ids: DataFrame, run: RunFolder) -> DataFrame:
        """See `Feed`."""
        return self.feed.stations(ids, run)
