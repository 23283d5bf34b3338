"""Run folders, where a job materializes intermediate results before acting on them."""

import re
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from windvane.sources.files import FileSystemClient

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def validate_name(name: str) -> str:
    """Return the name if it is safe to use in paths and SQL, otherwise raise `ValueError`."""
    if not re.fullmatch(r"\w[\w-]*", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits, '_' and '-'")
    return name


class RunFolder:
    """Stores the result of each step of a run in a write-once Parquet directory.

    A retry reads the same rows back, even if the source tables have since changed. Output is never
    overwritten: if a write to ``<step>`` was interrupted, the next attempt writes to ``<step>.2``,
    and so on.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._files = FileSystemClient(spark)

    def pin(self, step: str, df: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Materialize and return a step's result, reusing an earlier attempt if it completed.

        Pass a callable if building the DataFrame triggers work that a retry should skip.
        """
        path, is_complete = self._locate(step)
        if is_complete:
            return self.spark.read.parquet(path)
        df = df if isinstance(df, DataFrame) else df()
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def has(self, step: str) -> bool:
        """Return whether a step has completed."""
        return self._locate(step)[1]

    def read(self, step: str) -> DataFrame:
        """Read the result of a completed step."""
        return self.spark.read.parquet(self._locate(step)[0])

    def _locate(self, step: str) -> tuple[str, bool]:
        """Return ``(path, is_complete)`` for a step's completed attempt or the next unused path."""
        for attempt in count(1):
            path = f"{self.path}/{validate_name(step)}" + (
                f".{attempt}" if attempt > 1 else ""
            )
            if not self._files.exists(path):
                return path, False
            if self._files.exists(f"{path}/_SUCCESS"):
                return path, True
