"""Parquet tables that survive interrupted writes without data loss. Each assumes a single writer.

Partitions are overwritten by a *partition swap*, staged in a directory next to the table::

    <table>.swaps/<id>/changes/    the inserted and updated rows of an upsert
    <table>.swaps/<id>/new/        replacement partitions that are still being written
    <table>.swaps/pending/new/     committed replacement partitions, not yet moved into the table
    <table>.swaps/<id>/old/        the replaced partitions, once the swap is complete
    <table>.swaps/known/           an empty marker directory for every partition ever written

A swap is committed by the single rename that makes it pending. If it is interrupted after that,
readers load its partitions from the pending directory, and the next write completes the swap. A
known partition found in neither location has been lost, and reading it raises an error.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lag,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from windvane.operators.keyed import split_by_candidate_keys, prefilter_by_keys
from windvane.operators.periods import with_date
from windvane.schemas import DATE_COL
from windvane.session import MAX_OPEN_FILES, run_concurrently, estimate_task_count
from windvane.sources.files import FileSystemClient

_INVALID_KEY_MESSAGE = "A key is null or repeated"
_ROWS_WORTH_A_FILE = 25_000


class DataLossError(OSError):
    """Raised when previously written data is missing."""


class InvalidKeyError(ValueError):
    """Raised when input rows for a keyed table have a null or duplicate key."""


def to_epoch_day(day: date) -> int:
    """Return days since 1970-01-01. Epoch days are used as Spark's date range exceeds Python's."""
    return (day - date(1970, 1, 1)).days


def check_keys(df: DataFrame, key: Sequence[str]) -> None:
    """Refuse rows with a null or repeated key."""
    is_invalid = reduce(or_, map(isnull, key), col("count") > 1)
    invalid_df = df.groupBy(*key).count().filter(is_invalid)
    if sample_key := invalid_df.agg(F.min(struct(*key)).cast("string")).first()[0]:
        raise InvalidKeyError(
            f"The key {sample_key} is null or repeated; the table is unchanged"
        )


def _build_day_filter(days: Collection[int]) -> Column:
    return unix_date(DATE_COL).isin(sorted(days))


class _PartitionSwapTable:
    """Base class for tables whose partitions are overwritten by staged swaps."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files: FileSystemClient | None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = files or FileSystemClient(spark)
        self._swaps = f"{path}.swaps"
        self._pending, self._known = f"{self._swaps}/pending", f"{self._swaps}/known"

    def require_whole(self) -> None:
        """Raise unless every partition is in the table directory, visible to external readers."""
        if self._files.exists(self._pending):
            raise OSError(f"A write to {self.path} is under way, or has to be retried")
        self._locate(None)

    def settle(self) -> None:
        """Complete any pending swap. Only the table's writer may call this."""
        if not self._files.exists(self._pending):
            return
        self._files.make(self.path)
        self._files.make(f"{self._pending}/old")
        pending = self._files.names(f"{self._pending}/new")
        self._remember(pending)
        for name in sorted(pending):
            if self._files.exists(f"{self.path}/{name}"):
                self._files.move(f"{self.path}/{name}", f"{self._pending}/old/{name}")
            self._files.move(f"{self._pending}/new/{name}", f"{self.path}/{name}")
        self._files.move(self._pending, f"{self._swaps}/{uuid.uuid4().hex}")

    def _swap(
        self, write_fn: Callable[[str], None], check: Callable | None = None
    ) -> None:
        """Stage partitions with ``write_fn`` and swap them in, unless it or ``check`` fails."""
        staging_dir = f"{self._swaps}/{uuid.uuid4().hex}"
        run_concurrently(
            self.spark, lambda: write_fn(f"{staging_dir}/new"), *filter(None, [check])
        )
        self.settle()
        self._files.move(staging_dir, self._pending)
        self.settle()

    def _remember(self, partitions: set[str]) -> None:
        for name in partitions - self._present(self._known, partitions):
            self._files.make(f"{self._known}/{name}")

    def _present(self, folder: str, partitions: set[str] | None) -> set[str]:
        """Return which ``partitions`` exist in ``folder`` without listing it; list all if None."""
        if partitions is None:
            return self._files.names(folder)
        return {name for name in partitions if self._files.exists(f"{folder}/{name}")}

    def _locate(self, partitions: set[str] | None) -> dict[str, list[str]]:
        """Return the paths to read for ``partitions`` (all if None), grouped by base path."""
        pending = self._files.names(f"{self._pending}/new")
        pending = pending if partitions is None else pending & partitions
        in_place = self._present(self.path, partitions) - pending
        missing = None if partitions is None else partitions - in_place - pending
        if lost := self._present(self._known, missing) - in_place - pending:
            raise DataLossError(f"{self.path} has lost {', '.join(sorted(lost))}")
        if partitions is None and not pending:
            return {self.path: [self.path]} if in_place else {}
        by_base = {self.path: in_place, f"{self._pending}/new": pending}
        return {
            base: [f"{base}/{name}" for name in names]
            for base, names in by_base.items()
            if names
        }

    def _no_rows(self) -> DataFrame:
        """Return an empty DataFrame. ``limit(0)`` tells the optimiser there is nothing to scan."""
        return self.spark.createDataFrame([], self.schema).limit(0)


class SinglePartitionTable(_PartitionSwapTable):
    """A single-partition table that is fully overwritten, possibly with data derived from itself."""

    _PARTITION = "edition=current"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        files: FileSystemClient | None = None,
    ):
        super().__init__(spark, path, schema, files)
        self.data_path = f"{path}/{self._PARTITION}"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(self._locate({self._PARTITION}))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.settle()
        if not self.exists():
            self.replace(self._no_rows())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        for paths in self._locate({self._PARTITION}).values():
            return self.spark.read.schema(self.schema).parquet(*paths)
        return self._no_rows()

    def replace(self, df: DataFrame, check: Callable | None = None) -> None:
        """Overwrite the table with ``df``, unless ``check``, which runs concurrently, raises."""
        output_df = df.select(*self.schema.names).hint("rebalance")
        self._swap(
            lambda folder: output_df.write.parquet(f"{folder}/{self._PARTITION}"), check
        )


class MergeOnReadTable(SinglePartitionTable):
    """A table updated by appending rows, so write cost scales with the size of the change.

    ``merge`` must reduce its input to one row per key, regardless of row order or duplicates.
    It is applied on every read, and periodically to compact the stored files.
    """

    ADDITIONS_BETWEEN_MERGES = 24

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, merge: Callable
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merge(super().read())

    def add(self, df: DataFrame) -> None:
        """Merge ``df`` into the table, compacting once enough appends have accumulated."""
        self.settle()
        df = df.select(*self.schema.names)
        write_count = sum(
            name.startswith("part-00000") for name in self._files.names(self.data_path)
        )
        if 0 < write_count <= self.ADDITIONS_BETWEEN_MERGES:
            self._merge(df).hint("rebalance").write.mode("append").parquet(
                self.data_path
            )
        else:
            self.replace(self._merge(super().read().unionByName(df)))


class DatePartitionedTable(_PartitionSwapTable):
    """A keyed table with one partition per UTC date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        files: FileSystemClient | None = None,
    ):
        fields = [field for field in schema if field.name != DATE_COL]
        super().__init__(
            spark, path, StructType([*fields, StructField(DATE_COL, DateType())]), files
        )
        self.key = list(key)

    def create(self) -> None:
        """Create the table directory if the table does not exist."""
        self.settle()
        if self._is_new():
            self._files.make(self.path)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read all rows, including ``observation_date``, or only those for the given epoch days.

        With ``days``, other partitions are never listed, so cost does not grow with table history.
        """
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in self._locate(self._partitions(days)).items()
        ]
        return reduce(DataFrame.union, dfs) if dfs else self._no_rows()

    def append(self, df: DataFrame, days: Collection[int] | None = None) -> None:
        """Append ``df`` without deduplicating. ``days``, if given, must cover all of its dates."""
        self.create()
        self._append(self._laid_out(df), days)

    def replace_dates(self, df: DataFrame, days: Collection[int] = ()) -> None:
        """Overwrite the date partitions present in ``df``, and empty any others in ``days``."""
        self._replace(self._laid_out(df), days)

    def upsert(self, df: DataFrame) -> None:
        """Insert new rows and update existing ones by key. Repeating an upsert changes no file.

        ``df`` is read several times, so it should already be materialised. If it has a null or
        duplicate key, the table is left unchanged.

        Only partitions with updated rows are rewritten; insert-only partitions are appended to.
        Existing rows are shuffled only if their key may be present in ``df``.
        """
        df = with_date(df).select(*self.schema.names)
        self.settle()
        if self._is_new():
            with self._naming_bad_keys(df):
                self._fill(df)
            return

        changes_df = self._changes(df)
        stats_df = changes_df.groupBy(unix_date(DATE_COL)).agg(
            F.count("*"), bool_or("replaces")
        )
        append_counts, rewrite_counts = {}, {}
        for day, row_count, has_updates in stats_df.collect():
            (rewrite_counts if has_updates else append_counts)[day] = row_count

        def append_new_rows() -> None:
            self._append(self._to_write(changes_df, append_counts), append_counts)

        def rewrite_updated_partitions() -> None:
            updates_df = changes_df.filter("replaces")
            candidates_df, unaffected_df = split_by_candidate_keys(
                self.read(rewrite_counts), updates_df, *self.key
            )
            unmatched_df = self._laid_out(
                candidates_df.join(updates_df, self.key, "left_anti")
            )
            upserts_df = self._to_write(changes_df, rewrite_counts)
            self._replace(
                unaffected_df.unionByName(unmatched_df).unionByName(upserts_df)
            )

        writes = {
            append_new_rows: append_counts,
            rewrite_updated_partitions: rewrite_counts,
        }
        run_concurrently(
            self.spark, *(write_fn for write_fn, counts in writes.items() if counts)
        )

    def _fill(self, df: DataFrame) -> None:
        """Write the initial load without repartitioning, shuffling only the keys to validate them.

        If a task has too many dates to keep a file open for each, that would produce many small
        files. The rows are then range-partitioned by date and key, and validated in that shuffle.
        """
        counts_df = df.groupBy(spark_partition_id().alias("task"), DATE_COL).count()
        task_stats_df = counts_df.groupBy("task").agg(
            F.count("*").alias("days"), F.sum("count").alias("size")
        )
        max_days_per_task, row_count = (
            task_stats_df.agg(F.max("days"), F.sum("size")).fillna(0).first()
        )

        def with_key_validation(partitioned_df: DataFrame, *key_cols: str) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(*key_cols).orderBy(key_cols[0])
            )
            numbered_df = partitioned_df.withColumn("place", row_number)
            return self._checked(numbered_df, col("place") > 1).drop("place")

        if max_days_per_task >= MAX_OPEN_FILES:
            self._replace(
                with_key_validation(self._in_ranges(df, row_count), DATE_COL, *self.key)
            )
        else:
            keys_df = df.select(*self.key).repartitionByRange(
                estimate_task_count(self.spark, row_count), *self.key
            )
            self._replace(df, check=with_key_validation(keys_df, *self.key).count)

    def _changes(self, df: DataFrame) -> DataFrame:
        """Stage and return the new and changed rows, with updates flagged by ``replaces``."""
        counts_by_day = dict(df.groupBy(unix_date(DATE_COL)).count().collect())
        existing_df = prefilter_by_keys(
            self.read(counts_by_day.keys() - {None}), df, *self.key
        )
        combined_df = existing_df.withColumn("offered", lit(False)).unionByName(
            df.withColumn("offered", lit(True))
        )
        values = struct(
            *(name for name in self.schema.names if name not in (*self.key, DATE_COL))
        )
        version = struct("offered", values.alias("values"))
        compared_df = combined_df.repartition(
            estimate_task_count(self.spark, 2 * sum(counts_by_day.values())), *self.key
        )
        compared_df = compared_df.withColumn(
            "before",
            lag(version).over(Window.partitionBy(*self.key).orderBy("offered")),
        )
        is_duplicate = col("before.offered")
        is_changed = ~values.eqNullSafe(col("before.values"))
        changes_df = self._checked(
            compared_df.filter(col("offered") & (is_changed | is_duplicate)),
            is_duplicate,
        )
        changes_df = changes_df.select(
            *self.schema.names, isnotnull("before").alias("replaces")
        )

        changes_path = f"{self._swaps}/{uuid.uuid4().hex}/changes"
        with self._naming_bad_keys(df):
            changes_df.write.parquet(changes_path)
        return self.spark.read.schema(changes_df.schema).parquet(changes_path)

    def _to_write(
        self, changes_df: DataFrame, counts_by_day: dict[int, int]
    ) -> DataFrame:
        """Return the `_changes` rows for the days in ``counts_by_day``, partitioned for writing.

        Large days are not shuffled. Only days that would produce small files are repartitioned.
        """
        min_rows = (len(changes_df.inputFiles()) - 1) * _ROWS_WORTH_A_FILE
        small_days = {
            day: count for day, count in counts_by_day.items() if count < min_rows
        }
        df = changes_df.drop("replaces")
        large_days_df = df.filter(
            _build_day_filter(counts_by_day.keys() - small_days.keys())
        )
        if not small_days:
            return large_days_df
        return large_days_df.union(
            self._in_ranges(
                df.filter(_build_day_filter(small_days)), sum(small_days.values())
            )
        )

    def _checked(self, df: DataFrame, is_duplicate: Column) -> DataFrame:
        """Add an inline check that fails the write on an invalid key, avoiding an extra shuffle."""
        is_invalid = reduce(or_, map(isnull, self.key), is_duplicate)
        return df.filter(
            when(is_invalid, raise_error(_INVALID_KEY_MESSAGE)).otherwise(True)
        )

    @contextmanager
    def _naming_bad_keys(self, df: DataFrame) -> Iterator[None]:
        """Convert a key validation failure from `_checked` into an `InvalidKeyError`."""
        try:
            yield
        except Exception as error:
            if _INVALID_KEY_MESSAGE in str(error):
                check_keys(df, self.key)
            raise

    def _is_new(self) -> bool:
        return not self._files.exists(self.path) and not self._locate(None)

    def _replace(
        self, df: DataFrame, days: Collection[int] = (), check: Callable | None = None
    ) -> None:
        def write_partitions(folder: str) -> None:
            df.write.partitionBy(DATE_COL).parquet(folder)
            for name in self._partitions(days):
                self._files.make(f"{folder}/{name}")

        self._swap(write_partitions, check)

    def _append(self, df: DataFrame, days: Collection[int] | None) -> None:
        df.write.mode("append").partitionBy(DATE_COL).parquet(self.path)
        self._remember(self._present(self.path, self._partitions(days)))

    @staticmethod
    def _partitions(days: Collection[int] | None) -> set[str] | None:
        """Return partition names for ``days``. As in Spark, a five-digit year gets a plus sign."""
        if days is None:
            return None
        max_day = to_epoch_day(date.max)
        return {
            f"{DATE_COL}={'+' * (day > max_day)}{np.datetime64(day, 'D')}"
            for day in days
        }

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort, so a small date gets one file and a large one spans many tasks."""
        df = with_date(df).select(*self.schema.names)
        return df.hint("rebalance", DATE_COL).sortWithinPartitions(DATE_COL, *self.key)

    def _in_ranges(self, df: DataFrame, size: int) -> DataFrame:
        """Range-partition and sort about ``size`` rows by date and key, co-locating equal keys."""
        sort_cols = [DATE_COL, *self.key]
        partitioned_df = df.repartitionByRange(
            estimate_task_count(self.spark, size), *sort_cols
        )
        return partitioned_df.sortWithinPartitions(*sort_cols)
