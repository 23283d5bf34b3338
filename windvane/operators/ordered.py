"""Skew-aware lags and running aggregates that avoid sorting a hot key in a single task.

``Window.partitionBy(station)`` would send a station that holds a third of the table to a single
task. A `Series` splits the rows of such hot keys into buckets, which are windowed independently:

1. each bucket is aggregated into one summary row, before any shuffle;
2. the same scan over the summaries computes the state carried into each bucket;
3. that state is added to the bucket as a seed row, which sorts first and is dropped afterwards.

Other keys are not split. The rows are shuffled once, and the result matches a plain window
regardless of which keys are treated as hot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from windvane.functions.clock import DAY, period_number
from windvane.schemas import STATION_COL, TIMESTAMP_COL
from windvane.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.windvane.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
_HOT_KEYS_PER_PARTITION = 4


def build_hot_key_filter(df: DataFrame, key: Column) -> Column | None:
    """Return a predicate matching the hot keys, or None if there are none.

    A key is hot if its row count exceeds both a quarter of the average partition size and a
    configurable minimum. This bounds the collected keys to fewer than four per shuffle partition.
    """
    spark = df.sparkSession
    counts = df.groupBy(key.alias("key")).count()
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    skew_threshold = counts.agg(F.sum("count") / max_hot_keys).scalar()
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    hot_keys = counts.filter(
        col("count") > greatest(skew_threshold, lit(min_rows))
    ).collect()
    return key.isin([row.key for row in hot_keys]) if hot_keys else None


def build_time_bucket(
    spark: SparkSession, timestamp_col: str = TIMESTAMP_COL
) -> Column:
    """Return a time bucket of at most an hour, sized to spread a day over all shuffle partitions.

    With 20,000 partitions a bucket spans four seconds, and holds at most four million readings
    per station even if that station reports every microsecond.
    """
    return period_number(timestamp_col, DAY // max(get_shuffle_partitions(spark), 24))


def build_id_buckets(id_col: str) -> list[Column]:
    """Bucket an integer id into blocks of 4,096 consecutive values, in groups of 65,536 blocks."""
    return [shiftright(id_col, 28), shiftright(id_col, 12)]


@dataclass(frozen=True)
class Previous:
    """Lag operation: the previous row's value, or null for a key's first row."""

    value: Column
    backwards = False

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def over(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def across_slices(self) -> "Previous":
        return self


@dataclass(frozen=True)
class Running:
    """Running ``F.sum``, ``F.min`` or ``F.max`` of a value, in reverse order if ``backwards``."""

    combine: Callable[[Column], Column]
    value: Column
    with_current: bool = True
    backwards: bool = False

    def summary(self, sort_key: Column) -> Column:
        return self.combine(self.value)

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.with_current else -1
        )
        return self.combine(self.value).over(frame)

    def across_slices(self) -> "Running":
        return replace(self, with_current=False)


WindowOperation = Previous | Running


@dataclass(frozen=True)
class Series:
    """A skew-aware window specification, partitioned by ``keys`` and sorted by ``order``.

    ``slices`` are the bucket expressions that split the hot keys matched by ``busy``. They are
    listed from coarse to fine, and together they must be non-decreasing in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column] = ()
    busy: Column | None = None

    @classmethod
    def by_station(cls, readings: DataFrame) -> "Series":
        """Create a series partitioned by station and ordered by timestamp."""
        buckets = [build_time_bucket(readings.sparkSession)]
        return cls(
            [STATION_COL],
            [TIMESTAMP_COL],
            buckets,
            build_hot_key_filter(readings, col(STATION_COL)),
        )

    def slice_labels(self) -> dict[str, Column]:
        """Return the columns that identify a row's bucket; they are null unless its key is hot."""
        if self.busy is None:
            return {}
        return {
            f"_slice_{level}_of_{len(self.slices)}": when(self.busy, bucket)
            for level, bucket in enumerate(self.slices, start=1)
        }

    def scan(self, df: DataFrame, **steps: WindowOperation) -> DataFrame:
        """Add one column per window operation, named after its keyword argument."""
        bucket_cols = self.slice_labels()
        df = df.withColumns(
            {name: step.value for name, step in steps.items()} | bucket_cols
        )
        steps = {name: replace(step, value=col(name)) for name, step in steps.items()}
        if not bucket_cols:
            return df.withColumns(self._windows(steps, self.keys))

        seeds = self._seeds(df, steps, list(bucket_cols)).withColumn("_seed", lit(True))
        seeded = df.withColumn("_seed", lit(False)).unionByName(
            seeds, allowMissingColumns=True
        )
        window_cols = self._windows(steps, [*self.keys, *bucket_cols], desc("_seed"))
        return (
            seeded.withColumns(window_cols)
            .filter(~col("_seed"))
            .drop("_seed", *bucket_cols)
        )

    def _seeds(
        self, df: DataFrame, steps: dict[str, WindowOperation], bucket_cols: list[str]
    ) -> DataFrame:
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        summaries = (
            df.filter(self.busy)
            .groupBy(*self.keys, *bucket_cols)
            .agg(*(step.summary(sort_key).alias(name) for name, step in steps.items()))
        )
        bucket_series = Series(
            self.keys, bucket_cols, [col(name) for name in bucket_cols[:-1]], lit(True)
        )
        return bucket_series.scan(
            summaries, **{name: step.across_slices() for name, step in steps.items()}
        )

    def _windows(
        self,
        steps: dict[str, WindowOperation],
        partition_cols: Sequence[str],
        *sort_prefix: Column,
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        ascending = window.orderBy(*sort_prefix, *self.order)
        descending = window.orderBy(*sort_prefix, *map(desc, self.order))
        return {
            name: step.over(descending if step.backwards else ascending)
            for name, step in steps.items()
        }
