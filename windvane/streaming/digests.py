"""Streaming metrics that stay exact when readings arrive late, are corrected or are retracted.

A correction can retract the value that determines a maximum or a boundary, so running aggregates
are not sufficient. These jobs log the delivered readings and maintain one *digest* (a partial
aggregate) per station and day. Each micro-batch recomputes the digests of the affected
station-days, and the result is aggregated from the digests alone.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    least,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from windvane.functions import clock
from windvane.functions.rounding import to_hundredths, mean_of_hundredths
from windvane.operators import metrics, periods
from windvane.operators.batches import DELIVERY_ORDER, has_key, get_latest_records
from windvane.operators.ordered import Series, build_hot_key_filter, build_time_bucket
from windvane.operators.periods import collect_epoch_days, with_date
from windvane.schemas import DATE_COL, STATION_COL, TIMESTAMP_COL
from windvane.session import run_concurrently
from windvane.sources.runs import RunFolder
from windvane.sources.tables import (
    DatePartitionedTable,
    SinglePartitionTable,
    to_epoch_day,
)
from windvane.streaming.job import StreamJob
from windvane.streaming.log import DeliveryLog

STATION_DAY_KEY = [STATION_COL, DATE_COL]


class DigestStream(StreamJob):
    """Base class for jobs that consume a stream of batch rows and keep a digest per station-day."""

    digest_columns: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = DeliveryLog(spark, f"{self.folder}/log", DELIVERY_ORDER)
        schema = StructType.fromDDL(f"{STATION_COL} string, {self.digest_columns}")
        self.digests = DatePartitionedTable(
            spark, f"{self.folder}/digests", schema, STATION_DAY_KEY
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_key())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        days, _ = run_concurrently(
            self.spark,
            lambda: collect_epoch_days(batch_df),
            lambda: self.log.append(get_latest_records(batch_df)),
        )
        readings_df = self.log.latest(
            days, among=with_date(batch_df).select(*STATION_DAY_KEY).distinct()
        )
        run = RunFolder(self.spark, f"{self.folder}/runs/{batch_id}")
        self.digests.upsert(run.pin("digests", lambda: self.digest(readings_df)))
        self.publish(days)

    @abstractmethod
    def digest(self, readings_df: DataFrame) -> DataFrame:
        """Aggregate readings to one row per station-day, even if all its measurements are null."""

    def publish(self, days: set[int]) -> None:
        """Refresh any materialised result after the digests for ``days`` have changed."""


class WeeklyTemperature(DigestStream):
    """Computes each station's mean temperature per UTC week."""

    digest_columns = "readings long, total double, first_observation timestamp, last_observation timestamp"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = self._combine(self.digests.read()).schema
        self.weeks = DatePartitionedTable(
            spark, f"{self.folder}/result", schema, STATION_DAY_KEY
        )

    def digest(self, readings_df: DataFrame) -> DataFrame:
        measured_at = when(isnotnull("temperature"), col(TIMESTAMP_COL))
        return readings_df.groupBy(*STATION_DAY_KEY).agg(
            count("temperature").alias("readings"),
            F.sum(to_hundredths("temperature")).alias("total"),
            F.min(measured_at).alias("first_observation"),
            F.max(measured_at).alias("last_observation"),
        )

    @staticmethod
    def _combine(digests_df: DataFrame) -> DataFrame:
        return digests_df.groupBy(
            STATION_COL, trunc(DATE_COL, "week").alias(DATE_COL)
        ).agg(
            F.sum("readings").alias("readings"),
            mean_of_hundredths(F.sum("total"), F.sum("readings")).alias(
                "avg_temperature"
            ),
            F.min("first_observation").alias("first_observation"),
            F.max("last_observation").alias("last_observation"),
        )

    def publish(self, days: set[int]) -> None:
        # Epoch day 0 was a Thursday, three days after the start of its week.
        full_week_days = {
            day - (day + 3) % 7 + offset for day in days for offset in range(7)
        }
        self.weeks.replace_dates(self._combine(self.digests.read(full_week_days)))

    def result(self) -> DataFrame:
        """Return weeks with readings. Fully retracted weeks stay in the table with a zero count."""
        weekly_df = self.weeks.read().filter(col("readings") > 0)
        metric_cols = [
            "readings",
            "avg_temperature",
            "first_observation",
            "last_observation",
        ]
        return weekly_df.select(
            STATION_COL, col(DATE_COL).alias("week_start"), *metric_cols
        )


class LargestWindChange(DigestStream):
    """Computes each station's largest wind speed change from seven days before ``now()`` onward."""

    digest_columns = (
        f"{TIMESTAMP_COL} timestamp, wind_speed double, closing_timestamp timestamp, closing_speed double, "
        "record struct<negated_change: double, first_observation: timestamp, "
        "last_observation: timestamp>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, now: Callable[[], datetime] = clock.now
    ):
        super().__init__(spark, folder)
        self.now = now
        schema = metrics.select_largest_change(self.digests.read(), STATION_COL).schema
        self.records = SinglePartitionTable(spark, f"{self.folder}/result", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(periods.filter_trailing_window(batch_df, self.now()), batch_id)

    def digest(self, readings_df: DataFrame) -> DataFrame:
        """Return each station-day's first and last wind speed and largest change (``record``)."""
        is_hot_key = build_hot_key_filter(readings_df, col(STATION_COL))
        # Readings with a null speed form a separate series, so their day still gets a digest.
        series = Series(
            [*STATION_DAY_KEY, "measured"],
            [TIMESTAMP_COL],
            [build_time_bucket(self.spark)],
            is_hot_key,
        )
        wind_df = readings_df.select(
            *STATION_DAY_KEY,
            TIMESTAMP_COL,
            "wind_speed",
            isnotnull("wind_speed").alias("measured"),
        )
        measured_at = when(col("measured"), col(TIMESTAMP_COL))
        return (
            metrics.compute_consecutive_changes(wind_df, series)
            .groupBy(*STATION_DAY_KEY)
            .agg(
                F.min(measured_at).alias(TIMESTAMP_COL),
                min_by("wind_speed", measured_at).alias("wind_speed"),
                F.max(measured_at).alias("closing_timestamp"),
                max_by("wind_speed", measured_at).alias("closing_speed"),
                F.min(metrics.build_change_struct()).alias("record"),
            )
        )

    def _window_digests(self) -> DataFrame:
        """Return the digests in the trailing window, recomputing a partial first day from the log."""
        start = clock.to_utc(self.now()) - periods.TRAILING_WINDOW
        if start == clock.start_of_day(start.date()):
            return self.digests.read().filter(col(DATE_COL) >= start.date())
        partial_day_df = periods.filter_since(
            self.log.latest({to_epoch_day(start.date())}), start
        )
        full_days_df = self.digests.read().filter(col(DATE_COL) > start.date())
        return full_days_df.unionByName(self.digest(partial_day_df))

    def publish(self, days: set[int]) -> None:
        station_window = Window.partitionBy(STATION_COL).orderBy(DATE_COL)
        cross_day_cols = {
            "previous_timestamp": lag("closing_timestamp").over(station_window),
            "change": F.abs(
                col("wind_speed") - lag("closing_speed").over(station_window)
            ),
        }
        candidates_df = (
            self._window_digests()
            .filter(isnotnull("wind_speed"))
            .withColumns(cross_day_cols)
            .withColumn("record", least("record", metrics.build_change_struct()))
        )
        self.records.replace(metrics.select_largest_change(candidates_df, STATION_COL))

    def result(self) -> DataFrame:
        return self.records.read()


class ReportingSessions(DigestStream):
    """Groups each station's readings into sessions with gaps of at most ``longest_pause``."""

    digest_columns = (
        "spells array<struct<start: timestamp, end: timestamp, readings: long>>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, longest_pause: int = 4 * clock.HOUR
    ):
        super().__init__(spark, folder)
        self.longest_pause = longest_pause

    def digest(self, readings_df: DataFrame) -> DataFrame:
        """Build one partial session per gap-sized time bucket, as its readings share a session."""
        partial_session = struct(
            F.min(TIMESTAMP_COL).alias("start"),
            F.max(TIMESTAMP_COL).alias("end"),
            count("*").alias("readings"),
        )
        return (
            readings_df.groupBy(
                *STATION_DAY_KEY, clock.period_number(TIMESTAMP_COL, self.longest_pause)
            )
            .agg(partial_session.alias("spell"))
            .groupBy(*STATION_DAY_KEY)
            .agg(collect_list("spell").alias("spells"))
        )

    def result(self) -> DataFrame:
        station_window = Window.partitionBy(STATION_COL).orderBy("start")
        gap_micros = clock.micros_between(lag("end").over(station_window), "start")
        return (
            self.digests.read()
            .select(STATION_COL, inline("spells"))
            .withColumn("is_break", gap_micros > self.longest_pause)
            .withColumn("session", count_if("is_break").over(station_window))
            .groupBy(STATION_COL, "session")
            .agg(
                F.min("start").alias("session_start"),
                F.max("end").alias("session_end"),
                F.sum("readings").alias("readings"),
            )
            .drop("session")
        )
