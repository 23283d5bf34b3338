"""Shared support for streaming jobs: checkpointing, triggers and table replay."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from windvane.session import configure
from windvane.sources.landing import LandingFolder


class StreamJob(ABC):
    """A job that maintains tables under ``folder`` and resumes from its checkpoint on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 hour', or once over available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark retries it after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its persisted output."""


def replay(job: StreamJob, df: DataFrame, order_col: str) -> DataFrame:
    """Replay a recorded table through a job via a landing directory, and return the job's result.

    The rows are split at the approximate median of ``order_col`` and landed one half at a time.
    The job is stopped and restarted in between, as it would be when run on a schedule.
    """
    landing = LandingFolder(
        df.sparkSession, f"{job.folder}/landing", df.schema, "parquet"
    )
    median = df.agg(percentile_approx(order_col, 0.5, 100)).first()[0]
    is_first_half = col(order_col) <= lit(median)
    for predicate in (is_first_half, ~is_first_half):
        landing.land(df.filter(predicate))
        job.start(landing.follow()).awaitTermination()
    return job.result()
