"""Stateful streaming aggregations with one state row per station or per sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    window,
)
from pyspark.sql.types import StructType

from windvane.functions.responses import is_successful
from windvane.operators.batches import DELIVERY_ORDER, has_key
from windvane.operators.keyed import get_latest_by_key
from windvane.schemas import STATION_COL, TIMESTAMP_COL
from windvane.sources.tables import MergeOnReadTable, SinglePartitionTable
from windvane.streaming.job import StreamJob

_REPORTED_MEASURES = ["temperature", "wind_speed"]


def _get_latest_marks(marks: DataFrame) -> DataFrame:
    """Return the latest high-water mark for each station.

    Stored rows have no delivery sequence number, so streamed rows take precedence on timestamp ties.
    """
    version_cols = [TIMESTAMP_COL, *DELIVERY_ORDER]
    latest_record = max_by(
        struct(*version_cols, *_REPORTED_MEASURES), struct(*version_cols)
    ).alias("newest")
    merged_df = marks.groupBy(STATION_COL).agg(
        latest_record, F.max("stored_at").alias("stored_at")
    )
    return merged_df.select(STATION_COL, "newest.*", "stored_at")


class StationHighWaterMarks(StreamJob):
    """Tracks each station's latest observation, seeded from the stored table and updated by a stream.

    Each micro-batch writes only the stations present in its input.
    """

    output_mode = "update"

    def __init__(self, stored_df: DataFrame, folder: str):
        super().__init__(stored_df.sparkSession, folder)
        self.stored = stored_df
        schema = StructType.fromDDL(
            f"{STATION_COL} string, {TIMESTAMP_COL} timestamp, load_seq long, pos int, temperature double, "
            "wind_speed double, stored_at timestamp"
        )
        self.marks = MergeOnReadTable(
            self.spark, f"{self.folder}/result", schema, _get_latest_marks
        )

    def _started(self) -> MergeOnReadTable:
        """Return the high-water mark table, initializing it if it does not exist.

        The stored table is scanned only once, even across stream restarts.
        """
        if not self.marks.exists():
            latest_df = self.stored.groupBy(STATION_COL).agg(
                F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL),
                F.max(TIMESTAMP_COL).alias("stored_at"),
                *(
                    max_by(col_name, TIMESTAMP_COL).alias(col_name)
                    for col_name in _REPORTED_MEASURES
                ),
            )
            self.marks.replace(
                self.marks.read().unionByName(latest_df, allowMissingColumns=True)
            )
        return self.marks

    def transform(self, df: DataFrame) -> DataFrame:
        keyed_df = df.filter(has_key()).select(
            STATION_COL, TIMESTAMP_COL, *DELIVERY_ORDER, *_REPORTED_MEASURES
        )
        return get_latest_by_key(
            keyed_df, [STATION_COL], [TIMESTAMP_COL, *DELIVERY_ORDER]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._started().add(
            batch_df.withColumn("stored_at", lit(None).cast("timestamp"))
        )

    def result(self) -> DataFrame:
        has_advanced = (
            isnull("stored_at") | (col(TIMESTAMP_COL) > col("stored_at"))
        ).alias("advanced")
        marks_df = self._started().read()
        return marks_df.select(
            STATION_COL,
            col(TIMESTAMP_COL).alias("latest_observation"),
            *_REPORTED_MEASURES,
            has_advanced,
        )


class FetchHealth(StreamJob):
    """Computes the failure rate of poll responses over a 1-hour window sliding every 15 minutes."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType.fromDDL(
            "window_start timestamp, response_count long, failed_count long, "
            "unreachable_count long, failure_rate double"
        )
        self.windows = SinglePartitionTable(spark, f"{self.folder}/result", schema)

    def transform(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("response_count"),
                count_if(~is_successful()).alias("failed_count"),
                count_if(isnull("http_status")).alias("unreachable_count"),
            )
            .withColumn("window_start", col("window.start"))
            .withColumn("failure_rate", col("failed_count") / col("response_count"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.replace(batch_df)

    def result(self) -> DataFrame:
        return self.windows.read()
