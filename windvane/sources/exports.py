"""Export metrics as client-facing JSON records."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import DoubleType, StringType, StructType

from windvane.functions.clock import format_instant
from windvane.operators.metrics import average_temperature, largest_wind_change
from windvane.schemas import STATION_COL, build_struct_type

PUBLISHED_METRICS = {
    "avg_temperature": average_temperature,
    "max_wind_speed_change": largest_wind_change,
}
_TIMESTAMP_COLS = ["first_observation", "last_observation"]


def build_record_schema(metric: str) -> StructType:
    """Build the four-field schema for a metric's records."""
    return build_struct_type(
        **{STATION_COL: StringType(), metric: DoubleType()},
        **dict.fromkeys(_TIMESTAMP_COLS, StringType()),
    )


def to_records(df: DataFrame, metric: str) -> DataFrame:
    """Select a metric's client-facing columns, formatting timestamps as ISO 8601 strings."""
    return df.select(
        STATION_COL,
        metric,
        *(format_instant(name).alias(name) for name in _TIMESTAMP_COLS),
    )


def write_records(df: DataFrame, metric: str, folder: str) -> None:
    """Write a metric as JSON Lines to ``<folder>/<metric>``, which must not exist yet."""
    to_records(df, metric).write.option("ignoreNullFields", False).json(
        f"{folder}/{metric}"
    )


def read_records(spark: SparkSession, metric: str, folder: str) -> DataFrame:
    """Read a published metric's records, returning both the parsed fields and the raw JSON."""
    return (
        spark.read.text(f"{folder}/{metric}")
        .withColumn("record", from_json("value", build_record_schema(metric)))
        .select(
            lit(metric).alias("metric"),
            col("record")[STATION_COL].alias(STATION_COL),
            col("record")[metric].alias("metric_value"),
            *(col("record")[name].alias(name) for name in _TIMESTAMP_COLS),
            col("value").alias("json_record"),
        )
    )


def publish_metrics(readings: DataFrame, as_of: datetime, folder: str) -> DataFrame:
    """Write each metric to its own JSON Lines directory, then read back and return the records."""
    for metric, compute_metric in PUBLISHED_METRICS.items():
        write_records(compute_metric(readings, as_of), metric, folder)
    published_dfs = (
        read_records(readings.sparkSession, metric, folder)
        for metric in PUBLISHED_METRICS
    )
    return reduce(DataFrame.union, published_dfs)
