"""Landing folders, where raw input is written to files before processing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark truncates JSON timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class LandingFolder:
    """An append-only directory of JSON Lines or Parquet files with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "json"

    def land(self, df: DataFrame) -> None:
        """Append rows as new files."""
        df.write.format(self.file_format).options(**_TIMESTAMP_OPTIONS).mode(
            "append"
        ).save(self.path)

    def read(self) -> DataFrame:
        """Read all landed files as a batch DataFrame."""
        return self.spark.read.load(
            self.path, self.file_format, self.schema, **_TIMESTAMP_OPTIONS
        )

    def follow(self, **source_options: str | int) -> DataFrame:
        """Stream rows as they land, with source options such as ``maxBytesPerTrigger``."""
        reader = self.spark.readStream.options(**_TIMESTAMP_OPTIONS, **source_options)
        return reader.load(self.path, self.file_format, self.schema)
