"""Snapshots: point-in-time copies of the two stored tables, plus the raw inputs of a load."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windvane import schemas
from windvane.session import configure

# Default as-of time for jobs that run on a snapshot.
SNAPSHOT_TIME = datetime(2024, 3, 13, tzinfo=UTC)


class Snapshot:
    """Reads tables from ``<folder>/<name>.parquet`` (file or directory) with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def stations(self) -> DataFrame:
        """Read the stored stations."""
        return self._read("stations", schemas.STATIONS_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the stored observations."""
        return self._read("weather_observations", schemas.OBSERVATIONS_SCHEMA)

    def observation_responses(self) -> DataFrame:
        """Read the landed responses to observation polls."""
        return self._read("observation_responses", schemas.RESPONSES_SCHEMA)

    def station_responses(self) -> DataFrame:
        """Read the landed responses to station lookups."""
        return self._read("station_responses", schemas.RESPONSES_SCHEMA)

    def responses(self) -> tuple[DataFrame, DataFrame]:
        """Return the observation responses and the station responses."""
        return self.observation_responses(), self.station_responses()

    def documents(self) -> DataFrame:
        """Read the parsed observation documents refetched for past periods."""
        return self._read("observation_documents", schemas.DOCUMENTS_SCHEMA)

    def batches(self) -> DataFrame:
        """Read the flattened batches of incoming readings."""
        return self._read("observation_batches", schemas.BATCHES_SCHEMA)

    def load_requests(self) -> DataFrame:
        """Read the requests that trigger loads."""
        return self._read("load_requests", schemas.LOAD_REQUESTS_SCHEMA)
