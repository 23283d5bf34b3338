"""Storage for stations, observations and load artifacts.

::

    <root>/stations/                 one row per station
    <root>/weather_observations/     one row per station and timestamp, partitioned by UTC date
    <root>/history/                  archived readings, in the same layout
    <root>/marks/                    each station's high-water mark
    <root>/runs/<run id>/            a run's materialized steps, quarantined rows and report
    <root>/streams/<name>/           a stream's checkpoint
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from windvane import schemas
from windvane.functions.clock import last_full_week
from windvane.operators import periods
from windvane.operators.keyed import get_latest_by_key, prefilter_by_keys
from windvane.operators.worklist import compute_high_water_marks, filter_by_stations
from windvane.schemas import DATE_COL, READING_KEY, STATION_COL
from windvane.session import checkpoint, configure, run_concurrently
from windvane.sources.files import FileSystemClient
from windvane.sources.runs import RunFolder, validate_name
from windvane.sources.tables import (
    DatePartitionedTable,
    MergeOnReadTable,
    SinglePartitionTable,
    check_keys,
)


def open_high_water_marks_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of each station's ``latest_observation``. Appends can only advance a mark."""
    return MergeOnReadTable(
        spark,
        path,
        schemas.HIGH_WATER_MARKS_SCHEMA,
        lambda marks: compute_high_water_marks(marks.toDF(*READING_KEY)),
    )


class Store:
    """The stations and observations tables, under a root directory shared by all executors.

    If ``namespace`` is set, they are also registered in the session catalog as
    ``<namespace>.stations`` and ``<namespace>.weather_observations``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        files: FileSystemClient | None = None,
    ):
        self.spark = configure(spark)
        self.root = FileSystemClient(spark).qualified(str(root))
        self.namespace = namespace and validate_name(namespace)
        self._stations = SinglePartitionTable(
            spark, f"{self.root}/stations", schemas.STATIONS_SCHEMA, files
        )
        self._readings, self._history = (
            DatePartitionedTable(
                spark,
                f"{self.root}/{name}",
                schemas.OBSERVATIONS_SCHEMA,
                READING_KEY,
                files,
            )
            for name in ("weather_observations", "history")
        )
        self._marks = open_high_water_marks_table(spark, f"{self.root}/marks")

    def create(self) -> "Store":
        """Prepare for writes by creating missing tables and completing any interrupted swap."""
        self._stations.create()
        self._readings.create()
        return self.register() if self.namespace else self

    def stations(self) -> DataFrame:
        """Read the current stations. Call again after a write."""
        return self._stations.read()

    def readings(self, epoch_days: set[int] | None = None) -> DataFrame:
        """Read the current observations; see `DatePartitionedTable.read`."""
        return self._readings.read(epoch_days)

    def history(self, epoch_days: set[int] | None = None) -> DataFrame:
        """Read the observations archived by `retire`; see `DatePartitionedTable.read`."""
        return self._history.read(epoch_days)

    def marks(self, station_ids: str | Sequence[str] | None = None) -> DataFrame:
        """Return the high-water marks where the next load starts, for the given or all stations.

        The first call computes ``latest_observation`` from all readings. After that, each upsert
        advances the marks, so hourly loads avoid a full table scan.
        """
        if not self._marks.exists():
            self._marks.replace(compute_high_water_marks(self.readings()))
        return filter_by_stations(self._marks.read(), station_ids)

    def upsert_stations(self, stations: DataFrame) -> None:
        """Upsert stations, overwriting all attributes of existing rows, even with nulls.

        A null or duplicate id raises `InvalidKeyError`, and nothing is written.
        """
        incoming = stations.select(
            *schemas.STATIONS_SCHEMA.names, lit(True).alias("is_new")
        )
        combined = self.stations().withColumn("is_new", lit(False)).union(incoming)
        merged = get_latest_by_key(combined, [STATION_COL], ["is_new"])
        self._stations.replace(
            merged, check=lambda: check_keys(stations, [STATION_COL])
        )
        self._refresh_catalog()

    def upsert_readings(self, readings: DataFrame) -> None:
        """Upsert readings, overwriting all measures on a match; see `DatePartitionedTable.upsert`.

        A null or duplicate key raises `InvalidKeyError`, and nothing is written.
        """
        self._readings.upsert(readings)
        # Advance the high-water marks last so they never get ahead of the stored readings.
        if self._marks.exists():
            self._marks.add(
                readings.select(*READING_KEY).toDF(
                    *schemas.HIGH_WATER_MARKS_SCHEMA.names
                )
            )
        self._refresh_catalog()

    def fill(self, stations: DataFrame, readings: DataFrame) -> "Store":
        """Bulk load both tables from an external source, such as a snapshot or a database.

        A table with a null or duplicate key is rejected entirely. Readings may reference unknown
        stations. To split a dump into valid and invalid rows, see `loading.imports`.
        """
        unregistered_store = Store(self.spark, self.root)
        run_concurrently(
            self.spark,
            lambda: unregistered_store.upsert_stations(stations),
            lambda: unregistered_store.upsert_readings(readings),
        )
        return self.create()

    def retire(self, as_of: datetime) -> None:
        """Archive readings from before the last full week, which no metric needs.

        Each station's latest reading is retained regardless of age, or the station would look new.
        The history table is written first, so a retry neither loses nor duplicates rows.
        """
        self._readings.settle()
        expired = periods.filter_until(
            self.readings(), last_full_week(as_of)[0] - timedelta(microseconds=1)
        )
        latest_keys = checkpoint(
            compute_high_water_marks(self.readings()).toDF(*READING_KEY)
        )
        retained = checkpoint(
            prefilter_by_keys(expired, latest_keys, *READING_KEY).join(
                latest_keys, READING_KEY
            )
        )
        to_archive = expired.join(retained, READING_KEY, "left_anti")
        if epoch_days := periods.collect_epoch_days(to_archive):
            self._history.upsert(to_archive)
            self._readings.replace_dates(
                periods.filter_by_days(retained, epoch_days), epoch_days
            )
            self._refresh_catalog()

    def compact(self, start_date: date, end_date: date) -> None:
        """Compact the small files appended by hourly loads, over an inclusive date range."""
        self._readings.replace_dates(
            self.readings().filter(col(DATE_COL).between(start_date, end_date))
        )
        self._refresh_catalog()

    def run(self, run_id: str) -> RunFolder:
        """Return the folder for a run. Reusing a run id resumes that run."""
        return RunFolder(self.spark, f"{self.root}/runs/{validate_name(run_id)}")

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint directory for a stream that writes to the store."""
        return f"{self.root}/streams/{validate_name(name)}"

    def _refresh_catalog(self) -> None:
        if self.namespace:
            self.create()

    def register(self) -> "Store":
        """Register or refresh both tables in the catalog, without writing to the store."""
        self._stations.require_whole()
        self._readings.require_whole()
        stations_table = f"`{self.namespace}`.stations"
        readings_table = f"`{self.namespace}`.weather_observations"
        owner_comment = f"Kept by the store at {self.root}"

        def create_catalog_object(definition: str, location: str) -> None:
            sql_args = {"owner": owner_comment, "location": location}
            self.spark.sql(
                f"CREATE {definition} COMMENT :owner LOCATION :location", args=sql_args
            )

        create_catalog_object(f"DATABASE IF NOT EXISTS `{self.namespace}`", self.root)
        create_catalog_object(
            f"TABLE IF NOT EXISTS {stations_table} ({self._stations.schema.toDDL()}) USING parquet",
            self._stations.data_path,
        )
        create_catalog_object(
            f"TABLE IF NOT EXISTS {readings_table} ({self._readings.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({DATE_COL})",
            self._readings.path,
        )
        for table in (stations_table, readings_table):
            if self.spark.catalog.getTable(table).description != owner_comment:
                raise ValueError(
                    f"{table} exists, but does not belong to the store at {self.root}"
                )
        self.spark.catalog.refreshTable(stations_table)
        self.spark.catalog.recoverPartitions(readings_table)
        return self
