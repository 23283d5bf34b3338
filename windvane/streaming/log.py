"""Track which versions of each reading a stream has delivered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, unix_date
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from windvane.operators.keyed import get_latest_by_key, join_lookup, prefilter_by_keys
from windvane.operators.periods import collect_epoch_days, with_date
from windvane.schemas import DATE_COL, OBSERVATIONS_SCHEMA, READING_KEY
from windvane.session import checkpoint, run_concurrently
from windvane.sources.store import Store
from windvane.sources.tables import DatePartitionedTable


class DeliveryLog(DatePartitionedTable):
    """An append-only log of readings, versioned by delivery number and position in the delivery.

    The highest version of a reading wins, so arrival order and duplicate micro-batch appends do
    not affect the result. Lookups read only the relevant date partitions.
    """

    def __init__(self, spark: SparkSession, path: str, version: Sequence[str]):
        delivery_col, position_col = self.version = list(version)
        fields = [
            StructField(delivery_col, LongType()),
            StructField(position_col, IntegerType()),
        ]
        super().__init__(
            spark, path, StructType([*OBSERVATIONS_SCHEMA, *fields]), READING_KEY
        )

    def latest(self, days: set[int], among: DataFrame | None = None) -> DataFrame:
        """Return the latest version of each reading on ``days``, filtered by ``among`` if given."""
        versions_df = self.read(days)
        if among is not None:
            versions_df = prefilter_by_keys(versions_df, among, *among.columns)
            versions_df = join_lookup(
                versions_df, among, *among.columns, how="left_semi"
            )
        return get_latest_by_key(versions_df, READING_KEY, self.version)

    def compact(self, days: set[int] | None = None) -> None:
        """Drop superseded versions and compact the files for the given epoch days (all if None)."""
        self.replace_dates(
            get_latest_by_key(self.read(days), READING_KEY, self.version)
        )

    def merge_into(self, store: Store, incoming_df: DataFrame) -> None:
        """Log incoming readings, one per key, and upsert those not superseded by a logged version.

        Only versions at or after the oldest incoming delivery can supersede a reading. An in-order
        stream has none, which the log's Parquet statistics show without a data scan.
        """
        delivery_id = col(self.version[0])
        grouped_by_day = with_date(incoming_df).groupBy(unix_date(DATE_COL))
        min_id_by_day = dict(grouped_by_day.agg(F.min(delivery_id)).collect())
        if not min_id_by_day:
            return
        logged_df = self.read(min_id_by_day.keys()).filter(
            delivery_id >= min(min_id_by_day.values())
        )
        current_df = self._not_overtaken(incoming_df, logged_df)
        run_concurrently(
            self.spark,
            lambda: self.append(incoming_df, min_id_by_day.keys()),
            lambda: store.upsert_readings(current_df),
        )

    def _not_overtaken(self, incoming_df: DataFrame, logged_df: DataFrame) -> DataFrame:
        if logged_df.isEmpty():
            return incoming_df
        version = struct(*self.version)
        max_versions_df = logged_df.groupBy(*READING_KEY).agg(
            F.max(version).alias("rival")
        )
        joined_df = incoming_df.join(max_versions_df, READING_KEY, "left")
        return checkpoint(joined_df.filter(isnull("rival") | (version >= col("rival"))))

    def stored_rows(self, store: Store) -> DataFrame:
        """Return the stored readings whose key is in the log, each with its latest version."""
        logged_df = self.read()
        latest_df = get_latest_by_key(
            logged_df.select(*READING_KEY, *self.version), READING_KEY, self.version
        )
        stored_df = prefilter_by_keys(
            store.readings(collect_epoch_days(logged_df)), logged_df, *READING_KEY
        )
        return stored_df.drop(DATE_COL).join(latest_df, READING_KEY)
