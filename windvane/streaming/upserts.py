"""Streaming upserts into the store, handling duplicate, corrected and out-of-order deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from windvane.operators.batches import (
    DELIVERY_ORDER,
    validate_rows,
    get_latest_records,
    find_unknown_stations,
)
from windvane.session import run_concurrently
from windvane.sources.store import Store
from windvane.streaming.job import StreamJob
from windvane.streaming.log import DeliveryLog


class UpsertStream(StreamJob):
    """Upserts a stream of batch rows into the store, quarantining invalid rows individually."""

    def __init__(self, store: Store, name: str = "deliveries"):
        super().__init__(store.spark, store.stream_folder(name))
        self.store, self.name = store.create(), name
        self.log = DeliveryLog(self.spark, f"{self.folder}/log", DELIVERY_ORDER)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run = self.store.run(f"{self.name}-{batch_id}")
        unknown_stations_df = run.pin(
            "unknown_stations", find_unknown_stations(batch_df, self.store.stations())
        )
        validated_df = validate_rows(batch_df, unknown=unknown_stations_df)
        delivered_df, _ = run_concurrently(
            self.spark,
            lambda: run.pin(
                "delivered", get_latest_records(validated_df.filter(isnull("reason")))
            ),
            lambda: run.pin("quarantine", validated_df.filter(isnotnull("reason"))),
        )
        self.log.merge_into(self.store, delivered_df)

    def result(self) -> DataFrame:
        """Return the stored row for each delivered key, with its latest delivery version."""
        return self.log.stored_rows(self.store)
