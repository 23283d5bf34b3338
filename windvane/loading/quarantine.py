"""Quarantine failed batches and replay them once their stations are known."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, zeroifnull
from pyspark.sql.types import StringType, StructField, StructType

from windvane.operators import batches as batch_checks
from windvane.operators.periods import collect_epoch_days
from windvane.schemas import BATCHES_SCHEMA, READING_KEY
from windvane.session import run_concurrently
from windvane.sources.runs import RunFolder
from windvane.sources.store import Store
from windvane.sources.tables import SinglePartitionTable
from windvane.streaming.log import DeliveryLog

_QUARANTINE_SCHEMA = StructType([*BATCHES_SCHEMA, StructField("reason", StringType())])


class BatchIngestor:
    """Merges batches into a store and writes rejected batches to a ``quarantine`` table.

    The source batch of each reading is logged, so a replayed row never overwrites one from a
    later batch. Both methods are safe to retry with the same run id.
    """

    def __init__(self, store: Store, name: str = "batches"):
        self.store = store.create()
        folder = store.stream_folder(name)
        self.quarantine = SinglePartitionTable(
            store.spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self.log = DeliveryLog(
            store.spark, f"{folder}/log", batch_checks.DELIVERY_ORDER
        )

    def offer(self, run_id: str, batches: DataFrame) -> DataFrame:
        """Upsert fully valid batches, quarantine the rest, and return the validation results."""
        run = self.store.run(run_id)
        validation_results = self._judge(run, batches)
        if not run.has("report"):
            quarantined = self.quarantine.read().unionByName(
                batch_checks.get_rejected_rows(batches, validation_results)
            )
            run_concurrently(
                run.spark,
                lambda: self._merge(run, batches, validation_results),
                lambda: self.quarantine.replace(
                    quarantined.dropDuplicates(batch_checks.DELIVERY_ORDER)
                ),
            )
        return run.pin("report", validation_results)

    def replay(self, run_id: str) -> DataFrame:
        """Revalidate quarantined batches against the current stations and release those that pass.

        The report has one row per batch: its ``outcome`` (``released`` or the rejection reason),
        its ``row_count``, and ``winning_rows``, the number not superseded by a later batch.
        """
        run = self.store.run(run_id)
        if run.has("report"):
            return run.read("report")
        batches = run.pin("batches", self.quarantine.read().drop("reason"))
        validation_results = self._judge(run, batches)
        released_keys = self._merge(run, batches, validation_results).select(
            *READING_KEY
        )
        released_batches = validation_results.filter("accepted").select("load_seq")
        self.quarantine.replace(
            self.quarantine.read().join(released_batches, "load_seq", "left_anti")
        )

        latest_counts = (
            self.log.latest(collect_epoch_days(released_keys), among=released_keys)
            .groupBy("load_seq")
            .count()
        )
        report = validation_results.join(latest_counts, "load_seq", "left").select(
            "load_seq",
            coalesce(batch_checks.rejection_reason(), lit("released")).alias("outcome"),
            "row_count",
            zeroifnull("count").alias("winning_rows"),
        )
        return run.pin("report", report)

    def _judge(self, run: RunFolder, batches: DataFrame) -> DataFrame:
        return run.pin(
            "verdicts", batch_checks.validate_batches(batches, self.store.stations())
        )

    def _merge(
        self, run: RunFolder, batches: DataFrame, validation_results: DataFrame
    ) -> DataFrame:
        accepted = batch_checks.get_accepted_rows(batches, validation_results)
        readings = run.pin("readings", batch_checks.get_latest_records(accepted))
        self.log.merge_into(self.store, readings)
        return readings
