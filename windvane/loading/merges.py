"""Merges that ignore the watermarks: delivered batches, station documents and backfills."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnull, struct, when

from windvane.operators import batches as batch_checks
from windvane.operators import features
from windvane.operators.batches import get_accepted_rows, get_rejected_rows
from windvane.operators.keyed import flag_matching_keys, prefilter_by_keys
from windvane.operators.periods import collect_epoch_days, with_date
from windvane.operators.stations import flatten_stations, get_latest_attributes
from windvane.schemas import DATE_COL, READING_KEY, STATION_COL, STATION_ATTRIBUTES
from windvane.session import run_concurrently
from windvane.sources.runs import RunFolder
from windvane.sources.store import Store


def split_batches(run: RunFolder, batches: DataFrame, stations: DataFrame) -> DataFrame:
    """Write distinct rows to the run's ``accepted`` or ``quarantine``; return validation results."""
    validation_results = run.pin(
        "verdicts", batch_checks.validate_batches(batches, stations)
    )
    run_concurrently(
        run.spark,
        lambda: run.pin(
            "accepted", get_accepted_rows(batches, validation_results).distinct()
        ),
        lambda: run.pin("quarantine", get_rejected_rows(batches, validation_results)),
    )
    return validation_results


def merge_batches(store: Store, run_id: str, batches: DataFrame) -> DataFrame:
    """Upsert fully valid batches and report row counts per batch, including duplicate keys."""
    run = store.create().run(run_id)
    if run.has("report"):
        return run.read("report")

    validation_results = run.pin(
        "verdicts", batch_checks.validate_batches(batches, store.stations())
    )
    latest_readings = batch_checks.get_latest_records(
        get_accepted_rows(batches, validation_results)
    )
    run_concurrently(
        run.spark,
        lambda: store.upsert_readings(run.pin("readings", latest_readings)),
        lambda: run.pin("quarantine", get_rejected_rows(batches, validation_results)),
    )
    rows_upserted = when(col("accepted"), col("row_count")).otherwise(0)
    return run.pin(
        "report", validation_results.withColumn("rows_upserted", rows_upserted)
    )


def merge_stations(store: Store, run_id: str, responses: DataFrame) -> DataFrame:
    """Upsert the latest document for each station and report its ``change_kind``."""
    run = store.create().run(run_id)
    if run.has("report"):
        return run.read("report")

    attributes = struct(*STATION_ATTRIBUTES)
    stored = store.stations().select(STATION_COL, attributes.alias("held"))
    change_kind = (
        when(isnull("held"), "inserted")
        .when(col("held") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = get_latest_attributes(flatten_stations(responses)).join(
        stored, STATION_COL, "left"
    )
    changes = run.pin(
        "stations", joined.withColumn("change_kind", change_kind).drop("held")
    )
    store.upsert_stations(changes)
    return run.pin("report", changes.select(STATION_COL, "change_kind"))


def backfill(store: Store, run_id: str, documents: DataFrame) -> DataFrame:
    """Backfill the store from refetched periods and report change counts per date.

    Features that are invalid or reference an unknown station are quarantined individually.
    Unchanged readings are skipped, so date partitions with no changes are not rewritten.
    """
    run = store.create().run(run_id)
    if run.has("report"):
        return run.read("report")

    flattened = features.flatten_documents(documents)
    validated = flag_matching_keys(
        flattened, store.stations(), STATION_COL, "known"
    ).withColumn("reason", coalesce("reason", when(~col("known"), "unknown_station")))
    rejected = validated.select("document_id", "pos", "feature", "reason").dropna(
        subset="reason"
    )
    latest_readings, _ = run_concurrently(
        run.spark,
        lambda: run.pin("readings", features.get_latest_document_readings(validated)),
        lambda: run.pin("quarantine", rejected),
    )

    epoch_days = collect_epoch_days(latest_readings)
    changed_measures = col("changed_measures")
    stored = prefilter_by_keys(
        store.readings(epoch_days), latest_readings, *READING_KEY
    )
    changes = run.pin(
        "changes", batch_checks.compare_with_stored(latest_readings, stored)
    )
    store.upsert_readings(
        changes.filter(changed_measures.isNull() | (changed_measures > 0))
    )
    changes_by_date = with_date(changes).groupBy(DATE_COL)
    return run.pin(
        "report",
        changes_by_date.agg(
            count_if(changed_measures.isNull()).alias("inserted_rows"),
            count_if(changed_measures > 0).alias("updated_rows"),
            count_if(changed_measures == 0).alias("unchanged_rows"),
        ),
    )
