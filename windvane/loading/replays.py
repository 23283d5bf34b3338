"""Replay quarantined responses after the watermarks have advanced past their readings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from windvane.functions.clock import timestamp_lit
from windvane.loading import outcomes
from windvane.operators.features import flatten_responses, is_valid
from windvane.operators.keyed import flag_matching_keys
from windvane.operators.periods import collect_epoch_days
from windvane.schemas import READING_KEY, RESPONSES_SCHEMA, STATION_COL, TIMESTAMP_COL
from windvane.session import run_concurrently, repartition_small_scan
from windvane.sources.store import Store


def _filter_new_readings(store: Store, readings: DataFrame) -> DataFrame:
    """Return readings whose key is neither stored nor archived, scanning only their dates."""
    epoch_days = collect_epoch_days(readings)
    existing = store.readings(epoch_days).union(store.history(epoch_days))
    return readings.join(
        existing.join(readings, READING_KEY, "left_semi"), READING_KEY, "left_anti"
    )


def replay_responses(
    store: Store, run_id: str, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Revalidate responses against the current stations and fill gaps from those that pass.

    All readings up to ``as_of`` are eligible, regardless of watermarks. The load is insert-only,
    since a stored row may be a later correction. Responses that fail again go to this run's
    quarantine.

    The report has each response's ``outcome``, ``rows_offered`` (including duplicates) and
    ``rows_inserted``. Safe to retry with the same run id.
    """
    run = store.create().run(run_id)
    if run.has("report"):
        return run.read("report")

    responses = responses.select(*RESPONSES_SCHEMA.names)
    is_kept = isnotnull("reason") | (
        is_valid() & (col(TIMESTAMP_COL) <= timestamp_lit(as_of))
    )
    flattened = flatten_responses(repartition_small_scan(responses)).withColumn(
        "load_mode", lit("replay")
    )
    features = run.pin("features", flattened.withColumn("kept", is_kept))
    feature_counts = flag_matching_keys(
        outcomes.count_features(features), store.stations(), STATION_COL, "known"
    )
    # A replay does not call the service, so station lookups cannot fail.
    feature_counts = feature_counts.withColumn("lookup_class", lit("ok"))
    validation_results = run.pin("verdicts", outcomes.classify_outcomes(feature_counts))
    candidate_readings, _ = run_concurrently(
        run.spark,
        lambda: run.pin(
            "offered", outcomes.loaded_readings(features, validation_results)
        ),
        lambda: run.pin(
            "quarantine", outcomes.failed_responses(responses, validation_results)
        ),
    )
    new_readings = run.pin(
        "readings", lambda: _filter_new_readings(store, candidate_readings)
    )
    store.upsert_readings(new_readings)

    report = validation_results.join(
        new_readings.groupBy("response_id").count(), "response_id", "left"
    ).select(
        "response_id",
        "requested_id",
        "outcome",
        col("rows_upserted").alias("rows_offered"),
        zeroifnull("count").alias("rows_inserted"),
    )
    return run.pin("report", report)
