"""Import a dump of readings that has not been validated by a database."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    first,
    isnotnull,
    isnull,
    last,
    row_number,
    struct,
    when,
)

from windvane.operators.batches import validate_rows, find_unknown_stations
from windvane.schemas import MEASURES, OBSERVATIONS_SCHEMA, READING_KEY
from windvane.session import estimate_task_count
from windvane.sources.store import Store


def _flag_duplicates(validated_df: DataFrame, n_rows: int) -> DataFrame:
    """Set ``reason`` on conflicts and exact duplicates in one shuffle of at most ``n_rows`` rows."""
    key_window = Window.partitionBy(*READING_KEY).orderBy(*MEASURES)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = struct(*MEASURES)
    all_equal = first(measures).over(full_window) == last(measures).over(full_window)
    reason = when(~all_equal, "conflict").when(
        row_number().over(key_window) > 1, "copy"
    )
    return (
        validated_df.filter(isnull("reason"))
        .drop("reason")
        .repartitionByRange(
            estimate_task_count(validated_df.sparkSession, n_rows), *READING_KEY
        )
        .withColumn("reason", reason)
        .union(validated_df.filter(isnotnull("reason")))
    )


def import_dump(store: Store, run_id: str, dump_df: DataFrame) -> DataFrame:
    """Upsert rows with a valid key, quarantine the rest, and return the quarantined rows.

    Their ``reason`` is the first that applies: ``null_key``; ``unknown_station``; ``conflict``, if
    rows with the same key differ, since a dump does not record which is newer; or ``copy``, for all
    but one of a set of exact duplicates. Re-importing the same dump is idempotent.
    """
    run = store.run(run_id)
    if run.has("quarantine"):
        return run.read("quarantine")

    unknown_stations_df = run.pin(
        "unknown_stations", find_unknown_stations(dump_df, store.stations())
    )
    validated_df = validate_rows(
        dump_df.select(*OBSERVATIONS_SCHEMA.names), unknown=unknown_stations_df
    )
    flagged_df = run.pin(
        "judged", lambda: _flag_duplicates(validated_df, dump_df.count())
    )
    store.upsert_readings(flagged_df.filter(isnull("reason")))
    # The quarantine table is written last, so it also serves as the run's completion marker.
    return run.pin("quarantine", flagged_df.filter(isnotnull("reason")))
