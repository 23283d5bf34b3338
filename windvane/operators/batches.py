"""Pre-write validation of flattened batches, in place of database key constraints.

A batch is all rows with the same ``load_seq``; ``pos`` is a row's position in the batch. Rows that
match on both are duplicates, which occur when a batch is redelivered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from windvane.operators.keyed import (
    count_differences,
    flag_matching_keys,
    get_latest_by_key,
    join_lookup,
)
from windvane.schemas import MEASURES, READING_KEY, STATION_COL, TIMESTAMP_COL

DELIVERY_ORDER = ["load_seq", "pos"]


def has_key() -> Column:
    """Return whether a row's station id and timestamp are both non-null."""
    return col(STATION_COL).isNotNull() & col(TIMESTAMP_COL).isNotNull()


def _distinct_keys(batches: DataFrame) -> DataFrame:
    return batches.select(*DELIVERY_ORDER, *READING_KEY).distinct()


def find_unknown_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct station ids in ``df`` that are missing from the stations table."""
    return (
        df.select(STATION_COL)
        .dropna()
        .distinct()
        .join(stations, STATION_COL, "left_anti")
    )


def validate_rows(df: DataFrame, *, unknown: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each row, or null if the row is valid.

    ``unknown`` is the result of `find_unknown_stations`. If it is materialised and small, Spark
    broadcasts it regardless of the size of the stations table.
    """
    reason = when(~has_key(), "null_key").when(col("unknown"), "unknown_station")
    flagged = flag_matching_keys(df, unknown, STATION_COL, "unknown")
    return flagged.withColumn("reason", reason).drop("unknown")


def validate_batches(batches: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one validation result per batch, ``accepted`` only if all of its rows are valid."""
    counts = (
        _distinct_keys(batches)
        .groupBy("load_seq", STATION_COL)
        .agg(count("*").alias("rows"), count_if(has_key()).alias("keyed"))
    )
    return (
        flag_matching_keys(counts, stations, STATION_COL, "known")
        .groupBy("load_seq")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("keyed")).alias("null_key_rows"),
            F.sum(when(col("known"), 0).otherwise(col("keyed"))).alias("orphan_rows"),
        )
        .withColumn("accepted", col("null_key_rows") + col("orphan_rows") == 0)
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a `validate_batches` result, or null if it was accepted."""
    has_null_key = col("null_key_rows") > 0
    return when(has_null_key, "null_key").when(~col("accepted"), "unknown_station")


def get_rejected_rows(batches: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the deduplicated rows of rejected batches, each with its batch's ``reason``."""
    rejected = validation_results.filter("NOT accepted").select(
        "load_seq", rejection_reason().alias("reason")
    )
    return join_lookup(batches, rejected, "load_seq", how="inner").distinct()


def get_accepted_rows(batches: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the rows of accepted batches, including duplicates."""
    rejected = validation_results.filter("NOT accepted").select("load_seq")
    return join_lookup(batches, rejected, "load_seq", how="left_anti")


def summarise_orphan_stations(batches: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarise the affected rows and batches for each id missing from the stations table."""
    return (
        _distinct_keys(batches.filter(col(STATION_COL).isNotNull()))
        .groupBy(STATION_COL, "load_seq")
        .agg(
            count("*").alias("rows"),
            F.min(TIMESTAMP_COL).alias("first"),
            F.max(TIMESTAMP_COL).alias("last"),
        )
        .groupBy(STATION_COL)
        .agg(
            F.sum("rows").alias("orphan_rows"),
            count("*").alias("batch_count"),
            F.min("load_seq").alias("first_load_seq"),
            F.min("first").alias("first_observation"),
            F.max("last").alias("last_observation"),
        )
        .join(stations, STATION_COL, "left_anti")
    )


def get_latest_records(batches: DataFrame) -> DataFrame:
    """Return the latest record for each station and timestamp, by batch and then position."""
    keyed_rows = batches.filter(has_key()).select(
        *READING_KEY, *MEASURES, *DELIVERY_ORDER
    )
    return get_latest_by_key(keyed_rows, READING_KEY, DELIVERY_ORDER)


def compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``changed_measures``: the number that differ from the stored reading, null if unmatched."""
    stored_measures = stored.select(*READING_KEY, struct(*MEASURES).alias("held"))
    changed_count = count_differences(
        (col("held")[name], col(name)) for name in MEASURES
    )
    # Stored readings take ten times their file size in memory, so never broadcast them.
    return (
        incoming.join(stored_measures.hint("merge"), READING_KEY, "left")
        .withColumn("changed_measures", when(col("held").isNotNull(), changed_count))
        .drop("held")
    )
