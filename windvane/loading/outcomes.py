"""Classify the load outcome of each response. An invalid feature fails only its own response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from windvane.functions.responses import is_readable
from windvane.operators.features import flatten_responses, is_valid
from windvane.operators.keyed import (
    get_latest_by_key,
    join_lookup,
    split_by_candidate_keys,
    prefilter_by_keys,
)
from windvane.schemas import MEASURES, READING_KEY, STATION_COL, TIMESTAMP_COL

RESPONSE_ORDER = ["response_id", "pos"]
NON_ERROR_OUTCOMES = ["loaded", "empty"]

_RESPONSE_COLUMNS = ["response_id", "requested_id", "load_mode", "fetch_class"]


def is_kept() -> Column:
    """Return whether a feature counts towards its response's outcome.

    Valid features count only within the load window. Invalid features may lack a timestamp,
    so they always count.
    """
    in_window = col(TIMESTAMP_COL).between(col("window_start"), col("window_end"))
    return col("reason").isNotNull() | (is_valid() & in_window)


def windowed_features(responses: DataFrame, windows: DataFrame) -> DataFrame:
    """Flatten the responses whose id has a load window into features with a ``kept`` flag.

    Bodies are parsed before the join, which would concentrate a skewed id in a few tasks.
    Responses for other ids are filtered out before parsing.
    """
    candidate_responses = prefilter_by_keys(responses, windows, "requested_id")
    features = join_lookup(
        flatten_responses(candidate_responses), windows, "requested_id", how="inner"
    )
    bound_cols = ["fetched_at", "latest_observation", "window_start", "window_end"]
    return features.withColumn("kept", is_kept()).drop(*bound_cols)


def active_ids(features: DataFrame) -> DataFrame:
    """Return each ``requested_id`` with a kept feature. Only these stations are refreshed."""
    return features.filter("kept").select("requested_id").distinct()


def count_features(features: DataFrame) -> DataFrame:
    """Count ``kept`` features by response, station and rejection ``reason``."""
    return features.groupBy(*_RESPONSE_COLUMNS, STATION_COL, "reason").agg(
        count_if("kept").alias("kept")
    )


def classify_outcomes(feature_counts: DataFrame) -> DataFrame:
    """Return one report row per response, with the first matching outcome.

    ``feature_counts`` is the output of `count_features` with two extra columns: whether the station
    is ``known``, and the ``lookup_class`` of the requested id's station response, if any.
    """
    is_unknown_station = (col("kept") > 0) & ~col("known")
    responses = feature_counts.groupBy(*_RESPONSE_COLUMNS, "lookup_class").agg(
        F.sum("kept").alias("kept"),
        F.min("reason").alias("reason"),
        F.min(when(is_unknown_station, col(STATION_COL))).alias("stranger"),
    )

    def build_result(outcome: str, template: str, *format_args: Column | str) -> Column:
        return struct(
            lit(outcome).alias("outcome"),
            format_string(template, *format_args).alias("message"),
        )

    lookup_class = coalesce("lookup_class", lit("not_found"))
    result = (
        when(
            ~is_readable(),
            build_result("fetch_failed", "observations: %s", "fetch_class"),
        )
        .when(col("kept") == 0, build_result("empty", "nothing new"))
        .when(
            lookup_class != "ok",
            build_result("station_fetch_failed", "station: %s", lookup_class),
        )
        .when(
            isnotnull("reason"),
            build_result("invalid_feature", "feature: %s", "reason"),
        )
        .when(
            isnotnull("stranger"),
            build_result("unknown_station", "no station '%s'", "stranger"),
        )
        .otherwise(build_result("loaded", "%d rows upserted", "kept"))
    )
    rows_upserted = when(col("verdict.outcome") == "loaded", col("kept")).otherwise(0)
    return responses.withColumn("verdict", result).select(
        "response_id",
        "requested_id",
        "load_mode",
        "verdict.outcome",
        rows_upserted.alias("rows_upserted"),
        "verdict.message",
    )


def loaded_readings(features: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the kept features of loaded responses, deduplicated by reading key.

    For each key, the last feature of the latest response is retained. Every response must have a
    validation result, and ``features`` is scanned twice. Only features of responses that may have
    failed are shuffled for the join with ``validation_results``.
    """
    loaded_ids = validation_results.filter(col("outcome") == "loaded").select(
        "response_id"
    )
    failures = validation_results.filter(~col("outcome").isin(NON_ERROR_OUTCOMES))
    kept_features = features.filter("kept").select(
        *READING_KEY, *MEASURES, *RESPONSE_ORDER
    )
    possibly_failed, valid_rows = split_by_candidate_keys(
        kept_features, failures, "response_id"
    )
    readings = valid_rows.unionByName(
        join_lookup(possibly_failed, loaded_ids, "response_id", how="left_semi")
    )
    return get_latest_by_key(readings, READING_KEY, RESPONSE_ORDER)


def failed_responses(responses: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the raw failed responses with their failure reason, ready for replay."""
    failures = validation_results.filter(~col("outcome").isin(NON_ERROR_OUTCOMES))
    reasons = failures.select("response_id", col("outcome").alias("reason"), "message")
    return prefilter_by_keys(responses, reasons, "response_id").join(
        reasons, "response_id"
    )
