"""Flatten observation documents into validated readings.

A document is a GeoJSON feature collection with one feature per reading. It arrives either as a
response body or already parsed into nested columns. Both inputs produce the same *raw
features*: ``station_url``, ``timestamp_text``, the six unrounded measures, and two validation flags
that cannot be derived from those columns. `to_readings` prepares raw features for storage.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    to_json,
    try_variant_get,
    when,
)

from windvane.functions import variants
from windvane.functions.clock import parse_instant
from windvane.functions.generators import evaluate_once
from windvane.functions.responses import fetch_class, parse_body, station_id_from_url
from windvane.functions.rounding import is_finite, round_measure
from windvane.operators.keyed import get_latest_by_key
from windvane.schemas import (
    MEASURE_SOURCE_FIELDS,
    MEASURES,
    READING_KEY,
    STATION_COL,
    TIMESTAMP_COL,
)

_RAW_COLUMNS = [
    "station_url",
    "timestamp_text",
    "timestamp_given",
    "bad_measure",
    *MEASURES,
]

# Fields read from a feature's properties. Leaf fields stay variants until their type is validated.
PROPERTIES_SCHEMA = "struct<station: variant, timestamp: variant, {}>".format(
    ", ".join(
        f"{field}: struct<value: variant>" for field in MEASURE_SOURCE_FIELDS.values()
    )
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``fetch_class`` and its ``features``, an array of variants.

    A response is readable (class 'ok') if its status is 2xx and its body is a single JSON object
    whose ``features`` field is an array, null or absent. Other responses have no features.
    """
    document = col("document")
    parsed = responses.withColumn("document", parse_body()).withColumn(
        "features", variants.content(document, ".features", "array<variant>")
    )
    has_features_field = variants.is_present(variants.content(document, ".features"))
    is_readable = col("features").isNotNull() | (
        variants.is_object(document) & ~has_features_field
    )
    return parsed.withColumn("fetch_class", fetch_class(is_readable)).drop("document")


def explode_response_features(responses: DataFrame) -> DataFrame:
    """Explode responses into raw features, each with its index ``pos`` and original ``feature``.

    A response without features keeps one row with a null ``pos``, so a single pass over the
    bodies gives the outcome of every response. A mistyped field does not affect other fields.
    """
    properties = try_variant_get("feature", "$.properties", PROPERTIES_SCHEMA)
    features = (
        parse_responses(responses)
        .select("*", posexplode_outer("features").alias("pos", "feature"))
        .drop("http_status", "fetch_error", "body", "features")
        .select("*", evaluate_once(properties=properties))
    )
    values = {
        "station_url": variants.as_text(col("properties.station")),
        "timestamp_text": variants.as_text(col("properties.timestamp")),
        "timestamp_given": variants.is_present(col("properties.timestamp")),
    } | {
        measure: variants.as_number(col(f"properties.{field}.value"))
        for measure, field in MEASURE_SOURCE_FIELDS.items()
    }
    bad_measure = reduce(
        or_, (_is_mistyped(*names) for names in MEASURE_SOURCE_FIELDS.items())
    )
    extracted = features.select("*", evaluate_once(**values))
    return extracted.select("*", evaluate_once(bad_measure=bad_measure)).drop(
        "properties"
    )


def _is_mistyped(measure: str, field: str) -> Column:
    """Return whether a field is present but not an object, or has a value that is not a finite number."""
    parsed = col(f"properties.{field}")
    raw_field = try_variant_get("feature", f"$.properties.{field}", "variant")
    has_invalid_value = col(measure).isNull() & variants.is_present(parsed["value"])
    return when(parsed.isNull(), variants.is_present(raw_field)).otherwise(
        has_invalid_value
    )


def explode_document_features(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into raw features, one row per element, including null elements."""
    properties = col("feature.properties")
    values = {
        measure: properties[field]["value"]
        for measure, field in MEASURE_SOURCE_FIELDS.items()
    }
    has_non_finite = reduce(or_, (~is_finite(value) for value in values.values()))
    exploded = documents.select(
        "document_id", posexplode("features").alias("pos", "feature")
    )
    raw_cols = evaluate_once(
        station_url=properties["station"],
        timestamp_text=properties["timestamp"],
        timestamp_given=properties["timestamp"].isNotNull(),
        bad_measure=coalesce(has_non_finite, lit(False)),
        **{measure: when(is_finite(value), value) for measure, value in values.items()},
    )
    return exploded.select("*", raw_cols)


def to_readings(raw_features: DataFrame) -> DataFrame:
    """Add the reading key columns and, for invalid features, the first rejection ``reason``."""
    key_cols = {
        STATION_COL: station_id_from_url(col("station_url")),
        TIMESTAMP_COL: parse_instant(col("timestamp_text")),
    }
    reason = (
        when(col("pos").isNull(), None)
        .when(col(STATION_COL).isNull(), "no_station")
        .when(~col("timestamp_given"), "no_timestamp")
        .when(col(TIMESTAMP_COL).isNull(), "bad_timestamp")
        .when(col("bad_measure"), "bad_measure")
    )
    return raw_features.select("*", evaluate_once(**key_cols)).withColumn(
        "reason", reason
    )


def is_valid() -> Column:
    """Return whether a row from `to_readings` is a feature that passed validation."""
    return col("pos").isNotNull() & col("reason").isNull()


def _to_storage_schema(raw_features: DataFrame) -> DataFrame:
    passthrough_cols = [
        name for name in raw_features.columns if name not in _RAW_COLUMNS
    ]
    rounded_measures = (round_measure(col(name)).alias(name) for name in MEASURES)
    return to_readings(raw_features).select(
        *passthrough_cols, *READING_KEY, *rounded_measures, "reason"
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten all response features to the storage schema, with a ``reason`` for invalid ones."""
    return _to_storage_schema(explode_response_features(responses)).drop("feature")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten each document ``feature`` to the storage schema, with a ``reason`` if it is invalid."""
    return _to_storage_schema(explode_document_features(documents))


def get_ids_with_features(responses: DataFrame) -> DataFrame:
    """Return each ``requested_id`` that has a readable response with at least one feature."""
    by_id = parse_responses(responses).groupBy("requested_id")
    max_feature_counts = by_id.agg(F.max(array_size("features")).alias("features"))
    return max_feature_counts.filter(col("features") > 0).select("requested_id")


def get_latest_document_readings(flattened: DataFrame) -> DataFrame:
    """Return the latest valid reading for each station and timestamp, by document and then position."""
    valid = flattened.filter(is_valid()).select(
        *READING_KEY, *MEASURES, "document_id", "pos"
    )
    return get_latest_by_key(valid, READING_KEY, ["document_id", "pos"])


def get_rejected_features(responses: DataFrame) -> DataFrame:
    """Return the features that failed validation, each with its rejection reason and JSON."""
    return (
        to_readings(explode_response_features(responses))
        .filter(col("reason").isNotNull())
        .select(
            "response_id",
            "pos",
            "requested_id",
            "reason",
            to_json("feature").alias("feature"),
        )
    )
