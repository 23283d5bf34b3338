"""Ingestion audits: overwritten values, missed readings and fetch failures."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    nullif,
    struct,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from windvane.functions import variants
from windvane.functions.clock import (
    SECOND,
    floor_div,
    timestamp_lit,
    micros_between,
    add_micros,
    utc_hour,
)
from windvane.functions.generators import explode_cases
from windvane.operators import features, periods
from windvane.operators.batches import DELIVERY_ORDER, compare_with_stored, has_key
from windvane.operators.keyed import join_lookup, compute_percentiles, prefilter_by_keys
from windvane.operators.ordered import (
    Previous,
    Running,
    Series,
    build_hot_key_filter,
    build_id_buckets,
    build_time_bucket,
)
from windvane.operators.stations import flatten_stations, get_readable_stations
from windvane.operators.worklist import CURSOR_STEP, compute_high_water_marks
from windvane.schemas import (
    MEASURE_SOURCE_FIELDS,
    MEASURES,
    READING_KEY,
    STATION_COL,
    TIMESTAMP_COL,
)
from windvane.session import checkpoint


def check_cursor_health(
    stations: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    stale_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each station's load cursor and its state: current, stale, blocked or never loaded.

    A future-dated reading blocks a station, as its next fetch window would start after it ends.
    """
    now = timestamp_lit(as_of)
    latest = col("latest_observation")
    cursors = readings.groupBy(STATION_COL).agg(
        F.max(TIMESTAMP_COL).alias("latest_observation"),
        count_if(col(TIMESTAMP_COL) > now).alias("future_rows"),
        F.max(when(col(TIMESTAMP_COL) <= now, col(TIMESTAMP_COL))).alias(
            "last_past_observation"
        ),
    )
    state = (
        when(latest.isNull(), "never_loaded")
        .when(latest > now, "blocked")
        .when(
            micros_between(latest, now) > stale_after // timedelta(microseconds=1),
            "stale",
        )
        .otherwise("current")
    )
    return stations.join(cursors, STATION_COL, "left").select(
        STATION_COL,
        latest,
        state.alias("cursor_state"),
        zeroifnull("future_rows").alias("future_rows"),
        "last_past_observation",
    )


def find_missed_readings(documents: DataFrame, readings: DataFrame) -> DataFrame:
    """Find readings behind their station's cursor that are missing or stored with different values.

    Stored measures are read only for the documents' dates, and are prefiltered so that only likely
    matches are shuffled.
    """
    latest = checkpoint(
        features.get_latest_document_readings(features.flatten_documents(documents))
    )
    stored = prefilter_by_keys(
        periods.filter_by_days(readings, periods.collect_epoch_days(latest)),
        latest,
        *READING_KEY,
    )
    behind_cursor = join_lookup(
        latest, compute_high_water_marks(readings), STATION_COL, how="inner"
    ).filter(col(TIMESTAMP_COL) < add_micros("latest_observation", CURSOR_STEP))
    changed_count = col("changed_measures")
    return (
        compare_with_stored(behind_cursor, stored)
        .filter(changed_count.isNull() | (changed_count > 0))
        .withColumn(
            "finding", when(changed_count.isNull(), "missing").otherwise("changed")
        )
        .select(*READING_KEY, "finding", "document_id", changed_count)
    )


def find_revisions(batches: DataFrame) -> DataFrame:
    """Find values that a later delivery of the same reading changed, set to null or populated."""
    versions = batches.filter(has_key()).select(
        *DELIVERY_ORDER, *READING_KEY, *MEASURES
    )
    buckets = [
        *build_id_buckets("load_seq"),
        struct("load_seq", *build_id_buckets("pos")),
    ]
    hot_key_filter = build_hot_key_filter(versions, xxhash64(*READING_KEY))
    if hot_key_filter is not None:
        # Exact duplicates never produce a revision, but many of them would skew a single bucket.
        versions = versions.distinct()
    series = Series(READING_KEY, DELIVERY_ORDER, buckets, hot_key_filter)
    with_previous = series.scan(versions, before=Previous(struct(*MEASURES)))
    measure_cases = {
        name: {"old_value": col("before")[name], "new_value": col(name)}
        for name in MEASURES
    }
    return (
        with_previous.filter(col("before") != struct(*MEASURES))
        .select(*DELIVERY_ORDER, *READING_KEY, explode_cases("measure", measure_cases))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(*DELIVERY_ORDER, "measure", *READING_KEY, "old_value", "new_value")
    )


def summarise_arrival_delays(batches: DataFrame) -> DataFrame:
    """Summarise first-arrival delays and count out-of-order readings for each station."""
    keyed_rows = batches.filter(has_key())
    first_deliveries = (
        keyed_rows.groupBy(*READING_KEY)
        .agg(F.min(struct(*DELIVERY_ORDER, "received_at")).alias("first"))
        .select(*READING_KEY, "first.load_seq", "first.received_at")
    )
    # Rows are sorted by timestamp within a batch, so only earlier batches can make one out of order.
    buckets = [
        *build_id_buckets("load_seq"),
        struct("load_seq", build_time_bucket(batches.sparkSession)),
    ]
    series = Series(
        [STATION_COL],
        ["load_seq", TIMESTAMP_COL],
        buckets,
        build_hot_key_filter(keyed_rows, col(STATION_COL)),
    )
    histogram = checkpoint(
        series.scan(first_deliveries, newest=Running(F.max, col(TIMESTAMP_COL)))
        .groupBy(
            STATION_COL,
            floor_div(micros_between(TIMESTAMP_COL, "received_at"), SECOND).alias(
                "delay"
            ),
        )
        .agg(
            count("*").alias("count"),
            count_if(col("newest") > col(TIMESTAMP_COL)).alias("behind"),
        )
    )
    totals = histogram.groupBy(STATION_COL).agg(
        F.sum("count").alias("readings"),
        F.max("delay").alias("max_delay_seconds"),
        F.sum("behind").alias("out_of_order_readings"),
    )
    percentiles = {"median_delay_seconds": 50, "p95_delay_seconds": 95}
    return totals.join(
        compute_percentiles(histogram, [STATION_COL], "delay", **percentiles),
        STATION_COL,
    ).select(
        STATION_COL,
        "readings",
        *percentiles,
        "max_delay_seconds",
        "out_of_order_readings",
    )


def _valid_features(responses: DataFrame) -> DataFrame:
    return features.to_readings(features.explode_response_features(responses)).filter(
        features.is_valid()
    )


def find_id_mismatches(
    observation_responses: DataFrame, station_responses: DataFrame
) -> DataFrame:
    """Find requested/reported id pairs that disagree with each other or with the canonical id.

    The cursor is looked up by the requested id, readings are stored under the reported id,
    and the station is stored under the canonical id.
    """
    reported_ids = (
        _valid_features(observation_responses)
        .groupBy("requested_id", col(STATION_COL).alias("reported_id"))
        .agg(count("*").alias("feature_count"))
    )
    canonical_ids = (
        get_readable_stations(station_responses)
        .groupBy("requested_id")
        .agg(max_by(STATION_COL, "response_id").alias("canonical_id"))
    )
    breaks_cursor = col("reported_id") != col("requested_id")
    breaks_reference = coalesce(col("reported_id") != col("canonical_id"), lit(False))
    return (
        join_lookup(reported_ids, canonical_ids, "requested_id")
        .filter(breaks_cursor | breaks_reference)
        .select(
            "requested_id",
            "reported_id",
            "canonical_id",
            breaks_cursor.alias("breaks_cursor"),
            breaks_reference.alias("breaks_reference"),
            "feature_count",
        )
    )


def count_fetch_classes_by_hour(
    observation_responses: DataFrame, station_responses: DataFrame
) -> DataFrame:
    """Count responses and distinct ids by endpoint, UTC hour and fetch class."""

    def select_fetch_classes(classified: DataFrame, endpoint: str) -> DataFrame:
        return classified.select(
            lit(endpoint).alias("endpoint"),
            utc_hour("fetched_at").alias("hour_start"),
            "fetch_class",
            "requested_id",
        )

    return (
        select_fetch_classes(
            features.parse_responses(observation_responses), "observations"
        )
        .unionByName(
            select_fetch_classes(flatten_stations(station_responses), "station")
        )
        .groupBy("endpoint", "hour_start", "fetch_class")
        .agg(
            count("*").alias("response_count"),
            count_distinct("requested_id").alias("id_count"),
        )
    )


def summarise_units_and_flags(responses: DataFrame) -> DataFrame:
    """Summarise each station's unit codes and quality flags, which ingestion ignores."""
    measure_cases = {
        measure: {
            "value": col(measure),
            "labels": try_variant_get(
                "feature",
                f"$.properties.{field}",
                "struct<unitCode: variant, qualityControl: variant>",
            ),
        }
        for measure, field in MEASURE_SOURCE_FIELDS.items()
    }
    unit, flag = (
        coalesce(variants.as_text(col("labels")[name]), lit(""))
        for name in ("unitCode", "qualityControl")
    )
    counts = (
        _valid_features(responses)
        .select(STATION_COL, explode_cases("measure", measure_cases))
        .filter(col("value").isNotNull())
        .groupBy(
            STATION_COL, "measure", unit.alias("unit_code"), flag.alias("quality_flag")
        )
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    sensor_window = Window.partitionBy(STATION_COL, "measure")
    unit_or_null = nullif("unit_code", lit(""))
    has_consistent_unit = (
        F.min(unit_or_null)
        .over(sensor_window)
        .eqNullSafe(F.max(unit_or_null).over(sensor_window))
    )
    return counts.withColumn("mixed_units", ~has_consistent_unit)
