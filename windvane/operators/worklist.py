"""Resolve load requests to station ids and compute their load windows."""

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    posexplode_outer,
    transform,
    when,
)

from windvane.functions.clock import DAY, SECOND, timestamp_lit, add_micros
from windvane.functions.variants import (
    as_text,
    content,
    is_present,
    is_object,
    parse_document,
)
from windvane.operators.keyed import join_lookup
from windvane.schemas import STATION_COL, TIMESTAMP_COL

# Lookback for a station's first load, and offset from its high-water mark for incremental loads.
FIRST_LOAD_LOOKBACK = 7 * DAY
CURSOR_STEP = SECOND

REJECTED_OUTCOMES = ["bad_request", "no_default"]


def build_single_request(
    spark: SparkSession,
    as_of: datetime,
    station_ids: str | Sequence[str] | None = None,
    default_selector: str | None = None,
) -> DataFrame:
    """Build a single-row load request for one id, a list of ids, or the configured default."""
    return spark.range(1).select(
        col("id").alias("request_id"),
        timestamp_lit(as_of).alias("requested_at"),
        lit(json.dumps({"station_ids": station_ids})).alias("body"),
        lit(default_selector).cast("string").alias("default_selector"),
    )


def _parse_selector(selector: Column) -> Column:
    """Convert a JSON string or array to an array of ids; non-string elements become null."""
    elements = transform(selector.try_cast("array<variant>"), as_text)
    single_id = as_text(selector)
    return coalesce(elements, when(single_id.isNotNull(), array(single_id)))


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ``requested_id``, numbered in list order.

    Ids in the request body override the configured default, which is a JSON string, a JSON array
    or a bare id. ``outcome`` records which was used, or why the request was rejected. A request
    that resolves to no ids keeps one row, with ``list_order`` 0.
    """
    document = col("document")
    explicit_selector = col("chosen")
    parsed = requests.withColumns(
        {
            "document": parse_document(col("body")),
            "default": content(parse_document(col("default_selector"))),
        }
    ).withColumn("chosen", content(document, ".station_ids"))

    is_json_null = document.isNotNull() & ~is_present(content(document))
    has_body = (col("body") != "") & ~is_json_null
    outcome = (
        when(forall(_parse_selector(explicit_selector), isnotnull), "explicit")
        .when(
            is_present(explicit_selector) | (has_body & ~is_object(document)),
            "bad_request",
        )
        .when(col("default_selector") != "", "default")
        .otherwise("no_default")
    )
    default_ids = coalesce(
        array_compact(_parse_selector(col("default"))), array("default_selector")
    )
    ids = when(col("outcome") == "explicit", _parse_selector(explicit_selector)).when(
        col("outcome") == "default", default_ids
    )
    return (
        parsed.withColumn("outcome", outcome)
        .select(
            "*", posexplode_outer(array_distinct(ids)).alias("place", "requested_id")
        )
        .withColumn("list_order", coalesce(col("place") + 1, lit(0)))
        .select("request_id", "list_order", "requested_id", "outcome", "requested_at")
    )


def filter_named_stations(resolved_requests: DataFrame) -> DataFrame:
    """Filter the output of `resolve_requests` to rows with a non-null ``requested_id``."""
    return resolved_requests.filter(col("requested_id").isNotNull())


def filter_by_stations(
    df: DataFrame, station_ids: str | Sequence[str] | None
) -> DataFrame:
    """Filter by one or more station ids, allowing predicate pushdown. ``None`` keeps all rows."""
    if station_ids is None:
        return df
    selected_ids = [station_ids] if isinstance(station_ids, str) else list(station_ids)
    return df.filter(col(STATION_COL).isin(selected_ids))


def compute_high_water_marks(readings: DataFrame) -> DataFrame:
    """Return each station's load cursor, ``latest_observation``, even if stale or future-dated."""
    return readings.groupBy(STATION_COL).agg(
        F.max(TIMESTAMP_COL).alias("latest_observation")
    )


def with_load_window(cursors: DataFrame, end: Column) -> DataFrame:
    """Add ``load_mode`` and the inclusive bounds of the load window.

    The window starts one second after ``latest_observation``, or seven days before ``end`` if
    ``latest_observation`` is null.
    """
    is_first_load = col("latest_observation").isNull()
    start = when(is_first_load, add_micros(end, -FIRST_LOAD_LOOKBACK))
    return cursors.withColumns(
        {
            "load_mode": when(is_first_load, "first").otherwise("incremental"),
            "window_start": start.otherwise(
                add_micros("latest_observation", CURSOR_STEP)
            ),
            "window_end": end,
        }
    )


def plan_windows(
    worklist: DataFrame, high_water_marks: DataFrame, end: Column
) -> DataFrame:
    """Join each ``requested_id`` to its high-water mark and add its next load window."""
    cursors = high_water_marks.withColumnRenamed(STATION_COL, "requested_id")
    return with_load_window(join_lookup(worklist, cursors, "requested_id"), end)
