"""Advance each station's cursor across multiple responses within a micro-batch.

The readings a response loads depend on the cursor, which in turn depends on what earlier responses
loaded, so in principle responses must be processed sequentially. In practice, running maxima
determine for nearly every response whether it advances the cursor to its latest reading. A response
is ambiguous only if readings are less than a second apart or it references an unknown station. Only
those responses are processed sequentially, using three timestamps each, and the sequential state
resets after every definite advance.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from windvane.operators.keyed import join_lookup
from windvane.operators.ordered import (
    Running,
    Series,
    build_hot_key_filter,
    build_id_buckets,
)
from windvane.operators.worklist import CURSOR_STEP, FIRST_LOAD_LOOKBACK
from windvane.session import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _classify_cursor_moves(candidates_df: DataFrame, series: Series) -> DataFrame:
    """Add the ``moves`` flag (null if ambiguous) and ``last_sure``, the last definite cursor.

    The cursor never exceeds the latest reading seen so far. After a response that is guaranteed
    not to fail, the cursor is less than ``CURSOR_STEP`` behind that response's latest reading.
    """
    own_ts = col("own")
    unknown_ts = col("stranger")
    stored_cursor = col("stored")
    initial_start = coalesce(
        stored_cursor + CURSOR_STEP, col("fetched") - FIRST_LOAD_LOOKBACK
    )
    is_safe = unknown_ts.isNull() & (own_ts >= initial_start)
    bounds_df = series.scan(
        candidates_df,
        newest=Running(F.max, own_ts, with_current=False),
        newest_safe=Running(F.max, when(is_safe, own_ts), with_current=False),
    )
    cannot_advance = own_ts.isNull() | (
        own_ts <= greatest("newest_safe", stored_cursor, unknown_ts)
    )
    must_advance = is_safe & (
        isnull("newest") | (own_ts >= col("newest") + CURSOR_STEP)
    )
    classified_df = bounds_df.withColumn(
        "moves", when(cannot_advance, False).when(must_advance, True)
    )
    definite_cursor = greatest(stored_cursor, when(col("moves"), own_ts))
    return series.scan(classified_df, last_sure=Running(F.max, definite_cursor)).drop(
        "newest", "newest_safe"
    )


def _resolve_ambiguous_moves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute ``moves`` for sorted ambiguous responses, tracking only the current cursor."""
    segment_key = cursor = None
    for batch in batches:
        candidates = batch.select(
            ["requested_id", "last_sure", "fetched", "own", "stranger"]
        )
        moves = []
        for requested_id, definite_cursor, fetched_ts, own_ts, unknown_ts in zip(
            *candidates.to_pydict().values()
        ):
            if segment_key != (requested_id, definite_cursor):
                segment_key = (requested_id, definite_cursor)
                cursor = definite_cursor
            start = (
                fetched_ts - FIRST_LOAD_LOOKBACK
                if cursor is None
                else cursor + CURSOR_STEP
            )
            moves.append(own_ts >= start and (unknown_ts is None or unknown_ts < start))
            if moves[-1]:
                cursor = own_ts
        moves_index = batch.schema.get_field_index("moves")
        yield batch.set_column(moves_index, "moves", pa.array(moves, pa.bool_()))


def advance_cursors(
    candidates_df: DataFrame, high_water_marks_df: DataFrame
) -> DataFrame:
    """Return the cursor before (``latest_observation``) and after (``next_mark``) each response.

    ``candidates_df`` has ``response_id``, ``requested_id``, ``fetched_at`` and two timestamps no
    later than ``fetched_at``: ``own_latest``, the requested station's latest reading, null if the
    response fails regardless of its load window; and ``stranger_latest``, the latest reading from
    an unknown station. ``high_water_marks_df`` has the current ``latest_observation`` for each
    ``requested_id``.
    """
    is_hot_key = build_hot_key_filter(candidates_df, col("requested_id"))
    series = Series(
        ["requested_id"], ["response_id"], build_id_buckets("response_id"), is_hot_key
    )
    micros_df = join_lookup(candidates_df, high_water_marks_df, "requested_id").select(
        "response_id",
        "requested_id",
        unix_micros("fetched_at").alias("fetched"),
        unix_micros("own_latest").alias("own"),
        unix_micros("stranger_latest").alias("stranger"),
        unix_micros("latest_observation").alias("stored"),
    )
    classified_df = checkpoint(_classify_cursor_moves(micros_df, series))
    resolved_df = (
        classified_df.filter(isnull("moves"))
        .repartition("requested_id", "last_sure")
        .sortWithinPartitions("requested_id", "last_sure", "response_id")
        .mapInArrow(_resolve_ambiguous_moves, classified_df.schema)
    )
    new_cursor = when(col("moves"), col("own"))
    combined_df = classified_df.filter(isnotnull("moves")).union(resolved_df)
    return series.scan(
        combined_df, moved_to=Running(F.max, new_cursor, with_current=False)
    ).select(
        "response_id",
        "requested_id",
        timestamp_micros(greatest("stored", "moved_to")).alias("latest_observation"),
        timestamp_micros(greatest("stored", "moved_to", new_cursor)).alias("next_mark"),
    )
