"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from windvane.session import generate_workspace_path, get_shuffle_partitions


def pin(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared workspace so it survives executor loss.

    Unlike a checkpoint, the result supports column pruning and gives Spark size statistics.
    """
    path = generate_workspace_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitise_text(text: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(*content_cols: Column | str) -> Column:
    """Build a document key from ``doc_id`` and a content hash, as ids may be null or duplicated.

    The key is a struct, so joins on it match null ids and distribute them across tasks.
    """
    return struct(col("doc_id"), xxhash64(*content_cols).alias("content"))


def group_path(*levels: Column | str) -> Column:
    """Build a null-safe array key for a row's path in a group hierarchy."""
    return array(
        *((col(c) if isinstance(c, str) else c).cast("string") for c in levels)
    )


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the original columns in a ``row`` struct and add ``columns``, avoiding name clashes."""
    return df.select(
        struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_rows``, selecting the original columns followed by ``extra_cols``."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def anti_join(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose join key is not in the ``key`` column of ``excluded_keys``."""
    return unpack_rows(
        pack_rows(df, key=key).join(excluded_keys.select("key"), "key", "left_anti")
    )


def with_start_offset(
    df: DataFrame, group_cols: Sequence[str], amount: Column, *tiebreakers: str
) -> DataFrame:
    """Add ``start``, the exclusive running total of ``amount`` per group, ordered by ``draw``.

    ``draw`` is a 64-bit hash, so its leading bits split a group of any size into even buckets.
    Tasks sum within buckets, and only bucket totals are combined. Group columns must not be null.
    """
    bucket_bits = (2 * get_shuffle_partitions(df.sparkSession)).bit_length()
    bucketed = df.withColumn("slice", shiftright("draw", 64 - bucket_bits))
    keys = [*group_cols, "slice"]
    totals = bucketed.groupBy(*keys).agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - col("total")
    bucket_window = Window.partitionBy(*keys).orderBy("draw", *tiebreakers)
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        bucketed.withColumn("start", F.sum(amount).over(bucket_window) - amount)
        .join(totals.select(*keys, offset.alias("earlier")), keys)
        .withColumn("start", col("start") + col("earlier"))
        .drop("slice", "earlier")
    )
