"""Join, deduplication and aggregation helpers for tables with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    log1p,
    max_by,
    pmod,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

# Maximum number of 64-bit words in a Bloom filter. It stays selective up to 20 million keys.
_BLOOM_FILTER_WORDS = 1 << 21
# Relative growth in width between consecutive buckets used to compute exact percentiles.
_BUCKET_GROWTH_RATE = 1 / 256


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest version for each key, preserving null values.

    Partial aggregation means that each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols))
    return (
        df.groupBy(*key_cols).agg(latest.alias("winner")).select(*key_cols, "winner.*")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, *key_cols: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table whose keys are unique and non-null.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed
    partitions. Skew join handling requires both sides to be read directly from a shuffle, which
    is not the case for a lookup just aggregated on the join key. Null-safe equality hashes
    differently, so it always forces a separate shuffle of the lookup.
    """
    aliases = {name: f"_lookup_{name}" for name in key_cols}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(aliases[name])) for name in key_cols)
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_matching_keys(
    df: DataFrame, lookup: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in a lookup table with unique keys."""
    lookup_keys = lookup.select(key_col, lit(True).alias(flag_col))
    return join_lookup(df, lookup_keys, key_col).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def prefilter_by_keys(
    df: DataFrame, filter_keys: DataFrame, *key_cols: str
) -> DataFrame:
    """Return rows whose key is in ``filter_keys``, plus a few false positives, without shuffling ``df``.

    Use this before a selective join that would otherwise shuffle many wide rows. It builds a
    Bloom filter that sets three bits in a single word per key, and whose size is bounded regardless
    of the number of keys. The key columns must have the same types on both sides.
    """
    return split_by_candidate_keys(df, filter_keys, *key_cols)[0]


def split_by_candidate_keys(
    df: DataFrame, filter_keys: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see `prefilter_by_keys`) and definite non-matches."""
    key_hash = xxhash64(*key_cols)
    word_index = pmod(shiftright(key_hash, 18), _BLOOM_FILTER_WORDS)
    one = lit(1).cast("long")
    bit_offsets = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in (0, 6, 12)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, offset) for offset in bit_offsets
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = filter_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    bloom_filter = broadcast(bloom_filter)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def count_differences(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Count the column pairs that differ, using null-safe equality."""
    return reduce(add, ((~old.eqNullSafe(new)).cast("int") for old, new in pairs))


def with_percentiles(
    histogram: DataFrame, group: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Add exact per-group percentiles to a histogram with a ``count`` column.

    Uses the nearest-rank method: percentile p of n values has rank ceil(p * n / 100), so 50 is the
    lower median. A single task sorts each group's distinct values; for high-cardinality values,
    use `compute_percentiles`.
    """
    group_window = Window.partitionBy(*group).orderBy(value)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_counts = histogram.withColumns(
        {
            "_place": F.sum("count").over(cumulative_window),
            "_total": F.sum("count").over(group_window),
        }
    )
    candidates = {
        name: when(col("_place") * 100 >= col("_total") * percentile, col(value))
        for name, percentile in percentiles.items()
    }
    percentile_cols = {
        name: F.min(candidate).over(group_window)
        for name, candidate in candidates.items()
    }
    return with_counts.withColumns(percentile_cols).drop("_place", "_total")


def compute_percentiles(
    histogram: DataFrame, group: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute the same percentiles as `with_percentiles`, one row per group, at any cardinality.

    Values are first counted in a few thousand logarithmic buckets. Only the buckets that
    contain a target rank are then sorted. ``histogram`` is read twice.
    """
    log_bucket = signum(value) * floor(log1p(F.abs(value)) / _BUCKET_GROWTH_RATE)
    bucketed = histogram.withColumn("_range", log_bucket.cast("int"))
    count = col("count")
    group_window = Window.partitionBy(*group)
    bucket_counts = bucketed.groupBy(*group, "_range").agg(F.sum(count).alias("count"))
    bucket_counts = bucket_counts.withColumns(
        {
            "_before": F.sum(count).over(group_window.orderBy("_range")) - count,
            "_total": F.sum(count).over(group_window),
        }
    )

    def reaches_percentile(rank_in_bucket: Column | int, percentile: int) -> Column:
        return (col("_before") + rank_in_bucket) * 100 >= col("_total") * percentile

    contains_percentile = reduce(
        or_,
        (
            reaches_percentile(count, p) & ~reaches_percentile(0, p)
            for p in percentiles.values()
        ),
    )
    candidates = join_lookup(
        bucketed,
        bucket_counts.filter(contains_percentile).drop("count"),
        *group,
        "_range",
        how="inner",
    )
    rank_in_bucket = F.sum(count).over(
        Window.partitionBy(*group, "_range").orderBy(value)
    )
    percentile_cols = (
        F.min(when(reaches_percentile(col("_within"), percentile), col(value))).alias(
            name
        )
        for name, percentile in percentiles.items()
    )
    return (
        candidates.withColumn("_within", rank_in_bucket)
        .groupBy(*group)
        .agg(*percentile_cols)
    )
