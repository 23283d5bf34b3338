"""Tests that sliced scans match standard window functions and split hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, least, lit
from pyspark.sql.types import LongType, StringType

from tests.builders import make_df, values
from windvane.operators.keyed import with_percentiles
from windvane.operators.ordered import Previous, Running, Series, build_hot_key_filter
from windvane.schemas import STATION_COL, build_struct_type
from windvane.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with skewed keys, null values and gaps that leave slices empty."""
    rng = random.Random(5)
    records = [
        {"key": key, "place": position, "value": rng.choice([None, *range(-3, 4)])}
        for key, row_count in {
            "busy": 300,
            "also busy": 40,
            "quiet": 10,
            "single": 1,
        }.items()
        for position in rng.sample(range(-500, 500), row_count)
    ]
    schema = build_struct_type(key=StringType(), place=LongType(), value=LongType())
    return make_df(spark, schema, records).repartition(4)


@pytest.mark.parametrize("widths", [[], [1], [7], [10_000], [100, 5], [250, 50, 2]])
def test_scan_matches_window_functions_for_any_slice_widths(rows, widths):
    slices = [floor(col("place") / width) for width in widths]
    value = col("value")
    actual_df = Series(
        ["key"], ["place"], slices, build_hot_key_filter(rows, col("key"))
    ).scan(
        rows,
        before=Previous(value),
        total=Running(F.sum, value),
        highest_before=Running(F.max, value, with_current=False),
        total_after=Running(F.sum, value, with_current=False, backwards=True),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = rows.withColumns(
        {
            "before": lag(value).over(window),
            "total": F.sum(value).over(window),
            "highest_before": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "total_after": F.sum(value).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert values(actual_df) == values(expected_df)


def test_hot_key_filter_matches_only_high_volume_keys(rows):
    hot_keys_df = (
        rows.filter(build_hot_key_filter(rows, col("key"))).select("key").distinct()
    )
    assert values(hot_keys_df) == [("also busy",), ("busy",)]
    assert build_hot_key_filter(rows.filter("key = 'quiet'"), col("key")) is None


def test_hot_key_filter_matches_only_outliers_among_many_high_volume_keys(spark):
    keys_df = spark.range(6000).select(
        least(floor(col("id") / 40), lit(100)).alias("key")
    )
    assert values(
        keys_df.filter(build_hot_key_filter(keys_df, col("key"))).distinct()
    ) == [(100,)]


def test_slice_size_decreases_with_more_shuffle_partitions(spark, medium, settings):
    readings_df = Snapshot(spark, medium).readings()
    hot_station_id, row_count = (
        readings_df.groupBy(STATION_COL).count().orderBy(desc("count")).first()
    )

    def get_max_slice_size() -> int:
        slice_cols = Series.by_station(readings_df).slice_labels().values()
        slice_counts_df = (
            readings_df.filter(col(STATION_COL) == hot_station_id)
            .groupBy(*slice_cols)
            .count()
        )
        return slice_counts_df.agg(F.max("count")).first()[0]

    baseline_slice_size = get_max_slice_size()
    with settings({"spark.sql.shuffle.partitions": "500"}):
        assert get_max_slice_size() < baseline_slice_size < row_count / 100


def test_percentiles_use_nearest_rank(spark):
    counts = {"even": {1: 10, 2: 9, 3: 1}, "odd": {5: 1, 6: 2}, "one": {9: 1}}
    bins = [
        (key, *value_count) for key in counts for value_count in counts[key].items()
    ]
    histogram_df = spark.createDataFrame(bins, "key string, value long, count long")
    percentiles_df = with_percentiles(
        histogram_df, ["key"], "value", median=50, p95=95, p96=96
    )
    assert values(percentiles_df.drop("value", "count").distinct()) == [
        ("even", 1, 2, 3),
        ("odd", 6, 6, 6),
        ("one", 9, 9, 9),
    ]
