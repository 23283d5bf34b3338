"""Tests comparing column expressions with Python's arithmetic, datetime and JSON behavior."""

import math
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tests.builders import utc_datetime, make_df, values
from windvane.functions import clock, rounding, variants
from windvane.functions.responses import station_id_from_url
from windvane.schemas import build_struct_type

few_large_examples = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def apply(spark, column_fn, inputs, data_type=StringType()) -> list:
    """Apply a column function to each input and return the results in input order."""
    rows = [{"place": index, "given": value} for index, value in enumerate(inputs)]
    input_df = make_df(
        spark, build_struct_type(place=LongType(), given=data_type), rows
    )
    result_df = input_df.select("place", column_fn(F.col("given")).alias("result"))
    return [result for _, result in values(result_df)]


def test_round_measure_matches_python_on_near_ties(spark):
    numbers = [
        base + step / 1000 for base in (0, 101_325) for step in range(-20_000, 20_000)
    ]
    expected = [round(x, 2) for x in numbers]
    assert apply(spark, rounding.round_measure, numbers, DoubleType()) == expected


@few_large_examples
@given(st.lists(st.floats(), min_size=100))
@example(
    [
        2.675,
        2.665,
        0.125,
        0.375,
        0.005,
        1e300,
        2**53 + 2.0,
        1e14 + 0.125,
        math.inf,
        math.nan,
    ]
)
def test_round_measure_matches_python_and_returns_null_for_non_finite_values(
    spark, numbers
):
    expected = [round(x, 2) if math.isfinite(x) else None for x in numbers]
    assert apply(spark, rounding.round_measure, numbers, DoubleType()) == expected


@few_large_examples
@given(
    st.lists(
        st.lists(st.integers(-(10**7), 10**7), min_size=1, max_size=4), min_size=50
    )
)
@example([[100, 101], [-100, -101], [28, 29], [114, 115]])
def test_means_are_exact_and_round_half_away_from_zero(spark, groups):
    rows = [
        {"group": i, "value": x / 100} for i, group in enumerate(groups) for x in group
    ]
    df = make_df(spark, build_struct_type(group=LongType(), value=DoubleType()), rows)
    means_df = df.groupBy("group").agg(rounding.exact_mean("value").alias("mean"))
    exact_means = (Decimal(sum(group)) / len(group) / 100 for group in groups)
    expected = [
        float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in exact_means
    ]
    assert values(means_df) == list(enumerate(expected))


def test_exact_mean_handles_very_large_values(spark):
    df = make_df(
        spark, build_struct_type(value=DoubleType()), [{"value": 9e36}, {"value": 1.0}]
    )
    assert df.agg(rounding.exact_mean("value")).first()[0] == pytest.approx(4.5e36)


@few_large_examples
@given(
    st.lists(st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)), min_size=50),
    st.integers(-1439, 1439),
)
@example(
    [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2024, 3, 10, 2, 30)], -1200
)
@example([datetime(2024, 2, 29)], 1439)
def test_timestamp_parsing_formatting_and_utc_date_match_python(
    spark, naive_times, offset_minutes
):
    tz = timezone(timedelta(minutes=offset_minutes))
    local_times = [ts.replace(tzinfo=tz) for ts in naive_times]
    utc_times = [ts.astimezone(UTC) for ts in local_times]
    assert (
        apply(spark, clock.parse_instant, [ts.isoformat() for ts in local_times])
        == utc_times
    )
    assert apply(spark, clock.format_instant, utc_times, TimestampType()) == [
        ts.isoformat() for ts in utc_times
    ]
    assert apply(spark, clock.utc_date, utc_times, TimestampType()) == [
        ts.date() for ts in utc_times
    ]


def test_parse_instant_requires_full_iso_timestamp_with_offset(spark):
    invalid_timestamps = [
        "2024",
        "2024-03-12",
        "2024-03-12T10:00:00",
        "2024-03-12T10:00Z",
        "2023-02-29T00:00:00Z",
        "2024-03-12T23:59:60Z",
        "2024-03-12T10:00:00+24:00",
        "2024-03-12T10:00:00+0500",
        "0000-01-01T00:00:00Z",
        " 2024-03-12T10:00:00Z",
        "now",
        None,
    ]
    assert set(apply(spark, clock.parse_instant, invalid_timestamps)) == {None}


@pytest.mark.parametrize(
    ("now", "monday"),
    [
        (utc_datetime("03-13"), utc_datetime("03-04")),
        (utc_datetime("03-11"), utc_datetime("03-04")),
        (utc_datetime("03-10 23:59:59.999999"), utc_datetime("02-26")),
        (datetime.fromisoformat("2024-03-10T20:00-05:00"), utc_datetime("03-04")),
        (datetime(2024, 3, 11), utc_datetime("03-04")),
    ],
)
def test_last_full_week_ends_on_monday_midnight_utc(now, monday):
    assert clock.last_full_week(now) == (monday, monday + timedelta(days=7))


def test_station_id_from_url_returns_last_path_segment(spark):
    cases = {
        "s/KXYZ": "KXYZ",
        "003AB": "003AB",
        "s/a b ": "a b ",
        "s/": "",
        "": None,
        None: None,
    }
    assert apply(spark, station_id_from_url, cases) == list(cases.values())


def test_parse_document_requires_exactly_one_json_value(spark):
    # The malformed documents are synthetic test data.
    valid_objects = ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}', '{"any_member": "text"}']
    non_objects = [
        "",
        "[]",
        "null",
        '"{}"',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": 1',
        '{"a": NaN}',
    ]

    def is_object(json_col):
        return variants.is_object(variants.parse_document(json_col))

    assert set(apply(spark, is_object, valid_objects)) == {True}
    assert set(apply(spark, is_object, [*non_objects, None])) == {False}


def test_variant_extraction_does_not_coerce_between_numbers_and_strings(spark):
    json_strings = ["12.5", '"12.5"', "7", "1E2", "1e999", "true", "null", "[1]", '""']

    def extract_with(extractor):
        return apply(
            spark,
            lambda col: extractor(variants.content(variants.parse_document(col))),
            json_strings,
        )

    assert extract_with(variants.as_number) == [
        12.5,
        None,
        7.0,
        100.0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert extract_with(variants.as_text) == [
        None,
        "12.5",
        None,
        None,
        None,
        None,
        None,
        None,
        "",
    ]
