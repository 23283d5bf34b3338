"""Expressions on landed responses, which have ``http_status``, ``fetch_error`` and ``body``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

from windvane.functions.variants import parse_document

NOT_FOUND = 404
UNAVAILABLE = 503

# The ``fetch_error`` value for a response whose oversized body was discarded.
TOO_LARGE = "too large"


def is_successful() -> Column:
    """Return whether the service responded with a 2xx status. Never null."""
    return col("http_status").isNotNull() & col("http_status").between(200, 299)


def parse_body() -> Column:
    """Parse the body of a successful response. Return null otherwise."""
    return when(is_successful(), parse_document(col("body")))


def fetch_class(body_is_valid: Column) -> Column:
    """Classify a fetch as 'ok' or as the first matching failure type."""
    status = col("http_status")
    return (
        when(status.isNull(), "unreachable")
        .when(status == NOT_FOUND, "not_found")
        .when(status == UNAVAILABLE, "unavailable")
        .when(~is_successful(), "http_error")
        .when(body_is_valid, "ok")
        .when(col("fetch_error") == TOO_LARGE, "too_large")
        .otherwise("bad_body")
    )


def is_readable() -> Column:
    """Return whether a response's ``fetch_class`` indicates a usable body."""
    return col("fetch_class") == "ok"


def station_id_from_url(url: Column) -> Column:
    """Return a URL's last path segment, or a bare id unchanged. Null for null or empty input."""
    return when(url != "", substring_index(url, "/", -1))
