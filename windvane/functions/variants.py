"""Strict JSON parsing with Spark's VARIANT type.

``from_json`` is too permissive for validation: it coerces the number 7 to the string "7", accepts
single quotes, and cannot distinguish a missing field from one of the wrong type. A variant
preserves the JSON type of every value.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from windvane.functions.rounding import is_finite

# Generated randomly per process so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex


def parse_document(text: Column) -> Column:
    """Parse text that is exactly one JSON value; null otherwise. Read the result with `content`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array and accepted only if the second element is the end sentinel.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def is_single_value(array: Column) -> Column:
        return try_variant_get(array, "$[1]", "string") == _END_SENTINEL

    # An array filter references the expression once; a conditional would parse the text twice.
    return get(F.filter(F.array(wrapped), is_single_value), 0)


def content(document: Column, path: str = "", schema: str = "variant") -> Column:
    """Extract a path like ``.a.b[0]`` from a parsed document. Null unless it fits ``schema``."""
    return try_variant_get(document, f"$[0]{path}", schema)


def is_object(document: Column) -> Column:
    """Return whether a parsed document is a JSON object. Only objects can be cast to structs."""
    return content(document, schema="struct<any_member: int>").isNotNull()


def is_present(value: Column) -> Column:
    """Return whether a variant is neither missing nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a variant as a double if it is a finite JSON number, otherwise null."""
    number = value.try_cast("double")
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN") & is_finite(number), number
    )
