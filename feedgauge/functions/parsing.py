"""Strict parsing of raw input strings. Spark's built-in casts accept whitespace, fractions and partial timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, when
from pyspark.sql.types import DataType

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional minus sign; return null for any other input or on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; return null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def extract_json_string(variant: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
