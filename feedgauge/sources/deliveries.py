"""Parsers for delivered export files: JSON lines for the feed, tab-separated text for messages.

Files are read as plain text and parsed here, because Spark's JSON and CSV readers coerce or skip invalid
records, whereas a load must account for every line. Each line gets the first ``verdict`` that applies:

========= ===========================================================
header    The line contains the column names (message files only).
malformed It is not one JSON object, or does not have seven fields.
bad_user  The user id is missing or not a 64-bit integer.
bad_time  The time is missing or not a valid ``yyyy-MM-dd HH:mm:ss``.
bad_field Another field is neither null nor of its column's type.
ok        It is loaded. On all other lines the event columns are null.
========= ===========================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    get,
    is_variant_null,
    lit,
    nullif,
    size,
    split,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

from feedgauge.functions.parsing import (
    extract_json_string,
    parse_strict_integer,
    parse_strict_timestamp,
)
from feedgauge.sources.schemas import (
    FEED,
    FEED_EVENT_COLUMNS,
    MESSAGE_EVENT_COLUMNS,
    MESSAGES,
)

# Maps our column names to the exporting system's field names, including its misspelling.
EXPORT_NAMES = {"event_time": "time", "receiver_id": "reciever_id"}

# String fields are read as variants, because a string column would also accept numbers, arrays and objects.
_ENVELOPE_SCHEMA = """
    items array<struct<
        user_id: long, post_id: long, action: variant, time: string, os: variant, gender: int, age: int,
        source: variant, exp_group: int, seal: string
    >>,
    fault string
"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

_MESSAGE_HEADER = "\t".join(
    EXPORT_NAMES.get(name, name) for name in MESSAGE_EVENT_COLUMNS
)
_NULL_FIELD = r"\N"


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding ``verdict`` and the feed columns. Missing keys are null; unknown keys are ignored."""
    line = coalesce("line_text", lit(""))
    # JSON parsers stop after the first value. To detect trailing text, wrap the line in an array between two
    # sentinels derived from its hash. They keep their positions only if the line is exactly one value.
    line_hash = xxhash64(line).cast("string")
    sentinel = concat(lit('{"seal":"'), line_hash, lit('"}'))
    envelope = concat(
        lit('{"items":['), concat_ws(",", sentinel, line, sentinel), lit("]}")
    )
    json_df = lines.withColumn(
        "json", from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)
    )

    raw_fields = {
        name: get("json.items", 1)[EXPORT_NAMES.get(name, name)]
        for name in FEED_EVENT_COLUMNS
    }
    string_fields = {
        name: extract_json_string(raw_fields[name])
        for name in FEED_EVENT_COLUMNS
        if FEED[name].dataType == StringType()
    }
    parsed_df = json_df.withColumns(
        {
            **raw_fields,
            **string_fields,
            "event_time": parse_strict_timestamp(raw_fields["event_time"]),
        }
    )
    type_errors = [
        raw_fields[name].isNotNull()
        & ~is_variant_null(raw_fields[name])
        & col(name).isNull()
        for name in string_fields
    ]

    # Reparse only the corrupt records, without field types, to distinguish syntax errors from type errors.
    is_corrupt = col("json.fault").isNotNull()
    untyped_items = try_variant_get(
        try_parse_json(envelope), "$.items", "array<struct<seal: string>>"
    )
    is_well_formed = when(
        is_corrupt, _sentinels_match(untyped_items, line_hash)
    ).otherwise(_sentinels_match(col("json.items"), line_hash))
    return _apply_validation(
        parsed_df,
        lines.columns,
        FEED_EVENT_COLUMNS,
        when(~is_well_formed, "malformed"),
        [is_corrupt, *type_errors],
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines, adding ``verdict`` and the message columns. Quotes and whitespace are literal."""
    line = coalesce("line_text", lit(""))
    raw_fields = {
        name: nullif(get("fields", index), lit(_NULL_FIELD))
        for index, name in enumerate(MESSAGE_EVENT_COLUMNS)
    }
    parsed_df = lines.withColumn("fields", split(line, "\t")).withColumns(
        {
            name: _cast_from_text(text, MESSAGES[name].dataType)
            for name, text in raw_fields.items()
        }
    )
    format_verdict = when(line == _MESSAGE_HEADER, "header").when(
        size("fields") != len(raw_fields), "malformed"
    )
    cast_errors = [
        text.isNotNull() & col(name).isNull() for name, text in raw_fields.items()
    ]
    return _apply_validation(
        parsed_df, lines.columns, MESSAGE_EVENT_COLUMNS, format_verdict, cast_errors
    )


def is_rejected() -> Column:
    """Return a predicate matching the parsed lines to quarantine."""
    return ~col("verdict").isin("ok", "header")


def file_ledger(parsed_df: DataFrame) -> DataFrame:
    """Return each file's header, valid and rejected line counts, and the event time range of its valid lines."""
    return parsed_df.groupBy("file_name").agg(
        count_if(col("verdict") == "header").alias("header_lines"),
        count_if(col("verdict") == "ok").alias("good_lines"),
        count_if(is_rejected()).alias("bad_lines"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def _sentinels_match(items: Column, line_hash: Column) -> Column:
    before, line, after = (get(items, position) for position in range(3))
    return (
        before["seal"].eqNullSafe(line_hash)
        & line.isNotNull()
        & after["seal"].eqNullSafe(line_hash)
    )


def _cast_from_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_strict_integer(text, data_type)
    return (
        parse_strict_timestamp(text) if isinstance(data_type, TimestampType) else text
    )


def _apply_validation(
    parsed_df: DataFrame,
    passthrough_columns: Sequence[str],
    event_columns: Sequence[str],
    format_verdict: Column,
    field_errors: Sequence[Column],
) -> DataFrame:
    """Extend ``format_verdict`` with field checks, and null out the event columns of lines that are not ``ok``."""
    verdict = (
        format_verdict.when(col("user_id").isNull(), "bad_user")
        .when(col("event_time").isNull(), "bad_time")
        .when(reduce(or_, field_errors), "bad_field")
        .otherwise("ok")
    )
    event_values = [
        when(col("verdict") == "ok", col(name)).alias(name) for name in event_columns
    ]
    return parsed_df.withColumn("verdict", verdict).select(
        *passthrough_columns, "verdict", *event_values
    )
