"""Declared input schemas and schema validation."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME, _DATE = TimestampType(), DateType()

# The source types that can be cast losslessly to each declared type.
_LOSSLESS_CASTS = {
    _LONG: (_INT, ShortType(), ByteType()),
    _INT: (ShortType(), ByteType()),
    _TIME: (TimestampNTZType(),),
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FEED = _schema(
    user_id=_LONG,
    post_id=_LONG,
    action=_TEXT,
    event_time=_TIME,
    os=_TEXT,
    gender=_INT,
    age=_INT,
    source=_TEXT,
    exp_group=_INT,
    loaded_at=_TIME,
)

MESSAGES = _schema(
    user_id=_LONG,
    receiver_id=_LONG,
    event_time=_TIME,
    os=_TEXT,
    gender=_INT,
    age=_INT,
    source=_TEXT,
    loaded_at=_TIME,
)

EXPORT_LINES = _schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT)

EXPERIMENT_PLANS = _schema(
    experiment_id=_LONG,
    title=_TEXT,
    salt=_TEXT,
    n_groups=_INT,
    control_group=_INT,
    treatment_group=_INT,
    start_date=_DATE,
    end_date=_DATE,
)

SLICES = _schema(
    event_date=_DATE,
    dimensions=_TEXT,
    dimensions_value=_TEXT,
    views=_LONG,
    likes=_LONG,
    messages_received=_LONG,
    messages_sent=_LONG,
    users_received=_LONG,
    users_sent=_LONG,
)

USER_REGISTRY = _schema(
    user_id=_LONG,
    first_time=_TIME,
    last_time=_TIME,
    first_source=_TEXT,
    last_os=_TEXT,
    feed_rows=_LONG,
    message_rows=_LONG,
)

ATTRIBUTE_CHANGES = _schema(
    user_id=_LONG,
    hour_ts=_TIME,
    revision=_TIME,
    event_time=_TIME,
    os=_TEXT,
    gender=_INT,
    age=_INT,
    source=_TEXT,
)

# Two log rows are the same event if they match on every column except the arrival time.
FEED_EVENT_COLUMNS = tuple(name for name in FEED.names if name != "loaded_at")
MESSAGE_EVENT_COLUMNS = tuple(name for name in MESSAGES.names if name != "loaded_at")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def project_to_schema(
    source_schema: StructType,
    declared_schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
) -> list[Column]:
    """Return expressions that project a source to a declared schema.

    ``column_mapping`` maps declared names to source names. Raises ``SchemaError`` listing every missing or mistyped
    column, before any data is read. An ``optional`` column that fails validation is omitted instead.
    """
    source_types = {field.name: field.dataType for field in source_schema}
    columns, errors = [], {}
    for field in declared_schema:
        name, expected_type = (column_mapping or {}).get(
            field.name, field.name
        ), field.dataType.simpleString()
        if name not in source_types:
            errors[field.name] = f"column {name} is missing"
        elif source_types[name] not in (
            field.dataType,
            *_LOSSLESS_CASTS.get(field.dataType, ()),
        ):
            errors[field.name] = (
                f"column {name} is {source_types[name].simpleString()}, expected {expected_type}"
            )
        else:
            columns.append(
                expr(f"CAST({quoted(name)} AS {expected_type}) AS {field.name}")
            )
    if fatal_errors := [
        error for name, error in errors.items() if name not in optional
    ]:
        raise SchemaError("; ".join(fatal_errors))
    return columns


def quoted(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def with_utc_timestamps(schema: StructType) -> StructType:
    """Return the schema with its ``TimestampNTZType`` fields changed to ``TimestampType``."""
    ntz_type = TimestampNTZType()
    return StructType(
        [
            StructField(field.name, _TIME) if field.dataType == ntz_type else field
            for field in schema
        ]
    )
