"""Readers for the two event logs and their small reference tables.

Every reader validates its source against the declared schema and sets the session time zone to UTC. The arrival time
column, ``loaded_at``, is required only when ``arrivals`` is set. Reading a log also tunes the session's partition
sizes to the input size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    raise_error,
    regexp_extract_all,
    to_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedgauge import filesystem
from feedgauge.session import tune_partition_sizes, use_utc
from feedgauge.sources import schemas

_UNTYPED_FORMATS = ("csv", "json")
_NAMED_COLUMN_FORMATS = ("parquet", "orc", "json")
_SCHEMA_SAMPLE_LINES = 1000
# Per-type sentinels that never occur in a log. Spark substitutes them for columns missing from a streamed file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775783",
    "int": "-2147483629",
    "string": "'<column is absent from this file>'",
    "timestamp": "TIMESTAMP '1901-02-03 04:05:06.070809'",
}


@dataclass(frozen=True)
class Source:
    """The location, format and reader configuration of an input.

    Attributes:
        location: A path, or a catalog name if ``format`` is ``"table"``.
        format: Any Spark data source, or ``"table"``.
        columns: Maps declared column names to source column names, where they differ.
        options: Reader options, such as ``sep`` or ``maxFilesPerTrigger``.
    """

    location: str
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)


# A plain string is the path of a Parquet table.
Readable = str | Source | DataFrame


def read_feed(
    spark: SparkSession, source: Readable, arrivals: bool = False
) -> DataFrame:
    """Read the feed log: one row per action on a post, with its UTC ``event_date``."""
    return _read_log(spark, source, schemas.FEED, arrivals, streaming=False)


def read_messages(
    spark: SparkSession, source: Readable, arrivals: bool = False
) -> DataFrame:
    """Read the message log: one row per message sent, with its UTC ``event_date``."""
    return _read_log(spark, source, schemas.MESSAGES, arrivals, streaming=False)


def stream_feed(
    spark: SparkSession, source: Readable, arrivals: bool = False
) -> DataFrame:
    """Stream the feed log from files arriving anywhere under a directory.

    A batch fails if one of its files lacks a column that the job reads, so JSON lines must contain explicit nulls.
    """
    return _read_log(spark, source, schemas.FEED, arrivals, streaming=True)


def stream_messages(
    spark: SparkSession, source: Readable, arrivals: bool = False
) -> DataFrame:
    """Stream the message log, with the same validation as ``stream_feed``."""
    return _read_log(spark, source, schemas.MESSAGES, arrivals, streaming=True)


def read_with_schema(
    spark: SparkSession, source: Readable, schema: StructType
) -> DataFrame:
    """Read an input and project it to the columns of ``schema``."""
    df, column_mapping = _open(spark, source, schema, streaming=False)
    return df.select(schemas.project_to_schema(df.schema, schema, column_mapping))


def input_size_bytes(spark: SparkSession, source: Readable) -> int:
    """Return the current total size of an input's files, or 0 if it is not a file source."""
    if isinstance(source, str):
        source = Source(source)
    if isinstance(source, DataFrame) or source.format not in (
        *_UNTYPED_FORMATS,
        *_NAMED_COLUMN_FORMATS,
    ):
        return 0
    return filesystem.size(spark, source.location)


def _read_log(
    spark: SparkSession,
    source: Readable,
    schema: StructType,
    arrivals: bool,
    streaming: bool,
) -> DataFrame:
    df, column_mapping = _open(spark, source, schema, streaming)
    tune_partition_sizes(spark, input_size_bytes(spark, source))
    columns = schemas.project_to_schema(
        df.schema, schema, column_mapping, optional=() if arrivals else ("loaded_at",)
    )
    # Keep the existing event_date column of a date-partitioned log, so that date filters prune partitions.
    if ("event_date", "date") in df.dtypes:
        return df.select(*columns, "event_date")
    return df.select(columns).withColumn("event_date", to_date("event_time"))


def _open(
    spark: SparkSession, source: Readable, schema: StructType, streaming: bool
) -> tuple[DataFrame, Mapping[str, str]]:
    use_utc(spark)
    if isinstance(source, DataFrame):
        return source, {}
    if isinstance(source, str):
        source = Source(source)
    if source.format == "table":
        reader = spark.readStream if streaming else spark.read
        return reader.options(**source.options).table(source.location), source.columns
    return (_stream_files if streaming else _read_files)(
        spark, source, schema
    ), source.columns


def _read_files(
    spark: SparkSession, source: Source, schema: StructType, **defaults: bool
) -> DataFrame:
    options = {**defaults, **_reader_options(source)}
    reader = spark.read.format(source.format).options(**options)
    declared_schema = _to_source_schema(source, schema)
    if source.format == "json":
        detected_schema = _detect_json_columns(
            spark.read.options(**options).text(source.location), declared_schema
        )
        return reader.schema(detected_schema).load(source.location)
    df = reader.load(source.location)
    if source.format == "csv":
        return reader.schema(declared_schema[: len(df.columns) or None]).load(
            source.location
        )
    if (
        source.format == "parquet"
        and (utc_schema := schemas.with_utc_timestamps(df.schema)) != df.schema
    ):
        # Both timestamp types have the same physical values, so overriding the schema avoids a per-row cast.
        return reader.schema(utc_schema).load(source.location)
    return df


def _detect_json_columns(lines: DataFrame, declared_schema: StructType) -> StructType:
    """Return the declared columns that occur as JSON keys. Only keys missing from the sample need a further scan."""
    keys_df = lines.select(
        explode(regexp_extract_all("value", lit(r'"([^"\\]+)"\s*:'))).alias("key")
    )
    sampled_keys = {
        row.key for row in keys_df.take(_SCHEMA_SAMPLE_LINES * len(declared_schema))
    }
    missing_columns = {
        name
        for name in set(declared_schema.names) - sampled_keys
        if sampled_keys and keys_df.where(col("key") == name).isEmpty()
    }
    return StructType(
        [column for column in declared_schema if column.name not in missing_columns]
    )


def _stream_files(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    # Infer the schema from the existing files, so that a mismatch is caught before the stream starts.
    try:
        file_schema = _read_files(
            spark, source, schema, recursiveFileLookup=True
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        file_schema = _to_source_schema(source, schema)
    if source.format in _NAMED_COLUMN_FORMATS:
        file_schema = StructType(
            [_with_missing_sentinel(column) for column in file_schema]
        )
    reader = (
        spark.readStream.format(source.format)
        .option("recursiveFileLookup", True)
        .options(**_reader_options(source))
    )
    return (
        reader.schema(file_schema)
        .load(source.location)
        .select(*map(_fail_if_missing, file_schema))
    )


def _with_missing_sentinel(column: StructField) -> StructField:
    sentinel = _MISSING_COLUMN_SENTINELS.get(column.dataType.simpleString())
    return StructField(
        column.name,
        column.dataType,
        metadata={"EXISTS_DEFAULT": sentinel} if sentinel else {},
    )


def _fail_if_missing(column: StructField) -> Column:
    value = col(schemas.quoted(column.name))
    if sentinel := column.metadata.get("EXISTS_DEFAULT"):
        missing_column_error = raise_error(
            f"column {column.name} is missing from a file of the stream"
        )
        value = when(value == expr(sentinel), missing_column_error).otherwise(value)
    return value.alias(column.name)


def _reader_options(source: Source) -> dict[str, str]:
    strict_options = (
        {"mode": "FAILFAST", "enforceSchema": "false"}
        if source.format in _UNTYPED_FORMATS
        else {}
    )
    return {**strict_options, **source.options}


def _to_source_schema(source: Source, schema: StructType) -> StructType:
    column_types = {
        source.columns.get(column.name, column.name): column.dataType
        for column in schema
    }
    return StructType([StructField(*column) for column in column_types.items()])
