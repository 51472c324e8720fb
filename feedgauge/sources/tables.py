"""Parquet tables written by overwriting whole partitions, which makes reruns idempotent.

Spark's dynamic partition overwrite stages the new files and swaps each partition directory in only when the
job commits, so a failed job leaves no partially written partition. One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from feedgauge import filesystem
from feedgauge.relational.frames import distinct_values, empty_frame, join_null_safe
from feedgauge.session import task_slots

# Partition values are formatted directly into paths, so strings must not need escaping.
PartitionValue = date | int | str

_PATH_SAFE_PATTERN = re.compile(r"[A-Za-z0-9_.-]{1,64}")


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, table):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(table).select(schema.names)


def read_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    column: str,
    values: Iterable[PartitionValue],
) -> DataFrame:
    """Read the given partitions without listing files in the rest of the table."""
    partition_paths = [
        f"{table}/{name}"
        for name in _list_existing_partitions(spark, table, column, values)
    ]
    if not partition_paths:
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table)
        .parquet(*partition_paths)
        .select(schema.names)
    )


def partition_value(path: str) -> str:
    """Extract the first partition column's value from a path relative to the table root."""
    return path.split("/")[0].split("=", 1)[1]


def list_partition_dates(
    spark: SparkSession, table: str, start_date: date | None, end_date: date
) -> list[date]:
    """List the existing partition dates in an inclusive range. A ``None`` start is unbounded."""
    partition_dates = [
        date.fromisoformat(partition_value(name))
        for name in filesystem.find(spark, table, "event_date=*")
    ]
    return [
        day for day in partition_dates if (start_date or date.min) <= day <= end_date
    ]


def read_days(
    spark: SparkSession,
    table: str,
    schema: StructType,
    start_date: date | None,
    end_date: date,
) -> DataFrame:
    """Read an inclusive date range from a date-partitioned table. A ``None`` start is unbounded."""
    return read_partitions(
        spark,
        table,
        schema,
        "event_date",
        list_partition_dates(spark, table, start_date, end_date),
    )


def require_daily_layout(spark: SparkSession, table: str) -> None:
    """Raise ``ValueError`` unless the table is new or has all its files directly in ``event_date`` partitions.

    Every log writer uses this layout, and a single file in a different layout would make the whole table unreadable.
    """
    unexpected_entries = [
        name
        for name in filesystem.find(spark, table, "[^_.]*")
        if not name.startswith("event_date=")
    ]
    if invalid_paths := unexpected_entries or filesystem.find(
        spark, table, "event_date=*/*=*"
    ):
        raise ValueError(
            f"{table} is not stored by event_date alone: it holds {invalid_paths[0]}"
        )


def append_rows(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows as new files without modifying existing ones."""
    _repartition_for_write(rows, partition_by, summary=False).write.mode(
        "append"
    ).partitionBy(*partition_by).parquet(table)


def overwrite_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str], summary: bool = False
) -> None:
    """Overwrite the partitions present in ``rows``, creating the table if needed.

    Args:
        summary: Set when each partition holds only a few aggregated rows, to write one file per partition.
            Otherwise large partitions are split across tasks according to their size.
    """
    overwrite_without_repartition(
        _repartition_for_write(rows, partition_by, summary), table, partition_by
    )


def replace_partitions(
    rows: DataFrame,
    table: str,
    column: str,
    values: Iterable[PartitionValue],
    summary: bool = False,
) -> None:
    """Like ``overwrite_partitions``, but also truncate the partitions in ``values`` that get no new rows."""
    with _truncate_unwritten_partitions(rows, table, column, values):
        overwrite_partitions(rows, table, [column], summary)


def replace_days(
    rows: DataFrame,
    table: str,
    start_date: date | None,
    end_date: date,
    summary: bool = False,
) -> None:
    """Replace the partitions in an inclusive date range with ``rows``, leaving other dates unchanged."""
    partition_dates = list_partition_dates(
        rows.sparkSession, table, start_date, end_date
    )
    replace_partitions(rows, table, "event_date", partition_dates, summary)


def truncate_partitions(
    template_df: DataFrame, table: str, column: str, values: Iterable[PartitionValue]
) -> None:
    """Overwrite each given partition, if it exists, with an empty DataFrame using the schema of ``template_df``."""
    spark = template_df.sparkSession
    for name in _list_existing_partitions(spark, table, column, values):
        empty_frame(spark, template_df.drop(column).schema).write.mode(
            "overwrite"
        ).parquet(f"{table}/{name}")


def make_run_label(*parameters: object) -> str:
    """Build a partition value that identifies a run by its parameters, hashing any that are not path-safe."""
    parts = [str(parameter) for parameter in parameters]
    return "_".join(
        (
            part
            if _PATH_SAFE_PATTERN.fullmatch(part)
            else sha256(part.encode()).hexdigest()[:16]
        )
        for part in parts
    )


def publish_results(
    rows: DataFrame, table: str, column: str, value: PartitionValue
) -> DataFrame:
    """Overwrite only the ``column=value`` partition with one run's results, and return the stored rows."""
    with _truncate_unwritten_partitions(rows, table, column, [value]):
        overwrite_without_repartition(
            rows.withColumn(column, lit(value)), table, [column]
        )
    return read_partitions(rows.sparkSession, table, rows.schema, column, [value])


def make_publisher(
    target: str, column: str, value: PartitionValue
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a ``publish_results`` wrapper for one run that writes each table to a subdirectory of ``target``."""
    return lambda rows, name: publish_results(rows, f"{target}/{name}", column, value)


def upsert(rows: DataFrame, table: str, keys: Sequence[str], column: str) -> None:
    """Update existing rows by key and insert new ones, rewriting only the partitions present in ``rows``."""
    values = distinct_values(rows, column)
    if values:
        existing_df = read_partitions(
            rows.sparkSession, table, rows.schema, column, values
        )
        unchanged_df = join_null_safe(existing_df, rows, keys, "left_anti")
        overwrite_partitions(unchanged_df.unionByName(rows), table, [column])


def overwrite_without_repartition(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Like ``overwrite_partitions``, but for already distributed rows. Writes one file per task and partition."""
    rows.write.partitionBy(*partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(table)


@contextmanager
def _truncate_unwritten_partitions(
    rows: DataFrame, table: str, column: str, values: Iterable[PartitionValue]
) -> Iterator[None]:
    """After a successful write of ``rows``, truncate the partitions in ``values`` that it did not overwrite."""
    spark = rows.sparkSession
    existing_partitions = _list_existing_partitions(spark, table, column, values)
    old_files = _list_data_files(spark, table, existing_partitions)
    yield
    # Every write generates new file names, so a remaining old file means its partition was not overwritten.
    truncate_partitions(
        rows,
        table,
        column,
        map(
            partition_value,
            old_files & _list_data_files(spark, table, existing_partitions),
        ),
    )


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], summary: bool
) -> DataFrame:
    if summary:
        return rows.repartition(task_slots(rows.sparkSession), *partition_by)
    return rows.hint("rebalance", *partition_by)


def _list_existing_partitions(
    spark: SparkSession, table: str, column: str, values: Iterable[PartitionValue]
) -> list[str]:
    partition_dirs = {f"{column}={value}" for value in values}
    return (
        filesystem.find(spark, table, _glob_any_of(partition_dirs))
        if partition_dirs
        else []
    )


def _list_data_files(
    spark: SparkSession, table: str, partitions: Sequence[str]
) -> set[str]:
    return (
        set(filesystem.find(spark, table, f"{_glob_any_of(partitions)}/[^_.]*"))
        if partitions
        else set()
    )


def _glob_any_of(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
