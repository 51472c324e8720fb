"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals embedded in the query plan, so it needs no Python worker."""
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(columns).limit(0)


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality partition column, such as the date."""
    return [row[column] for row in rows.select(column).distinct().collect()]


def with_blank_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a null-filled placeholder row for each key, so keys without data still appear after grouping."""
    return rows.unionByName(keys, allowMissingColumns=True)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner and left (outer, semi, anti) joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose keys are not in ``existing``. ``incoming`` must be unique by ``keys``.

    The existing rows are first semi-joined to the incoming keys, so a small batch is broadcast and the
    existing table is never shuffled. Repeated keys are deduplicated before the anti join.
    """
    matched_keys = join_null_safe(
        existing.select(*keys), incoming.select(*keys), keys, "left_semi"
    ).distinct()
    return join_null_safe(incoming, matched_keys, keys, "left_anti")
