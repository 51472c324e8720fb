"""Tables in the session's catalog, which analysts query by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedgauge.relational.frames import distinct_values, empty_frame
from feedgauge.scratch import materialize, release
from feedgauge.session import isolated_session
from feedgauge.sources.schemas import SchemaError, quoted
from feedgauge.sources.tables import partition_value


def ensure_daily_table(
    spark: SparkSession, database: str, table: str, schema: StructType
) -> str:
    """Create a table partitioned by ``event_date`` if it does not exist, and return its qualified name.

    Raises ``SchemaError`` if an existing table has different columns or partitioning.
    """
    table_name = f"{quoted(database)}.{quoted(table)}"
    if not spark.catalog.tableExists(table_name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        empty_frame(spark, schema).write.partitionBy("event_date").format(
            "parquet"
        ).saveAsTable(table_name)
    actual_columns = {
        (column.name, column.dataType, column.isPartition)
        for column in spark.catalog.listColumns(table_name)
    }
    if actual_columns != {
        (field.name, field.dataType.simpleString(), field.name == "event_date")
        for field in schema
    }:
        raise SchemaError(
            f"Table {table_name} must have the columns {schema.toDDL()} and be partitioned by event_date"
        )
    return table_name


def replace_table_days(
    df: DataFrame, table_name: str, start_date: date | None, end_date: date
) -> None:
    """Replace a table's partitions in an inclusive date range with ``df``. A ``None`` start is unbounded."""
    spark = df.sparkSession
    staged_df = materialize(df.select(spark.table(table_name).columns), "table-days")
    # Isolate the overwrite mode from other jobs: in Spark's default static mode, the insert replaces the whole table.
    session = isolated_session(spark, staged=staged_df.repartition("event_date"))
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.sql(f"INSERT OVERWRITE TABLE {table_name} TABLE staged")

    existing_dates = {
        date.fromisoformat(partition_value(row[0]))
        for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
    }
    for day in existing_dates.difference(distinct_values(staged_df, "event_date")):
        if (start_date or date.min) <= day <= end_date:
            spark.sql(f"ALTER TABLE {table_name} DROP PARTITION (event_date = '{day}')")
    spark.catalog.refreshTable(table_name)
    release(staged_df)
