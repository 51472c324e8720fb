"""Read and write export files in landing directories as text lines tagged with their file name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from feedgauge.session import use_utc

_PARTITION_PREFIX = "file_name="
_DEFAULT_PARTITION_DIR = "file_name=__HIVE_DEFAULT_PARTITION__"


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream ``file_name`` and ``line_text`` from files arriving anywhere under a landing directory.

    A large file may be delivered as part files in a directory named ``file_name=<name>``.
    """
    use_utc(spark)
    # By default Spark ignores files over a week older than the newest one, which would drop late deliveries.
    reader = spark.readStream.schema("line_text string").option("maxFileAge", "36500d")
    lines = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        _extract_file_name(col("_metadata.file_path")).alias("file_name"), "line_text"
    )


def unpack_lines(
    lines: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Restore archived lines to files in a new directory. A large file is written in parts by several tasks."""
    partition_columns = [*partition_by, "file_name"]
    sorted_df = (
        lines.fillna("", "line_text")
        .hint("rebalance", *partition_columns)
        .sortWithinPartitions(*partition_columns, "line_id")
    )
    sorted_df.select(*partition_columns, "line_text").write.partitionBy(
        *partition_columns
    ).text(output_dir)


def _extract_file_name(uri: Column) -> Column:
    parent_dir = _percent_decode(substring_index(substring_index(uri, "/", -2), "/", 1))
    # Partition values are percent-encoded twice: once in the directory name and again in the URI.
    multipart_file_name = _percent_decode(
        substr(parent_dir, lit(len(_PARTITION_PREFIX) + 1))
    )
    return (
        when(
            ~parent_dir.startswith(_PARTITION_PREFIX),
            _percent_decode(substring_index(uri, "/", -1)),
        )
        .when(parent_dir == _DEFAULT_PARTITION_DIR, "")
        .otherwise(multipart_file_name)
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
