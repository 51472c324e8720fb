"""Incremental log aggregation by arrival time, without recomputing stored results.

Each update writes the summary of its new rows to a partition named after the ``loaded_at`` range it covers, and
readers merge the partitions. More rows may still arrive with the maximum ``loaded_at`` seen, so those rows go to an
open partition that the next update replaces. A partition is visible only once its completion marker is written, so
an interrupted update does not affect readers and reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from feedgauge import filesystem
from feedgauge.functions.periods import timestamp_literal
from feedgauge.relational.frames import empty_frame
from feedgauge.sources import tables

_PARTITION_COLUMN = "loaded"
_START, _OPEN = "start", "open"

# A partition's [start, end) bounds. Each is an arrival time in epoch microseconds or one of the sentinels above.
_Part = tuple[str, str]


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary stored as partial aggregates of ``schema``. ``merge`` must give the same result in any grouping."""

    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def update(
        self,
        log_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        target: str,
        until: datetime | None = None,
    ) -> None:
        """Summarize the rows that arrived since the last update and before ``until``. Rows must arrive in order."""
        spark = log_df.sparkSession
        closed_partitions = [
            partition
            for partition in _current_parts(spark, target)
            if partition[1] != _OPEN
        ]
        start = closed_partitions[-1][1] if closed_partitions else _START
        pending_df = log_df.where(_loaded_since(start))
        pending_df = (
            pending_df
            if until is None
            else pending_df.where(col("loaded_at") < timestamp_literal(until))
        )
        high_watermark = pending_df.agg(
            unix_micros(F.max("loaded_at")).cast("string")
        ).first()[0]
        if high_watermark is None:
            return
        # Write the open partition first, because it only becomes visible once the preceding closed one is committed.
        self._store(
            summarize(pending_df.where(_loaded_since(high_watermark))),
            target,
            (high_watermark, _OPEN),
        )
        if high_watermark != start:
            self._store(
                summarize(pending_df.where(~_loaded_since(high_watermark))),
                target,
                (start, high_watermark),
            )
            closed_partitions.append((start, high_watermark))
            self._empty(spark, target, [(start, _OPEN)])
        if len(closed_partitions) > self.max_parts:
            self._store(
                self._merged(spark, target, closed_partitions),
                target,
                (_START, high_watermark),
            )
            self._empty(spark, target, closed_partitions)

    def read(self, spark: SparkSession, target: str) -> DataFrame:
        """Return the merged summary of all rows processed so far."""
        return self._merged(spark, target, _current_parts(spark, target))

    def _merged(
        self, spark: SparkSession, target: str, partitions: Sequence[_Part]
    ) -> DataFrame:
        return self.merge(
            tables.read_partitions(
                spark, target, self.schema, _PARTITION_COLUMN, map("_".join, partitions)
            )
        )

    def _store(self, df: DataFrame, target: str, partition: _Part) -> None:
        tables.publish_results(df, target, _PARTITION_COLUMN, "_".join(partition))
        filesystem.touch(
            df.sparkSession,
            f"{target}/{_PARTITION_COLUMN}={'_'.join(partition)}/_COMPLETE",
        )

    def _empty(
        self, spark: SparkSession, target: str, partitions: Sequence[_Part]
    ) -> None:
        tables.truncate_partitions(
            empty_frame(spark, self.schema),
            target,
            _PARTITION_COLUMN,
            map("_".join, partitions),
        )


def _loaded_since(bound: str) -> Column:
    return (
        lit(True)
        if bound == _START
        else col("loaded_at") >= timestamp_micros(lit(int(bound)))
    )


def _current_parts(spark: SparkSession, target: str) -> list[_Part]:
    """Return the contiguous committed partitions from the start, preferring the widest closed range at each step."""
    markers = filesystem.find(spark, target, f"{_PARTITION_COLUMN}=*/_COMPLETE")
    committed_partitions = [
        tables.partition_value(marker).split("_") for marker in markers
    ]
    end_by_start = dict(
        sorted(
            committed_partitions,
            key=lambda bounds: float("-inf") if bounds[1] == _OPEN else int(bounds[1]),
        )
    )
    partitions, start = [], _START
    while start in end_by_start:
        partitions.append((start, end_by_start[start]))
        start = end_by_start[start]
    return partitions
