"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from feedgauge import filesystem

_app_scratch_dirs: dict[tuple[str, str | None], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cached or checkpointed DataFrame, the table gives the optimizer accurate size statistics, so later
    joins broadcast it only if it really is small.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read afterward. Other DataFrames are ignored."""
    for table in tables:
        if path := _materialized_paths.pop(table, None):
            filesystem.remove(table.sparkSession, path)


def supersede(
    previous_table: DataFrame, rows: DataFrame, label: str = "table"
) -> DataFrame:
    """Materialize the next iteration's state and release ``previous_table``."""
    next_table = materialize(rows, label)
    release(previous_table)
    return next_table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block for reuse across writes. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_app_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    key = (sc.applicationId, checkpoint_dir)
    if key not in _app_scratch_dirs:
        parent_dir = checkpoint_dir or _get_local_temp_dir(sc.master)
        scratch_dir = f"{parent_dir.rstrip('/')}/feedgauge-{uuid.uuid4().hex}"
        filesystem.create_temp_directory(spark, scratch_dir)
        _app_scratch_dirs[key] = scratch_dir
    return _app_scratch_dirs[key]


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"
