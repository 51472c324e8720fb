"""Arrow batch utilities that pass whole documents to NumPy in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedgauge.llm.arrays import split_into_runs
from feedgauge.session import add_package_to_workers

MAX_CHUNK_ROWS = 1 << 13
CHUNK_BYTES = 1 << 18

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

Batches = Iterator[pa.RecordBatch]


def clean_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    column: str = "text",
) -> Column:
    """Build a struct column with an Arrow UDF; ``func`` maps a chunk of texts to one array per ``schema_ddl`` field."""
    _configure_arrow_batches(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def process_texts(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[chunk]) for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
        )
        columns = (
            [pa.array(result[field.name], field.type) for field in arrow_fields]
            for result in results
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
                for arrays in columns
            ]
        )

    return arrow_udf(process_texts, schema)(clean_text(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the workers."""
    _configure_arrow_batches(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of about ``chunk_bytes`` of ``text``. Documents are never split."""

    def process_partition(batches: Batches) -> Batches:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes)
        )

    return map_batches(docs.withColumn("text", clean_text()), process_partition, schema)


def iter_chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` each over a string or binary array, without splitting any value."""
    byte_buckets = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    bounds = split_into_runs(
        byte_buckets + np.arange(len(values)) // MAX_CHUNK_ROWS
    ).offsets.tolist()
    return map(slice, bounds, bounds[1:])


def _configure_arrow_batches(spark: SparkSession) -> None:
    """Ship the package to workers and cap the Arrow batch size if unset, since Spark's default assumes short rows."""
    add_package_to_workers(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
