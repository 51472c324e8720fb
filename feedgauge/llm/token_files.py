"""Store a corpus as a single sequence of token ids, compressed with Simple-8b.

The output is two Parquet tables, with the same commit semantics and fault tolerance as any other Spark write:

``documents``
    One row per document, sharded by ascending ``doc_id``: its ``shard``, token ``position`` in the shard, ``n_tokens``,
    the little-endian ``words``, and ``block_offsets`` (the word offset of every ``TOKENS_PER_BLOCK`` ids, plus the end).
``shards``
    Each shard's offset in the full sequence, as ``shard_start``. This table is written last.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from feedgauge.llm import simple8b
from feedgauge.llm.arrays import RaggedArray, ragged_ranges
from feedgauge.llm.batches import (
    Batches,
    clean_text,
    map_batches,
    map_texts,
    iter_chunk_slices,
)
from feedgauge.llm.tokenizing import encoder_for
from feedgauge.relational.skew import broadcast_if_small

TOKENS_PER_BLOCK = 256

_CHUNK_BYTES = 1 << 19
_DOCUMENTS_SCHEMA = "doc_id long, shard long, position long, n_tokens long, words binary, block_offsets array<long>"
_SHARDS_SCHEMA = "shard long, shard_start long"


def write_tokens(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each row's full text, append ``end_id``, and write the ids to the new directory ``output_dir``.

    Null or empty text produces only ``end_id``. Rows with a null id come first. Duplicate rows are all written, and
    rows that share an id are ordered by text hash. The tokenizer file only needs to exist on the driver.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError(f"end_id must be an unsigned 32-bit integer, got {end_id}")
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_batches(chunks: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        position = 0
        for chunk in chunks:
            ids = (
                encoder_for(tokenizer_broadcast.value)
                .encode(chunk["text"])
                .padded(end_id)
            )
            location_cols = {
                "shard": np.full(len(ids), shard),
                "position": position + ids.offsets[:-1],
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **location_cols,
                    "n_tokens": ids.sizes,
                    **_compress_token_ids(ids),
                }
            )
            position += len(ids.values)

    # The last key acts as a salt, so that even large numbers of identical rows can spread across shards.
    tiebreakers = {"digest": xxhash64("text"), "origin": spark_partition_id()}
    texts = docs.select(
        col("doc_id").cast("long"), clean_text().alias("text")
    ).withColumns(tiebreakers)
    ordered = (
        texts.repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", "digest")
        .drop(*tiebreakers)
    )
    map_texts(ordered, encode_batches, _DOCUMENTS_SCHEMA, _CHUNK_BYTES).write.parquet(
        f"{output_dir}/documents", compression="zstd"
    )

    shard_sizes = (
        _read_documents(spark, output_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("ids"))
    )
    shard_start = F.sum("ids").over(Window.orderBy("shard")) - col("ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{output_dir}/shards"
    )


def read_tokens(
    spark: SparkSession, token_dir: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read each document's slice of the token range ``[start, stop)``. By default, read all documents in full.

    Returns ``doc_id``, the slice's ``start`` in the sequence, its ``n_tokens`` and its ``ids`` as little-endian
    unsigned 32-bit integers. Only the blocks that overlap the slice are decoded.
    """
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{token_dir}/shards")
    )
    doc_start = col("shard_start") + col("position")
    slice_start = greatest(doc_start, lit(start))
    slice_end = least(doc_start + col("n_tokens"), lit(stop))
    docs_in_range = (
        _read_documents(spark, token_dir)
        .join(shards, "shard")
        .where(slice_start < slice_end)
    )
    slice_cols = (
        slice_start.alias("start"),
        (slice_end - slice_start).alias("n_tokens"),
        (slice_start - doc_start).alias("skipped"),
    )

    def decode_batches(batches: Batches) -> Batches:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["words"], _CHUNK_BYTES)
        ):
            yield chunk.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", _decompress_token_ids(chunk)
            )

    encoded = docs_in_range.select("doc_id", *slice_cols, "words", "block_offsets")
    return map_batches(
        encoded, decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_documents(spark: SparkSession, token_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{token_dir}/documents")


def _compress_token_ids(ids: RaggedArray) -> dict[str, pa.Array]:
    blocks = ragged_ranges(0, -(-ids.sizes // TOKENS_PER_BLOCK))
    block_starts = (
        np.repeat(ids.offsets[:-1], blocks.sizes) + blocks.values * TOKENS_PER_BLOCK
    )
    words = simple8b.encode(
        RaggedArray(ids.values, np.append(block_starts, len(ids.values)))
    )
    doc_words = RaggedArray(
        words.values.astype("<i8", copy=False), words.offsets[blocks.offsets]
    )
    bounds = ragged_ranges(blocks.offsets[:-1], blocks.sizes + 1)
    block_offsets = bounds.holding(
        words.offsets[bounds.values] - np.repeat(doc_words.offsets[:-1], bounds.sizes)
    )
    return {
        "words": pa.array([row.tobytes() for row in doc_words], pa.binary()),
        "block_offsets": block_offsets.to_arrow(),
    }


def _decompress_token_ids(chunk: pa.RecordBatch) -> pa.Array:
    block_offsets = RaggedArray.from_arrow(chunk["block_offsets"])
    n_skipped = chunk["skipped"].to_numpy()
    n_tokens = chunk["n_tokens"].to_numpy()
    word_starts = block_offsets.values[
        block_offsets.offsets[:-1] + n_skipped // TOKENS_PER_BLOCK
    ]
    word_ends = block_offsets.values[
        block_offsets.offsets[:-1] + (n_skipped + n_tokens - 1) // TOKENS_PER_BLOCK + 1
    ]
    words = [
        np.frombuffer(data, "<i8")[start:end]
        for data, start, end in zip(chunk["words"].to_pylist(), word_starts, word_ends)
    ]
    ids = simple8b.decode(
        RaggedArray.of_sizes(np.concatenate(words), word_ends - word_starts)
    )
    id_slices = (
        row[offset : offset + size]
        for row, offset, size in zip(ids, n_skipped % TOKENS_PER_BLOCK, n_tokens)
    )
    return pa.array(
        [id_slice.astype("<u4").tobytes() for id_slice in id_slices], pa.binary()
    )
