"""Block-based shuffle for per-token corpus records.

As Spark rows, these records would be many times larger than the source text. Tasks instead emit compressed blocks
of integer columns, one block per destination shard, and Spark shuffles, sorts and stores the blocks.

The shard count grows with the corpus, which would leave only a few records per block. Above ``_FAN_OUT`` shards,
records are routed through relays that each serve a range of shards, adding one shuffle per factor of ``_FAN_OUT``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from feedgauge.llm.arrays import split_into_runs, mix64
from feedgauge.llm.batches import Batches, map_batches

BLOCK_SCHEMA = "shard int, kind int, data binary"
SENDER_CHUNK_BYTES = 1 << 22

_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "data": pa.binary()}
)
_MIN_SHARDS = 128
_FAN_OUT = 1024
_MAX_BLOCK_RECORDS = 1 << 16
_RELAY_BUFFER_BYTES = 1 << 25


class Block(NamedTuple):
    """Records of one ``kind`` for one shard. Relay blocks use ``~kind`` and add a destination shard column."""

    shard: int
    kind: int
    data: bytes

    def columns(self) -> np.ndarray:
        """Decompress the records into a matrix of shape ``(n_columns, n_records)``."""
        byte_planes = np.frombuffer(
            zstandard.decompress(self.data[1:]), np.uint8
        ).reshape(self.data[0], 8, -1)
        matrix = np.empty((len(byte_planes), byte_planes.shape[2], 8), np.uint8)
        for byte_index in range(8):
            matrix[:, :, byte_index] = byte_planes[:, byte_index]
        columns = matrix.view(np.int64)[:, :, 0]
        np.cumsum(columns[0], out=columns[0])
        return columns


Reducer = Callable[[int, Iterator[Block]], Batches]


def compute_shard_count(n_records: int, records_per_shard: int) -> int:
    """Return a shard count that fits each shard in task memory, with a minimum to parallelize small inputs."""
    return max(_MIN_SHARDS, n_records // records_per_shard)


def assign_shards(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Hash-partition integer keys evenly across shards."""
    return mix64(keys) % n_shards


def to_blocks(
    kind: int, shards: np.ndarray | int, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack records directly into per-shard blocks, preserving order. Input sorted by the first column compresses best."""
    shards = np.broadcast_to(shards, len(columns[0]))
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    matrix = np.stack(columns, dtype=np.int64)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        {
            "shard": shards[indices[0]],
            "kind": kind,
            "data": _compress_matrix(matrix.take(chunk, axis=1), compressor),
        }
        for indices in split_into_runs(shards[order]).holding(order)
        for chunk in np.split(
            indices, range(_MAX_BLOCK_RECORDS, len(indices), _MAX_BLOCK_RECORDS)
        )
    ]
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def route_to_shards(
    n_shards: int, kind: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Route records to any of ``n_shards`` shards, using relays when the shard count exceeds ``_FAN_OUT``."""
    return _route_records(_count_relay_hops(n_shards), kind, shards, *columns)


def multicast(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Replicate each block to ``copies`` consecutive shards, starting at its own. Large counts fan out in stages."""
    for hops in reversed(range(_count_relay_hops(n_shards) + 1)):
        exploded = blocks.withColumn(
            "offset", explode(sequence(lit(0), col("copies") - 1, lit(_FAN_OUT**hops)))
        )
        shard = ((col("shard") + col("offset")) % n_shards).cast("int")
        copies = least(col("copies") - col("offset"), lit(_FAN_OUT**hops))
        blocks = exploded.withColumns({"shard": shard, "copies": copies})
        blocks = blocks.repartition("shard") if hops else blocks
    return blocks.drop("offset", "copies")


def reduce_by_shard(
    blocks: DataFrame, n_shards: int, reducer: Reducer, schema: str
) -> DataFrame:
    """Shuffle blocks to shards in ``[0, n_shards)`` and stream each shard, sorted by kind, through ``reducer``."""
    for hops_left in reversed(range(_count_relay_hops(n_shards))):
        blocks = _shuffle_and_reduce(
            blocks, partial(_relay_blocks, hops_left), BLOCK_SCHEMA
        )
    return _shuffle_and_reduce(blocks, reducer, schema)


def group_by_kind(blocks: Iterable[Block]) -> Iterator[tuple[int, Iterator[Block]]]:
    """Group a shard's consecutive blocks by kind."""
    return groupby(blocks, attrgetter("kind"))


def concat_blocks(blocks: Iterable[Block]) -> np.ndarray:
    """Decompress and concatenate the columns of one or more blocks of the same kind."""
    return np.concatenate([block.columns() for block in blocks], axis=1)


def to_rows(blocks: DataFrame, kind: int, *names: str) -> DataFrame:
    """Decode blocks of the given kind into a DataFrame with one row per record."""

    def decode(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(block.columns()), names)
            for block in _iter_blocks(batches)
        )

    return map_batches(
        blocks.where(col("kind") == kind),
        decode,
        ", ".join(f"`{name}` long" for name in names),
    )


def _count_relay_hops(n_shards: int) -> int:
    """Return the number of relays a record passes through to reach its shard."""
    return (
        0 if n_shards <= _FAN_OUT else 1 + _count_relay_hops(-(-n_shards // _FAN_OUT))
    )


def _route_records(
    hops: int, kind: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    if not hops:
        return to_blocks(kind, shards, *columns)
    shards_per_relay = _FAN_OUT**hops
    # Each task uses one relay per shard range, chosen by partition ID so that task retries use the same one.
    relay_offset = assign_shards(
        np.array([TaskContext.get().partitionId()]), shards_per_relay
    )
    return to_blocks(
        ~kind, shards - shards % shards_per_relay + relay_offset, *columns, shards
    )


def _shuffle_and_reduce(blocks: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
    def reduce_partition(batches: Batches) -> Batches:
        for shard, shard_blocks in groupby(_iter_blocks(batches), attrgetter("shard")):
            yield from reducer(shard, shard_blocks)

    return map_batches(
        blocks.repartition("shard").sortWithinPartitions("shard", "kind"),
        reduce_partition,
        schema,
    )


def _relay_blocks(hops_left: int, _: int, received: Iterator[Block]) -> Batches:
    """Merge records from upstream tasks and route them onward. Blocks already at their destination pass through."""
    for kind, blocks in group_by_kind(received):
        for batch in _batch_blocks(blocks):
            if kind >= 0:
                yield pa.RecordBatch.from_pylist(
                    [block._asdict() for block in batch], _BLOCK_ARROW_SCHEMA
                )
            else:
                *columns, shards = concat_blocks(batch)
                yield _route_records(hops_left, ~kind, shards, *columns)


def _batch_blocks(blocks: Iterator[Block]) -> Iterator[list[Block]]:
    batch, batch_bytes = [], 0
    for block in blocks:
        if batch_bytes >= _RELAY_BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(block)
        batch_bytes += zstandard.frame_content_size(block.data[1:])
    yield batch


def _iter_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for shard, kind, data in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["data"]
        ):
            yield Block(shard, kind, data.as_py())


def _compress_matrix(matrix: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the first column and compress all columns, entropy-coding each byte plane separately."""
    matrix[0, 1:] = np.diff(matrix[0])
    byte_planes = (
        matrix.view(np.uint8)
        .reshape(len(matrix), -1, 8)
        .transpose(0, 2, 1)
        .reshape(8 * len(matrix), -1)
    )
    stream = compressor.compressobj(matrix.nbytes)
    chunks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in byte_planes
    ]
    return b"".join([bytes([len(matrix)]), *chunks, stream.flush()])
