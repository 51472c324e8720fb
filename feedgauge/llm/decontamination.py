"""Benchmark contamination detection using size-partitioned MinHash search (based on Zhu et al., VLDB 2016).

A short item has almost no Jaccard similarity to a long document that contains it. Items are therefore partitioned by
size, and each partition splits documents into windows matching its upper size bound. If a document contains a fraction
``t`` of an item's ``s`` shingles, a MinHash of the item collides with that of some ``w``-shingle window with
probability at least ``t s / (s + w)``, regardless of their positions. Each partition uses enough MinHashes to meet the
target false negative rate, and every candidate is verified by computing its exact containment in the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from feedgauge.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    ragged_ranges,
    split_into_runs,
    mix64,
    sum_by_key,
)
from feedgauge.llm.batches import Batches, clean_text, map_texts
from feedgauge.llm.words import SHINGLE_WORDS, hash_words_caseless, hash_shingles
from feedgauge.relational.frames import with_blank_rows
from feedgauge.scratch import materialize

_LEAK_SCHEMA = "doc_id long, item_id long, containment double"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    width: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Find documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    Returns ``doc_id``, ``item_id`` and ``containment``. A matching pair is missed with probability at most
    ``miss_rate``. The benchmark is indexed and broadcast in blocks of about ``block_bytes`` of text. Documents are
    scanned once per block and never shuffled.

    Matching is case-insensitive in all scripts. An item with fewer than ``width`` words only matches texts consisting
    of exactly those words, and null or empty items and texts never match. Rows are searched independently, so null
    and duplicate ids are passed through.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            f"threshold and miss_rate must lie between 0 and 1, got {threshold} and {miss_rate}"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    items = benchmark.select(
        col("item_id").cast("long"), clean_text().alias("text")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        item_ids, item_texts = (column.combine_chunks() for column in block.columns)
        ensemble = _EnsembleIndex(
            hash_shingles(hash_words_caseless(item_texts), width).distinct(),
            threshold,
            miss_rate,
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast((item_ids, ensemble))

        def search_batches(batches: Batches) -> Batches:
            ids, index = broadcast_index.value
            for batch in batches:
                if hits := list(
                    index.search(
                        hash_shingles(hash_words_caseless(batch["text"]), width)
                    )
                ):
                    doc_idx, item_idx, scores = map(pa.array, zip(*hits))
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(doc_idx),
                            "item_id": ids.take(item_idx),
                            "containment": scores,
                        }
                    )

        leaks = materialize(map_texts(texts, search_batches, _LEAK_SCHEMA), "leaks")
        broadcast_index.destroy()
        return leaks

    return reduce(DataFrame.unionByName, map(search_block, range(n_blocks)))


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``item_ids`` and the maximum ``containment`` per ``doc_id``. Null ids form one group."""
    return (
        with_blank_rows(leaks, docs.select(col("doc_id").cast("long")))
        .groupBy("doc_id")
        .agg(
            (count("containment") > 0).alias("contaminated"),
            array_sort(collect_set("item_id")).alias("item_ids"),
            coalesce(F.max("containment"), lit(0.0)).alias("containment"),
        )
    )


@dataclass(frozen=True)
class _SizePartition:
    """Inverted index from MinHash values to the items whose shingle count is in ``(window / 2, window]``."""

    window: int
    n_hashes: int
    minima: pd.Index
    items: RaggedArray


class _EnsembleIndex:
    """Size-partitioned MinHash index over one block of benchmark items."""

    def __init__(self, shingle_sets: RaggedArray, threshold: float, miss_rate: float):
        self._sets = shingle_sets
        self._threshold = threshold
        self._partitions = []
        upper_bounds = np.where(
            shingle_sets.sizes > 0,
            1 << np.frexp(shingle_sets.sizes - 1)[1].astype(np.int64),
            0,
        )
        for window in sum_by_key(upper_bounds[upper_bounds > 0])[0].tolist():
            item_idx = np.flatnonzero(upper_bounds == window)
            min_size = shingle_sets.sizes[item_idx].min()
            n_hashes = math.ceil(
                math.log(miss_rate)
                / math.log1p(-threshold * min_size / (min_size + window))
            )
            shingles = self._shingles_of(item_idx)
            min_hashes = _compute_min_hashes(
                shingles.values[_split_into_windows(shingles, window).values.T],
                n_hashes,
            ).ravel()
            order = np.argsort(min_hashes)
            runs = split_into_runs(min_hashes[order])
            keys = pd.Index(runs.values[runs.offsets[:-1]])
            self._partitions.append(
                _SizePartition(
                    window, n_hashes, keys, runs.holding(item_idx[order // n_hashes])
                )
            )

    def search(self, doc_shingles: RaggedArray) -> Iterator[tuple[int, int, float]]:
        """Yield the row index, item index and containment of each verified leak in a batch of shingled documents."""
        rows, item_idx = np.divmod(
            self._candidates(doc_shingles), max(len(self._sets), 1)
        )
        row_runs = split_into_runs(rows)
        for row, candidates in zip(
            rows[row_runs.offsets[:-1]].tolist(), row_runs.holding(item_idx)
        ):
            item_sets = self._shingles_of(candidates)
            scores = (
                item_sets.sums(
                    lookup_sorted(np.sort(doc_shingles[row]), item_sets.values)[0]
                )
                / item_sets.sizes
            )
            is_match = scores >= self._threshold
            yield from (
                (row, *leak)
                for leak in zip(
                    candidates[is_match].tolist(), scores[is_match].tolist()
                )
            )

    def _candidates(self, doc_shingles: RaggedArray) -> np.ndarray:
        """Return the distinct (row, item) pairs that share a MinHash, encoded as ``row * n_items + item``.

        MinHashes of larger windows are computed by merging those of smaller windows.
        """
        pairs = [np.zeros(0, np.int64)]
        windows = doc_shingles
        prev_width = 1
        for partition in self._partitions:
            windows = _split_into_windows(windows, partition.window // prev_width)
            prev_width = partition.window
            if partition is self._partitions[0]:
                min_hashes = _compute_min_hashes(
                    doc_shingles.values[windows.values.T],
                    max(p.n_hashes for p in self._partitions),
                )
            else:
                min_hashes = min_hashes[windows.values.T].min(axis=0)
            key_idx = partition.minima.get_indexer(
                min_hashes[:, : partition.n_hashes].ravel()
            )
            hits = np.flatnonzero(key_idx >= 0)
            starts = partition.items.offsets[key_idx[hits]]
            ends = partition.items.offsets[key_idx[hits] + 1]
            rows = np.repeat(
                windows.owners()[hits // partition.n_hashes], ends - starts
            )
            pairs.append(
                rows * len(self._sets)
                + partition.items.values[ragged_ranges(starts, ends - starts).values]
            )
        return sum_by_key(np.concatenate(pairs))[0]

    def _shingles_of(self, items: np.ndarray) -> RaggedArray:
        indices = ragged_ranges(
            self._sets.offsets[items],
            self._sets.offsets[items + 1] - self._sets.offsets[items],
        )
        return indices.holding(self._sets.values[indices.values])


def _split_into_windows(rows: RaggedArray, width: int) -> RaggedArray:
    """Split each row into windows of ``width`` indices, padding the last window with the row's last index."""
    windows = ragged_ranges(0, -(-rows.sizes // width))
    starts = np.repeat(rows.offsets[:-1], windows.sizes) + windows.values * width
    last_idx = np.repeat(rows.offsets[1:], windows.sizes) - 1
    return windows.holding(np.minimum(starts + np.arange(width)[:, None], last_idx).T)


def _compute_min_hashes(windows: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute a MinHash signature per column of shingle hashes, using fixed odd multipliers as hash functions."""
    return np.column_stack(
        [
            (windows * multiplier).min(axis=0)
            for multiplier in mix64(np.arange(n_hashes)) | 1
        ]
    )
