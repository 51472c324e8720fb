"""NumPy utilities for vectorized processing of document batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_MAX_BUFFERED_ROWS = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of an array aligned with ``self.values``."""
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            values, self.offsets[:-1][is_nonempty], dtype=totals.dtype
        )
        return totals

    def padded(self, value: int, count: int = 1) -> RaggedArray:
        """Right-pad each row with ``count`` copies of ``value``."""
        return RaggedArray.of_sizes(
            np.insert(self.values, np.repeat(self.offsets[1:], count), value),
            self.sizes + count,
        )

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = mark_run_starts(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> RaggedArray:
    """Build one row of consecutive integers for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return RaggedArray(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_into_runs(values: np.ndarray) -> RaggedArray:
    """Split an array into one row per run of consecutive equal values."""
    return RaggedArray(
        values, np.append(np.flatnonzero(mark_run_starts(values)), len(values))
    )


def sum_by_key(
    keys: np.ndarray, values: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their sums, or their counts if ``values`` is omitted."""
    if values is None:
        groups = split_into_runs(np.sort(keys))
        return groups.values[groups.offsets[:-1]], groups.sizes
    order = np.argsort(keys)
    groups = split_into_runs(keys[order])
    return groups.values[groups.offsets[:-1]], groups.sums(values[order])


def iter_partial_sums(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial sums by key using bounded memory; a key may appear in multiple results."""
    buffer, n_buffered = [], 0
    for keys, values in chunks:
        buffer.append((keys, values))
        n_buffered += len(keys)
        if n_buffered >= _MAX_BUFFERED_ROWS:
            yield sum_by_key(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield sum_by_key(*map(np.concatenate, zip(*buffer)))


def sum_stream_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum a stream of ``(keys, values)`` chunks by key, using memory proportional to the number of distinct keys."""
    totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for partial_sums in iter_partial_sums(chunks):
        totals = (
            sum_by_key(*map(np.concatenate, zip(totals, partial_sums)))
            if len(totals[0])
            else partial_sums
        )
    return totals


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys`` and return a match mask over ``queries`` and the matching indices in ``keys``."""
    indices = np.searchsorted(keys, queries)
    found = (
        keys.take(indices, mode="clip") == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.int64, copy=False).view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
