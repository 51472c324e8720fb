"""Vectorized 64-bit hashing of words and shingles for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.arrays import RaggedArray, ragged_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SPACE = ord(" ")

_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Spans:
    """Ranges in a byte array, such as words or lines, with one row of ``starts`` per text."""

    data: np.ndarray
    starts: RaggedArray
    ends: np.ndarray

    def hashes(self) -> RaggedArray:
        """Hash each span, reading it in 8-byte blocks."""
        starts = self.starts.values
        lengths = self.ends - self.starts.values
        blocks = np.ndarray(
            len(self.data) + 1,
            "<i8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        hashes = (
            mix64(blocks[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths * _HASH_MULTIPLIER
        )

        long_spans = np.flatnonzero(lengths > 8)
        block_indices = ragged_ranges(1, (lengths[long_spans] - 1) // 8)
        spans = np.repeat(long_spans, block_indices.sizes)
        offsets = block_indices.values * 8
        tail_blocks = (
            blocks[starts[spans] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        hashes[long_spans] += block_indices.sums(mix64(mix64(tail_blocks) + offsets))
        return self.starts.holding(hashes)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with a newline appended."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    sizes = pc.binary_length(terminated).to_numpy()
    return RaggedArray.of_sizes(
        np.frombuffer(terminated.buffers()[2], np.uint8, sizes.sum()), sizes
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(encoded: RaggedArray) -> Spans:
    """Return the spans matching ``WORD_PATTERN`` in the output of ``utf8_bytes``."""
    return _split_on_delimiters(is_white_space(encoded.values), encoded)


def hash_words_ascii_lower(texts: pa.Array) -> RaggedArray:
    """Hash each text's words after lowercasing A-Z."""
    return word_spans(utf8_bytes(pc.ascii_lower(texts))).hashes()


def hash_words_caseless(texts: pa.Array) -> RaggedArray:
    """Hash each text's words after Unicode case folding."""
    return word_spans(
        utf8_bytes(
            pa.array([text.casefold() for text in texts.to_pylist()], pa.string())
        )
    ).hashes()


def extract_letters(texts: pa.Array) -> RaggedArray:
    """Return each text's lowercased letters as code points, with one space before, between and after letter runs."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = _letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    rows = RaggedArray.of_sizes(code_points, np.fromiter(map(len, padded), np.int64))
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    keep_mask[rows.offsets[:-1]] = True
    return rows.where(keep_mask)


def bare_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's runs of letters, ignoring case and treating digits and punctuation as delimiters."""
    code_points = extract_letters(texts)
    return _split_on_delimiters(code_points.values == SPACE, code_points).hashes()


def hash_shingles(words: RaggedArray, width: int = SHINGLE_WORDS) -> RaggedArray:
    """Hash every window of ``width`` words, in text order. A shorter text yields one shingle, an empty text none."""
    padded = words.padded(0, width - 1)
    num_windows = max(len(padded.values) - width + 1, 0)
    window_hashes = np.zeros(num_windows, np.int64)
    for offset in range(width):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER
            + padded.values[offset : offset + num_windows]
        )
    positions = ragged_ranges(
        padded.offsets[:-1], np.maximum(words.sizes - width + 1, words.sizes > 0)
    )
    return positions.holding(mix64(window_hashes[positions.values]))


def _split_on_delimiters(is_delimiter: np.ndarray, code_units: RaggedArray) -> Spans:
    """Return the spans between delimiters. Every row must end with a delimiter."""
    boundaries = np.flatnonzero(np.diff(is_delimiter, prepend=True))
    starts = boundaries[::2]
    ends = boundaries[1::2]
    itemsize = code_units.values.itemsize
    byte_starts = RaggedArray(
        starts * itemsize, np.searchsorted(starts, code_units.offsets)
    )
    return Spans(code_units.values.view(np.uint8), byte_starts, ends * itemsize)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_capital = np.strings.istitle(characters)
    characters[is_capital] = np.strings.lower(characters[is_capital])
    return np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), np.uint32(SPACE)
    )
