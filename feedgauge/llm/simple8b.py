"""Simple-8b encoding (Anh and Moffat, 2010) of unsigned 32-bit token ids, vectorized across blocks.

The top four bits of each 64-bit word select how many values are packed into the other 60, starting at the low bits.
Ids of ``ESCAPE`` or more are written as ``ESCAPE`` followed by the excess, so a rare token does not widen its neighbors
beyond 15 bits. Each block starts a new word and fills its last word exactly, so any block range decodes independently.
"""

from __future__ import annotations

import numpy as np

from feedgauge.llm.arrays import RaggedArray, ragged_ranges

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = (1 << 15) - 1

_PAYLOAD_BITS = 60


def encode(blocks: RaggedArray) -> RaggedArray:
    """Encode each block of ids as 64-bit words, greedily packing as many values as fit into each word."""
    escaped = _escape_large_values(blocks)
    selectors = _choose_selectors(escaped)
    is_word_start = np.zeros(len(escaped.values), bool)
    positions = escaped.offsets[:-1]
    ends = escaped.offsets[1:]
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]

    words = escaped.holding(selectors).where(is_word_start)
    word_selectors = words.values.astype(np.int64)
    slots = ragged_ranges(0, SELECTOR_COUNTS[word_selectors])
    payloads = slots.sums(
        escaped.values
        << slots.values * np.repeat(SELECTOR_BIT_WIDTHS[word_selectors], slots.sizes)
    )
    return words.holding(word_selectors << _PAYLOAD_BITS | payloads)


def decode(words: RaggedArray) -> RaggedArray:
    """Decode each row of words into token ids. Rows must consist of complete blocks."""
    selectors = words.values >> _PAYLOAD_BITS & 0xF
    slots = ragged_ranges(0, SELECTOR_COUNTS[selectors])
    widths = np.repeat(SELECTOR_BIT_WIDTHS[selectors], slots.sizes)
    values = (
        np.repeat(words.values, slots.sizes) >> slots.values * widths
        & (1 << widths) - 1
    )
    is_escape = values == ESCAPE
    excess_indices = np.flatnonzero(is_escape) + 1
    values[excess_indices] += ESCAPE - (values[excess_indices] > ESCAPE)
    return RaggedArray(values, slots.offsets[words.offsets]).where(~is_escape)


def _escape_large_values(blocks: RaggedArray) -> RaggedArray:
    """Replace large ids with ``ESCAPE`` and their excess. Excess values skip ``ESCAPE`` to keep the marker unambiguous."""
    ids = blocks.values.astype(np.int64)
    large_indices = np.flatnonzero(ids >= ESCAPE)
    ids[large_indices] -= ESCAPE - (ids[large_indices] >= 2 * ESCAPE)
    return RaggedArray(
        np.insert(ids, large_indices, ESCAPE),
        blocks.offsets + np.searchsorted(large_indices, blocks.offsets),
    )


def _choose_selectors(blocks: RaggedArray) -> np.ndarray:
    """Return the densest selector for a word starting at each value. If a selector fits, so do all sparser ones."""
    max_widths = np.frexp(blocks.values)[1].astype(np.uint8)
    remaining = (
        (np.repeat(blocks.offsets[1:], blocks.sizes) - np.arange(len(max_widths)))
        .clip(max=255)
        .astype(np.uint8)
    )
    selectors = np.full(len(max_widths), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        extra_slots = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-extra_slots], max_widths[extra_slots:])
        fits = (max_widths <= int(SELECTOR_BIT_WIDTHS[selector])) & (
            remaining[: len(max_widths)] >= int(SELECTOR_COUNTS[selector])
        )
        selectors[: len(fits)] -= fits
    return selectors
