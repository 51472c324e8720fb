"""Encoding texts with a ``tokenizers`` vocabulary, without working through a common word again and again."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedgauge.llm.arrays import RaggedArray, ragged_ranges
from feedgauge.llm.words import Spans, utf8_bytes, word_spans

_CACHE_SLOTS = 1 << 22
_CACHED_IDS = 1 << 23
_SEPARATOR = " \x01 "
_WORDS_PER_LINE = 64
# Words that tell whether a tokenizer looks across white space, or encodes it.
_PROBE_WORDS = (
    "It",
    "'s",
    "a",
    "New",
    "York",
    "-",
    "test",
    ",",
    "12",
    "345",
    "é",
    "́x",
    "語",
    "言",
    "!",
    "!",
)


class Encoder:
    """Gives exactly the ids of ``Tokenizer.encode`` without special tokens, padding or truncation.

    If the tokenizer treats each word by itself, the ids of recent words are kept in a table of fixed size, in which
    a word's hash picks its slot. Any other tokenizer is given the whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core, so the library must not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator_ids = self._encode_whole([_SEPARATOR]).values
        apart = self._encode_whole(list(_PROBE_WORDS)).values.tolist()
        together = self._encode_whole(
            [
                gap.join(("", *_PROBE_WORDS, ""))
                for gap in (*" \t\n\v\f\r", "  ", "\n\n")
            ]
        )
        self._word_by_word = all(ids.tolist() == apart for ids in together)
        self._forget(_CACHED_IDS)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of each text."""
        if not self._word_by_word:
            return self._encode_whole(texts.to_pylist())
        if self._used > _CACHED_IDS:
            self._forget(_CACHED_IDS)
        spans = word_spans(utf8_bytes(texts))
        hashes = spans.hashes().values
        entries = self._slots.take(hashes % _CACHE_SLOTS)
        missing = np.flatnonzero((entries["hash"] != hashes) | (entries["start"] == 0))
        new_hashes, firsts, which = np.unique(
            hashes[missing], return_index=True, return_inverse=True
        )
        entries[missing] = self._remember(
            new_hashes, self._encode_words(_decode_words(spans, missing[firsts]))
        )[which]
        places = ragged_ranges(entries["start"], entries["size"])
        return RaggedArray(
            self._ids.take(places.values), places.offsets[spans.starts.offsets]
        )

    def _forget(self, capacity: int) -> None:
        """Empty the table. The first id is left unused, so that a start of 0 marks a free slot."""
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", np.int64), ("start", np.int32), ("size", np.int32)]
        )
        self._ids, self._used = np.empty(capacity, np.uint32), 1

    def _remember(self, hashes: np.ndarray, encoded: RaggedArray) -> np.ndarray:
        start, self._used = self._used, self._used + len(encoded.values)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[start : self._used] = encoded.values
        entries = np.rec.fromarrays(
            [hashes, start + encoded.offsets[:-1], encoded.sizes], self._slots.dtype
        )
        self._slots[hashes % _CACHE_SLOTS] = entries
        return entries

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """The library is far quicker on lines than on single words, so these are joined and their ids cut apart."""
        starts = range(0, len(words), _WORDS_PER_LINE)
        ids = self._encode_whole(
            [_SEPARATOR.join([*words[at : at + _WORDS_PER_LINE], ""]) for at in starts]
        ).values
        between = np.isin(ids, self._separator_ids)
        if between.sum() != len(words):
            return self._encode_whole(words)
        return RaggedArray(ids, np.append(0, np.flatnonzero(between))).where(~between)

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.from_arrow(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )


def _decode_words(spans: Spans, chosen: np.ndarray) -> list[str]:
    """Some words as strings, taken with the byte after each, which becomes the space to split at."""
    places = ragged_ranges(
        spans.starts.values[chosen],
        spans.ends[chosen] - spans.starts.values[chosen] + 1,
    )
    spelled = spans.data[places.values]
    spelled[places.offsets[1:] - 1] = ord(" ")
    return spelled.tobytes().decode().split(" ")[:-1]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """This process's encoder for the JSON text of a tokenizer, which keeps its words from task to task."""
    return Encoder(definition)
