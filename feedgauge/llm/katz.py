"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

The probability of an observed n-gram is its Good-Turing discounted relative frequency. The probability mass freed by
discounting is redistributed using the lower-order distribution, scaled by a backoff weight so that each context's
probabilities sum to one.

N-grams are stored without pruning, in a table sharded by the word preceding the predicted word. This co-locates all
the data needed for a token's backoff recursion, so scoring shuffles each token only once. To mitigate skew, frequent
words are split across several shards by their preceding word, and shards that are still hot are replicated.

No words are collapsed into an unknown token. The most frequent words get compact ids from a broadcast lexicon, which
pack efficiently. Unlisted (out-of-lexicon) words are identified by their 64-bit hashes and get their counts through
a join, so the lexicon size does not affect any probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log10,
    rint,
    when,
)

from feedgauge.llm import blocks
from feedgauge.llm.arrays import (
    RaggedArray,
    sum_stream_by_key,
    iter_partial_sums,
    ragged_ranges,
    split_into_runs,
    sum_by_key,
)
from feedgauge.llm.batches import Batches, map_batches, map_texts
from feedgauge.llm.blocks import (
    BLOCK_SCHEMA,
    SENDER_CHUNK_BYTES,
    Block,
    route_to_shards,
    assign_shards,
    to_blocks,
)
from feedgauge.llm.corpus import (
    collect_count_histogram,
    collect_most_frequent,
    deduplicate_by_id,
    materialize_and_free_shuffles,
)
from feedgauge.llm.words import hash_words_ascii_lower
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import release

START, _FIRST_WORD = 0, 1
MAX_DISCOUNTED_COUNT = 5

_END_HASH = -1
_MAX_BUFFERED_NGRAMS = 1 << 19
_TOKENS_PER_BATCH = 1 << 16
# Log probabilities are fixed-point multiples of this unit, so sums are independent of summation order.
_LOG_UNIT = 2.0**-24
_HOT_SHARD_FACTOR = 4
# Block kinds. N-gram blocks use their n-gram order as the kind.
_SUMMARY, _UNLISTED, _TOKENS, _SUMS = 0, 7, 8, 9
_MULTICAST_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, copies long"


@dataclass(frozen=True)
class Unigrams:
    """Unigram probabilities by count. The mass freed by discounting is split evenly over ``types + 1`` unseen words."""

    tokens: int
    types: int
    discounts: np.ndarray
    denominator: int
    unseen: float

    @classmethod
    def from_spectrum(cls, counts: np.ndarray, n_words: np.ndarray) -> Unigrams:
        tokens = int(counts @ n_words)
        types = int(n_words.sum())
        discounts = good_turing_discounts(counts, n_words)
        discounted_total = _apply_discounts(counts, discounts) @ n_words
        denominator = tokens + int(discounted_total == tokens)
        return cls(
            tokens,
            types,
            discounts,
            denominator,
            float(1 - discounted_total / denominator) / (types + 1),
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return _apply_discounts(counts, self.discounts) / self.denominator

    @property
    def add_half_total(self) -> float:
        return self.tokens + 0.5 * (self.types + 1)


@dataclass(frozen=True)
class Lexicon:
    """The words with compact ids, sorted by descending count, and the sharding scheme of the n-gram table."""

    words: np.ndarray
    counts: np.ndarray
    unigrams: Unigrams
    order: int
    n_shards: int

    @property
    def n_ids(self) -> int:
        return len(self.words) + _FIRST_WORD

    @cached_property
    def _probabilities(self) -> np.ndarray:
        return np.concatenate([[0], self.unigrams.probability(self.counts), [1]])

    @cached_property
    def _splits(self) -> np.ndarray:
        n_docs = self.counts[self.words == _END_HASH].sum()
        frequencies = np.concatenate([[n_docs], self.counts, [0]]) / max(
            self.unigrams.tokens, 1
        )
        return (
            np.ceil(frequencies * self.n_shards)
            .astype(np.int64)
            .clip(1, self.n_shards if self.order > 2 else 1)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    def ids(self, tokens: RaggedArray) -> np.ndarray:
        """Return each token's lexicon id, or its hash if it is not in the lexicon."""
        indices = self._index.get_indexer(tokens.values)
        return np.where(indices < 0, tokens.values, indices + _FIRST_WORD)

    def unlisted(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ids that are not in the lexicon."""
        return ids.view(np.uint64) >= self.n_ids

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's unigram probability. Unlisted words get 1, as their probability is joined in separately."""
        return self._probabilities[np.where(self.unlisted(ids), -1, ids)]

    def splits(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of shards that each context word's n-grams are split across."""
        return self._splits[np.where(self.unlisted(ids), -1, ids)]

    def ngrams(self, tokens: RaggedArray) -> np.ndarray:
        """Return one column per token: its context ids, most recent first, followed by its own id."""
        ids = self.ids(tokens)
        positions = ragged_ranges(0, tokens.sizes).values
        history = [
            np.where(positions < lag, START, np.roll(ids, lag))
            for lag in range(1, self.order)
        ]
        return np.stack([*history, ids])

    def shards(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard in which each n-gram is counted and looked up."""
        salt = (
            assign_shards(ngrams[1], self.splits(ngrams[0])) if len(ngrams) > 2 else 0
        )
        return (assign_shards(ngrams[0], self.n_shards) + salt) % self.n_shards


@dataclass(frozen=True)
class KatzModel:
    """Materialized word and n-gram count tables, with the metadata needed to read them.

    Replica ``i`` has shard id ``n_shards + i`` and is a copy of shard ``replicated[i]``.
    """

    word_counts: DataFrame
    ngrams: DataFrame
    lexicon: Broadcast[Lexicon]
    discounts: dict[int, np.ndarray]
    replicated: np.ndarray


def train_katz(
    docs: DataFrame,
    order: int = 3,
    lexicon_size: int = 1_000_000,
    tokens_per_shard: int = 1_000_000,
) -> KatzModel:
    """Train a bigram or trigram model on the ``text`` of every row, including duplicates.

    Each text is tokenized into ASCII-lowercased words plus one end token. Up to ``lexicon_size`` words that occur
    at least twice are broadcast, and ``tokens_per_shard`` bounds per-task memory. Neither setting affects the
    probabilities. If the input is empty, the model assigns probability one to every token.
    """
    if order not in (2, 3) or lexicon_size < 0:
        raise ValueError("order must be 2 or 3, and lexicon_size must not be negative")
    texts = docs.select("text")
    word_counts = materialize_and_free_shuffles(_count_words(texts), "word-counts")
    unigrams = Unigrams.from_spectrum(*collect_count_histogram(word_counts))
    n_shards = blocks.compute_shard_count(unigrams.tokens, tokens_per_shard)
    frequent_words = collect_most_frequent(
        word_counts.where(col("count") > 1), "word", lexicon_size
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        Lexicon(*frequent_words, unigrams, order, n_shards)
    )

    ngram_counts = materialize_and_free_shuffles(
        _count_ngrams(texts, lexicon_bc), "ngram-counts"
    )
    summary = materialize_and_free_shuffles(
        blocks.to_rows(
            ngram_counts, _SUMMARY, "shard", "order", "count", "ngrams", "tokens"
        ),
        "ngram-summary",
    )
    discounts = {
        n: _compute_discounts(summary.where(col("order") == n))
        for n in range(2, order + 1)
    }
    replicated = _find_hot_shards(
        summary.where(col("order") == order),
        _HOT_SHARD_FACTOR * (unigrams.tokens // n_shards + 1),
    )
    ngrams = materialize_and_free_shuffles(
        _add_backoff_counts(ngram_counts, word_counts, lexicon_bc), "ngrams"
    )
    release(ngram_counts, summary)
    return KatzModel(word_counts, ngrams, lexicon_bc, discounts, replicated)


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per ``doc_id``.

    Both scores are log10 probabilities of the full text; ``base_score`` uses a unigram model with add-0.5 smoothing.
    A null or empty text is scored as just the end token. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the text that sorts last.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    ngram_scores = materialize_and_free_shuffles(
        _compute_ngram_scores(docs, model), "ngram-scores"
    )
    partial_scores = _compute_word_scores(docs, model).unionByName(
        ngram_scores, allowMissingColumns=True
    )
    agg_exprs = (
        F.sum(name).alias(name)
        for name in ("n_tokens", "n_known", "base_score", "score")
    )
    return partial_scores.groupBy("doc_id").agg(*agg_exprs)


def good_turing_discounts(counts: np.ndarray, n_items: np.ndarray) -> np.ndarray:
    """Compute the discount factor for each count up to ``MAX_DISCOUNTED_COUNT + 1`` from the counts of counts.

    Small or heavily duplicated corpora can produce factors outside (0, 1]. In that case the discount cutoff is
    lowered. If no cutoff works, small counts fall back to absolute discounting by 0.5.
    """
    small_counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
    mass = small_counts * np.array(
        [n_items[counts == count].sum() for count in small_counts]
    )
    factors = np.ones(MAX_DISCOUNTED_COUNT + 2)
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if mass[: cutoff + 1].all() and mass[cutoff] < mass[0]:
            correction = mass[cutoff] / mass[0]
            estimates = (mass[1 : cutoff + 1] / mass[:cutoff] - correction) / (
                1 - correction
            )
            if ((estimates > 0) & (estimates <= 1)).all():
                factors[1 : cutoff + 1] = estimates
                return factors
    factors[1:-1] = 1 - 0.5 / small_counts[:-1]
    return factors


class _NgramEncoder:
    """Encodes a set of n-grams as unique integer keys that sort by context.

    Each word is one digit of the key. Digit values cover the lexicon ids, then one value for all unknown words, then
    the unlisted words in this set. If three digits would overflow int64, contexts are encoded by rank instead. Key
    values are specific to an encoder; only their sort order is consistent across encoders.
    """

    def __init__(self, ngrams: np.ndarray, lexicon: Lexicon):
        self._lexicon, self._order = lexicon, len(ngrams)
        self._others = pd.Index(sum_by_key(ngrams[lexicon.unlisted(ngrams)])[0])
        self.base = lexicon.n_ids + 1 + len(self._others)
        fits_int64 = self.base**self._order <= np.iinfo(np.int64).max
        self._ranked = None if fits_int64 else sum_by_key(self._number(ngrams[:-1]))[0]

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each n-gram as a key. Dropping the last digit gives the key of its context."""
        if self._ranked is None:
            return self._number(ngrams)
        return _find_indices(
            self._ranked, self._number(ngrams[:-1])
        ) * self.base + self._number(ngrams[-1:])

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams. Only valid for the n-grams that this encoder was built from."""
        ngrams = np.empty((self._order, len(keys)), np.int64)
        ngrams[0] = keys
        for row in range(self._order - 1, 0, -1):
            np.divmod(ngrams[0], self.base, out=(ngrams[0], ngrams[row]))
            if self._ranked is not None and row == self._order - 1:
                ngrams[0] = self._ranked[ngrams[0]]
        for ids in ngrams:
            unlisted_idx = np.flatnonzero(self._lexicon.unlisted(ids))
            ids[unlisted_idx] = self._others.to_numpy()[
                ids[unlisted_idx] - self._lexicon.n_ids - 1
            ]
        return ngrams

    def _number(self, id_rows: np.ndarray) -> np.ndarray:
        encoded = np.zeros(id_rows.shape[1], np.int64)
        for ids in id_rows:
            digits = ids.copy()
            unlisted_idx = np.flatnonzero(self._lexicon.unlisted(ids))
            digits[unlisted_idx] = (
                self._lexicon.n_ids + 1 + self._others.get_indexer(ids[unlisted_idx])
            )
            encoded *= self.base
            encoded += digits
        return encoded


class _NgramLevel:
    """A shard's n-grams of a single order. The input must be sorted by key, which also groups it by context."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        lexicon: Lexicon,
    ):
        """Compute discounted probabilities. Contexts with no discounted mass reserve one pseudocount for backoff."""
        self.coding = _NgramEncoder(ngrams, lexicon)
        self._keys = self.coding.keys(ngrams)
        self.contexts = split_into_runs(self._keys // self.coding.base).holding(
            self._keys
        )
        self._histories = self._keys[self.contexts.offsets[:-1]] // self.coding.base
        discounted_counts = _apply_discounts(counts, discounts)
        totals = self.contexts.sums(counts)
        totals += self.contexts.sums(discounted_counts) == totals
        self.probabilities = discounted_counts / np.repeat(totals, self.contexts.sizes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is unseen."""
        return _find_indices(self._keys, keys)

    def find_contexts(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram's context, or -1 if the context is unseen."""
        return _find_indices(self._histories, keys // self.coding.base)

    def backoff_weights(self, backoff_probs: np.ndarray) -> np.ndarray:
        """Return each context's leftover probability mass divided by the lower-order mass of its unseen words."""
        leftover = 1 - self.contexts.sums(self.probabilities)
        unseen_mass = 1 - self.contexts.sums(backoff_probs)
        return np.divide(
            leftover,
            unseen_mass,
            out=np.ones(len(unseen_mass)),
            where=(leftover > 0) & (unseen_mass > 0),
        )


class _ModelShard:
    """The model shard held in memory by one task. N-gram orders must be loaded from lowest to highest."""

    def __init__(self, lexicon: Lexicon, discounts: dict[int, np.ndarray]):
        self._lexicon = lexicon
        self._discounts = discounts
        self._words = self._counts = np.zeros(0, np.int64)
        self._levels = {}

    def load(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Load sorted n-grams. Backoff weights are derived from the counts rather than stored, to save space."""
        order = len(ngrams)
        if order == 1:
            self._words, self._counts = ngrams[0], counts
            return
        level = _NgramLevel(ngrams, counts, self._discounts[order], self._lexicon)
        log_backoffs = _to_log_units(
            level.backoff_weights(self._seen_probabilities(_to_backoff_ngrams(ngrams)))
        )
        log_probs = _to_log_units(level.probabilities)
        is_unlisted = self._lexicon.unlisted(ngrams[-1])
        log_probs[is_unlisted] -= _to_log_units(
            self._seen_probabilities(ngrams[-1:, is_unlisted])
        )
        self._levels[order] = level, log_probs, log_backoffs

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return fixed-point log probabilities, backing off to the weighted lower-order estimate for unseen n-grams.

        For an unlisted word, the unigram probability is divided out, since only shards that saw the word know it.
        """
        if len(ngrams) == 1:
            return _to_log_units(self._lexicon.probabilities(ngrams[0]))
        if len(ngrams) not in self._levels:
            return self.log_probabilities(_to_backoff_ngrams(ngrams))
        level, log_probs, log_backoffs = self._levels[len(ngrams)]
        keys = level.coding.keys(ngrams)
        indices = level.find(keys)
        result = log_probs[indices]
        unseen_idx = np.flatnonzero(indices < 0)
        context_idx = level.find_contexts(keys[unseen_idx])
        lower_order_log_probs = self.log_probabilities(
            _to_backoff_ngrams(ngrams.take(unseen_idx, axis=1))
        )
        result[unseen_idx] = (
            np.where(context_idx >= 0, log_backoffs[context_idx], 0)
            + lower_order_log_probs
        )
        return result

    def _seen_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        if len(ngrams) > 1:
            level = self._levels[len(ngrams)][0]
            return level.probabilities[level.find(level.coding.keys(ngrams))]
        (ids,) = ngrams
        result = self._lexicon.probabilities(ids)
        is_unlisted = self._lexicon.unlisted(ids)
        result[is_unlisted] = self._lexicon.unigrams.probability(
            self._counts[np.searchsorted(self._words, ids[is_unlisted])]
        )
        return result


def _tokenize(texts: pa.Array) -> RaggedArray:
    return hash_words_ascii_lower(texts).padded(_END_HASH)


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their total counts.

    Sorting keys alone is several times faster than sorting key-count pairs, so only counts above one are sorted along
    with their keys.
    """
    encoder = _NgramEncoder(ngrams, lexicon)
    repeated_idx = np.flatnonzero(counts > 1)
    distinct_keys, totals = sum_by_key(encoder.keys(ngrams))
    repeated_keys, extra_counts = sum_by_key(
        encoder.keys(ngrams.take(repeated_idx, axis=1)), counts[repeated_idx] - 1
    )
    totals[np.searchsorted(distinct_keys, repeated_keys)] += extra_counts
    return encoder.ngrams(distinct_keys), totals


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort keys by their high bits. Each key's index is packed into the low bits, so a plain sort suffices."""
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    return np.sort((keys >> dropped_bits << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def _load_ngram_table(
    ngram_blocks: Iterator[Block], lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Reassemble a shard's sorted n-grams and counts from blocks that may arrive in any order."""
    chunks = [block.columns() for block in ngram_blocks]
    first_ngrams = np.stack([chunk[:-1, 0] for chunk in chunks], axis=1)
    records = np.concatenate(
        [
            chunks[i]
            for i in np.argsort(_NgramEncoder(first_ngrams, lexicon).keys(first_ngrams))
        ],
        axis=1,
    )
    return records[:-1], records[-1]


def _rebatch_records(input_blocks: Iterator[Block]) -> Iterator[np.ndarray]:
    """Coalesce blocks into bounded-size record batches, so that batch size does not shrink as the shard count grows."""
    buffer, remaining = [], _TOKENS_PER_BATCH
    for block in input_blocks:
        if remaining <= 0:
            yield np.concatenate(buffer, axis=1)
            buffer, remaining = [], _TOKENS_PER_BATCH
        buffer.append(block.columns())
        remaining -= buffer[-1].shape[1]
    yield np.concatenate(buffer, axis=1)


def _sum_log_probs_by_document(
    shard: _ModelShard, token_blocks: Iterator[Block]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document ids and their summed token log probabilities. A document may appear in several batches."""
    for records in _rebatch_records(token_blocks):
        doc_idx, doc_ids = pd.factorize(records[-1])
        log_prob_sums = np.zeros(len(doc_ids), np.int64)
        np.add.at(log_prob_sums, doc_idx, shard.log_probabilities(records[:-1]))
        yield doc_ids, log_prob_sums


def _find_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_keys``, or -1 if absent. Queries are presorted for CPU cache locality."""
    sort_idx = _argsort_by_high_bits(queries)
    indices = np.empty(len(queries), np.int64)
    indices[sort_idx] = np.searchsorted(sorted_keys, queries[sort_idx])
    return np.where(sorted_keys.take(indices, mode="clip") == queries, indices, -1)


def _to_backoff_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Drop the most distant context word from each n-gram."""
    return np.delete(ngrams, -2, axis=0)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


def _to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / _LOG_UNIT).astype(np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(chunks: Batches) -> Batches:
        for words, counts in iter_partial_sums(
            sum_by_key(_tokenize(chunk["text"]).values) for chunk in chunks
        ):
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = map_texts(
        texts, count_partition, "word long, count long", SENDER_CHUNK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _merge_ngram_counts(
    ngram_blocks: Iterator[Block], lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Sum n-gram counts across blocks, using memory proportional to the number of distinct n-grams."""

    def flush_buffer() -> tuple[np.ndarray, np.ndarray]:
        records = np.concatenate(buffer, axis=1)
        buffer.clear()
        return _sum_ngram_counts(records[:-1], records[-1], lexicon)

    buffer, remaining = [], _MAX_BUFFERED_NGRAMS
    for block in ngram_blocks:
        if remaining <= 0:
            buffer.append(np.vstack(flush_buffer()))
            remaining = max(_MAX_BUFFERED_NGRAMS, buffer[0].shape[1])
        buffer.append(block.columns())
        remaining -= buffer[-1].shape[1]
    return flush_buffer()


def _with_copy_count(copies: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.append_column("copies", pa.array([copies] * len(batch), pa.int64()))


def _count_ngrams(texts: DataFrame, lexicon_bc: Broadcast[Lexicon]) -> DataFrame:
    """Return blocks of n-gram counts, the unlisted words that those n-grams end in, and summary statistics.

    If a context word is not split, one shard holds all its trigrams and derives its bigrams locally. Only the bigrams
    of split words are shuffled, and ``copies`` marks them for replication to all of that word's shards.
    """

    def with_bigrams(
        ngrams: np.ndarray, counts: np.ndarray, split: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield ngrams, counts
        if len(ngrams) > 2:
            indices = np.flatnonzero((lexicon_bc.value.splits(ngrams[0]) > 1) == split)
            yield _sum_ngram_counts(
                _to_backoff_ngrams(ngrams).take(indices, axis=1),
                counts[indices],
                lexicon_bc.value,
            )

    def count_partition(chunks: Batches) -> Batches:
        lexicon = lexicon_bc.value
        for chunk in chunks:
            ngrams = lexicon.ngrams(_tokenize(chunk["text"]))
            aggregated = _sum_ngram_counts(
                ngrams, np.ones(ngrams.shape[1], np.int64), lexicon
            )
            for ngrams, counts in with_bigrams(*aggregated, split=True):
                yield route_to_shards(
                    lexicon.n_shards,
                    len(ngrams),
                    lexicon.shards(ngrams),
                    *ngrams,
                    counts,
                )

    def aggregate_shard(shard_id: int, shard_blocks: Iterator[Block]) -> Batches:
        def build_blocks(
            copies: int, kind: int, *columns: np.ndarray | int
        ) -> pa.RecordBatch:
            return _with_copy_count(
                copies, to_blocks(kind, shard_id, *np.broadcast_arrays(*columns))
            )

        lexicon = lexicon_bc.value
        tables = (
            with_bigrams(*_merge_ngram_counts(group, lexicon), split=False)
            for _, group in blocks.group_by_kind(shard_blocks)
        )
        for ngrams, counts in chain.from_iterable(tables):
            order = len(ngrams)
            count_bins = counts.clip(max=MAX_DISCOUNTED_COUNT + 2)
            n_ngrams = np.bincount(count_bins)
            n_tokens = np.bincount(count_bins, counts).astype(np.int64)
            yield build_blocks(
                1,
                _SUMMARY,
                shard_id,
                order,
                np.arange(len(n_ngrams)),
                n_ngrams,
                n_tokens,
            )
            if order > 2:
                yield build_blocks(1, order, *ngrams, counts)
                continue
            splits = lexicon.splits(ngrams[0])
            is_unlisted = lexicon.unlisted(ngrams[1])
            for copies in sum_by_key(splits)[0]:
                mask = splits == copies
                yield build_blocks(copies, order, *ngrams[:, mask], counts[mask])
                yield build_blocks(
                    1,
                    _UNLISTED,
                    shard_id,
                    copies,
                    sum_by_key(ngrams[1, mask & is_unlisted])[0],
                )

    partial_counts = map_texts(texts, count_partition, BLOCK_SCHEMA, SENDER_CHUNK_BYTES)
    return blocks.reduce_by_shard(
        partial_counts,
        lexicon_bc.value.n_shards,
        aggregate_shard,
        _MULTICAST_BLOCK_SCHEMA,
    )


def _build_unlisted_unigram_blocks(
    ngram_counts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Build blocks that route each unlisted word's count to the shards holding a bigram that ends in that word."""

    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            shards, splits, words, totals = (
                batch[name].to_numpy() for name in ("shard", "copies", "word", "count")
            )
            for copies in sum_by_key(splits)[0]:
                mask = splits == copies
                yield _with_copy_count(
                    copies, to_blocks(1, shards[mask], words[mask], totals[mask])
                )

    unlisted_counts = blocks.to_rows(
        ngram_counts, _UNLISTED, "shard", "copies", "word"
    ).join(word_counts, "word")
    return map_batches(
        unlisted_counts.repartition("shard").sortWithinPartitions("shard", "word"),
        pack_blocks,
        _MULTICAST_BLOCK_SCHEMA,
    )


def _deduplicate_unigrams(
    unigram_blocks: Iterator[Block],
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort a shard's unlisted words. Each duplicate carries the full count, so they are not summed."""
    words, counts = blocks.concat_blocks(unigram_blocks)
    words, first_idx = np.unique(words, return_index=True)
    return words[np.newaxis], counts[first_idx]


def _compute_discounts(summary: DataFrame) -> np.ndarray:
    histogram = summary.groupBy("count").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    return good_turing_discounts(
        histogram["count"].to_numpy(), histogram["ngrams"].to_numpy()
    )


def _find_hot_shards(summary: DataFrame, tokens_per_replica: int) -> np.ndarray:
    """Return the sorted ids of the few shards skewed by a hot context, repeated once per required replica."""
    replica_counts = summary.groupBy("shard").agg(
        floor(F.sum("tokens") / tokens_per_replica).alias("replicas")
    )
    hot_shards = replica_counts.where(col("replicas") > 0).toArrow().sort_by("shard")
    return np.repeat(hot_shards["shard"].to_numpy(), hot_shards["replicas"].to_numpy())


def _add_backoff_counts(
    ngram_counts: DataFrame, word_counts: DataFrame, lexicon_bc: Broadcast[Lexicon]
) -> DataFrame:
    """Add the lower-order counts that each shard needs for backoff. Trigrams are already on the correct shard."""

    def merge_shard(shard_id: int, shard_blocks: Iterator[Block]) -> Batches:
        for order, group in blocks.group_by_kind(shard_blocks):
            ngrams, totals = (
                _merge_ngram_counts(group, lexicon_bc.value)
                if order > 1
                else _deduplicate_unigrams(group)
            )
            yield to_blocks(order, shard_id, *ngrams, totals)

    backoff_blocks = ngram_counts.where(col("kind") == 2).union(
        _build_unlisted_unigram_blocks(ngram_counts, word_counts)
    )
    routed_blocks = blocks.multicast(backoff_blocks, lexicon_bc.value.n_shards)
    return blocks.reduce_by_shard(
        routed_blocks, lexicon_bc.value.n_shards, merge_shard, BLOCK_SCHEMA
    ).union(ngram_counts.where("kind = 3").drop("copies"))


def _compute_ngram_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute each document's n-gram ``score`` by routing its tokens to their shards and summing the partial scores."""
    lexicon_bc = model.lexicon
    discounts = model.discounts
    replicated = model.replicated
    n_shards = lexicon_bc.value.n_shards

    def route_tokens(chunks: Batches) -> Batches:
        lexicon = lexicon_bc.value
        for chunk in chunks:
            words = _tokenize(chunk["text"])
            ngrams = lexicon.ngrams(words)
            sort_idx = _argsort_by_high_bits(
                _NgramEncoder(ngrams[:-1], lexicon).keys(ngrams[:-1])
            )
            ngrams = ngrams.take(sort_idx, axis=1)
            doc_ids = np.repeat(chunk["doc_id"].to_numpy(), words.sizes)[sort_idx]
            shards = lexicon.shards(ngrams)
            hot_idx = np.flatnonzero(np.isin(shards, replicated))
            start, end = (
                np.searchsorted(replicated, shards[hot_idx], side)
                for side in ("left", "right")
            )
            replica = start + assign_shards(doc_ids[hot_idx], end - start + 1)
            shards[hot_idx] = np.where(
                replica < end, n_shards + replica, shards[hot_idx]
            )
            yield route_to_shards(
                n_shards + len(replicated), _TOKENS, shards, *ngrams, doc_ids
            )

    def score_tokens(_: int, shard_blocks: Iterator[Block]) -> Batches:
        shard = _ModelShard(lexicon_bc.value, discounts)
        for kind, group in blocks.group_by_kind(shard_blocks):
            if kind != _TOKENS:
                shard.load(*_load_ngram_table(group, lexicon_bc.value))
                continue
            for doc_ids, log_prob_sums in iter_partial_sums(
                _sum_log_probs_by_document(shard, group)
            ):
                yield route_to_shards(
                    n_shards,
                    _SUMS,
                    assign_shards(doc_ids, n_shards),
                    doc_ids,
                    log_prob_sums,
                )

    def sum_scores(_: int, shard_blocks: Iterator[Block]) -> Batches:
        doc_ids, log_prob_sums = sum_stream_by_key(map(Block.columns, shard_blocks))
        yield pa.record_batch({"doc_id": doc_ids, "score": log_prob_sums * _LOG_UNIT})

    token_blocks = map_texts(docs, route_tokens, BLOCK_SCHEMA, SENDER_CHUNK_BYTES)
    partial_scores = blocks.reduce_by_shard(
        _with_replicas(model).unionByName(token_blocks),
        n_shards + len(replicated),
        score_tokens,
        BLOCK_SCHEMA,
    )
    return blocks.reduce_by_shard(
        partial_scores, n_shards, sum_scores, "doc_id long, score double"
    )


def _with_replicas(model: KatzModel) -> DataFrame:
    if not len(model.replicated):
        return model.ngrams
    replica_ids = model.lexicon.value.n_shards + np.arange(
        len(model.replicated), dtype=np.int32
    )
    replica_map = model.ngrams.sparkSession.createDataFrame(
        pa.table({"shard": model.replicated, "replica": replica_ids})
    )
    return model.ngrams.union(
        model.ngrams.join(broadcast_if_small(replica_map), "shard").select(
            "replica", "kind", "data"
        )
    )


def _compute_word_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Compute unigram statistics: one row per document for its lexicon words, plus one row per unlisted token.

    The ``score`` of an unlisted token is its unigram log probability, which the n-gram scores omit.
    """
    lexicon_bc = model.lexicon
    unigrams = model.lexicon.value.unigrams

    def split_by_lexicon(chunks: Batches) -> Batches:
        lexicon = lexicon_bc.value
        smoothed_log_probs = np.log10((lexicon.counts + 0.5) / unigrams.add_half_total)
        for chunk in chunks:
            tokens = _tokenize(chunk["text"])
            ids = lexicon.ids(tokens)
            is_unlisted = lexicon.unlisted(ids)
            lexicon_idx = tokens.holding(ids - _FIRST_WORD).where(~is_unlisted)
            base_scores = lexicon_idx.sums(smoothed_log_probs[lexicon_idx.values])
            columns = [
                chunk["doc_id"],
                lexicon_idx.sizes,
                base_scores,
                tokens.where(is_unlisted).to_arrow(),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_known", "base_score", "rare"])

    doc_stats = materialize_and_free_shuffles(
        map_texts(
            docs,
            split_by_lexicon,
            "doc_id long, n_known long, base_score double, rare array<long>",
        ),
        "words",
    )
    count = coalesce("count", lit(0))
    discount = get(
        lit(unigrams.discounts.tolist()),
        least(count, lit(MAX_DISCOUNTED_COUNT + 1)).cast("int"),
    )
    probability = when(count > 0, count * discount / unigrams.denominator).otherwise(
        unigrams.unseen
    )
    unlisted_tokens = doc_stats.select("doc_id", explode("rare").alias("word")).join(
        model.word_counts, "word", "left"
    )
    return unlisted_tokens.select(
        "doc_id",
        lit(1).cast("long").alias("n_tokens"),
        (count > 0).cast("long").alias("n_known"),
        log10((count + 0.5) / unigrams.add_half_total).alias("base_score"),
        (rint(log10(probability) / _LOG_UNIT) * _LOG_UNIT).alias("score"),
    ).unionByName(
        doc_stats.drop("rare").withColumn("n_tokens", col("n_known")),
        allowMissingColumns=True,
    )
