"""Toxicity as the log-likelihood ratio per word of two Kneser-Ney bigram models, one toxic and one ordinary.

Both models hold every word and bigram of the labelled sample, and divide its shared count between them. A bigram's
toxic share backs off to that of its last word, and a word's to that of the sample, as far as their own evidence is
weak. So noise nearly cancels in the ratio, while a rare insult or a toxic phrase of ordinary words still counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    tanh,
    when,
)

from feedgauge.llm.arrays import RaggedArray, lookup_sorted, ragged_ranges, sum_by_key
from feedgauge.llm.batches import (
    MAX_CHUNK_ROWS,
    Batches,
    map_batches,
    map_texts,
    apply_text_udf,
)
from feedgauge.llm.corpus import (
    clean_binary_labels,
    sample_per_class,
    materialize_and_free_shuffles,
)
from feedgauge.llm.logistic import fit_logistic, sigmoid
from feedgauge.llm.words import bare_words, hash_shingles
from feedgauge.scratch import release

_START, _UNSEEN, _FIRST_WORD = range(3)
_DISCOUNT = 0.75
_RIDGE_PENALTY = 1e-3
_NUM_FOLDS = 3
_COUNT_COLUMNS = ("count", "documents", "toxic")
_COUNT_CHUNK_BYTES = 1 << 21
_NUMPY_TYPES = {"bigint": np.int64, "float": np.float32, "double": np.float64}
_PRIOR_LOG_ODDS = np.linspace(-20, 0, 81)


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney model (Chen and Goodman, 1998) of bigrams, keyed ``previous * n_ids + word``.

    It owns a share of each bigram's count. Only figures per word are held here, so the bigrams can stay in a table.
    """

    totals: np.ndarray
    backoff_weights: np.ndarray
    continuation: np.ndarray

    @staticmethod
    def add_up(
        sums: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        shares: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Add bigrams to three sums per id: the tokens after it, the words after it, and the words before it."""
        previous, words = np.divmod(keys, sums.shape[1])
        for row, ids, amounts in zip(
            sums, (previous, previous, words), (counts * shares, shares, shares)
        ):
            np.add.at(row, ids, amounts)
        return sums

    @classmethod
    def estimate(
        cls,
        sums: np.ndarray,
        shared: np.ndarray,
        other_contexts: np.ndarray | float = 0.0,
    ) -> KneserNey:
        """``shared`` is the distribution that it backs off to last, ``other_contexts`` the other model's third sum."""
        totals, successors, contexts = sums
        backoff_weights = np.divide(
            _DISCOUNT * successors, totals, out=np.ones(len(shared)), where=totals > 0
        )
        own = (
            contexts
            * (1 - _DISCOUNT / (contexts + other_contexts).clip(1))
            / (contexts.sum() or 1)
        )
        return cls(
            np.where(totals > 0, totals, 1),
            backoff_weights,
            own + (1 - own.sum()) * shared,
        )

    def probabilities(
        self,
        keys: np.ndarray,
        counts: np.ndarray | int,
        shares: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        previous, words = np.divmod(keys, len(self.continuation))
        discounted = np.maximum(counts - _DISCOUNT, 0) * shares / self.totals[previous]
        return discounted + self.backoff_weights[previous] * self.continuation[words]


@dataclass(frozen=True)
class _LogRatios:
    """Log ratios of the two models: an unseen bigram has its context's plus its word's, and a seen one a gain more."""

    words: pd.Index
    of_contexts: np.ndarray
    of_words: np.ndarray
    keys: np.ndarray
    gains: np.ndarray

    def totals(self, bigrams: RaggedArray) -> np.ndarray:
        keys, places = np.unique(bigrams.values, return_inverse=True)
        previous, words = np.divmod(keys, len(self.of_words))
        ratios = self.of_contexts[previous] + self.of_words[words]
        seen, rows = lookup_sorted(self.keys, keys)
        ratios[seen] += self.gains[rows]
        return bigrams.sums(ratios[places])


@dataclass(frozen=True)
class ToxicityModel:
    """The models' log ratios, and the logistic curve that turns their mean into a probability.

    Bigrams that are too many to broadcast lie in ``table``. Only ``score_toxicity`` can apply such a model.
    """

    ratios: _LogRatios
    table: DataFrame | None = None
    intercept: float = 0.0
    slope: float = 0.0

    def predict(self, column: str = "text") -> Column:
        """A struct of each whole text's ``log_ratio`` per word, 0 without words, and its ``score`` from 0 to 1."""
        self._require_bigrams()
        shared = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            lambda texts: shared.value.assess(texts),
            "log_ratio double, score double",
            column,
        )

    def assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The fields of ``predict`` for a chunk of texts."""
        self._require_bigrams()
        bigrams = _encode_bigrams(texts, self.ratios.words)
        per_word = self.ratios.totals(bigrams) / bigrams.sizes.clip(1)
        return {
            "log_ratio": per_word,
            "score": sigmoid(self.intercept + self.slope * per_word)
            * (bigrams.sizes > 0),
        }

    def _require_bigrams(self) -> None:
        if self.table is not None:
            raise ValueError(
                "This model's bigrams are in a table; apply it with score_toxicity"
            )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_label: int = 25_000,
    broadcast_bigrams: int = 12_000_000,
) -> ToxicityModel:
    """Learn from at most ``sample_per_label`` documents each that ``labels`` mark as ``toxic`` 1 and 0.

    Exact and near copies among them count once. Their words are broadcast, and so are their bigrams if these are
    at most ``broadcast_bigrams``; more are joined to the texts, with the same scores. Null and contradictory labels
    are ignored. With nothing to tell the labels apart, every text scores their smoothed ratio.
    """
    chosen = sample_per_class(
        clean_binary_labels(labels, "toxic"), "label", sample_per_label
    )
    sample = materialize_and_free_shuffles(
        _deduplicate_texts(
            docs.select("doc_id", "text").join(broadcast(chosen), "doc_id")
        ),
        "labelled",
    )
    word_counts = materialize_and_free_shuffles(
        _count_by_fold(sample, bare_words), "word-counts"
    )
    words = pd.Index(np.sort(*_collect_arrays(word_counts.select("key"))))
    bigram_counts = materialize_and_free_shuffles(
        _count_by_fold(sample, lambda texts: _encode_bigrams(texts, words)),
        "bigram-counts",
    )

    def without(fold: int | None) -> ToxicityModel:
        return _fit_from_counts(
            words,
            _out_of_fold_counts(word_counts, fold),
            _out_of_fold_counts(bigram_counts, fold),
            broadcast_bigrams,
        )

    intercept, slope = _fit_platt_scaling(sample, without)
    model = replace(without(None), intercept=intercept, slope=slope)
    release(sample, word_counts, bigram_counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``log_ratio`` and ``score`` for every row, whatever its id. A text without words scores 0."""
    if model.table is None:
        return docs.select("doc_id", model.predict().alias("toxicity")).select(
            "doc_id", "toxicity.*"
        )
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)

    def backed_off(texts: pa.Array) -> dict[str, object]:
        bigrams = _encode_bigrams(texts, shared.value.words)
        return {
            "total": shared.value.totals(bigrams),
            "size": bigrams.sizes,
            "keys": bigrams.to_arrow(),
        }

    parts = docs.select(
        "doc_id",
        apply_text_udf(backed_off, "total double, size long, keys array<long>").alias(
            "parts"
        ),
    )
    rows = materialize_and_free_shuffles(
        parts.select(monotonically_increasing_id().alias("row"), "doc_id", "parts.*"),
        "bigrams",
    )
    seen = rows.select("row", explode("keys").alias("key")).join(model.table, "key")
    gains = seen.groupBy("row").agg(F.sum("gain").alias("gain"))
    per_word = (col("total") + coalesce("gain", lit(0.0))) / greatest("size", lit(1))
    score = when(
        col("size") > 0,
        0.5 + 0.5 * tanh((per_word * model.slope + model.intercept) / 2),
    ).otherwise(0.0)
    return rows.join(gains, "row", "left").select(
        "doc_id", per_word.alias("log_ratio"), score.alias("score")
    )


def _encode_bigrams(texts: pa.Array, known: pd.Index) -> RaggedArray:
    words = bare_words(texts)
    ids = known.get_indexer(words.values) + _FIRST_WORD
    previous = np.where(
        ragged_ranges(0, words.sizes).values == 0, _START, np.roll(ids, 1)
    )
    return words.holding(previous * (len(known) + _FIRST_WORD) + ids)


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """One text per label and least shingle hash, which near copies nearly always share, and its ``fold``."""

    def least_shingle(texts: pa.Array) -> dict[str, list]:
        return {
            "least": [
                row.min() if len(row) else 0 for row in hash_shingles(bare_words(texts))
            ]
        }

    keyed = labelled.withColumn(
        "least", apply_text_udf(least_shingle, "least long")["least"]
    )
    distinct = keyed.groupBy("label", "least").agg(F.min("text").alias("text"))
    return distinct.select(
        "label", "text", pmod("least", lit(_NUM_FOLDS)).alias("fold")
    )


def _count_by_fold(
    sample: DataFrame, keys_of: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Each ``key`` that ``keys_of`` finds, and per fold its occurrences, its documents and its toxic documents."""

    def count(chunks: Batches) -> Batches:
        for chunk in chunks:
            folds = chunk["fold"].to_numpy()
            for fold in np.unique(folds):
                own = chunk.filter(folds == fold)
                found = keys_of(own["text"])
                once, (keys, counts) = found.distinct(), sum_by_key(found.values)
                toxic = sum_by_key(
                    once.values, np.repeat(own["label"].to_numpy(), once.sizes)
                )[1]
                columns = [
                    keys,
                    np.full(len(keys), fold),
                    counts,
                    sum_by_key(once.values)[1],
                    toxic,
                ]
                yield pa.record_batch(columns, ["key", "fold", *_COUNT_COLUMNS])

    parts = map_texts(
        sample,
        count,
        "key long, fold long, count long, documents long, toxic long",
        _COUNT_CHUNK_BYTES,
    )
    sums = (
        F.sum(when(col("fold") == fold, col(name)).otherwise(0)).alias(f"{name}_{fold}")
        for name in _COUNT_COLUMNS
        for fold in range(_NUM_FOLDS)
    )
    return parts.repartition("key").groupBy("key").agg(*sums)


def _out_of_fold_counts(counts: DataFrame, left_out: int | None) -> DataFrame:
    """The counts of all folds but one. A key is ``needed`` if scoring the fold left out would look it up."""
    sums = (
        sum(
            col(f"{name}_{fold}") for fold in range(_NUM_FOLDS) if fold != left_out
        ).alias(name)
        for name in _COUNT_COLUMNS
    )
    needed = lit(True) if left_out is None else col(f"count_{left_out}") > 0
    return counts.select("key", *sums, needed.alias("needed")).where(col("count") > 0)


def _log_bayes_factor(
    documents: np.ndarray, toxic: np.ndarray, expected: np.ndarray | float
) -> np.ndarray:
    """The log Bayes factor of a toxic share of its own, any being as likely, over the expected share."""
    log_factorials = np.append(
        0, np.log(np.arange(1, documents.max(initial=0) + 2)).cumsum()
    )
    own = (
        log_factorials[toxic]
        + log_factorials[documents - toxic]
        - log_factorials[documents + 1]
    )
    return own - toxic * np.log(expected) - (documents - toxic) * np.log1p(-expected)


def _estimate_prior_log_odds(evidence: np.ndarray, items: np.ndarray) -> float:
    """The likeliest log odds that an item has a share of its own, from how many items have each evidence."""
    fits = [
        items @ np.logaddexp(0, evidence + odds)
        + odds
        - (items.sum() + 2) * np.logaddexp(0, odds)
        for odds in _PRIOR_LOG_ODDS
    ]
    return _PRIOR_LOG_ODDS[np.argmax(fits)]


def _posterior_toxic_rates(
    documents: np.ndarray, toxic: np.ndarray, expected: np.ndarray | float, prior: float
) -> np.ndarray:
    """Each item's posterior mean toxic share."""
    trust = sigmoid(prior + _log_bayes_factor(documents, toxic, expected))
    return expected + trust * ((toxic + 1) / (documents + 2) - expected)


def _estimate_word_toxic_rates(words: pd.Index, counts: DataFrame) -> np.ndarray:
    keys, documents, toxic = _collect_arrays(counts.select("key", "documents", "toxic"))
    overall = (toxic.sum() + 1) / (documents.sum() + 2)
    prior = _estimate_prior_log_odds(
        *sum_by_key(_log_bayes_factor(documents, toxic, overall))
    )
    shares = np.full(len(words) + _FIRST_WORD, overall)
    shares[words.searchsorted(keys) + _FIRST_WORD] = _posterior_toxic_rates(
        documents, toxic, overall, prior
    )
    return shares


def _fit_from_counts(
    words: pd.Index, word_counts: DataFrame, bigrams: DataFrame, broadcast_bigrams: int
) -> ToxicityModel:
    """Three scans of the bigrams: for their prior, for the sums per word, and for each one's gain."""
    context = bigrams.sparkSession.sparkContext
    n_ids = len(words) + _FIRST_WORD
    expected = context.broadcast(_estimate_word_toxic_rates(words, word_counts))
    bigrams, needed = bigrams.drop("needed"), bigrams.where("needed").drop("needed")

    def weigh(batches: Batches) -> Batches:
        for keys, _, documents, toxic in map(_to_numpy_columns, batches):
            evidence = _log_bayes_factor(documents, toxic, expected.value[keys % n_ids])
            yield pa.record_batch(
                list(sum_by_key(evidence.round(3))), ["evidence", "items"]
            )

    spectrum = (
        map_batches(bigrams, weigh, "evidence double, items long")
        .groupBy("evidence")
        .sum("items")
    )
    prior = _estimate_prior_log_odds(*_to_numpy_columns(spectrum.toArrow()))
    names = [f"sum_{place}" for place in range(7)]

    def add_up(batches: Batches) -> Batches:
        tokens = np.zeros(n_ids)
        by_label = np.zeros((2, 3, n_ids))
        for keys, counts, documents, toxic in map(_to_numpy_columns, batches):
            shares = _posterior_toxic_rates(
                documents, toxic, expected.value[keys % n_ids], prior
            )
            KneserNey.add_up(by_label[0], keys, counts, 1 - shares)
            KneserNey.add_up(by_label[1], keys, counts, shares)
            np.add.at(tokens, keys % n_ids, counts.astype(float))
        for ids in np.array_split(
            np.flatnonzero(by_label.any(axis=(0, 1))), n_ids // MAX_CHUNK_ROWS + 1
        ):
            yield pa.record_batch(
                [ids, tokens[ids], *by_label.reshape(6, -1).take(ids, axis=1)],
                ["id", *names],
            )

    parts = map_batches(
        bigrams, add_up, ", ".join(["id long", *(f"{name} double" for name in names)])
    )
    sums = materialize_and_free_shuffles(
        parts.groupBy("id").agg(*(F.sum(name).alias(name) for name in names)),
        "word-sums",
    )
    ordinary, offensive = _fit_language_models(sums, n_ids)
    models = context.broadcast((ordinary, offensive))

    def gain(batches: Batches) -> Batches:
        for keys, counts, documents, toxic in map(_to_numpy_columns, batches):
            shares = _posterior_toxic_rates(
                documents, toxic, expected.value[keys % n_ids], prior
            )
            lifts = [
                model.probabilities(keys, counts, own) / model.probabilities(keys, 0)
                for model, own in zip(models.value, (1 - shares, shares))
            ]
            yield pa.record_batch(
                {"key": keys, "gain": np.log(lifts[1] / lifts[0]).astype(np.float32)}
            )

    table = materialize_and_free_shuffles(
        map_batches(needed, gain, "key long, gain float"), "bigram-gains"
    )
    release(sums)
    expected.destroy()
    models.destroy()
    of_contexts = np.log(offensive.backoff_weights / ordinary.backoff_weights)
    of_words = np.append(
        0, np.log(offensive.continuation[_UNSEEN:] / ordinary.continuation[_UNSEEN:])
    )
    del ordinary, offensive
    if table.count() > broadcast_bigrams:
        return ToxicityModel(
            _LogRatios(
                words, of_contexts, of_words, np.zeros(0, np.int64), np.zeros(0)
            ),
            table,
        )
    keys, gains = _collect_arrays(table.orderBy("key"))
    release(table)
    return ToxicityModel(_LogRatios(words, of_contexts, of_words, keys, gains))


def _fit_language_models(sums: DataFrame, n_ids: int) -> tuple[KneserNey, KneserNey]:
    dense = np.zeros((len(sums.columns) - 1, n_ids))
    for ids, *columns in _iter_partition_arrays(sums):
        dense[:, ids] = columns
    tokens = dense[0] + (np.arange(n_ids) != _START)
    ordinary = dense[1:4]
    toxic = dense[4:]
    shared = tokens / tokens.sum()
    return KneserNey.estimate(ordinary, shared, toxic[2]), KneserNey.estimate(
        toxic, shared, ordinary[2]
    )


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in rows.columns]


def _iter_partition_arrays(rows: DataFrame) -> Iterator[list[np.ndarray]]:
    """Numeric columns in the order of their rows, fetched one partition at a time."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {"columns": [[values.tobytes() for values in _to_numpy_columns(batch)]]}
            )

    types = [_NUMPY_TYPES[kind] for _, kind in rows.dtypes]
    for (columns,) in map_batches(
        rows, pack, "columns array<binary>"
    ).toLocalIterator():
        yield list(map(np.frombuffer, columns, types))


def _collect_arrays(rows: DataFrame) -> list[np.ndarray]:
    """Whole numeric columns, filled in place. Collecting them at once would hold several copies of each."""
    size, start = rows.count(), 0
    columns = [np.empty(size, _NUMPY_TYPES[kind]) for _, kind in rows.dtypes]
    for piece in _iter_partition_arrays(rows):
        for column, values in zip(columns, piece):
            column[start : start + len(values)] = values
        start += len(piece[0])
    return columns


def _fit_platt_scaling(
    sample: DataFrame, without: Callable[[int], ToxicityModel]
) -> tuple[float, float]:
    """Platt's curve, whose targets stop short of 0 and 1 and which never falls.

    A model knows the bigrams of its own texts, so each fold's ratios come from a model of the other folds.
    """

    def held_out(fold: int) -> pa.Table:
        model = without(fold)
        texts = sample.where(col("fold") == fold).withColumnRenamed("label", "doc_id")
        scored = score_toxicity(texts, model).drop("score").toArrow()
        if model.table is not None:
            release(model.table)
        return scored

    labels, ratios = _to_numpy_columns(
        pa.concat_tables(map(held_out, range(_NUM_FOLDS)))
    )
    toxic = labels == 1
    targets = np.where(
        toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    )
    scale = np.abs(ratios).mean() if ratios.any() else 1.0
    features = np.column_stack([np.ones(len(ratios)), ratios / scale])
    weights = np.ones(len(ratios))
    intercept, slope = fit_logistic(features, targets, weights, _RIDGE_PENALTY)
    if slope < 0 or len(np.unique(labels)) < 2:
        (intercept,), slope = (
            fit_logistic(features[:, :1], targets, weights, _RIDGE_PENALTY),
            0.0,
        )
    return float(intercept), float(slope / scale)
