"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language, so different scripts and registers can be modelled separately. A text is assigned the language
of its most similar centroid, and is rejected if the similarity is much lower than for that language's training texts
of similar length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, percentile, when, xxhash64

from feedgauge.llm.arrays import RaggedArray, sum_by_key
from feedgauge.llm.batches import Batches, map_texts, apply_text_udf
from feedgauge.llm.corpus import sample_per_class
from feedgauge.llm.words import extract_letters

UNDETERMINED = "und"
MAX_CENTROIDS = 2048

_NGRAM_ORDERS = (2, 4)
_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LENGTH_BANDS = _FEATURE_BITS + 1
_LOW_QUANTILE = 0.05
_MIN_GAIN = 1e-6
# Document frequencies are accumulated in fixed point, so sums are independent of summation order.
_SHARE_UNITS = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm ``centroids`` (one per column), with their languages and similarity thresholds per length band."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    floors: np.ndarray

    def predict(self, column: str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``rejected`` and ``length_band`` for each full text.

        ``score`` is the cosine similarity. Texts that are null or have no letters are labelled ``und``, score 0 and
        are rejected. A model trained on no languages labels all other texts ``und`` too, but does not reject them.
        Ties are broken alphabetically by language.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        schema = "lang_pred string, score double, rejected boolean, length_band int"
        return apply_text_udf(
            lambda texts: model_bc.value.classify(texts), schema, column
        )

    def classify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the fields of ``predict`` for a batch of texts."""
        features, weights = _compute_tfidf_vectors(texts, self.idf)
        is_empty = features.sizes == 0
        similarities = _cosine_similarities(features, weights, self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1)
        bands = np.log2(features.sizes.clip(1)).astype(np.int32)
        return {
            "lang_pred": np.where(is_empty, UNDETERMINED, self.languages[nearest]),
            "score": scores,
            "rejected": is_empty | (scores < self.floors[nearest, bands]),
            "length_band": bands,
        }


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    strictness: float = 0.6,
) -> LanguageModel:
    """Fit a language identification model on the rows that have both ``text`` and ``lang``.

    Document frequencies and rejection thresholds use all of these rows; the centroids are fitted on at most
    ``sample_per_language`` distinct texts per language. A text is rejected if its cosine similarity is below
    ``strictness`` times the 5th percentile for the language's texts of similar length. Raises ``ValueError`` if more
    than ``MAX_CENTROIDS`` centroids (256 kB each) would be needed.
    """
    labelled_docs = docs.select(col("lang").cast("string"), "text").where(
        col("lang").isNotNull()
    )
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(MAX_CENTROIDS + 1))
    if len(doc_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"Too many languages for {centroids_per_language} centroids each; {MAX_CENTROIDS} fit in all"
        )
    idf = _compute_idf(labelled_docs, doc_counts)
    sample = sample_per_class(
        labelled_docs.where(col("text").rlike(r"\p{L}")), "lang", sample_per_language
    )
    languages, centroids = _fit_centroids(sample, idf, centroids_per_language)
    model = LanguageModel(
        idf, centroids, languages, np.zeros((len(languages), _LENGTH_BANDS))
    )
    return replace(
        model, floors=strictness * _compute_similarity_quantiles(labelled_docs, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row, including null or duplicate ids."""
    predictions = docs.select("doc_id", model.predict().alias("language"))
    return predictions.select(
        "doc_id", "language.lang_pred", "language.score", "language.rejected"
    )


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's sorted distinct hashed n-gram features and their counts."""
    code_points = extract_letters(texts)
    text_prefixes = np.repeat(
        np.arange(len(code_points), dtype=np.uint32) << _FEATURE_BITS, code_points.sizes
    )
    keys = []
    hashes = code_points.values * _HASH_FACTOR
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points.values[order - 1 :]
        ) * _HASH_FACTOR
        if order in _NGRAM_ORDERS:
            start_prefixes = text_prefixes[: len(hashes)]
            end_prefixes = text_prefixes[order - 1 :]
            keys.append(
                (start_prefixes | hashes >> 32 - _FEATURE_BITS)[
                    start_prefixes == end_prefixes
                ]
            )
    distinct_keys, counts = sum_by_key(np.concatenate(keys))
    bounds = np.arange(len(code_points) + 1, dtype=np.uint32) << _FEATURE_BITS
    return (
        RaggedArray(
            (distinct_keys % _N_FEATURES).astype(np.int64),
            np.searchsorted(distinct_keys, bounds),
        ),
        counts,
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    features, counts = _count_ngrams(texts)
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features.values)
    norms = np.sqrt(features.sums(weights * weights), dtype=np.float32)
    return features, features.holding(weights / np.repeat(norms, features.sizes))


def _cosine_similarities(
    features: RaggedArray, weights: RaggedArray, centroids: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            row @ centroids.take(indices, axis=0)
            for indices, row in zip(features, weights)
        ],
        np.float64,
    )


def _compute_idf(labelled_docs: DataFrame, doc_counts: dict[str, int]) -> np.ndarray:
    """Compute the IDF with all languages weighted equally.

    Otherwise the largest language's n-grams would get the lowest weights, biasing mixed-language texts against it.
    """

    def count_partition(chunks: Batches) -> Batches:
        weighted_counts = np.zeros(_N_FEATURES)
        for chunk in chunks:
            features, _ = _count_ngrams(chunk["text"])
            doc_weights = [
                _SHARE_UNITS // doc_counts[lang] for lang in chunk["lang"].to_pylist()
            ]
            weighted_counts += np.bincount(
                features.values, np.repeat(doc_weights, features.sizes), _N_FEATURES
            )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(weighted_counts),
                "units": weighted_counts[weighted_counts > 0],
            }
        )

    totals = (
        map_texts(labelled_docs, count_partition, "feature long, units double")
        .groupBy("feature")
        .sum("units")
        .toArrow()
    )
    weighted_counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), _N_FEATURES
    )
    doc_frequencies = weighted_counts / _SHARE_UNITS / max(len(doc_counts), 1)
    n_docs = sum(doc_counts.values())
    return (1 + np.log((1 + n_docs) / (1 + n_docs * doc_frequencies))).astype(
        np.float32
    )


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each language in its own task, and return the centroids' languages and the centroid matrix."""

    def vectorize(texts: pa.Array) -> dict[str, pa.Array]:
        features, weights = _compute_tfidf_vectors(texts, idf)
        return {"features": features.to_arrow(), "weights": weights.to_arrow()}

    def cluster(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        features, weights = (
            RaggedArray.from_arrow(group[name].combine_chunks())
            for name in ("features", "weights")
        )
        centroids = _spherical_k_means(features, weights, centroids_per_language).T
        return pa.table(
            {
                "lang": group["lang"][: len(centroids)],
                "rank": np.arange(len(centroids)),
                "centroid": list(centroids),
            }
        )

    vector_col = apply_text_udf(
        vectorize, "features array<long>, weights array<float>"
    ).alias("vector")
    vectors = sample.select("lang", xxhash64("text").alias("draw"), vector_col).select(
        "lang", "draw", "vector.*"
    )
    fitted = (
        vectors.groupBy("lang")
        .applyInArrow(cluster, "lang string, rank long, centroid array<float>")
        .toArrow()
    )
    if not len(fitted):
        return np.array([UNDETERMINED], object), np.zeros((_N_FEATURES, 1), np.float32)
    fitted = fitted.sort_by([("lang", "ascending"), ("rank", "ascending")])
    return fitted["lang"].to_numpy(), np.column_stack(fitted["centroid"].to_numpy())


def _spherical_k_means(
    features: RaggedArray, weights: RaggedArray, k: int
) -> np.ndarray:
    """Fit up to ``k`` unit-norm centroids from a round-robin assignment until the mean cosine similarity converges."""
    assignments = np.arange(len(features)) % k
    score = -1.0
    while True:
        flat_idx = features.values * k + np.repeat(assignments, features.sizes)
        sums = np.bincount(flat_idx, weights.values, _N_FEATURES * k).reshape(
            _N_FEATURES, k
        )[:, sum_by_key(assignments)[0]]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0).clip(_MIN_GAIN), np.float32
        )
        similarities = _cosine_similarities(features, weights, centroids)
        assignments = similarities.argmax(axis=1)
        previous_score = score
        score = similarities.max(axis=1).mean()
        if score - previous_score < _MIN_GAIN:
            return centroids


def _compute_similarity_quantiles(
    labelled_docs: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute a low similarity quantile per centroid and length band, over its language's correctly classified texts.

    Empty bands are forward-filled from the next shorter band, and each band is capped so that it never exceeds a
    longer one. Below the shortest observed band, similarity is extrapolated in proportion to the square root of length.
    """
    predictions = labelled_docs.select(
        "lang", model.predict().alias("language")
    ).select("lang", "language.*")
    score_if_correct = when(col("lang") == col("lang_pred"), floor(col("score") * 100))
    quantiles = predictions.groupBy("lang", "length_band").agg(
        percentile(score_if_correct, _LOW_QUANTILE).alias("percent")
    )
    thresholds = np.zeros_like(model.floors)
    for lang, band, percent in sorted(quantiles.dropna().collect()):
        lang_mask = model.languages == lang
        if not thresholds[lang_mask].any():
            thresholds[lang_mask, :band] = (
                percent / 100 * np.sqrt(0.5) ** np.arange(band, 0, -1)
            )
        thresholds[lang_mask, band:] = percent / 100
    return np.minimum.accumulate(thresholds[:, ::-1], axis=1)[:, ::-1]
