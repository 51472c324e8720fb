"""Quality filtering with two fixed heuristic rules and an isolation forest over text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, greatest, lit

from feedgauge.llm.arrays import RaggedArray, ragged_ranges, split_into_runs, mix64
from feedgauge.llm.batches import apply_text_udf
from feedgauge.llm.corpus import clean_binary_labels
from feedgauge.llm.isolation import fit_isolation_forest
from feedgauge.llm.words import (
    SHINGLE_WORDS,
    Spans,
    is_white_space,
    hash_shingles,
    utf8_bytes,
    word_spans,
)
from feedgauge.scratch import materialize, supersede

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SHORT_WORD_BYTES = 3
_SCORE_BINS = 10_000
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_marks": string.punctuation,
}
_WORD_STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_short_words",
)


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute counts over each row's full text and set ``base_failed`` if it is too short or too repetitive.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts words covered by a repeated 5-gram. All counts are zero for null text.
    """
    counts = apply_text_udf(
        _count,
        ", ".join(f"{name} long" for name in (*_WORD_STATISTICS, *_CHARACTER_CLASSES)),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    stats = docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    samples_per_tree: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return each row's rule statistics, ``anomaly`` score and ``kept`` flag.

    The forest is trained on documents that pass the rules. These are kept if they score below the threshold that best
    separates those with ``quality`` 1 in ``labels`` from those with 0. If none is labeled 0, all of them are kept.
    Rows with a null or duplicate id are scored like any other; null and empty texts fail the rules.
    """
    stats = materialize(
        rule_statistics(docs).withColumn("ratios", _build_ratio_features()),
        "rule-statistics",
    )
    forest = fit_isolation_forest(
        stats.where(~col("base_failed")), "ratios", num_trees, samples_per_tree, seed
    )
    scored = supersede(
        stats,
        stats.withColumn("anomaly", forest.score("ratios")).drop("ratios"),
        "anomalies",
    )
    labeled = scored.where(~col("base_failed")).join(
        clean_binary_labels(labels, "quality"), "doc_id"
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < calibrate_threshold(labeled))
    )


def calibrate_threshold(labeled: DataFrame) -> float:
    """Return the ``anomaly`` rejection threshold with the fewest errors against ``label``, or the middle one if tied."""
    score_bin = floor(col("anomaly") * _SCORE_BINS).alias("step")
    histogram = labeled.groupBy(score_bin, "label").count().toArrow()
    bins, labels, counts = (
        histogram[name].to_numpy() for name in ("step", "label", "count")
    )
    if labels.all():
        return np.inf
    net_gain = np.cumsum(
        np.bincount(bins, np.where(labels, counts, -counts), _SCORE_BINS + 1)
    )
    best_bins = np.flatnonzero(net_gain == net_gain.max())
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _build_ratio_features() -> Column:
    """Build a feature array of length-normalized statistics."""
    ratio_cols = [
        *((name, "word_chars") for name in _CHARACTER_CLASSES),
        ("word_chars", "n_words"),
        ("n_short_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    ]
    return array(
        *(
            col(numerator) / greatest(col(denominator), lit(1))
            for numerator, denominator in ratio_cols
        )
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = utf8_bytes(texts)
    data, words = encoded.values, word_spans(encoded)
    line_hashes = _find_nonblank_lines(encoded, words).hashes()
    histograms = np.array([np.bincount(text, minlength=256) for text in encoded])
    byte_values = np.arange(256, dtype=data.dtype)
    return {
        "n_words": words.starts.sizes,
        "word_chars": histograms
        @ (~is_white_space(byte_values) & (byte_values & 0xC0 != 0x80)),
        "n_dup_lines": line_hashes.sizes - line_hashes.distinct().sizes,
        "n_repeat_words": _count_repeated_words(words.hashes()),
        "n_lines": line_hashes.sizes,
        "n_short_words": words.starts.sums(
            words.ends - words.starts.values <= _SHORT_WORD_BYTES
        ),
        **{
            name: histograms[:, list(chars.encode())].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _find_nonblank_lines(encoded: RaggedArray, words: Spans) -> Spans:
    ends = np.flatnonzero(encoded.values == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.diff(np.searchsorted(words.starts.values, ends), prepend=0) > 0
    return Spans(
        encoded.values,
        RaggedArray(starts, np.searchsorted(starts, encoded.offsets)).where(has_words),
        ends[has_words],
    )


def _count_repeated_words(word_hashes: RaggedArray) -> np.ndarray:
    shingles = hash_shingles(word_hashes)
    keys = shingles.values + mix64(shingles.owners())
    order = np.argsort(keys)
    run_lengths = split_into_runs(keys[order]).sizes
    repeat_starts = ragged_ranges(word_hashes.offsets[:-1], shingles.sizes).values[
        order[np.repeat(run_lengths > 1, run_lengths)]
    ]
    is_repeated = np.zeros(len(word_hashes.values), bool)
    is_repeated[repeat_starts[:, None] + np.arange(SHINGLE_WORDS)] = True
    return word_hashes.sums(is_repeated)
