"""Tests for rule statistics against a reference implementation and the isolation forest against held-out labels."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import xxhash64

from feedgauge.llm import plans, quality
from feedgauge.llm.isolation import fit_isolation_forest
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_rule_statistics_match_reference(spark):
    rng = random.Random(4)
    noise = [
        "".join(rng.choices("aA é# \n\r", k=rng.randrange(300))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        "a a a a a a",
        *["a b c d e"] * 2,
        "x\n \n \nx\nx \nx",
        generate_text(1, 100_000, 20),
    ]
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result = quality.rule_statistics(documents(spark, enumerate(texts))).select(
        "doc_id", *stat_columns
    )
    assert_rows(
        result,
        [(doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_isolation_forest_detects_duplicated_outliers(spark):
    points = [
        *np.random.default_rng(1).normal(size=(500, 2)).tolist(),
        *[[6.0, 6.0]] * 500,
    ]
    forest = fit_isolation_forest(
        frame(spark, zip(points), "point array<double>"), "point", 100, 64, seed=1
    )
    inlier_score, outlier_score = forest.score_points(
        np.array([[0.0, 0.0], [6.0, 6.0]])
    )
    assert inlier_score < 0.45 and outlier_score > 0.65


def test_calibrated_threshold_is_midpoint_between_classes(spark):
    labelled = frame(
        spark,
        [(0.3, 0), (0.4, 1), (0.5, 1), (0.7, 0), (0.8, 0), (0.9, 1)],
        "anomaly double, label int",
    )
    assert abs(quality.calibrate_threshold(labelled) - 0.6) < 1e-3


def test_predictions_match_held_out_labels(spark, data_dir):
    labels = plans.table(spark, data_dir, "labels")
    held_out = xxhash64("doc_id") > 0
    scored = quality.score_quality(
        plans.table(spark, data_dir), labels.where(~held_out)
    )
    eval_pdf = (
        scored.where("NOT base_failed")
        .join(labels.where(held_out), "doc_id")
        .toPandas()
    )
    assert (
        eval_pdf.kept[eval_pdf.quality == 1].mean() > 0.95
        and eval_pdf.kept[eval_pdf.quality == 0].mean() < 0.2
    )


def test_only_rules_reject_documents_without_negative_examples(spark):
    rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, "#! " + generate_text(2, 50)),
        (2, None),
        (3, ""),
    ]
    scored = quality.score_quality(
        documents(spark, rows),
        frame(spark, [(1, 1), (2, 0), (None, 0), (3, None)], LABELS_SCHEMA),
    )
    assert_rows(
        scored.select("doc_id", "kept"),
        [(1, True), (1, True), (None, True), (2, False), (3, False)],
    )


def test_empty_input_returns_no_scores(spark):
    assert quality.score_quality(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA)
    ).isEmpty()
