"""Tests for Kneser-Ney smoothing against hand-computed values and the toxicity classifier against held-out labels."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import plans, toxicity
from tests.builders import frame
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def kneser_ney_table(keys, counts, shared):
    vocab_size = len(shared)
    model = toxicity.KneserNey.estimate(
        toxicity.KneserNey.add_up(np.zeros((3, vocab_size)), keys, counts), shared
    )
    return model.probabilities(
        np.arange(vocab_size**2), np.bincount(keys, counts, vocab_size**2)
    ).reshape(vocab_size, vocab_size)


def test_kneser_ney_matches_hand_computed_probabilities():
    # Three word IDs, with bigram counts (0, 1): 3, (1, 1): 1 and (1, 2): 1.
    table = kneser_ney_table(
        np.array([1, 4, 5]), np.array([3, 1, 1]), shared=np.array([0, 0.5, 0.5])
    )
    continuation = 1.25 / 3 + 0.5 * 0.5
    assert table[:, 1] == pytest.approx(
        [0.75 + 0.25 * continuation, 0.125 + 0.75 * continuation, continuation]
    )
    assert table.sum(axis=1) == pytest.approx(1)


def test_repeated_toxic_word_is_more_likely_under_toxic_model():
    # Word 0 follows one distinct word in clean texts and twenty in toxic ones. The bigram (0, 0) is unseen in both.
    def build_table(n_contexts, background_count):
        counts = np.pad(np.full((30, 30), background_count), (1, 0))
        counts[1 : n_contexts + 1, 0] = counts[0, 1 : n_contexts + 1] = 1
        return kneser_ney_table(
            np.flatnonzero(counts),
            counts[counts > 0],
            np.array([0.0002, *[0.9998 / 30] * 30]),
        )

    clean = build_table(1, 100)
    toxic = build_table(20, 11)
    assert toxic[0, 0] > 10 * clean[0, 0]
    assert toxic.sum(axis=1) == pytest.approx(1)


def test_detects_toxic_phrase_and_rare_insult_with_broadcast_or_join(spark):
    # The phrase and the insult are made up for the test.
    clean = [
        f"{generate_text(seed, 20)} soggy {generate_text(seed + 0.5, 20)} teapot"
        for seed in range(200)
    ]
    toxic = [
        f"{generate_text(seed, 20)} soggy teapot {generate_text(seed + 0.5, 20)}"
        for seed in range(200, 240)
    ]
    rare_toxic = [f"{generate_text(seed, 40)} zorp" for seed in range(240, 243)]
    labels = frame(
        spark, [(doc_id, int(doc_id >= 200)) for doc_id in range(243)], LABELS_SCHEMA
    )
    docs = documents(spark, enumerate([*clean, *toxic, *rare_toxic]))
    model = toxicity.fit_toxicity_model(docs, labels, broadcast_bigrams=3000)
    eval_texts = [
        *(
            f"{generate_text(500, 20)} {phrase} {generate_text(501, 20)}"
            for phrase in ("soggy teapot", "teapot soggy")
        ),
        "zorp",
        "",
    ]
    scores_pdf = (
        toxicity.score_toxicity(documents(spark, enumerate(eval_texts)), model)
        .toPandas()
        .sort_values("doc_id")
    )
    assert (scores_pdf.score >= 0.7).tolist() == [True, False, True, False]
    keys, gains = (
        column.to_numpy() for column in model.table.toArrow().sort_by("key").columns
    )
    in_memory_model = replace(
        model, ratios=replace(model.ratios, keys=keys, gains=gains), table=None
    )
    for name, expected in in_memory_model.assess(pa.array(eval_texts)).items():
        assert scores_pdf[name].to_numpy() == pytest.approx(expected)


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    scores = plans.document_toxicity(spark, data_dir)
    eval_pdf = (
        scores.where("held_out")
        .join(plans.table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.4
        and eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.03
    )
    assert eval_pdf.score.between(0, 1).all()


def test_detects_insults_at_any_position_and_is_robust_to_near_duplicates(spark):
    # The insults are made up for the test.
    clean = [generate_text(seed, 80) for seed in range(200)]
    insults = ["zorp", "blick", "blick zorp", "zorp zorp blick"]
    toxic = [
        f"{generate_text(seed, 40)} {insults[seed % 4]} {generate_text(-seed / 2, 40)}"
        for seed in range(200, 240)
    ]
    near_duplicates = [
        replace_random_words(generate_text(999, 300), seed, 1) + " harmless"
        for seed in range(150)
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(390)] + [
        (0, None),
        (None, 1),
        (999, 1),
        (5, 1),
        (6, 0),
    ]
    docs = documents(
        spark,
        [*enumerate([*clean, *toxic, *near_duplicates]), (7, None), (None, "zorp")],
    )
    model = toxicity.fit_toxicity_model(docs, frame(spark, labels, LABELS_SCHEMA))
    eval_texts = [
        generate_text(500, 80),
        f"{generate_text(501, 80)} ZORP!!",
        generate_text(502, 30_000) + " blick, zorp" * 400,
        "42",
    ]
    scores = model.assess(pa.array(eval_texts))["score"]
    assert (scores >= 0.7).tolist() == [False, True, True, False]
    assert (np.abs(model.ratios.of_words) > 0.5).sum() < 60


def test_word_and_bigram_tables_are_collected_in_chunks(spark, monkeypatch):
    docs = documents(spark, [(seed, generate_text(seed, 200)) for seed in range(12)])
    chunk_sizes = []
    to_arrow = type(docs).toArrow

    def to_arrow_spy(df):
        chunk_sizes.append(len(table := to_arrow(df)))
        return table

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    ratios = toxicity.fit_toxicity_model(
        docs,
        frame(spark, [(doc_id, doc_id % 2) for doc_id in range(12)], LABELS_SCHEMA),
    ).ratios
    assert max(chunk_sizes) < len(ratios.keys) / 4 and (np.diff(ratios.keys) > 0).all()


def test_texts_with_words_score_one_half_without_labels(spark):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (3, "One")])
    model = toxicity.fit_toxicity_model(docs, frame(spark, [], LABELS_SCHEMA))
    expected = [
        (doc_id, 0.5 * (doc_id not in (0, 1, 2)))
        for doc_id, in collect_rows(docs, "doc_id")
    ]
    assert_rows(
        toxicity.score_toxicity(docs, model).select("doc_id", "score"), expected
    )
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_single_class_labels_yield_smoothed_base_rate(spark):
    docs = documents(spark, [(1, "one text"), (2, "and another")])
    model = toxicity.fit_toxicity_model(
        docs, frame(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    )
    assert model.assess(pa.array(["any"]))["score"] == pytest.approx(0.25, abs=0.01)
