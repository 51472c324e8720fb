"""Tests for source mixing: word targets, exponentially tilted sampling rates and copy counts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from feedgauge.llm import mixing, plans
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import documents, read_sample_table, split_words


def allocate_by_weight(sizes, weights):
    """Allocate the total word count by weight, capping each source at 3x its size and redistributing the excess."""
    capped = set()
    while True:
        scale = (sum(sizes) - sum(3 * sizes[i] for i in capped)) / sum(
            w for i, w in enumerate(weights) if i not in capped
        )
        if not (
            over_cap := {
                i for i, weight in enumerate(weights) if scale * weight > 3 * sizes[i]
            }
            - capped
        ):
            return [
                min(3 * size, scale * weight) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    sources = (
        ["Z"] * 30 + ["a"] * 900 + ["b"] * 150 + ["é"] * 250 + ["😀"] * 5 + [None] * 100
    )
    rows = [
        (doc_id, "word " * int(400 ** rng.random()), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, "b"),
        (-2, " ", None, "~"),
        (-3, "long " * 20_000, None, "a"),
    ]
    return documents(spark, [*rows, *edge_cases, rows[40], (None, "no id", None, "a")])


@pytest.fixture(scope="module")
def plan(corpus):
    return mixing.plan_mix(corpus, mixing.cyclic_weights([5, 2, 1]))


def test_targets_are_capped_redistributed_and_met_by_copy_counts(plan):
    plan_pdf = plan.fillna("\U0010ffff", "source").toPandas()
    plan_pdf["taken"], plan_pdf["expected"] = (
        plan_pdf["size"] * plan_pdf.copies,
        plan_pdf["size"] * plan_pdf.rate,
    )
    sources = plan_pdf.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum", "expected": "sum"}
    )
    assert sources.target.tolist() == pytest.approx(
        allocate_by_weight(sources["size"].tolist(), [5, 2, 1, 5, 2, 1, 5])
    )
    assert sources.expected.tolist() == pytest.approx(sources.target.tolist(), rel=1e-5)
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=2e-3)
    assert (
        plan_pdf.doc_id.is_unique
        and len(plan_pdf) == 1438
        and plan_pdf.copies.between(0, 3).all()
    )
    assert ((plan_pdf.copies - plan_pdf.rate).abs() <= 1).all() and (
        plan_pdf[plan_pdf["size"] == 0].copies == 1
    ).all()


def test_sampling_rates_are_exponential_in_document_size(plan):
    plan_pdf = plan.where("size > 0 AND rate BETWEEN 1e-9 AND 2.999").toPandas()
    tilts = (np.log(plan_pdf.rate) / plan_pdf["size"]).groupby(plan_pdf.source)
    assert (
        tilts.max() - tilts.min()
    ).max() < 1e-9 and tilts.min().min() < 0 < tilts.max().max()


def test_plan_is_independent_of_partitioning_and_uses_no_python_udfs(corpus, plan):
    rerun = mixing.plan_mix(corpus.repartition(7), mixing.cyclic_weights([5, 2, 1]))
    assert_rows(rerun, collect_rows(plan))
    assert "Python" not in rerun._jdf.queryExecution().executedPlan().toString()


def test_apply_mix_replicates_rows_and_preserves_columns(corpus, plan):
    mixed = mixing.apply_mix(corpus, plan)
    assert mixed.columns == corpus.columns
    assert_rows(
        mixed.groupBy("doc_id").count(),
        collect_rows(plan.where("copies > 0"), "doc_id", "copies"),
    )


def test_source_with_null_weight_gets_zero_copies(spark):
    docs = documents(spark, [(1, "a b", None, "kept"), (2, "a b", None, "gone")])
    result = mixing.plan_mix(docs, when(col("source") == "kept", 1))
    assert_rows(result.select("doc_id", "target", "copies"), [(1, 4.0, 2), (2, 0.0, 0)])


def test_empty_input_returns_empty_plan(spark):
    assert mixing.plan_mix(documents(spark, []), lit(1)).isEmpty()


def test_mix_preserves_sample_corpus_word_count(spark, data_dir):
    plan_pdf = plans.source_mix(spark, data_dir).toPandas()
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_table(data_dir)
    }
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == sizes
    assert plan_pdf.taken.sum() == pytest.approx(plan_pdf["size"].sum(), rel=0.01)
