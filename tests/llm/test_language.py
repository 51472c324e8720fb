"""Test language identification: held-out accuracy, rejection of unknown languages and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import language, plans
from tests.compare import assert_rows
from tests.llm.texts import documents, read_sample_table


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return language.fit_language_model(plans.table(spark, data_dir))


def test_held_out_documents_are_classified_correctly_and_accepted(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_table(data_dir)}
    predictions = plans.document_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        > 0.98
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all(
        list(model.languages).count(lang) > 1 for lang in ("de", "en", "es", "fr")
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_unknown_languages(model):
    unknown_language_texts = [
        "Вчера вечером мы долго гуляли по старому парку и говорили о том, как быстро меняется наш город. "
        * 3,
        "Kävelimme eilen illalla pitkään vanhassa puistossa ja puhuimme siitä, kuinka nopeasti kaupunkimme muuttuu.",
        "昨日の夜、私たちは古い公園を長い間散歩して、町がどれほど早く変わるかについて話しました。",
    ]
    assert model.classify(pa.array(unknown_language_texts))["rejected"].all()


def test_classification_uses_full_text(model, data_dir):
    english, german = (
        " ".join(
            row["text"] for row in read_sample_table(data_dir) if row["lang"] == lang
        )
        for lang in ("en", "de")
    )
    assert model.classify(pa.array([english[:5000] + german[:60_000] * 9]))[
        "lang_pred"
    ].tolist() == ["de"]


def test_predicts_dominant_language_of_mixed_text_even_for_majority_class(
    model, data_dir
):
    english, french = (
        " ".join(
            row["text"] for row in read_sample_table(data_dir) if row["lang"] == lang
        )
        for lang in ("en", "fr")
    )
    mixed_texts = [
        english[:28_000] + french[:22_000],
        english[:22_000] + french[:28_000],
    ]
    assert model.classify(pa.array(mixed_texts))["lang_pred"].tolist() == ["en", "fr"]


def test_handles_edge_case_rows_and_ties(spark):
    rows_without_letters = [(3, None, "xx"), (4, "", "xx"), (5, "12 + 3!", None)]
    docs = documents(
        spark,
        [
            (1, "same", "bb"),
            (1, "same", "bb"),
            (None, "SAME", "aa"),
            (2, "same", None),
            *rows_without_letters,
        ],
    )
    actual = language.identify_languages(docs, language.fit_language_model(docs))
    expected = [
        *((doc_id, "aa", 1.0, False) for doc_id in (1, 1, None, 2)),
        *((doc_id, "und", 0.0, True) for doc_id in (3, 4, 5)),
    ]
    assert_rows(actual, expected, tolerance=1e-5)


def test_predicts_undetermined_without_training_data(spark):
    model = language.fit_language_model(documents(spark, []))
    assert_rows(
        language.identify_languages(documents(spark, [(1, "text")]), model),
        [(1, "und", 0.0, False)],
    )
    assert language.identify_languages(documents(spark, []), model).isEmpty()
