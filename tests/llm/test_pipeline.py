"""End-to-end pipeline tests on a corpus with a targeted case for each stage, plus edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from feedgauge.llm.token_files import read_tokens
from feedgauge.scratch import materialize
from tests.builders import frame
from tests.compare import collect_rows
from tests.llm.texts import documents, replace_random_words, generate_text

BENCHMARK_ITEM = generate_text(77, 30, 10**6)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 80 + doc_id), "xx", "aab"[doc_id % 3])
    for doc_id in range(60)
]
EDGE_CASE_DOCS = [
    (60, generate_text(60, 30_000), None, None),
    CLEAN_DOCS[5],
    (None, generate_text(61, 90), "xx", "a"),
]
UNREADABLE_DOCS = [
    (70, None, "xx", "a"),
    (71, "", None, None),
    (72, "Это текст на совсем другом языке", None, "a"),
]
DUPLICATE_DOCS = [
    (80, CLEAN_DOCS[1][1].upper(), "xx", "a"),
    (81, replace_random_words(CLEAN_DOCS[2][1], 1, 1), "xx", "b"),
]
CONTAMINATED_DOCS = [
    (90, f"{generate_text(90, 70)} {BENCHMARK_ITEM} {generate_text(91, 20)}", "xx", "a")
]


def write_data_dir(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    frame(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def ids_in(rows):
    return Counter(row[0] for row in rows)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + UNREADABLE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_filter_removes_only_its_target_documents(results):
    expected = [
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS[:1] + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS[:1],
    ]
    assert [ids_in(collect_rows(df, "doc_id")) for df in results[1:4]] == [
        *map(ids_in, expected)
    ]


def test_stages_preserve_schema_and_row_contents(results):
    assert all(df.dtypes == results[0].dtypes for df in results[1:5])
    assert set(collect_rows(results[4])) <= set(collect_rows(results[3]))


def test_every_mixed_row_is_tokenized(results):
    copy_counts = ids_in(collect_rows(results[4], "doc_id"))
    assert (
        ids_in(collect_rows(results[5], "doc_id")) == copy_counts
        and max(copy_counts.values()) == 3
    )


def test_empty_corpus_writes_empty_token_files(spark, tmp_path, target):
    assert corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, []), target
    ).isEmpty()
    assert read_tokens(spark, target).isEmpty()
