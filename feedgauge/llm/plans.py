"""Predefined corpus analyses over a directory with ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each analysis applies one operator to a full table. Those that train on a subset flag the documents excluded from
training as ``held_out``, so that the model can be evaluated from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from feedgauge.llm.decontamination import build_contamination_report, find_leaks
from feedgauge.llm.extraction import extract_main_text, infer_wrappers
from feedgauge.llm.jaccard import index_shingles, find_near_duplicate_groups
from feedgauge.llm.katz import score_documents, train_katz
from feedgauge.llm.language import fit_language_model, identify_languages
from feedgauge.llm.mixing import cyclic_weights, plan_mix
from feedgauge.llm.pii import find_personal_data
from feedgauge.llm.pii_rules import BASE_KINDS
from feedgauge.llm.quality import score_quality
from feedgauge.llm.token_files import read_tokens, write_tokens
from feedgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from feedgauge.plans.inputs import path
from feedgauge.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and trigram models trained on 80% of the documents."""
    docs = table(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = train_katz(docs.where(~held_out))
    train_tokens = (
        lit(model.lexicon.value.unigrams.tokens).cast("long").alias("train_tokens")
    )
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return find_near_duplicate_groups(index_shingles(table(spark, data_dir)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of the same size as the corpus."""
    plan = plan_mix(table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    scores = score_quality(table(spark, data_dir), table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scores.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    docs = table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    scores = score_toxicity(
        docs,
        fit_toxicity_model(docs, table(spark, data_dir, "labels").where(~held_out)),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.base)
    summary_cols = sha2(format_spans(base_spans), 256).alias(
        "base_sha256"
    ), format_spans(col("spans")).alias("spans")
    return find_personal_data(table(spark, data_dir)).select(
        "doc_id", *map(count_base_spans, BASE_KINDS), *summary_cols
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the corpus token files and a checksum of the token ids read back."""
    return round_trip_token_files(table(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    docs = table(spark, data_dir)
    return build_contamination_report(
        docs, find_leaks(docs, table(spark, data_dir, "benchmark"))
    )


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(path(data_dir, name))


def round_trip_token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files (to scratch by default) and read back each row's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``TOKENIZER_FILE`` is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_TOKEN_ID,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
