"""From raw documents to token files: language filter, deduplication, decontamination, mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.

    spark-submit --py-files feedgauge.zip corpus_pipeline.py DATA_DIR TARGET
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedgauge.llm import plans
from feedgauge.llm.corpus import deduplicate_by_id, exclude_ids
from feedgauge.llm.decontamination import find_leaks
from feedgauge.llm.jaccard import index_shingles, find_near_duplicate_groups
from feedgauge.llm.language import fit_language_model
from feedgauge.llm.mixing import apply_mix, cyclic_weights, plan_mix
from feedgauge.scratch import supersede
from feedgauge.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the languages in ``lang``.

    Rows are not required to have an id or a language label. Duplicate rows are all kept or all dropped.
    """
    return docs.where(~fit_language_model(docs).predict()["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact and near duplicates. Texts without words never match each other.

    Rows with a null id are dropped. Rows that share an id are first deduplicated, keeping the text that sorts last.
    """
    docs = deduplicate_by_id(docs)
    duplicate_groups = find_near_duplicate_groups(index_shingles(docs))
    return exclude_ids(
        docs, duplicate_groups.where(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept.

    Rows are excluded by id, so rows that share an id are dropped together. Null ids count as a single id.
    """
    return exclude_ids(docs, find_leaks(docs, plans.table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's target share of words. Copies keep their id.

    Null counts as a separate source, and a text without words is kept exactly once. Null and duplicate input ids
    are handled as in ``drop_near_duplicates``.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(plans.SOURCE_WEIGHTS)))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token ids of every row, including duplicates, and read back each row's location and checksum.

    A null or empty text is encoded as just the end token. Rows with a null id are ordered first.
    """
    return plans.round_trip_token_files(docs, target)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to ``target``, a new directory. If it is omitted, they are deleted on application exit.
    """
    docs = plans.table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = supersede(docs, stage(spark, docs, sf_dir), name)
    return write_token_files(spark, docs, sf_dir, target)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the token files")
    options = parser.parse_args()
    written = run(build_session(), options.data_dir, options.target)
    written.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
