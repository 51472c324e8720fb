"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, floor, lit, struct

from feedgauge.functions.hashing import uniform
from feedgauge.relational.ranking import running_totals
from feedgauge.relational.skew import broadcast_if_small
from feedgauge.scratch import materialize
from feedgauge.session import setting
from feedgauge.sources.schemas import quoted

_ROWS_PER_RANGE = 32


def materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and immediately delete its shuffle files. Intended for corpus-sized shuffles."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df, label)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the maximum ``text`` and breaking ties on the other columns.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    docs = docs.where(col("doc_id").isNotNull()).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    duplicate_ids = (
        docs.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    content = struct(
        "text",
        *(quoted(name) for name in docs.columns if name not in ("doc_id", "text")),
    )
    deduped = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(content).alias("content"))
    )
    parts = docs.join(duplicate_ids, "doc_id", "left_anti"), deduped.select(
        "doc_id", "content.*"
    )
    return DataFrame.union(*(part.select(*map(quoted, docs.columns)) for part in parts))


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded`` using a null-safe anti join. All columns are preserved."""
    ids = broadcast_if_small(
        materialize(excluded.select("doc_id").distinct(), "dropped-ids")
    )
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def clean_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and dropping ids with conflicting labels."""
    int_labels = labels.where(col("doc_id").isNotNull()).select(
        "doc_id", col(column).cast("int").alias("label")
    )
    mean_labels = (
        int_labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    return mean_labels.where(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def sample_per_class(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows per non-null value of ``column``, using a hash of the row content.

    Each class is prefiltered to about twice the limit before shuffling, so only the hashes of discarded rows are
    shuffled. Duplicate rows are sampled together, so they count once toward the class size.
    """
    row_hash = uniform(*df.columns)
    sizes = materialize(
        df.groupBy(column).agg(count_distinct(row_hash).alias("_size")), "class-sizes"
    )
    hashed = df.join(broadcast_if_small(sizes), column).withColumn(
        "_place", row_hash * col("_size")
    )
    prefiltered = materialize(
        hashed.where(col("_place") < 2 * limit + 20).distinct(), "sample"
    )
    ranked = running_totals(
        prefiltered, [column], floor(col("_place") / _ROWS_PER_RANGE), "_place", lit(1)
    )
    return ranked.where(col("weight_before") < limit).select(df.columns)


def collect_count_histogram(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct ``count`` values in descending order, along with the number of rows for each.

    Counts that sum to N have fewer than sqrt(2 N) distinct values, which bounds the data collected to the driver.
    """
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return histogram["count"].to_numpy(), histogram["rows"].to_numpy()


def collect_most_frequent(
    counts: DataFrame, key: str, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``limit`` keys and counts by descending ``count``. Ties that span the cutoff are all dropped."""
    values, row_counts = collect_count_histogram(counts)
    cutoff = int(values[np.cumsum(row_counts) > limit].max(initial=0))
    top = (
        counts.where(col("count") > cutoff)
        .toArrow()
        .sort_by([("count", "descending"), (key, "ascending")])
    )
    return top[key].to_numpy(), top["count"].to_numpy()
