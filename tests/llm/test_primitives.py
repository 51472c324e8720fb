"""Tests for batched word hashing, shingling and block routing against reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import blocks
from feedgauge.llm.batches import map_batches
from feedgauge.llm.corpus import (
    clean_binary_labels,
    collect_most_frequent,
    deduplicate_by_id,
    sample_per_class,
)
from feedgauge.llm.words import bare_words, hash_words_ascii_lower, hash_shingles
from tests.builders import frame
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    shingle_set,
    split_words,
)

TEXTS = st.lists(st.text("aAbé語\x00 \n\t\xa0", max_size=40), max_size=6)
INTEGERS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_map_one_to_one(texts):
    hashed = hash_words_ascii_lower(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    assert hashed.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashed.values)))
        == len(set(words))
        == len(set(hashed.values))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_intersections_match_reference(texts, width):
    hashed = [
        set(row)
        for row in hash_shingles(
            hash_words_ascii_lower(pa.array(texts, pa.string())), width
        ).distinct()
    ]
    reference = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_bare_words_ignore_case_digits_and_punctuation():
    noisy, no_words, clean = bare_words(
        pa.array(["ÄRGER!! “Fool”###", "12 - 3", "ärger fool"])
    )
    assert noisy.tolist() == clean.tolist() and len(clean) == 2 and not len(no_words)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 70_000), INTEGERS, INTEGERS)))
def test_block_round_trip_preserves_shard_and_record_order(records):
    packed = blocks.to_blocks(
        7, *np.array(records, np.int64).reshape(-1, 3).T
    ).to_pylist()
    unpacked = [
        (row["shard"], *record)
        for row in packed
        for record in blocks.Block(**row).columns().T.tolist()
    ]
    assert unpacked == sorted(records, key=lambda record: record[0])


def test_routing_to_millions_of_shards_uses_few_blocks_and_loses_no_records(spark):
    def route_batches(batches):
        return (
            blocks.route_to_shards(
                3_000_000, 3, batch["id"].to_numpy() * 997, batch["id"].to_numpy()
            )
            for batch in batches
        )

    def unpack_shard(shard, shard_blocks):
        for kind, kind_blocks in blocks.group_by_kind(shard_blocks):
            (values,) = blocks.concat_blocks(kind_blocks)
            yield pa.record_batch(
                [np.full(len(values), shard), np.full(len(values), kind), values],
                [*"abc"],
            )

    blocks_df = map_batches(
        spark.range(3000, numPartitions=2), route_batches, blocks.BLOCK_SCHEMA
    )
    assert blocks_df.count() <= 4
    result = blocks.reduce_by_shard(
        blocks_df, 3_000_000, unpack_shard, "a long, b long, c long"
    )
    assert_rows(result, [(value * 997, 3, value) for value in range(3000)])


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "en"),
        (1, None, "y"),
        (2, None),
        (2, None),
        (None, "c"),
        (3, "d"),
    ]
    docs = deduplicate_by_id(documents(spark, rows))
    assert_rows(
        docs.select("doc_id", "text", "lang"),
        [(1, "b", "en"), (2, None, None), (3, "d", None)],
    )
    assert set(CONFLICTING_COLUMN_NAMES) < set(docs.columns)


def test_conflicting_and_invalid_labels_are_dropped(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (4, 7), (None, 1)]
    assert_rows(
        clean_binary_labels(frame(spark, rows, "doc_id long, toxic int"), "toxic"),
        [(1, 1), (3, 0)],
    )


def test_samples_are_bounded_per_class_and_independent_of_partitioning(spark):
    df = frame(
        spark,
        [*((n, "many") for n in range(900)), (1, "few"), (1, "few"), (2, None)],
        "n long, kind string",
    )
    sample = collect_rows(sample_per_class(df, "kind", 20), "kind", "n")
    assert [kind for kind, _ in sample] == ["few", *["many"] * 20]
    assert (
        collect_rows(sample_per_class(df.repartition(5), "kind", 20), "kind", "n")
        == sample
    )


def test_duplicates_do_not_reduce_sample_size(spark):
    df = frame(
        spark, [(n, "one") for n in [*range(30), *[0] * 5000]], "n long, kind string"
    )
    sample = collect_rows(sample_per_class(df, "kind", 20), "n")
    assert len(sample) == 20 and sample == collect_rows(
        sample_per_class(df.distinct(), "kind", 20), "n"
    )


def test_most_frequent_keys_exclude_ties_that_exceed_limit(spark):
    counts = frame(spark, [(1, 9), (2, 5), (3, 5), (4, 1)], "key long, count long")
    assert [
        collect_most_frequent(counts, "key", limit)[0].tolist() for limit in (2, 3)
    ] == [[1], [1, 2, 3]]
