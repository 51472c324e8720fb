"""Tests for Simple-8b encoding against hand-computed words and for lossless token file round trips."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from feedgauge.llm import plans, simple8b, tokenizing
from feedgauge.llm.arrays import RaggedArray
from feedgauge.llm.token_files import read_tokens, write_tokens
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_sample_table

BOUNDARY_VALUES = [
    0,
    1,
    *(simple8b.ESCAPE * factor + offset for factor in (1, 2) for offset in (-1, 0, 1)),
    2**32 - 1,
]
RUNS = st.tuples(
    st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 70_000), st.integers(1, 300)
)


def tokenizer_file(name=plans.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=plans.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_ragged(rows):
    return RaggedArray.from_arrow(pa.array(rows, pa.list_(pa.int64())))


def test_selectors_pack_as_many_values_as_fit():
    words = simple8b.encode(
        make_ragged([[0] * 240 + [1] * 60, [5, simple8b.ESCAPE + 2, 9]])
    )
    four_value_word = 12 << 60 | 9 << 45 | 2 << 30 | simple8b.ESCAPE << 15 | 5
    assert [row.view(np.uint64).tolist() for row in words] == [
        [0, 2 << 60 | 2**60 - 1],
        [four_value_word],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(RUNS, max_size=6), max_size=4))
def test_simple8b_round_trip_is_lossless(blocks):
    rows = [
        [value for value, run_length in runs for _ in range(run_length)]
        for runs in blocks
    ]
    assert [
        row.tolist() for row in simple8b.decode(simple8b.encode(make_ragged(rows)))
    ] == rows


@pytest.mark.parametrize("name", [plans.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 900)
    edge_cases = [
        "It's 'sad  I'LL x<|endoftext|>y <|startoftext|>",
        "e ́é ΟΔΟΣ Σ İ a\x85b\x1cc",
        "",
    ]
    encoder = tokenizing.Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for texts in [
        *([generate_text(seed, 200), *edge_cases] for seed in range(5)),
        [generate_text(9, 3000)],
        [""],
        ["a \x01 b\x01c"],
    ]:
        assert [
            row.tolist() for row in encoder.encode(pa.array(texts))
        ] == reference_token_ids(texts, name)


def test_sample_corpus_round_trips_through_token_files(spark, data_dir):
    rows = sorted((row["doc_id"], row["text"]) for row in read_sample_table(data_dir))
    token_arrays = [
        np.array([*ids, 1], "<u4")
        for ids in reference_token_ids([text for _, text in rows])
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, starts, token_arrays)
    ]
    assert_rows(plans.token_checksums(spark, data_dir), expected)


def test_edge_case_rows_stay_ordered_across_shards_and_support_range_reads(
    spark, target
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        *[(8, "a copy")] * 30,
        (9, generate_text(1, 20_000)),
        (2**40, "last"),
    ]
    sequence = [
        token
        for ids in reference_token_ids([text for _, text in rows])
        for token in [*ids, 70_000]
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_tokens(
            documents(spark, rows[::-1]), target, tokenizer_file(), end_id=70_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{target}/shards").count() > 1
    assert [
        doc_id
        for _, doc_id in collect_rows(read_tokens(spark, target), "start", "doc_id")
    ] == [doc_id for doc_id, _ in rows]
    for start, stop in [
        (0, len(sequence)),
        (2, 9),
        (len(sequence) - 5000, len(sequence) - 700),
    ]:
        chunks = collect_rows(read_tokens(spark, target, start, stop), "start", "ids")
        assert (
            np.frombuffer(b"".join(ids for _, ids in chunks), "<u4").tolist()
            == sequence[start:stop]
        )


def test_empty_corpus_is_written_and_cannot_be_overwritten(spark, target):
    write_tokens(documents(spark, []), target, tokenizer_file(), end_id=1)
    assert read_tokens(spark, target).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_tokens(documents(spark, [(1, "new")]), target, tokenizer_file(), end_id=1)
