"""Builders for small synthetic corpora and pure-Python reference implementations of the text primitives."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "count",
    "size",
    "copies",
    "shard",
    "key",
    "spans",
    "start",
    "document",
    "content",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "a\x00b \xa0 É é 語 😀",
    "x" * 70_000,
    "Tab\t\r\nLINE  feed\n",
]


def documents(spark, rows, add_conflicting_columns=True):
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples, adding conflicting columns by default."""
    docs = frame(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return (
        docs.select(
            "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )
        if add_conflicting_columns
        else docs
    )


def read_sample_table(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_text(seed, n_words, vocab_size=5000):
    """Generate a text of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkl")
    return " ".join(
        f"w{int(vocab_size ** rng.random())}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text, fold=True):
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if fold
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingle_set(text, width=5):
    words = split_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def intersection_sizes(left_sets, right_sets):
    """Return the size of each non-empty intersection of a left and a right set, keyed by (left_key, right_key)."""
    inverted_index = defaultdict(list)
    sizes = defaultdict(int)
    for right_key, members in right_sets.items():
        for member in members:
            inverted_index[member].append(right_key)
    for left_key, members in left_sets.items():
        for right_key in (
            key for member in members for key in inverted_index.get(member, ())
        ):
            sizes[left_key, right_key] += 1
    return sizes
