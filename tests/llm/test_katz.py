"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pytest

from feedgauge.llm import blocks, katz, plans
from feedgauge.llm.arrays import sum_stream_by_key
from tests.compare import assert_rows
from tests.costs import count_shuffled_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words

START = ("start",)
END = ("end",)
UNSEEN = ("unseen",)


class ReferenceKatz:
    """Textbook Katz backoff model keyed by raw words instead of encoded ids."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.ngrams(text):
                for start in range(order - 1):
                    self.followers[context[start:]][word] += 1
        self.discounts = {0: self.good_turing(self.words.values())}
        for context_length in range(1, order):
            level_counts = (
                counts
                for context, counts in self.followers.items()
                if len(context) == context_length
            )
            self.discounts[context_length] = self.good_turing(
                count for counts in level_counts for count in counts.values()
            )
        self.unigrams = self.discounted(self.words, 0)
        self.unseen = (1 - sum(self.unigrams.values())) / (len(self.words) + 1)
        self.context_model = cache(self.context_model)

    @staticmethod
    def good_turing(counts):
        return katz.good_turing_discounts(*map(np.array, zip(*Counter(counts).items())))

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + [*split_words(text), END]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def discounted(self, counts, context_length):
        discounted_counts = {
            word: n
            * self.discounts[context_length][min(n, katz.MAX_DISCOUNTED_COUNT + 1)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def context_model(self, context):
        counts = self.followers[context]
        seen_probs = self.discounted(counts, len(context))
        return seen_probs, (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context, word):
        if not context:
            return self.unigrams.get(word, self.unseen)
        seen_probs, backoff_weight = self.context_model(context)
        return (
            seen_probs[word]
            if word in seen_probs
            else backoff_weight * self.probability(context[1:], word)
        )

    def row(self, doc_id, text):
        words = [*split_words(text), END]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        probabilities = [self.probability(*ngram) for ngram in self.ngrams(text)]
        base_score = sum(
            math.log10((self.words[word] + 0.5) / smoothed_total) for word in words
        )
        return (
            doc_id,
            len(words),
            sum(word in self.words for word in words),
            base_score,
            sum(map(math.log10, probabilities)),
        )


def test_discounted_mass_equals_singleton_mass():
    counts = np.arange(1, 8)
    count_frequencies = np.array([1000, 300, 150, 90, 60, 40, 30])
    discounts = katz.good_turing_discounts(counts, count_frequencies)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.24) / (1 - 0.24)) and discounts[6] == 1
    )
    assert (
        counts * count_frequencies * (1 - discounts.take(counts, mode="clip"))
    ).sum() == pytest.approx(1000)


@pytest.mark.parametrize(
    ("order", "min_count", "tokens_per_shard"), [(3, 2, 12), (2, 9, 10**6)]
)
def test_scores_match_reference_model(spark, order, min_count, tokens_per_shard):
    train_texts = [
        *(generate_text(seed, 150) for seed in range(60)),
        *EDGE_CASE_TEXTS,
        "hot pair " * 3000,
        *[generate_text(1, 150)] * 3,
    ]
    eval_texts = [
        *train_texts[50:],
        generate_text(100, 20_000),
        "never seen before",
        "hot hot pair pair",
    ]
    reference = ReferenceKatz(train_texts, order)
    lexicon_size = sum(count >= min_count for count in reference.words.values())
    model = katz.train_katz(
        documents(spark, enumerate(train_texts)), order, lexicon_size, tokens_per_shard
    )
    actual = katz.score_documents(
        documents(spark, [*enumerate(eval_texts), (0, ""), (None, "no id")]), model
    )
    assert len(model.replicated)
    assert_rows(
        actual, [reference.row(*row) for row in enumerate(eval_texts)], tolerance=1e-3
    )
    for context in [*list(reference.followers)[:40], ("hot", "pair")[1 - order :]]:
        unseen_mass = reference.probability(context, UNSEEN) * (
            len(reference.words) + 1
        )
        assert sum(
            reference.probability(context, word) for word in reference.words
        ) + unseen_mass == pytest.approx(1)


def test_scores_are_independent_of_lexicon_size_and_sensitive_to_singleton_order(spark):
    train_texts = [*(generate_text(seed, 60) for seed in range(20)), "only seen once"]
    eval_docs = documents(
        spark,
        enumerate(
            [
                "only seen once",
                "once seen only",
                *train_texts[:3],
                generate_text(99, 300),
                None,
            ]
        ),
    )
    models = (
        katz.train_katz(documents(spark, enumerate(train_texts)), lexicon_size=size)
        for size in (0, 3_000_000)
    )
    no_lexicon_scores, full_lexicon_scores = (
        [row.score for row in sorted(katz.score_documents(eval_docs, model).collect())]
        for model in models
    )
    assert (
        no_lexicon_scores == full_lexicon_scores
        and full_lexicon_scores[0] > full_lexicon_scores[1] + 3
    )


def test_preserves_count_of_out_of_lexicon_word_following_multiple_split_words(spark):
    train_texts = [generate_text(seed, 150) for seed in range(60)]
    docs = documents(spark, enumerate(train_texts))
    reference = ReferenceKatz(train_texts, 3)
    actual = katz.score_documents(docs, katz.train_katz(docs, lexicon_size=40))
    assert_rows(
        actual, [reference.row(*row) for row in enumerate(train_texts)], tolerance=1e-5
    )


def test_ngram_counting_does_not_shuffle_bigrams_of_unsplit_words(spark):
    texts = spark.createDataFrame([(generate_text(1, 5000),)], "text string")
    lexicon = katz.train_katz(texts, lexicon_size=0).lexicon
    assert (
        0
        < count_shuffled_rows(spark, katz._count_ngrams(texts, lexicon).collect)
        <= lexicon.value.n_shards
    )


def test_small_token_blocks_are_coalesced_into_bounded_lookup_batches():
    (block,) = blocks.to_blocks(
        katz._TOKENS, 0, np.full(100, 2**45 + 1), np.arange(100) % 2 - 1
    ).to_pylist()
    shard = Mock(**{"log_probabilities.side_effect": lambda ngrams: ngrams[0]})
    doc_ids, log_prob_sums = sum_stream_by_key(
        katz._sum_log_probs_by_document(shard, [blocks.Block(**block)] * 1000)
    )
    assert (
        doc_ids.tolist() == [-1, 0]
        and log_prob_sums.tolist() == [50_000 * (2**45 + 1)] * 2
    )
    assert shard.log_probabilities.call_count == 2


def test_loads_ngram_table_from_out_of_order_blocks():
    lexicon = katz.Lexicon(np.arange(50), None, None, 3, 1)
    sampled_ngrams = np.random.default_rng(1).integers(-30, 80, (3, 200_000))
    ngrams, counts = katz._sum_ngram_counts(
        sampled_ngrams, np.ones(200_000, np.int64), lexicon
    )
    table_blocks = [
        blocks.Block(**row)
        for row in blocks.to_blocks(3, 0, *ngrams, counts).to_pylist()
    ]
    assert len(table_blocks) > 2 and np.array_equal(
        np.vstack(katz._load_ngram_table(table_blocks[::-1], lexicon)),
        np.vstack([ngrams, counts]),
    )


@pytest.mark.parametrize("lexicon_size", [0, 4, 2**22])
def test_ngram_counting_and_lookup_handle_extreme_ids(lexicon_size):
    lexicon = katz.Lexicon(np.arange(lexicon_size), None, None, 3, 1)
    rng = np.random.default_rng(2)
    ids = np.array([-(2**63), -1, *range(7), 2**22, 2**62, 2**63 - 1])
    sampled_ngrams = rng.choice(ids, (3, 300))
    sampled_counts = rng.integers(1, 4, 300)
    expected = Counter(map(tuple, sampled_ngrams.repeat(sampled_counts, axis=1).T))
    ngrams, counts = katz._sum_ngram_counts(sampled_ngrams, sampled_counts, lexicon)
    assert sorted(zip(map(tuple, ngrams.T), counts)) == sorted(expected.items())

    level = katz._NgramLevel(ngrams, counts, np.ones(1), lexicon)
    queries = rng.choice([*ids, -5, 9], (3, 3000))
    keys = level.coding.keys(queries)
    contexts = {ngram[:2] for ngram in expected}
    assert np.append(counts, 0)[level.find(keys)].tolist() == [
        expected[tuple(ngram)] for ngram in queries.T
    ]
    assert (level.find_contexts(keys) >= 0).tolist() == [
        tuple(ngram[:2]) in contexts for ngram in queries.T
    ]


def test_model_stores_only_ids_and_counts(spark):
    model = katz.train_katz(documents(spark, enumerate(["a a b", "a a a c"])))
    column_counts = {
        (row.kind, len(blocks.Block(*row).columns())) for row in model.ngrams.collect()
    }
    assert column_counts == {(1, 2), (2, 3), (3, 4)}


def test_trigram_keys_do_not_collide_with_large_lexicon():
    lexicon = katz.Lexicon(np.arange(2**22 - 2), None, None, 3, 1)
    ngrams, counts = katz._sum_ngram_counts(
        np.array([[1 + 2**20, 1, 1], [2, 2, 2], [3, 3, 3]]),
        np.ones(3, np.int64),
        lexicon,
    )
    assert ngrams[0].tolist() == [1, 1 + 2**20] and counts.tolist() == [2, 1]


def test_context_followed_by_entire_vocabulary_reserves_mass_for_unseen_words(spark):
    train_texts = ["a a b", "a", "a a a c"]
    eval_texts = ["a z a a", "b a", None]
    model = katz.train_katz(documents(spark, enumerate(train_texts)))
    actual = katz.score_documents(documents(spark, enumerate(eval_texts)), model)
    assert_rows(
        actual,
        [ReferenceKatz(train_texts, 3).row(*row) for row in enumerate(eval_texts)],
        tolerance=1e-6,
    )


def test_handles_empty_model_and_empty_input(spark):
    model = katz.train_katz(documents(spark, []))
    assert_rows(
        katz.score_documents(documents(spark, [(1, "two words")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert katz.score_documents(documents(spark, []), model).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = plans.document_likelihoods(spark, data_dir).toPandas()
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.7
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
