"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from feedgauge.llm import jaccard, plans
from tests.compare import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    intersection_sizes,
    generate_text,
    read_sample_table,
    shingle_set,
)


def brute_force_clusters(texts, threshold_percent=75, shingle_width=5):
    """Return the similar pairs among representatives, and each document's shingle count and connected component."""
    shingles = {
        doc_id: shingle_set(text, shingle_width) for doc_id, text in texts.items()
    }
    pair_sizes = {
        (a, b): (n, len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in intersection_sizes(shingles, shingles).items()
        if a < b
    }
    edges = {
        pair: intersection / union
        for pair, (intersection, union) in pair_sizes.items()
        if 100 * intersection >= threshold_percent * union
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    duplicate_ids = {b for (_, b), similarity in edges.items() if similarity == 1}
    pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if not duplicate_ids.intersection(pair)
    ]
    return pairs, [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    _, expected_groups = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_table(data_dir)}
    )
    assert_rows(plans.near_duplicates(spark, data_dir), expected_groups)


def test_transitive_chains_threshold_pairs_and_edge_cases_match_brute_force(spark):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    tokens = [str(number) for number in range(400)]
    chain = [" ".join(tokens[start : start + 60]) for start in range(0, 120, 6)]
    at_threshold = [" ".join(tokens[200:234]), " ".join(tokens[200:244])]
    below_threshold = [" ".join(tokens[300:333]), " ".join(tokens[300:344])]
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 6) for seed in range(60)
    ]
    short_texts = ["a b", "A  B", "a b c", "a b c d e", "a b c d e a b c d e"]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *at_threshold,
        *below_threshold,
        *near_duplicates,
        *short_texts,
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts_by_id = dict(
        zip(random.Random(1).sample(range(-(2**61), 2**61), len(texts)), texts)
    )
    duplicate_rows = [
        *list(texts_by_id.items())[20:25],
        (max(texts_by_id, key=lambda doc_id: texts_by_id[doc_id] or ""), base_text),
        (None, base_text),
    ]
    index = jaccard.index_shingles(
        documents(spark, [*texts_by_id.items(), *duplicate_rows]), shingles_per_shard=60
    )
    expected_pairs, expected_groups = brute_force_clusters(texts_by_id)
    assert_rows(jaccard.find_near_duplicate_groups(index), expected_groups)
    assert_rows(jaccard.find_similar_pairs(index), expected_pairs)


@pytest.mark.parametrize("percent", [40, 75])
def test_similar_pairs_are_independent_of_set_size_boundary(spark, percent):
    rng = random.Random(percent)
    texts = {
        doc_id: " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 16)))
        for doc_id in range(250)
    }
    index = jaccard.index_shingles(
        documents(spark, texts.items()), percent / 100, width=1
    )
    for boundary in (0, 7, 100):
        index_with_boundary = jaccard.ShingleIndex(
            index.members, index.sets, index.threshold, boundary
        )
        assert_rows(
            jaccard.find_similar_pairs(index_with_boundary),
            brute_force_clusters(texts, percent, 1)[0],
        )


def test_chooses_subset_enumeration_for_small_sets_of_frequent_words(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(map(str, rng.sample(range(60), 5)))) for doc_id in range(1500)
    ]
    assert jaccard.index_shingles(documents(spark, rows), width=1).boundary > 5


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda pairs, *args: candidate_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    rows = [
        (doc_id, replace_random_words(generate_text(5, 200), doc_id, 1))
        for doc_id in range(1000)
    ]
    groups = jaccard.find_near_duplicate_groups(
        jaccard.index_shingles(documents(spark, rows))
    )
    assert_rows(groups.groupBy("component_id").count(), [(0, 1000)])
    assert sum(candidate_counts) < 10 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(
        jaccard.index_shingles(documents(spark, []))
    ).isEmpty()
